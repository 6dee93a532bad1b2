"""Link similar members within each group without materializing all candidate pairs.

Each group is split into chunks that fit in a task. A pivot member, selected by hash, is replicated
to every chunk, which links almost all of a large duplicate group in linear time. Members not
connected to the pivot are then compared against all other chunks, so no link is missed. If many
are unmatched, the caller can supply mutually dissimilar keys to skip comparisons between them.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ledgermart.llm.arrays import run_start_mask
from ledgermart.llm.tasks import prepare_workers
from ledgermart.operators.components import label_connected_components
from ledgermart.operators.sets import union_all
from ledgermart.operators.skew import skewed_join
from ledgermart.sources.scratch import materialize, materialize_with_aggregates

# Takes a batch of rows with payloads and returns a similarity predicate over pairs of row indices.
Comparison = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]

EDGES_PER_TASK = 1_000_000

_MEMBER_COLUMNS = ["group", "key", "weight", "pivot", "chunks"]
_TILE_KEY = ["group", "meeting", "chunk", "stray_chunk"]
_TILE_BYTES = 2**22


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    make_comparator: Comparison,
    find_dissimilar_keys: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges connecting exactly the keys that are transitively similar within a group.

    `members` has the columns `group`, `key` and `weight` (the fraction of a chunk a member uses).
    `payloads` holds the columns `make_comparator` needs for each key. `find_dissimilar_keys` takes
    a materialized table of keys and returns a subset in which no two are similar. It is only an
    optimization and does not affect the result.
    """
    num_chunks = least(F.count("*") - 1, ceil(F.sum("weight"))).alias("chunks")
    pivot = min_by("key", xxhash64("key")).alias("pivot")
    groups = materialize(
        members.groupBy("group").agg(pivot, num_chunks).where(col("chunks") > 0)
    )

    is_pivot = col("key") == col("pivot")
    chunk_ids = when(is_pivot, _all_partition_ids("chunks")).otherwise(
        array(_hash_partition_id("chunks"))
    )
    initial_tiles = skewed_join(members, groups, ["group"]).select(
        *_MEMBER_COLUMNS,
        lit(0).alias("meeting"),
        explode(chunk_ids).alias("chunk"),
        lit(0).alias("stray_chunk"),
        col("key").alias("leader"),
        col("key").alias("side"),
    )
    is_unmatched = (col("chunks") > 1) & (col("leader") != col("pivot"))
    labeled = _link_tiles(initial_tiles, payloads, make_comparator).withColumnRenamed(
        "new_leader", "leader"
    )
    labeled, (unmatched_weight,) = materialize_with_aggregates(
        labeled, F.sum(when(is_unmatched, col("weight")))
    )
    edges = labeled.select("key", "leader")
    if not unmatched_weight:
        return edges

    candidates = labeled.where((col("chunks") > 1) & ~is_pivot)
    comparisons = [(candidates, candidates.where(is_unmatched))]
    if find_dissimilar_keys and unmatched_weight > 1:
        dissimilar_keys = find_dissimilar_keys(
            materialize(candidates.select("key").distinct())
        )
        flagged = materialize(
            candidates.join(
                dissimilar_keys.withColumn("alone", lit(True)), "key", "left"
            )
        )
        dissimilar = flagged.where("alone")
        remaining = flagged.where(isnull("alone"))
        comparisons = [
            (flagged, remaining.where(is_unmatched)),
            (remaining.where(~is_unmatched), dissimilar.where(is_unmatched)),
        ]
    tiles = union_all(
        _build_unmatched_tiles(targets, unmatched).withColumn(
            "meeting", lit(comparison_id)
        )
        for comparison_id, (targets, unmatched) in enumerate(comparisons)
    )
    return edges.union(
        _link_tiles(tiles, payloads, make_comparator).select("key", "new_leader")
    )


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign a `group` to each linked `key`, contracting the graph until it fits in one task."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = np.hstack(
            [[column.to_numpy() for column in batch.columns] for batch in batches]
        )
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        roots = union_sets(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        yield pa.record_batch([nodes, nodes[roots]], ["node", "label"])

    def label_in_single_task(remaining_edges: DataFrame) -> DataFrame:
        return remaining_edges.coalesce(1).mapInArrow(
            label_partition, "node bigint, label bigint"
        )

    prepare_workers(edges.sparkSession)
    return label_connected_components(edges, label_in_single_task, links_per_task).toDF(
        "key", "group"
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each row pair with union-find. A set's root is its lowest row index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        root_pairs = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
        while ((ancestors := roots[roots]) != roots).any():
            roots = ancestors
    return roots


def _build_unmatched_tiles(targets: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Build a tile for every combination of target chunk and unmatched chunk in a group."""

    def count_chunks(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("group").agg(
            least(F.count("*"), ceil(F.sum("weight"))).alias(alias)
        )

    groups = materialize(
        count_chunks(targets, "chunks").join(
            count_chunks(unmatched, "stray_chunks"), "group"
        )
    )

    def assign_tiles(
        df: DataFrame, side: int, chunk: Column, unmatched_chunk: Column
    ) -> DataFrame:
        tile_columns = chunk.alias("chunk"), unmatched_chunk.alias("stray_chunk")
        joined = skewed_join(df.drop("chunks"), groups, ["group"])
        return joined.select(
            *_MEMBER_COLUMNS, *tile_columns, "leader", lit(side).alias("side")
        )

    target_tiles = assign_tiles(
        targets,
        0,
        _hash_partition_id("chunks"),
        explode(_all_partition_ids("stray_chunks")),
    )
    return target_tiles.union(
        assign_tiles(
            unmatched,
            1,
            explode(_all_partition_ids("chunks")),
            _hash_partition_id("stray_chunks"),
        )
    )


def _link_tiles(
    tiled_members: DataFrame, payloads: DataFrame, make_comparator: Comparison
) -> DataFrame:
    """Set each member's `new_leader` to the pivot if reachable, else the lowest reachable leader."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _rebatch_by_tile(batches):
            new_leaders = tiles["leader"].take(_find_tile_roots(tiles, make_comparator))
            yield tiles.select(_MEMBER_COLUMNS).append_column("new_leader", new_leaders)

    prepare_workers(tiled_members.sparkSession)
    schema_fields = [
        f"`{name}` {dtype}"
        for name, dtype in tiled_members.select(*_MEMBER_COLUMNS).dtypes
    ]
    return (
        tiled_members.join(payloads, "key")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, col("leader") != col("pivot"), "leader")
        .mapInArrow(link_partition, ", ".join([*schema_fields, "new_leader bigint"]))
    )


def _find_tile_roots(tiles: pa.RecordBatch, make_comparator: Comparison) -> np.ndarray:
    """Return each row's root, comparing unconnected rows of a tile at increasing distances."""
    is_tile_start = _tile_start_mask(tiles)
    indices = np.arange(len(tiles))
    sides = tiles["side"].to_numpy()
    is_similar = make_comparator(tiles)
    tile_ends = np.append(np.flatnonzero(is_tile_start), len(tiles))[
        np.cumsum(is_tile_start)
    ]
    is_set_start = is_tile_start | run_start_mask(tiles["leader"].to_numpy())
    roots = np.maximum.accumulate(np.where(is_set_start, indices, 0))
    for distance in count(1):
        indices = indices[indices + distance < tile_ends[indices]]
        if not len(indices):
            return roots
        other_indices = indices + distance
        left = indices[
            (roots[indices] != roots[other_indices])
            & (sides[indices] != sides[other_indices])
        ]
        if len(left):
            left = left[is_similar(left, left + distance)]
            roots = union_sets(roots, left, left + distance)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows into batches of roughly `_TILE_BYTES` without splitting a tile."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(_tile_start_mask(rows))
        split_points = starts[
            run_start_mask(starts * (rows.nbytes // len(rows)) // _TILE_BYTES)
        ]
        for start, end in zip(split_points, [*split_points[1:], starts[-1]]):
            if start < end:
                yield rows[start:end]
        pending = [rows[starts[-1] :]]
    yield from pending


def _tile_start_mask(batch: pa.RecordBatch) -> np.ndarray:
    return run_start_mask(*(batch[name].to_numpy() for name in _TILE_KEY))


def _hash_partition_id(num_partitions_col: str) -> Column:
    return pmod(xxhash64("key", "group"), num_partitions_col)


def _all_partition_ids(num_partitions_col: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(num_partitions_col) - 1)
