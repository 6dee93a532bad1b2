"""Build anchors (runs of matching words) from the seeds a document shares with its sources.

Repetitive text produces an anchor for every possible alignment. All anchors in a region of a
document pair are therefore stored in one row and delta-encoded, which compresses well.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    inline,
    least,
    lit,
    struct,
)

from ledgermart.llm.arrays import (
    run_start_mask,
    to_list_array,
    mix64,
    sizes_to_offsets,
    segment_ids,
    pack_binary,
    concat_ranges,
    find_run_offsets,
    to_struct_array,
    from_list_array,
    unpack_binary,
    salt_by_segment,
)
from ledgermart.llm.chaining import Anchor
from ledgermart.llm.places import (
    OCCURRENCE_DTYPE,
    SOURCE_OCCURRENCE_DTYPE,
    filter_seed_groups,
)
from ledgermart.llm.seeds import MAX_DISTANCE, PassageSearchConfig
from ledgermart.llm.tasks import BLOCK_BYTES, apply_arrow_udf, release_memory
from ledgermart.operators.ordering import add_row_numbers
from ledgermart.operators.skew import skewed_join
from ledgermart.sources.scratch import materialize

_BOUNDS_FIELDS = "start: int, end: int, source_start: int, source_end: int"
_REGIONS_SCHEMA = f"array<struct<source: bigint, {_BOUNDS_FIELDS}, anchors: binary>>"
_REGION_ROW_SCHEMA = (
    f"struct<key: bigint, source: bigint, {_BOUNDS_FIELDS}, anchors: binary>"
)
_MATCHES_AT_ONCE = 2**15
_DOCUMENTS_PER_GROUP = 64
_SOURCES_PER_SHARD = 256


def find_first_source_anchors(
    documents: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return one row per region of `anchors` between a document and its seeds' first `source`."""

    def find_regions(keys: pa.Array, packed: pa.Array) -> pa.Array:
        offsets, occurrences = unpack_binary(packed, OCCURRENCE_DTYPE)
        text_ids = segment_ids(offsets)
        repeats = np.flatnonzero(occurrences["source"] != keys.to_numpy()[text_ids])
        repeats = repeats[
            np.lexsort((occurrences["source"][repeats], text_ids[repeats]))
        ]
        text_ids = text_ids[repeats]
        occurrences = occurrences.take(repeats)
        pair_offsets = find_run_offsets(text_ids, occurrences["source"])
        is_candidate = config.may_be_in_passage(
            pair_offsets, occurrences["position"], occurrences["length"]
        )
        heads = _seed_head_anchors(
            segment_ids(pair_offsets),
            occurrences["position"],
            occurrences["source_position"],
            config,
        )
        anchors = _merge_adjacent_anchors(_sort_by_diagonal(heads[:, is_candidate]))
        return _group_regions_by_text(
            [anchors], pair_offsets, text_ids, occurrences["source"], len(keys), config
        )

    return documents.select(
        "key", inline(apply_arrow_udf(find_regions, _REGIONS_SCHEMA, "key", "places"))
    )


def find_source_anchors(
    uncut_occurrences: DataFrame,
    sources: DataFrame,
    seed_groups: DataFrame,
    shares: int,
    config: PassageSearchConfig,
) -> DataFrame:
    """Return anchor regions between a seed group's uncut occurrences and all those in each source.

    Each document's `sources` are split into at most `shares` shards. Documents are batched into
    small groups by first source, so a source's occurrences are shuffled only once per group.
    Frequent seeds multiply the number of matches, so only those at the ends of a run are generated.
    """
    aggregates = F.min(array_min("sources")).alias("first"), F.sum(
        F.size("sources")
    ).alias("size")
    numbered = add_row_numbers(
        sources.groupBy("key").agg(*aggregates), ["first", "key"], "number"
    )
    doc_groups = numbered.withColumn(
        "team", floor(col("number") / _DOCUMENTS_PER_GROUP)
    )
    required_shards = ceil(
        F.max("size").over(Window.partitionBy("team")) / _SOURCES_PER_SHARD
    )
    doc_groups = doc_groups.select(
        "key", "team", least(required_shards, lit(shares)).alias("shares")
    )
    return_type = "array<struct<share: bigint, sources: array<bigint>>>"
    shards = apply_arrow_udf(_shard_sources, return_type, "sources", "shares")
    requests = sources.join(doc_groups, "key").select(
        "team", "key", "circle", inline(shards)
    )
    requests = materialize(requests)
    group_cols = ("team", "share")

    distinct_sources = array_distinct(flatten(collect_list("sources"))).alias("sources")
    group_requests = requests.groupBy(*group_cols, "circle").agg(distinct_sources)
    group_requests = materialize(
        group_requests.select(*group_cols, "circle", explode("sources").alias("source"))
    )
    source_occurrences = filter_seed_groups(seed_groups, sources).select(
        col("key").alias("source"), "circle", "places"
    )
    source_df = skewed_join(group_requests, source_occurrences, ["source", "circle"])
    request_list = collect_list(struct("circle", "sources")).alias("asked")
    doc_df = (
        requests.repartition("key")
        .groupBy(*group_cols, "key")
        .agg(request_list)
        .join(uncut_occurrences, "key")
    )
    cogrouped = doc_df.groupBy(*group_cols).cogroup(source_df.groupBy(*group_cols))
    return cogrouped.applyInArrow(
        lambda askers, source_table: _find_group_regions(askers, source_table, config),
        _REGION_ROW_SCHEMA,
    )


def unpack_anchors(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed regions into offsets and sorted anchors, with one row per `Anchor` field."""
    offsets, deltas = unpack_binary(packed, np.int32)
    offsets //= len(Anchor._fields)
    prefix_sums = np.stack(
        [sizes_to_offsets(field) for field in deltas.reshape(-1, len(Anchor._fields)).T]
    )
    return offsets, prefix_sums[:, 1:] - np.repeat(
        prefix_sums[:, offsets[:-1]], np.diff(offsets), axis=1
    )


def _shard_sources(lists: pa.Array, shares: pa.Array) -> pa.ListArray:
    """Hash-partition each list of sources into the number of shards given by `shares`."""
    offsets, sources = from_list_array(lists)
    row_ids = segment_ids(offsets)
    shard_ids = mix64(sources).view(np.int64) % shares.to_numpy()[row_ids]
    order = np.lexsort((shard_ids, row_ids))
    shard_offsets = find_run_offsets(row_ids, shard_ids[order])
    shards = to_struct_array(
        share=shard_ids[order[shard_offsets[:-1]]],
        sources=to_list_array(shard_offsets, sources[order]),
    )
    return to_list_array(np.searchsorted(shard_offsets, offsets), shards)


def _find_group_regions(
    askers: pa.Table, source_table: pa.Table, config: PassageSearchConfig
) -> pa.Table:
    """Find regions between each document's uncut occurrences and the sources listed in `asked`."""
    source_table = source_table.sort_by(
        [("source", "ascending"), ("circle", "ascending")]
    )
    source_keys = source_table["source"].to_numpy()
    packed = source_table["places"].combine_chunks()
    (sources, rows), (seed_groups, columns) = map(
        np.unique_inverse, (source_keys, source_table["circle"])
    )
    requests = askers["asked"].combine_chunks()
    offsets, requested_sources = from_list_array(requests.flatten().field("sources"))
    lookup_keys = np.searchsorted(sources, requested_sources) * len(seed_groups)
    lookup_keys += np.searchsorted(seed_groups, requests.flatten().field("circle"))[
        segment_ids(offsets)
    ]
    rows = np.searchsorted(rows * len(seed_groups) + columns, lookup_keys)
    composite_keys = np.sort(
        requests.value_parent_indices().to_numpy()[segment_ids(offsets)]
        * len(source_table)
        + rows
    )
    text_ids, rows = np.divmod(
        composite_keys[run_start_mask(composite_keys)], len(source_table)
    )

    bounds = find_run_offsets(text_ids)
    region_batches = []
    byte_offsets = sizes_to_offsets(np.diff(unpack_binary(packed, np.uint8)[0])[rows])[
        bounds[:-1]
    ]
    for start, end in pairwise(find_run_offsets(byte_offsets // BLOCK_BYTES).tolist()):
        batch = slice(bounds[start], bounds[end])
        batch_text_ids = text_ids[batch] - start
        batch_sources = source_keys[rows[batch]]
        pair_offsets = find_run_offsets(batch_text_ids, batch_sources)
        uncut_occurrences = unpack_binary(askers["places"][start:end], OCCURRENCE_DTYPE)
        offsets, source_occurrences = unpack_binary(
            packed.take(rows[batch]), SOURCE_OCCURRENCE_DTYPE
        )
        anchors = _iter_anchor_batches(
            *uncut_occurrences,
            batch_text_ids[pair_offsets[:-1]],
            offsets[pair_offsets],
            source_occurrences,
            config,
        )
        region_batches.append(
            _group_regions_by_text(
                anchors,
                pair_offsets,
                batch_text_ids,
                batch_sources,
                end - start,
                config,
            )
        )
    regions = pa.concat_arrays(region_batches)
    keys = askers["key"].take(regions.value_parent_indices())
    release_memory()
    return pa.Table.from_struct_array(regions.flatten()).add_column(0, "key", keys)


def _iter_anchor_batches(
    offsets: np.ndarray,
    places: np.ndarray,
    texts: np.ndarray,
    pair_offsets: np.ndarray,
    source_occurrences: np.ndarray,
    config: PassageSearchConfig,
) -> Iterator[np.ndarray]:
    """Yield the anchors of each document-source pair, in batches that never split a pair.

    Pair `i` matches the `places` of `texts[i]` against segment `i` of `source_occurrences`.
    """
    keys = salt_by_segment(places["hash"], offsets)
    key_order = np.argsort(keys)
    source_pairs = segment_ids(pair_offsets)
    seed_offsets = find_run_offsets(source_pairs, source_occurrences["hash"])
    seed_pairs = source_pairs[seed_offsets[:-1]]
    text_offsets = np.searchsorted(texts[seed_pairs], np.arange(len(offsets)))
    lookup_keys = salt_by_segment(
        source_occurrences["hash"][seed_offsets[:-1]], text_offsets
    )
    low, high = (
        np.searchsorted(keys[key_order], lookup_keys, side)
        for side in ("left", "right")
    )
    seeds, occurrence_indices = (
        segment_ids(sizes_to_offsets(high - low)),
        key_order[concat_ranges(low, high - low)],
    )

    order = np.argsort(seed_pairs[seeds] * len(places) + occurrence_indices)
    seeds, occurrence_indices = seeds[order], occurrence_indices[order]
    starts, lengths, to_cut = (
        places[name][occurrence_indices] for name in ("position", "length", "to_cut")
    )
    is_candidate = config.may_be_in_passage(
        find_run_offsets(seed_pairs[seeds]), starts, lengths, to_cut
    )
    is_candidate &= run_start_mask(seeds, starts)
    seeds, starts = seeds[is_candidate], starts[is_candidate]
    pairs = seed_pairs[seeds]
    source_seeds = segment_ids(seed_offsets)

    # A match starts a run unless the same seed precedes it in both texts; run ends are symmetric.
    boundaries = []
    doc_neighbours = _adjacent_seeds(pairs, starts, seeds, len(seed_offsets))
    source_neighbours = _adjacent_seeds(
        source_pairs,
        source_occurrences["position"],
        source_seeds,
        len(seed_offsets) + 1,
    )
    for doc_adjacent, source_adjacent in zip(doc_neighbours, source_neighbours):
        keys = source_seeds * (len(seed_offsets) + 2) + source_adjacent
        order, lookup_keys = (
            np.argsort(keys, kind="stable"),
            seeds * (len(seed_offsets) + 2) + doc_adjacent,
        )
        low, high = (
            np.searchsorted(keys[order], lookup_keys, side)
            for side in ("left", "right")
        )
        range_starts = np.column_stack([seed_offsets[seeds], high])
        sizes = np.column_stack([low, seed_offsets[seeds + 1]]) - range_starts
        boundaries.append((source_occurrences["position"][order], range_starts, sizes))

    def build_matches(
        batch: slice, positions: np.ndarray, range_starts: np.ndarray, sizes: np.ndarray
    ):
        rows = batch.start + segment_ids(sizes_to_offsets(sizes[batch].sum(axis=1)))
        source_indices = concat_ranges(
            range_starts[batch].ravel(), sizes[batch].ravel()
        )
        return _sort_by_diagonal(
            _seed_head_anchors(
                pairs[rows], starts[rows], positions[source_indices], config
            )
        )

    pair_bounds = find_run_offsets(pairs)
    match_offsets = sizes_to_offsets(sizes.sum(axis=1))[pair_bounds[:-1]]
    for start, end in pairwise(
        pair_bounds[find_run_offsets(match_offsets // _MATCHES_AT_ONCE)]
    ):
        start_matches, end_matches = (
            build_matches(slice(start, end), *boundary) for boundary in boundaries
        )
        start_matches[3] += end_matches[1] - start_matches[1]
        yield _merge_adjacent_anchors(start_matches)


def _adjacent_seeds(
    pairs: np.ndarray, positions: np.ndarray, seeds: np.ndarray, fill_value: int
) -> np.ndarray:
    """Return a seed one word before and after each occurrence, linking occurrences one-to-one."""
    global_positions = pairs * 2 * MAX_DISTANCE + positions
    order = np.lexsort((seeds, global_positions))
    ranks = concat_ranges(0, np.diff(find_run_offsets(global_positions[order])))
    stride = ranks.max(initial=0) + 1
    slots = global_positions[order] * stride + ranks
    next_indices = np.searchsorted(slots, slots + stride).clip(max=len(slots) - 1)
    has_next = slots[next_indices] == slots + stride
    predecessors = order[has_next]
    successors = order[next_indices[has_next]]
    neighbours = np.full((2, len(seeds)), fill_value)
    neighbours[0, successors], neighbours[1, predecessors] = (
        seeds[predecessors],
        seeds[successors],
    )
    return neighbours


def _seed_head_anchors(
    pairs: np.ndarray,
    starts: np.ndarray,
    source_starts: np.ndarray,
    config: PassageSearchConfig,
) -> np.ndarray:
    """Build anchors from matching seed heads: a row of pair ids, then one per `Anchor` field."""
    return np.stack(
        [pairs, starts, source_starts, np.full(len(pairs), config.head_words)]
    )


def _sort_by_diagonal(anchors: np.ndarray) -> np.ndarray:
    diagonals = anchors[0] * 2 * MAX_DISTANCE + anchors[2] - anchors[1]
    return anchors.take(np.lexsort((anchors[1], diagonals)), axis=1)


def _merge_adjacent_anchors(anchors: np.ndarray) -> np.ndarray:
    """Merge each pair's adjacent or overlapping anchors. Requires `_sort_by_diagonal` order."""
    starts = (
        np.cumsum(run_start_mask(anchors[0], anchors[2] - anchors[1]))
        * 2
        * MAX_DISTANCE
        + anchors[1]
    )
    ends = np.maximum.accumulate(starts + anchors[3])
    is_first = starts > np.append(0, ends[:-1])
    merged = anchors.compress(is_first, axis=1)
    merged[3] = ends[np.roll(is_first, -1)] - starts[is_first]
    return merged


def _group_regions_by_text(
    anchor_batches: Iterable[np.ndarray],
    pair_offsets: np.ndarray,
    texts: np.ndarray,
    sources: np.ndarray,
    size: int,
    config: PassageSearchConfig,
) -> pa.ListArray:
    """List the regions of each of `size` texts. Pair `i` is segment `i` of `texts` and `sources`."""
    region_batches, text_id_batches = [], []
    for anchors in chain(anchor_batches, [np.zeros((4, 0), np.int64)]):
        offsets, anchors = _split_into_regions(anchors, config.gap_cost)
        first_indices, (_, starts, source_starts, lengths) = offsets[
            :-1
        ], anchors.astype(np.int32)
        deltas = np.diff(anchors[1:], prepend=0)
        pair_starts = pair_offsets[anchors[0, first_indices]]
        deltas[:, first_indices] = anchors[1:, first_indices]
        regions = to_struct_array(
            source=sources[pair_starts],
            start=starts[first_indices],
            end=np.maximum.reduceat(starts + lengths, first_indices),
            source_start=np.minimum.reduceat(source_starts, first_indices),
            source_end=np.maximum.reduceat(source_starts + lengths, first_indices),
            anchors=pack_binary(
                offsets * len(deltas), deltas.T.astype(np.int32).ravel()
            ),
        )
        region_batches.append(regions)
        text_id_batches.append(texts[pair_starts])
    offsets = np.searchsorted(np.concatenate(text_id_batches), np.arange(size + 1))
    return to_list_array(offsets, pa.concat_arrays(region_batches))


def _split_into_regions(
    anchors: np.ndarray, gap_cost: float
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the anchors and split them at gaps whose cost exceeds the pair's total anchor score."""
    region_ids = anchors[0]
    pair_scores = np.bincount(anchors[0], anchors[3])
    for start_field in (2, 1):
        starts = region_ids * 2 * MAX_DISTANCE + anchors[start_field]
        order = np.argsort(starts, kind="stable")
        anchors = anchors.take(order, axis=1)
        starts = starts[order]
        gaps = starts - np.roll(np.maximum.accumulate(starts + anchors[3]), 1)
        region_ids = np.cumsum(
            run_start_mask(region_ids[order])
            | (gaps * gap_cost > pair_scores[anchors[0]] + 1)
        )
    return find_run_offsets(region_ids), anchors
