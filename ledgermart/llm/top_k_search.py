"""Exact top-k search by integer inner product, with MaxScore (Turtle and Flood, 1995).

A vector is a map from terms to signed weights. An inverted index is built for each item shard.
Once a query has k results, the terms whose upper bounds sum to less than the k-th score are
non-essential: no item can enter the top k on those terms alone. Only the essential terms' posting
lists are traversed; the non-essential ones are probed while a candidate can still reach the top k.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgermart.llm.arrays import run_start_mask, segment_ids, from_list_array
from ledgermart.llm.tasks import prepare_workers
from ledgermart.operators.ordering import first_per_key
from ledgermart.operators.skew import get_parallelism

_MAX_TASKS = 200_000
_INT64_MIN = np.iinfo(np.int64).min

# Segment sizes grow geometrically, so a small first segment sets the pruning threshold cheaply.
_INITIAL_SEGMENT_SIZE = 512
_SEGMENT_GROWTH = 8


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize a dense embedding into a map from index `i` to the weight floor(scale * x).

    Returns null if the embedding is null or contains a null or non-finite component.
    """
    values = transform(embedding, lambda x: x.cast("double"))
    is_valid = forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    entries = transform(values, lambda x, i: struct(i.cast("bigint"), floor(x * scale)))
    return when(is_valid, map_from_entries(entries))


def find_top_k_matches(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    skip_own_id: bool = False,
    items_per_shard: int = 32_768,
    queries_per_block: int = 16_384,
) -> DataFrame:
    """Return the top `k` items per query as `query_id`, 1-based `rank`, `item_id` and `score`.

    Both inputs have an integer `id` and a `vector`. Each query block is searched against each item
    shard in a task of bounded size, and the per-shard results are merged. Ties are broken by the
    smaller id, and an item that shares no term with a query scores 0.

    Rows with a null id or vector are dropped, and null weights are treated as 0. Duplicate items
    are retained; queries are deduplicated by id, keeping the vector that sorts first. Other
    columns are ignored. The job fails if the weights could overflow a 64-bit score.
    """
    queries = first_per_key(
        _prepare_vectors(queries), ["id"], [col("terms"), col("weights")]
    )
    items = _prepare_vectors(items)
    num_blocks = max(ceil(queries.count() / queries_per_block), 1)
    num_shards = max(
        ceil(items.count() / items_per_shard), ceil(get_parallelism(items) / num_blocks)
    )
    num_tasks = min(num_blocks * num_shards, _MAX_TASKS)

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        # Hashing the input partition ID spreads heavily duplicated rows and is stable on retry.
        bucket_id = pmod(xxhash64(*df.columns, spark_partition_id()), lit(num_buckets))
        replica_id = explode(sequence(lit(0).cast("bigint"), lit(num_replicas - 1)))
        is_query = lit(bucket_col == "block").alias("is_query")
        return df.select(
            "*", is_query, bucket_id.alias(bucket_col), replica_id.alias(replica_col)
        )

    def search_group(group: pa.Table) -> pa.Table:
        query_block = group.filter(group["is_query"])
        shard = group.filter(pc.invert(group["is_query"]))
        return _search_shard(query_block, shard, k, skip_own_id)

    prepare_workers(items.sparkSession)
    matches = (
        bucket_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .unionByName(
            bucket_and_replicate(items, "shard", num_shards, "block", num_blocks)
        )
        .withColumn(
            "task", ((col("block") * num_shards + col("shard")) % num_tasks).cast("int")
        )
        .repartitionById(num_tasks, "task")
        .groupBy("task", "block", "shard")
        .applyInArrow(search_group, "query_id bigint, item_id bigint, score bigint")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "item_id")
    ranked_df = matches.withColumn("rank", row_number().over(rank_window))
    return ranked_df.where(col("rank") <= k).select(
        "query_id", "rank", "item_id", "score"
    )


class InvertedIndex:
    """An inverted index mapping each term to a sorted posting list of row indices and weights."""

    def __init__(self, items: pa.Table) -> None:
        self._ids = items["id"].to_numpy()
        offsets, terms, weights = _to_csr_arrays(items)
        order = np.argsort(terms, kind="stable")
        self._rows = segment_ids(offsets)[order]
        self._weights = weights[order]
        starts = np.flatnonzero(run_start_mask(terms[order]))
        self._terms = terms[order[starts]]
        self._offsets = [*starts.tolist(), len(order)]
        self._highest = np.maximum.reduceat(self._weights, starts)
        self._lowest = np.minimum.reduceat(self._weights, starts)

    def reaching(
        self, terms: np.ndarray, weights: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of all items that score at least `threshold` for a query."""
        _, query_indices, term_indices = np.intersect1d(
            terms, self._terms, True, return_indices=True
        )
        weights = weights[query_indices]
        upper_bounds = self._bounds(term_indices, weights)
        order = np.argsort(upper_bounds, kind="stable")
        term_indices = term_indices[order].tolist()
        weights = weights[order].tolist()
        cumulative_bounds = np.cumsum(upper_bounds[order])
        num_non_essential = int(np.searchsorted(cumulative_bounds, threshold, "left"))

        scores = np.zeros(len(self._ids), np.int64)
        is_candidate = np.full(len(self._ids), threshold <= 0)
        for term_index, weight in zip(
            term_indices[num_non_essential:], weights[num_non_essential:]
        ):
            rows, item_weights = self._postings(term_index)
            rows = slice(None) if len(rows) == len(scores) else rows
            scores[rows] += weight * item_weights
            is_candidate[rows] = True

        candidates = np.flatnonzero(is_candidate)
        scores = scores[candidates]
        for i in reversed(range(num_non_essential)):
            is_competitive = scores + cumulative_bounds[i] >= threshold
            candidates = candidates[is_competitive]
            scores = scores[is_competitive]
            if not len(candidates):
                break
            scores += weights[i] * self._probe(term_indices[i], candidates)
        return self._ids[candidates[scores >= threshold]], scores[scores >= threshold]

    def _bounds(self, term_indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return each term's score upper bound, which is at least 0 as an item may lack the term."""
        extremes = np.stack([self._lowest[term_indices], self._highest[term_indices]])
        if (
            np.abs(extremes * weights.astype(float)).max(axis=0, initial=0).sum()
            >= 2.0**63
        ):
            raise OverflowError("scores could exceed 64 bits; use smaller weights")
        return (extremes * weights).max(axis=0, initial=0)

    def _postings(self, term_index: int) -> tuple[np.ndarray, np.ndarray]:
        start, end = self._offsets[term_index : term_index + 2]
        return self._rows[start:end], self._weights[start:end]

    def _probe(self, term_index: int, candidates: np.ndarray) -> np.ndarray:
        rows, weights = self._postings(term_index)
        if len(rows) == len(self._ids):
            return weights[candidates]
        positions = np.minimum(np.searchsorted(rows, candidates), len(rows) - 1)
        return np.where(rows[positions] == candidates, weights[positions], 0)


def _search_shard(
    queries: pa.Table, items: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    segments = []
    start = 0
    size = _INITIAL_SEGMENT_SIZE
    while start < len(items):
        segments.append(InvertedIndex(items.slice(start, size)))
        start, size = start + size, size * _SEGMENT_GROWTH

    offsets, terms, weights = _to_csr_arrays(queries)
    results = [np.empty((3, 0), np.int64)]
    for query_id, start, end in zip(queries["id"].to_pylist(), offsets, offsets[1:]):
        top_k = np.empty((2, 0), np.int64)
        for segment in segments:
            threshold = top_k[1, -1] if top_k.shape[1] == k else _INT64_MIN
            hits = np.stack(
                segment.reaching(terms[start:end], weights[start:end], threshold)
            )
            top_k = np.hstack(
                [top_k, hits[:, hits[0] != query_id] if skip_own_id else hits]
            )
            top_k = top_k[:, np.lexsort((top_k[0], -top_k[1]))[:k]]
        results.append(np.vstack([np.full(top_k.shape[1], query_id), top_k]))
    return pa.table(list(np.hstack(results)), ["query_id", "item_id", "score"])


def _prepare_vectors(df: DataFrame) -> DataFrame:
    weights = transform(map_values("vector"), lambda weight: coalesce(weight, lit(0)))
    return df.where(isnotnull("id") & isnotnull("vector")).select(
        col("id").cast("bigint"),
        map_keys("vector").cast("array<bigint>").alias("terms"),
        weights.cast("array<bigint>").alias("weights"),
    )


def _to_csr_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    offsets, terms = from_list_array(table["terms"].combine_chunks())
    return offsets, terms, from_list_array(table["weights"].combine_chunks())[1]
