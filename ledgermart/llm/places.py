"""Find the occurrences of seeds shared between documents, and compute per-seed statistics.

There are two seeds per word, too many for one row each, so a document's occurrences are packed
into one binary value, sorted by position. Documents are grouped into small blocks, and each block
deduplicates its hashes before the shuffle, so frequent seeds do not cause skew.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, inline, struct

from ledgermart.llm.arrays import (
    run_start_mask,
    to_list_array,
    mix64,
    sizes_to_offsets,
    argsort_hashes,
    segment_ids,
    pack_binary,
    to_structured_array,
    find_run_offsets,
    to_struct_array,
    segment_sums,
    from_list_array,
    unpack_binary,
)
from ledgermart.llm.corpus import filter_keys
from ledgermart.llm.seeds import MAX_DISTANCE, PassageSearchConfig
from ledgermart.llm.tasks import apply_arrow_udf, release_memory

_SEED_DTYPE = np.dtype([("hash", "u8")])
SOURCE_OCCURRENCE_DTYPE = np.dtype([*_SEED_DTYPE.descr, ("position", "i4")])
_RAW_OCCURRENCE_DTYPE = np.dtype([*SOURCE_OCCURRENCE_DTYPE.descr, ("length", "i4")])

# A seed's first occurrence, occurrence count and document count (`holders`). Seeds with the same
# group id (`circle`) occur in the same set of documents.
_SEED_STATS_FIELDS = [
    ("source_position", "i4"),
    ("source", "i8"),
    ("occurrences", "i8"),
    ("holders", "i8"),
    ("circle", "i8"),
]
_SHARED_SEED_DTYPE = np.dtype([*_SEED_DTYPE.descr, *_SEED_STATS_FIELDS])
OCCURRENCE_DTYPE = np.dtype(
    [*_RAW_OCCURRENCE_DTYPE.descr, *_SEED_STATS_FIELDS, ("to_cut", "i4")]
)

_BUCKET_BYTES = 8 * 2**20
_MAX_TABLE_BITS = 22
_DOCUMENTS_SCHEMA = "key bigint, block bigint, places binary"


def find_repeated_seeds(
    documents: DataFrame,
    search: PassageSearchConfig,
    total_words: int,
    shard: int,
    num_shards: int,
) -> DataFrame:
    """For each `block` of hashed `words`, find its `seeds` in `shard` that occur in other blocks."""

    def get_distinct_seeds(block: pa.RecordBatch) -> np.ndarray:
        hashes = np.sort(
            search.seeds(*unpack_binary(block["words"], np.uint32), shard, num_shards)[
                0
            ]
        )
        return hashes[run_start_mask(hashes)].view(_SEED_DTYPE)

    def flag_duplicates(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return seeds, _is_in(seeds["hash"], _duplicate_hashes(seeds["hash"]))

    words = documents.select("block", "words")
    return _exchange_seeds(
        words,
        get_distinct_seeds,
        flag_duplicates,
        _SEED_DTYPE,
        2 * total_words // num_shards,
    )


def shared_places(
    documents: DataFrame, repeated: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Find shared seed occurrences with enough others nearby to be in a passage or its source."""

    def find_occurrences(block: pa.Table, responses: pa.Table) -> pa.Table:
        seeds = search.seeds(*unpack_binary(block["words"], np.uint32))
        cross_block = unpack_binary(responses["seeds"], np.uint64)[1]
        is_repeated = _is_in(
            seeds[0], np.append(cross_block, _duplicate_hashes(seeds[0]))
        )
        hashes, row_ids, positions, lengths = (field[is_repeated] for field in seeds)
        order = argsort_hashes(hashes)
        within_block = hashes[order][
            ~run_start_mask(hashes[order]) & run_start_mask(row_ids[order])
        ]
        shared = np.flatnonzero(_is_in(hashes, np.append(cross_block, within_block)))
        offsets = np.searchsorted(row_ids[shared], np.arange(len(block) + 1))
        occurrences = to_structured_array(
            _RAW_OCCURRENCE_DTYPE, hashes[shared], positions[shared], lengths[shared]
        )
        spans = occurrences["position"], occurrences["length"]
        keep_mask = search.may_be_in_passage(offsets, *spans, or_source=True)
        return _with_occurrences(
            block, sizes_to_offsets(keep_mask)[offsets], occurrences.compress(keep_mask)
        )

    blocks = documents.select("key", "block", "words").groupBy("block")
    return blocks.cogroup(repeated.groupBy("asker")).applyInArrow(
        find_occurrences, _DOCUMENTS_SCHEMA
    )


def compute_seed_stats(documents: DataFrame, total_bytes: int) -> DataFrame:
    """Compute statistics for each block's `seeds` that are still shared after `shared_places`."""

    def aggregate_block(block: pa.RecordBatch) -> np.ndarray:
        offsets, occurrences = unpack_binary(block["places"], _RAW_OCCURRENCE_DTYPE)
        keys = block["key"].to_numpy()[segment_ids(offsets)]
        seeds = to_structured_array(
            _SHARED_SEED_DTYPE,
            occurrences["hash"],
            occurrences["position"],
            keys,
            1,
            1,
            mix64(keys),
        )
        return _merged(seeds)

    def aggregate_bucket(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        merged = _merged(seeds)
        seeds = merged.take(np.searchsorted(merged["hash"], seeds["hash"]))
        return seeds, seeds["holders"] > 1

    return _exchange_seeds(
        documents,
        aggregate_block,
        aggregate_bucket,
        _SHARED_SEED_DTYPE,
        total_bytes // _RAW_OCCURRENCE_DTYPE.itemsize,
    )


def with_seed_stats(documents: DataFrame, seed_stats: DataFrame) -> DataFrame:
    """Inner-join occurrences to `seed_stats` by hash, producing `OCCURRENCE_DTYPE` records."""

    def join_stats(block: pa.Table, responses: pa.Table) -> pa.Table:
        offsets, occurrences = unpack_binary(block["places"], _RAW_OCCURRENCE_DTYPE)
        seeds = unpack_binary(responses["seeds"], _SHARED_SEED_DTYPE)[1]
        seed_indices = pc.index_in(
            occurrences["hash"].copy(), pa.array(seeds["hash"].copy())
        )
        is_matched = seed_indices.is_valid().to_numpy(zero_copy_only=False)
        occurrences, seeds = occurrences.compress(is_matched), seeds.take(
            seed_indices.drop_null().to_numpy()
        )
        fields = [occurrences[name] for name in _RAW_OCCURRENCE_DTYPE.names] + [
            seeds[name] for name, _ in _SEED_STATS_FIELDS
        ]
        return _with_occurrences(
            block,
            sizes_to_offsets(is_matched)[offsets],
            to_structured_array(OCCURRENCE_DTYPE, *fields, MAX_DISTANCE),
        )

    blocks = documents.groupBy("block")
    return blocks.cogroup(seed_stats.groupBy("asker")).applyInArrow(
        join_stats, _DOCUMENTS_SCHEMA
    )


def uncut_places(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Return occurrences outside their source document that `passages` do not fully cover.

    `to_cut` is set to the distance in words to the nearest passage. A document is dropped if each
    of its remaining seeds has no other occurrence besides the first.
    """

    def filter_uncovered(
        keys: pa.Array, packed: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        (span_offsets, starts), (_, ends) = from_list_array(starts), from_list_array(
            ends
        )
        starts, ends = (
            segment_ids(span_offsets) * 4 * MAX_DISTANCE + bound
            for bound in (starts, ends)
        )
        order = np.argsort(starts)
        starts = np.append(starts[order], len(keys) * 4 * MAX_DISTANCE)
        ends = np.append(-MAX_DISTANCE, np.maximum.accumulate(ends[order]))

        offsets, occurrences = unpack_binary(packed, OCCURRENCE_DTYPE)
        row_ids = segment_ids(offsets)
        seed_start = row_ids * 4 * MAX_DISTANCE + occurrences["position"]
        seed_end = seed_start + occurrences["length"]
        prev_end = ends[np.searchsorted(starts, seed_start, "right")]
        next_start = starts[np.searchsorted(starts, seed_start)]
        keep_mask = np.minimum(seed_end, next_start) > prev_end
        keep_mask &= occurrences["source"] != keys.to_numpy()[row_ids]
        keep_mask &= (
            segment_sums(keep_mask & (occurrences["occurrences"] > 2), offsets)[row_ids]
            > 0
        )
        remaining = occurrences.compress(keep_mask)
        remaining["to_cut"] = np.minimum(
            seed_start - prev_end, next_start - seed_end
        ).clip(max=MAX_DISTANCE)[keep_mask]
        offsets = sizes_to_offsets(keep_mask)[offsets]
        return to_list_array(
            sizes_to_offsets(np.diff(offsets) > 0),
            pack_binary(np.unique(offsets), remaining),
        )

    spans = passages.groupBy("key").agg(
        collect_list(struct("start", "end")).alias("cuts")
    )
    uncovered = apply_arrow_udf(
        filter_uncovered, "array<binary>", "key", "places", "cuts.start", "cuts.end"
    )
    with_spans = documents.join(spans, "key", "left")
    return with_spans.select("key", "block", explode(uncovered).alias("places"))


def explode_seed_groups(documents: DataFrame) -> DataFrame:
    """Return a row per document and seed group, with hash-sorted `SOURCE_OCCURRENCE_DTYPE` records."""

    def split_by_group(packed: pa.Array) -> pa.Array:
        offsets, occurrences = unpack_binary(packed, OCCURRENCE_DTYPE)
        row_ids = segment_ids(offsets)
        occurrences = occurrences.take(
            np.lexsort((occurrences["hash"], occurrences["circle"], row_ids))
        )
        is_distinct = run_start_mask(
            row_ids, occurrences["hash"], occurrences["position"]
        )
        row_ids = row_ids[is_distinct]
        occurrences = occurrences.compress(is_distinct)
        run_offsets = find_run_offsets(row_ids, occurrences["circle"])
        run_starts = run_offsets[:-1]
        groups = to_struct_array(
            circle=occurrences["circle"][run_starts],
            holders=occurrences["holders"][run_starts],
            first=np.minimum.reduceat(occurrences["position"], run_starts),
            last=np.maximum.reduceat(occurrences["position"], run_starts),
            places=pack_binary(
                run_offsets,
                to_structured_array(
                    SOURCE_OCCURRENCE_DTYPE,
                    occurrences["hash"],
                    occurrences["position"],
                ),
            ),
        )
        return to_list_array(
            np.searchsorted(row_ids[run_starts], np.arange(len(offsets))), groups
        )

    fields = "circle: bigint, holders: bigint, first: int, last: int, places: binary"
    groups = apply_arrow_udf(split_by_group, f"array<struct<{fields}>>", "places")
    return documents.select("key", "block", inline(groups))


def filter_seed_groups(
    groups: DataFrame, group_ids: DataFrame, column: str = "circle"
) -> DataFrame:
    """Keep the `groups` listed in `column` of `group_ids`, filtering before any shuffle."""
    renames = {"key": "circle", "circle": "key"}
    rekeyed = groups.toDF(*(renames.get(name, name) for name in groups.columns))
    keys = group_ids.select(col(column).alias("key")).distinct()
    return (
        filter_keys(rekeyed, keys, "semi").select(rekeyed.columns).toDF(*groups.columns)
    )


def _exchange_seeds(
    documents: DataFrame,
    map_block: Callable[[pa.RecordBatch], np.ndarray],
    reduce_bucket: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    dtype: np.dtype,
    max_seeds: int,
) -> DataFrame:
    """Shuffle seeds into hash buckets, and key the results by originating block (`asker`).

    `map_block` returns a block's seeds sorted by hash. `reduce_bucket` takes a bucket's seeds and
    returns one record per seed, plus a mask of the records to send back.
    """
    num_buckets = max_seeds * dtype.itemsize // _BUCKET_BYTES + 1

    def partition_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            for start, end in pairwise(find_run_offsets(block_ids).tolist()):
                seeds = map_block(batch[start:end])
                bucket_ids = ((seeds["hash"] >> 32) * num_buckets >> 32).astype(
                    np.int64
                )
                run_offsets = find_run_offsets(bucket_ids)
                origin_blocks = np.full(len(run_offsets) - 1, block_ids[start])
                rows = to_struct_array(
                    bucket=bucket_ids[run_offsets[:-1]],
                    asker=origin_blocks,
                    seeds=pack_binary(run_offsets, seeds),
                )
                yield pa.RecordBatch.from_struct_array(rows)
        release_memory()

    def process_bucket(bucket: pa.Table) -> pa.Table:
        offsets, seeds = unpack_binary(bucket["seeds"], dtype)
        seeds, keep_mask = reduce_bucket(seeds)
        offsets = sizes_to_offsets(keep_mask)[offsets]
        rows = pa.table(
            {
                "asker": bucket["asker"],
                "seeds": pack_binary(offsets, seeds.compress(keep_mask)),
            }
        )
        release_memory()
        return rows.filter(np.diff(offsets) > 0)

    requests = documents.mapInArrow(
        partition_seeds, "bucket bigint, asker bigint, seeds binary"
    )
    return requests.groupBy("bucket").applyInArrow(
        process_bucket, "asker bigint, seeds binary"
    )


def _merged(seeds: np.ndarray) -> np.ndarray:
    """Aggregate to one record per hash, sorted by hash, with its first occurrence and totals.

    For each hash, records from the same source must be contiguous and sorted by position.
    """
    seeds = seeds.take(argsort_hashes(seeds["hash"]))
    seeds["holders"] *= run_start_mask(seeds["hash"], seeds["source"])
    run_offsets = find_run_offsets(seeds["hash"])
    run_starts = run_offsets[:-1]
    sources = seeds["source"]
    earliest = np.flatnonzero(
        sources == np.minimum.reduceat(sources, run_starts)[segment_ids(run_offsets)]
    )
    merged = seeds.take(earliest[run_start_mask(seeds["hash"][earliest])])
    for name in ("occurrences", "holders", "circle"):
        merged[name] = np.add.reduceat(seeds[name], run_starts)
    return merged


def _with_occurrences(
    block: pa.Table, offsets: np.ndarray, occurrences: np.ndarray
) -> pa.Table:
    rows = block.select(["key", "block"]).append_column(
        "places", pack_binary(offsets, occurrences)
    )
    release_memory()
    return rows.filter(np.diff(offsets) > 0)


def _duplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return sorted_hashes[~run_start_mask(sorted_hashes)]


def _is_in(hashes: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return a mask of the `hashes` in `value_set`. A high-bit prefilter rejects most misses."""
    bits = min(len(value_set).bit_length() + 3, _MAX_TABLE_BITS)
    has_prefix = np.zeros(2**bits, bool)
    has_prefix[(value_set >> 64 - bits).view(np.int64)] = True
    is_member = has_prefix[(hashes >> 64 - bits).view(np.int64)]
    is_member[is_member] = pc.is_in(hashes[is_member], pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )
    return is_member
