"""Find the earliest documents containing a pair of seed groups, at least one of which is common.

Near-duplicates each contain hundreds of common seed groups, far too many to emit one row per
document and pair. The documents of a seed group are therefore split into chunks by key order, and
pairs are generated only within a task. Each chunk counts its documents per pair. These counts
identify the chunks with the earliest documents, and only those chunks are queried for document
keys. Pairs are shuffled as packed binary buckets.

In column names, `circle` is a seed group, `companion` is a seed group that occurs near it,
`holders` refers to the documents containing a group or pair, and `askers` to the query documents
requesting sources for it.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
)

from ledgermart.llm.arrays import (
    iter_range_batches,
    to_list_array,
    mix64,
    count_in_segments,
    sizes_to_offsets,
    segment_ids,
    pack_binary,
    concat_ranges,
    to_structured_array,
    find_run_offsets,
    segment_sums,
    unpack_binary,
)
from ledgermart.llm.corpus import filter_keys
from ledgermart.llm.places import filter_seed_groups
from ledgermart.llm.seeds import PassageSearchConfig
from ledgermart.llm.tasks import release_memory
from ledgermart.operators.ordering import add_row_numbers
from ledgermart.operators.sets import union_all
from ledgermart.operators.skew import skewed_join
from ledgermart.sources.scratch import materialize, materialize_with_aggregates

_HOLDERS_PER_CHUNK = 512

# A seed group's pairs are spread over one bucket per this many chunks of its documents.
_CHUNKS_PER_BUCKET = 8

# A chunk's requests are split into groups above these limits. Requesters count once per seed group.
_ASKERS_PER_GROUP = 8192
_REQUEST_BYTES_PER_GROUP = 4 * 2**20

_SPAN_DTYPE = np.dtype([("circle", "i8"), ("first", "i4"), ("last", "i4")])

# Both `uncut_*` positions are -1 if the document has no remaining occurrence of the seed group.
_QUERY_SPAN_DTYPE = np.dtype(
    [*_SPAN_DTYPE.descr, ("uncut_first", "i4"), ("uncut_last", "i4"), ("spread", "i4")]
)

# `askers` is a count. The requester keys are concatenated in pair order in a separate binary value.
_PAIR_DTYPE = np.dtype(
    [("circle", "i8"), ("companion", "i8"), ("askers", "i4"), ("holders", "i4")]
)
_REQUEST_DTYPE = np.dtype([*_PAIR_DTYPE.descr[:-1], ("room", "i4")])

_MEMBERS_SCHEMA = "is_common boolean, first_holder bigint, key bigint, circles binary, companions binary"
_PAIRS_SCHEMA = "bucket bigint, chunk bigint, pairs binary, askers binary"
_REQUESTS_SCHEMA = (
    "chunk bigint, origin bigint, load bigint, pairs binary, askers binary"
)
SOURCE_LISTS_SCHEMA = (
    "key bigint, sources array<bigint>, circle bigint, has_more boolean"
)


def find_sources_by_pair_counts(
    query_spans: DataFrame,
    seed_groups: DataFrame,
    is_common: Column,
    max_sources: int,
    config: PassageSearchConfig,
) -> DataFrame | None:
    """Return the `build_source_lists` rows for pairs that include a common seed group.

    Returns None if no seed group in `query_spans` can be part of such a pair.
    """
    spans = seed_groups.select(
        "key", "block", *_SPAN_DTYPE.names, is_common.alias("is_common")
    )
    keys = spans.where("is_common").select("key").distinct()
    common_group_docs, (count,) = materialize_with_aggregates(keys, F.count("*"))
    if not count:
        return None
    query_spans, spans = (
        filter_keys(df, common_group_docs, "semi") for df in (query_spans, spans)
    )
    postings, (count,) = materialize_with_aggregates(
        filter_seed_groups(spans, query_spans).select("key", "block", "circle"),
        F.count("*"),
    )
    if not count:
        return None
    chunks, count = _build_chunks(query_spans, postings, spans, config)
    pairs = chunks.groupBy("chunk").applyInArrow(
        lambda chunk: _count_pairs(chunk, count, config), _PAIRS_SCHEMA
    )
    buckets = pairs.groupBy("bucket")
    requests = materialize(
        buckets.applyInArrow(
            lambda bucket: _build_requests(bucket, max_sources), _REQUESTS_SCHEMA
        )
    )

    splits_by_size = (
        F.sum(length("pairs") + length("askers")) / _REQUEST_BYTES_PER_GROUP
    )
    splits_by_load = ceil(greatest(F.sum("load") / _ASKERS_PER_GROUP, splits_by_size))
    n_splits = least(splits_by_load, F.max("origin") - F.min("origin") + 1).alias(
        "shares"
    )
    split_counts = materialize(requests.groupBy("chunk").agg(n_splits))
    # Requests and chunks take many times their stored size in memory, so neither is broadcast.
    salted_requests = requests.join(broadcast(split_counts), "chunk")
    salted_requests = salted_requests.withColumn("share", pmod("origin", "shares"))
    salts = split_counts.select("chunk", explode(sequence(lit(0), col("shares") - 1)))
    salted_chunks = chunks.join(broadcast(salts.toDF("chunk", "share")), "chunk")
    cogrouped = salted_chunks.groupBy("chunk", "share").cogroup(
        salted_requests.groupBy("chunk", "share")
    )
    return cogrouped.applyInArrow(
        lambda chunk, batch: _answer_requests(chunk, batch, config), SOURCE_LISTS_SCHEMA
    )


def _build_chunks(
    query_spans: DataFrame,
    postings: DataFrame,
    spans: DataFrame,
    config: PassageSearchConfig,
) -> tuple[DataFrame, int]:
    """Return the materialized, chunked `postings` with their `companions`, and the chunk count.

    Seed groups with the same `first_holder` share chunks, so a near-duplicate appears in only a
    few. Seed groups that occur in no query document are excluded from the companions.
    """
    bucket_count = ceil(F.count("*") / (_HOLDERS_PER_CHUNK * _CHUNKS_PER_BUCKET)).alias(
        "spread"
    )
    group_stats = materialize(
        postings.groupBy("circle").agg(F.min("key").alias("first_holder"), bucket_count)
    )
    requester_spans = filter_keys(spans, query_spans.select("key").distinct(), "semi")
    spans = filter_seed_groups(
        spans, materialize(requester_spans.select("circle").distinct())
    )
    spans = filter_keys(spans, postings.select("key").distinct(), "semi")

    key_cols = "key", "block", "circle"
    query_bounds = query_spans.select(*key_cols, "first", "last").toDF(
        *key_cols, "uncut_first", "uncut_last"
    )
    annotations = union_all(
        [skewed_join(postings, group_stats, ["circle"]), query_bounds]
    )
    blocks = spans.groupBy("block").cogroup(annotations.groupBy("block"))
    members, (count,) = materialize_with_aggregates(
        blocks.applyInArrow(
            lambda left, right: _build_chunk_rows(left, right, config), _MEMBERS_SCHEMA
        ),
        F.count("*"),
    )
    numbered = add_row_numbers(members, ["is_common", "first_holder", "key"], "number")
    chunk = floor(col("number") / _HOLDERS_PER_CHUNK).alias("chunk")
    return (
        numbered.select(chunk, "key", "circles", "companions"),
        count // _HOLDERS_PER_CHUNK + 1,
    )


def _build_chunk_rows(
    block: pa.Table, annotations: pa.Table, config: PassageSearchConfig
) -> pa.Table:
    """Build one block's rows for `_build_chunks`. Rare seed groups get only common companions."""
    group_cols = ["key", "is_common", "first_holder"]
    for value_cols in (("first_holder", "spread"), ("uncut_first", "uncut_last")):
        lookup = annotations.filter(annotations[value_cols[0]].is_valid()).select(
            ["key", "circle", *value_cols]
        )
        block = block.join(lookup, ["key", "circle"], use_threads=False)
    block = block.sort_by([(name, "ascending") for name in (*group_cols, "circle")])
    postings = block.filter(block["first_holder"].is_valid())
    spans = to_structured_array(
        _SPAN_DTYPE, *(block[name].to_numpy() for name in _SPAN_DTYPE.names)
    )
    query_spans = to_structured_array(
        _QUERY_SPAN_DTYPE,
        *(postings[name].fill_null(-1).to_numpy() for name in _QUERY_SPAN_DTYPE.names),
    )
    runs = find_run_offsets(*(postings[name].to_numpy() for name in group_cols))
    members = postings.select(group_cols).take(runs[:-1])

    keys = block["key"].to_numpy()
    is_common = block["is_common"].to_numpy()
    low, high = (
        np.searchsorted(keys, members["key"], side) for side in ("left", "right")
    )
    earliest = np.minimum.reduceat(query_spans["first"], runs[:-1])
    latest = np.maximum.reduceat(query_spans["last"], runs[:-1])
    member_is_common = members["is_common"].to_numpy()
    parts = [np.zeros((2, 0), np.int64)]
    for rows, span_idx in iter_range_batches(low, high - low):
        gap = np.maximum(
            spans["first"][span_idx] - latest[rows],
            earliest[rows] - spans["last"][span_idx],
        )
        is_companion = (gap <= 2 * config.companion_reach) & (
            member_is_common[rows] | is_common[span_idx]
        )
        parts.append(np.stack([rows[is_companion], span_idx[is_companion]]))
    rows, span_idx = np.hstack(parts)
    offsets = np.searchsorted(rows, np.arange(len(runs)))
    members = members.append_column("circles", pack_binary(runs, query_spans))
    members = members.append_column(
        "companions", pack_binary(offsets, spans.take(span_idx))
    )
    release_memory()
    return members.filter(np.diff(offsets) > 0)


def _count_pairs(
    chunk: pa.Table, n_buckets: int, config: PassageSearchConfig
) -> pa.Table:
    """Count the chunk's documents containing each pair, and list those that request it."""
    offsets, seed_groups, firsts, lasts, query_firsts, query_lasts, bucket_counts = (
        _fields(chunk, "circles")
    )
    companion_offsets, companions, companion_firsts, companion_lasts = _fields(
        chunk, "companions"
    )
    (seed_groups, group_ids), (companions, companion_ids) = map(
        np.unique_inverse, (seed_groups, companions)
    )
    order = np.argsort(group_ids, kind="stable")
    reach = config.companion_reach
    doc_idx = segment_ids(offsets)[order]
    keys = chunk["key"].to_numpy()[segment_ids(offsets)]

    parts = []
    for rows, span_idx in iter_range_batches(
        companion_offsets[doc_idx], np.diff(companion_offsets)[doc_idx]
    ):
        rows = order[rows]
        gap = np.maximum(
            companion_firsts[span_idx] - lasts[rows],
            firsts[rows] - companion_lasts[span_idx],
        )
        pair_codes = group_ids[rows] * len(companions) + companion_ids[span_idx]
        batch_counts = np.unique_counts(pair_codes[gap <= 2 * reach])
        query_idx = np.flatnonzero(query_firsts[rows] >= 0)
        rows = rows[query_idx]
        span_idx = span_idx[query_idx]
        pair_codes = pair_codes[query_idx]
        ahead = companion_lasts[span_idx] - query_firsts[rows]
        behind = query_lasts[rows] - companion_firsts[span_idx]
        in_range = np.maximum(ahead, behind) >= config.companion_distance
        in_range &= np.minimum(ahead, behind) >= -reach
        parts.append((*batch_counts, pair_codes[in_range], keys[rows[in_range]]))

    pair_codes, counts, requested, requesters = map(np.concatenate, zip(*parts))
    pair_codes, pair_ids = np.unique_inverse(pair_codes)
    requested = np.searchsorted(pair_codes, requested)
    buckets_per_group = np.zeros(len(seed_groups), np.int64)
    buckets_per_group[group_ids] = bucket_counts
    group_ids, companion_ids = np.divmod(pair_codes, len(companions))
    totals = np.bincount(requested, minlength=len(pair_codes)), np.bincount(
        pair_ids, counts
    )
    pairs = to_structured_array(
        _PAIR_DTYPE, seed_groups[group_ids], companions[companion_ids], *totals
    )
    requesters = requesters[np.argsort(requested, kind="stable")]

    buckets = (
        seed_groups[group_ids] % n_buckets
        + companions[companion_ids] % buckets_per_group[group_ids]
    ) % n_buckets
    order = np.argsort(buckets, kind="stable")
    runs, (offsets, requesters) = find_run_offsets(buckets[order]), _select_requesters(
        order, pairs, requesters
    )
    release_memory()
    return pa.table(
        {
            "bucket": buckets[order[runs[:-1]]],
            "chunk": np.full(len(runs) - 1, chunk["chunk"][0].as_py()),
            "pairs": pack_binary(runs, pairs.take(order)),
            "askers": pack_binary(offsets[runs], requesters),
        }
    )


def _build_requests(bucket: pa.Table, max_sources: int) -> pa.Table:
    """Build the pair requests from each `origin` chunk to each `chunk` at or before it.

    A pair is requested only while its remaining quota (`room`) out of `max_sources` is positive.
    """
    bucket = bucket.sort_by("chunk")
    offsets, pairs = unpack_binary(bucket["pairs"], _PAIR_DTYPE)
    chunks = bucket["chunk"].to_numpy()[segment_ids(offsets)]
    order = np.lexsort((pairs["companion"], pairs["circle"]))
    runs = find_run_offsets(pairs["circle"][order], pairs["companion"][order])
    cumulative_docs = sizes_to_offsets(pairs["holders"][order])
    pair_ids = segment_ids(runs)
    quotas = max_sources - (cumulative_docs[:-1] - cumulative_docs[runs[pair_ids]])

    origins = np.flatnonzero(pairs["askers"][order])
    run_starts = runs[pair_ids[origins]]
    sizes = np.minimum(
        segment_sums(quotas > 0, runs)[pair_ids[origins]], origins - run_starts + 1
    )
    origins, targets = order[origins.repeat(sizes)], concat_ranges(run_starts, sizes)
    route_order = np.lexsort((chunks[origins], chunks[order[targets]]))
    origins, quotas, targets = (
        origins[route_order],
        quotas[targets[route_order]],
        order[targets[route_order]],
    )

    fields = [pairs[name][origins] for name in _REQUEST_DTYPE.names[:-1]]
    requests = to_structured_array(
        _REQUEST_DTYPE, *fields, quotas.clip(max=np.iinfo(np.int32).max)
    )
    offsets, requesters = _select_requesters(
        origins, pairs, unpack_binary(bucket["askers"], np.int64)[1]
    )
    runs = find_run_offsets(chunks[targets], chunks[origins])
    _, is_new = count_in_segments(
        mix64(requesters + requests["circle"][segment_ids(offsets)]), offsets[runs]
    )
    release_memory()
    return pa.table(
        {
            "chunk": chunks[targets[runs[:-1]]],
            "origin": chunks[origins[runs[:-1]]],
            "load": segment_sums(is_new, offsets[runs]),
            "pairs": pack_binary(runs, requests),
            "askers": pack_binary(offsets[runs], requesters),
        }
    )


def _select_requesters(
    pair_idx: np.ndarray, pairs: np.ndarray, requesters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and keys of the `requesters` that belong to the pairs at `pair_idx`."""
    sizes = pairs["askers"][pair_idx]
    return (
        sizes_to_offsets(sizes),
        requesters[concat_ranges(sizes_to_offsets(pairs["askers"])[pair_idx], sizes)],
    )


def _answer_requests(
    chunk: pa.Table, request_batch: pa.Table, config: PassageSearchConfig
) -> pa.Table:
    """List the chunk's earlier documents per requester and seed group, within each pair's quota."""
    chunk = chunk.sort_by("key")
    requests = unpack_binary(request_batch["pairs"], _REQUEST_DTYPE)[1]
    keys = chunk["key"].to_numpy()
    quotas = requests["room"]
    matches = _first_rows_per_pair(chunk, requests, config)
    requesters = unpack_binary(request_batch["askers"], np.int64)[1]
    pairs = segment_ids(sizes_to_offsets(requests["askers"]))
    seed_groups = requests["circle"][pairs]
    low = np.searchsorted(matches, pairs * len(keys))
    sizes = (
        np.searchsorted(matches, pairs * len(keys) + np.searchsorted(keys, requesters))
        - low
    )

    order = np.lexsort((seed_groups, requesters))
    order = order[sizes[order] > 0]
    runs = find_run_offsets(requesters[order], seed_groups[order])
    output_rows = segment_ids(runs)
    first_idx = order[runs[:-1]]
    doc_idx = matches % len(keys)
    is_source = np.zeros((len(first_idx), len(keys)), bool)
    has_more = np.zeros(len(first_idx), bool)
    has_more[output_rows[(sizes == quotas[pairs])[order]]] = True
    for rows, match_idx in iter_range_batches(low[order], sizes[order]):
        is_source[output_rows[rows], doc_idx[match_idx]] = True
    source_idx = np.flatnonzero(is_source)
    offsets = np.searchsorted(source_idx, np.arange(len(runs)) * len(keys))
    columns = (
        requesters[first_idx],
        to_list_array(offsets, keys[source_idx % len(keys)]),
        seed_groups[first_idx],
        has_more,
    )
    release_memory()
    return pa.table(list(columns), ["key", "sources", "circle", "has_more"])


def _first_rows_per_pair(
    chunk: pa.Table, requests: np.ndarray, config: PassageSearchConfig
) -> np.ndarray:
    """Return the first `room` rows containing each pair, as sorted `request * len(chunk) + row`."""
    sides, list_bases, n_lists = [], [], 0
    for name in ("circle", "companion"):
        offsets, seed_groups, firsts, lasts, *_ = _fields(chunk, f"{name}s")
        encoded = pa.array(seed_groups).dictionary_encode()
        list_ids = encoded.indices.to_numpy().astype(np.int64) + n_lists
        sides.append((list_ids * len(chunk) + segment_ids(offsets), firsts, lasts))
        requested_ids = pc.index_in(requests[name].copy(), encoded.dictionary)
        list_bases.append(
            (requested_ids.to_numpy().astype(np.int64) + n_lists) * len(chunk)
        )
        n_lists += len(encoded.dictionary)
    codes, firsts, lasts = map(np.concatenate, zip(*sides))
    order = np.argsort(codes)
    list_bases = np.stack(list_bases)
    codes = codes[order]
    firsts = firsts[order]
    lasts = lasts[order]

    starts = np.searchsorted(codes, list_bases)
    sizes = np.searchsorted(codes, list_bases + len(chunk)) - starts
    shorter_side = sizes.argmin(axis=0)
    quotas = requests["room"]
    longer_bases = np.choose(1 - shorter_side, list_bases)
    doc_idx = codes % len(chunk)
    matches = [codes[:0]]
    for pairs, probe_idx in iter_range_batches(
        np.choose(shorter_side, starts), sizes.min(axis=0)
    ):
        target_codes = longer_bases[pairs] + doc_idx[probe_idx]
        match_idx = np.searchsorted(codes, target_codes).clip(max=len(codes) - 1)
        gap = np.maximum(
            firsts[probe_idx] - lasts[match_idx], firsts[match_idx] - lasts[probe_idx]
        )
        has_pair = (codes[match_idx] == target_codes) & (
            gap <= 2 * config.companion_reach
        )
        pairs = pairs[has_pair]
        probe_idx = probe_idx[has_pair]
        within_quota = (
            concat_ranges(1, np.diff(find_run_offsets(pairs))) <= quotas[pairs]
        )
        matches.append(
            pairs[within_quota] * len(chunk) + doc_idx[probe_idx[within_quota]]
        )
    return np.concatenate(matches)


def _fields(chunk: pa.Table, column: str) -> list[np.ndarray]:
    """Unpack a chunk's `circles` or `companions` column into offsets and one array per field."""
    offsets, spans = unpack_binary(
        chunk[column], _QUERY_SPAN_DTYPE if column == "circles" else _SPAN_DTYPE
    )
    return [offsets, *(spans[name].copy() for name in spans.dtype.names)]
