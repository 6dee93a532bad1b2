"""Find additional candidate source documents for seeds that have not been removed yet.

A true source also contains a second (companion) seed of the passage some distance away. Requiring
both loses no matches and avoids comparing documents that share only a boilerplate phrase.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    pmod,
    sort_array,
    struct,
)

from ledgermart.llm.arrays import (
    iter_range_batches,
    to_list_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    find_run_offsets,
    from_list_array,
)
from ledgermart.llm.corpus import filter_keys
from ledgermart.llm.crowds import SOURCE_LISTS_SCHEMA, find_sources_by_pair_counts
from ledgermart.llm.places import filter_seed_groups
from ledgermart.llm.seeds import PassageSearchConfig
from ledgermart.llm.tasks import release_memory
from ledgermart.operators.sets import union_all
from ledgermart.sources.scratch import materialize

# Seed groups with up to this many documents use a single posting list. Larger ones are chunked.
_LISTED_HOLDERS = 256


def find_additional_sources(
    query_spans: DataFrame,
    seed_groups: DataFrame,
    max_sources: int,
    config: PassageSearchConfig,
) -> DataFrame:
    """Find the first `max_sources` documents containing each (query seed group, companion) pair.

    If later documents may have been omitted for a `key`, at least one of its rows sets `has_more`.
    """
    source_lists = build_source_lists(query_spans, seed_groups, max_sources, config)
    return source_lists.select(
        "key", explode("sources").alias("source"), "circle", "has_more"
    )


def build_source_lists(
    query_spans: DataFrame,
    seed_groups: DataFrame,
    max_sources: int,
    config: PassageSearchConfig,
) -> DataFrame:
    """Return `find_additional_sources` results as a few `sources` arrays per `key` and `circle`.

    Posting lists include only documents that contain a query seed group. Each block receives a
    list truncated at the block's last requester.
    """
    is_rare = col("holders") <= _LISTED_HOLDERS
    rare_groups = seed_groups.where(is_rare)
    fields = ("key", "first", "last")
    requesters = _assign_similarity_blocks(query_spans.where(is_rare), rare_groups)
    cutoffs = materialize(
        requesters.groupBy("block", "circle").agg(F.max("key").alias("last_asker"))
    )
    candidates = materialize(
        filter_seed_groups(rare_groups, query_spans.where(is_rare))
        .select("key")
        .distinct()
    )
    sorted_postings = sort_array(collect_list(struct(*fields)))
    posting_lists = (
        filter_seed_groups(filter_keys(rare_groups, candidates, "semi"), cutoffs)
        .groupBy("circle")
        .agg(sorted_postings.alias("all"))
        .select("circle", *(f"all.{f}" for f in fields))
    )
    prefix_length = array_position("key", col("last_asker")).cast("int")
    prefixes = (F.slice(f, lit(1), prefix_length).alias(f) for f in fields)
    block_postings = cutoffs.join(posting_lists, "circle").select(
        "block", "circle", *prefixes
    )
    queries = requesters.where(isnotnull("first"))
    blocks = queries.groupBy("block").cogroup(block_postings.groupBy("block"))
    sources = blocks.applyInArrow(
        lambda left, right: _intersect_posting_lists(left, right, max_sources, config),
        SOURCE_LISTS_SCHEMA,
    )
    common_sources = find_sources_by_pair_counts(
        query_spans, seed_groups, ~is_rare, max_sources, config
    )
    return sources if common_sources is None else sources.union(common_sources)


def _assign_similarity_blocks(
    query_spans: DataFrame, rare_groups: DataFrame
) -> DataFrame:
    """Assign blocks to `query_spans` and their documents' `rare_groups`, and materialize the union.

    Rows from `rare_groups` have null spans. Documents with the same minimum seed group get the
    same `block`, so near-duplicates share one copy of their posting lists. A rare seed group has
    too few documents to overload a block.
    """
    key_cols = "key", "circle"
    doc_groups = filter_keys(
        rare_groups, query_spans.select("key").distinct(), "semi"
    ).select(*key_cols)
    min_group = F.min("circle").over(Window.partitionBy("key"))
    block = pmod(min_group, max(query_spans.select("block").distinct().count(), 1))
    combined = union_all([query_spans.select(*key_cols, "first", "last"), doc_groups])
    return materialize(combined.withColumn("block", block))


def _intersect_posting_lists(
    queries: pa.Table, postings: pa.Table, max_sources: int, config: PassageSearchConfig
) -> pa.Table:
    """Find earlier sources for pairs of rare seed groups by intersecting their posting lists."""
    (offsets, keys), (_, firsts), (_, lasts) = (
        from_list_array(postings[name].combine_chunks())
        for name in ("key", "first", "last")
    )
    query_keys, query_firsts, query_lasts = (
        queries[name].to_numpy() for name in ("key", "first", "last")
    )
    group_ids, (unique_keys, doc_idx) = segment_ids(offsets), np.unique(
        keys, return_inverse=True
    )
    codes = group_ids * len(unique_keys) + doc_idx
    n_earlier = concat_ranges(0, np.diff(offsets))
    query_groups = (
        pc.index_in(queries["circle"], postings["circle"]).to_numpy().astype(np.int64)
    )
    query_entries = np.searchsorted(
        codes,
        query_groups * len(unique_keys) + np.searchsorted(unique_keys, query_keys),
    )

    tail_entries = np.flatnonzero(n_earlier)
    tail_entries = tail_entries[np.argsort(keys[tail_entries], kind="stable")]
    low, high = (
        np.searchsorted(keys[tail_entries], query_keys, side)
        for side in ("left", "right")
    )
    candidate_offsets = sizes_to_offsets(n_earlier[query_entries])
    is_source = np.zeros(candidate_offsets[-1], bool)
    has_more = np.zeros(len(queries), bool)
    for rows, tail_idx in iter_range_batches(low, high - low):
        companions = tail_entries[tail_idx]
        ahead = lasts[companions] - query_firsts[rows]
        behind = query_lasts[rows] - firsts[companions]
        in_range = np.maximum(ahead, behind) >= config.companion_distance
        in_range &= np.minimum(ahead, behind) >= -config.companion_reach
        rows = rows[in_range]
        companions = companions[in_range]
        query_is_shorter = n_earlier[query_entries[rows]] <= n_earlier[companions]
        shorter_ends = np.where(query_is_shorter, query_entries[rows], companions)
        longer_bases = group_ids[query_entries[rows] + companions - shorter_ends] * len(
            unique_keys
        )
        for pairs, probe_idx in iter_range_batches(
            shorter_ends - n_earlier[shorter_ends], n_earlier[shorter_ends]
        ):
            target_codes = longer_bases[pairs] + doc_idx[probe_idx]
            match_idx = np.searchsorted(codes, target_codes)
            gap = np.maximum(
                firsts[probe_idx] - lasts[match_idx],
                firsts[match_idx] - lasts[probe_idx],
            )
            has_pair = (codes[match_idx] == target_codes) & (
                gap <= 2 * config.companion_reach
            )
            matches = np.where(query_is_shorter[pairs], probe_idx, match_idx)[has_pair]
            pairs = pairs[has_pair]
            ranks = concat_ranges(1, np.diff(find_run_offsets(pairs)))
            is_source[
                (candidate_offsets[rows[pairs]] + n_earlier[matches])[
                    ranks <= max_sources
                ]
            ] = True
            has_more[rows[pairs[ranks == max_sources]]] = True

    rows = segment_ids(candidate_offsets)[is_source]
    sources = keys[
        concat_ranges(offsets[query_groups], n_earlier[query_entries])[is_source]
    ]
    runs = find_run_offsets(rows)
    rows = rows[runs[:-1]]
    sources = to_list_array(runs, sources)
    columns = (
        query_keys[rows],
        sources,
        queries["circle"].to_numpy()[rows],
        has_more[rows],
    )
    release_memory()
    return pa.table(list(columns), ["key", "sources", "circle", "has_more"])
