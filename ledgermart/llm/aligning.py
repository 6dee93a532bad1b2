"""Passage alignment: prefilter each region's anchors, then chain and align the candidates."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, inline, lit, substring

from ledgermart.llm.anchors import unpack_anchors
from ledgermart.llm.arrays import (
    run_start_mask,
    to_list_array,
    segment_ids,
    to_struct_array,
    segment_sums,
    unpack_binary,
)
from ledgermart.llm.chaining import (
    Anchor,
    Passage,
    align_chain,
    build_chains,
    exact_extensions,
    extension_bounds,
)
from ledgermart.llm.corpus import filter_keys
from ledgermart.llm.seeds import MAX_DISTANCE, PassageSearchConfig
from ledgermart.llm.tasks import apply_arrow_udf
from ledgermart.operators.skew import repartition_if_small, skewed_join

_WORD_BYTES = 4
_ANCHOR_BATCH_SIZE = 4096


def align(
    regions: DataFrame,
    documents: DataFrame,
    search: PassageSearchConfig,
    only_widest: bool = False,
) -> DataFrame:
    """Find the aligned passages in `regions`, using only the words within `search.reach` of each.

    Periodic text yields one passage per possible alignment offset. `only_widest` drops passages
    contained in another passage of the same region.
    """
    excerpts = repartition_if_small(regions)
    for join_key, prefix in (("source", "source_"), ("key", "")):
        start = greatest(col(f"{prefix}start") - search.reach, lit(0))
        length = col(f"{prefix}end") + search.reach - start
        words = substring("words", start * _WORD_BYTES + 1, length * _WORD_BYTES)
        doc_keys = regions.select(col(join_key).alias("key")).distinct()
        lookup = filter_keys(documents, doc_keys, "semi").select(
            col("key").alias(join_key), "words"
        )
        # Regions take many times their stored size in memory, so they must never be broadcast.
        joined = skewed_join(
            excerpts.hint("merge"), lookup, [join_key], keys_from=regions
        )
        excerpt_cols = {f"{prefix}first": start, f"{prefix}excerpt": words}
        excerpts = joined.withColumns(excerpt_cols).drop(
            "words", f"{prefix}start", f"{prefix}end"
        )

    def align_batch(*columns: pa.Array) -> pa.Array:
        return _align_regions(*columns, search, only_widest)

    return_type = (
        f"array<struct<{', '.join(f'{name}: int' for name in Passage._fields)}>>"
    )
    input_cols = "anchors", "first", "source_first", "excerpt", "source_excerpt"
    passages = excerpts.select(
        "*", inline(apply_arrow_udf(align_batch, return_type, *input_cols))
    )
    bounds = [
        (col(f"{prefix}first") + col(f"{prefix}{bound}")).alias(f"{prefix}{bound}")
        for prefix in ("", "source_")
        for bound in ("start", "end")
    ]
    return passages.select("key", "source", *bounds, "edits")


def _align_regions(
    packed_anchors: pa.Array,
    excerpt_starts: pa.Array,
    source_excerpt_starts: pa.Array,
    excerpts: pa.Array,
    source_excerpts: pa.Array,
    search: PassageSearchConfig,
    only_widest: bool,
) -> pa.Array:
    """Return the passages for each region. Most anchors yield no passage or only an exact match."""
    offsets, anchors = unpack_anchors(packed_anchors)
    rows, (starts, source_starts, lengths) = segment_ids(offsets), anchors
    starts -= excerpt_starts.to_numpy()[rows]
    source_starts -= source_excerpt_starts.to_numpy()[rows]
    (offsets_a, a), (offsets_b, b) = unpack_binary(excerpts, np.uint32), unpack_binary(
        source_excerpts, np.uint32
    )
    pos_a = offsets_a[rows] + starts
    pos_b = offsets_b[rows] + source_starts
    right_spans = np.stack(
        [pos_a, pos_b, offsets_a[rows + 1] - pos_a, offsets_b[rows + 1] - pos_b]
    )
    left_spans = np.stack([len(a) - pos_a, len(b) - pos_b, starts, source_starts])
    is_candidate, left_ext, right_ext = _prefilter_anchors(
        a, b, left_spans, right_spans, lengths, search
    )

    # Chaining can be skipped when all passages are exact and none extends to a later anchor.
    candidates = np.flatnonzero(is_candidate)
    anchor_end_idx, ext_end_idx = (
        np.searchsorted(pos_a[candidates], pos_a[candidates] + n[candidates])
        for n in (lengths, right_ext)
    )
    is_unresolved = is_candidate & ((left_ext < 0) | (right_ext < 0))
    is_unresolved[candidates] |= anchor_end_idx < ext_end_idx
    needs_chaining = segment_sums(is_unresolved, offsets) > 0
    exact_idx = candidates[~needs_chaining[rows[candidates]]]
    bounds = [
        pos[exact_idx] + n
        for pos in anchors[:2]
        for n in (-left_ext[exact_idx], right_ext[exact_idx])
    ]
    exact = np.stack([rows[exact_idx], *bounds, np.zeros_like(exact_idx)])

    chained = []
    prefilter_results = np.stack([is_candidate, left_ext, right_ext])
    for row in np.flatnonzero(needs_chaining).tolist():
        region = slice(offsets[row], offsets[row + 1])
        sequences = (
            memoryview(column[row].as_py()).cast("I")
            for column in (excerpts, source_excerpts)
        )
        region_anchors = list(map(Anchor, *anchors[:, region].tolist()))
        passages = _chain_and_align(
            *sequences, region_anchors, *prefilter_results[:, region].tolist(), search
        )
        chained += [(row, *passage) for passage in passages]
    all_passages = np.hstack(
        [exact, np.array(chained, np.int64).reshape(-1, len(exact)).T]
    )
    order = (
        _maximal_passages(all_passages)
        if only_widest
        else np.argsort(all_passages[0], kind="stable")
    )
    rows, *fields = all_passages.take(order, axis=1).astype(np.int32)
    offsets = np.searchsorted(rows, np.arange(len(offsets)))
    return to_list_array(offsets, to_struct_array(**dict(zip(Passage._fields, fields))))


def _maximal_passages(passages: np.ndarray) -> np.ndarray:
    """Return indices of passages not contained in another from their region, sorted by region."""
    rows, starts, ends, source_starts, source_ends, edits = passages
    starts = rows * MAX_DISTANCE + starts
    ends = rows * MAX_DISTANCE + ends
    order = np.lexsort(
        (source_ends, edits * MAX_DISTANCE + source_starts, -ends, starts)
    )
    return order[run_start_mask(np.maximum.accumulate(ends[order]))]


def _prefilter_anchors(
    a: np.ndarray,
    b: np.ndarray,
    left_spans: np.ndarray,
    right_spans: np.ndarray,
    lengths: np.ndarray,
    search: PassageSearchConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of anchors that may yield a passage, plus their left and right extensions.

    Extensions are measured in words from the start of the anchor, or are -1 if unknown.
    """
    sequences = (a[::-1].copy(), b[::-1].copy()), (a, b)
    suffix_spans = right_spans + np.outer([1, 1, -1, -1], lengths)
    extensions = np.zeros((2, len(lengths)), np.int64)
    is_known = np.zeros((2, len(lengths)), bool)
    for direction, spans in enumerate((left_spans, suffix_spans)):
        for batch_start in range(0, len(lengths), _ANCHOR_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _ANCHOR_BATCH_SIZE)
            extensions[direction, batch], is_known[direction, batch] = exact_extensions(
                *sequences[direction],
                spans[:, batch],
                search.reach,
                search.words_per_edit,
            )
    extensions[1] += lengths
    for direction, spans in enumerate((left_spans, right_spans)):
        unknown = np.flatnonzero(
            ~is_known[direction] & (extensions.sum(axis=0) < search.min_words)
        )
        for batch_start in range(0, len(unknown), _ANCHOR_BATCH_SIZE):
            batch = unknown[batch_start : batch_start + _ANCHOR_BATCH_SIZE]
            extensions[direction, batch] = extension_bounds(
                *sequences[direction],
                spans[:, batch],
                search.min_words,
                search.words_per_edit,
            )
    return extensions.sum(axis=0) >= search.min_words, *np.where(
        is_known, extensions, -1
    )


def _chain_and_align(
    words: memoryview,
    source_words: memoryview,
    anchors: list[Anchor],
    is_candidate: list[int],
    left_ext: list[int],
    right_ext: list[int],
    search: PassageSearchConfig,
) -> list[tuple[int, ...]]:
    """Chain a region's anchors and align each chain from its candidates, within `search.reach`."""
    passages = []
    limits = (search.min_words, search.words_per_edit)
    for chain in build_chains(anchors, search.gap_cost):
        if not (candidates := [index for index in chain if is_candidate[index]]):
            continue
        head, tail = anchors[chain[0]], anchors[chain[-1]]
        i, j = max(head.start - search.reach, 0), max(
            head.source_start - search.reach, 0
        )
        end_offset = tail.length + search.reach
        sequences = (
            words[i : tail.start + end_offset],
            source_words[j : tail.source_start + end_offset],
        )
        seeds = [
            (anchors[n][0] - i, anchors[n][1] - j, left_ext[n], right_ext[n])
            for n in candidates
        ]
        for start, end, source_start, source_end, edits in align_chain(
            *sequences, seeds, *limits
        ):
            passages.append(
                (i + start, i + end, j + source_start, j + source_end, edits)
            )
    return passages
