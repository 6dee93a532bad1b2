"""Deduplicate blocks of lines that a document shares with an earlier document.

Each shared line, and each minimal run of lines long enough to be deleted, is mapped to the first
document that contains it, where it is always kept. A document is then aligned with every earlier
document it overlaps in this way, using patience diff on line hashes only. The full texts are
moved only once, to apply the edits.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    btrim,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgermart.llm.arrays import (
    coverage_mask,
    to_list_array,
    mix64,
    sizes_to_offsets,
    segment_ids,
    to_struct_array,
    from_list_array,
)
from ledgermart.llm.corpus import (
    Corpus,
    filter_keys,
    find_exact_duplicates,
    find_shared_hashes,
    text_digest,
    unwrap_rows,
)
from ledgermart.llm.patience import common_blocks
from ledgermart.llm.tasks import apply_arrow_udf, sanitize_text
from ledgermart.operators.skew import skewed_join
from ledgermart.sources.scratch import materialize, materialize_result

_WHITE_SPACE = " \t\x0b\x0c\r"
_BLOCK_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("line", "source_line", "lines")]
)
_RUNS_SCHEMA = "array<struct<hash: bigint, position: int, lines: int, chars: bigint>>"
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for detecting overlapping documents and deleting duplicate blocks.

    A document overlaps a source if that source is the first to contain `min_block_chars`
    characters of its lines, either as individual lines or as a consecutive run, regardless of how
    many other documents contain them. The alignment covers the shared lines and `context_lines`
    around them, and common blocks of at least `min_block_chars` are deleted. Leading and trailing
    whitespace on each line is ignored.
    """

    min_block_chars: int = 20
    context_lines: int = 100


def dedup_lines(
    documents: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return every document with its duplicate line blocks removed from `text`.

    Adds `n_removed_lines`, and `removed_blocks` with each block's first `line` (zero-based), its
    number of `lines`, and the `source_id` and `source_line` it duplicates. Later exact duplicates
    of a whole text, including duplicate rows, become empty regardless of length. Null and blank
    texts are unchanged, as are lines that repeat only within a document. Rows with a null id are
    ordered last. Other columns are preserved.
    """
    corpus = Corpus(documents)
    duplicate_blocks = materialize_result(
        corpus.spark, lambda: _blocks_by_document(corpus, config)
    )
    has_duplicates = isnotnull("blocks")
    edit = apply_arrow_udf(
        _delete_lines,
        "text string, removed bigint",
        when(has_duplicates, sanitize_text("row.text")),
        "blocks.line",
        "blocks.lines",
    )
    return unwrap_rows(
        corpus.beside(duplicate_blocks).withColumn("edit", edit),
        text=coalesce("edit.text", "row.text"),
        n_removed_lines=col("edit.removed"),
        removed_blocks=coalesce("blocks", array()),
    )


def _blocks_by_document(corpus: Corpus, config: OverlapConfig) -> DataFrame:
    def fingerprint_line(line: Column) -> Column:
        return struct(xxhash64(line).alias("hash"), length(line).alias("chars"))

    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_WHITE_SPACE))
    )
    fingerprints = materialize(
        corpus.texts()
        .where(col("text").rlike(r"\S"))
        .select("key", text_digest("text"), transform(trimmed, fingerprint_line))
        .toDF("key", "digest", "content")
    )
    duplicates = find_exact_duplicates(
        fingerprints.select("key", "digest", F.size("content").alias("lines"))
    )
    pairs = _overlapping_pairs(filter_keys(fingerprints, duplicates, "anti"), config)
    full_text_blocks = duplicates.withColumns({"line": lit(0), "source_line": lit(0)})
    blocks = _aligned_blocks(pairs, fingerprints, config).unionByName(full_text_blocks)
    block = struct("line", "lines", "source_id", "source_line")
    blocks_with_ids = corpus.with_ids(blocks, "source", "source_id")
    return blocks_with_ids.groupBy("key").agg(
        array_sort(collect_list(block)).alias("blocks")
    )


def _overlapping_pairs(fingerprints: DataFrame, config: OverlapConfig) -> DataFrame:
    """Find overlapping (`key`, `source`) pairs and the range of shared lines in each document."""

    def find_runs(hashes: pa.Array, line_lengths: pa.Array) -> pa.Array:
        return _hash_line_runs(hashes, line_lengths, config.min_block_chars)

    runs = apply_arrow_udf(find_runs, _RUNS_SCHEMA, "content.hash", "content.chars")
    occurrences = fingerprints.select("key", inline(runs), lit(1).alias("times"))
    first = F.min("position")
    source_first = F.min("source_position")
    last, source_last = (
        F.max(col(start) + col("lines") - 1)
        for start in ("position", "source_position")
    )
    # Repeated lines map only to their first occurrence, so make the source range at least as long.
    source_last = greatest(source_last, source_first + last - first)
    pairs = (
        find_shared_hashes(occurrences, struct("key", "position"))
        .where(col("key") != col("source"))
        .groupBy("key", "source")
        .agg(
            (F.sum("chars") >= config.min_block_chars).alias("overlaps"),
            first.alias("first"),
            last.alias("last"),
            source_first.alias("source_first"),
            source_last.alias("source_last"),
        )
    )
    return materialize(pairs.where("overlaps").drop("overlaps"))


def _hash_line_runs(
    hashes: pa.ListArray, line_lengths: pa.ListArray, min_chars: int
) -> pa.ListArray:
    """Hash each non-blank line and the shortest `min_chars` runs starting and ending at each line.

    Every line in a block of at least `min_chars` is covered by such a run within that block.
    """
    (offsets, hashes), (_, line_lengths) = from_list_array(hashes), from_list_array(
        line_lengths
    )
    lines = np.arange(len(line_lengths))
    doc_idx = segment_ids(offsets)
    char_offsets = sizes_to_offsets(line_lengths)
    run_ends = np.searchsorted(char_offsets, char_offsets[:-1] + min_chars)
    run_starts = (
        np.searchsorted(char_offsets, char_offsets[1:] - min_chars, "right") - 1
    )
    is_run_start = (line_lengths < min_chars) & (run_ends <= offsets[doc_idx + 1])
    is_run_end = (
        (line_lengths < min_chars)
        & (run_starts >= offsets[doc_idx])
        & (run_ends[run_starts] != lines + 1)
    )
    is_run = np.column_stack([line_lengths > 0, is_run_start, is_run_end])
    starts = np.column_stack([lines, lines, run_starts])[is_run]
    ends = np.column_stack([lines + 1, run_ends, lines + 1])[is_run]

    powers, inverse_powers = (
        np.cumprod(np.full(len(lines), pow(_HASH_BASE, sign, 2**64), np.uint64))
        for sign in (1, -1)
    )
    prefix_hashes = np.append(np.uint64(0), np.cumsum(mix64(hashes) * powers))
    runs = to_struct_array(
        hash=(
            (prefix_hashes[ends] - prefix_hashes[starts]) * inverse_powers[starts]
        ).view(np.int64),
        position=(starts - offsets[doc_idx[starts]]).astype(np.int32),
        lines=(ends - starts).astype(np.int32),
        chars=char_offsets[ends] - char_offsets[starts],
    )
    return to_list_array(sizes_to_offsets(is_run.sum(axis=1))[offsets], runs)


def _aligned_blocks(
    pairs: DataFrame, fingerprints: DataFrame, config: OverlapConfig
) -> DataFrame:
    excerpts = pairs
    for join_key, prefix in (("source", "source_"), ("key", "")):
        first = greatest(col(f"{prefix}first") - config.context_lines, lit(0))
        size = col(f"{prefix}last") + config.context_lines + 1 - first
        excerpt_cols = {
            f"{prefix}first": first,
            f"{prefix}excerpt": F.slice("content", first + 1, size),
        }
        paired_docs = filter_keys(
            fingerprints, pairs.select(col(join_key).alias("key")), "semi"
        )
        contents = paired_docs.select(col("key").alias(join_key), "content")
        joined = skewed_join(excerpts, contents, [join_key], keys_from=pairs)
        excerpts = joined.withColumns(excerpt_cols).drop("content")

    def align_excerpts(*columns: pa.Array) -> pa.Array:
        matches = [
            [
                (line, source_line, n_lines)
                for line, source_line, n_lines in common_blocks(
                    hashes.tolist(), source_hashes.tolist()
                )
                if line_lengths[line : line + n_lines].sum() >= config.min_block_chars
            ]
            for hashes, source_hashes, line_lengths in zip(*map(_rows, columns))
        ]
        return pa.array(matches, pa.list_(_BLOCK_TYPE))

    return_type = "array<struct<line: int, source_line: int, lines: int>>"
    blocks = apply_arrow_udf(
        align_excerpts,
        return_type,
        "excerpt.hash",
        "source_excerpt.hash",
        "excerpt.chars",
    )
    return excerpts.select("*", inline(blocks)).select(
        "key",
        "source",
        (col("first") + col("line")).alias("line"),
        (col("source_first") + col("source_line")).alias("source_line"),
        "lines",
    )


def _delete_lines(texts: pa.Array, firsts: pa.Array, sizes: pa.Array) -> pa.StructArray:
    """Remove the given line blocks from each text and count the removed lines. Nulls stay null."""
    edited_texts = [None] * len(texts)
    removed_counts = np.zeros(len(texts), np.int64)
    for row, (block_starts, block_sizes) in enumerate(zip(_rows(firsts), _rows(sizes))):
        if len(block_starts):
            lines = texts[row].as_py().split("\n")
            delete_mask = coverage_mask(
                block_starts, block_starts + block_sizes, len(lines)
            )
            edited_texts[row] = "\n".join(
                line for line, is_deleted in zip(lines, delete_mask) if not is_deleted
            )
            removed_counts[row] = delete_mask.sum()
    return to_struct_array(
        text=pa.array(edited_texts, pa.string()), removed=removed_counts
    )


def _rows(lists: pa.ListArray) -> list[np.ndarray]:
    offsets, values = from_list_array(lists)
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]
