"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Match each seed shared between documents to its first occurrence in the corpus.
2. Chain the matches for each document pair in order, with a gap penalty.
3. Align each chain word by word and remove sufficiently long passages from the later document.

The first document containing a seed may have only a fragment of the passage, masking the true
source. Remaining seeds are therefore compared with more candidate sources on each pass, until they
are removed or run out of candidates. A heavily duplicated passage is removed early, which avoids
generating all pairs of the documents that contain it.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_set,
    desc,
    isnotnull,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from ledgermart.llm.aligning import align
from ledgermart.llm.anchors import find_first_source_anchors, find_source_anchors
from ledgermart.llm.arrays import (
    coverage_mask,
    sizes_to_offsets,
    pack_binary,
    to_struct_array,
    segment_sums,
    from_list_array,
    salt_by_segment,
)
from ledgermart.llm.corpus import (
    Corpus,
    filter_keys,
    find_exact_duplicates,
    text_digest,
    unwrap_rows,
)
from ledgermart.llm.holders import build_source_lists
from ledgermart.llm.places import (
    explode_seed_groups,
    compute_seed_stats,
    find_repeated_seeds,
    shared_places,
    uncut_places,
    with_seed_stats,
)
from ledgermart.llm.seeds import PassageSearchConfig
from ledgermart.llm.tasks import apply_arrow_udf, apply_text_udf
from ledgermart.llm.texts import Texts
from ledgermart.session import overridden
from ledgermart.sources.scratch import (
    ScratchFolder,
    materialize,
    materialize_result,
    materialize_with_aggregates,
    read_in_single_scan,
    scratch_scope,
)

# Seeds need many times the disk space of their texts, so a large corpus is matched in partitions.
_WORDS_PER_PART = 4_000_000
_PLACE_BYTES_PER_PART = 64 * 2**20
_MAX_PARTS = 8
_SCRATCH_CODEC = "zstd"

# Words and their repeated seeds need about a third of the disk space of the full set of seeds.
_SEED_PARTS_PER_WORD_PART = 3

# A row of seed occurrences takes up to 100 bytes per word, too large for 4,096-row read batches.
_ROWS_PER_READ = 128

# The number of candidate sources per remaining seed grows by this factor on each pass.
_EXPANSION_FACTOR = 32


def dedup_passages(
    documents: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove duplicate passages from each document's `text`, preserving surrounding whitespace.

    Adds `n_removed_words` and `passages`. Each passage has a zero-based word range [`start`, `end`),
    the `source_id`, the matching range in the source, and the number of `edits` between the two.
    Words are compared exactly. Other occurrences of a removed passage in the same document are
    also removed, but text that repeats only within one document is kept.

    Null texts and texts below the minimum passage length are unchanged. Duplicate rows are treated
    like any other duplicate, and rows with a null id are ordered last. All rows and all other
    columns are preserved.
    """
    corpus = Corpus(documents)
    with (
        overridden(corpus.spark, "spark.sql.parquet.compression.codec", _SCRATCH_CODEC),
        overridden(
            corpus.spark, "spark.sql.parquet.columnarReaderBatchSize", _ROWS_PER_READ
        ),
    ):
        passages = materialize_result(
            corpus.spark, lambda: _passages_by_document(corpus, config)
        )
    has_passages = isnotnull("passages")
    edit = apply_text_udf(
        lambda *columns: _remove_word_ranges(*columns, config.min_words),
        "text string, removed bigint",
        when(has_passages, col("row.text")),
        "passages.start",
        "passages.end",
    )
    return unwrap_rows(
        corpus.beside(passages).withColumn("edit", edit),
        text=when(has_passages, col("edit.text")).otherwise(col("row.text")),
        n_removed_words=col("edit.removed"),
        passages=coalesce("passages", array()),
    )


def _passages_by_document(corpus: Corpus, config: PassageSearchConfig) -> DataFrame:
    def hash_words(texts: Texts, keys: pa.Array) -> pa.Array:
        return to_struct_array(
            block=np.repeat(keys.to_numpy()[:1], len(texts)),
            size=texts.words.counts.astype(np.int32),
            words=pack_binary(texts.words.offsets, texts.word_hashes.astype(np.uint32)),
        )

    hashed = apply_text_udf(
        hash_words, "block bigint, size int, words binary", "text", "key"
    )
    sketch_folder, *candidate_folders = (
        ScratchFolder(corpus.spark) for _ in range(_MAX_PARTS + 1)
    )
    sketches, (total_words,) = materialize_with_aggregates(
        corpus.spread_texts()
        .select("key", text_digest("text").alias("digest"), hashed.alias("hashed"))
        .select("key", "digest", "hashed.*")
        .where(col("size") >= config.min_words),
        F.sum("size"),
        into=sketch_folder,
    )
    duplicates = find_exact_duplicates(sketches.select("key", "digest", "size"))
    unique_docs = filter_keys(sketches, duplicates, "anti")
    candidates, total_bytes = _find_candidate_occurrences(
        unique_docs, total_words or 0, config, candidate_folders
    )
    candidate_docs = materialize(
        filter_keys(sketches, candidates, "semi").select("key", "words")
    )
    sketch_folder.discard()
    occurrences, folders = _enrich_occurrences(candidates, total_bytes)
    for folder in candidate_folders:
        folder.discard()
    aligned = _drop_redundant_repeats(
        _find_passages(candidate_docs, occurrences, folders, config)
    )

    zero, word_count = lit(0), col("size")
    full_text_passages = duplicates.select(
        "key", "source", zero, word_count, zero, word_count, zero
    )
    with_source_ids = corpus.with_ids(
        aligned.union(full_text_passages), "source", "source_id"
    )
    passage = struct("start", "end", "source_id", "source_start", "source_end", "edits")
    return with_source_ids.groupBy("key").agg(
        array_sort(collect_set(passage)).alias("passages")
    )


def _find_candidate_occurrences(
    documents: DataFrame,
    total_words: int,
    config: PassageSearchConfig,
    folders: list[ScratchFolder],
) -> tuple[DataFrame, int]:
    """Find seed occurrences that may belong to a passage or its source.

    Returns the occurrences, materialized in `folders`, and their total size in bytes.
    """
    num_partitions = min(total_words // _WORDS_PER_PART + 1, _MAX_PARTS)
    output_folders = folders[:num_partitions:_SEED_PARTS_PER_WORD_PART]
    partitions = []
    total_bytes = 0
    with scratch_scope(documents.sparkSession):
        seed_partitions = (
            find_repeated_seeds(documents, config, total_words, i, num_partitions)
            for i in range(num_partitions)
        )
        repeated_seeds = read_in_single_scan(
            [materialize(df) for df in seed_partitions]
        )
        for partition_id, folder in enumerate(output_folders):
            doc_filter, lookup_filter = _partition_filters(
                partition_id, len(output_folders)
            )
            shared = shared_places(
                documents.where(doc_filter), repeated_seeds.where(lookup_filter), config
            )
            partition, (num_bytes,) = materialize_with_aggregates(
                shared, F.sum(length("places")), into=folder
            )
            partitions.append(partition)
            total_bytes += num_bytes or 0
    return read_in_single_scan(partitions), total_bytes


def _enrich_occurrences(
    candidates: DataFrame, total_bytes: int
) -> tuple[list[DataFrame], list[ScratchFolder]]:
    """Add seed statistics to `candidates` and return the partitions and their scratch folders."""
    spark = candidates.sparkSession
    num_partitions = min(total_bytes // _PLACE_BYTES_PER_PART + 1, _MAX_PARTS)
    partitions = []
    folders = [ScratchFolder(spark) for _ in range(num_partitions)]
    with scratch_scope(spark):
        seed_stats = materialize(compute_seed_stats(candidates, total_bytes))
        for partition_id, folder in enumerate(folders):
            doc_filter, lookup_filter = _partition_filters(partition_id, num_partitions)
            partitions.append(
                folder.store(
                    with_seed_stats(
                        candidates.where(doc_filter), seed_stats.where(lookup_filter)
                    )
                )
            )
    return partitions, folders


def _partition_filters(partition_id: int, num_partitions: int) -> list[Column]:
    """Return hash partition filters for documents (on `block`) and lookup results (on `asker`)."""
    return [
        pmod(xxhash64(name), num_partitions) == partition_id
        for name in ("block", "asker")
    ]


def _find_passages(
    documents: DataFrame,
    places: list[DataFrame],
    folders: list[ScratchFolder],
    config: PassageSearchConfig,
) -> DataFrame:
    """Find duplicate passages per `key`, trying each seed's earliest source before the others."""
    spark = documents.sparkSession
    regions = materialize(
        find_first_source_anchors(read_in_single_scan(places), config)
    )
    passages = materialize(align(regions, documents, config))
    max_sources = 1
    remaining, seed_groups, num_remaining = _find_remaining_occurrences(
        places, folders, passages
    )
    while num_remaining:
        prev_max_sources = max_sources
        max_sources = max_sources * _EXPANSION_FACTOR
        passage_folder = ScratchFolder(spark)
        remaining_folder = ScratchFolder(spark)
        with scratch_scope(spark):
            remaining_groups = materialize(
                explode_seed_groups(remaining).drop("places")
            )
            sources, (has_more,) = materialize_with_aggregates(
                build_source_lists(remaining_groups, seed_groups, max_sources, config),
                bool_or("has_more"),
            )
            regions = materialize(
                find_source_anchors(
                    remaining, sources, seed_groups, prev_max_sources, config
                )
            )
            new_passages = align(regions, documents, config, only_widest=True)
            passages = passage_folder.store(_merge_passages(passages, new_passages))
            if not has_more:
                break
            remaining = remaining.join(
                sources.where("has_more").select("key").distinct(), "key", "semi"
            )
            remaining, (num_remaining,) = materialize_with_aggregates(
                uncut_places(remaining, passages), F.count("*"), into=remaining_folder
            )
    return passages


def _find_remaining_occurrences(
    places: list[DataFrame], folders: list[ScratchFolder], passages: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Find the seed occurrences in `places` that remain after removing `passages`.

    Returns the remaining occurrences, the seed groups of all occurrences, and the number of
    documents with remaining occurrences. Partitions are shuffled one at a time, and each one's
    scratch folder is released before the next is processed.
    """
    remaining, seed_groups, num_remaining = [], [], 0
    for partition, folder in zip(places, folders):
        df, (count,) = materialize_with_aggregates(
            uncut_places(partition, passages), F.count("*")
        )
        remaining.append(df)
        seed_groups.append(materialize(explode_seed_groups(partition)))
        num_remaining += count
        folder.discard()
    return (
        read_in_single_scan(remaining),
        read_in_single_scan(seed_groups),
        num_remaining,
    )


def _merge_passages(passages: DataFrame, new_passages: DataFrame) -> DataFrame:
    """Return `passages` plus any `new_passages` that are not contained in another passage."""
    combined = passages.withColumn("is_new", lit(False)).union(
        new_passages.select("*", lit(True))
    )
    sort_keys = (
        "start",
        desc("end"),
        "is_new",
        "edits",
        "source",
        "source_start",
        "source_end",
    )
    preceding_rows = (
        Window.partitionBy("key")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = combined.withColumn(
        "reached", coalesce(F.max("end").over(preceding_rows), lit(0))
    )
    extends_coverage = col("end") > col("reached")
    return with_max_end.where(extends_coverage | ~col("is_new")).select(
        passages.columns
    )


def _drop_redundant_repeats(passages: DataFrame) -> DataFrame:
    """Drop all but the first exact match of each source range within a document.

    The later matches are still removed from the text along with the first.
    """
    match_window = Window.partitionBy(
        "key", "source", "source_start", "source_end", "edits"
    )
    is_listed = (col("edits") > 0) | (col("start") == F.min("start").over(match_window))
    return (
        passages.withColumn("is_listed", is_listed).where("is_listed").drop("is_listed")
    )


def _remove_word_ranges(
    texts: Texts, starts: pa.Array, ends: pa.Array, min_words: int
) -> pa.StructArray:
    """Remove the given word ranges and their exact repeats within the same text.

    Returns each remaining text and the number of words removed from it.
    """
    words, (offsets, starts), (_, ends) = (
        texts.words,
        from_list_array(starts),
        from_list_array(ends),
    )
    base_offsets = np.repeat(words.offsets[:-1], np.diff(offsets))
    is_removed = coverage_mask(
        base_offsets + starts, base_offsets + ends, len(words.starts)
    )

    windows = texts.windows(min_words)
    removed_before = sizes_to_offsets(is_removed)
    hashes = salt_by_segment(texts.window_hashes(windows), windows.offsets)
    is_window_removed = (
        removed_before[windows.ends] - removed_before[windows.starts] == min_words
    )
    is_repeat = pc.is_in(
        hashes[~is_window_removed], pa.array(hashes[is_window_removed])
    ).to_numpy(False)
    repeats = windows.where(~is_window_removed).where(is_repeat)
    is_removed |= coverage_mask(repeats.starts, repeats.ends, len(is_removed))

    continues_run = np.append(False, is_removed[:-1] & is_removed[1:])
    continues_run = np.append(continues_run[: len(is_removed)], False)
    continues_run[words.offsets] = False
    run_starts = words.starts[is_removed & ~continues_run[:-1]]
    run_ends = words.ends[is_removed & ~continues_run[1:]]
    bounds = np.concatenate(
        [[0], np.column_stack([run_starts, run_ends]).ravel(), [len(texts.data)]]
    )
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    remaining = pack_binary(
        sizes_to_offsets(segment_sums(keep_mask, texts.offsets)), texts.data[keep_mask]
    )
    return to_struct_array(
        text=remaining.view(pa.string()),
        removed=segment_sums(is_removed, words.offsets),
    )
