"""Shared helpers for document comparison operators: key assignment and first-occurrence lookup.

The operators work on hashes and join the text back only for the documents that need it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    isnull,
    min_by,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from ledgermart.llm.tasks import sanitize_text
from ledgermart.operators.bloom import split_by_keys
from ledgermart.operators.ordering import add_row_numbers
from ledgermart.operators.sets import union_all
from ledgermart.operators.skew import get_parallelism, is_small, skewed_join
from ledgermart.sources.scratch import materialize

# Maximum number of keys to broadcast for filtering rows before a shuffle, at 16 bytes per key.
_BROADCAST_KEYS = 2_000_000

# Larger key sets use a Bloom filter with `_BROADCAST_KEYS` cells. At this many keys per cell, the
# false positive rate is about 40%; beyond that, the filter is not worth its cost.
_KEYS_PER_BLOOM_CELL = 32


class Corpus:
    """Documents with a unique integer `key` that preserves the order of their ids.

    Unique integer ids are used as keys directly. If any id is null or duplicated, row numbers are
    used instead, with null ids last and ties broken by a hash of the text. The caller's columns
    are nested in one struct to avoid name collisions.
    """

    def __init__(self, documents: DataFrame) -> None:
        self.spark = documents.sparkSession
        self._keys_are_ids = _has_unique_integer_ids(documents)
        rows = documents.select(struct("*").alias("row"))
        if self._keys_are_ids:
            self._rows = rows.withColumn("key", col("row.doc_id").cast("bigint"))
        else:
            order = [asc_nulls_last("row.doc_id"), xxhash64("row.text")]
            self._rows = add_row_numbers(rows, order, "key")

    def texts(self) -> DataFrame:
        """Return the `key`, `doc_id` and sanitized `text` of every document."""
        return self._rows.select(
            "key", "row.doc_id", sanitize_text("row.text").alias("text")
        )

    def spread_texts(self) -> DataFrame:
        """Return `texts`, repartitioned across all cores if the source has too few splits."""
        return spread(self.texts())

    def with_texts(self, keys_df: DataFrame) -> DataFrame:
        """Join `text` onto a materialized DataFrame with one row per selected key."""
        return keys_df.join(
            filter_keys(self.texts().drop("doc_id"), keys_df, "semi"), "key"
        )

    def with_ids(self, rows: DataFrame, key: str, name: str) -> DataFrame:
        """Look up the document id for column `key` and add it as column `name`."""
        if self._keys_are_ids:
            return rows.withColumn(name, col(key))
        return skewed_join(
            rows, self._rows.select("key", "row.doc_id").toDF(key, name), [key]
        )

    def beside(self, results_df: DataFrame) -> DataFrame:
        """Left join every document, as a `row` struct, to the materialized `results_df` on `key`.

        Unmatched documents skip the shuffle whenever a size-bounded broadcast can identify them.
        """
        if not _can_broadcast_keys(results_df):
            candidate_df, unmatched_df = split_by_bloom_filter(self._rows, results_df)
            return union_all(
                [candidate_df.join(results_df, "key", "left"), unmatched_df]
            )
        keys = broadcast(results_df.select("key"))
        matched_df = self._rows.join(keys, "key", "semi").join(results_df, "key")
        return union_all([matched_df, self._rows.join(keys, "key", "anti")])

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Return the documents whose key is not in the materialized `excluded_df`."""
        return filter_keys(self._rows, excluded_df, "anti").select("row.*")


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small source across all cores if it has too few files to use half of them."""
    needs_repartition = is_small(rows) and 2 * len(rows.inputFiles()) < get_parallelism(
        rows
    )
    return rows.repartition(get_parallelism(rows)) if needs_repartition else rows


def unwrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct, adding `columns` or replacing fields of the same name."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def with_struct_fields(documents: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a column, evaluating the struct only once."""
    rows = documents.select(struct("*").alias("row"), struct_col.alias("result"))
    field_names = rows.schema["result"].dataType.names
    return unwrap_rows(rows, **{name: col("result")[name] for name in field_names})


def filter_keys(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on `key`, shuffling as few of `rows` as possible."""
    keys = keys_df.select("key")
    if _can_broadcast_keys(keys):
        return rows.join(broadcast(keys), "key", how)
    candidate_df, unmatched_df = split_by_bloom_filter(rows, keys)
    filtered_df = candidate_df.join(keys, "key", how)
    return filtered_df.unionByName(unmatched_df) if how == "anti" else filtered_df


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible `key` matches and definite non-matches, without a shuffle.

    The Bloom filter has a fixed number of cells, so more keys raise the false positive rate but
    not the broadcast size.
    """
    if keys_df.count() > _KEYS_PER_BLOOM_CELL * _BROADCAST_KEYS:
        return rows, rows.limit(0)
    return split_by_keys(rows, keys_df, "key", _BROADCAST_KEYS)


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of `text`."""
    return unhex(sha2(text, 256))


def find_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Materialize rows that duplicate a smaller key's `digest`, with the smallest key as `source`."""
    groups = rows.groupBy("digest").agg(
        F.min("key").alias("source"), count("*").alias("size")
    )
    duplicate_groups = materialize(groups.where(col("size") > 1).drop("size"))
    duplicates = skewed_join(rows, duplicate_groups, ["digest"]).where(
        col("key") != col("source")
    )
    return materialize(duplicates.drop("digest"))


def find_shared_hashes(places: DataFrame, order: Column | str = "key") -> DataFrame:
    """Return occurrences of each `hash` found in multiple documents, joined to its first occurrence.

    Each row of `places` has a `key`, a `position` and an occurrence count, `times`. The result adds
    the first occurrence's `source` and `source_position`, and the total count as `occurrences`.
    A hash in a million documents thus yields a million rows, not one per pair. If a document can
    have several rows for one hash, `order` must sort by key and then break ties between them.
    """
    first_occurrences = places.groupBy("hash").agg(
        F.min("key").alias("source"),
        min_by("position", order).alias("source_position"),
        F.sum("times").alias("occurrences"),
        F.max("key").alias("last"),
    )
    shared_hashes = materialize(
        first_occurrences.where(col("source") != col("last")).drop("last")
    )
    return skewed_join(places, shared_hashes, ["hash"])


def _can_broadcast_keys(rows: DataFrame) -> bool:
    return rows.count() <= _BROADCAST_KEYS


def _has_unique_integer_ids(documents: DataFrame) -> bool:
    ids = documents.select("doc_id")
    if ids.dtypes[0][1] not in ("bigint", "int"):
        return False
    counts = ids.groupBy("doc_id").count()
    return not counts.where(isnull("doc_id") | (col("count") > 1)).count()
