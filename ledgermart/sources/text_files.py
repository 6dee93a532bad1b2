"""Read CSV files as numbered lines, and write a DataFrame to a single text file.

Lines stay binary until they are decoded with their feed's encoding, so that a file in the wrong
encoding can be rejected. Large files are read in parallel blocks. Spark skips zero-byte files, so
every listed file also gets an empty placeholder line 0 to ensure that none is missed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    url_decode,
    when,
    xxhash64,
)

from ledgermart.sources.feeds import Feed
from ledgermart.sources.scratch import (
    ScratchFolder,
    materialize,
    materialize_with_aggregates,
)
from ledgermart.sources.storage import StoragePath
from ledgermart.sources.tables import Table

# Schema of the jobs' file input: one row per line, numbered from 1 within each file.
FEED_LINES = Table(
    "raw",
    "feed_lines",
    {
        "feed": "string",
        "file_name": "string",
        "line_no": "bigint",
        "line_bytes": "binary",
    },
)


@dataclass(frozen=True)
class WatchedFolder:
    """A landing folder for one feed, with `text` as the streaming DataFrame over its files."""

    folder: str
    feed: Feed
    text: DataFrame

    def lines(self, batch_df: DataFrame, recorded_files: DataFrame) -> DataFrame:
        """Return a batch's numbered lines, plus placeholders for empty files not yet recorded.

        The stream itself never emits rows for a zero-byte file.
        """
        spark = batch_df.sparkSession
        non_empty_files = spark.read.load(
            self.folder, "binaryFile", recursiveFileLookup=True
        )
        non_empty_names = non_empty_files.select(
            _decode_file_name("_metadata.file_name")
        )
        empty_files = _list_source_files(non_empty_files).subtract(
            non_empty_names.union(recorded_files.select("file_name"))
        )
        placeholders = _build_placeholder_lines(empty_files, lit(self.feed.name))
        placeholders, (count,) = materialize_with_aggregates(placeholders, F.count("*"))
        return (
            add_line_numbers(batch_df).union(placeholders)
            if count
            else add_line_numbers(batch_df)
        )


def read_inbox(spark: SparkSession, folder: str, feeds: Sequence[Feed]) -> DataFrame:
    """Read the lines of the files in `folder`, matching each file to a feed by name prefix.

    Matching is case-insensitive. Unmatched files are not read, and their `feed` is the file name.
    """

    def match_feed(file_name_col: str) -> Column:
        return coalesce(
            *[when(lower(file_name_col).startswith(f.name), f.name) for f in feeds]
        )

    source_df = spark.read.text(folder, lineSep="\n")
    text_df = _add_file_metadata(source_df, match_feed("_metadata.file_name")).where(
        col("feed").isNotNull()
    )
    placeholders = _build_placeholder_lines(
        _list_source_files(source_df), coalesce(match_feed("file_name"), "file_name")
    )
    return add_line_numbers(text_df).union(placeholders)


def read_feed_files(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read the lines of a file or folder, assigning them to `feed` regardless of file name."""
    source_df = spark.read.text(path, lineSep="\n")
    feed_name = lit(feed.name)
    return add_line_numbers(_add_file_metadata(source_df, feed_name)).union(
        _build_placeholder_lines(_list_source_files(source_df), feed_name)
    )


def watch_feed_files(spark: SparkSession, folder: str, feed: Feed) -> WatchedFolder:
    """Watch `folder` recursively. Files are identified by name alone, even across subfolders."""
    text_df = spark.readStream.text(folder, lineSep="\n", recursiveFileLookup=True)
    return WatchedFolder(folder, feed, _add_file_metadata(text_df, lit(feed.name)))


def add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Number freshly read lines within each file, without shuffling a whole file to one task.

    The lines are materialized, so their content cannot change between validation and loading.
    """
    position_columns = {
        "block": xxhash64("file_path", "block_start"),
        "position": monotonically_increasing_id(),
    }
    lines = materialize(text_df.withColumns(position_columns).drop("file_path"))
    running_count = F.sum("size").over(
        Window.partitionBy("encoded_name").orderBy("block_start")
    )
    block_offsets = materialize(
        lines.groupBy("block", "encoded_name", "block_start")
        .agg(F.count("*").alias("size"), F.max("position").alias("last"))
        .select(
            "block",
            _decode_file_name("encoded_name"),
            (running_count - col("last")).alias("shift"),
        )
    )
    numbered_lines = lines.join(block_offsets, "block").withColumn(
        "line_no", col("position") + col("shift")
    )
    return numbered_lines.select(FEED_LINES.columns)


def write_single_file(
    df: DataFrame, line: Column, order: Sequence[Column], path: str
) -> None:
    """Write one `line` per row, sorted by `order`, to a single UTF-8 file at `path`.

    A single task writes the file, so use this for reports, not tables that grow with the ledger.
    An existing file is replaced only once the new one is complete.
    """
    spark = df.sparkSession
    staging_folder = ScratchFolder(spark) / "text"
    df.repartition(1).sortWithinPartitions(*order).select(line).write.text(
        str(staging_folder)
    )
    (part_file,) = [name for name in staging_folder.names() if name.startswith("part-")]
    temp_path = StoragePath(spark, f"{path}.{part_file}")
    (staging_folder / part_file).copy_to(temp_path)
    temp_path.move_to(StoragePath(spark, path))


def read_single_file(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a file written by `write_single_file`. Newlines inside quotes do not end a record."""
    records = regexp_extract_all("value", lit('\\G((?:[^"\n]++|"[^"]*+")*+)\n'))
    text_df = spark.read.text(path, wholetext=True)
    file_name = _decode_file_name("_metadata.file_name")
    return text_df.select(
        file_name, posexplode(records).alias("index", "record")
    ).select(
        lit(feed.name).alias("feed"),
        "file_name",
        (col("index") + 1).cast("bigint").alias("line_no"),
        col("record").cast("binary").alias("line_bytes"),
    )


def _list_source_files(source_df: DataFrame) -> DataFrame:
    """Return the `file_name` of every input file of `source_df`, including zero-byte files."""
    names = pa.array(
        [path.rpartition("/")[2] for path in source_df.inputFiles()], pa.string()
    )
    return source_df.sparkSession.createDataFrame(pa.table({"name": names})).select(
        _decode_file_name("name")
    )


def _build_placeholder_lines(files: DataFrame, feed_name: Column) -> DataFrame:
    placeholder_columns = {"feed": feed_name, "line_no": lit(0), "line_bytes": lit(b"")}
    return FEED_LINES.fit(files.withColumns(placeholder_columns))


def _add_file_metadata(text_df: DataFrame, feed_name: Column) -> DataFrame:
    line = col("value").cast("binary")
    length_without_cr = length(line) - col("value").endswith("\r").cast("int")
    return text_df.select(
        feed_name.alias("feed"),
        col("_metadata.file_path"),
        col("_metadata.file_name").alias("encoded_name"),
        col("_metadata.file_block_start").alias("block_start"),
        line.substr(lit(1), length_without_cr).alias("line_bytes"),
    )


def _decode_file_name(encoded_name: str) -> Column:
    """Decode a percent-encoded file name, preserving plus signs, which Spark does not encode."""
    return url_decode(replace(encoded_name, lit("+"), lit("%2B"))).alias("file_name")
