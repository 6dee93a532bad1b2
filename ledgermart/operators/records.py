"""Parsing of CSV lines into string records, with fields mapped by header name.

Each file has its own header and is accepted or rejected as a whole, but no step needs a whole file
in one task: lines are validated map-side, and only per-file summary rows are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    decode,
    get,
    length,
    lit,
    lower,
    size,
    substr,
    substring,
    to_json,
    try_validate_utf8,
    when,
)

from ledgermart.functions.csv import count_fields, has_broken_quote, split_fields
from ledgermart.functions.text import empty_to_null
from ledgermart.operators.skew import skewed_join
from ledgermart.sources.feeds import Feed

FILE_KEY = ["feed", "file_name"]

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def filter_by_feeds(df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the lines or files that belong to one of `feeds`."""
    return df.where(col("feed").isin([feed.name for feed in feeds]))


def inspect_files(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per file of `feeds` with its `header`, number of `records` and `error`.

    A file is rejected with an `error` if its header is missing or has an unknown or duplicate
    column, or if a line is undecodable, has an unclosed quote or has more fields than the header.
    """
    lines = filter_by_feeds(lines, feeds)
    line, line_no = col("line"), col("line_no")
    file_stats = (
        lines.withColumn("line", _decode(feeds))
        .groupBy(FILE_KEY)
        .agg(
            count_if(_is_record()).alias("records"),
            F.min(when(line.isNull(), line_no)).alias("undecodable_at"),
            F.min(when(has_broken_quote(line), line_no)).alias("broken_quote_at"),
            F.max(count_fields(line)).alias("most_fields"),
        )
    )
    headers = lines.where(line_no == 1).select(
        *FILE_KEY, lower(_decode(feeds)).alias("line")
    )
    files = file_stats.join(
        headers.select(*FILE_KEY, split_fields(line).alias("header")), FILE_KEY, "left"
    )

    known_columns = _case_by_feed({feed.name: lit(feed.columns) for feed in feeds})
    unknown_columns = array_except("header", known_columns)
    num_columns = size("header")
    error = coalesce(
        concat(lit("undecodable bytes in line "), col("undecodable_at")),
        concat(lit("unclosed quote in line "), col("broken_quote_at")),
        when(col("header").isNull(), "no header line")
        .when(
            size(unknown_columns) > 0,
            concat(lit("unknown columns "), to_json(unknown_columns)),
        )
        .when(size(array_distinct("header")) < num_columns, "a column is named twice")
        .when(
            col("most_fields") > num_columns, "a line has more fields than the header"
        ),
    )
    return files.select(*FILE_KEY, "header", "records", error.alias("error"))


def parse_file_records(lines: DataFrame, files: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed's valid `files` into records with `file_name`, `line_no` and string columns.

    Empty fields, missing trailing fields and absent columns are null; other values are unchanged.
    """
    column_indices = array(
        *[array_position("header", name) - 1 for name in feed.columns]
    )
    valid_files = filter_by_feeds(files, [feed]).where(col("error").isNull())
    layouts = valid_files.select(
        "file_name", column_indices.cast("array<int>").alias("places")
    )
    records = (
        skewed_join(
            filter_by_feeds(lines, [feed]).where(_is_record()), layouts, ["file_name"]
        )
        .select("file_name", "line_no", "places", _decode([feed]).alias("line"))
        .withColumn("fields", split_fields(col("line")))
    )
    values = [
        empty_to_null(get("fields", col("places")[index])).alias(name)
        for index, name in enumerate(feed.columns)
    ]
    return records.select("file_name", "line_no", *values)


def _is_record() -> Column:
    return (col("line_no") > 1) & (length("line_bytes") > 0)


def _case_by_feed(values_by_feed: dict[str, Column]) -> Column:
    return coalesce(
        *[when(col("feed") == name, value) for name, value in values_by_feed.items()]
    )


def _decode(feeds: Sequence[Feed]) -> Column:
    """Decode a line using its feed's encoding. Returns null for invalid bytes in a UTF-8 feed."""
    data = col("line_bytes")
    bom_length = len(_BYTE_ORDER_MARK)
    has_bom = (col("line_no") == 1) & (
        substring(data, 1, bom_length) == _BYTE_ORDER_MARK
    )
    data = when(has_bom, substr(data, lit(bom_length + 1))).otherwise(data)
    text = try_validate_utf8(data.cast("string"))
    for feed in feeds:
        if feed.encoding != "UTF-8":
            text = when(
                col("feed") == feed.name, decode(data, feed.encoding)
            ).otherwise(text)
    return text
