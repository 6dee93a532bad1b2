"""Schema casting for raw feed data, and validation of deliveries before loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    get,
    lit,
    struct,
    when,
)

from ledgermart.operators.records import (
    FILE_KEY,
    parse_file_records,
    inspect_files,
    filter_by_feeds,
)
from ledgermart.operators.skew import repartition_if_small, skewed_join
from ledgermart.sources.feeds import Feed, Field
from ledgermart.sources.scratch import materialize

MISSING = "missing"
MALFORMED = "malformed"


def cast_to_schema(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast columns to the feed's schema. Never raises: invalid values are nulled and reported.

    Other columns pass through, and three are added: `raw_row`, the original strings; `offences`,
    the column name, raw value and reason for each invalid value; and `bad_field`, the index of the
    first invalid column, or null for a valid row. Spark prunes any of these that are unused.
    """
    passthrough_columns = [
        column for column in raw_df.columns if column not in feed.columns
    ]
    parsed_df = raw_df.withColumns(
        {_typed_column_name(field): field.value() for field in feed.fields}
    )
    reasons = [_rejection_reason(field) for field in feed.fields]
    validation_results = array(*map(_build_validation_result, feed.columns, reasons))
    invalid_indices = [
        when(reason.isNotNull(), index) for index, reason in enumerate(reasons)
    ]
    return parsed_df.select(
        *passthrough_columns,
        *[col(_typed_column_name(field)).alias(field.name) for field in feed.fields],
        struct(feed.columns).alias("raw_row"),
        F.filter(validation_results, lambda result: result["reason"].isNotNull()).alias(
            "offences"
        ),
        coalesce(*invalid_indices).alias("bad_field"),
    )


def get_invalid_column_name(feed: Feed) -> Column:
    """Return the name of the column at index `bad_field`."""
    return get(lit(feed.columns), col("bad_field"))


def validate_deliveries(
    typed_df: DataFrame, feed: Feed, delivery_col: str
) -> DataFrame:
    """Return one row per `delivery_col` value with the number of `records` to write and any `error`.

    A delivery fails on any invalid value, or on duplicate keys unless the feed deduplicates them.
    """
    error_aggregates = [
        count("bad_field").alias("bad_rows"),
        F.min("bad_field").alias("bad_field"),
    ]
    if feed.key:
        key_stats = typed_df.groupBy(delivery_col, *feed.key).agg(
            count("*").alias("copies"), *error_aggregates
        )
        delivery_stats = key_stats.groupBy(delivery_col).agg(
            count("*").alias("records"),
            F.sum("bad_rows").alias("bad_rows"),
            F.min("bad_field").alias("bad_field"),
            count_if(col("copies") > 1).alias("repeated_keys"),
        )
    else:
        delivery_stats = typed_df.groupBy(delivery_col).agg(
            count("*").alias("records"), *error_aggregates
        )

    error_template = "missing or malformed values in %d row(s), first in column %s"
    error = when(
        col("bad_rows") > 0,
        format_string(error_template, "bad_rows", get_invalid_column_name(feed)),
    )
    if feed.key and not feed.prefer:
        duplicate_key_error = format_string(
            "%d key(s) come more than once", "repeated_keys"
        )
        error = error.when(col("repeated_keys") > 0, duplicate_key_error)
    return delivery_stats.select(delivery_col, "records", error.alias("error"))


def get_valid_deliveries(typed_df: DataFrame, feed: Feed, delivery_col: str) -> list:
    """Return a sorted list of the deliveries that pass validation. Triggers Spark jobs."""
    valid_df = validate_deliveries(typed_df, feed, delivery_col).where(
        col("error").isNull()
    )
    return sorted(row[delivery_col] for row in valid_df.select(delivery_col).collect())


def parse_feed_files(lines: DataFrame, feed: Feed) -> tuple[DataFrame, DataFrame]:
    """Parse, cast and validate the feed's files, treating each as a separate delivery.

    Returns the typed records of the valid files, with their `file_name` and `line_no`, and one
    summary row for every file with its `records` and `error`.
    """
    inspected_files = materialize(inspect_files(lines, [feed]))
    records = parse_file_records(
        repartition_if_small(filter_by_feeds(lines, [feed])), inspected_files, feed
    )
    typed_df = materialize(cast_to_schema(records, feed).drop("raw_row", "offences"))
    validation_df = validate_deliveries(typed_df, feed, "file_name").withColumnRenamed(
        "error", "bad"
    )
    files = inspected_files.join(
        validation_df.select("file_name", "bad"), "file_name", "left"
    )
    files = materialize(
        files.select(*FILE_KEY, "records", coalesce("error", "bad").alias("error"))
    )
    valid_files = files.where(col("error").isNull()).select("file_name")
    return (
        skewed_join(typed_df.drop("bad_field"), valid_files, ["file_name"], "semi"),
        files,
    )


def _typed_column_name(field: Field) -> str:
    return f"typed_{field.name}"


def _rejection_reason(field: Field) -> Column:
    missing_reason = lit(MISSING if field.required else None)
    is_missing = field.cleaned().isNull()
    cast_failed = col(_typed_column_name(field)).isNull()
    return when(is_missing, missing_reason).when(cast_failed, MALFORMED)


def _build_validation_result(column: str, reason: Column) -> Column:
    return struct(
        lit(column).alias("column_name"),
        col(column).alias("raw_value"),
        reason.alias("reason"),
    )
