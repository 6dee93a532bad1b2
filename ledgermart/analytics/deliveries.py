"""Data quality checks and change analysis for dated text deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_first,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    inline,
    lag,
    length,
    lit,
    struct,
    trim,
    when,
)

from ledgermart.functions.money import sum_or_zero
from ledgermart.operators.conform import get_valid_deliveries, cast_to_schema
from ledgermart.operators.sets import union_all
from ledgermart.sources.feeds import Feed
from ledgermart.sources.scratch import materialize


def summarize_invalid_values(quarantine: DataFrame) -> DataFrame:
    """Count quarantined rows per delivery, column and invalid value."""
    return (
        quarantine.select("table_name", "delivered_on", inline("offences"))
        .groupBy("table_name", "delivered_on", "column_name", "raw_value", "reason")
        .agg(count("*").alias("row_count"))
    )


def repeated_keys(raw: DataFrame, feed: Feed) -> DataFrame:
    """Keys that come more than once in a delivery, however they are spelt.

    The feed's key must be a date and an id, in that order. `variants` counts the different rows
    of a key: 1 means plain copies, more means a conflict.
    """
    fields = {field.name: field for field in feed.fields}
    key_date, key_id = (fields[name].value() for name in feed.key)
    key_columns = ["delivered_on", "key_date", "key_id"]
    return (
        raw.withColumns({"key_date": key_date, "key_id": key_id})
        .dropna(subset=key_columns)
        .groupBy(*key_columns, *[name for name in feed.columns if name not in feed.key])
        .count()
        .groupBy(key_columns)
        .agg(F.sum("count").alias("row_count"), count("*").alias("variants"))
        .where(col("row_count") > 1)
    )


def column_profile(raw: DataFrame, feed: Feed) -> DataFrame:
    """Profile columns per delivery: null, blank, distinct and truncated counts, and max length."""
    cells = [
        struct(lit(position).alias("position"), col(name).alias("value"))
        for position, name in enumerate(feed.columns)
    ]
    value_counts = (
        raw.select("delivered_on", inline(array(*cells)))
        .groupBy("delivered_on", "position", "value")
        .count()
    )
    value, row_count = col("value"), col("count")
    width = lit([field.width for field in feed.fields]).cast("array<int>")[
        col("position")
    ]
    column_name = lit(feed.columns)[col("position")].alias("column_name")
    return value_counts.groupBy("delivered_on", column_name).agg(
        F.sum(row_count).alias("row_count"),
        sum_or_zero(when(value.isNull(), row_count)).alias("null_count"),
        sum_or_zero(when(trim(value) == "", row_count)).alias("blank_count"),
        count(value).alias("distinct_count"),
        F.max(length(value)).cast("bigint").alias("max_length"),
        sum_or_zero(when(length(value) > width, row_count)).alias("cut_count"),
    )


def upsert_changes(existing: DataFrame, raw: DataFrame, feed: Feed) -> DataFrame:
    """Return each valid delivery's inserts and updates to `existing`, excluding no-op updates.

    Replaying the changes in order reproduces the loaded table.
    """
    typed, valid_dates = _validate_deliveries(raw, feed)
    attributes = [name for name in feed.columns if name not in feed.key]
    versions = union_all([typed.where(col("delivered_on").isin(valid_dates)), existing])

    # A key has one version per valid delivery. The existing row has no date, so it sorts first.
    key_window = Window.partitionBy(*feed.key).orderBy(asc_nulls_first("delivered_on"))
    old = col("old")
    changed_columns = [
        when(~old[name].eqNullSafe(col(name)), name) for name in attributes
    ]
    return (
        versions.withColumn("old", lag(struct(attributes)).over(key_window))
        .where(col("delivered_on").isNotNull() & ~old.eqNullSafe(struct(attributes)))
        .select(
            "delivered_on",
            *feed.columns,
            when(old.isNull(), "insert").otherwise("update").alias("action"),
            when(old.isNotNull(), concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
        )
    )


def reload_differences(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return rows of a keyless feed whose count changed since the previous valid delivery.

    An updated row appears as one removal and one addition.
    """
    typed, valid_dates = _validate_deliveries(raw, feed)
    ordered_dates = lit(valid_dates).cast("array<date>")
    delivery_index = array_position(ordered_dates, col("delivered_on")).cast("int") - 1

    # Each row counts as "after" for its own delivery and as "before" for the next one.
    return (
        typed.where(col("delivered_on").isin(valid_dates))
        .withColumn("shift", explode(lit([0, 1])))
        .withColumn("place", delivery_index + col("shift"))
        .where(col("place").between(1, len(valid_dates) - 1))
        .groupBy(get(ordered_dates, "place").alias("delivered_on"), *feed.columns)
        .agg(
            count_if(col("shift") == 1).alias("copies_before"),
            count_if(col("shift") == 0).alias("copies_after"),
        )
        .where(col("copies_before") != col("copies_after"))
    )


def _validate_deliveries(raw: DataFrame, feed: Feed) -> tuple[DataFrame, list]:
    typed = materialize(
        cast_to_schema(raw, feed).select("delivered_on", "bad_field", *feed.columns)
    )
    return typed, get_valid_deliveries(typed, feed, "delivered_on")
