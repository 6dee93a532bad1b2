"""Detect missing feeds, so that a close does not silently run on stale data.

Both checks return one row per `batch` and `feed` with its `status`, log a failed step for each
missing feed, and modify no other table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    when,
)

from ledgermart.functions.money import sum_or_zero
from ledgermart.operators.ordering import cumulative_window
from ledgermart.operators.records import FILE_KEY, inspect_files
from ledgermart.operators.sets import union_all
from ledgermart.sources.audit_log import Step, logged
from ledgermart.sources.feeds import FEEDS, REPORT_FILES, Feed
from ledgermart.sources.scratch import materialize_with_aggregates
from ledgermart.sources.tables import Table
from ledgermart.sources.warehouse import Warehouse

PROCESS = "feed_check"
PRESENT = "present"
ABSENT = "absent"
EMPTY = "empty"

_FEED_STATUSES = Table(
    "logs",
    "feed_statuses",
    dict.fromkeys(("batch", "feed", "status"), "string")
    | dict.fromkeys(("files", "refused_files", "records"), "bigint")
    | {"last_delivered_on": "date"},
)


def check_inbox(
    warehouse: Warehouse, lines: DataFrame, files: DataFrame | None = None
) -> DataFrame:
    """Classify each input feed as present, absent, refused, partial, empty or unexpected.

    Pass `files` to avoid re-inspecting lines that have just been landed.
    """
    files = inspect_files(lines, FEEDS) if files is None else files
    is_known = col("feed").isin([feed.name for feed in (*FEEDS, REPORT_FILES)])
    unexpected_files = lines.where(~is_known).select(FILE_KEY).distinct()
    expected_feeds = warehouse.spark.range(1).select(_explode_feed_names(FEEDS))
    landed_record_count = sum_or_zero(when(isnull("error"), col("records")))
    feed_stats = (
        union_all([files, unexpected_files, expected_feeds])
        .groupBy("feed")
        .agg(
            count("file_name").alias("files"),
            when(is_known, count("error")).alias("refused_files"),
            when(is_known, landed_record_count).alias("records"),
        )
    )
    status = (
        when(~is_known, "unexpected")
        .when(col("files") == 0, ABSENT)
        .when(col("refused_files") == col("files"), "refused")
        .when(col("refused_files") > 0, "partial")
        .when(col("records") == 0, EMPTY)
        .otherwise(PRESENT)
    )
    status_cols = {
        "batch": lit("inbox"),
        "status": status,
        "last_delivered_on": lit(None),
    }
    return _log_missing_feeds(warehouse, feed_stats.withColumns(status_cols))


def check_delivery_days(
    warehouse: Warehouse, raw_feeds: Sequence[tuple[Feed, DataFrame]]
) -> DataFrame:
    """Return each feed's status and latest delivery date as of every date with any delivery."""
    counts = union_all(
        df.groupBy("delivered_on").count().withColumn("feed", lit(feed.name))
        for feed, df in raw_feeds
    )
    expected_feeds = counts.select(
        "delivered_on", _explode_feed_names([feed for feed, _ in raw_feeds])
    )
    is_delivered = col("records") > 0
    feed_window = Window.partitionBy("feed").orderBy("delivered_on")
    status_cols = {
        "batch": col("delivered_on"),
        "status": when(is_delivered, PRESENT).otherwise(ABSENT),
        "files": lit(None),
        "refused_files": lit(None),
        "last_delivered_on": F.max(when(is_delivered, col("delivered_on"))).over(
            cumulative_window(feed_window)
        ),
    }
    daily_counts = union_all([counts, expected_feeds]).groupBy("delivered_on", "feed")
    daily_counts = daily_counts.agg(sum_or_zero("count").alias("records"))
    return _log_missing_feeds(warehouse, daily_counts.withColumns(status_cols))


def _explode_feed_names(feeds: Sequence[Feed]) -> Column:
    return explode(lit([feed.name for feed in feeds])).alias("feed")


def _log_missing_feeds(warehouse: Warehouse, statuses: DataFrame) -> DataFrame:
    missing_feeds_expr = collect_list(
        when(col("status") == ABSENT, array("batch", "feed"))
    )
    statuses, (missing_feeds,) = materialize_with_aggregates(
        _FEED_STATUSES.fit(statuses), missing_feeds_expr
    )
    steps = [
        Step(f"expect_{feed}", {"batch": batch}, error="the feed did not come")
        for batch, feed in missing_feeds
    ]
    with logged(warehouse, PROCESS, steps):
        return statuses
