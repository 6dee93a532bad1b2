"""Streaming monitors for posting arrivals and warehouse pipeline steps."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    lit,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from ledgermart.analytics.repeats import repeat_alerts
from ledgermart.functions.dates import (
    microseconds_between,
    month_start,
    truncate_timestamp_ntz,
)
from ledgermart.operators.bloom import bloom_semi_join
from ledgermart.sources.audit_log import STARTED
from ledgermart.sources.feeds import ARRIVED_POSTINGS, POSTINGS
from ledgermart.sources.scratch import materialize
from ledgermart.sources.tables import AUDIT_LOG, Table
from ledgermart.sources.warehouse import Warehouse, collect_distinct_values
from ledgermart.streaming.batches import for_each_batch

HOURLY_ARRIVALS = Table(
    "logs",
    "hourly_arrivals",
    {
        "hour_start": "timestamp_ntz",
        "postings": "bigint",
        "late": "bigint",
        "early": "bigint",
        "past_month": "bigint",
        "max_lag_days": "bigint",
        "oldest_oper_date": "date",
        "month_start": "date",
    },
    partition="month_start",
)

# Identical postings share a `fingerprint`. All alerts for a fingerprint are replaced together, so
# a hash collision only causes a little extra work.
REPEAT_ALERTS = Table(
    "logs",
    "repeat_alerts",
    ARRIVED_POSTINGS.types | {"gap_us": "bigint", "fingerprint": "bigint"},
    key=("oper_date", "fingerprint"),
    partition="oper_date",
)
_ARRIVALS = Table(
    "logs",
    "posting_arrivals",
    ARRIVED_POSTINGS.types
    | {"fingerprint": "bigint", "batch_id": "bigint", "attempt": "string"},
    partition="oper_date",
)

# Broadcast a micro-batch's fingerprints if it has at most this many postings.
_SMALL_BATCH = 500_000

LIVE_STEPS = Table("logs", "live_steps", AUDIT_LOG.types, key=("log_id",))


def monitor_arrivals(warehouse: Warehouse, postings: DataFrame) -> DataStreamWriter:
    """Maintain posting counts and lag metrics per arrival hour in `HOURLY_ARRIVALS`.

    Streaming state is one row per hour, regardless of posting volume. Spark keeps a state
    store per shuffle partition, so start this stream with a low shuffle partition count.
    """
    arrival_date = col("received_at").cast("date")
    lag_days = datediff(arrival_date, "oper_date")
    hourly_stats = postings.groupBy(
        truncate_timestamp_ntz("hour", col("received_at")).alias("hour_start")
    ).agg(
        count("*").alias("postings"),
        count_if(lag_days > 0).alias("late"),
        count_if(lag_days < 0).alias("early"),
        count_if(col("oper_date") < trunc(arrival_date, "month")).alias("past_month"),
        F.max(lag_days).alias("max_lag_days"),
        F.min("oper_date").alias("oldest_oper_date"),
    )

    def write_batch(all_hours: DataFrame, _batch_id: int) -> None:
        warehouse.replace_slices(
            HOURLY_ARRIVALS, all_hours.select("*", month_start("hour_start"))
        )

    return for_each_batch(warehouse, "arrivals", hourly_stats, write_batch).outputMode(
        "complete"
    )


def alert_on_repeats(
    warehouse: Warehouse, postings: DataFrame, within_seconds: int = 3600
) -> DataStreamWriter:
    """Maintain `REPEAT_ALERTS` for duplicate postings that arrive within `within_seconds`.

    A late-arriving row can fall between two existing rows and change their alerts, so every
    arrival is stored and alerts are recomputed for each duplicated posting in a batch.
    """
    fingerprint = xxhash64(*POSTINGS.columns).alias("fingerprint")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def compute_alert_updates() -> DataFrame:
            batch_metadata = {
                "batch_id": lit(batch_id),
                "attempt": lit(uuid.uuid4().hex),
            }
            warehouse.append(
                _ARRIVALS, batch_df.select("*", fingerprint).withColumns(batch_metadata)
            )
            history = warehouse.read(
                _ARRIVALS, collect_distinct_values(batch_df, "oper_date")
            )
            duplicates = _find_duplicate_arrivals(history, batch_id)
            return repeat_alerts(duplicates, within_seconds).select("*", fingerprint)

        warehouse.update(REPEAT_ALERTS, batch_id, compute_alert_updates)

    return for_each_batch(warehouse, "repeat_alerts", postings, write_batch)


def fold_step_events(warehouse: Warehouse, events: DataFrame) -> DataStreamWriter:
    """Upsert one row per step into `LIVE_STEPS` from start and finish events in any order.

    Events use the audit log schema, with nulls in the columns that the other event provides.
    """
    aggregations = [
        F.max(name).alias(name) for name in AUDIT_LOG.columns if name != "log_id"
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def compute_step_updates() -> DataFrame:
            new_events = materialize(LIVE_STEPS.fit(batch_df))
            existing_steps = warehouse.read(LIVE_STEPS).join(
                new_events, "log_id", "semi"
            )
            return existing_steps.union(new_events).groupBy("log_id").agg(*aggregations)

        warehouse.update(LIVE_STEPS, batch_id, compute_step_updates)

    return for_each_batch(warehouse, "step_events", events, write_batch)


def read_current_steps(warehouse: Warehouse) -> DataFrame:
    """Read each step's status and duration from `LIVE_STEPS`. Unfinished steps are `STARTED`."""
    return warehouse.read(LIVE_STEPS).select(
        "log_id",
        "process_name",
        "step_name",
        when(col("end_time").isNull(), STARTED)
        .otherwise(col("status"))
        .alias("status"),
        "rows_affected",
        "error_affected",
        microseconds_between(col("start_time"), col("end_time")).alias("duration_us"),
    )


def _find_duplicate_arrivals(history: DataFrame, batch_id: int) -> DataFrame:
    """The `copies` per batch and instant of each posting of a batch that came more than once.

    Only fingerprints are shuffled to find those postings, and for a small batch only its own.
    A batch that crashed may be stored several times, in whole or part; its fullest attempt counts.
    """
    fingerprints = history.select(
        "fingerprint", (col("batch_id") == batch_id).alias("is_new")
    )
    batch_fingerprints = history.where(col("batch_id") == batch_id).select(
        "fingerprint"
    )
    if batch_fingerprints.count() <= _SMALL_BATCH:
        fingerprints = fingerprints.join(
            broadcast(batch_fingerprints), "fingerprint", "semi"
        )
    needs_recompute = (bool_or("is_new") & (count("*") > 1)).alias("is_due")
    duplicate_fingerprints = (
        fingerprints.groupBy("fingerprint").agg(needs_recompute).where("is_due")
    )
    return (
        bloom_semi_join(history, duplicate_fingerprints, "fingerprint")
        .groupBy(*ARRIVED_POSTINGS.columns, "batch_id", "attempt")
        .count()
        .groupBy(*ARRIVED_POSTINGS.columns, "batch_id")
        .agg(F.max("count").alias("copies"))
    )
