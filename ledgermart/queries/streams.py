"""Streaming jobs, run by replaying stored rows as three out-of-order micro-batches."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, month, pmod, unix_date

from ledgermart.queries.inputs import (
    QUARTER,
    deliveries,
    create_scratch_warehouse,
    create_warehouse_and_ledger,
)
from ledgermart.session import clone_session
from ledgermart.sources.feeds import ACCOUNTS, POSTINGS
from ledgermart.sources.tables import TURNOVER
from ledgermart.streaming import intake, marts, monitors
from ledgermart.streaming.batches import replay_as_stream

_NUM_BATCHES = 3
_NUM_STATE_STORES = 4


def stream_account_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all postings, including late arrivals, into the turnover mart without a close."""
    warehouse, ledger = create_warehouse_and_ledger(spark, folder)
    replay_as_stream(
        ledger.postings,
        _batch_by_arrival_month(),
        partial(marts.follow_turnover, warehouse, ledger),
    )
    return warehouse.read(TURNOVER.full)


def stream_account_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's quarter-end balance, updated after every micro-batch of postings."""
    warehouse, ledger = create_warehouse_and_ledger(spark, folder)
    job = partial(marts.follow_balances, warehouse, ledger, QUARTER)
    replay_as_stream(ledger.postings, _batch_by_arrival_month(), job)
    return warehouse.read(marts.live_balances_table(QUARTER)).drop("on_date")


def stream_arrival_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Report posting volume and backdating per arrival hour, showing how far back to re-close."""
    session = clone_session(spark, {"spark.sql.shuffle.partitions": _NUM_STATE_STORES})
    warehouse, ledger = create_warehouse_and_ledger(session, folder)
    replay_as_stream(
        ledger.postings,
        _batch_by_arrival_month(),
        partial(monitors.monitor_arrivals, warehouse),
    )
    return warehouse.read(monitors.HOURLY_ARRIVALS).drop("month_start")


def stream_repeat_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return likely duplicates: postings that were received again within an hour."""
    warehouse, ledger = create_warehouse_and_ledger(spark, folder)
    replay_as_stream(
        ledger.postings,
        _batch_by_arrival_month(),
        partial(monitors.alert_on_repeats, warehouse),
    )
    return warehouse.read(monitors.REPEAT_ALERTS).drop("fingerprint")


def stream_account_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert account versions from a stream of out-of-order deliveries and return the result.

    Each row stores its delivery date so that a late delivery cannot overwrite a newer one.
    """
    warehouse = create_scratch_warehouse(spark, folder)
    raw_df = deliveries(spark, folder, ACCOUNTS)
    replay_as_stream(
        raw_df, _batch_by_delivery_date(), partial(intake.take_in_accounts, warehouse)
    )
    return warehouse.read(ACCOUNTS.detail.full)


def stream_posting_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw postings as a stream and summarize accepted and quarantined rows per delivery.

    Unlike the batch load, this validates row by row, so invalid rows never block valid ones.
    """
    warehouse = create_scratch_warehouse(spark)
    raw_df = deliveries(spark, folder, POSTINGS)
    replay_as_stream(
        raw_df, _batch_by_delivery_date(), partial(intake.take_in_postings, warehouse)
    )
    return intake.summarize_intake(warehouse)


def _batch_by_arrival_month() -> Column:
    return (month(col("received_at").cast("date")) - 1) % _NUM_BATCHES


def _batch_by_delivery_date() -> Column:
    return pmod(unix_date("delivered_on"), lit(_NUM_BATCHES))
