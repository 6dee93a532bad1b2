"""Queries that set up the warehouse, land files and load deliveries."""

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, from_json, lit

from ledgermart.operators.sets import union_all
from ledgermart.plans import setup
from ledgermart.plans.landing import land_files
from ledgermart.plans.loading import Deliveries, load_detail, load_feed
from ledgermart.queries.inputs import (
    DELIVERED_FEEDS,
    deliveries,
    read_inbox_lines,
    create_scratch_warehouse,
)
from ledgermart.sources.audit_log import read_log
from ledgermart.sources.catalog import Catalog
from ledgermart.sources.feeds import (
    ACCOUNTS,
    BALANCES,
    CHART,
    CURRENCIES,
    FEEDS,
    POSTINGS,
    RATES,
    Feed,
)
from ledgermart.sources.scratch import ScratchFolder
from ledgermart.sources.warehouse import Warehouse

_OUTCOME_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "delivery": pa.string(),
        "status": pa.string(),
        "rows_affected": pa.int64(),
        "table_rows": pa.int64(),
    }
)


def init_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Create and seed the tables, rerun the setup and return the table inventory.

    The rerun shows that the setup is idempotent and safe to run on every deployment.
    """
    catalog = Catalog(spark, prefix=f"w{uuid.uuid4().hex[:12]}_")
    warehouse = Warehouse(spark, str(ScratchFolder(spark)), catalog=catalog)
    setup.create_tables(warehouse)
    setup.take_over(warehouse, folder)
    setup.create_tables(warehouse)
    return setup.build_table_inventory(catalog)


def csv_to_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Land the inbox files and return each record of the six raw tables as a `|`-delimited string.

    Source text is preserved so that a failed load can be traced back to its file.
    """
    warehouse = _land_inbox(spark, folder)
    return union_all(
        warehouse.read(feed.landed).select(
            lit(feed.name).alias("feed"),
            "file_name",
            array_join(array(*feed.columns), "|", null_replacement="").alias("record"),
        )
        for feed in FEEDS
    )


def landing_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Land the inbox files and return each file's logged row count or rejection reason."""
    csv_file_col = from_json("details", "csv_file string")["csv_file"].alias("csv_file")
    return read_log(_land_inbox(spark, folder)).select(
        "process_name",
        "step_name",
        csv_file_col,
        "status",
        "rows_affected",
        "error_affected",
    )


def raw_to_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Load all six feeds in one run and return the outcome of every delivery."""
    warehouse = create_scratch_warehouse(spark, folder)
    pending_deliveries = [
        Deliveries.dated(feed, deliveries(spark, folder, feed))
        for feed in DELIVERED_FEEDS
    ]
    pending_deliveries.append(_land_currency_deliveries(warehouse, folder))
    outcomes = load_detail(warehouse, pending_deliveries, count_table_rows=True)
    rows = [vars(outcome) | {"delivery": str(outcome.delivery)} for outcome in outcomes]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _OUTCOME_SCHEMA))


def load_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each balance delivery atomically and return the reported balances."""
    return _load_detail_table(spark, folder, BALANCES)


def load_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the postings, which have no key, with the latest valid extract and return them."""
    return _load_detail_table(spark, folder, POSTINGS)


def load_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each account delivery atomically and return the account versions."""
    return _load_detail_table(spark, folder, ACCOUNTS)


def load_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the exchange rate deliveries and return the resulting table.

    The source has duplicate keys, which are deduplicated by longest validity, then highest rate.
    """
    return _load_detail_table(spark, folder, RATES)


def load_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert and return the chart of accounts, truncating names to their column widths."""
    return _load_detail_table(spark, folder, CHART)


def load_currencies(spark: SparkSession, folder: str) -> DataFrame:
    """Land, clean and upsert the Latin-1 currency files in name order and return the table."""
    warehouse = create_scratch_warehouse(spark)
    load_feed(warehouse, _land_currency_deliveries(warehouse, folder))
    return warehouse.read(CURRENCIES.detail)


def _load_detail_table(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, folder)
    load_feed(warehouse, Deliveries.dated(feed, deliveries(spark, folder, feed)))
    return warehouse.read(feed.detail)


def _land_inbox(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    land_files(warehouse, read_inbox_lines(spark, folder))
    return warehouse


def _land_currency_deliveries(warehouse: Warehouse, folder: str) -> Deliveries:
    files_df = land_files(
        warehouse, read_inbox_lines(warehouse.spark, folder), [CURRENCIES]
    )
    return Deliveries.landed(warehouse, CURRENCIES, files_df)
