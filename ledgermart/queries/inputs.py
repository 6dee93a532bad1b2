"""Dates and inputs shared by the predefined queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgermart.periods import Period
from ledgermart.sources.feeds import ACCOUNTS, BALANCES, CHART, POSTINGS, RATES, Feed
from ledgermart.sources.ledger import Ledger
from ledgermart.sources.scratch import ScratchFolder
from ledgermart.sources.tables import read_extract
from ledgermart.sources.text_files import FEED_LINES
from ledgermart.sources.warehouse import Warehouse

OPENING_DATE = date(2017, 12, 31)
JANUARY = Period.month(date(2018, 1, 1))
QUARTER = Period(date(2018, 1, 1), date(2018, 3, 31))

# Feeds that arrive as dated deliveries. Currencies arrive only as files.
DELIVERED_FEEDS = (BALANCES, POSTINGS, ACCOUNTS, RATES, CHART)


def create_scratch_warehouse(
    spark: SparkSession, folder: str | None = None
) -> Warehouse:
    """Create a scratch warehouse whose initial detail layer is the extracts in `folder`."""
    return Warehouse(spark, str(ScratchFolder(spark)), inherits=folder)


def create_warehouse_and_ledger(
    spark: SparkSession, folder: str
) -> tuple[Warehouse, Ledger]:
    """Create a scratch warehouse and a ledger, both backed by the extracts in `folder`."""
    return create_scratch_warehouse(spark, folder), Ledger.from_extracts(spark, folder)


def deliveries(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read the feed's raw dated deliveries."""
    return read_extract(spark, folder, feed.delivered)


def read_all_deliveries(
    spark: SparkSession, folder: str
) -> list[tuple[Feed, DataFrame]]:
    """Return each feed in `DELIVERED_FEEDS` paired with its raw dated deliveries."""
    return [(feed, deliveries(spark, folder, feed)) for feed in DELIVERED_FEEDS]


def read_inbox_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of the CSV files in the inbox."""
    return read_extract(spark, folder, FEED_LINES)
