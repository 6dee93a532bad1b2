"""Test helpers for building small ledgers and files and for inspecting results."""

import io
from collections import Counter
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgermart import Ledger, Period
from ledgermart.functions.accounts import ASSET
from ledgermart.sources.feeds import (
    ACCOUNTS,
    ARRIVED_POSTINGS,
    BALANCES,
    CHART,
    RATES,
    Feed,
)
from ledgermart.sources.text_files import FEED_LINES

YEAR_END = date(2017, 12, 31)
JANUARY = Period.month(date(2018, 1, 1))
FAR_PAST = date(2010, 1, 1)
FAR_FUTURE = date(2099, 12, 31)
ROUBLE, DOLLAR = 1, 2


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 1 January 2018."""
    return YEAR_END + timedelta(number)


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def make_posting(
    on, debit_account, credit_account, debit=1, credit=..., received_at=None
) -> tuple:
    """Build a posting row. The credit amount defaults to the debit amount."""
    arrival = received_at or datetime(on.year, on.month, on.day, 12)
    return (
        on,
        credit_account,
        debit_account,
        money(debit if credit is ... else credit),
        money(debit),
        arrival,
    )


def account(
    key, side=ASSET, currency=ROUBLE, ledger="30101", start=FAR_PAST, end=FAR_FUTURE
) -> tuple:
    code = "643" if currency == ROUBLE else "840"
    return (start, end, key, f"{ledger}{code}{key:012d}", side, currency, code)


def snapshot(key, balance, currency=ROUBLE, on=YEAR_END) -> tuple:
    return (on, key, currency, money(balance))


def make_rate(value, start, end, currency=DOLLAR) -> tuple:
    return (start, end, currency, money(value), "840")


def make_chart_row(
    number, chapter, start=FAR_PAST, end=FAR_FUTURE, side=ASSET
) -> tuple:
    hierarchy = (
        "Balance sheet",
        3,
        "Interbank",
        "Settlements",
        number // 100,
        "Correspondents",
    )
    return (chapter, *hierarchy, number, f"Ledger account {number}", side, start, end)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_ledger(
    spark, postings=(), snapshots=(), accounts=(), rates=(), chart=()
) -> Ledger:
    return Ledger(
        postings=make_df(spark, ARRIVED_POSTINGS.schema, postings),
        snapshots=make_df(spark, BALANCES.detail.schema, snapshots),
        accounts=make_df(spark, ACCOUNTS.detail.schema, accounts),
        rates=make_df(spark, RATES.detail.schema, rates),
        chart=make_df(spark, CHART.detail.schema, chart),
    )


def make_line_rows(feed: Feed, files: dict[str, str | bytes]) -> list[tuple]:
    """Build one numbered row per line from a mapping of file name to content."""
    contents = {
        n: c.encode(feed.encoding) if isinstance(c, str) else c
        for n, c in files.items()
    }
    return [
        (feed.name, name, line_number, line)
        for name, content in contents.items()
        for line_number, line in enumerate(content.split(b"\n"), start=1)
    ]


def make_lines_df(
    spark: SparkSession, feed: Feed, files: dict[str, str | bytes]
) -> DataFrame:
    return make_df(spark, FEED_LINES.schema, make_line_rows(feed, files))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(tuple(row) for row in df.select(*columns or "*").collect())


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns or "*")
    return [tuple(row) for row in selected_df.orderBy(selected_df.columns).collect()]


def largest_task_share(df: DataFrame) -> float:
    """Measure skew as the fraction of rows in the final stage's largest partition."""
    partition_sizes = collect_multiset(
        df.withColumn("task", spark_partition_id()), "task"
    ).values()
    return max(partition_sizes) / sum(partition_sizes)


def count_stored_rows(df: DataFrame) -> int:
    """Count the rows in the Parquet files backing a DataFrame."""
    return sum(pq.read_metadata(file).num_rows for file in df.inputFiles())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()
