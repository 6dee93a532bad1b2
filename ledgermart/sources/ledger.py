"""The detail tables that marts and reports are computed from."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from ledgermart.periods import Period
from ledgermart.sources.feeds import ACCOUNTS, ARRIVED_POSTINGS, BALANCES, CHART, RATES
from ledgermart.sources.tables import Table, read_extract
from ledgermart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Ledger:
    """Postings, balance snapshots, account versions, exchange rates and the chart of accounts."""

    postings: DataFrame
    snapshots: DataFrame
    accounts: DataFrame
    rates: DataFrame
    chart: DataFrame

    @classmethod
    def from_extracts(cls, spark: SparkSession, folder: str) -> Ledger:
        """Load the ledger from a folder of Parquet extracts."""
        return cls._read_with(partial(read_extract, spark, folder))

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> Ledger:
        """Load the current ledger from the warehouse's detail layer."""
        return cls._read_with(warehouse.read)

    @classmethod
    def _read_with(cls, read_table: Callable[[Table], DataFrame]) -> Ledger:
        return cls(
            postings=read_table(ARRIVED_POSTINGS),
            snapshots=read_table(BALANCES.detail),
            accounts=read_table(ACCOUNTS.detail),
            rates=read_table(RATES.detail),
            chart=read_table(CHART.detail),
        )

    def with_postings(self, condition: Column) -> Ledger:
        """Return a copy of the ledger with postings filtered by `condition`."""
        return replace(self, postings=self.postings.where(condition))

    def postings_in(self, period: Period) -> DataFrame:
        """Return the postings dated within `period`."""
        return self.postings.where(period.holds("oper_date"))

    def snapshot(self, on_date: date) -> DataFrame:
        """Return the source-reported balance snapshot for `on_date`."""
        return self.snapshots.where(Period.day(on_date).holds("on_date"))

    def posting_days(self) -> Period:
        """Return the period from the earliest to the latest posting. Triggers one Spark job."""
        return Period.covering(self.postings, "oper_date")
