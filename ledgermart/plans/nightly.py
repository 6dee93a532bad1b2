"""Nightly job that loads a day's deliveries and records their effect on a closed month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from ledgermart.analytics.reports import report_changes
from ledgermart.functions.dates import date_literal
from ledgermart.periods import ONE_DAY, Period
from ledgermart.plans import closing
from ledgermart.plans.loading import Deliveries, DeliveryOutcome, load_detail
from ledgermart.sources.audit_log import Step, logged
from ledgermart.sources.feeds import ACCOUNTS, BALANCES, CHART, POSTINGS, RATES, Feed
from ledgermart.sources.ledger import Ledger
from ledgermart.sources.scratch import scratch_scope
from ledgermart.sources.tables import REPORT, REPORT_CHANGES, Table
from ledgermart.sources.warehouse import Warehouse

PROCESS = "nightly_refresh"

# Snapshots of the report taken before each nightly refresh, so a rerun records the same changes.
_EVENING_REPORTS = Table(
    "logs",
    "evening_reports",
    REPORT.types | {"delivered_on": "date"},
    partition="delivered_on",
)


def run_nightly_refresh(
    warehouse: Warehouse,
    raw_deliveries: Sequence[tuple[Feed, DataFrame]],
    run_date: date,
    month: Period,
    opening_date: date,
) -> list[DeliveryOutcome]:
    """Load the deliveries for `run_date`, refresh the month's marts and record report changes.

    Only marts that depend on a loaded feed are rewritten. A missing or failed delivery leaves its
    table unchanged and does not stop the run.
    """
    date_filter = Period.day(run_date).holds("delivered_on")
    outcomes = load_detail(
        warehouse,
        [Deliveries.dated(feed, df.where(date_filter)) for feed, df in raw_deliveries],
    )
    loaded_feeds = {outcome.table_name for outcome in outcomes if not outcome.error}
    if not loaded_feeds:
        return outcomes

    def add_delivery_date(df: DataFrame) -> DataFrame:
        return df.withColumn("delivered_on", date_literal(run_date))

    step = Step("refresh_marts", {"delivered_on": run_date})
    with logged(warehouse, PROCESS, [step]), scratch_scope(warehouse.spark):
        if warehouse.read(_EVENING_REPORTS, [run_date]).isEmpty():
            snapshot_df = add_delivery_date(closing.read_report(warehouse, month))
            warehouse.replace_slices(_EVENING_REPORTS, snapshot_df)
        _refresh_marts(warehouse, loaded_feeds, month, opening_date)
        baseline_df = warehouse.read(_EVENING_REPORTS, [run_date])
        changes_df = add_delivery_date(
            report_changes(baseline_df, closing.read_report(warehouse, month))
        )
        step.rows = warehouse.replace_slices(REPORT_CHANGES, changes_df, [run_date])[
            run_date
        ]
    return outcomes


def _refresh_marts(
    warehouse: Warehouse, loaded_feeds: set[str], month: Period, opening_date: date
) -> None:
    ledger = Ledger.from_warehouse(warehouse)
    period = Period(opening_date + ONE_DAY, month.end)
    if loaded_feeds & {BALANCES.name, RATES.name}:
        closing.write_opening_balance(warehouse, ledger, opening_date)
    if loaded_feeds & {POSTINGS.name, ACCOUNTS.name, RATES.name}:
        closing.write_turnover(warehouse, ledger, period)
    if loaded_feeds - {CHART.name}:
        closing.write_balances(warehouse, ledger, period)
    closing.write_reports(warehouse, ledger, [month])
