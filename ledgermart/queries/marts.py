"""Queries that build, restate, export and import the marts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgermart.analytics.corrections import find_stale_days
from ledgermart.analytics.reports import report_differences
from ledgermart.functions.money import zero_if_null
from ledgermart.operators.sets import union_all
from ledgermart.periods import Period
from ledgermart.plans import closing
from ledgermart.plans.full_run import run_warehouse
from ledgermart.plans.loading import Deliveries, load_detail, load_feed
from ledgermart.plans.nightly import run_nightly_refresh
from ledgermart.plans.report_files import export_report, import_report
from ledgermart.plans.restating import get_ledger_as_of, restate_month
from ledgermart.plans.tying_out import tie_out
from ledgermart.queries.inputs import (
    JANUARY,
    OPENING_DATE,
    QUARTER,
    read_all_deliveries,
    deliveries,
    read_inbox_lines,
    create_scratch_warehouse,
    create_warehouse_and_ledger,
)
from ledgermart.sources.feeds import ACCOUNTS, POSTINGS, RATES, REPORT_FILES
from ledgermart.sources.ledger import Ledger
from ledgermart.sources.tables import (
    BALANCE,
    REPORT,
    REPORT_AMOUNTS,
    REPORT_CHANGES,
    REPORT_COPY,
    TURNOVER,
    read_extract,
)
from ledgermart.sources.text_files import FEED_LINES, read_single_file
from ledgermart.sources.warehouse import collect_distinct_values


def opening_balance(
    spark: SparkSession, folder: str, on_date: date = OPENING_DATE
) -> DataFrame:
    """Seed the balance mart from the `on_date` snapshot and return it.

    All later balances are rolled forward from these rows.
    """
    warehouse, ledger = create_warehouse_and_ledger(spark, folder)
    closing.write_opening_balance(warehouse, ledger, on_date)
    return warehouse.read(BALANCE)


def account_turnover(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Build the turnover mart for `period`, or for all days with postings if omitted.

    The mart contains each account's daily debits and credits, in account currency and in roubles.
    """
    warehouse, ledger = create_warehouse_and_ledger(spark, folder)
    if period:
        closing.write_turnover(warehouse, ledger, period)
    else:
        closing.write_all_turnover(warehouse, ledger)
    return warehouse.read(TURNOVER)


def account_balance(
    spark: SparkSession, folder: str, period: Period = JANUARY
) -> DataFrame:
    """Build each account's daily balances for `period`, starting from the year-end snapshot."""
    warehouse, ledger = create_warehouse_and_ledger(spark, folder)
    closing.close_days(warehouse, ledger, period, OPENING_DATE)
    return warehouse.read(BALANCE, period.days())


def trial_balance(
    spark: SparkSession, folder: str, report_date: date = date(2018, 2, 1)
) -> DataFrame:
    """Build the regulatory trial balance for the month before `report_date` from the marts."""
    warehouse, ledger = create_warehouse_and_ledger(spark, folder)
    period = Period.reported_on(report_date)
    closing.close_days(warehouse, ledger, period, OPENING_DATE)
    closing.write_reports(warehouse, ledger, [period])
    return warehouse.read(REPORT)


def month_close(spark: SparkSession, folder: str, month: Period = JANUARY) -> DataFrame:
    """Close a month and return the control totals of all three marts for sign-off."""
    warehouse, ledger = create_warehouse_and_ledger(spark, folder)
    closing.close_months(warehouse, ledger, month, OPENING_DATE)
    return closing.compute_control_totals(warehouse, month)


def daily_close(
    spark: SparkSession, folder: str, day: date = date(2018, 2, 1)
) -> DataFrame:
    """Close `day` incrementally and return each account's turnover and balance.

    This is the nightly run: it reads one day of postings and one day of balances.
    """
    warehouse, ledger = create_warehouse_and_ledger(spark, folder)
    close_period = Period.day(day)
    closing.close_days(warehouse, ledger, Period.day(close_period.eve), OPENING_DATE)
    closing.close_days(warehouse, ledger, close_period)
    balances_df = warehouse.read(BALANCE, [day])
    turnover_df = warehouse.read(TURNOVER, [day])
    return balances_df.join(turnover_df, list(BALANCE.key), "left").select(
        *BALANCE.key,
        *[
            zero_if_null(name).alias(name)
            for name in ("debet_amount_rub", "credit_amount_rub")
        ],
        "balance_out",
        "balance_out_rub",
    )


def quarter_backfill(
    spark: SparkSession, folder: str, months: Period = QUARTER
) -> DataFrame:
    """Close several months, with one write per mart, and return their trial balances."""
    warehouse, ledger = create_warehouse_and_ledger(spark, folder)
    closing.close_months(warehouse, ledger, months, OPENING_DATE)
    return warehouse.read(REPORT)


def turnover_slice_rerun(
    spark: SparkSession, folder: str, period: Period = JANUARY
) -> DataFrame:
    """Reload the postings, recompute only `period` and return the full turnover mart.

    Other days are unchanged, so a correction does not affect what was already reported.
    """
    warehouse, ledger = create_warehouse_and_ledger(spark, folder)
    closing.write_all_turnover(warehouse, ledger)
    load_feed(
        warehouse, Deliveries.dated(POSTINGS, deliveries(spark, folder, POSTINGS))
    )
    closing.write_turnover(warehouse, Ledger.from_warehouse(warehouse), period)
    return warehouse.read(TURNOVER)


def stale_turnover_days(
    spark: SparkSession, folder: str, period: Period = QUARTER
) -> DataFrame:
    """Write the turnover mart, load the account and rate deliveries, and list the days to rerun.

    These deliveries make retroactive changes that do not appear in the marts' audit log entries.
    """
    warehouse, ledger = create_warehouse_and_ledger(spark, folder)
    closing.write_turnover(warehouse, ledger, period)
    feeds = (ACCOUNTS, RATES)
    load_detail(
        warehouse,
        [Deliveries.dated(feed, deliveries(spark, folder, feed)) for feed in feeds],
    )
    return find_stale_days(
        warehouse.read(TURNOVER), Ledger.from_warehouse(warehouse), period
    )


def late_posting_restatement(
    spark: SparkSession, folder: str, cut_off: datetime = datetime(2018, 2, 1)
) -> DataFrame:
    """Close January as of `cut_off`, then restate it with the late-arriving postings.

    Returns the report lines that changed and must be refiled.
    """
    warehouse, ledger = create_warehouse_and_ledger(spark, folder)
    closing.close_months(
        warehouse, get_ledger_as_of(ledger, cut_off), JANUARY, OPENING_DATE
    )
    return restate_month(warehouse, ledger, JANUARY, cut_off)


def nightly_refresh(
    spark: SparkSession, folder: str, month: Period = JANUARY
) -> DataFrame:
    """Close a month, run the nightly refresh per delivery date and return the report changes."""
    warehouse, ledger = create_warehouse_and_ledger(spark, folder)
    closing.close_months(warehouse, ledger, month, OPENING_DATE)
    raw_deliveries = read_all_deliveries(spark, folder)
    for run_date in collect_distinct_values(
        union_all(df for _, df in raw_deliveries), "delivered_on"
    ):
        run_nightly_refresh(warehouse, raw_deliveries, run_date, month, OPENING_DATE)
    key_cols = "delivered_on", "ledger_account", "characteristic"
    return warehouse.read(REPORT_CHANGES).select(
        *key_cols, "action", "chapter", *REPORT_AMOUNTS
    )


def report_tie_out(
    spark: SparkSession, folder: str, months: Period = QUARTER
) -> DataFrame:
    """Close the months and reconcile their reports to the daily marts, explaining any exclusions.

    Raises ValueError if the totals of the reported accounts do not match the stored report.
    """
    warehouse, ledger = create_warehouse_and_ledger(spark, folder)
    closing.close_months(warehouse, ledger, months, OPENING_DATE)
    result = tie_out(warehouse, ledger, months)
    if discrepancies := result.gaps.collect():
        raise ValueError(f"the report does not tie to the daily marts: {discrepancies}")
    return result.scopes


def report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Close the quarter, export its trial balances and return the lines of the file."""
    warehouse, ledger = create_warehouse_and_ledger(spark, folder)
    closing.close_months(warehouse, ledger, QUARTER, OPENING_DATE)
    path = str(warehouse.root / f"{REPORT.name}.csv")
    export_report(warehouse, path)
    lines_df = read_single_file(spark, path, REPORT_FILES)
    return lines_df.select("line_no", lines_df.line_bytes.cast("string").alias("line"))


def report_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import the inbox's trial balance files and return the report copy.

    Files may have been edited manually, so they are never loaded into the mart itself.
    """
    warehouse = create_scratch_warehouse(spark)
    import_report(warehouse, read_inbox_lines(spark, folder))
    return warehouse.read(REPORT_COPY)


def report_copy_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cells and lines that differ between the offices' report copies and the mart.

    The mart is seeded with the historical reports before the quarter is closed.
    """
    warehouse, ledger = create_warehouse_and_ledger(spark, folder)
    warehouse.replace(
        REPORT, read_extract(spark, folder, REPORT.like("report_history"))
    )
    closing.close_months(warehouse, ledger, QUARTER, OPENING_DATE)
    import_report(
        warehouse, read_extract(spark, folder, FEED_LINES.like("report_copy_lines"))
    )
    return report_differences(warehouse.read(REPORT), warehouse.read(REPORT_COPY.full))


def files_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on the inbox for January and return the re-imported trial balance."""
    warehouse = create_scratch_warehouse(spark, folder)
    path = str(warehouse.root / f"{REPORT.name}.csv")
    run_warehouse(
        warehouse, read_inbox_lines(spark, folder), JANUARY, OPENING_DATE, path
    )
    return warehouse.read(REPORT_COPY)
