"""Data quality checks for deliveries, versioned tables, postings and imported reports."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgermart.analytics import balances, controls, dimensions, repeats, reports
from ledgermart.analytics import deliveries as delivery_checks
from ledgermart.operators.conform import parse_feed_files
from ledgermart.operators.sets import union_all
from ledgermart.plans.completeness import check_delivery_days, check_inbox
from ledgermart.plans.loading import quarantine_invalid_rows
from ledgermart.queries.inputs import (
    DELIVERED_FEEDS,
    QUARTER,
    read_all_deliveries,
    deliveries,
    read_inbox_lines,
    create_scratch_warehouse,
)
from ledgermart.queries.loads import load_currencies
from ledgermart.sources.feeds import ACCOUNTS, POSTINGS, REPORT_FILES, Feed
from ledgermart.sources.ledger import Ledger
from ledgermart.sources.tables import QUARANTINE

DeliveryCheck = Callable[[DataFrame, Feed], DataFrame]


def rejected_values(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every delivered row that would fail a load, and count the invalid values.

    This gives the data provider all errors at once, rather than one per failed load.
    """
    warehouse = create_scratch_warehouse(spark)
    quarantine_invalid_rows(warehouse, read_all_deliveries(spark, folder))
    return delivery_checks.summarize_invalid_values(warehouse.read(QUARANTINE))


def feed_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status of every expected feed, for the inbox and for each delivery date.

    A missing feed does not block a close, so this check reveals when stale data was used.
    """
    warehouse = create_scratch_warehouse(spark)
    inbox_status_df = check_inbox(warehouse, read_inbox_lines(spark, folder))
    return inbox_status_df.union(
        check_delivery_days(warehouse, read_all_deliveries(spark, folder))
    )


def repeated_delivery_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys per delivery. One variant means exact duplicates; more, a conflict."""
    keyed_feeds = [feed for feed in DELIVERED_FEEDS if feed.key]
    return _run_check_per_feed(
        spark, folder, keyed_feeds, delivery_checks.repeated_keys
    )


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of every delivery, including values that a load would truncate."""
    return _run_check_per_feed(
        spark, folder, DELIVERED_FEEDS, delivery_checks.column_profile
    )


def account_upsert_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List the account versions each delivery inserts or updates, as upserts keep no history."""
    existing_df = Ledger.from_extracts(spark, folder).accounts
    return delivery_checks.upsert_changes(
        existing_df, deliveries(spark, folder, ACCOUNTS), ACCOUNTS
    )


def posting_reload_diff(spark: SparkSession, folder: str) -> DataFrame:
    """List the postings that each full extract adds or removes, to identify the days to rerun."""
    return delivery_checks.reload_differences(
        deliveries(spark, folder, POSTINGS), POSTINGS
    )


def validity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find overlaps, gaps and inverted intervals in accounts, rates and the chart of accounts.

    Lookups resolve all three silently, so they would otherwise go unnoticed.
    """
    return dimensions.validity_conflicts(Ledger.from_extracts(spark, folder))


def currency_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts whose currency code does not match the currency table at quarter end.

    Amounts are converted by currency key but reported by code, so the two must agree.
    """
    accounts_df = Ledger.from_extracts(spark, folder).accounts
    return dimensions.currency_code_conflicts(
        accounts_df, load_currencies(spark, folder), QUARTER.end
    )


def double_entry_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report incomplete and unbalanced postings, and total debits versus credits, per day."""
    return controls.double_entry_check(Ledger.from_extracts(spark, folder))


def postings_outside_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Find legs booked to accounts that were unknown, not yet open, closed or between versions."""
    return controls.postings_outside_validity(Ledger.from_extracts(spark, folder))


def rate_fallback_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Report turnover converted at the fallback rate of 1 because an account or rate is missing."""
    return controls.rate_fallback_exposure(Ledger.from_extracts(spark, folder))


def off_rate_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Flag for review cross-currency postings that deviate from the official rates by over 5%."""
    return controls.off_rate_postings(Ledger.from_extracts(spark, folder))


def duplicate_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings that occur more than once. They have no key, so the marts count every copy."""
    return repeats.duplicate_postings(Ledger.from_extracts(spark, folder).postings)


def reversal_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match postings to their reversals and compute the number of days between them."""
    return repeats.match_reversals(Ledger.from_extracts(spark, folder).postings)


def balance_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the quarter's reported balances with those rolled forward from postings.

    A reconciliation break means that the warehouse and source system contain different postings.
    """
    return balances.reconcile_balances(Ledger.from_extracts(spark, folder), QUARTER)


def imported_report_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check the arithmetic and continuity of the inbox's trial balances to detect manual edits."""
    records_df, _ = parse_feed_files(read_inbox_lines(spark, folder), REPORT_FILES)
    return reports.check_reports(records_df)


def _run_check_per_feed(
    spark: SparkSession, folder: str, feeds: Sequence[Feed], check: DeliveryCheck
) -> DataFrame:
    def run_check(feed: Feed) -> DataFrame:
        table_name_col = lit(feed.delivered.name).alias("table_name")
        return check(deliveries(spark, folder, feed), feed).select(table_name_col, "*")

    return union_all(map(run_check, feeds))
