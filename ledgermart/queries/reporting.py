"""Accounting reports computed directly from the detail tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgermart.analytics import (
    balances,
    corrections,
    dimensions,
    flows,
    reports,
    statements,
)
from ledgermart.operators.trial_balance import (
    compute_figures_from_ledger,
    trial_balance,
)
from ledgermart.periods import ONE_DAY, Period
from ledgermart.queries.inputs import JANUARY, OPENING_DATE, QUARTER
from ledgermart.queries.loads import load_exchange_rates
from ledgermart.sources.ledger import Ledger


def posting_legs_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each posting leg with its account version, rate and rouble amount for drill-down."""
    return statements.enriched_legs(Ledger.from_extracts(spark, folder))


def account_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Build each account's quarterly statement: ordered posting legs with a running balance."""
    return statements.account_statements(Ledger.from_extracts(spark, folder), QUARTER)


def account_turnover_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Compute opening balance, turnover and closing balance per account and month of the quarter.

    The trial balance lines are aggregated from these figures.
    """
    return statements.turnover_sheet(Ledger.from_extracts(spark, folder), QUARTER)


def daily_rate_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the marts' daily exchange rate per currency, from the opening date to quarter end."""
    period = Period(OPENING_DATE, QUARTER.end)
    return dimensions.rate_calendar(Ledger.from_extracts(spark, folder), period)


def account_chart_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Map January's accounts to the chart of accounts to find missing lines and side mismatches."""
    return dimensions.chart_mapping(Ledger.from_extracts(spark, folder), JANUARY)


def account_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-overlapping account versions that can be joined by date without fan-out."""
    return dimensions.account_timeline(Ledger.from_extracts(spark, folder).accounts)


def trial_balance_any_date(
    spark: SparkSession,
    folder: str,
    report_date: date = date(2018, 3, 31),
    opening_date: date = OPENING_DATE,
) -> DataFrame:
    """Compute the trial balance for the month before `report_date`, which can be any day.

    Balances are rolled forward from the snapshot of `opening_date`, which must precede that month.
    """
    ledger = Ledger.from_extracts(spark, folder)
    period = Period.reported_on(report_date)
    figures = compute_figures_from_ledger(
        ledger, Period(opening_date + ONE_DAY, period.end), [period]
    )
    return trial_balance(figures, ledger, [period])


def trial_balance_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up January's trial balance with subtotals by account group and chapter for each side."""
    return reports.rollup_report(
        trial_balance_any_date(spark, folder, date(2018, 2, 1))
    )


def trial_balance_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each trial balance line's opening balance to the prior month's closing balance."""
    return reports.bridge_months(Ledger.from_extracts(spark, folder), QUARTER)


def rate_correction_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the impact of the delivered rate corrections on each account's rouble figures."""
    ledger = Ledger.from_extracts(spark, folder)
    corrected_rates = load_exchange_rates(spark, folder)
    return corrections.rate_correction_effects(ledger, corrected_rates, QUARTER)


def average_daily_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's average, minimum and maximum daily balance per month of the quarter.

    These are the basis for interest and reserve calculations.
    """
    return balances.average_daily_balances(Ledger.from_extracts(spark, folder), QUARTER)


def currency_revaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare foreign-currency balances at month-end rates with their historical rouble value.

    The marts never revalue, so the difference is an unrealized gain or loss that they omit.
    """
    return balances.currency_revaluation(Ledger.from_extracts(spark, folder), QUARTER)


def currency_position(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the bank's FX exposure (assets minus liabilities) per currency and day."""
    return balances.currency_position(Ledger.from_extracts(spark, folder), QUARTER)


def negative_balance_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find date ranges in the quarter when an account had a negative (wrong-side) balance."""
    return balances.negative_spells(Ledger.from_extracts(spark, folder), QUARTER)


def dormant_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return open accounts with no postings in the quarter's last 60 days, and their balances."""
    return balances.dormant_accounts(Ledger.from_extracts(spark, folder), QUARTER)


def balance_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """Break down positive quarter-end balances by age to separate stable from recent funds."""
    return balances.balance_ageing(Ledger.from_extracts(spark, folder), QUARTER)


def correspondence_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly postings by debit and credit ledger account to show flows between them."""
    return flows.correspondence_matrix(Ledger.from_extracts(spark, folder))


def counterparty_netting(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the net monthly rouble flow for each pair of counterparty accounts."""
    return flows.counterparty_netting(Ledger.from_extracts(spark, folder))


def top_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 accounts by turnover per month and ledger account, with their share."""
    return flows.top_accounts(Ledger.from_extracts(spark, folder))


def turnover_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when an account's debits exceed 10 times its trailing 30-day average."""
    return flows.turnover_spikes(Ledger.from_extracts(spark, folder))


def monetary_unit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a repeatable audit sample: account-days containing every millionth debited rouble."""
    return flows.monetary_unit_sample(Ledger.from_extracts(spark, folder))
