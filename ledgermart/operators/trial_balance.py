"""The trial balance (regulatory form 101) and its underlying per-account figures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_sub, desc, lit, struct, when

from ledgermart.functions.accounts import ROUBLE_CODES, is_rouble, ledger_account
from ledgermart.functions.money import SUBTOTAL_TYPE, sum_or_zero
from ledgermart.operators.balances import (
    compute_balances_at_dates,
    compute_opening_balance,
)
from ledgermart.operators.ordering import first_per_key
from ledgermart.operators.sets import union_all
from ledgermart.operators.validity import VERSION_END, VERSION_START
from ledgermart.periods import Period, cross_join_periods
from ledgermart.sources.ledger import Ledger
from ledgermart.sources.tables import REPORT, REPORT_PERIOD

# Maps each report measure to the per-account column it aggregates.
MEASURE_SOURCE_COLUMNS = {
    "balance_in": "balance_in_rub",
    "turn_deb": "debet_amount_rub",
    "turn_cre": "credit_amount_rub",
    "balance_out": "balance_out_rub",
}


def compute_figures_from_marts(
    balances: DataFrame, turnover: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Compute each account's figures per period from the daily balance and turnover marts."""
    daily_df = union_all([balances, turnover.withColumn("active_days", lit(1))])
    return _aggregate_period_figures(_to_single_day_spans(daily_df), periods)


def compute_figures_from_ledger(
    ledger: Ledger, balance_period: Period, periods: Sequence[Period]
) -> DataFrame:
    """Compute each known account's figures per period from the ledger, without reading the marts.

    Balances are rolled forward over `balance_period`, which must cover all of `periods`.
    """
    for period in periods:
        if period.start not in balance_period or period.end not in balance_period:
            raise ValueError(
                f"cannot report on {period.start} to {period.end}: "
                f"balances are only known from {balance_period.eve} to {balance_period.end}"
            )
    spans = compute_balances_at_dates(
        ledger, balance_period, sorted({d for p in periods for d in (p.eve, p.end)})
    )
    if any(period.start == balance_period.start for period in periods):
        opening_balances = compute_opening_balance(ledger, balance_period.eve).join(
            ledger.accounts, "account_rk", "semi"
        )
        spans = union_all([spans, _to_single_day_spans(opening_balances)])
    return _aggregate_period_figures(spans, periods)


def get_period_accounts(accounts: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return each account's latest overlapping version per period, with its ledger account."""
    latest_versions = _get_latest_overlapping_versions(
        accounts, "account_rk", VERSION_START, VERSION_END, periods
    )
    return latest_versions.withColumn("ledger_account", ledger_account())


def join_chart(df: DataFrame, chart: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Add the latest-starting chart of accounts row overlapping each period as the struct `chart`.

    A ledger account that is not all digits, or a chart row without an end date, never matches.
    """
    latest_versions = _get_latest_overlapping_versions(
        chart, "ledger_account", "start_date", "end_date", periods
    ).select(
        *REPORT_PERIOD,
        col("ledger_account").alias("number"),
        struct(chart.columns).alias("chart"),
    )
    account_code = col("ledger_account")
    keyed_df = df.withColumn(
        "number",
        when(account_code.rlike(r"\A[0-9]+\z"), account_code.try_cast("bigint")),
    )
    return keyed_df.join(latest_versions, [*REPORT_PERIOD, "number"], "left").drop(
        "number"
    )


def trial_balance(
    figures: DataFrame,
    ledger: Ledger,
    periods: Sequence[Period],
    rouble_codes: Sequence[str] = ROUBLE_CODES,
) -> DataFrame:
    """Compute opening, debit, credit and closing amounts per period, ledger account and side.

    All amounts are in roubles: `_rub` covers rouble accounts, `_val` the others, `_total` both.
    An account that is valid on any day of a period is included for the whole period, and groups
    without turnover are still reported.
    """
    accounts = get_period_accounts(ledger.accounts, periods).select(
        *REPORT_PERIOD,
        "account_rk",
        "ledger_account",
        col("char_type").alias("characteristic"),
        is_rouble(rouble_codes=rouble_codes).alias("is_rouble"),
    )
    currency_filters = {"rub": col("is_rouble"), "val": ~col("is_rouble")}
    aggregates = [
        sum_or_zero(when(condition, col(source_col)))
        .cast(SUBTOTAL_TYPE)
        .alias(f"{measure}_{suffix}")
        for measure, source_col in MEASURE_SOURCE_COLUMNS.items()
        for suffix, condition in currency_filters.items()
    ]
    totals = {
        f"{m}_total": col(f"{m}_rub") + col(f"{m}_val") for m in MEASURE_SOURCE_COLUMNS
    }
    report_df = (
        accounts.join(figures, [*REPORT_PERIOD, "account_rk"], "left")
        .groupBy(*REPORT_PERIOD, "ledger_account", "characteristic")
        .agg(*aggregates)
        .withColumns(totals)
    )
    enriched_df = join_chart(report_df, ledger.chart, periods)
    return REPORT.fit(enriched_df.withColumn("chapter", col("chart.chapter")))


def _to_single_day_spans(daily_df: DataFrame) -> DataFrame:
    return daily_df.withColumns(
        {"valid_from": col("on_date"), "valid_to": col("on_date")}
    )


def _aggregate_period_figures(spans: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Aggregate active days and opening, debit, credit and closing amounts by period and account."""

    def span_contains(day: Column) -> Column:
        return day.between(col("valid_from"), col("valid_to"))

    is_opening = span_contains(date_sub("from_date", 1))
    is_closing = span_contains(col("to_date"))
    starts_in_period = col("valid_from").between(col("from_date"), col("to_date"))
    figure_specs = {
        "balance_in": (is_opening, "balance_out"),
        "debet_amount": (starts_in_period, "debet_amount"),
        "credit_amount": (starts_in_period, "credit_amount"),
        "balance_out": (is_closing, "balance_out"),
    }
    aggregates = [
        sum_or_zero(when(condition, col(source_col + suffix))).alias(
            output_col + suffix
        )
        for suffix in ("", "_rub")
        for output_col, (condition, source_col) in figure_specs.items()
    ]
    return (
        cross_join_periods(spans, periods)
        .where(is_opening | starts_in_period | is_closing)
        .groupBy(*REPORT_PERIOD, "account_rk")
        .agg(
            sum_or_zero(when(starts_in_period, col("active_days"))).alias(
                "active_days"
            ),
            *aggregates,
        )
    )


def _get_latest_overlapping_versions(
    versions: DataFrame,
    key_col: str,
    start_col: str,
    end_col: str,
    periods: Sequence[Period],
) -> DataFrame:
    overlapping_df = cross_join_periods(versions, periods).where(
        (col(start_col) <= col("to_date")) & (col(end_col) >= col("from_date"))
    )
    return first_per_key(overlapping_df, [*REPORT_PERIOD, key_col], [desc(start_col)])
