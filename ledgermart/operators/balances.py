"""Opening balances and balance roll-forward.

A day's balance is the previous day's plus the signed turnover, i.e. a running sum. It only changes
on days with postings or a new account version, so it is computed for just those days and kept as
*spans* of constant balance. Most reports use the spans directly; the daily mart explodes them.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    greatest,
    lead,
    least,
    lit,
    row_number,
    when,
)

from ledgermart.functions.accounts import side_sign, balance_change
from ledgermart.functions.dates import explode_date_range
from ledgermart.functions.money import (
    MONEY_TYPE,
    SUBTOTAL_TYPE,
    convert_amount,
    zero_if_null,
)
from ledgermart.operators.ordering import cumulative_window
from ledgermart.operators.sets import union_all
from ledgermart.operators.skew import join_on
from ledgermart.operators.turnover import (
    compute_account_turnover,
    convert_to_roubles,
    compute_native_turnover,
)
from ledgermart.operators.validity import (
    VERSION_START,
    build_daily_rates,
    join_rate,
    within_span,
)
from ledgermart.periods import ONE_DAY, Period
from ledgermart.sources.ledger import Ledger
from ledgermart.sources.tables import BALANCE, TURNOVER


def compute_opening_balance(ledger: Ledger, on_date: date) -> DataFrame:
    """Return the balance snapshot for `on_date`, converted to roubles by each row's currency."""
    rates = build_daily_rates(ledger.rates, Period.day(on_date))
    with_rates_df = join_rate(ledger.snapshot(on_date), rates, "on_date")
    balance_rub = convert_amount(col("balance_out"), col("rate"))
    return with_rates_df.withColumn("balance_out_rub", balance_rub).select(
        BALANCE.columns
    )


def build_side_spans(accounts: DataFrame, period: Period) -> DataFrame:
    """Build per-account spans covering the period, each with its `sign` and `currency_rk`.

    Each day uses the latest version started by then, falling back to the earliest; end dates are
    ignored. An unknown side resets the balance, and `era` is the running count of those resets.
    """
    version_window = Window.partitionBy("account_rk").orderBy(VERSION_START)
    effective_start = when(row_number().over(version_window) > 1, col(VERSION_START))
    valid_from, valid_to = period.clip(
        effective_start, date_sub(lead(VERSION_START).over(version_window), 1)
    )
    return (
        accounts.withColumns(
            {"valid_from": valid_from, "valid_to": valid_to, "sign": side_sign()}
        )
        .where(col("valid_from") <= col("valid_to"))
        .withColumn(
            "era", count_if(col("sign") == 0).over(cumulative_window(version_window))
        )
        .select("account_rk", "valid_from", "valid_to", "sign", "currency_rk", "era")
    )


def net_debit(suffix: str = "") -> Column:
    """Return debit turnover minus credit turnover, treating nulls as 0."""
    return zero_if_null(f"debet_amount{suffix}") - zero_if_null(
        f"credit_amount{suffix}"
    )


def compute_balance_spans(
    opening_balances: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    period: Period,
    suffixes: Sequence[str] = ("", "_rub"),
) -> DataFrame:
    """Compute balance spans (`valid_from`..`valid_to`) covering the period for all `accounts`.

    `opening_balances` is as of the day before the period, and `turnover` holds the period's daily
    rows. Missing and null amounts are treated as 0. Each span has its `sign` and `currency_rk`,
    the turnover columns of its first day (null if there was none) and a `balance_out<suffix>` per
    suffix (null for an unknown side). Each balance is rolled forward from the amounts with the
    same suffix, so rouble balances stay at historical rates.
    """
    side_spans = build_side_spans(accounts, period)
    has_side = col("sign") != 0
    deltas = {
        f"balance_out{s}": balance_change(net_debit(s), col("sign")) for s in suffixes
    }

    # A balance span starts at each side span (the first carries the opening balance) and on each
    # day with turnover. An account thus has at most two rows a day, regardless of posting volume.
    is_opening = has_side & (col("valid_from") == period.start)
    span_starts = join_on(
        side_spans,
        opening_balances.select("account_rk", *deltas),
        ["account_rk"],
        "left",
        is_opening,
    )
    movements = _join_side_spans(turnover, side_spans).withColumns(
        deltas | {"valid_from": col("on_date")}
    )

    era_window = Window.partitionBy("account_rk", "era").orderBy(
        "valid_from", "on_date"
    )
    running_totals = {
        name: F.sum(name).over(cumulative_window(era_window)) for name in deltas
    }
    valid_to = least("valid_to", date_sub(lead("valid_from").over(era_window), 1))
    return (
        union_all([span_starts, movements])
        .withColumns(running_totals | {"valid_to": valid_to})
        .where(col("valid_from") <= col("valid_to"))
        .withColumns(
            {
                name: when(has_side, zero_if_null(name).cast(MONEY_TYPE))
                for name in running_totals
            }
        )
        .drop("on_date", "era")
    )


def aggregate_turnover_by_interval(
    turnover: DataFrame,
    accounts: DataFrame,
    period: Period,
    cutoff_dates: Sequence[date] = (),
) -> DataFrame:
    """Aggregate daily turnover over intervals bounded by account versions and `cutoff_dates`.

    Each interval's total is dated to its first day. This preserves the interval's closing balance
    and leaves a few rows per account to roll forward instead of one per active day.
    """
    interval_starts = [
        when(col("on_date") > end, end + ONE_DAY) for end in (period.eve, *cutoff_dates)
    ]
    aggregates = [
        F.sum(name)
        .cast(SUBTOTAL_TYPE if dtype.startswith("decimal") else "bigint")
        .alias(name)
        for name, dtype in turnover.drop(*TURNOVER.key).dtypes
    ]
    return (
        _join_side_spans(turnover, build_side_spans(accounts, period))
        .groupBy(
            "account_rk", greatest("valid_from", *interval_starts).alias("on_date")
        )
        .agg(*aggregates)
    )


def roll_forward_balances(ledger: Ledger, period: Period) -> DataFrame:
    """Compute balance spans from the ledger, starting from the snapshot at `period.eve`."""
    turnover = compute_account_turnover(ledger, period).select(TURNOVER.columns)
    return compute_balance_spans(
        compute_opening_balance(ledger, period.eve), turnover, ledger.accounts, period
    )


def compute_balances_at_dates(
    ledger: Ledger,
    period: Period,
    cutoff_dates: Sequence[date] = (),
    among: DataFrame | None = None,
) -> DataFrame:
    """Compute balance spans that are only accurate on `cutoff_dates` and the period's last day.

    Cheaper than `roll_forward_balances`. The spans also include an `active_days` count. If `among`
    is given, only the accounts in it are processed.
    """
    turnover = compute_native_turnover(ledger.postings_in(period))
    if among is not None:
        turnover = turnover.join(among, "account_rk", "semi")
        ledger = replace(
            ledger, accounts=ledger.accounts.join(among, "account_rk", "semi")
        )
    daily_turnover = convert_to_roubles(turnover, ledger, period).select(
        TURNOVER.columns
    )
    turnover = aggregate_turnover_by_interval(
        daily_turnover.withColumn("active_days", lit(1)),
        ledger.accounts,
        period,
        cutoff_dates,
    )
    return compute_balance_spans(
        compute_opening_balance(ledger, period.eve), turnover, ledger.accounts, period
    )


def compute_native_balances(
    ledger: Ledger, period: Period, turnover: DataFrame | None = None
) -> DataFrame:
    """Like `roll_forward_balances`, but omit the rouble amounts to avoid both lookups.

    `turnover` overrides the period's native turnover, e.g. with a pre-aggregated version.
    """
    if turnover is None:
        turnover = compute_native_turnover(ledger.postings_in(period))
    return compute_balance_spans(
        ledger.snapshot(period.eve), turnover, ledger.accounts, period, [""]
    )


def get_closing_balances(spans: DataFrame, period: Period) -> DataFrame:
    """Return each account's balances at the end of the period that the spans cover."""
    closing_spans = spans.where(col("valid_to") == period.end)
    return closing_spans.select("account_rk", "balance_out", "balance_out_rub")


def explode_daily_balances(spans: DataFrame) -> DataFrame:
    """Explode spans into one row per account and day, matching the balance mart's schema."""
    return spans.withColumn(
        "on_date", explode_date_range("valid_from", "valid_to")
    ).select(BALANCE.columns)


def _join_side_spans(turnover: DataFrame, side_spans: DataFrame) -> DataFrame:
    return join_on(
        turnover, side_spans, ["account_rk"], "inner", within_span("on_date")
    )
