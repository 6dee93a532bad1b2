"""Impact analysis of detail table corrections on previously computed figures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, max_by, struct

from ledgermart.functions.money import (
    MONEY_TYPE,
    TOTAL_TYPE,
    convert_amount,
    sum_or_zero,
)
from ledgermart.operators.balances import (
    compute_balance_spans,
    aggregate_turnover_by_interval,
)
from ledgermart.operators.sets import union_all
from ledgermart.operators.skew import skewed_join
from ledgermart.operators.turnover import (
    AMOUNTS,
    LEG_PREFIXES,
    compute_account_turnover,
    convert_to_roubles,
    compute_native_turnover,
)
from ledgermart.operators.validity import build_daily_rates, join_rate
from ledgermart.periods import Period
from ledgermart.sources.ledger import Ledger
from ledgermart.sources.scratch import materialize
from ledgermart.sources.tables import TURNOVER

# Column suffixes for rouble amounts at the stored and corrected rates.
_OLD, _NEW = "_rub", "_new"


def find_stale_days(
    turnover_mart: DataFrame, ledger: Ledger, period: Period
) -> DataFrame:
    """Return the days in the period whose stored turnover differs from the recomputed turnover.

    `accounts` counts the rows that a rerun would insert, delete or update. Comparing the data
    detects changes the audit log misses: reloaded postings, and corrected accounts and rates.
    """
    key = list(TURNOVER.key)
    amounts = struct([name for name in TURNOVER.columns if name not in key])
    stored = turnover_mart.where(period.holds("on_date")).select(
        *key, amounts.alias("stored")
    )
    recomputed = compute_account_turnover(ledger, period).select(
        *key, amounts.alias("fresh")
    )

    def turnover_delta(leg: str) -> Column:
        new, old = (
            sum_or_zero(f"{side}.{leg}amount_rub") for side in ("fresh", "stored")
        )
        return (new - old).cast(TOTAL_TYPE).alias(f"{leg}change_rub")

    return (
        stored.join(recomputed, key, "full")
        .where(~col("stored").eqNullSafe(col("fresh")))
        .groupBy("on_date")
        .agg(count("*").alias("accounts"), *map(turnover_delta, LEG_PREFIXES))
    )


def rate_correction_effects(
    ledger: Ledger, corrected_rates: DataFrame, period: Period
) -> DataFrame:
    """Return accounts whose rouble turnover or closing balance changes under `corrected_rates`.

    Postings are read and aggregated once, then converted at both sets of rates.
    """
    rate_period = Period(period.eve, period.end)
    rates = {
        _OLD: build_daily_rates(ledger.rates, rate_period),
        _NEW: build_daily_rates(corrected_rates, rate_period),
    }

    def with_rouble_amounts(
        df: DataFrame, amount_cols: Sequence[str], suffix: str
    ) -> DataFrame:
        converted = [
            convert_amount(col(name), col("rate")).alias(name + suffix)
            for name in amount_cols
        ]
        return join_rate(df, rates[suffix], "on_date").select(*df.columns, *converted)

    snapshot = ledger.snapshot(period.eve)
    opening = with_rouble_amounts(
        with_rouble_amounts(snapshot, ["balance_out"], _OLD), ["balance_out"], _NEW
    )

    affected = _affected_accounts(ledger, snapshot, corrected_rates)
    native_turnover = compute_native_turnover(ledger.postings_in(period)).join(
        affected, "account_rk", "semi"
    )
    turnover = convert_to_roubles(native_turnover, ledger, period).select(
        *TURNOVER.columns, "currency_rk"
    )
    debit_changed, credit_changed = (col(c + _OLD) != col(c + _NEW) for c in AMOUNTS)
    turnover = with_rouble_amounts(turnover, AMOUNTS, _NEW).select(
        *TURNOVER.key,
        *[amount + suffix for amount in AMOUNTS for suffix in rates],
        (debit_changed | credit_changed).cast("int").alias("changed_days"),
    )
    turnover = aggregate_turnover_by_interval(turnover, ledger.accounts, period)

    old, new = (max_by(f"balance_out{suffix}", "valid_to") for suffix in rates)
    return (
        compute_balance_spans(
            opening, turnover, ledger.accounts, period, suffixes=list(rates)
        )
        .groupBy("account_rk")
        .agg(
            sum_or_zero("changed_days").alias("changed_days"),
            old.alias("balance_rub_before"),
            new.alias("balance_rub_after"),
            (new - old).cast(MONEY_TYPE).alias("difference"),
        )
        .where((col("changed_days") > 0) | (col("difference") != 0))
    )


def _affected_accounts(
    ledger: Ledger, snapshot: DataFrame, corrected_rates: DataFrame
) -> DataFrame:
    """Return accounts with a version or an opening balance in a currency whose rates changed."""
    all_rates = union_all([ledger.rates, corrected_rates])
    changed_currencies = (
        all_rates.groupBy(all_rates.columns)
        .count()
        .where(col("count") == 1)
        .select("currency_rk")
    )
    account_currencies = union_all([ledger.accounts, snapshot]).select(
        "account_rk", "currency_rk"
    )
    return materialize(
        skewed_join(account_currencies, changed_currencies, ["currency_rk"], "semi")
    )
