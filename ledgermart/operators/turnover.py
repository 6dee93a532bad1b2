"""Posting legs and daily account turnover."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from ledgermart.functions.accounts import ledger_account
from ledgermart.functions.money import MONEY_TYPE, convert_amount, sum_or_zero
from ledgermart.operators.skew import skewed_join
from ledgermart.operators.validity import (
    build_account_spans,
    build_daily_rates,
    join_rate,
    join_span,
    within_span,
)
from ledgermart.periods import Period
from ledgermart.sources.ledger import Ledger
from ledgermart.sources.scratch import materialize

DEBIT = "debit"
CREDIT = "credit"

# Column name prefixes for the debit and credit legs of a posting.
LEG_PREFIXES = ("debet_", "credit_")
AMOUNTS = ("debet_amount", "credit_amount")


def explode_posting_legs(postings: DataFrame) -> DataFrame:
    """Explode each posting into two legs, adding `leg`, `account_rk`, `other_account_rk` and `amount`."""
    legs = [
        struct(
            lit(leg).alias("leg"),
            col(f"{prefix}account_rk").alias("account_rk"),
            col(f"{other_prefix}account_rk").alias("other_account_rk"),
            col(f"{prefix}amount").alias("amount"),
        )
        for leg, prefix, other_prefix in (
            (DEBIT, "debet_", "credit_"),
            (CREDIT, "credit_", "debet_"),
        )
    ]
    return postings.select("*", inline(array(*legs)))


def compute_leg_turnover(postings: DataFrame) -> DataFrame:
    """Return one turnover row per leg, with its debit or credit amount and `legs` set to 1."""

    def leg_amount(leg: str) -> Column:
        return when(col("leg") == leg, col("amount"))

    return explode_posting_legs(postings).select(
        col("oper_date").alias("on_date"),
        "account_rk",
        leg_amount(CREDIT).alias("credit_amount"),
        leg_amount(DEBIT).alias("debet_amount"),
        lit(1).alias("legs"),
    )


def compute_native_turnover(postings: DataFrame) -> DataFrame:
    """Aggregate debits, credits and leg counts by date and account, in the account's currency.

    Postings are scanned once, and partial aggregation reduces high-volume accounts to one row
    per day before the shuffle.
    """
    agg_exprs = [
        sum_or_zero(name).alias(name)
        for name in ("credit_amount", "debet_amount", "legs")
    ]
    return (
        compute_leg_turnover(postings).groupBy("on_date", "account_rk").agg(*agg_exprs)
    )


def add_postings_to_turnover(turnover: DataFrame, postings: DataFrame) -> DataFrame:
    """Incrementally add `postings` to an existing `compute_native_turnover` result."""
    leg_turnover = compute_leg_turnover(postings)
    agg_exprs = [sum_or_zero(name).alias(name) for name in (*AMOUNTS, "legs")]
    return (
        turnover.select(leg_turnover.columns)
        .union(leg_turnover)
        .groupBy("on_date", "account_rk")
        .agg(*agg_exprs)
    )


def convert_to_roubles(
    turnover: DataFrame, ledger: Ledger, period: Period, attributes: Sequence[str] = ()
) -> DataFrame:
    """Add rouble amounts to native-currency turnover, which must fall within `period`.

    Conversion is applied to daily totals, so each is rounded only once. The currency comes from
    the effective account version. Its `attributes` and the `join_rate` columns are also added.
    """
    spans = build_account_spans(ledger.accounts, ["currency_rk", *attributes], period)
    return apply_exchange_rates(
        turnover, spans, build_daily_rates(ledger.rates, period)
    )


def apply_exchange_rates(
    turnover: DataFrame, spans: DataFrame, rates_by_day: DataFrame
) -> DataFrame:
    """Add rouble amounts like `convert_to_roubles`, using precomputed currency spans and daily rates."""
    turnover = turnover.withColumns({c: col(c).cast(MONEY_TYPE) for c in AMOUNTS})
    turnover = join_rate(join_span(turnover, spans), rates_by_day, "on_date")
    return turnover.withColumns(
        {f"{c}_rub": convert_amount(col(c), col("rate")) for c in AMOUNTS}
    )


def compute_account_turnover(
    ledger: Ledger, period: Period, attributes: Sequence[str] = ()
) -> DataFrame:
    """Compute the period's daily debits and credits per account, in native currency and roubles."""
    return convert_to_roubles(
        compute_native_turnover(ledger.postings_in(period)), ledger, period, attributes
    )


def join_account_attributes(
    df: DataFrame,
    accounts: DataFrame,
    period: Period,
    attributes: Sequence[str],
    prefixes: Sequence[str] = LEG_PREFIXES,
) -> DataFrame:
    """Join point-in-time account attributes to postings or legs on each `<prefix>account_rk`.

    The added columns get the same prefix.
    """
    spans = materialize(build_account_spans(accounts, attributes, period))
    joined = df
    for prefix in prefixes:
        lookup = spans.withColumnsRenamed(
            {c: prefix + c for c in ("account_rk", *attributes)}
        )
        join_keys = [f"{prefix}account_rk"]
        range_condition = within_span("oper_date")
        joined = skewed_join(
            joined, lookup, join_keys, "left", range_condition, keys_from=df
        )
        joined = joined.drop("valid_from", "valid_to")
    return joined


def map_legs_to_ledger_accounts(ledger: Ledger, period: Period) -> DataFrame:
    """Return the date, account and effective `ledger_account` (if any) of each leg in the period."""
    legs = explode_posting_legs(ledger.postings_in(period))
    return join_account_attributes(
        legs, ledger.accounts, period, ["account_number"], prefixes=[""]
    ).select(
        col("oper_date").alias("on_date"),
        "account_rk",
        ledger_account().alias("ledger_account"),
    )


def join_accounts_and_rates(
    df: DataFrame,
    ledger: Ledger,
    attributes: Sequence[str] = (),
    prefixes: Sequence[str] = LEG_PREFIXES,
) -> DataFrame:
    """Apply `join_account_attributes` and add each leg's currency, rate columns and `amount_rub`."""
    period = ledger.posting_days()
    rates = build_daily_rates(ledger.rates, period)
    df = join_account_attributes(
        df, ledger.accounts, period, ["currency_rk", *attributes], prefixes
    )
    for prefix in prefixes:
        amount_rub = convert_amount(col(f"{prefix}amount"), col(f"{prefix}rate"))
        df = join_rate(df, rates, "oper_date", prefix)
        df = df.withColumn(f"{prefix}amount_rub", amount_rub)
    return df
