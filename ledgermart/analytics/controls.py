"""Accounting controls that flag posting issues the marts accept silently."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, when

from ledgermart.functions.accounts import is_rouble
from ledgermart.functions.money import TOTAL_TYPE, convert_amount, ratio, sum_or_zero
from ledgermart.operators.sets import union_all
from ledgermart.operators.turnover import (
    AMOUNTS,
    DEBIT,
    LEG_PREFIXES,
    compute_account_turnover,
    convert_to_roubles,
    compute_native_turnover,
    explode_posting_legs,
    join_account_attributes,
)
from ledgermart.operators.validity import (
    VERSION_END,
    VERSION_START,
    build_daily_rates,
    join_rate,
)
from ledgermart.periods import Period
from ledgermart.sources.ledger import Ledger
from ledgermart.sources.scratch import materialize


def double_entry_check(ledger: Ledger) -> DataFrame:
    """Report daily counts of incomplete or unbalanced postings, and rouble debits minus credits.

    Postings are scanned twice: once for turnover, with the counts taken from the debit legs, and
    once for account pairs with mismatched amounts.
    """
    debit = col("debet_amount")
    credit = col("credit_amount")
    conditions = {
        "postings": lit(True),
        "missing_amount": debit.isNull() | credit.isNull(),
        "same_account": col("debet_account_rk") == col("credit_account_rk"),
    }
    is_debit = col("leg") == DEBIT
    turnover = materialize(
        explode_posting_legs(ledger.postings)
        .groupBy(col("oper_date").alias("on_date"), "account_rk")
        .agg(
            *[
                count_if(is_debit & condition).alias(name)
                for name, condition in conditions.items()
            ],
            sum_or_zero(when(is_debit, debit)).alias("debet_amount"),
            sum_or_zero(when(~is_debit, credit)).alias("credit_amount"),
        )
    )
    period = Period.covering(turnover, "on_date")

    pair_key = "oper_date", "debet_account_rk", "credit_account_rk"
    mismatch_counts = materialize(
        ledger.postings.where(debit != credit).groupBy(*pair_key).count()
    )
    unbalanced_counts = (
        join_account_attributes(
            mismatch_counts, ledger.accounts, period, ["currency_rk"]
        )
        .where(col("debet_currency_rk") == col("credit_currency_rk"))
        .select(col("oper_date").alias("on_date"), col("count").alias("unequal_legs"))
    )
    debits = F.sum("debet_amount_rub")
    credits = F.sum("credit_amount_rub")
    return (
        union_all([convert_to_roubles(turnover, ledger, period), unbalanced_counts])
        .groupBy(col("on_date").alias("oper_date"))
        .agg(
            *[sum_or_zero(name).alias(name) for name in (*conditions, "unequal_legs")],
            debits.cast(TOTAL_TYPE).alias("debet_rub"),
            credits.cast(TOTAL_TYPE).alias("credit_rub"),
            (debits - credits).cast(TOTAL_TYPE).alias("difference"),
        )
    )


def postings_outside_validity(ledger: Ledger) -> DataFrame:
    """Summarize legs posted while an account was unknown, not yet open, closed or between versions."""
    turnover = compute_native_turnover(ledger.postings)
    versions = ledger.accounts
    join_condition = (
        turnover.account_rk == versions.account_rk
    ) & turnover.on_date.between(versions[VERSION_START], versions[VERSION_END])
    lifetimes = versions.groupBy("account_rk").agg(
        F.min(VERSION_START).alias("opened_on"), F.max(VERSION_END).alias("closed_on")
    )
    reason = (
        when(col("opened_on").isNull(), "unknown")
        .when(col("on_date") < col("opened_on"), "not_yet_open")
        .when(col("on_date") > col("closed_on"), "closed")
        .otherwise("gap")
    )
    return (
        turnover.join(versions, join_condition, "anti")
        .join(lifetimes, "account_rk", "left")
        .groupBy("account_rk", reason.alias("reason"))
        .agg(
            F.sum("legs").alias("legs"),
            F.min("on_date").alias("first_date"),
            F.max("on_date").alias("last_date"),
            *[F.sum(amount).cast(TOTAL_TYPE).alias(amount) for amount in AMOUNTS],
        )
    )


def rate_fallback_exposure(ledger: Ledger) -> DataFrame:
    """Sum non-rouble turnover whose missing rate defaulted to 1, per day and currency."""
    is_account_missing = col("currency_rk").isNull()
    reason = (
        when(is_account_missing, "no_account")
        .when(col("rate_date").isNull(), "no_rate")
        .otherwise("null_rate")
    )
    return (
        compute_account_turnover(ledger, ledger.posting_days(), ["currency_code"])
        .where(col("quote").isNull() & (is_account_missing | ~is_rouble()))
        .groupBy("on_date", "currency_rk", reason.alias("reason"))
        .agg(
            count("*").alias("accounts"),
            *[F.sum(amount).cast(TOTAL_TYPE).alias(amount) for amount in AMOUNTS],
        )
    )


def off_rate_postings(
    ledger: Ledger, tolerance: Decimal = Decimal("0.05")
) -> DataFrame:
    """Return cross-currency postings whose legs differ by more than `tolerance` at official rates.

    Postings with no quoted rate for a leg cannot be checked and are excluded.
    """
    period = ledger.posting_days()
    attributes = ["currency_rk", "currency_code"]
    postings = join_account_attributes(
        ledger.postings, ledger.accounts, period, attributes
    )
    postings = postings.where(col("debet_currency_rk") != col("credit_currency_rk"))
    rates = build_daily_rates(ledger.rates, period)
    for leg in LEG_PREFIXES:
        rate = when(is_rouble(f"{leg}currency_code"), 1).otherwise(col(f"{leg}quote"))
        postings = (
            join_rate(postings, rates, "oper_date", leg)
            .withColumn(f"{leg}rate", rate)
            .withColumn(
                f"{leg}rub", convert_amount(col(f"{leg}amount"), col(f"{leg}rate"))
            )
        )
    debit = col("debet_rub")
    credit = col("credit_rub")
    exceeds_tolerance = (
        (debit > 0) & (credit > 0) & (F.abs(credit - debit) > debit * lit(tolerance))
    )

    # `explode` drops non-matching rows. A filter would re-evaluate both conversions in each term.
    deviation = explode(when(exceeds_tolerance, array(ratio(credit - debit, debit))))
    output_cols = [
        leg + name
        for name in ("account_rk", "currency_rk", "rub")
        for leg in LEG_PREFIXES
    ]
    return postings.select("oper_date", *output_cols, deviation.alias("deviation"))
