"""Reports on daily balances.

Each report rolls balances forward over `period` from the previous day's snapshot, and operates on
spans of constant balance instead of one row per account and day.
"""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
)

from ledgermart.functions.accounts import is_rouble, ledger_account
from ledgermart.functions.dates import explode_date_range
from ledgermart.functions.money import (
    MONEY_TYPE,
    SUBTOTAL_TYPE,
    TOTAL_TYPE,
    convert_amount,
    zero_if_null,
    sum_or_zero,
)
from ledgermart.operators.balances import (
    get_closing_balances,
    aggregate_turnover_by_interval,
    compute_balances_at_dates,
    compute_native_balances,
    roll_forward_balances,
)
from ledgermart.operators.ordering import cumulative_window
from ledgermart.operators.turnover import (
    AMOUNTS,
    compute_native_turnover,
    explode_posting_legs,
)
from ledgermart.operators.validity import (
    VERSION_END,
    VERSION_START,
    build_account_spans,
    build_daily_rates,
    join_rate,
    join_span,
    within_span,
)
from ledgermart.periods import Period, cross_join_periods
from ledgermart.sources.ledger import Ledger
from ledgermart.sources.scratch import materialize
from ledgermart.sources.warehouse import collect_distinct_values

# Ageing report bands, mapped to their maximum age in days (inclusive).
_AGE_BANDS = {"age_0_7": 7, "age_8_30": 30, "age_31_89": 89}


def average_daily_balances(ledger: Ledger, period: Period) -> DataFrame:
    """Return the mean, min and max balance per account and month, ignoring days without one."""
    first_day = greatest("valid_from", "from_date")
    last_day = least("valid_to", "to_date")
    has_balance = col("balance_out").isNotNull()
    day_count = when(has_balance, datediff(last_day, first_day) + 1).cast(
        "decimal(2,0)"
    )

    def weighted_mean(balance_col: str) -> Column:
        total = F.sum(col(balance_col) * day_count).cast("decimal(25,8)")
        return (total / F.sum(day_count).cast("decimal(2,0)")).cast(MONEY_TYPE)

    minimum = F.min(when(has_balance, struct("balance_out", first_day.alias("day"))))
    return (
        cross_join_periods(roll_forward_balances(ledger, period), period.months())
        .where(first_day <= last_day)
        .groupBy(col("from_date").alias("month_start"), "account_rk")
        .agg(
            sum_or_zero(day_count).cast("bigint").alias("days_counted"),
            weighted_mean("balance_out").alias("avg_balance"),
            weighted_mean("balance_out_rub").alias("avg_balance_rub"),
            minimum["balance_out"].alias("min_balance"),
            F.max("balance_out").alias("max_balance"),
            minimum["day"].alias("min_date"),
        )
    )


def currency_revaluation(ledger: Ledger, period: Period) -> DataFrame:
    """Value each foreign-currency account's month-end balance at closing and historical rates.

    A missing rate does not default to 1 here, so the revaluation is null.
    """
    months = period.months()
    foreign_accounts = ledger.accounts.where(~is_rouble())
    balance_spans = compute_balances_at_dates(
        ledger, period, [month.end for month in months], among=foreign_accounts
    )
    month_end_balances = (
        cross_join_periods(balance_spans, months)
        .where(within_span("to_date") & col("balance_out").isNotNull())
        .select(
            col("to_date").alias("on_date"),
            "account_rk",
            "balance_out",
            "balance_out_rub",
        )
    )
    account_spans = build_account_spans(
        ledger.accounts, ["currency_rk", "currency_code"], period
    )
    foreign_balances = join_span(
        month_end_balances, account_spans.where(~is_rouble()), how="inner"
    )
    revalued = convert_amount(col("balance_out"), col("quote"))
    return join_rate(
        foreign_balances, build_daily_rates(ledger.rates, period), "on_date"
    ).select(
        "on_date",
        "account_rk",
        "currency_rk",
        "balance_out",
        "balance_out_rub",
        col("quote").alias("rate"),
        revalued.alias("revalued_rub"),
        (revalued - col("balance_out_rub")).cast(MONEY_TYPE).alias("difference"),
    )


def currency_position(ledger: Ledger, period: Period) -> DataFrame:
    """Return assets, liabilities and the open position per day and currency, in native amounts.

    Spans with the same date range are pre-aggregated before being exploded into daily rows.
    """
    balance = col("balance_out")
    sign = col("sign")
    assets = sum_or_zero(when(sign == 1, balance)).cast(SUBTOTAL_TYPE)
    liabilities = sum_or_zero(when(sign == -1, balance)).cast(SUBTOTAL_TYPE)
    return (
        compute_native_balances(ledger, period)
        .where(sign != 0)
        .groupBy("currency_rk", "sign", "valid_from", "valid_to")
        .agg(count("*").alias("accounts"), F.sum(balance).alias("balance_out"))
        .withColumn("on_date", explode_date_range("valid_from", "valid_to"))
        .groupBy("on_date", "currency_rk")
        .agg(
            F.sum("accounts").alias("accounts"),
            assets.cast(TOTAL_TYPE).alias("assets"),
            liabilities.cast(TOTAL_TYPE).alias("liabilities"),
            (assets - liabilities).cast(TOTAL_TYPE).alias("open_position"),
        )
    )


def reconcile_balances(ledger: Ledger, period: Period) -> DataFrame:
    """Reconcile the period's source-reported balances against those computed from postings."""
    reported = ledger.snapshots.where(period.holds("on_date")).select(
        "on_date", "account_rk", col("balance_out").alias("reported")
    )
    turnover = compute_native_turnover(ledger.postings_in(period)).join(
        reported, "account_rk", "semi"
    )
    interval_turnover = aggregate_turnover_by_interval(
        turnover, ledger.accounts, period, collect_distinct_values(reported, "on_date")
    )
    balance_spans = compute_native_balances(ledger, period, interval_turnover).select(
        "account_rk",
        "valid_from",
        "valid_to",
        "sign",
        col("balance_out").alias("computed"),
    )
    difference = (col("reported") - col("computed")).cast(MONEY_TYPE)
    status = (
        when(col("sign").isNull(), "unknown_account")
        .when(difference.isNull(), "not_comparable")
        .when(difference == 0, "match")
        .otherwise("break")
    )
    joined = join_span(reported, balance_spans)
    return joined.withColumns({"difference": difference, "status": status}).drop("sign")


def negative_spells(ledger: Ledger, period: Period) -> DataFrame:
    """Return each account's maximal intervals of consecutive days with a negative balance."""
    is_negative = zero_if_null("balance_out") < 0
    account_window = cumulative_window(
        Window.partitionBy("account_rk").orderBy("valid_from")
    )
    first_day = F.min("valid_from")
    last_day = F.max("valid_to")
    minimum = F.min(struct("balance_out", "valid_from"))
    return (
        compute_native_balances(ledger, period)
        .withColumn("spell", count_if(~is_negative).over(account_window))
        .where(is_negative)
        .groupBy("account_rk", "spell")
        .agg(
            first_day.alias("from_date"),
            last_day.alias("to_date"),
            (datediff(last_day, first_day) + 1).cast("bigint").alias("day_count"),
            minimum["balance_out"].alias("lowest_balance"),
            minimum["valid_from"].alias("lowest_date"),
            (last_day == period.end).alias("still_open"),
        )
        .drop("spell")
    )


def dormant_accounts(ledger: Ledger, period: Period, quiet_days: int = 60) -> DataFrame:
    """Return accounts that are open at period end and had no postings in the last `quiet_days`."""
    lookback = Period(period.end - timedelta(quiet_days - 1), period.end)
    is_current = Period.day(period.end).overlaps(VERSION_START, VERSION_END)
    current_ledger = max_by(ledger_account(), when(is_current, col(VERSION_START)))
    open_accounts = (
        ledger.accounts.groupBy("account_rk")
        .agg(
            current_ledger.alias("ledger_account"),
            F.min(VERSION_START).alias("opened_on"),
        )
        .where(col("ledger_account").isNotNull())
    )
    activity = (
        explode_posting_legs(ledger.postings.where(col("oper_date") <= period.end))
        .groupBy("account_rk")
        .agg(F.max("oper_date").alias("last_activity"))
    )
    dormant = materialize(
        open_accounts.join(activity, "account_rk", "left")
        .where(col("last_activity").isNull() | ~lookback.holds("last_activity"))
        .withColumn(
            "idle_days", datediff(lit(period.end), "last_activity").cast("bigint")
        )
    )

    # Dormant accounts have no postings in the lookback period, so skip reading those dates.
    pruned_ledger = ledger.with_postings(col("oper_date") < lookback.start)
    closing = get_closing_balances(
        compute_balances_at_dates(pruned_ledger, period, among=dormant), period
    )
    return dormant.join(closing.select("account_rk", "balance_out_rub"), "account_rk")


def balance_ageing(ledger: Ledger, period: Period) -> DataFrame:
    """Split each positive closing balance into bands by the age of its inflows in days.

    Outflows are applied FIFO, so the amount up to a given age is the lesser of the balance and
    the inflows up to that age.
    """
    inflows = {f"{amount}_in": greatest(amount, lit(0)) for amount in AMOUNTS}
    turnover = compute_native_turnover(ledger.postings_in(period)).withColumns(inflows)
    cutoff_dates = [period.end - timedelta(age + 1) for age in _AGE_BANDS.values()]
    balance_spans = compute_native_balances(
        ledger,
        period,
        aggregate_turnover_by_interval(turnover, ledger.accounts, period, cutoff_dates),
    )
    balance = max_by("balance_out", "valid_to")
    is_asset = max_by("sign", "valid_to") == 1

    def amount_up_to_age(age: int) -> Column:
        is_recent = datediff(lit(period.end), "valid_from") <= age
        debits, credits = (sum_or_zero(when(is_recent, col(name))) for name in inflows)
        return least(balance, when(is_asset, debits).otherwise(credits)).cast(
            MONEY_TYPE
        )

    bounds = [lit(0), *map(amount_up_to_age, _AGE_BANDS.values()), balance]
    band_amounts = [
        (upper - lower).cast(MONEY_TYPE).alias(name)
        for name, (lower, upper) in zip([*_AGE_BANDS, "older"], pairwise(bounds))
    ]
    aged_balances = balance_spans.groupBy("account_rk").agg(
        balance.alias("balance_out"), *band_amounts
    )
    return aged_balances.where(col("balance_out") > 0)
