"""Views of the versioned tables: accounts, currencies, rates and the chart of accounts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    lag,
    least,
    lit,
    max_by,
    when,
)

from ledgermart.functions.accounts import is_rouble
from ledgermart.functions.dates import explode_date_range, coalesce_end_date
from ledgermart.operators.ordering import before, first_per_key, cumulative_window
from ledgermart.operators.sets import union_all
from ledgermart.operators.skew import skewed_join
from ledgermart.operators.trial_balance import get_period_accounts, join_chart
from ledgermart.operators.validity import (
    VERSION_END,
    VERSION_START,
    build_account_spans,
    build_daily_rates,
)
from ledgermart.periods import Period
from ledgermart.sources.feeds import ACCOUNTS, CHART, RATES
from ledgermart.sources.ledger import Ledger


def rate_calendar(ledger: Ledger, period: Period) -> DataFrame:
    """Return the exchange rate the marts use per currency and day, with its source."""
    currencies = ledger.rates.select("currency_rk").union(
        ledger.accounts.select("currency_rk")
    )
    period_dates = explode_date_range(lit(period.start), lit(period.end))
    date_spine = currencies.distinct().withColumn("on_date", period_dates)
    status = (
        when(col("rate_date").isNull(), "missing")
        .when(col("quote").isNull(), "null_rate")
        .otherwise("quoted")
    )
    return date_spine.join(
        build_daily_rates(ledger.rates, period), ["currency_rk", "on_date"], "left"
    ).select(
        "currency_rk",
        "on_date",
        coalesce("covering", lit(0)).alias("covering"),
        status.alias("status"),
        coalesce("quote", lit(1)).alias("rate"),
        "rate_date",
    )


def chart_mapping(ledger: Ledger, period: Period) -> DataFrame:
    """Map the period's accounts to the chart of accounts and flag balance side mismatches."""
    chart_columns = (
        "chapter",
        "section_number",
        "ledger1_account",
        "ledger_account_name",
    )
    side_differs = coalesce(col("chart.characteristic") != col("char_type"), lit(False))
    return join_chart(
        get_period_accounts(ledger.accounts, [period]), ledger.chart, [period]
    ).select(
        "account_rk",
        "ledger_account",
        "char_type",
        col("chart").isNotNull().alias("matched"),
        *[f"chart.{name}" for name in chart_columns],
        "chart.characteristic",
        side_differs.alias("side_differs"),
    )


def validity_conflicts(ledger: Ledger) -> DataFrame:
    """Find versions whose validity range is reversed, overlaps an earlier one or follows a gap."""
    sources = (
        (ACCOUNTS.name, ledger.accounts, "account_rk", VERSION_START, VERSION_END),
        (RATES.name, ledger.rates, "currency_rk", VERSION_START, VERSION_END),
        (CHART.name, ledger.chart, "ledger_account", "start_date", "end_date"),
    )
    columns = ["table_name", "key_id", "start_date", "end"]
    versions = union_all(
        df.select(lit(name), key, start, coalesce_end_date(end)).toDF(*columns)
        for name, df, key, start, end in sources
    )

    start = col("start_date")
    end = col("end")
    covered_to = col("covered_to")
    preceding_window = before(Window.partitionBy("table_name", "key_id").orderBy(start))
    checks = (
        ("reversed", end < start, datediff(start, end)),
        ("overlap", start <= covered_to, datediff(least(end, covered_to), start) + 1),
        ("gap", datediff(start, covered_to) > 1, datediff(start, covered_to) - 1),
    )
    issue = coalesce(*[when(condition, name) for name, condition, _ in checks])
    day_count = coalesce(*[when(condition, days) for _, condition, days in checks])
    return (
        versions.withColumn(
            "covered_to", F.max(when(start <= end, end)).over(preceding_window)
        )
        .withColumns({"issue": issue, "day_count": day_count.cast("bigint")})
        .where(col("issue").isNotNull())
        .drop("end", "covered_to")
    )


def account_timeline(accounts: DataFrame) -> DataFrame:
    """Build each account's history, merging adjacent validity ranges with identical attributes."""
    attributes = ["account_number", "char_type", "currency_rk", "currency_code"]
    window = Window.partitionBy("account_rk", *attributes).orderBy("valid_from")
    is_contiguous = date_add(lag("valid_to").over(window), 1).eqNullSafe(
        col("valid_from")
    )
    return (
        build_account_spans(accounts, attributes)
        .withColumn("run_start", when(~is_contiguous, col("valid_from")))
        .withColumn("valid_from", F.max("run_start").over(cumulative_window(window)))
        .groupBy("account_rk", "valid_from", *attributes)
        .agg(F.max("valid_to").alias("valid_to"))
        .select("account_rk", "valid_from", "valid_to", *attributes)
    )


def currency_code_conflicts(
    accounts: DataFrame, currencies: DataFrame, on_date: date
) -> DataFrame:
    """Find accounts effective on `on_date` whose currency code differs from the currency table.

    The two rouble codes are treated as equal. `issue` is `not_listed` if the currency has no code
    on that date, `wrong_report_column` if only one of the compared codes is a rouble code (so the
    trial balance misclassifies the account in its currency split), and `other_code` otherwise.
    """
    is_effective = lit(on_date).between(
        col(VERSION_START), coalesce_end_date(VERSION_END)
    )
    reference_codes = (
        currencies.where(is_effective)
        .groupBy("currency_rk")
        .agg(max_by("currency_code", VERSION_START).alias("listed_code"))
    )
    issue = (
        when(col("listed_code").isNull(), "not_listed")
        .when(is_rouble() != is_rouble("listed_code"), "wrong_report_column")
        .when(~is_rouble() & (col("currency_code") != col("listed_code")), "other_code")
    )
    current_accounts = first_per_key(
        accounts.where(is_effective), ["account_rk"], [desc(VERSION_START)]
    )
    return (
        skewed_join(
            current_accounts,
            reference_codes,
            ["currency_rk"],
            "left",
            keys_from=accounts,
        )
        .select(
            "account_rk",
            "currency_rk",
            "currency_code",
            "listed_code",
            issue.alias("issue"),
        )
        .where(col("issue").isNotNull())
    )
