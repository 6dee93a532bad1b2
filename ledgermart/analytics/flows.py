"""Money flow analytics: correspondence, netting, turnover rankings, spikes and audit sampling."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from ledgermart.functions.accounts import ledger_account
from ledgermart.functions.dates import month_start
from ledgermart.functions.money import TOTAL_TYPE, zero_if_null, ratio, sum_or_zero
from ledgermart.operators.ordering import add_running_totals
from ledgermart.operators.turnover import (
    compute_account_turnover,
    convert_to_roubles,
    join_accounts_and_rates,
)
from ledgermart.sources.ledger import Ledger
from ledgermart.sources.scratch import materialize


def correspondence_matrix(ledger: Ledger) -> DataFrame:
    """Aggregate posting counts and rouble amounts by month and debit/credit ledger account pair."""
    return (
        join_accounts_and_rates(ledger.postings, ledger, ["account_number"])
        .groupBy(
            month_start("oper_date"),
            ledger_account("debet_account_number").alias("debet_ledger"),
            ledger_account("credit_account_number").alias("credit_ledger"),
        )
        .agg(
            count("*").alias("postings"),
            sum_or_zero("debet_amount_rub").cast(TOTAL_TYPE).alias("debet_rub"),
            sum_or_zero("credit_amount_rub").cast(TOTAL_TYPE).alias("credit_rub"),
        )
    )


def counterparty_netting(ledger: Ledger) -> DataFrame:
    """Compute rouble debits in each direction and the net amount per month and account pair."""
    debit_account = col("debet_account_rk")
    credit_account = col("credit_account_rk")
    low_to_high = sum_or_zero(
        when(debit_account < credit_account, col("debet_amount_rub"))
    )
    high_to_low = sum_or_zero(
        when(debit_account > credit_account, col("debet_amount_rub"))
    )
    return (
        join_accounts_and_rates(
            ledger.postings.where(debit_account != credit_account),
            ledger,
            prefixes=["debet_"],
        )
        .groupBy(
            month_start("oper_date"),
            least(debit_account, credit_account).alias("low_account_rk"),
            greatest(debit_account, credit_account).alias("high_account_rk"),
        )
        .agg(
            count("*").alias("postings"),
            low_to_high.cast(TOTAL_TYPE).alias("low_to_high_rub"),
            high_to_low.cast(TOTAL_TYPE).alias("high_to_low_rub"),
            (low_to_high - high_to_low).cast(TOTAL_TYPE).alias("net_rub"),
        )
    )


def top_accounts(ledger: Ledger, places: int = 10) -> DataFrame:
    """Return the top accounts by rouble turnover per month and ledger account, with their share."""
    turnover = col("debet_amount_rub") + col("credit_amount_rub")
    group_key = struct("month_start", "ledger_account")
    account_totals = materialize(
        compute_account_turnover(ledger, ledger.posting_days(), ["account_number"])
        .groupBy(
            month_start("on_date"),
            ledger_account().alias("ledger_account"),
            "account_rk",
        )
        .agg(F.sum(turnover).cast(TOTAL_TYPE).alias("turnover_rub"))
        .where(col("turnover_rub") > 0)
        .select(group_key.alias("group"), "account_rk", "turnover_rub")
    )

    # Compute totals with an aggregate rather than a second window, so Spark can prune to the
    # top N accounts before shuffling a ledger account to a single task.
    group_totals = account_totals.groupBy("group").agg(
        F.sum("turnover_rub").alias("total")
    )
    rank_window = Window.partitionBy("group").orderBy(
        desc("turnover_rub"), "account_rk"
    )
    top_n = account_totals.withColumn("place", row_number().over(rank_window)).where(
        col("place") <= places
    )
    return top_n.join(group_totals, "group").select(
        "group.*",
        col("place").cast("bigint"),
        "account_rk",
        "turnover_rub",
        ratio(col("turnover_rub"), col("total")).alias("share"),
    )


def turnover_spikes(
    ledger: Ledger, history_days: int = 30, min_prior_days: int = 5, factor: int = 10
) -> DataFrame:
    """Find days when an account's rouble debits exceed `factor` times its trailing daily mean."""
    window = Window.partitionBy("account_rk").orderBy(unix_date("on_date"))

    def compute_trailing_total(aggregate: Column) -> Column:
        """Subtract two cumulative frames, since Spark recomputes a sliding frame for every row."""
        until_yesterday = aggregate.over(
            window.rangeBetween(Window.unboundedPreceding, -1)
        )
        before_lookback = aggregate.over(
            window.rangeBetween(Window.unboundedPreceding, -history_days - 1)
        )
        return until_yesterday - zero_if_null(before_lookback)

    debit = col("debet_amount_rub")
    prior_sum = col("prior_sum_rub")
    scaled_debit = debit * col("prior_days").cast("int")
    return (
        _daily_debits(ledger)
        .withColumns(
            {
                "prior_days": compute_trailing_total(count("*")),
                "prior_sum_rub": compute_trailing_total(F.sum(debit)).cast(
                    "decimal(30,8)"
                ),
            }
        )
        .where(
            (col("prior_days") >= min_prior_days) & (scaled_debit > prior_sum * factor)
        )
        .withColumn("times_usual", ratio(scaled_debit, prior_sum))
        .withColumn("prior_sum_rub", prior_sum.cast(TOTAL_TYPE))
    )


def monetary_unit_sample(
    ledger: Ledger,
    first_point: Decimal = Decimal(500_000),
    interval: Decimal = Decimal(1_000_000),
) -> DataFrame:
    """Draw a systematic audit sample of account-days with probability proportional to debits.

    A row is selected if a sampling point falls within its range of cumulative rouble debits.
    """

    def count_points_up_to(amount: Column) -> Column:
        full_intervals = call_function("div", amount - lit(first_point), lit(interval))
        return when(amount >= lit(first_point), full_intervals + 1).otherwise(0)

    debit = col("debet_amount_rub")
    cumulative = col("cumulative_rub")
    offset = cumulative - lit(first_point)
    return (
        add_running_totals(
            _daily_debits(ledger), [], ["on_date", "account_rk"], cumulative_rub=debit
        )
        .where((offset >= 0) & (offset % lit(interval) < debit))
        .withColumn(
            "hits",
            count_points_up_to(cumulative) - count_points_up_to(cumulative - debit),
        )
        .withColumn("cumulative_rub", cumulative.cast(TOTAL_TYPE))
    )


def _daily_debits(ledger: Ledger) -> DataFrame:
    """Return positive rouble debit turnover per account and day, skipping the credit legs."""
    debits = (
        ledger.postings.groupBy("oper_date", "debet_account_rk")
        .agg(F.sum("debet_amount"), lit(0))
        .toDF("on_date", "account_rk", "debet_amount", "credit_amount")
    )
    return (
        convert_to_roubles(debits, ledger, ledger.posting_days())
        .where(col("debet_amount_rub") > 0)
        .select("on_date", "account_rk", "debet_amount_rub")
    )
