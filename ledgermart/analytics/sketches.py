"""Approximate aggregations using mergeable sketches, whose size is independent of row count."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
)

from ledgermart.functions.dates import month_start
from ledgermart.operators.turnover import (
    map_legs_to_ledger_accounts,
    explode_posting_legs,
    join_account_attributes,
)
from ledgermart.sources.ledger import Ledger

# A HyperLogLog sketch with 2^13 registers has a standard error of about 1.2%.
_REGISTER_BITS = 13

# Per-partition sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 256


def active_accounts(ledger: Ledger, trailing_days: int = 30) -> DataFrame:
    """Count legs and estimate daily and rolling distinct accounts per ledger account and day.

    The rolling estimate merges the daily sketches instead of rescanning the postings.
    """
    sketch = hll_sketch_agg("account_rk", _REGISTER_BITS)
    daily_sketches = (
        map_legs_to_ledger_accounts(ledger, ledger.posting_days())
        .groupBy("ledger_account", "on_date")
        .agg(count("*").alias("legs"), sketch.alias("sketch"))
        .withColumn("accounts", _estimate_cardinality(col("sketch")))
    )
    is_same_day = col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(trailing_days - 1)))
        )
        .groupBy("ledger_account", date_add("on_date", col("age")).alias("on_date"))
        .agg(
            F.max(when(is_same_day, col("legs"))).alias("legs"),
            F.max(when(is_same_day, col("accounts"))).alias("accounts_day"),
            _estimate_cardinality(hll_union_agg("sketch")).alias(
                f"accounts_{trailing_days}_days"
            ),
        )
        .where(col("legs").isNotNull())
    )


def amount_quantiles(ledger: Ledger, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the p50, p90 and p99 native-currency debit amount per month and currency."""
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    amount = col("debet_amount").cast("double")
    quantiles = percentile_approx(
        amount, list(levels.values()), math.ceil(1 / rank_error)
    )
    estimates = [quantiles[index].alias(name) for index, name in enumerate(levels)]
    postings = ledger.postings.where(col("debet_amount").isNotNull())
    return (
        join_account_attributes(
            postings,
            ledger.accounts,
            ledger.posting_days(),
            ["currency_rk"],
            ["debet_"],
        )
        .groupBy(
            month_start("oper_date"), col("debet_currency_rk").alias("currency_rk")
        )
        .agg(count("*").alias("postings"), *estimates)
    )


def busiest_accounts(postings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the accounts with at least `min_share` of each month's legs in a single pass.

    A frequent-items sketch never underestimates, and at this size overestimates by less than a
    quarter of `min_share`, so accounts just below the threshold may also be returned.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(16 / min_share)
    partial_sketch = expr(f"approx_top_k_accumulate(account_rk, {max_tracked})")
    merged_sketch = expr(f"approx_top_k_combine(sketch, {max_tracked})")
    top_accounts = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return (
        explode_posting_legs(postings)
        .withColumn("part", spark_partition_id() % _MERGE_GROUPS)
        .groupBy(month_start("oper_date"), "part")
        .agg(count("*").alias("legs"), partial_sketch.alias("sketch"))
        .groupBy("month_start")
        .agg(F.sum("legs").alias("month_legs"), merged_sketch.alias("sketch"))
        .select(
            "month_start",
            "month_legs",
            top_accounts.alias("account_rk", "legs_estimate"),
        )
        .where(col("legs_estimate") / col("month_legs") >= min_share)
        .select("month_start", "account_rk", "month_legs", "legs_estimate")
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count from an HLL sketch.

    The self-union drops the sketch's insertion history, making the result independent of row order.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
