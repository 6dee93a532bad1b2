import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, desc, lit

from ledgermart.functions.money import MONEY_TYPE
from ledgermart.operators import ordering, skew
from tests.builders import make_df, largest_task_share, collect_sorted


@pytest.fixture(autouse=True)
def many_small_tasks(configure, monkeypatch):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(skew, "_FEW_ROWS", 0)
    monkeypatch.setattr(ordering, "_NUMBERS_PER_CHUNK", 10)


@pytest.mark.parametrize("group", [["name"], []], ids=["per group", "overall"])
def test_running_totals_are_exact_for_large_small_and_null_groups(spark, group):
    rng = random.Random(6)
    names = ["hot"] * 30 + [None] * 20 + [f"cold {n}" for n in range(50)]
    amounts = [None, Decimal("0.00000001"), Decimal("-999999999999.99999999")]
    rows = [
        (position, rng.choice(names), rng.choice(amounts)) for position in range(3000)
    ]
    sums, expected = defaultdict(Decimal), []
    for position, name, amount in rows:
        sums[name if group else ()] += amount or 0
        expected.append((position, name, amount, sums[name if group else ()]))

    shuffled_df = make_df(
        spark, f"place int, name string, amount {MONEY_TYPE}", rng.sample(rows, 3000)
    )
    totals_df = ordering.add_running_totals(
        shuffled_df, group, ["place"], total=col("amount")
    )
    assert collect_sorted(totals_df) == expected


def test_running_totals_distribute_identical_rows_across_partitions(spark):
    duplicates_df = spark.range(8000, numPartitions=16).select(lit("a").alias("name"))
    numbered_df = ordering.add_running_totals(
        duplicates_df, ["name"], ["name"], number=lit(1)
    )
    assert collect_sorted(numbered_df, "number") == [(n,) for n in range(1, 8001)]
    assert largest_task_share(numbered_df.where("number > 0")) < 0.25


def test_row_numbers_follow_global_sort_order(spark):
    numbered_df = ordering.add_row_numbers(spark.range(5000), [desc("id")], "number")
    assert collect_sorted(numbered_df) == [(n, 5000 - n) for n in range(5000)]


def test_explode_range_distributes_large_range_across_partitions(spark):
    ranges_df = make_df(
        spark, "first bigint, last bigint", [(1, 1), (2, 12), (13, 4000)]
    )
    exploded_df = ordering.explode_range(ranges_df, "first", "last", "number")
    assert collect_sorted(exploded_df, "number") == [(n,) for n in range(1, 4001)]
    assert largest_task_share(exploded_df) < 0.25
