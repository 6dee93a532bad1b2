"""Tests for joins on a skewed key when the lookup table cannot be broadcast."""

import pytest
from pyspark.sql.functions import col, when

from ledgermart.operators.skew import (
    SkewedKeys,
    join_on,
    repartition_if_small,
    skewed_join,
)
from ledgermart.sources.scratch import materialize
from tests.builders import (
    collect_multiset,
    make_df,
    largest_task_share,
    get_physical_plan,
)

HOT_KEY = 7


@pytest.fixture
def rows(spark):
    """Build a DataFrame with skewed keys: a third `HOT_KEY`, a tenth null and the rest uniform."""
    row_id = col("id")
    key = when(row_id % 3 == 0, HOT_KEY).when(row_id % 7 != 0, row_id % 1000)
    return spark.range(90_000, numPartitions=48).select(
        key.alias("key"), (row_id % 4).alias("day")
    )


@pytest.fixture
def lookup(spark):
    entries = [
        (key, valid_from) for key in [None, *range(900)] for valid_from in (1, 3)
    ]
    return materialize(make_df(spark, "key bigint, since bigint", entries))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, how, without_broadcasts):
    condition = col("day") >= col("since")
    salted_df = skewed_join(rows, lookup, ["key"], how, condition)
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_multiset(salted_df) == collect_multiset(
        join_on(rows, lookup, ["key"], how, condition)
    )


def test_skewed_join_distributes_hot_key_across_partitions(
    rows, lookup, without_broadcasts
):
    assert largest_task_share(rows.join(lookup, "key", "left")) > 0.33
    assert largest_task_share(skewed_join(rows, lookup, ["key"], "left")) < 0.22


def test_skewed_join_avoids_shuffle_for_small_lookup(rows, lookup):
    assert "hashpartitioning" not in get_physical_plan(
        skewed_join(rows, lookup, ["key"])
    )


def test_only_skewed_keys_are_split(spark, rows):
    marked_df = SkewedKeys.find(rows, ["key"]).mark(rows)
    assert set(collect_multiset(marked_df.where("_parts > 1"), "key")) == {
        (HOT_KEY,),
        (None,),
    }
    assert SkewedKeys.find(spark.range(90_000), ["id"]) is None
    assert SkewedKeys.find(spark.range(0), ["id"]) is None


def test_salting_adds_no_extra_join(rows, lookup, without_broadcasts):
    plan = get_physical_plan(skewed_join(rows, lookup, ["key"]))
    assert "_salt" in plan and plan.count("Join") == 1


def test_only_small_inputs_are_repartitioned_across_all_cores(spark):
    skewed_df = spark.range(80_000, numPartitions=8).where("id < 10000")
    expected_share = 1 / spark.sparkContext.defaultParallelism
    assert largest_task_share(repartition_if_small(skewed_df)) == pytest.approx(
        expected_share, abs=0.01
    )
    assert "Exchange" not in get_physical_plan(
        repartition_if_small(spark.range(10**12))
    )
