"""Tests for physical plan properties that determine whether jobs scale to large ledgers."""

import re
from datetime import date

import pytest

from ledgermart import Ledger, Period
from ledgermart.analytics.controls import double_entry_check
from ledgermart.operators.balances import explode_daily_balances, roll_forward_balances
from ledgermart.operators.turnover import compute_account_turnover
from ledgermart.operators.validity import build_daily_rates, join_rate
from ledgermart.plans.analysing import ANALYSES, run_analysis, needs_period
from ledgermart.queries.inputs import QUARTER, create_scratch_warehouse
from ledgermart.sources.scratch import ScratchFolder
from ledgermart.sources.tables import TURNOVER
from tests.builders import (
    JANUARY,
    day,
    make_ledger,
    collect_sorted,
    get_physical_plan,
    make_posting,
    make_rate,
    snapshot,
)

UNSCALABLE_OPERATORS = (
    "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|Python|ExistingRDD"
)


@pytest.fixture
def books(spark, smallest_extracts, configure) -> Ledger:
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return Ledger.from_extracts(spark, smallest_extracts)


def test_turnover_scans_postings_once_with_filter_pushdown_and_column_pruning(books):
    plan = get_physical_plan(compute_account_turnover(books, JANUARY))
    (scan,) = re.findall("FileScan.*ft_posting_f.*", plan)
    assert "GreaterThanOrEqual(oper_date,2018-01-01)" in scan
    assert "received_at" not in scan


def test_postings_are_partially_aggregated_before_first_shuffle(books):
    plan = get_physical_plan(compute_account_turnover(books, JANUARY))
    scan_stage = plan[: plan.index("ft_posting_f")].rpartition("Exchange")[2]
    assert "partial_sum" in scan_stage and "Join" not in scan_stage


def test_balance_plan_size_is_independent_of_period_length(books):
    def count_operators(num_days: int) -> int:
        intervals_df = roll_forward_balances(books, Period(day(1), day(num_days)))
        return len(get_physical_plan(explode_daily_balances(intervals_df)).splitlines())

    assert count_operators(2) == count_operators(365)


def test_daily_rates_table_is_broadcast_only_when_small(spark, without_broadcasts):
    def is_broadcast(num_currencies: int) -> bool:
        rates = [
            make_rate(60, day(1), day(1), currency)
            for currency in range(num_currencies)
        ]
        ledger = make_ledger(spark, snapshots=[snapshot(1, 5)], rates=rates)
        daily_rates_df = build_daily_rates(ledger.rates, Period(day(1), day(3650)))
        return "BroadcastHashJoin" in get_physical_plan(
            join_rate(ledger.snapshots, daily_rates_df, "on_date")
        )

    assert is_broadcast(num_currencies=200)
    assert not is_broadcast(num_currencies=2000)


def test_outlier_posting_date_adds_only_one_day_of_rates(spark):
    days = [day(1), day(2), date(2918, 1, 3)]
    ledger = make_ledger(
        spark,
        [make_posting(d, 1, 2) for d in days],
        rates=[make_rate(60, day(1), None)],
    )
    assert collect_sorted(
        build_daily_rates(ledger.rates, ledger.posting_days()), "on_date"
    ) == [(d,) for d in days]


def test_double_entry_check_scans_postings_twice(
    monkeypatch, books, without_broadcasts
):
    plans, original_store = [], ScratchFolder.store

    def spy_store(folder, df):
        plans.append(get_physical_plan(df))
        return original_store(folder, df)

    monkeypatch.setattr(ScratchFolder, "store", spy_store)
    plans.append(get_physical_plan(double_entry_check(books)))
    assert len(re.findall("FileScan.*ft_posting_f", "".join(plans))) == 2


def test_mart_read_scans_only_requested_date_partitions(warehouse, books):
    warehouse.replace_slices(TURNOVER, compute_account_turnover(books, JANUARY))
    (file,) = warehouse.read(TURNOVER, [day(15)]).inputFiles()
    assert "on_date=2018-01-15" in file


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_plan_has_no_unscalable_operators(spark, smallest_extracts, name):
    warehouse = create_scratch_warehouse(spark, smallest_extracts)
    result_df = run_analysis(warehouse, name, QUARTER if needs_period(name) else None)
    assert not re.findall(UNSCALABLE_OPERATORS, get_physical_plan(result_df))
