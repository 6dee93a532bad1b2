"""Tests that batched, interrupted, resumed and restated closes all produce the same marts."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from itertools import count

import pytest
from pyspark.sql.functions import col, get_json_object, lit

from ledgermart import Period, Warehouse
from ledgermart.analytics.audit import days_to_rerun
from ledgermart.plans import closing
from ledgermart.plans.restating import get_ledger_as_of, restate_month
from ledgermart.sources.audit_log import read_log
from ledgermart.sources.tables import BALANCE, REPORT, TURNOVER
from tests.builders import (
    DOLLAR,
    JANUARY,
    YEAR_END,
    account,
    collect_multiset,
    day,
    make_ledger,
    collect_sorted,
    get_physical_plan,
    make_posting,
    make_rate,
)

FEBRUARY = Period.month(day(32))
TWO_MONTHS = Period(JANUARY.start, FEBRUARY.end)


def snapshot_marts(warehouse: Warehouse) -> list[Counter]:
    return [
        collect_multiset(warehouse.read(mart)) for mart in (TURNOVER, BALANCE, REPORT)
    ]


@pytest.fixture(scope="module")
def closed(spark, awkward_ledger, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("closed")))
    closing.close_months(warehouse, awkward_ledger, TWO_MONTHS, YEAR_END)
    return warehouse


def inject_write_failure(
    monkeypatch, warehouse: Warehouse, mart, at_write: int = 1
) -> None:
    """Make write number `at_write` to `mart` store every row twice and then raise."""
    original_write = warehouse.replace_slices
    write_counter = count(1)

    def failing_write(table, df, slices=()):
        if table == mart and next(write_counter) == at_write:
            original_write(table, df.union(df))
            raise OSError("made-up outage")
        return original_write(table, df, slices)

    monkeypatch.setattr(warehouse, "replace_slices", failing_write)


def test_incremental_close_matches_full_close(warehouse, awkward_ledger, closed):
    closing.close_months(
        warehouse, awkward_ledger, JANUARY, YEAR_END, days_per_write=15
    )
    closing.close_days(warehouse, awkward_ledger, Period.day(FEBRUARY.start))
    closing.close_months(warehouse, awkward_ledger, FEBRUARY)
    assert snapshot_marts(warehouse) == snapshot_marts(closed)


def test_close_shuffles_turnover_by_account_only_once(
    monkeypatch, warehouse, awkward_ledger, without_broadcasts
):
    plans = {}
    original_write = warehouse.replace_slices

    def write_spy(table, df, slices):
        plans[table.name] = get_physical_plan(df)
        return original_write(table, df, slices)

    monkeypatch.setattr(warehouse, "replace_slices", write_spy)
    closing.close_months(warehouse, awkward_ledger, JANUARY, YEAR_END)
    for mart in (BALANCE, REPORT):
        assert "InMemoryTableScan" in plans[mart.name]
    plan_above_cache_scan = plans[BALANCE.name].partition("InMemoryTableScan")[0]
    assert "Exchange" not in plan_above_cache_scan.rpartition("SortMergeJoin")[2]


def test_failed_close_unpersists_turnover(spark, monkeypatch, warehouse):
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    inject_write_failure(monkeypatch, warehouse, TURNOVER)
    with pytest.raises(OSError, match="outage"):
        closing.close_months(
            warehouse, make_ledger(spark, [make_posting(day(1), 1, 2)]), JANUARY
        )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before


@pytest.mark.parametrize("copies", [0, 2], ids=["no postings", "gaps and repeats"])
def test_single_pass_close_matches_close_from_stored_marts(spark, warehouse, copies):
    edge_cases = [
        make_posting(day(31), 1, None, 3),
        make_posting(day(32), 2, 1, None, 5),
        make_posting(day(33), 9, 2),
    ]
    accounts = [account(1, currency=DOLLAR), account(2, side="?")]
    ledger = make_ledger(
        spark,
        edge_cases * copies,
        accounts=accounts,
        rates=[make_rate(60, day(1), day(31))],
    )
    closing.close_months(warehouse, ledger, FEBRUARY, day(30))
    single_pass_marts = snapshot_marts(warehouse)
    closing.close_days(warehouse, ledger, FEBRUARY, day(30))
    closing.write_reports(warehouse, ledger, [FEBRUARY])
    assert snapshot_marts(warehouse) == single_pass_marts


@pytest.mark.parametrize(
    ("mart", "at_write"),
    [(BALANCE, 1), (TURNOVER, 1), (BALANCE, 3), (REPORT, 1)],
    ids=["opening", "turnover", "later balances", "report"],
)
def test_resumed_close_matches_uninterrupted_close(
    monkeypatch, warehouse, awkward_ledger, closed, mart, at_write
):
    inject_write_failure(monkeypatch, warehouse, mart, at_write)
    with pytest.raises(OSError, match="outage"):
        closing.close_months(
            warehouse, awkward_ledger, TWO_MONTHS, YEAR_END, days_per_write=40
        )
    closing.resume_close(warehouse, awkward_ledger, TWO_MONTHS, YEAR_END)

    assert snapshot_marts(warehouse) == snapshot_marts(closed)
    assert set(collect_multiset(read_log(warehouse), "status")) == {
        ("SUCCESS",),
        ("FAILED",),
    }


def test_resuming_completed_close_is_noop(awkward_ledger, closed):
    step_count = read_log(closed).count()
    closing.resume_close(closed, awkward_ledger, TWO_MONTHS, YEAR_END)
    assert read_log(closed).count() == step_count


def test_resume_recomputes_marts_built_from_stale_turnover(
    warehouse, awkward_ledger, closed
):
    incomplete_ledger = awkward_ledger.with_postings(col("oper_date") != day(10))
    closing.close_months(warehouse, incomplete_ledger, TWO_MONTHS, YEAR_END)
    closing.write_turnover(warehouse, awkward_ledger, Period.day(day(10)))
    stale_df = days_to_rerun(read_log(warehouse)).where("day_state <> 'current'")
    assert collect_sorted(stale_df, "on_date", "day_state") == [
        (day(10), "stale_turnover")
    ]

    closing.resume_close(warehouse, awkward_ledger, TWO_MONTHS, YEAR_END)
    assert snapshot_marts(warehouse) == snapshot_marts(closed)


def test_restated_month_matches_fresh_close(warehouse, awkward_ledger, closed):
    cutoff = datetime(2018, 2, 1)
    closing.close_months(
        warehouse, get_ledger_as_of(awkward_ledger, cutoff), JANUARY, YEAR_END
    )
    assert not restate_month(warehouse, awkward_ledger, JANUARY, cutoff).isEmpty()
    assert restate_month(
        warehouse, awkward_ledger, JANUARY, datetime(2030, 1, 1)
    ).isEmpty()
    closing.close_months(warehouse, awkward_ledger, FEBRUARY)
    assert snapshot_marts(warehouse) == snapshot_marts(closed)


def test_restatement_includes_postings_with_null_received_at(
    warehouse, awkward_ledger, closed
):
    cutoff = datetime(2018, 2, 1)
    closing.close_months(
        warehouse, get_ledger_as_of(awkward_ledger, cutoff), JANUARY, YEAR_END
    )
    reloaded_df = awkward_ledger.postings.withColumn(
        "received_at", lit(None).cast("timestamp_ntz")
    )
    restate_month(
        warehouse, replace(awkward_ledger, postings=reloaded_df), JANUARY, cutoff
    )
    assert collect_multiset(warehouse.read(REPORT)) == collect_multiset(
        closed.read(REPORT, [JANUARY.end])
    )


def test_audit_log_records_daily_row_counts(closed):
    log_df = read_log(closed).where(col("step_name") == closing.TURNOVER_STEP)
    log_df = log_df.select(
        get_json_object("details", "$.on_date").cast("date"), "rows_affected"
    )
    row_counts = Counter(
        on_date for (on_date,) in collect_sorted(closed.read(TURNOVER), "on_date")
    )
    assert dict(log_df.collect()) == {
        on_date: row_counts[on_date] for on_date in TWO_MONTHS.days()
    }


def test_rerun_clears_day_with_deleted_postings(spark, warehouse):
    postings = [make_posting(day(1), 1, 1), make_posting(day(2), 1, 1)]
    closing.write_turnover(warehouse, make_ledger(spark, postings), JANUARY)
    closing.write_turnover(warehouse, make_ledger(spark), Period.day(day(1)))
    assert collect_sorted(warehouse.read(TURNOVER), "on_date") == [(day(2),)]


def test_postings_with_mistyped_year_are_stored_and_logged(spark, warehouse):
    days = [date(201, 3, 4), date(1582, 10, 10), day(1), date(9018, 1, 1)]
    ledger = make_ledger(
        spark,
        postings=[
            make_posting(on_date, 1, 1, received_at=datetime(2018, 1, 1))
            for on_date in days
        ],
        accounts=[account(1, currency=DOLLAR)],
        rates=[make_rate(60, day(1), day(1))],
    )
    closing.write_all_turnover(warehouse, ledger)
    actual = collect_sorted(warehouse.read(TURNOVER), "on_date", "debet_amount_rub")
    assert actual == list(zip(days, [1, 1, 60, 1]))
    assert collect_multiset(read_log(warehouse), "rows_affected") == {(1,): 4}


def test_opening_date_must_precede_period(spark, warehouse):
    with pytest.raises(ValueError, match="opening date"):
        closing.close_months(warehouse, make_ledger(spark), JANUARY, day(1))
