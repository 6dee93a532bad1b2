"""Tests that a closed month stays correct after new deliveries, streamed files and reruns."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from ledgermart import Ledger, Period
from ledgermart.plans import closing
from ledgermart.plans.loading import Deliveries, load_detail
from ledgermart.plans.nightly import run_nightly_refresh
from ledgermart.queries import marts
from ledgermart.queries.cross_check import get_duckdb_sql
from ledgermart.queries.inputs import read_all_deliveries, create_scratch_warehouse
from ledgermart.queries.reporting import trial_balance_any_date
from ledgermart.sources.audit_log import read_log
from ledgermart.sources.feeds import ACCOUNTS, BALANCES, POSTINGS, RATES
from ledgermart.sources.tables import BALANCE, REPORT, REPORT_CHANGES, TURNOVER
from ledgermart.sources.text_files import watch_feed_files
from ledgermart.streaming import intake
from tests.builders import (
    DOLLAR,
    JANUARY,
    YEAR_END,
    account,
    day,
    make_df,
    make_ledger,
    collect_sorted,
    make_posting,
    make_rate,
)
from tests.second_engine import run_sql
from tests.test_streaming import run_with_restarts, crash_after_write


@pytest.fixture
def books(spark, warehouse) -> Ledger:
    """Write a ledger to the warehouse, close January and return the ledger."""
    accounts = [
        account(1, currency=DOLLAR),
        account(2, ledger="30102"),
        account(3, end=day(0)),
        account(4, start=day(40)),
    ]
    postings = [
        make_posting(day(2), 1, 9, 10),
        make_posting(day(20), 1, 3, 5),
        make_posting(day(20), 4, 9, 7),
    ]
    ledger = make_ledger(spark, postings, accounts=accounts)
    warehouse.replace(POSTINGS.detail, ledger.postings)
    warehouse.replace(ACCOUNTS.detail, ledger.accounts)
    closing.close_months(warehouse, ledger, JANUARY, YEAR_END)
    return ledger


def test_nightly_refresh_records_changes_idempotently(spark, warehouse, books):
    rows_by_feed = {
        RATES: [("2018-1-1", "2018-1-9", "2", "60", "840", day(40))],
        ACCOUNTS: [("2010-1-1", "2099-1-1", "2", "40702", "А", "1", "643", day(40))],
        BALANCES: [("31.2.2018", "1", "1", "5", day(41))],
    }
    raw_deliveries = [
        (feed, make_df(spark, feed.delivered.schema, rows))
        for feed, rows in rows_by_feed.items()
    ]
    for run_day, expected_statuses in (
        (40, ["SUCCESS"] * 2),
        (40, ["SUCCESS"] * 2),
        (41, ["FAILED"]),
    ):
        outcomes = run_nightly_refresh(
            warehouse, raw_deliveries, day(run_day), JANUARY, YEAR_END
        )
        assert [outcome.status for outcome in outcomes] == expected_statuses
    columns = "delivered_on", "ledger_account", "action", "turn_deb_total"
    assert collect_sorted(warehouse.read(REPORT_CHANGES), *columns) == [
        (day(40), "30101", "changed", 605),
        (day(40), "30102", "removed", None),
        (day(40), "40702", "added", 0),
    ]


def test_replaying_nightly_changes_on_initial_report_matches_batch_close(
    spark, smallest_extracts
):
    _, initial_rows = run_sql(smallest_extracts, get_duckdb_sql("trial_balance"))
    report_by_key = {row[3:5]: (row[2], *row[5:]) for row in initial_rows}
    for change in collect_sorted(marts.nightly_refresh(spark, smallest_extracts)):
        key = change[1:3]
        action = change[3]
        values = change[4:]
        assert (key not in report_by_key) == (action == "added") and report_by_key.pop(
            key, None
        ) != values
        if action != "removed":
            report_by_key[key] = values

    batch_warehouse = create_scratch_warehouse(spark, smallest_extracts)
    load_detail(
        batch_warehouse,
        [
            Deliveries.dated(*raw)
            for raw in read_all_deliveries(spark, smallest_extracts)
        ],
    )
    closing.close_months(
        batch_warehouse, Ledger.from_warehouse(batch_warehouse), JANUARY, YEAR_END
    )
    assert report_by_key == {
        row[3:5]: (row[2], *row[5:])
        for row in collect_sorted(batch_warehouse.read(REPORT))
    }


def test_report_copy_differences_cover_all_finding_types_without_duplicates(
    spark, smallest_extracts
):
    findings = marts.report_copy_differences(spark, smallest_extracts).collect()
    assert {row.finding for row in findings} == {"added", "changed", "missing"}
    assert len({(*row[:6], row.column_name) for row in findings}) == len(findings)
    for row in (row for row in findings if row.difference is not None):
        assert Decimal(row.copy_value) - Decimal(row.mart_value) == row.difference


def test_streamed_file_is_applied_exactly_once_after_crash_and_batch_close(
    spark, monkeypatch, tmp_path, warehouse, books
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "late.csv").write_text(
        ";".join(POSTINGS.columns) + "\n5-1-2018;9;1;1;100\n1-2-2018;9;1;1;1"
    )
    crash_after_write(monkeypatch, warehouse, "replace_slices", TURNOVER, 1)

    def build_writer(stream):
        return intake.close_as_files_arrive(warehouse, stream, JANUARY)

    assert (
        run_with_restarts(
            build_writer, watch_feed_files(spark, str(input_dir), POSTINGS)
        )
        == 1
    )
    streamed_report = collect_sorted(warehouse.read(REPORT))
    assert collect_sorted(
        warehouse.read(REPORT), "turn_deb_total", "balance_out_total"
    ) == [(0, 0), (115, 115)]
    closing.close_months(warehouse, Ledger.from_warehouse(warehouse), JANUARY, YEAR_END)
    assert collect_sorted(warehouse.read(REPORT)) == streamed_report


def test_streaming_close_writes_only_changed_balances(
    spark, monkeypatch, tmp_path, warehouse, books
):
    input_dir = tmp_path / "inbox"
    existing_files = set(warehouse.read(BALANCE).inputFiles())
    input_dir.mkdir()
    crash_after_write(monkeypatch, warehouse, "update", BALANCE, 2)

    def build_writer(stream):
        return intake.close_as_files_arrive(warehouse, stream, JANUARY)

    file_contents = (
        "25-1-2018;9;1;1;100\n30-1-2018;2;1;3;4\n1-2-2018;3;4;1;1",
        "28-1-2018;1;9;7;7",
    )
    for expected_crashes, lines in enumerate(file_contents):
        (input_dir / f"{expected_crashes}.csv").write_text(
            f"{';'.join(POSTINGS.columns)}\n{lines}"
        )
        assert (
            run_with_restarts(
                build_writer, watch_feed_files(spark, str(input_dir), POSTINGS)
            )
            == expected_crashes
        )
    new_files = set(warehouse.read(BALANCE).inputFiles()) - existing_files
    assert spark.read.parquet(*new_files).count() == 7 + 2 + 4

    streamed_marts = [
        collect_sorted(warehouse.read(mart)) for mart in (TURNOVER, BALANCE, REPORT)
    ]
    closing.close_months(warehouse, Ledger.from_warehouse(warehouse), JANUARY, YEAR_END)
    assert [
        collect_sorted(warehouse.read(mart)) for mart in (TURNOVER, BALANCE, REPORT)
    ] == streamed_marts


def build_single_file_writer(warehouse, input_dir, lines: str):
    """Write `lines` to a CSV file and return a stream writer that ingests it and closes January."""
    input_dir.mkdir(exist_ok=True)
    (input_dir / "late.csv").write_text(f"{';'.join(POSTINGS.columns)}\n{lines}")
    stream = watch_feed_files(warehouse.spark, str(input_dir), POSTINGS)
    return intake.close_as_files_arrive(warehouse, stream, JANUARY).trigger(
        availableNow=True
    )


def assert_matches_batch_close(warehouse) -> None:
    streamed_marts = [
        collect_sorted(warehouse.read(mart.full))
        for mart in (TURNOVER, BALANCE, REPORT)
    ]
    closing.close_months(warehouse, Ledger.from_warehouse(warehouse), JANUARY, YEAR_END)
    assert [
        collect_sorted(warehouse.read(mart.full))
        for mart in (TURNOVER, BALANCE, REPORT)
    ] == streamed_marts


def test_streaming_close_does_not_rescan_existing_postings(
    monkeypatch, tmp_path, warehouse, books
):
    existing_files = set(warehouse.read(POSTINGS.detail).inputFiles())
    scanned_files = set()
    original_replace_slices = warehouse.replace_slices

    def spy_replace_slices(table, df, slices):
        scanned_files.update(df.inputFiles())
        return original_replace_slices(table, df, slices)

    monkeypatch.setattr(warehouse, "replace_slices", spy_replace_slices)
    build_single_file_writer(
        warehouse, tmp_path / "inbox", "2-1-2018;9;1;1;100"
    ).start().awaitTermination()
    assert scanned_files and not scanned_files & existing_files
    assert collect_sorted(warehouse.read(REPORT), "turn_deb_total") == [(0,), (115,)]


def test_incremental_close_with_nulls_and_duplicates_matches_batch_close(
    spark, warehouse
):
    min_amount = "0.00000001"
    edge_cases = [
        make_posting(day(2), 1, None, min_amount),
        make_posting(day(2), None, 2, None),
        make_posting(day(3), 9, 9),
    ]
    accounts = [account(1, currency=DOLLAR), account(2)]
    initial_ledger = make_ledger(
        spark, edge_cases, accounts=accounts, rates=[make_rate("0.5", day(1), day(9))]
    )
    warehouse.replace(POSTINGS.detail, initial_ledger.postings)
    warehouse.replace(ACCOUNTS.detail, initial_ledger.accounts)
    warehouse.replace(RATES.detail, initial_ledger.rates)
    closing.close_months(warehouse, initial_ledger, JANUARY, YEAR_END)
    # Simulate a streaming update that has not been compacted into the turnover mart yet.
    warehouse.update(
        TURNOVER, 0, lambda: warehouse.read(TURNOVER.full).where("account_rk = 1")
    )

    for batch_id, postings in enumerate(
        [[], [*edge_cases, *edge_cases, make_posting(day(4), 2, 1)]]
    ):
        batch_df = make_ledger(spark, postings).postings
        warehouse.update(POSTINGS.detail, batch_id, lambda df=batch_df: df)
        ledger = Ledger.from_warehouse(warehouse)
        closing.reclose_after_batch(
            warehouse, ledger, JANUARY, batch_df, batch_id, is_new=True
        )
    usd_turnover_df = warehouse.read(TURNOVER.full, [day(2)]).where("account_rk = 1")
    assert collect_sorted(usd_turnover_df, "debet_amount_rub", "legs") == [
        (2 * Decimal(min_amount), 3)
    ]
    assert_matches_batch_close(warehouse)


def test_batch_close_between_crash_and_retry_does_not_double_count(
    monkeypatch, tmp_path, warehouse, books
):
    crash_after_write(monkeypatch, warehouse, "update", POSTINGS.detail, 1)
    writer = build_single_file_writer(
        warehouse, tmp_path / "inbox", "2-1-2018;9;1;1;100"
    )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        writer.start().awaitTermination()
    closing.close_months(warehouse, Ledger.from_warehouse(warehouse), JANUARY, YEAR_END)
    writer.start().awaitTermination()
    assert collect_sorted(warehouse.read(REPORT), "turn_deb_total") == [(0,), (115,)]


def test_audit_log_counts_changed_balances_per_batch_and_day(spark, warehouse, books):
    batches = [make_posting(day(30), 1, 9), make_posting(day(31), 2, 1)], [
        make_posting(day(31), 8, 9)
    ]
    for batch_id, postings in enumerate(batches):
        batch_df = make_ledger(spark, postings).postings
        closing.reclose_after_batch(
            warehouse, books, JANUARY, batch_df, batch_id, is_new=True
        )
    steps_df = read_log(warehouse).where(col("step_name") == closing.BALANCE_STEP)
    log_entries = collect_sorted(steps_df, "start_time", "details", "rows_affected")
    assert [rows_affected for _, _, rows_affected in log_entries[JANUARY.length :]] == [
        1,
        2,
        0,
    ]


def test_pending_balance_updates_are_colocated_by_date(
    spark, warehouse, without_broadcasts
):
    balances_df = make_df(
        spark, BALANCE.schema, [(day(n), k, 0, 0) for n in (1, 2, 3) for k in range(40)]
    )
    warehouse.update(BALANCE, 0, lambda: balances_df)
    pending_df = spark.read.parquet(*warehouse.read(BALANCE).inputFiles())
    assert pending_df.select("on_date", "_metadata.file_path").distinct().count() == 3


def test_turnover_rewrite_drops_dates_with_no_remaining_postings(warehouse, books):
    closing.write_all_turnover(
        warehouse, books.with_postings(col("oper_date") != day(2))
    )
    assert set(collect_sorted(warehouse.read(TURNOVER.full), "on_date", "legs")) == {
        (day(20), 1)
    }


def test_reports_with_same_end_date_are_overwritten_independently(warehouse, books):
    for period in (Period(day(15), day(31)), JANUARY):
        closing.write_reports(warehouse, books, [period])
        report_df = warehouse.read(REPORT).where("ledger_account = '30101'")
        assert collect_sorted(report_df, "from_date", "turn_deb_total") == [
            (day(1), 15),
            (day(15), 5),
        ]


def test_rejects_report_starting_before_opening_balance(spark, smallest_extracts):
    with pytest.raises(ValueError, match="only known from 2017-12-31"):
        trial_balance_any_date(spark, smallest_extracts, date(2018, 1, 15))
