"""Streaming results must match batch results regardless of batch boundaries or crash timing."""

from datetime import datetime
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgermart import Warehouse
from ledgermart.functions.accounts import LIABILITY
from ledgermart.plans.loading import Deliveries, load_feed
from ledgermart.queries.cross_check import get_duckdb_sql
from ledgermart.queries.inputs import QUARTER, deliveries
from ledgermart.sources import warehouse as storing
from ledgermart.sources.feeds import ACCOUNTS, POSTINGS
from ledgermart.sources.scratch import ScratchFolder
from ledgermart.sources.tables import AUDIT_LOG, TURNOVER, read_extract
from ledgermart.sources.text_files import watch_feed_files
from ledgermart.streaming import intake, marts, monitors
from tests.builders import (
    DOLLAR,
    account,
    day,
    make_df,
    make_ledger,
    collect_sorted,
    money,
    get_physical_plan,
    make_posting,
    make_rate,
    count_stored_rows,
)
from tests.second_engine import assert_matches_sql


def crash_after_write(
    monkeypatch, warehouse: Warehouse, method: str, table, write_number: int
) -> None:
    """Inject a single failure right after the given write to `table` succeeds."""
    original_write = getattr(warehouse, method)
    write_counter = count(1)

    def crashing_write(target, *args):
        result = original_write(target, *args)
        if target.name.startswith(table.name) and next(write_counter) == write_number:
            raise OSError("made-up crash")
        return result

    monkeypatch.setattr(warehouse, method, crashing_write)


def run_with_restarts(job, stream_df) -> int:
    """Run the job to completion, rebuilding it after each injected crash; return the crash count."""
    try:
        job(stream_df).trigger(availableNow=True).start().awaitTermination()
    except StreamingQueryException as error:
        if "made-up crash" not in str(error):
            raise
        return 1 + run_with_restarts(job, stream_df)
    return 0


def stream_in(folder, batches, job) -> int:
    """Feed the batches to the streaming job one at a time; return the crash count."""
    crash_count = 0
    for batch_df in batches:
        batch_df.write.mode("append").parquet(str(folder / "inbox"))
        stream_df = batch_df.sparkSession.readStream.schema(batch_df.schema).parquet(
            str(folder / "inbox")
        )
        crash_count += run_with_restarts(job, stream_df)
    return crash_count


def split_in_half(df: DataFrame) -> list[DataFrame]:
    return df.randomSplit([1.0, 1.0], seed=1)


@pytest.fixture
def stream_postings(tmp_path, awkward_ledger):
    return partial(stream_in, tmp_path, split_in_half(awkward_ledger.postings))


@pytest.fixture
def expect(awkward_extracts):
    return lambda df, query_name: assert_matches_sql(
        df, awkward_extracts, get_duckdb_sql(query_name)
    )


def test_turnover_recovers_from_crash(
    monkeypatch, warehouse, awkward_ledger, stream_postings, expect
):
    crash_after_write(monkeypatch, warehouse, "update", TURNOVER, 2)
    assert (
        stream_postings(partial(marts.follow_turnover, warehouse, awkward_ledger)) == 1
    )
    expect(warehouse.read(TURNOVER.full), "stream_account_turnover")


def test_turnover_recovers_from_crash_between_partition_writes(
    monkeypatch, warehouse, awkward_ledger, stream_postings, expect
):
    original_write = storing._overwrite_slices
    write_counter = count(1)

    def crash_after_partial_write(folder, table, df, partitions):
        if next(write_counter) != 1:
            return original_write(folder, table, df, partitions)
        original_write(folder, table, df.where(col("on_date") < day(12)), partitions)
        raise OSError("made-up crash")

    monkeypatch.setattr(storing, "_MOST_WAITING_SETS", 1)
    monkeypatch.setattr(storing, "_overwrite_slices", crash_after_partial_write)
    assert (
        stream_postings(partial(marts.follow_turnover, warehouse, awkward_ledger)) == 1
    )
    expect(warehouse.read(TURNOVER.full), "stream_account_turnover")


@pytest.mark.parametrize(
    "table",
    [marts.live_balances_table(QUARTER), marts.foreign_turnover_table(QUARTER)],
    ids=["between its two writes", "after both"],
)
def test_balances_recover_from_crash(
    monkeypatch, warehouse, awkward_ledger, stream_postings, expect, table
):
    crash_after_write(monkeypatch, warehouse, "update", table, 2)
    assert (
        stream_postings(
            partial(marts.follow_balances, warehouse, awkward_ledger, QUARTER)
        )
        == 1
    )
    expect(
        warehouse.read(marts.live_balances_table(QUARTER)).drop("on_date"),
        "stream_account_balance",
    )


def test_large_batch_is_priced_once_for_both_tables(
    spark, monkeypatch, tmp_path, warehouse, without_broadcasts
):
    postings = [make_posting(day(offset), 1, 2) for offset in range(1, 31)]
    accounts = [account(1), account(2, currency=DOLLAR)]
    rates = [make_rate(60, day(1), day(2))]
    ledger = make_ledger(spark, postings, accounts=accounts, rates=rates)
    plans = []
    row_counts = []
    original_update = warehouse.update
    original_store = ScratchFolder.store

    def spy_update(table, batch_id, changed_rows):
        plans.append(get_physical_plan(changed_rows()))
        return original_update(table, batch_id, changed_rows)

    def spy_store(folder, df):
        stored = original_store(folder, df)
        row_counts.append(count_stored_rows(stored))
        return stored

    monkeypatch.setattr(warehouse, "update", spy_update)
    monkeypatch.setattr(ScratchFolder, "store", spy_store)
    stream_in(
        tmp_path,
        [ledger.postings],
        partial(marts.follow_balances, warehouse, ledger, QUARTER),
    )
    assert [plan.count("FileScan") for plan in plans] == [2, 1]
    # The 60 account-days aggregate to the two that need rounding plus one row per account.
    assert row_counts[-2:] == [60, 4]


@pytest.mark.parametrize(
    "broadcast_limit", ["-1", "10m"], ids=["large batches", "small batches"]
)
def test_balances_stay_exact_with_gaps_duplicates_and_large_turnover(
    spark, tmp_path, warehouse, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    tiny_amount = money("0.00000001")
    huge_amount = 9 * 10**14
    accounts = [
        account(1, currency=DOLLAR),
        account(2),
        account(2, side=LIABILITY, start=day(4)),
        account(3, side="?"),
        account(4),
        account(5),
    ]
    edge_cases = [
        make_posting(day(2), 1, None, tiny_amount),
        make_posting(day(3), 2, 3, 5),
        make_posting(day(4), 2, 9, 2, None),
    ]
    self_transfers = [
        make_posting(day(5), 4, 4, huge_amount),
        make_posting(day(6), 4, 4, huge_amount),
    ]
    batches = [
        [*edge_cases, *self_transfers],
        [make_posting(day(99), 1, 2)],
        [*edge_cases, *edge_cases],
    ]
    ledger = make_ledger(
        spark, accounts=accounts, rates=[make_rate("0.5", day(1), day(9))]
    )
    job = partial(marts.follow_balances, warehouse, ledger, QUARTER)
    stream_in(
        tmp_path, [make_ledger(spark, postings).postings for postings in batches], job
    )
    assert collect_sorted(
        warehouse.read(marts.live_balances_table(QUARTER)).drop("on_date")
    ) == [
        (1, 3 * tiny_amount, 2 * tiny_amount, 3, day(2)),
        (2, 9, 9, 6, day(4)),
        (3, None, None, 3, day(3)),
        (4, 0, 0, 4, day(6)),
        (5, 0, 0, 0, None),
    ]


@pytest.mark.parametrize(
    "crash",
    [("append", monitors._ARRIVALS, 2), ("update", monitors.REPEAT_ALERTS, 1)],
    ids=["between its two writes", "after both"],
)
def test_duplicates_are_detected_across_batches(
    monkeypatch, warehouse, stream_postings, expect, crash
):
    crash_after_write(monkeypatch, warehouse, *crash)
    assert stream_postings(partial(monitors.alert_on_repeats, warehouse)) == 1
    expect(
        warehouse.read(monitors.REPEAT_ALERTS).drop("fingerprint"),
        "stream_repeat_alerts",
    )


def test_duplicate_detection_does_not_materialize_unique_postings(
    spark, monkeypatch, tmp_path, warehouse, without_broadcasts
):
    row_counts = []
    original_store = ScratchFolder.store

    def spy_store(folder, df):
        stored = original_store(folder, df)
        row_counts.append(count_stored_rows(stored))
        return stored

    monkeypatch.setattr(ScratchFolder, "store", spy_store)
    monkeypatch.setattr(monitors, "_SMALL_BATCH", 0, raising=False)
    batch_amounts = range(500), range(499, 1000)
    batches = [
        make_ledger(spark, [make_posting(day(1), 1, 2, n) for n in amounts]).postings
        for amounts in batch_amounts
    ]
    stream_in(tmp_path, batches, partial(monitors.alert_on_repeats, warehouse))
    assert collect_sorted(
        warehouse.read(monitors.REPEAT_ALERTS), "debet_amount", "gap_us"
    ) == [(499, 0)]
    assert sum(row_counts) < 50


@pytest.mark.parametrize(
    "name", ["turnover", "balances", "alerts", "steps", "accounts"]
)
def test_single_late_row_has_bounded_write_amplification(
    spark, tmp_path, awkward_extracts, awkward_ledger, name
):
    root = tmp_path / "warehouse"
    warehouse = Warehouse(spark, str(root), inherits=awkward_extracts)
    postings_df = awkward_ledger.postings_in(QUARTER).where(
        "debet_account_rk between 1 and 20"
    )
    postings_df = postings_df.drop_duplicates(POSTINGS.columns)
    versions = [
        ("2010-1-1", "2099-1-1", str(n), "1", "А", "1", "643", day(9))
        for n in range(99)
    ]
    steps_df = read_extract(spark, awkward_extracts, AUDIT_LOG)
    accounts_df = make_df(spark, ACCOUNTS.delivered.schema, versions)
    job, history_df = {
        "turnover": (
            partial(marts.follow_turnover, warehouse, awkward_ledger),
            postings_df,
        ),
        "balances": (
            partial(marts.follow_balances, warehouse, awkward_ledger, QUARTER),
            postings_df,
        ),
        "alerts": (partial(monitors.alert_on_repeats, warehouse), postings_df),
        "steps": (partial(monitors.fold_step_events, warehouse), steps_df),
        "accounts": (partial(intake.take_in_accounts, warehouse), accounts_df),
    }[name]
    stream_in(tmp_path, [history_df], job)
    files_before = set(root.rglob("*.parquet"))
    stream_in(tmp_path, [history_df.limit(1)], job)
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in set(root.rglob("*.parquet")) - files_before
    )
    assert history_df.count() > 50 and 0 < rows_written <= 4


def test_hourly_arrivals_recover_from_crash(
    monkeypatch, warehouse, stream_postings, expect
):
    crash_after_write(
        monkeypatch, warehouse, "replace_slices", monitors.HOURLY_ARRIVALS, 2
    )
    assert stream_postings(partial(monitors.monitor_arrivals, warehouse)) == 1
    expect(
        warehouse.read(monitors.HOURLY_ARRIVALS).drop("month_start"),
        "stream_arrival_monitor",
    )


def test_raw_postings_are_ingested_exactly_once(
    monkeypatch, tmp_path, warehouse, awkward_extracts, expect
):
    crash_after_write(
        monkeypatch, warehouse, "append_batch", intake.ACCEPTED_POSTINGS, 2
    )
    batches = split_in_half(deliveries(warehouse.spark, awkward_extracts, POSTINGS))
    assert (
        stream_in(tmp_path, batches, partial(intake.take_in_postings, warehouse)) == 1
    )
    expect(intake.summarize_intake(warehouse), "stream_posting_intake")


def test_late_delivery_does_not_overwrite_newer_delivery(
    spark, monkeypatch, tmp_path, awkward_extracts, expect
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), inherits=awkward_extracts)
    crash_after_write(monkeypatch, warehouse, "update", ACCOUNTS.detail, 2)
    raw_df = deliveries(spark, awkward_extracts, ACCOUNTS)
    is_newer = col("delivered_on") > day(101)
    job = partial(intake.take_in_accounts, warehouse)
    assert (
        stream_in(tmp_path, [raw_df.where(is_newer), raw_df.where(~is_newer)], job) == 1
    )
    expect(warehouse.read(ACCOUNTS.detail.full), "stream_account_upsert")


def test_interleaved_batch_and_streaming_loads_keep_latest_delivery(
    spark, tmp_path, warehouse
):
    def make_delivery(offset: int, *keys: int) -> DataFrame:
        rows = [
            (
                "2010-1-1",
                "2099-1-1",
                str(k),
                f"of {offset}",
                "А",
                "1",
                "643",
                day(offset),
            )
            for k in keys
        ]
        return make_df(spark, ACCOUNTS.delivered.schema, rows)

    job = partial(intake.take_in_accounts, warehouse)
    stream_in(tmp_path, [make_delivery(20, 1)], job)
    load_feed(warehouse, Deliveries.dated(ACCOUNTS, make_delivery(10, 1, 2)))
    stream_in(tmp_path, [make_delivery(5, 1, 2, 3)], job)
    actual = collect_sorted(
        warehouse.read(ACCOUNTS.detail), "account_rk", "account_number"
    )
    assert actual == [(1, "of 20"), (2, "of 10"), (3, "of 5")]


def test_valid_streamed_postings_can_be_promoted_to_ledger(spark, tmp_path, warehouse):
    rows = [("1-1-2018", "1", "2", "3", amount, day(9)) for amount in ("4", "4,5")]
    raw_df = make_df(spark, POSTINGS.delivered.schema, rows)
    stream_in(tmp_path, [raw_df], partial(intake.take_in_postings, warehouse))
    intake.promote_accepted_postings(warehouse, day(9))
    with pytest.raises(ValueError, match="no posting delivered"):
        intake.promote_accepted_postings(warehouse, day(10))
    assert collect_sorted(warehouse.read(POSTINGS.detail)) == [(day(1), 1, 2, 3, 4)]


def test_each_incoming_file_is_appended_exactly_once_or_rejected(
    spark, monkeypatch, tmp_path, warehouse
):
    header = ";".join(POSTINGS.columns)
    # Synthetic files, three of which are intentionally malformed.
    file_batches = [
        {
            "a.csv": header + "\n1-1-2018;1;2;3;4" * 2,
            "bad.csv": header + "\n1-1-2018;1;2\n1-1-2018;1",
        },
        {
            "b.csv": header + "\n2-1-2018;1;2\n5-1-2018;1;2;;7",
            "bare.csv": header,
            "odd.csv": "office",
        },
        {"void.csv": ""},
    ]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    crash_after_write(monkeypatch, warehouse, "update", POSTINGS.detail, 2)
    crash_count = 0
    for files in file_batches:
        for name, content in files.items():
            (input_dir / name).write_text(content)
        stream_df = watch_feed_files(spark, str(input_dir), POSTINGS)
        crash_count += run_with_restarts(
            partial(intake.take_in_posting_files, warehouse), stream_df
        )

    assert crash_count == 1
    assert collect_sorted(intake.summarize_posting_files(warehouse)) == [
        ("a.csv", "SUCCESS", 2, 8, 6, day(1), day(1)),
        ("b.csv", "SUCCESS", 2, 7, 0, day(2), day(5)),
        ("bad.csv", "FAILED", 0, 0, 0, None, None),
        ("bare.csv", "SUCCESS", 0, 0, 0, None, None),
        ("odd.csv", "FAILED", 0, 0, 0, None, None),
        ("void.csv", "FAILED", 0, 0, 0, None, None),
    ]


def test_finish_event_can_arrive_before_start_event(
    spark, monkeypatch, tmp_path, warehouse
):
    noon = datetime(2018, 1, 1, 12)
    finish_events = [
        (1, None, None, "FAILED", None, "disk full", None, None, noon.replace(second=2))
    ]
    start_events = [
        (log_id, "nightly", "load", *[None] * 4, noon, None) for log_id in (1, -(2**62))
    ]
    crash_after_write(monkeypatch, warehouse, "update", monitors.LIVE_STEPS, 2)
    batches = [
        make_df(spark, AUDIT_LOG.schema, events)
        for events in (finish_events, start_events)
    ]
    assert (
        stream_in(tmp_path, batches, partial(monitors.fold_step_events, warehouse)) == 1
    )
    assert collect_sorted(monitors.read_current_steps(warehouse)) == [
        (-(2**62), "nightly", "load", "STARTED", None, None, None),
        (1, "nightly", "load", "FAILED", None, "disk full", 2_000_000),
    ]
