"""Tests for loading raw data into typed tables. Invalid deliveries are synthetic."""

import pytest

from ledgermart.operators.validity import VERSION_END, VERSION_START
from ledgermart.plans.landing import land_files
from ledgermart.plans.loading import Deliveries, load_feed, quarantine_invalid_rows
from ledgermart.sources.audit_log import read_log
from ledgermart.sources.feeds import (
    ACCOUNTS,
    BALANCES,
    CHART,
    CURRENCIES,
    POSTINGS,
    RATES,
)
from ledgermart.sources.tables import QUARANTINE
from tests.builders import YEAR_END, day, make_lines_df, make_df, collect_sorted


def load(warehouse, feed, *deliveries):
    """Load deliveries, each a list of raw string rows, and return their outcomes."""
    rows = [
        (*row, delivery_id)
        for delivery_id, delivery in enumerate(deliveries)
        for row in delivery
    ]
    raw_df = make_df(warehouse.spark, f"{feed.raw.schema}, delivery int", rows)
    return load_feed(warehouse, Deliveries(feed, raw_df), count_table_rows=True)


def test_applies_deliveries_in_order_and_skips_failed_ones(warehouse):
    valid_row = ("31.12.2017", "9", "1", "9")
    deliveries = [
        [("31.12.2017", "1", "1", "10"), ("31.12.2017", "2", "1", "20")],
        [valid_row, ("31.02.2018", "1", "1", "1")],
        [valid_row, ("31.12.2017", "3.0", "1", "1")],
        [valid_row, ("31.12.2017", None, "1", "1")],
        [valid_row, ("31.12.2017", "1", "1", "")],
        [valid_row, ("31.12.2017", " 009", "1", "9")],
        [(" 31.12.2017", "+01", None, None), ("1.1.2018", "1", "1", "1e1")],
    ]
    outcomes = load(warehouse, BALANCES, *deliveries)
    expected_rows = [
        (YEAR_END, 1, None, None),
        (YEAR_END, 2, 1, 20),
        (day(1), 1, 1, 10),
    ]
    expected_outcomes = [
        ("SUCCESS", 2, 2),
        *[("FAILED", None, 2)] * 5,
        ("SUCCESS", 2, 3),
    ]

    assert collect_sorted(warehouse.read(BALANCES.detail)) == expected_rows
    assert [
        (o.status, o.rows_affected, o.table_rows) for o in outcomes
    ] == expected_outcomes
    assert "on_date" in outcomes[1].error and "more than once" in outcomes[5].error
    log_rows = collect_sorted(
        read_log(warehouse), "details", "status", "rows_affected", "error_affected"
    )
    assert [row[1:] for row in log_rows] == [
        (o.status, o.rows_affected, o.error) for o in outcomes
    ]

    load(warehouse, BALANCES, *deliveries)
    assert collect_sorted(warehouse.read(BALANCES.detail)) == expected_rows


def test_latest_valid_extract_overwrites_postings_and_keeps_duplicates(warehouse):
    row = ("2-1-2018", "1", "2", None, "5")
    load(warehouse, POSTINGS, [("1-1-2018", "7", "8", "1", "1")], [row, row])
    (outcome,) = load(warehouse, POSTINGS, [row, ("2018-01-02", "1", "2", "5", "5")])
    assert (outcome.status, outcome.table_rows) == ("FAILED", 2)
    assert (
        collect_sorted(warehouse.read(POSTINGS.detail)) == [(day(2), 1, 2, None, 5)] * 2
    )


def test_load_without_deliveries_leaves_table_unchanged(warehouse):
    load(warehouse, POSTINGS, [("1-1-2018", "7", "8", "1", "1")])
    assert load(warehouse, POSTINGS) == []
    assert warehouse.read(POSTINGS.detail).count() == 1


def test_account_strings_are_truncated_by_character_and_not_trimmed(warehouse):
    load(
        warehouse,
        ACCOUNTS,
        [("2018-1-1", "2018-1-2", "1", " " + "1" * 30, "𝔸𝔹", "1", "")],
    )
    (actual,) = collect_sorted(warehouse.read(ACCOUNTS.detail))
    assert actual == (day(1), day(2), 1, " " + "1" * 19, "𝔸", 1, "")


def test_currency_codes_are_cleaned_before_truncation(warehouse):
    codes = [(" 6431 ", "U$SDX"), ("  ", "usd"), ("008", "NA")]
    rows = [(str(key), "2018-01-01", None, *pair) for key, pair in enumerate(codes)]
    load(warehouse, CURRENCIES, rows)
    actual = collect_sorted(
        warehouse.read(CURRENCIES.detail).drop(VERSION_START, VERSION_END)
    )
    assert actual == [(0, "643", "USD"), (1, None, None), (2, "008", "NA")]


def test_each_currency_file_is_a_delivery_even_if_rejected_or_empty(spark, warehouse):
    header = "currency_rk;data_actual_date"
    contents = {
        "1.csv": "office\n17",
        "2.csv": f"{header}\n1;2018-01-01",
        "3.csv": header,
    }
    files_df = land_files(
        warehouse, make_lines_df(spark, CURRENCIES, contents), [CURRENCIES]
    )
    pending_deliveries = Deliveries.landed(warehouse, CURRENCIES, files_df)
    outcomes = load_feed(warehouse, pending_deliveries, count_table_rows=True)
    assert [
        (o.delivery, o.status, o.rows_affected, o.table_rows) for o in outcomes
    ] == [
        ("1.csv", "FAILED", None, 0),
        ("2.csv", "SUCCESS", 1, 1),
        ("3.csv", "SUCCESS", 0, 1),
    ]


def test_load_can_be_retried_after_partial_write(monkeypatch, warehouse):
    deliveries = [("1.1.2018", "1", "1", "5")], [("2.1.2018", "1", "1", "7")]
    original_upsert = warehouse.upsert

    def failing_upsert(table, df):
        original_upsert(table, df.where(df.on_date == day(2)))
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(warehouse, "upsert", failing_upsert)
        load(warehouse, BALANCES, *deliveries)
    load(warehouse, BALANCES, *deliveries)
    assert collect_sorted(warehouse.read(BALANCES.detail)) == [
        (day(1), 1, 1, 5),
        (day(2), 1, 1, 7),
    ]
    assert (
        collect_sorted(read_log(warehouse), "status")
        == [("FAILED",)] * 2 + [("SUCCESS",)] * 2
    )


def test_deduplicates_rates_by_longest_validity_then_highest_rate(warehouse):
    (outcome,) = load(
        warehouse,
        RATES,
        [
            ("2018-01-01", "2018-01-09", "1", "99", "840"),
            ("2018-1-1", None, "01", "57", "840"),
            ("2018-01-01", "2018-01-02", "2", "9", "978"),
            ("2018-01-01", "2018-01-02", "2", "58", None),
            ("2018-01-01", "2018-01-02", "2", None, "999"),
        ],
    )
    assert outcome.rows_affected == 2
    assert collect_sorted(warehouse.read(RATES.detail)) == [
        (day(1), None, 1, 57, "840"),
        (day(1), day(2), 2, 58, None),
    ]


@pytest.mark.parametrize(("end_date", "status"), [("", "SUCCESS"), (" ", "FAILED")])
def test_chart_of_accounts_allows_blank_numbers_and_empty_end_date(
    warehouse, end_date, status
):
    row = ("А", "a", " ", "b", "c", "", "d", "30101", "e", "А", "2018-01-01", end_date)
    assert [outcome.status for outcome in load(warehouse, CHART, [row])] == [status]


def test_quarantine_stores_raw_invalid_rows_with_all_violations(spark, warehouse):
    rows = [("31.12.2017", "1", None, "5", day(1)), (None, " 1", "x", "5", day(1))]
    quarantine_invalid_rows(
        warehouse, [(BALANCES, make_df(spark, BALANCES.delivered.schema, rows))]
    )
    (quarantined_row,) = warehouse.read(QUARANTINE).collect()
    assert quarantined_row.raw_row == dict(zip(BALANCES.columns, rows[1]))
    assert quarantined_row.offences == [
        ("on_date", None, "missing"),
        ("currency_rk", "x", "malformed"),
    ]
