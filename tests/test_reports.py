"""Tests for reports, using small ledgers whose expected results can be verified by hand."""

import math

import pytest

from ledgermart import Period
from ledgermart.analytics.anomalies import leading_digits
from ledgermart.analytics.balances import balance_ageing
from ledgermart.analytics.corrections import find_stale_days
from ledgermart.analytics.dimensions import currency_code_conflicts
from ledgermart.analytics.flows import monetary_unit_sample
from ledgermart.analytics.reports import bridge_months, report_differences
from ledgermart.analytics.statements import account_statements
from ledgermart.functions.accounts import ASSET, LIABILITY
from ledgermart.operators.turnover import compute_account_turnover
from ledgermart.sources.feeds import CURRENCIES
from ledgermart.sources.tables import REPORT, REPORT_COPY
from tests.builders import (
    DOLLAR,
    JANUARY,
    FAR_PAST,
    ROUBLE,
    account,
    day,
    make_df,
    make_ledger,
    collect_sorted,
    money,
    make_posting,
    make_rate,
    snapshot,
)

QUARTER = Period(day(1), day(90))


def test_bridge_months_reconciles_closing_and_opening_balances(spark):
    ledger = make_ledger(
        spark,
        postings=[make_posting(day(5), 2, 9, 5), make_posting(day(35), 2, 9, 7000)],
        snapshots=[
            snapshot(1, 1),
            snapshot(2, 20),
            snapshot(3, 300),
            snapshot(4, 4000),
        ],
        accounts=[
            account(1),
            account(2),
            account(2, ledger="40702", start=day(40)),
            account(3, end=day(31)),
            account(4, start=day(32)),
            account(5, ledger="20202"),
        ],
    )
    assert collect_sorted(bridge_months(ledger, QUARTER)) == [
        (day(32), "30101", ASSET, 3, 326, 4000, 0, 25, 300, 4001),
        (day(32), "40702", ASSET, 1, 0, 0, 25, 0, 0, 25),
    ]
    with pytest.raises(ValueError, match="two months"):
        bridge_months(ledger, JANUARY)


def test_statement_balance_tracks_side_changes_and_resets_after_unknown_side(spark):
    side_by_day = {1: ASSET, 2: LIABILITY, 3: "?", 4: ASSET}
    postings = [make_posting(day(n), 1, 2, 10 * n) for n in side_by_day] + [
        make_posting(day(2), 2, 1, None)
    ]
    ledger = make_ledger(
        spark,
        postings,
        snapshots=[snapshot(1, 100)],
        accounts=[account(1, side, start=day(n)) for n, side in side_by_day.items()],
    )
    assert collect_sorted(
        account_statements(ledger, JANUARY), "line_no", "leg", "balance_after"
    ) == [
        (1, "debit", 110),
        (2, "debit", 90),
        (3, "credit", 90),
        (4, "debit", None),
        (5, "debit", 40),
    ]


def test_balance_ageing_applies_outflows_in_fifo_order(spark):
    inflows = {83: 1, 82: 20, 60: 300, 59: 4000}
    postings = [
        make_posting(day(n), key, 9, amount)
        for n, amount in inflows.items()
        for key in (1, 2)
    ]
    ledger = make_ledger(
        spark,
        postings=[
            *postings,
            make_posting(day(90), 9, 2, 4100),
            make_posting(day(90), 9, 3, 1),
        ],
        snapshots=[snapshot(1, 50_000)],
        accounts=map(account, (1, 2, 3)),
    )
    assert collect_sorted(balance_ageing(ledger, QUARTER)) == [
        (1, 54_321, 1, 320, 4000, 50_000),
        (2, 221, 1, 220, 0, 0),
    ]


def test_monetary_unit_sample_uses_inclusive_upper_bound(spark):
    debits = ["499999.99999999", "0.00000001", "999999.99999999", "2000000.00000001", 1]
    ledger = make_ledger(
        spark, [make_posting(day(n), 1, 2, debit) for n, debit in enumerate(debits, 1)]
    )
    assert collect_sorted(monetary_unit_sample(ledger), "on_date", "hits") == [
        (day(2), 1),
        (day(4), 3),
    ]


def test_currency_codes_are_compared_with_effective_version(spark):
    currencies = [
        (ROUBLE, FAR_PAST, None, "810", "RUR"),
        (DOLLAR, FAR_PAST, None, "999", "XXX"),
        (DOLLAR, day(1), None, "840", "USD"),
        (3, FAR_PAST, None, "978", "EUR"),
        (4, FAR_PAST, None, "643", "RUB"),
        (5, FAR_PAST, day(1), "840", "USD"),
    ]
    accounts_df = make_ledger(
        spark, accounts=[account(key, currency=key) for key in range(1, 6)]
    ).accounts
    currencies_df = make_df(spark, CURRENCIES.detail.schema, currencies)
    assert collect_sorted(
        currency_code_conflicts(accounts_df, currencies_df, day(2)),
        "account_rk",
        "issue",
    ) == [
        (3, "other_code"),
        (4, "wrong_report_column"),
        (5, "not_listed"),
    ]


def test_leading_digits_flags_amounts_clustered_below_limit(spark):
    benford_amounts = [f"{math.pow(10, n / 200):.8f}" for n in range(-400, 600)]
    amounts = [*benford_amounts, *[49_900] * 100, 0, None]
    ledger = make_ledger(
        spark, [make_posting(day(1), 1, 2, amount) for amount in amounts]
    )
    rows = collect_sorted(leading_digits(ledger), "digit", "postings", "z_score")
    assert sum(posting_count for _, posting_count, _ in rows) == 1100
    assert [digit for digit, _, z_score in rows if abs(z_score) > 3] == [4]


def test_find_stale_days_detects_added_removed_and_changed_rows(spark):
    def build_ledger(postings, dollar_rate):
        rates = [make_rate(dollar_rate, day(3), day(3))]
        return make_ledger(
            spark, postings, accounts=[account(1, currency=DOLLAR)], rates=rates
        )

    common_postings = [make_posting(day(1), 1, 2), make_posting(day(3), 1, 2, 10)]
    stored_df = compute_account_turnover(
        build_ledger([*common_postings, make_posting(day(2), 3, 3, None)], 60), JANUARY
    )
    corrected_ledger = build_ledger(
        [
            *common_postings,
            make_posting(day(4), 2, 3, 5, 7),
            make_posting(day(32), 1, 2),
        ],
        61,
    )
    assert collect_sorted(find_stale_days(stored_df, corrected_ledger, JANUARY)) == [
        (day(2), 1, 0, 0),
        (day(3), 1, 10, 0),
        (day(4), 2, 5, 7),
    ]


def test_report_differences_compares_only_periods_in_each_copy(spark):
    def make_row(ledger_account, start_day=1, chapter="X", balance_in_rub=1):
        return (
            day(start_day),
            day(31),
            chapter,
            ledger_account,
            ASSET,
            money(balance_in_rub),
            *[1] * 11,
        )

    report_df = make_df(
        spark,
        REPORT.schema,
        [*map(make_row, ["1", "2", "3", "4", ""]), make_row("1", start_day=15)],
    )
    records = [
        make_row("1", balance_in_rub="1.000001"),
        make_row("2", chapter="x", balance_in_rub=7),
        make_row("2"),
        make_row("4", balance_in_rub=None),
        make_row(None),
        make_row("5"),
    ]
    records_with_source = [
        (*record, "a.csv", line_no) for line_no, record in enumerate(records, 2)
    ]
    copy_df = make_df(
        spark,
        REPORT_COPY.full.schema,
        [*records_with_source, (*make_row("1", start_day=15), "b.csv", 2)],
    )
    differences_df = report_differences(report_df, copy_df).drop(
        "from_date", "to_date", "characteristic"
    )
    assert collect_sorted(differences_df) == [
        ("a.csv", None, "3", "missing", None, None, None, None),
        ("a.csv", 3, "2", "changed", "balance_in_rub", "1.00000000", "7.00000000", 6),
        ("a.csv", 3, "2", "changed", "chapter", "X", "x", None),
        ("a.csv", 4, "2", "added", None, None, None, None),
        ("a.csv", 5, "4", "changed", "balance_in_rub", "1.00000000", None, None),
        ("a.csv", 7, "5", "added", None, None, None, None),
    ]


def test_report_differences_handles_duplicates_and_null_keys(spark, without_broadcasts):
    def make_row(ledger_account, chapter="X", from_date=day(1)):
        return (from_date, day(31), chapter, ledger_account, None, *[1] * 12)

    report_rows = [
        make_row(None),
        make_row("", chapter="Y"),
        make_row("1"),
        make_row("2"),
        make_row("2"),
    ]
    report_df = make_df(spark, REPORT.schema, report_rows)
    records = [
        (*make_row("", "Z"), 2),
        *[(*make_row("1", None), 3)] * 2,
        (*make_row("1", from_date=None), 4),
    ]
    copy_df = make_df(
        spark, REPORT_COPY.full.schema, [(*r[:-1], "a.csv", r[-1]) for r in records]
    )
    columns = "line_no", "ledger_account", "finding", "mart_value", "copy_value"
    assert collect_sorted(report_differences(report_df, copy_df), *columns) == [
        (None, "2", "missing", None, None),
        (None, "2", "missing", None, None),
        (2, None, "changed", "X", "Z"),
        (2, None, "changed", "Y", "Z"),
        (3, "1", "changed", "X", None),
        (4, "1", "added", None, None),
    ]
    assert report_differences(report_df, copy_df.limit(0)).isEmpty()
