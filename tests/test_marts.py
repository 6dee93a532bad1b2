"""Tests for turnover, balance and trial balance accounting rules, using hand-built ledgers."""

from ledgermart import Period
from ledgermart.functions.accounts import ASSET, LIABILITY
from ledgermart.operators.balances import (
    explode_daily_balances,
    compute_opening_balance,
    roll_forward_balances,
)
from ledgermart.operators.trial_balance import (
    compute_figures_from_ledger,
    trial_balance,
)
from ledgermart.operators.turnover import compute_account_turnover
from ledgermart.sources.tables import REPORT_AMOUNTS, TURNOVER
from tests.builders import (
    DOLLAR,
    JANUARY,
    YEAR_END,
    account,
    make_chart_row,
    day,
    make_ledger,
    collect_sorted,
    money,
    make_posting,
    make_rate,
    snapshot,
)


def get_account_balances(
    ledger, num_days: int, key: int = 1, column: str = "balance_out"
) -> list:
    balances_df = explode_daily_balances(
        roll_forward_balances(ledger, Period(day(1), day(num_days)))
    )
    return [
        value
        for _, value in collect_sorted(
            balances_df.where(f"account_rk = {key}"), "on_date", column
        )
    ]


def build_trial_balance(ledger, **options):
    figures_df = compute_figures_from_ledger(ledger, JANUARY, [JANUARY])
    return trial_balance(figures_df, ledger, [JANUARY], **options)


def get_rouble_debits(ledger) -> list:
    turnover_df = compute_account_turnover(ledger, JANUARY).where("account_rk = 1")
    return [
        value for _, value in collect_sorted(turnover_df, "on_date", "debet_amount_rub")
    ]


def test_rouble_asset_and_dollar_liability_end_to_end(spark):
    ledger = make_ledger(
        spark,
        postings=[
            make_posting(day(1), 1, 2, 120, 2),
            make_posting(day(3), 2, 1, 1, 55),
        ],
        snapshots=[snapshot(1, 1000), snapshot(2, 10, DOLLAR)],
        accounts=[account(1), account(2, LIABILITY, DOLLAR, "30102")],
        rates=[make_rate(50, YEAR_END, YEAR_END), make_rate(60, day(1), day(1))],
    )
    assert get_account_balances(ledger, 3) == [1120, 1120, 1065]
    assert get_account_balances(ledger, 3, key=2) == [12, 12, 11]
    assert get_account_balances(ledger, 3, key=2, column="balance_out_rub") == [
        620,
        620,
        619,
    ]
    assert collect_sorted(
        build_trial_balance(ledger), "ledger_account", *REPORT_AMOUNTS
    ) == [
        ("30101", 1000, 0, 1000, 120, 0, 120, 55, 0, 55, 1065, 0, 1065),
        ("30102", 0, 500, 500, 0, 1, 1, 0, 120, 120, 0, 619, 619),
    ]


def test_turnover_includes_duplicates_and_self_postings_and_treats_null_as_zero(spark):
    postings = [make_posting(day(1), 1, 1, 5, 7)] * 2
    postings += [make_posting(day(1), 2, 3, None), make_posting(day(32), 1, 1)]
    assert collect_sorted(
        compute_account_turnover(make_ledger(spark, postings), JANUARY),
        *TURNOVER.columns,
    ) == [
        (day(1), 1, 14, 14, 10, 10),
        (day(1), 2, 0, 0, 0, 0),
        (day(1), 3, 0, 0, 0, 0),
    ]


def test_daily_turnover_is_rounded_after_aggregation(spark):
    ledger = make_ledger(
        spark,
        postings=[make_posting(day(1), 1, 2, "0.00000001")] * 2,
        accounts=[account(1, currency=DOLLAR)],
        rates=[make_rate("0.5", day(1), None)],
    )
    assert get_rouble_debits(ledger) == [money("0.00000001")]


def test_uses_latest_effective_rate_and_defaults_to_1(spark):
    ledger = make_ledger(
        spark,
        postings=[make_posting(day(n), 1, 2) for n in range(1, 10)],
        accounts=[account(1, currency=DOLLAR, end=day(8))],
        rates=[
            make_rate(50, day(2), day(6)),
            make_rate(60, day(3), day(3)),
            make_rate(None, day(5), day(5)),
            make_rate(70, day(8), None),
        ],
    )
    assert get_rouble_debits(ledger) == [1, 50, 60, 50, 1, 50, 1, 70, 1]


def test_opening_balances_use_snapshot_currency_and_keep_unknown_accounts(spark):
    ledger = make_ledger(
        spark,
        snapshots=[
            snapshot(1, 2, DOLLAR),
            snapshot(8, None, DOLLAR),
            snapshot(9, 3, None),
            snapshot(1, 4, on=day(1)),
        ],
        accounts=[account(1)],
        rates=[make_rate(40, day(-9), None), make_rate(50, day(-1), None)],
    )
    assert collect_sorted(
        compute_opening_balance(ledger, YEAR_END).drop("on_date")
    ) == [
        (1, 2, 100),
        (8, None, None),
        (9, 3, 3),
    ]


def test_unknown_account_side_resets_balance(spark):
    sides = {1: ASSET, 2: "A", 3: ASSET, 4: LIABILITY}
    ledger = make_ledger(
        spark,
        postings=[make_posting(day(n), 1, 2, 10 * n) for n in sides],
        snapshots=[snapshot(1, 100)],
        accounts=[account(1, side, start=day(n)) for n, side in sides.items()],
    )
    assert get_account_balances(ledger, 5) == [110, None, 30, -10, -10]


def test_closed_and_future_accounts_have_balances_but_no_report_line(spark):
    ledger = make_ledger(
        spark,
        snapshots=[snapshot(1, 5)],
        accounts=[
            account(1, end=YEAR_END),
            account(2, start=day(40)),
            account(2, "?", start=day(50)),
        ],
    )
    assert (
        get_account_balances(ledger, 2),
        get_account_balances(ledger, 2, key=2),
    ) == ([5, 5], [0, 0])
    assert build_trial_balance(ledger).isEmpty()


def test_account_is_reported_once_using_latest_version(spark):
    ledger = make_ledger(
        spark,
        snapshots=[snapshot(1, 5)],
        accounts=[account(1), account(1, "A", ledger="40702", start=day(31))],
    )
    columns = (
        "ledger_account",
        "characteristic",
        "balance_in_total",
        "balance_out_total",
    )
    assert collect_sorted(build_trial_balance(ledger), *columns) == [
        ("40702", "A", 5, 0)
    ]


def test_chapter_comes_from_latest_effective_chart_row_with_end_date(spark):
    ledger_accounts = ["30101", "30102", "00042", "+0042"]
    ledger = make_ledger(
        spark,
        accounts=[
            account(key, ledger=number) for key, number in enumerate(ledger_accounts)
        ],
        chart=[
            make_chart_row(30101, "А"),
            make_chart_row(30101, "Б", start=day(31)),
            make_chart_row(30101, "В", start=day(32)),
            make_chart_row(30102, "А", end=None),
            make_chart_row(42, "Г"),
        ],
    )
    chapters = dict(
        collect_sorted(build_trial_balance(ledger), "ledger_account", "chapter")
    )
    assert chapters == {"30101": "Б", "30102": None, "00042": "Г", "+0042": None}


def test_home_currency_is_configurable(spark):
    ledger = make_ledger(
        spark, snapshots=[snapshot(1, 5)], accounts=[account(1, currency=DOLLAR)]
    )
    report_df = build_trial_balance(ledger, rouble_codes=["840"])
    assert collect_sorted(report_df, "balance_in_rub", "balance_in_val") == [(5, 0)]
