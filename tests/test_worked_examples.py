"""Test reports and data quality checks on small ledgers against hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgermart.functions.accounts import ASSET, LIABILITY
from ledgermart.queries import audit, quality, reporting
from ledgermart.sources.feeds import (
    ACCOUNTS,
    ARRIVED_POSTINGS,
    BALANCES,
    CHART,
    POSTINGS,
    RATES,
    REPORT_FILES,
)
from ledgermart.sources.tables import AUDIT_LOG, get_extract_path
from ledgermart.sources.text_files import FEED_LINES
from tests.builders import (
    DOLLAR,
    FAR_FUTURE,
    FAR_PAST,
    account,
    make_chart_row,
    day,
    make_line_rows,
    collect_sorted,
    make_posting,
    make_rate,
    snapshot,
)

TABLES = {
    "postings": ARRIVED_POSTINGS,
    "snapshots": BALANCES.detail,
    "accounts": ACCOUNTS.detail,
    "rates": RATES.detail,
    "chart": CHART.detail,
    "raw_postings": POSTINGS.delivered,
    "raw_snapshots": BALANCES.delivered,
    "raw_accounts": ACCOUNTS.delivered,
    "raw_rates": RATES.delivered,
    "raw_chart": CHART.delivered,
    "lines": FEED_LINES,
    "log": AUDIT_LOG,
}
JAN, FEB, MAR = (date(2018, month, 1) for month in (1, 2, 3))
EURO = 3
SECOND = 1_000_000


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on extracts containing only the given rows."""

    def run_query(query, **rows):
        for name, table in TABLES.items():
            records = [
                dict(zip(table.columns, row, strict=True)) for row in rows.get(name, ())
            ]
            arrow_table = pa.Table.from_pylist(records, table.arrow_schema)
            pq.write_table(arrow_table, get_extract_path(str(tmp_path), table))
        return query(spark, str(tmp_path))

    return run_query


def make_step_log_row(
    log_id: int, status: str, start: int, end: int | None, rows=None, details=None
) -> tuple:
    """Build an audit log row for one step run; `start` and `end` are seconds since 2018-01-01."""
    timestamps = [
        None if s is None else datetime(2018, 1, 1) + timedelta(seconds=s)
        for s in (start, end)
    ]
    return (log_id, "nightly", "load", status, rows, None, details, *timestamps)


def test_duplicate_keys_are_detected_per_delivery_after_normalization(run):
    raw_rows = [
        ("1.1.2018", "007", None, "5", day(5)),
        ("01.01.2018", " 7", None, "5", day(5)),
        ("1.1.2018", "+7", "", "5", day(5)),
        ("1.1.2018", "7", None, "5", day(6)),
        *[("31.2.2018", "8", None, "5", day(5))] * 2,
    ]
    result_df = run(quality.repeated_delivery_keys, raw_snapshots=raw_rows)
    assert collect_sorted(result_df) == [("raw_ft_balance_f", day(5), day(1), 7, 3, 2)]


def test_column_profile_counts_nulls_blanks_and_overlong_values(run):
    raw_rows = [
        (None, None, "12345", "1", code, day(5))
        for code in (None, "", "  ", "840", "840", "ДОЛЛ")
    ]
    result_df = run(quality.raw_column_profile, raw_rates=raw_rows).drop(
        "table_name", "delivered_on"
    )
    assert collect_sorted(result_df) == [
        ("code_iso_num", 6, 1, 2, 4, 4, 1),
        ("currency_rk", 6, 0, 0, 1, 5, 0),
        ("data_actual_date", 6, 6, 0, 0, None, 0),
        ("data_actual_end_date", 6, 6, 0, 0, None, 0),
        ("reduced_cource", 6, 0, 0, 1, 1, 0),
    ]


def test_upsert_changes_compare_each_delivery_with_previous_table_state(run):
    def make_raw_account(key, account_number, offset, end="2099-12-31"):
        return ("2010-1-1", end, key, account_number, ASSET, "1", "643", day(offset))

    existing_rows = [(FAR_PAST, FAR_FUTURE, 1, "old", ASSET, 1, "643")]
    raw_rows = [
        *[make_raw_account("1", "old", 1), make_raw_account("2", "new", 1)],
        *[make_raw_account("1", "lost", 2), make_raw_account("x", "bad", 2)],
        *[
            make_raw_account("1", "other", 3, end="2018-1-9"),
            make_raw_account("2", "new", 3),
        ],
    ]
    result_df = run(
        quality.account_upsert_changes, accounts=existing_rows, raw_accounts=raw_rows
    )
    assert collect_sorted(
        result_df, "delivered_on", "account_rk", "action", "changed_columns"
    ) == [
        (day(1), 2, "insert", None),
        (day(3), 1, "update", "data_actual_end_date,account_number"),
    ]


def test_reload_diff_compares_occurrence_counts_and_skips_failed_extracts(run):
    amounts_by_day = {1: ["5", "5", None, "7"], 2: ["5,0"], 3: ["5.0", None, "8"]}
    raw_rows = [
        ("1-1-2018", "1", "2", None, a, day(offset))
        for offset, amounts in amounts_by_day.items()
        for a in amounts
    ]
    result_df = run(quality.posting_reload_diff, raw_postings=raw_rows)
    columns = "delivered_on", "debet_amount", "copies_before", "copies_after"
    assert collect_sorted(result_df, *columns) == [
        (day(3), 5, 2, 1),
        (day(3), 7, 1, 0),
        (day(3), 8, 0, 1),
    ]


def test_imported_report_checks_use_tolerance_of_one_millionth(run):
    csv_text = "\n".join(
        [
            "from_date;to_date;ledger_account;characteristic;"
            "balance_in_rub;balance_in_total;balance_out_rub;balance_out_total",
            "2017-1-1;2017-1-31;30101;А;10;10;10;10.000001",
            "2017-2-1;2017-2-28;30101;А;12;12;12;12.000002",
            "2017-2-1;2017-2-28;30102;X;1;1;9;9",
        ]
    )
    result_df = run(
        quality.imported_report_checks,
        lines=make_line_rows(REPORT_FILES, {"a.csv": csv_text}),
    )
    assert collect_sorted(result_df, "check_name", "difference") == [
        ("continuity", Decimal("1.999999")),
        ("roll_forward", Decimal("0.000002")),
        ("split", Decimal("0.000002")),
    ]


def test_rate_calendar_falls_back_to_older_rate_unless_expired(run):
    rates = [
        make_rate(60, day(1), day(4)),
        make_rate(None, day(2), day(2)),
        make_rate(70, day(3), day(1)),
    ]
    result_df = run(reporting.daily_rate_calendar, rates=rates, accounts=[account(1)])
    assert result_df.count() == 2 * 91
    assert collect_sorted(
        result_df.where(f"currency_rk = {DOLLAR} and on_date <= '{day(5)}'")
    ) == [
        (DOLLAR, day(0), 0, "missing", 1, None),
        (DOLLAR, day(1), 1, "quoted", 60, day(1)),
        (DOLLAR, day(2), 2, "null_rate", 1, day(2)),
        (DOLLAR, day(3), 1, "quoted", 60, day(1)),
        (DOLLAR, day(4), 1, "quoted", 60, day(1)),
        (DOLLAR, day(5), 0, "missing", 1, None),
    ]


def test_account_maps_to_latest_chart_row_with_end_date(run):
    accounts = [
        account(1),
        account(2, side="A"),
        account(3, ledger="30102"),
        account(4, end=day(0)),
    ]
    chart = [
        make_chart_row(30101, "X"),
        make_chart_row(30101, "Y", day(31)),
        make_chart_row(30102, "Z", end=None),
    ]
    result_df = run(reporting.account_chart_mapping, accounts=accounts, chart=chart)
    assert collect_sorted(
        result_df, "account_rk", "matched", "chapter", "side_differs"
    ) == [
        (1, True, "Y", False),
        (2, True, "Y", True),
        (3, False, None, False),
    ]


def test_adjacent_versions_do_not_conflict(run):
    intervals = [(1, 10), (11, 20), (15, 16), (20, 25), (28, 30), (40, 35)]
    accounts = [account(1, start=day(start), end=day(end)) for start, end in intervals]
    result_df = run(quality.validity_conflicts, accounts=accounts)
    assert collect_sorted(result_df, "start_date", "issue", "day_count") == [
        (day(15), "overlap", 2),
        (day(20), "overlap", 1),
        (day(28), "gap", 2),
        (day(40), "reversed", 5),
    ]


def test_timeline_merges_adjacent_equal_versions_but_not_across_gaps(run):
    versions = [(ASSET, 1, 10), (LIABILITY, 4, 5), (ASSET, 11, 12), (ASSET, 14, 15)]
    accounts = [
        account(1, side, start=day(start), end=day(end))
        for side, start, end in versions
    ]
    result_df = run(reporting.account_timeline, accounts=accounts)
    assert collect_sorted(result_df, "valid_from", "valid_to", "char_type") == [
        (day(1), day(3), ASSET),
        (day(4), day(5), LIABILITY),
        (day(6), day(12), ASSET),
        (day(14), day(15), ASSET),
    ]


def test_rollup_treats_null_chapter_as_separate_group(run):
    result_df = run(
        reporting.trial_balance_rollup,
        accounts=[account(1), account(2, ledger="30102"), account(4, ledger="40702")],
        snapshots=[snapshot(key, key) for key in (1, 2, 4)],
        chart=[make_chart_row(30101, "X"), make_chart_row(30102, "X")],
    )
    assert collect_sorted(
        result_df,
        "total_level",
        "chapter",
        "ledger_group",
        "report_rows",
        "balance_in_total",
    ) == [
        ("all", None, None, 3, 7),
        ("chapter", None, None, 1, 4),
        ("chapter", "X", None, 2, 3),
        ("group", None, "407", 1, 4),
        ("group", "X", "301", 2, 3),
        ("ledger", None, "407", 1, 4),
        ("ledger", "X", "301", 1, 1),
        ("ledger", "X", "301", 1, 2),
    ]


def test_rate_correction_is_reported_even_with_zero_net_effect(run):
    result_df = run(
        reporting.rate_correction_restatement,
        accounts=[account(1, currency=DOLLAR), account(2, currency=DOLLAR), account(3)],
        postings=[
            make_posting(day(2), 1, 3, 10),
            make_posting(day(3), 1, 3, 1),
            make_posting(day(2), 2, 2, 5),
        ],
        rates=[make_rate(60, day(1), None)],
        raw_rates=[
            ("2018-1-2", "2018-1-2", "2", "61", "840", day(9)),
            ("2018-1-3", "2018-1-3", "2", "9,9", "840", day(10)),
        ],
    )
    assert collect_sorted(result_df) == [(1, 1, 660, 670, 10), (2, 1, 0, 0, 0)]


def test_average_balance_includes_inactive_days_and_excludes_unknown_side_days(run):
    result_df = run(
        reporting.average_daily_balance,
        accounts=[account(1), account(1, side="?", start=day(34))],
        postings=[make_posting(day(30), 9, 1, 1)],
    )
    mean = Decimal("-0.06451613")
    assert collect_sorted(result_df) == [
        (JAN, 1, 31, mean, mean, -1, 0, day(30)),
        (FEB, 1, 2, -1, -1, -1, -1, day(32)),
        (MAR, 1, 0, None, None, None, None, None),
    ]


def test_revaluation_requires_quoted_rate_and_does_not_carry_forward(run):
    result_df = run(
        reporting.currency_revaluation,
        accounts=[account(1, currency=DOLLAR), account(2)],
        snapshots=[snapshot(1, 10, DOLLAR), snapshot(2, 10)],
        rates=[
            make_rate(50, day(0), day(0)),
            make_rate(60, day(1), day(31)),
            make_rate(45, day(32), day(59)),
        ],
    )
    assert collect_sorted(result_df) == [
        (day(31), 1, DOLLAR, 10, 500, 60, 600, 100),
        (day(59), 1, DOLLAR, 10, 500, 45, 450, -50),
        (day(90), 1, DOLLAR, 10, 500, None, None, None),
    ]


def test_currency_position_includes_closed_accounts_and_excludes_unknown_sides(run):
    sides = {1: ASSET, 2: LIABILITY, 3: "?"}
    result_df = run(
        reporting.currency_position,
        accounts=[
            account(key, side, DOLLAR, end=day(1)) for key, side in sides.items()
        ],
        snapshots=[snapshot(1, 10), snapshot(2, -3), snapshot(3, 99)],
        postings=[make_posting(day(90), 9, 2, 20)],
    )
    rows_before_last_day = [
        (day(offset), DOLLAR, 2, 10, -3, 13) for offset in range(1, 90)
    ]
    assert collect_sorted(result_df) == [
        *rows_before_last_day,
        (day(90), DOLLAR, 2, 10, 17, -7),
    ]


def test_reported_balance_does_not_reset_computed_balance(run):
    reported_balances = {0: 10, 1: "10.00000001", 2: 15, 3: None}
    snapshots = [
        snapshot(1, balance, on=day(offset))
        for offset, balance in reported_balances.items()
    ]
    result_df = run(
        quality.balance_reconciliation,
        accounts=[account(1)],
        snapshots=[*snapshots, snapshot(9, 5, on=day(4))],
        postings=[make_posting(day(2), 1, 9, 5)],
    )
    assert collect_sorted(result_df, "on_date", "computed", "difference", "status") == [
        (day(1), 10, Decimal("0.00000001"), "break"),
        (day(2), 15, 0, "match"),
        (day(3), 15, None, "not_comparable"),
        (day(4), None, None, "unknown_account"),
    ]


def test_negative_balance_period_spans_month_end_and_ends_at_zero_balance(run):
    credits = {30: 5, 33: 2, 35: -7, 36: 1}
    postings = [
        make_posting(day(offset), 9, 1, amount) for offset, amount in credits.items()
    ]
    assert collect_sorted(
        run(reporting.negative_balance_spells, accounts=[account(1)], postings=postings)
    ) == [
        (1, day(30), day(34), 5, -7, day(33), False),
        (1, day(36), day(90), 55, -1, day(36), True),
    ]


def test_account_is_dormant_after_exactly_sixty_inactive_days(run):
    result_df = run(
        reporting.dormant_accounts,
        accounts=[
            account(1),
            account(2),
            account(3, start=day(89)),
            account(4, end=day(89)),
        ],
        postings=[
            make_posting(day(30), 1, 9, 5),
            make_posting(day(31), 2, 9, None),
            make_posting(day(91), 1, 3),
        ],
    )
    assert collect_sorted(result_df) == [
        (1, "30101", FAR_PAST, day(30), 60, 5),
        (3, "30101", day(89), None, None, 0),
    ]


def test_each_leg_is_converted_at_daily_rate_and_rounded_half_away_from_zero(run):
    tiny_amount = Decimal("-0.00000001")
    result_df = run(
        reporting.posting_legs_enriched,
        accounts=[account(1, currency=DOLLAR)],
        postings=[
            make_posting(day(1), 1, 9, tiny_amount, None),
            make_posting(day(2), 1, 9, 3, 4),
        ],
        rates=[make_rate("0.5", day(1), day(1))],
    )
    assert collect_sorted(
        result_df,
        "oper_date",
        "leg",
        "other_account_rk",
        "currency_rk",
        "rate",
        "amount_rub",
    ) == [
        (day(1), "credit", 1, None, 1, None),
        (day(1), "debit", 9, DOLLAR, Decimal("0.5"), tiny_amount),
        (day(2), "credit", 1, None, 1, 4),
        (day(2), "debit", 9, DOLLAR, 1, 3),
    ]


def test_correspondence_matrix_groups_unknown_accounts_separately(run):
    result_df = run(
        reporting.correspondence_matrix,
        accounts=[account(1, currency=DOLLAR), account(2, ledger="40702", end=day(31))],
        postings=[
            *[make_posting(day(31), 1, 2, 1, 59)] * 2,
            make_posting(day(32), 1, 2, None),
        ],
        rates=[make_rate(60, day(1), None)],
    )
    assert collect_sorted(result_df) == [
        (JAN, "30101", "40702", 2, 120, 118),
        (FEB, "30101", None, 1, 0, 0),
    ]


def test_unequal_legs_are_flagged_only_for_known_accounts_in_same_currency(run):
    legs = [(1, 2, 5, 6), (1, 1, 7, 8), (3, 1, 1, 59), (8, 9, 1, 2), (1, 2, None, 3)]
    result_df = run(
        quality.double_entry_check,
        accounts=[account(1), account(2), account(3, currency=DOLLAR)],
        postings=[
            *(make_posting(day(1), *leg) for leg in legs),
            make_posting(day(2), 1, 2, None),
        ],
        rates=[make_rate(60, day(1), None)],
    )
    assert collect_sorted(result_df) == [
        (day(1), 5, 1, 1, 2, 73, 78, -5),
        (day(2), 1, 1, 0, 0, 0, 0, 0),
    ]


def test_quoted_rate_of_one_is_not_reported_as_fallback(run):
    result_df = run(
        quality.rate_fallback_exposure,
        accounts=[account(1, currency=DOLLAR), account(2)],
        postings=[
            *(make_posting(day(offset), 1, 2, offset) for offset in (1, 2, 3)),
            make_posting(day(1), 8, 9, 4, 5),
        ],
        rates=[make_rate(1, day(1), day(1)), make_rate(None, day(2), day(2))],
    )
    assert collect_sorted(result_df) == [
        (day(1), None, "no_account", 2, 4, 5),
        (day(2), DOLLAR, "null_rate", 1, 2, 0),
        (day(3), DOLLAR, "no_rate", 1, 3, 0),
    ]


def test_null_amounts_are_duplicates_of_each_other_but_not_of_zero(run):
    first_arrival = datetime(2018, 1, 1, 12)
    last_arrival = datetime(2018, 1, 5)
    postings = [make_posting(day(1), 1, 2, amount) for amount in (None, None, 0, 4, 4)]
    result_df = run(
        quality.duplicate_postings,
        postings=[*postings, make_posting(day(1), 1, 2, 4, 4, last_arrival)],
    )
    assert collect_sorted(result_df) == [
        (day(1), 2, 1, None, None, 2, 1, first_arrival, first_arrival, None),
        (day(1), 2, 1, 4, 4, 3, 2, first_arrival, last_arrival, 8),
    ]


def test_reversals_match_in_fifo_order_and_leave_excess_unmatched(run):
    forward_postings = [make_posting(day(offset), 1, 2, 5, 300) for offset in (3, 4, 9)]
    reverse_postings = [make_posting(day(offset), 2, 1, 300, 5) for offset in (1, 8)]
    result_df = run(
        quality.reversal_matching,
        postings=[
            *forward_postings,
            *reverse_postings,
            make_posting(day(9), 2, 1, 5, 300),
        ],
    )
    assert collect_sorted(result_df) == [
        (1, 2, 5, 300, 1, day(3), day(1), 2),
        (1, 2, 5, 300, 2, day(4), day(8), 4),
    ]


def test_rate_deviation_of_exactly_five_percent_is_within_tolerance(run):
    credits = (105, 95, "105.00000001", 94, 0)
    result_df = run(
        quality.off_rate_postings,
        accounts=[account(1, currency=DOLLAR), account(2), account(3, currency=EURO)],
        postings=[
            *(make_posting(day(1), 1, 2, 2, c) for c in credits),
            make_posting(day(1), 3, 2, 2, 999),
        ],
        rates=[make_rate(50, day(1), None)],
    )
    assert collect_sorted(result_df, "debet_rub", "credit_rub", "deviation") == [
        (100, 94, pytest.approx(-0.06)),
        (100, Decimal("105.00000001"), pytest.approx(0.0500000001, abs=1e-13)),
    ]


def test_top_accounts_break_ties_by_lowest_key_and_compute_shares_over_all_accounts(
    run,
):
    postings = [make_posting(day(1), key, 99, 5, 0) for key in range(1, 12)]
    postings += [
        make_posting(day(1), 12, 98, 45, 7),
        make_posting(day(1), 13, 99, -1, 0),
    ]
    result_df = run(
        reporting.top_accounts, accounts=map(account, range(1, 14)), postings=postings
    )
    tied_rows = [(JAN, "30101", key + 1, key, 5, 0.05) for key in range(1, 10)]
    assert collect_sorted(result_df) == [
        (JAN, None, 1, 98, 7, 1.0),
        (JAN, "30101", 1, 12, 45, 0.45),
        *tied_rows,
    ]


def test_netting_values_each_direction_by_its_debit_leg(run):
    legs = [(1, 2, 2, 999), (2, 1, 100, 1), (2, 1, None, 1), (2, 2, 7, 7)]
    result_df = run(
        reporting.counterparty_netting,
        accounts=[account(1, currency=DOLLAR)],
        postings=[
            *(make_posting(day(1), *leg) for leg in legs),
            make_posting(day(32), 2, 1, -3),
        ],
        rates=[make_rate(60, day(1), None)],
    )
    assert collect_sorted(result_df) == [
        (JAN, 1, 2, 3, 120, 100, 20),
        (FEB, 1, 2, 1, 0, -3, 3),
    ]


def test_spike_requires_over_10x_mean_and_5_active_days_in_30_day_window(run):
    history = [
        make_posting(day(offset), key, 9, 2)
        for key in (1, 2, 3)
        for offset in range(1, 6)
    ]
    above_threshold = Decimal("20.00000001")
    peaks = [
        make_posting(day(31), 1, 9, 20),
        make_posting(day(31), 2, 9, above_threshold),
        make_posting(day(32), 3, 9, 999),
    ]
    result_df = run(reporting.turnover_spikes, postings=history + peaks)
    assert collect_sorted(result_df) == [
        (day(31), 2, above_threshold, 5, 10, pytest.approx(10.000000005, abs=1e-12))
    ]


def test_duration_stats_use_only_successful_runs_with_non_negative_duration(run):
    valid_runs = [
        make_step_log_row(log_id, "SUCCESS", 0, log_id, rows=1) for log_id in range(20)
    ]
    excluded_runs = [
        make_step_log_row(20, "SUCCESS", 9, 5),
        make_step_log_row(21, "FAILED", 0, 99, rows=7),
        make_step_log_row(22, "STARTED", 0, None),
    ]
    assert collect_sorted(
        run(audit.audit_step_summary, log=valid_runs + excluded_runs)
    ) == [
        (JAN, "nightly", "load", 23, 21, 1, 1, 20, 9 * SECOND, 18 * SECOND, 19 * SECOND)
    ]


def test_failure_is_recovered_by_next_successful_run_of_same_task(run):
    runs = [("FAILED", 0), ("STARTED", 1), ("FAILED", 5), ("SUCCESS", 5), ("FAILED", 5)]
    log = [
        make_step_log_row(log_id, status, start, None)
        for log_id, (status, start) in enumerate(runs, 1)
    ]
    result_df = run(
        audit.audit_failure_recovery,
        log=[*log, make_step_log_row(6, "SUCCESS", 9, 9, details="{}")],
    )
    assert collect_sorted(
        result_df, "log_id", "recovered_by", "runs_between", "wait_us"
    ) == [
        (1, 4, 2, 5 * SECOND),
        (3, 4, 0, 0),
        (5, None, None, None),
    ]


def test_adjacent_runs_do_not_overlap(run):
    intervals = [(0, 10), (0, 3), (3, 5), (10, 12), (4, 4), (4, None)]
    log = [
        make_step_log_row(log_id, "SUCCESS", *interval)
        for log_id, interval in enumerate(intervals, 1)
    ]
    result_df = run(audit.audit_concurrent_runs, log=log)
    assert collect_sorted(result_df, "log_id", "overlapping", "running_at_start") == [
        (1, 2, 1),
        (2, 1, 1),
        (3, 1, 1),
    ]
