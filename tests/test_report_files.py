"""Tests for trial balance export and import. The malformed files are synthetic test data."""

import pytest
from py4j.protocol import Py4JJavaError

from ledgermart.plans.report_files import export_report, import_report
from ledgermart.sources.audit_log import read_log
from ledgermart.sources.feeds import REPORT_FILES
from ledgermart.sources.tables import REPORT, REPORT_COPY
from ledgermart.sources.text_files import read_feed_files, read_single_file
from tests.builders import day, make_lines_df, make_df, collect_sorted, money

LARGE_AMOUNT = "123456789012345.12345678"


def make_report_row(ledger_account, side="А", chapter="А", first=1, amount=0) -> tuple:
    return (
        day(first),
        day(first + 27),
        chapter,
        ledger_account,
        side,
        *[money(amount)] * 12,
    )


def export(warehouse, path, *rows) -> None:
    warehouse.replace(REPORT, make_df(warehouse.spark, REPORT.schema, rows))
    export_report(warehouse, str(path))


def test_export_sorts_rows_preserves_precision_and_overwrites_file(warehouse, tmp_path):
    path = tmp_path / "out" / "report.csv"
    export(warehouse, path, make_report_row("99999"))
    export(
        warehouse,
        path,
        make_report_row("2", first=32),
        make_report_row("2", amount=LARGE_AMOUNT),
        make_report_row("10", " ", None),
    )

    zeros = ";0.00000000" * 12
    assert path.read_text(encoding="utf-8").splitlines() == [
        ";".join(REPORT.columns),
        "2018-01-01;2018-01-28;;10; " + zeros,
        "2018-01-01;2018-01-28;А;2;А" + f";{LARGE_AMOUNT}" * 12,
        "2018-02-01;2018-02-28;А;2;А" + zeros,
    ]
    assert list(path.parent.iterdir()) == [path]
    steps = collect_sorted(read_log(warehouse), "status", "rows_affected")
    assert steps == [("SUCCESS", 1), ("SUCCESS", 3)]


def test_export_does_not_overwrite_directory(warehouse, tmp_path):
    existing_file = tmp_path / "reports" / "older.csv"
    existing_file.parent.mkdir()
    existing_file.write_text("keep me")
    with pytest.raises(Py4JJavaError):
        export(warehouse, existing_file.parent, make_report_row("30101"))
    assert existing_file.read_text() == "keep me"


def test_export_import_round_trip_is_lossless(spark, warehouse, tmp_path):
    path = tmp_path / "report.csv"
    rows = make_report_row('a;"\nb', '"', ";", amount=LARGE_AMOUNT), make_report_row(
        " 1 ", amount="-0.00000001"
    )
    export(warehouse, path, *rows)
    for _ in range(2):
        import_report(warehouse, read_single_file(spark, str(path), REPORT_FILES))
        assert collect_sorted(warehouse.read(REPORT_COPY)) == collect_sorted(
            warehouse.read(REPORT)
        )


def test_import_accepts_manually_edited_export(spark, warehouse, tmp_path):
    path = tmp_path / "report.csv"
    export(warehouse, path, make_report_row("30101"))
    path.write_bytes(path.read_bytes().replace(b"0.00000000", b"7.7777e4", 1))
    import_report(warehouse, read_feed_files(spark, str(path), REPORT_FILES))
    assert collect_sorted(
        warehouse.read(REPORT_COPY), "balance_in_rub", "balance_in_val"
    ) == [(77777, 0)]


def test_import_preserves_existing_copy_when_all_files_are_rejected(spark, warehouse):
    import_report(
        warehouse,
        make_lines_df(spark, REPORT_FILES, {"good.csv": "ledger_account\n30101"}),
    )
    invalid_files = {
        "long.csv": "ledger_account\n1\n301011",
        "comma.csv": "turn_deb_rub\n1\n1,5",
    }
    file_results_df = import_report(
        warehouse, make_lines_df(spark, REPORT_FILES, invalid_files)
    )
    assert all(error for (error,) in collect_sorted(file_results_df, "error"))
    assert collect_sorted(warehouse.read(REPORT_COPY), "ledger_account") == [("30101",)]
