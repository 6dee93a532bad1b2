"""End-to-end CLI tests, from CSV files on disk to an exported trial balance."""

import pytest

from ledgermart.cli import main
from ledgermart.sources.audit_log import read_log
from ledgermart.sources.feeds import POSTINGS
from tests.builders import collect_multiset, collect_sorted

INBOX_FILES = {
    "ft_balance_f.csv": "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT\n31.12.2017;1;1;1000\n",
    "ft_posting_f.csv": (
        "OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT\n"
        "09-01-2018;2;1;120;120\n01-02-2018;1;2;20;20\n"
    ),
    "md_account_d.csv": (
        "DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;ACCOUNT_RK;ACCOUNT_NUMBER;CHAR_TYPE;CURRENCY_RK;"
        "CURRENCY_CODE\n2018-01-01;2018-12-31;1;30101810000000000001;А;1;643\n"
    ),
    "MD_CURRENCY_D.csv": "CURRENCY_RK;DATA_ACTUAL_DATE\n1;2018-01-01\n",
    "md_exchange_rate_d.csv": "DATA_ACTUAL_DATE;CURRENCY_RK\n",
    "md_ledger_account_s.csv": "LEDGER_ACCOUNT;START_DATE\n",
}
JANUARY_ARGS = ("2018-01", "--opening-date", "2017-12-31")


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    for name, content in INBOX_FILES.items():
        (inbox_dir / name).write_text(content, encoding="utf-8")
    return inbox_dir


@pytest.fixture
def command(warehouse):
    return lambda *args: main(["--warehouse", str(warehouse.root), *map(str, args)])


def test_subcommands_succeed_in_sequence(command, inbox, tmp_path, capsys):
    export_path = tmp_path / "report.csv"
    steps = [
        ["init"],
        ["land", inbox],
        ["load"],
        ["close", *JANUARY_ARGS],
        ["close", *JANUARY_ARGS, "--resume"],
        ["close-day", "2018-02-01"],
        ["report", "2018-02-02"],
        ["export", export_path],
        ["import", export_path],
        ["compare"],
        ["stale", "2018-01"],
        ["tie-out", "2018-01"],
        ["compact"],
        ["restate", "2018-01", "--cut-off", "2018-02-01"],
        ["sql", "SELECT to_date, balance_out_total FROM dm.dm_f101_round_f_v2"],
        ["log"],
    ]
    assert [command(*step) for step in steps] == [0] * len(steps)
    stdout = capsys.readouterr().out
    assert "2018-01-31|1120.00000000" in stdout and "2018-02-01|1100.00000000" in stdout
    assert "import_from_csv" in stdout


def test_run_continues_after_invalid_input_and_reports_errors(
    command, inbox, tmp_path, capsys
):
    # Synthetic malformed files.
    (inbox / "ft_posting_f_2.csv").write_text("office\n17\n")
    (inbox / "md_exchange_rate_d.csv").write_text(
        "data_actual_date;currency_rk\n2018-02-30;2\n"
    )
    export_path = tmp_path / "report.csv"

    assert command("run", *JANUARY_ARGS, "--inbox", inbox, "--export", export_path) == 1
    errors = capsys.readouterr().err
    assert (
        "refused ft_posting_f_2.csv" in errors and "failed md_exchange_rate_d" in errors
    )
    assert export_path.read_text(encoding="utf-8").endswith(";1120.00000000\n")


def test_land_reports_rejected_files_and_failed_feed_checks(
    command, warehouse, tmp_path, capsys
):
    inbox_dir = tmp_path / "sparse"
    inbox_dir.mkdir()
    files = {
        "ft_posting_f_a.csv": INBOX_FILES["ft_posting_f.csv"],
        "ft_posting_f_b.csv": "",
        "x.txt": "x",
    }
    for name, content in files.items():
        (inbox_dir / name).write_text(content)

    assert command("land", inbox_dir) == 1
    errors = capsys.readouterr().err.splitlines()
    assert "refused ft_posting_f_b.csv: no header line" in errors
    assert {
        "partial feed ft_posting_f",
        "absent feed md_account_d",
        "unexpected feed x.txt",
    } < set(errors)
    failure_counts = collect_multiset(
        read_log(warehouse).where("status = 'FAILED'"), "process_name"
    )
    assert failure_counts == {("csv_to_raw",): 1, ("feed_check",): 5}


def test_analyse_prints_or_writes_results(spark, command, inbox, tmp_path, capsys):
    assert (command("land", inbox), command("load")) == (0, 0)
    assert command("analyse", "postings_outside_validity") == 0
    assert "unknown" in capsys.readouterr().out

    output_path = str(tmp_path / "sheet")
    period_args = ("--month", "2018-01", "--through", "2018-02")
    assert (
        command("analyse", "turnover_sheet", *period_args, "--output", output_path) == 0
    )
    assert collect_sorted(spark.read.parquet(output_path), "balance_out") == [
        (1100,),
        (1120,),
    ]
    with pytest.raises(ValueError, match="needs a period"):
        command("analyse", "turnover_sheet")


def test_watch_ingests_each_file_once(command, warehouse, tmp_path):
    watch_dir = tmp_path / "arrivals"
    watch_dir.mkdir()
    for name in ("monday.csv", "tuesday.csv"):
        (watch_dir / name).write_text(INBOX_FILES["ft_posting_f.csv"])
        assert command("watch", watch_dir) == 0
    rows_per_file = collect_multiset(warehouse.read(POSTINGS.detail.full), "file_name")
    assert rows_per_file == {("monday.csv",): 2, ("tuesday.csv",): 2}
