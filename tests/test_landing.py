"""Tests for landing CSV files in the raw layer. Malformed files are synthetic."""

from ledgermart.plans.landing import land_files
from ledgermart.queries.cross_check import get_duckdb_sql
from ledgermart.queries.loads import landing_audit_trail
from ledgermart.sources.feeds import BALANCES, CURRENCIES, FEEDS
from ledgermart.sources.text_files import read_inbox
from tests.builders import make_lines_df, collect_sorted
from tests.second_engine import assert_matches_sql

HEADER = "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT\n"


def land(warehouse, files, feed=BALANCES) -> dict[str, str | None]:
    landed_df = land_files(
        warehouse, make_lines_df(warehouse.spark, feed, files), [feed]
    )
    return dict(collect_sorted(landed_df, "file_name", "error"))


def test_maps_columns_by_name_and_preserves_raw_text(warehouse):
    files = {
        "a.csv": HEADER + ' x ;008;NA;"1;""5"\n\n;"";a"b\n',
        "b.csv": "﻿Balance_Out;on_date\n7;y\n7;y",
    }
    assert land(warehouse, files) == {"a.csv": None, "b.csv": None}
    assert collect_sorted(warehouse.read(BALANCES.raw)) == [
        (None, None, 'a"b', None),
        (" x ", "008", "NA", '1;"5'),
        ("y", None, None, "7"),
        ("y", None, None, "7"),
    ]


def test_rejects_entire_malformed_file_without_blocking_others(warehouse):
    valid_csv = HEADER + "1;2;3;4\n"
    errors = land(
        warehouse,
        {
            "good.csv": valid_csv,
            "unknown.csv": "on_date;office\n1;2",
            "twice.csv": "on_date;ON_DATE\n1;2",
            "long.csv": valid_csv + "1;2;3;4;",
            "quote.csv": valid_csv + '1;"2',
            "bytes.csv": valid_csv.encode() + b"\xcf",
        },
    )
    assert errors == {
        "good.csv": None,
        "unknown.csv": 'unknown columns ["office"]',
        "twice.csv": "a column is named twice",
        "long.csv": "a line has more fields than the header",
        "quote.csv": "unclosed quote in line 3",
        "bytes.csv": "undecodable bytes in line 3",
    }
    assert collect_sorted(warehouse.read(BALANCES.raw)) == [("1", "2", "3", "4")]


def test_rejects_file_with_missing_header_line(spark, warehouse):
    lines_df = make_lines_df(spark, BALANCES, {"a.csv": HEADER * 2}).where(
        "line_no > 1"
    )
    assert collect_sorted(land_files(warehouse, lines_df, [BALANCES]), "error") == [
        ("no header line",)
    ]


def test_decodes_currency_files_as_latin_1(warehouse):
    land(warehouse, {"c.csv": b"code_iso_char\n\xc9UR"}, CURRENCIES)
    assert collect_sorted(warehouse.read(CURRENCIES.raw), "code_iso_char") == [("ÉUR",)]


def test_landing_overwrites_raw_table(warehouse):
    land(warehouse, {"a.csv": HEADER + "old"})
    land(warehouse, {"b.csv": HEADER + "new"})
    assert collect_sorted(warehouse.read(BALANCES.raw), "on_date") == [("new",)]


def test_read_inbox_preserves_bytes_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    lines = [b"on_date", b"", b"\xcf\xff", b"a\rb", *[b"%d" % n for n in range(1000)]]
    (tmp_path / "ft_balance_f 1+ü%.csv").write_bytes(b"\r\n".join(lines))
    (tmp_path / "notes.txt").write_text("not a feed")
    assert collect_sorted(read_inbox(spark, str(tmp_path), FEEDS)) == [
        *[
            ("ft_balance_f", "ft_balance_f 1+ü%.csv", *line)
            for line in enumerate([b"", *lines])
        ],
        ("notes.txt", "notes.txt", 0, b""),
    ]


def test_audit_log_has_one_completed_step_per_file(spark, awkward_extracts):
    log_df = landing_audit_trail(spark, awkward_extracts)
    flagged_df = log_df.withColumn("error_affected", log_df.error_affected.isNotNull())
    assert_matches_sql(
        flagged_df, awkward_extracts, get_duckdb_sql("landed_file_steps")
    )
