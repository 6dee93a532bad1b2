import uuid
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from ledgermart import Warehouse
from ledgermart.plans import setup
from ledgermart.queries.loads import init_warehouse
from ledgermart.sources import warehouse as storing
from ledgermart.sources.catalog import Catalog
from ledgermart.sources.feeds import RATES
from ledgermart.sources.tables import Table, get_extract_path
from tests.builders import day, make_df, make_ledger, collect_sorted, make_rate

NOTE_TYPES = {"on_date": "date", "id": "bigint", "note": "string"}
UNPARTITIONED_TABLE = Table("ds", "notes", NOTE_TYPES, key=("on_date", "id"))
PARTITIONED_TABLE = replace(UNPARTITIONED_TABLE, partition="on_date")
EXISTING_ROWS = [(day(1), 1, "a"), (day(1), 2, "b"), (day(2), 1, "c"), (day(3), 1, "d")]

parametrize_table_layouts = pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=["flat", "daily"]
)


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(spark, UNPARTITIONED_TABLE.schema, rows)


@pytest.fixture
def catalog(spark):
    return Catalog(spark, f"t{uuid.uuid4().hex}_")


@parametrize_table_layouts
def test_unwritten_table_is_empty(warehouse, table):
    assert warehouse.read(table).dtypes == list(table.types.items())
    warehouse.create(table)
    assert warehouse.read(table).count() == 0


@parametrize_table_layouts
def test_replace_overwrites_all_rows_without_affecting_open_readers(
    warehouse, notes, table
):
    warehouse.replace(table, notes(*EXISTING_ROWS))
    snapshot_df = warehouse.read(table)
    warehouse.replace(table, notes((day(9), 9, "z")))
    assert collect_sorted(warehouse.read(table)) == [(day(9), 9, "z")]
    assert collect_sorted(snapshot_df) == EXISTING_ROWS


@parametrize_table_layouts
def test_upsert_applies_null_updates_inserts_new_keys_and_keeps_other_rows(
    warehouse, notes, table
):
    warehouse.replace(table, notes(*EXISTING_ROWS))
    for _ in range(2):
        warehouse.upsert(table, notes((day(1), 1, None), (day(4), 1, "new")))
        assert collect_sorted(warehouse.read(table)) == [
            (day(1), 1, None),
            *EXISTING_ROWS[1:],
            (day(4), 1, "new"),
        ]


def test_upsert_does_not_rewrite_unaffected_partitions(warehouse, notes):
    warehouse.replace(PARTITIONED_TABLE, notes(*EXISTING_ROWS))
    files_before = warehouse.read(PARTITIONED_TABLE, [day(2), day(3)]).inputFiles()
    warehouse.upsert(PARTITIONED_TABLE, notes((day(1), 1, "x")))
    assert (
        warehouse.read(PARTITIONED_TABLE, [day(2), day(3)]).inputFiles() == files_before
    )


def test_replace_slices_clears_requested_partitions_without_new_rows(warehouse, notes):
    warehouse.replace_slices(PARTITIONED_TABLE, notes(*EXISTING_ROWS))
    row_counts = warehouse.replace_slices(
        PARTITIONED_TABLE, notes((day(1), 7, "x")), [day(1), day(2), day(5)]
    )
    assert row_counts == {day(1): 1, day(2): 0, day(5): 0}
    assert collect_sorted(warehouse.read(PARTITIONED_TABLE)) == [
        (day(1), 7, "x"),
        (day(3), 1, "d"),
    ]


@pytest.mark.parametrize(
    "write", [Warehouse.replace, Warehouse.replace_slices, Warehouse.upsert]
)
def test_failed_write_leaves_table_unchanged(spark, warehouse, notes, write):
    warehouse.replace(PARTITIONED_TABLE, notes(*EXISTING_ROWS))
    note = when(col("id") < 90, "x").otherwise(raise_error("made-up failure"))
    failing_df = spark.range(100).withColumns({"on_date": lit(day(1)), "note": note})
    with pytest.raises(PySparkException, match="made-up failure"):
        write(warehouse, PARTITIONED_TABLE, failing_df)
    assert collect_sorted(warehouse.read(PARTITIONED_TABLE)) == EXISTING_ROWS


def test_uncommitted_version_directory_is_ignored(warehouse, notes):
    warehouse.replace(UNPARTITIONED_TABLE, notes(*EXISTING_ROWS))
    notes((day(8), 8, "half")).write.parquet(f"{warehouse.root}/ds/notes/v2")
    assert collect_sorted(warehouse.read(UNPARTITIONED_TABLE)) == EXISTING_ROWS
    warehouse.upsert(UNPARTITIONED_TABLE, notes((day(9), 9, "z")))
    assert collect_sorted(warehouse.read(UNPARTITIONED_TABLE)) == [
        *EXISTING_ROWS,
        (day(9), 9, "z"),
    ]


@pytest.mark.parametrize(
    "write", [Warehouse.append, Warehouse.replace_slices, Warehouse.upsert]
)
def test_write_extends_inherited_table_without_modifying_source(
    spark, tmp_path, notes, write
):
    source_path = get_extract_path(str(tmp_path), PARTITIONED_TABLE)
    notes(*EXISTING_ROWS).write.parquet(source_path)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), inherits=str(tmp_path))
    assert collect_sorted(warehouse.read(PARTITIONED_TABLE, [day(2)])) == [
        (day(2), 1, "c")
    ]
    write(warehouse, PARTITIONED_TABLE, notes((day(9), 9, "z")))
    assert collect_sorted(warehouse.read(PARTITIONED_TABLE)) == [
        *EXISTING_ROWS,
        (day(9), 9, "z"),
    ]
    assert collect_sorted(spark.read.parquet(source_path)) == EXISTING_ROWS


@parametrize_table_layouts
def test_writes_are_visible_through_spark_sql(spark, tmp_path, notes, catalog, table):
    warehouse = Warehouse(spark, str(tmp_path), catalog=catalog)
    query = f"SELECT on_date, id, note FROM {catalog.name(table)}"
    warehouse.replace(table, notes(*EXISTING_ROWS))
    assert collect_sorted(spark.sql(query)) == EXISTING_ROWS
    warehouse.upsert(table, notes((day(9), 9, "z")))
    assert collect_sorted(spark.sql(query)) == [*EXISTING_ROWS, (day(9), 9, "z")]


def test_create_does_not_overwrite_catalog_table_it_does_not_own(
    spark, tmp_path, notes, catalog
):
    spark.sql(f"CREATE DATABASE {catalog.prefix}ds")
    notes(*EXISTING_ROWS).write.saveAsTable(catalog.name(UNPARTITIONED_TABLE))
    with pytest.raises(ValueError, match="belongs to someone else"):
        Warehouse(spark, str(tmp_path), catalog=catalog).create(UNPARTITIONED_TABLE)
    assert (
        collect_sorted(spark.table(catalog.name(UNPARTITIONED_TABLE))) == EXISTING_ROWS
    )


def test_repeated_setup_preserves_all_tables_and_rows(spark, awkward_extracts):
    def count_expected_rows(table: Table) -> int:
        path = get_extract_path(awkward_extracts, table)
        is_populated = table.layer != "raw" and Path(path).exists()
        return spark.read.parquet(path).count() if is_populated else 0

    expected = [
        (
            table.layer,
            table.name,
            ",".join(sorted(table.columns)),
            count_expected_rows(table),
        )
        for table in setup.TABLES
    ]
    assert len(expected) == 16
    assert collect_sorted(init_warehouse(spark, awkward_extracts)) == sorted(expected)


def test_reimporting_extracts_preserves_later_loads(spark, warehouse, tmp_path):
    rates_df = make_ledger(spark, rates=[make_rate(60, day(1), None)]).rates
    extracts_dir = str(tmp_path / "extracts")
    rates_df.write.parquet(get_extract_path(extracts_dir, RATES.detail))
    setup.take_over(warehouse, extracts_dir)
    warehouse.upsert(RATES.detail, rates_df.withColumn("currency_rk", lit(9)))
    setup.take_over(warehouse, extracts_dir)
    assert warehouse.read(RATES.detail).count() == 2


def test_retried_batch_overwrites_previous_attempt(warehouse, notes):
    table = UNPARTITIONED_TABLE.by_batch()
    for batch_id, rows in (
        (0, EXISTING_ROWS[:1]),
        (1, EXISTING_ROWS),
        (1, EXISTING_ROWS[3:]),
    ):
        warehouse.append_batch(table, notes(*rows), batch_id)
    assert collect_sorted(warehouse.read(table)) == [
        (*EXISTING_ROWS[0], 0),
        (*EXISTING_ROWS[3], 1),
    ]


def test_append_records_is_compatible_with_spark_written_data(warehouse, notes):
    warehouse.append(UNPARTITIONED_TABLE, notes(*EXISTING_ROWS))
    warehouse.append_records(UNPARTITIONED_TABLE, [{"on_date": day(9), "id": 9}])
    assert collect_sorted(warehouse.read(UNPARTITIONED_TABLE)) == [
        *EXISTING_ROWS,
        (day(9), 9, None),
    ]


def test_crash_during_partition_overwrite_loses_no_data(
    spark, monkeypatch, warehouse, notes
):
    def truncate_partition_and_crash(folder, table, df, _partitions):
        storing._write_partition(folder, table, df.limit(0), day(1))
        raise OSError("made-up crash")

    warehouse.replace(PARTITIONED_TABLE, notes(*EXISTING_ROWS))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(storing, "_overwrite_slices", truncate_partition_and_crash)
        warehouse.upsert(PARTITIONED_TABLE, notes((day(1), 1, "x")))

    restarted = Warehouse(spark, str(warehouse.root))
    expected = [(day(1), 1, "x"), *EXISTING_ROWS[1:]]
    assert collect_sorted(restarted.read(PARTITIONED_TABLE)) == expected
    restarted.upsert(PARTITIONED_TABLE, notes(EXISTING_ROWS[3]))
    assert (
        collect_sorted(spark.read.parquet(f"{warehouse.root}/ds/notes/v1"), *NOTE_TYPES)
        == expected
    )


@pytest.mark.parametrize("rewritten_per_byte", [0, 1_000], ids=["merged", "folded"])
@pytest.mark.parametrize(
    "table",
    [UNPARTITIONED_TABLE, PARTITIONED_TABLE, replace(PARTITIONED_TABLE, key=())],
    ids=["flat", "daily", "keyless"],
)
def test_updates_are_idempotent_and_change_sets_are_compacted(
    monkeypatch, warehouse, notes, table, rewritten_per_byte
):
    monkeypatch.setattr(storing, "_MOST_WAITING_SETS", 2)
    monkeypatch.setattr(storing, "_REWRITTEN_PER_CHANGED_BYTE", rewritten_per_byte)
    warehouse.replace(table, notes(*EXISTING_ROWS))
    changes = [(day(1), 1, f"batch {number}") for number in range(5)]
    for batch_id in (0, 1, 1, 2, 3, 4):
        warehouse.update(table, batch_id, partial(notes, changes[batch_id]))
    expected = sorted(
        [changes[-1], *EXISTING_ROWS[1:]] if table.key else EXISTING_ROWS + changes
    )
    assert collect_sorted(warehouse.read(table)) == expected
    if table.partition or not rewritten_per_byte:
        assert not list(Path(str(warehouse.root)).rglob("change_set=1"))

    warehouse.compact(table)
    warehouse.update(table, 4, partial(notes, changes[0]))
    assert collect_sorted(warehouse.read(table)) == expected


def test_compacted_changes_from_previous_run_are_not_reapplied(
    spark, monkeypatch, warehouse, notes
):
    monkeypatch.setattr(storing, "_MOST_WAITING_SETS", 2)
    table = replace(PARTITIONED_TABLE, key=())
    Warehouse(spark, str(warehouse.root)).update(
        table, 0, partial(notes, EXISTING_ROWS[0])
    )
    warehouse.compact(table)
    for batch_id in (1, 2, 3):
        warehouse.update(table, batch_id, partial(notes, EXISTING_ROWS[batch_id]))
    assert collect_sorted(warehouse.read(table)) == EXISTING_ROWS


def test_run_removes_only_its_own_old_versions(spark, warehouse, notes):
    Warehouse(spark, str(warehouse.root)).replace(
        UNPARTITIONED_TABLE, notes(*EXISTING_ROWS)
    )
    for _ in range(5):
        warehouse.replace(UNPARTITIONED_TABLE, notes(*EXISTING_ROWS))
    assert sorted((warehouse.root / "ds/notes").names()) == ["v1", "v4", "v5", "v6"]


@parametrize_table_layouts
def test_upsert_without_hidden_column_preserves_it_on_other_rows(
    warehouse, notes, table
):
    table = replace(table, hidden={"author": "string"})
    warehouse.replace(
        table, notes(*EXISTING_ROWS[:2]).withColumn("author", lit("stream"))
    )
    warehouse.upsert(table, notes((day(1), 2, "x")))
    assert collect_sorted(warehouse.read(table.full), "note", "author") == [
        ("a", "stream"),
        ("x", None),
    ]
    assert warehouse.read(table).columns == list(NOTE_TYPES)
