"""Ingest CSV files into the raw layer."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, struct, to_json, when

from ledgermart.operators.conform import parse_feed_files
from ledgermart.operators.records import (
    FILE_KEY,
    parse_file_records,
    inspect_files,
    filter_by_feeds,
)
from ledgermart.session import run_concurrently
from ledgermart.sources.audit_log import LoggedRun
from ledgermart.sources.feeds import FEEDS, Feed
from ledgermart.sources.scratch import materialize
from ledgermart.sources.warehouse import Warehouse

PROCESS = "csv_to_raw"


def land_files(
    warehouse: Warehouse, lines: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Overwrite each feed's raw table with the records from its files, logging each file.

    All files are validated before any table is written. A rejected file does not block the others.
    Returns one row per file, with `error` set for rejected files.
    """

    def load_raw_tables() -> DataFrame:
        files = materialize(inspect_files(lines, feeds))
        run_concurrently(
            warehouse.spark,
            lambda feed: warehouse.replace(
                feed.landed, parse_file_records(lines, files, feed)
            ),
            feeds,
        )
        return files

    step_name = concat(lit("load_raw_"), col("feed"))
    return _log_per_file(
        warehouse, PROCESS, step_name, filter_by_feeds(lines, feeds), load_raw_tables
    )


def load_typed_files(
    warehouse: Warehouse,
    process: str,
    step_name: str,
    lines: DataFrame,
    feed: Feed,
    write_fn: Callable[[DataFrame, DataFrame], None],
) -> DataFrame:
    """Load the feed's files as typed records, bypassing the raw layer and logging each file.

    A file that is rejected or contains an invalid value is skipped entirely. `write_fn` receives
    the typed records of the valid files and a DataFrame listing all files, which is also returned.
    """

    def load() -> DataFrame:
        records, files = parse_feed_files(lines, feed)
        write_fn(records, files)
        return files

    return _log_per_file(
        warehouse, process, lit(step_name), filter_by_feeds(lines, [feed]), load
    )


def _log_per_file(
    warehouse: Warehouse,
    process: str,
    step_name: Column,
    lines: DataFrame,
    load_fn: Callable[[], DataFrame],
) -> DataFrame:
    details = to_json(struct(col("file_name").alias("csv_file")))
    step_cols = [step_name.alias("step_name"), details.alias("details")]
    with LoggedRun(
        warehouse, process, lines.select(FILE_KEY).distinct().select(step_cols)
    ) as run:
        files = load_fn().select(*FILE_KEY, "records", "error")
        run.outcomes = files.select(
            *step_cols,
            when(col("error").isNull(), col("records")).alias("rows_affected"),
            col("error").alias("error_affected"),
        )
    return files
