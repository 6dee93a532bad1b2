"""Streaming ingestion: cast deliveries to their schema and store them as they arrive."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import DataStreamWriter

from ledgermart.functions.money import TOTAL_TYPE, zero_if_null, sum_or_zero
from ledgermart.operators.conform import get_invalid_column_name, cast_to_schema
from ledgermart.operators.turnover import AMOUNTS
from ledgermart.periods import Period
from ledgermart.plans.closing import reclose_after_batch
from ledgermart.plans.landing import load_typed_files
from ledgermart.plans.loading import (
    PROCESS,
    Deliveries,
    judged_backlog,
    get_latest_records,
)
from ledgermart.sources.audit_log import FAILED, SUCCESS, Step, logged
from ledgermart.sources.feeds import ACCOUNTS, POSTINGS
from ledgermart.sources.ledger import Ledger
from ledgermart.sources.scratch import materialize
from ledgermart.sources.tables import Table
from ledgermart.sources.text_files import WatchedFolder
from ledgermart.sources.warehouse import Warehouse
from ledgermart.streaming.batches import for_each_batch

POSTING_FILES = Table(
    "logs",
    "posting_files",
    {"file_name": "string", "records": "bigint", "error": "string"},
).by_batch()
ACCEPTED_POSTINGS = Table("ds", "ft_posting_accepted", POSTINGS.detail.types).by_batch(
    delivered_on="date"
)
REJECTED_POSTINGS = POSTINGS.raw.like("ft_posting_rejected").by_batch(
    delivered_on="date", bad_column="string", reason="string"
)


def take_in_posting_files(
    warehouse: Warehouse,
    inbox: WatchedFolder,
    afterwards: Callable[
        [DataFrame, int, bool], None
    ] = lambda postings, batch_id, is_new: None,
) -> DataStreamWriter:
    """Append each incoming file to the posting table atomically and exactly once.

    Every later close reads those postings, until a full extract replaces the table.
    `POSTING_FILES` and the audit log record every file, including the error if it was rejected.
    `afterwards(postings, batch_id, is_new)` is called once each batch is stored, and again on a
    retry. `is_new` is False if an earlier attempt already stored the postings.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def store_postings(records: DataFrame, files: DataFrame) -> None:
            stored_df = warehouse.update(POSTINGS.detail, batch_id, lambda: records)
            warehouse.append_batch(POSTING_FILES, files, batch_id)
            is_new = stored_df is not None
            afterwards(stored_df if is_new else records, batch_id, is_new)

        recorded_files = warehouse.read(POSTING_FILES).where(col("batch_id") < batch_id)
        lines = inbox.lines(batch_df, recorded_files)
        load_typed_files(
            warehouse,
            "csv_stream",
            "append_ft_posting_f",
            lines,
            POSTINGS,
            store_postings,
        )

    return for_each_batch(warehouse, "posting_files", inbox.text, write_batch)


def close_as_files_arrive(
    warehouse: Warehouse,
    inbox: WatchedFolder,
    months: Period,
    opening_date: date | None = None,
) -> DataStreamWriter:
    """Ingest posting files and refresh the output of `close_months` after each batch."""

    def reclose(postings: DataFrame, batch_id: int, is_new: bool) -> None:
        ledger = Ledger.from_warehouse(warehouse)
        reclose_after_batch(
            warehouse, ledger, months, postings, batch_id, opening_date, is_new
        )

    return take_in_posting_files(warehouse, inbox, reclose)


def take_in_postings(warehouse: Warehouse, raw: DataFrame) -> DataStreamWriter:
    """Validate raw postings row by row, so that an invalid value does not fail the batch.

    Valid rows are cast and written to `ACCEPTED_POSTINGS`. Invalid rows are written unchanged to
    `REJECTED_POSTINGS` with the name of their first invalid column.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("bad_field").isNull()
        raw_row_if_invalid = when(~is_valid, col("raw_row")).alias("raw_row")
        columns = ["delivered_on", "bad_field", raw_row_if_invalid, *POSTINGS.columns]
        typed_df = materialize(cast_to_schema(batch_df, POSTINGS).select(columns))
        invalid_df = typed_df.where(~is_valid).select("delivered_on", "raw_row.*")
        rejected_df = cast_to_schema(invalid_df, POSTINGS).select(
            "delivered_on",
            "raw_row.*",
            get_invalid_column_name(POSTINGS).alias("bad_column"),
            col("offences")[0]["reason"].alias("reason"),
        )
        warehouse.append_batch(ACCEPTED_POSTINGS, typed_df.where(is_valid), batch_id)
        warehouse.append_batch(REJECTED_POSTINGS, rejected_df, batch_id)

    return for_each_batch(warehouse, "posting_intake", raw, write_batch)


def promote_accepted_postings(warehouse: Warehouse, delivered_on: date) -> None:
    """Overwrite the posting table with the rows `take_in_postings` accepted from one extract."""
    accepted_df = warehouse.read(ACCEPTED_POSTINGS).where(
        col("delivered_on") == delivered_on
    )
    step = Step("adopt_ft_posting_f", {"delivery": delivered_on})
    with logged(warehouse, PROCESS, [step]):
        step.rows = accepted_df.count()
        if not step.rows:
            raise ValueError(f"no posting delivered on {delivered_on} was accepted")
        warehouse.replace(POSTINGS.detail, accepted_df)


def take_in_accounts(warehouse: Warehouse, raw: DataFrame) -> DataStreamWriter:
    """Upsert account deliveries, keeping the record with the latest delivery date for each key.

    Deliveries may arrive out of order, but each must arrive complete.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with judged_backlog(warehouse, Deliveries.dated(ACCOUNTS, batch_df)) as backlog:
            if backlog.accepted:
                warehouse.update(
                    ACCOUNTS.detail,
                    batch_id,
                    lambda: get_latest_records(warehouse, ACCOUNTS, backlog),
                )

    return for_each_batch(warehouse, "account_intake", raw, write_batch)


def summarize_posting_files(warehouse: Warehouse) -> DataFrame:
    """Return each file's status and the count, totals and date range of its stored postings."""
    files = warehouse.read(POSTING_FILES).withColumn(
        "refused", col("error").isNotNull()
    )
    return (
        warehouse.read(POSTINGS.detail.full)
        .where(col("file_name").isNotNull())
        .unionByName(files, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            when(F.max("refused"), FAILED).otherwise(SUCCESS).alias("status"),
            count("oper_date").alias("postings"),
            *[sum_or_zero(amount).cast(TOTAL_TYPE).alias(amount) for amount in AMOUNTS],
            F.min("oper_date").alias("first_date"),
            F.max("oper_date").alias("last_date"),
        )
    )


def summarize_intake(warehouse: Warehouse) -> DataFrame:
    """Return accepted counts and totals, and rejected counts by first invalid column, per delivery."""
    accepted_df = warehouse.read(ACCEPTED_POSTINGS).select(
        "delivered_on",
        lit("accepted").alias("outcome"),
        *[zero_if_null(c).alias(c) for c in AMOUNTS],
    )
    rejected_df = warehouse.read(REJECTED_POSTINGS).select(
        "delivered_on", col("bad_column").alias("outcome")
    )
    return (
        accepted_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("delivered_on", "outcome")
        .agg(
            count("*").alias("row_count"),
            *[F.sum(c).cast(TOTAL_TYPE).alias(c) for c in AMOUNTS],
        )
    )
