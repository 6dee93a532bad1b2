"""Export the trial balance to CSV, and import trial balance files into a copy of the mart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit

from ledgermart.functions.csv import SEPARATOR, join_fields
from ledgermart.functions.money import format_amount
from ledgermart.plans.landing import load_typed_files
from ledgermart.sources.audit_log import Step, logged
from ledgermart.sources.feeds import REPORT_FILES
from ledgermart.sources.tables import REPORT, REPORT_AMOUNTS, REPORT_COPY
from ledgermart.sources.text_files import write_single_file
from ledgermart.sources.warehouse import Warehouse

# Audit log process and step names for the export and import jobs.
EXPORT_PROCESS = "csv_export_f101"
EXPORT_STEP = "export_to_csv"
IMPORT_PROCESS = "csv_import_f101"
IMPORT_STEP = "import_from_csv"

_HEADER = SEPARATOR.join(REPORT.columns)
_EXPORT_SORT_COLUMNS = ("ledger_account", "characteristic", "from_date", "to_date")


def export_report(warehouse: Warehouse, path: str) -> None:
    """Write all periods of the report mart to a single sorted file, overwriting `path`.

    Amounts keep all 8 decimal places. The report has one line per period, ledger account and side,
    so its size does not depend on the number of accounts or postings.
    """
    output_cols = [
        format_amount(c) if c in REPORT_AMOUNTS else col(c) for c in REPORT.columns
    ]
    step = Step(EXPORT_STEP, {"csv_file": path})
    with logged(warehouse, EXPORT_PROCESS, [step]):
        report_df = warehouse.read(REPORT)
        header_df = warehouse.spark.range(1).select(lit(_HEADER).alias("header"))
        write_single_file(
            report_df.unionByName(header_df, allowMissingColumns=True),
            line=coalesce("header", join_fields(output_cols)),
            order=[asc_nulls_last(name) for name in ("header", *_EXPORT_SORT_COLUMNS)],
            path=path,
        )
        step.rows = report_df.count()


def import_report(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Overwrite the report copy with the records of the trial balance files in `lines_df`.

    A malformed date or amount, or overlong text, rejects the entire file. If no file is accepted,
    the copy is unchanged. Returns one row per file, with its `error` if rejected.
    """

    def write_report_copy(records_df: DataFrame, files_df: DataFrame) -> None:
        if not files_df.where(col("error").isNull()).isEmpty():
            warehouse.replace(REPORT_COPY, records_df)

    warehouse.create(REPORT_COPY)
    return load_typed_files(
        warehouse,
        IMPORT_PROCESS,
        IMPORT_STEP,
        lines_df,
        REPORT_FILES,
        write_report_copy,
    )
