"""End-to-end pipeline, from the CSV inbox to the exported and re-imported trial balance."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from ledgermart.periods import Period
from ledgermart.plans.closing import close_months
from ledgermart.plans.completeness import check_inbox
from ledgermart.plans.landing import land_files
from ledgermart.plans.loading import Deliveries, DeliveryOutcome, load_detail
from ledgermart.plans.report_files import export_report, import_report
from ledgermart.plans.setup import create_tables
from ledgermart.sources.feeds import FEEDS, REPORT_FILES
from ledgermart.sources.ledger import Ledger
from ledgermart.sources.text_files import read_single_file
from ledgermart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunResult:
    """Feed statuses and the load outcome of each file and delivery."""

    feeds: DataFrame
    files: DataFrame
    deliveries: list[DeliveryOutcome]


def run_warehouse(
    warehouse: Warehouse,
    inbox_lines: DataFrame,
    close_period: Period,
    opening_date: date | None,
    export_path: str,
) -> RunResult:
    """Run the setup, landing, load, close, export and import stages.

    Missing feeds, rejected files and failed deliveries are logged and reported but do not stop the
    run. The monthly close then uses the data available in the detail tables.
    """
    create_tables(warehouse)
    landed_files = land_files(warehouse, inbox_lines)
    feed_statuses = check_inbox(warehouse, inbox_lines, landed_files)
    pending_deliveries = [
        Deliveries.landed(warehouse, feed, landed_files) for feed in FEEDS
    ]
    delivery_outcomes = load_detail(warehouse, pending_deliveries)
    close_months(
        warehouse, Ledger.from_warehouse(warehouse), close_period, opening_date
    )
    export_report(warehouse, export_path)
    exported_lines = read_single_file(warehouse.spark, export_path, REPORT_FILES)
    imported_files = import_report(warehouse, exported_lines)
    return RunResult(
        feed_statuses, landed_files.union(imported_files), delivery_outcomes
    )
