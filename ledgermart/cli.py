"""Command-line interface for running warehouse jobs manually or from a scheduler.

A batch command exits with code 1 if a feed was missing or unexpected, a file was rejected or a
delivery failed. It completes all remaining work first.
"""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from ledgermart.analytics.corrections import find_stale_days
from ledgermart.analytics.reports import report_differences
from ledgermart.periods import Period
from ledgermart.plans import closing, setup
from ledgermart.plans.analysing import ANALYSES, run_analysis
from ledgermart.plans.completeness import EMPTY, PRESENT, check_inbox
from ledgermart.plans.full_run import run_warehouse
from ledgermart.plans.landing import land_files
from ledgermart.plans.loading import Deliveries, DeliveryOutcome, load_detail
from ledgermart.plans.nightly import run_nightly_refresh
from ledgermart.plans.report_files import export_report, import_report
from ledgermart.plans.restating import restate_month
from ledgermart.plans.tying_out import tie_out
from ledgermart.queries.inputs import read_all_deliveries
from ledgermart.session import start_session
from ledgermart.sources.audit_log import read_log
from ledgermart.sources.catalog import Catalog
from ledgermart.sources.feeds import FEEDS, POSTINGS, REPORT_FILES
from ledgermart.sources.ledger import Ledger
from ledgermart.sources.tables import REPORT, REPORT_CHANGES, REPORT_COPY, TURNOVER
from ledgermart.sources.text_files import read_feed_files, read_inbox, watch_feed_files
from ledgermart.sources.warehouse import Warehouse
from ledgermart.streaming import intake

# Commands that validate their input return the number of errors found; the rest return None.
Command = Callable[[Warehouse, Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(argv)
    spark = start_session(dict(setting.split("=", 1) for setting in options.conf))
    catalog = None if options.catalog is None else Catalog(spark, options.catalog)
    warehouse = Warehouse(spark, options.warehouse, options.extracts, catalog)
    return 1 if options.command(warehouse, options) else 0


def _init(warehouse: Warehouse, options: Namespace) -> None:
    """Create the layers and tables if they do not exist."""
    setup.create_tables(warehouse)
    if options.take_over:
        setup.take_over(warehouse, options.take_over)


def _land(warehouse: Warehouse, options: Namespace) -> int:
    """Land an inbox's CSV files in the raw layer."""
    lines = read_inbox(warehouse.spark, options.inbox, FEEDS)
    files = land_files(warehouse, lines)
    feeds = check_inbox(warehouse, lines, files)
    return _report_feeds(feeds, options) + _report_files(files, options)


def _load(warehouse: Warehouse, options: Namespace) -> int:
    """Load the raw layer into the detail layer."""
    feeds = [feed for feed in FEEDS if options.table in (None, feed.name)]
    pending_deliveries = [Deliveries.landed(warehouse, feed) for feed in feeds]
    return _report_deliveries(load_detail(warehouse, pending_deliveries))


def _close(warehouse: Warehouse, options: Namespace) -> None:
    """Write the daily marts and trial balances for one or more months."""
    ledger = Ledger.from_warehouse(warehouse)
    months = _period_from_options(options)
    if options.resume:
        closing.resume_close(warehouse, ledger, months, options.opening_date)
    else:
        closing.close_months(
            warehouse, ledger, months, options.opening_date, options.days_per_write
        )


def _close_day(warehouse: Warehouse, options: Namespace) -> None:
    """Incrementally load one day into the daily marts."""
    closing.close_days(
        warehouse, Ledger.from_warehouse(warehouse), Period.day(options.day)
    )


def _report(warehouse: Warehouse, options: Namespace) -> None:
    """Write the trial balance for the month before the report date from the stored daily marts."""
    period = Period.reported_on(options.report_date)
    closing.write_reports(warehouse, Ledger.from_warehouse(warehouse), [period])


def _stale(warehouse: Warehouse, options: Namespace) -> None:
    """Show the days of a month whose stored turnover no longer matches the detail tables."""
    stored_turnover = warehouse.read(TURNOVER, options.month.days())
    stale_days = find_stale_days(
        stored_turnover, Ledger.from_warehouse(warehouse), options.month
    )
    _show(stale_days.orderBy("on_date"), options)


def _restate(warehouse: Warehouse, options: Namespace) -> None:
    """Apply late-arriving postings to a closed month and show the report lines that changed."""
    ledger = Ledger.from_warehouse(warehouse)
    _show(restate_month(warehouse, ledger, options.month, options.cut_off), options)


def _night(warehouse: Warehouse, options: Namespace) -> int:
    """Load one day's deliveries, refresh a closed month and show how its report changed."""
    deliveries = read_all_deliveries(warehouse.spark, options.deliveries)
    day = options.day
    outcomes = run_nightly_refresh(
        warehouse, deliveries, day, options.month, options.opening_date
    )
    _show(warehouse.read(REPORT_CHANGES, [day]).orderBy("ledger_account"), options)
    return _report_deliveries(outcomes)


def _tie_out(warehouse: Warehouse, options: Namespace) -> int:
    """Reconcile trial balances with the daily marts, show exclusions and fail on discrepancies."""
    result = tie_out(
        warehouse, Ledger.from_warehouse(warehouse), _period_from_options(options)
    )
    _show(result.scopes.orderBy("month_start", "scope"), options)
    discrepancies = result.gaps.collect()
    for row in discrepancies:
        print(
            f"{row.measure} of {row.month_start:%Y-%m} is off by {row.gap}",
            file=sys.stderr,
        )
    return len(discrepancies)


def _export(warehouse: Warehouse, options: Namespace) -> None:
    """Export all trial balances to one CSV file."""
    export_report(warehouse, options.path)


def _import(warehouse: Warehouse, options: Namespace) -> int:
    """Import a trial-balance file, or a folder of them, into the report copy."""
    lines = read_feed_files(warehouse.spark, options.path, REPORT_FILES)
    return _report_files(import_report(warehouse, lines), options)


def _compare(warehouse: Warehouse, options: Namespace) -> None:
    """Show the cells and lines in which the imported files differ from the trial balance."""
    differences = report_differences(
        warehouse.read(REPORT), warehouse.read(REPORT_COPY.full)
    )
    _show(differences.orderBy(differences.columns), options)


def _run(warehouse: Warehouse, options: Namespace) -> int:
    """Run the full pipeline: init, land, load, close, export and import."""
    lines = read_inbox(warehouse.spark, options.inbox, FEEDS)
    result = run_warehouse(
        warehouse,
        lines,
        _period_from_options(options),
        options.opening_date,
        options.export,
    )
    error_count = _report_feeds(result.feeds, options) + _report_files(
        result.files, options
    )
    return error_count + _report_deliveries(result.deliveries)


def _watch(warehouse: Warehouse, options: Namespace) -> None:
    """Ingest new posting files from a folder into the ledger, each exactly once."""
    inbox = watch_feed_files(warehouse.spark, options.inbox, POSTINGS)
    if options.month:
        writer = intake.close_as_files_arrive(
            warehouse, inbox, _period_from_options(options)
        )
    else:
        writer = intake.take_in_posting_files(warehouse, inbox)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()
    _show(
        intake.summarize_posting_files(warehouse).orderBy("status", "file_name"),
        options,
    )


def _compact(warehouse: Warehouse, _options: Namespace) -> None:
    """Compact streaming output into the base tables, making it visible to SQL users."""
    for table in setup.TABLES:
        warehouse.compact(table)


def _analyse(warehouse: Warehouse, options: Namespace) -> None:
    """Run a report or check, and show its result or write it to a new Parquet folder."""
    result = run_analysis(
        warehouse,
        options.name,
        _period_from_options(options) if options.month else None,
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result, options)


def _log(warehouse: Warehouse, options: Namespace) -> None:
    """Show the latest steps in the audit log."""
    _show(read_log(warehouse).orderBy(desc("start_time"), "details"), options)


def _sql(warehouse: Warehouse, options: Namespace) -> None:
    """Run a Spark SQL query over the warehouse's tables."""
    warehouse.catalog = warehouse.catalog or Catalog(warehouse.spark)
    setup.create_tables(warehouse)
    warehouse.create(REPORT_COPY)
    _show(warehouse.spark.sql(options.query), options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ledgermart", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    parser.add_argument(
        "--extracts", help="Parquet extracts to read unwritten detail tables from"
    )
    parser.add_argument(
        "--catalog", metavar="PREFIX", help="publish tables in Spark's catalog"
    )
    parser.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        action="append",
        default=[],
        help="a Spark setting",
    )
    parser.add_argument("--rows", type=int, default=50, help="how many rows to show")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Command) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("init", _init).add_argument(
        "--take-over", help="Parquet extracts to copy in"
    )
    add_command("land", _land).add_argument("inbox")
    add_command("load", _load).add_argument(
        "--table", choices=[feed.name for feed in FEEDS]
    )

    close = _add_month_arguments(add_command("close", _close))
    close.add_argument(
        "--days-per-write", type=int, help="store balances in pieces of this size"
    )
    close.add_argument(
        "--resume", action="store_true", help="only write unfinished slices"
    )
    add_command("close-day", _close_day).add_argument("day", type=date.fromisoformat)
    add_command("report", _report).add_argument("report_date", type=date.fromisoformat)
    add_command("stale", _stale).add_argument("month", type=_parse_month)
    restate = add_command("restate", _restate)
    restate.add_argument("month", type=_parse_month)
    restate.add_argument("--cut-off", type=datetime.fromisoformat, required=True)

    nightly = add_command("night", _night)
    nightly.add_argument("day", type=date.fromisoformat)
    nightly.add_argument(
        "--deliveries", required=True, help="Parquet extracts of dated deliveries"
    )
    nightly.add_argument(
        "--month", type=_parse_month, required=True, help="the closed month, as YYYY-MM"
    )
    nightly.add_argument("--opening-date", type=date.fromisoformat, required=True)
    reconcile = add_command("tie-out", _tie_out)
    reconcile.add_argument(
        "month", type=_parse_month, help="the first month, as YYYY-MM"
    )
    reconcile.add_argument("--through", type=_parse_month, help="the last month")

    add_command("export", _export).add_argument("path")
    add_command("import", _import).add_argument("path")
    add_command("compare", _compare)
    run = _add_month_arguments(add_command("run", _run))
    run.add_argument("--inbox", required=True)
    run.add_argument("--export", required=True, help="the CSV file to write")

    watch = add_command("watch", _watch)
    watch.add_argument("inbox")
    watch.add_argument(
        "--every", help="keep watching at this interval, such as '5 minutes'"
    )
    watch.add_argument(
        "--month", type=_parse_month, help="the first closed month to keep up to date"
    )
    watch.add_argument("--through", type=_parse_month, help="the last one")
    add_command("compact", _compact)

    analysis = add_command("analyse", _analyse)
    analysis.add_argument(
        "name", choices=sorted(ANALYSES), metavar="NAME", help="%(choices)s"
    )
    analysis.add_argument(
        "--month", type=_parse_month, help="the first month, as YYYY-MM"
    )
    analysis.add_argument("--through", type=_parse_month, help="the last month")
    analysis.add_argument("--output", help="the folder to write")
    add_command("log", _log)
    add_command("sql", _sql).add_argument("query")
    return parser


def _add_month_arguments(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("month", type=_parse_month, help="the first month, as YYYY-MM")
    parser.add_argument("--through", type=_parse_month, help="the last month")
    parser.add_argument(
        "--opening-date",
        type=date.fromisoformat,
        help="start from this day's reported balances instead of the stored mart",
    )
    return parser


def _parse_month(text: str) -> Period:
    return Period.month(date.fromisoformat(f"{text}-01"))


def _period_from_options(options: Namespace) -> Period:
    return Period(options.month.start, (options.through or options.month).end)


def _show(df: DataFrame, options: Namespace) -> None:
    df.show(options.rows, truncate=False)


def _report_feeds(feeds: DataFrame, options: Namespace) -> int:
    invalid_feeds = feeds.where(~col("status").isin(PRESENT, EMPTY))
    for feed in invalid_feeds.orderBy("feed").take(options.rows):
        print(f"{feed.status} feed {feed.feed}", file=sys.stderr)
    return invalid_feeds.count()


def _report_files(files: DataFrame, options: Namespace) -> int:
    rejected_files = files.where(col("error").isNotNull())
    for file in rejected_files.orderBy("file_name").take(options.rows):
        print(f"refused {file.file_name}: {file.error}", file=sys.stderr)
    return rejected_files.count()


def _report_deliveries(outcomes: Sequence[DeliveryOutcome]) -> int:
    failed = [outcome for outcome in outcomes if outcome.error]
    for outcome in failed:
        print(
            f"failed {outcome.table_name} ({outcome.delivery}): {outcome.error}",
            file=sys.stderr,
        )
    return len(failed)
