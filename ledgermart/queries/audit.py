"""Operational reports on the warehouse audit log."""

from pyspark.sql import DataFrame, SparkSession

from ledgermart.analytics import audit
from ledgermart.sources.tables import AUDIT_LOG, read_extract


def audit_step_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize runs, failures, rows and runtimes by step and month to find slow or flaky steps."""
    return audit.step_summary(read_extract(spark, folder, AUDIT_LOG))


def audit_days_to_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Return each business day's status and the date from which its month must be rerun.

    A day is stale if its turnover or the previous day's balances were written after its own
    balances.
    """
    return audit.days_to_rerun(read_extract(spark, folder, AUDIT_LOG))


def audit_failure_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Match each failed run to its recovery run. Unmatched failures still need attention."""
    return audit.failure_recovery(read_extract(spark, folder, AUDIT_LOG))


def audit_concurrent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find overlapping runs of the same task, whose writes may have been interleaved."""
    return audit.concurrent_runs(read_extract(spark, folder, AUDIT_LOG))
