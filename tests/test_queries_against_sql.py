"""Check every query with an exact result against its DuckDB reference SQL."""

from importlib.resources import files

import pytest

from ledgermart.operators import skew
from ledgermart.queries import audit, loads, marts, mining, quality, reporting, streams
from ledgermart.queries.cross_check import get_duckdb_sql
from tests.second_engine import assert_matches_sql

SQL_DIR = files("ledgermart.queries") / "sql"

QUERIES = [
    function
    for module in (loads, marts, quality, reporting, audit, streams, mining)
    for name, function in vars(module).items()
    if (SQL_DIR / f"{name}.sql").is_file() and function.__module__ == module.__name__
]

# Together, these queries cover every join and running total that splits skewed keys.
SPLITTING_QUERIES = [
    audit.audit_concurrent_runs,
    audit.audit_failure_recovery,
    audit.audit_step_summary,
    marts.account_balance,
    mining.account_clusters,
    mining.circular_flows,
    mining.funds_tracing,
    quality.duplicate_postings,
    quality.imported_report_checks,
    quality.reversal_matching,
    reporting.account_statement,
    reporting.account_turnover_sheet,
    reporting.correspondence_matrix,
    streams.stream_repeat_alerts,
]


@pytest.mark.parametrize("query", QUERIES)
def test_matches_sql_on_typical_data(spark, smallest_extracts, query):
    extracts_dir = smallest_extracts
    assert_matches_sql(
        query(spark, extracts_dir), extracts_dir, get_duckdb_sql(query.__name__)
    )


@pytest.mark.parametrize("query", QUERIES)
def test_matches_sql_on_edge_case_data(spark, awkward_extracts, query):
    extracts_dir = awkward_extracts
    assert (
        assert_matches_sql(
            query(spark, extracts_dir), extracts_dir, get_duckdb_sql(query.__name__)
        )
        > 0
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("query", SPLITTING_QUERIES)
def test_matches_sql_with_forced_skew_handling(
    spark, monkeypatch, awkward_extracts, query
):
    monkeypatch.setattr(skew, "_SAMPLE_SHARE", 0.2)
    monkeypatch.setattr(skew, "_FEW_ROWS", 0)
    monkeypatch.setattr(skew, "shuffle_partitions", lambda df: 200)
    extracts_dir = awkward_extracts
    assert (
        assert_matches_sql(
            query(spark, extracts_dir), extracts_dir, get_duckdb_sql(query.__name__)
        )
        > 0
    )
