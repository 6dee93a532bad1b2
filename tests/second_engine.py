"""Helpers for comparing Spark results against DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(extracts_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB over the Parquet extracts and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(extracts_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, extracts_dir: str, sql: str) -> int:
    """Assert that `df` matches the DuckDB result of `sql` and return the row count.

    Decimals must match exactly, and doubles to ten significant digits.
    """
    columns, expected = run_sql(extracts_dir, sql)
    assert df.columns == columns, f"{df.columns} are not {columns}"
    actual_counts = Counter(map(_normalize_row, df.collect()))
    expected_counts = Counter(map(_normalize_row, expected))
    missing = list(expected_counts - actual_counts)
    extra = list(actual_counts - expected_counts)
    assert not missing and not extra, f"missing {missing[:3]}, extra {extra[:3]}"
    return len(expected)


def _normalize_row(row: tuple) -> tuple:
    return tuple(
        f"{value:.10g}" if isinstance(value, float) else value for value in row
    )
