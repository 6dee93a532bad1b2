"""Reference DuckDB SQL for validating query results against a second engine.

The statements in `sql/` are deliberately naive, using day-by-day recursion and brute-force joins,
and share no logic with the Spark code. They expect each extract to be registered as a view of the
same name. `{name}` is a placeholder for the statement in `sql/name.sql`.
"""

import re
from importlib.resources import files


def get_duckdb_sql(name: str) -> str:
    """Load the named SQL statement and expand its placeholders."""
    return expand_subqueries(
        (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_subqueries(statement: str) -> str:
    """Replace each `{name}` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{get_duckdb_sql(match[1])})", statement
    )
