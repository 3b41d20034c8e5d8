"""Reference implementations of the queries in DuckDB SQL, used by the tests to validate the Spark jobs.

Each ``.sql`` file is stored next to the query of the same name. It defines the expected result,
favoring clarity over scalability, and may reference the cleaned inputs from ``inputs.sql``.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent
_INPUTS_SQL_PATH = _PACKAGE / "inputs.sql"


def build_sql_statement(select_sql: str) -> str:
    """Build a complete SQL statement by prepending the shared input definitions to a query."""
    return f"{_INPUTS_SQL_PATH.read_text(encoding='utf-8')}\nSELECT * FROM (\n{select_sql}\n)"


def sql_definitions() -> dict[str, str]:
    """Return the complete SQL statement, keyed by name, for each query with an exact expected result."""
    sql_paths = sorted(
        path for path in _PACKAGE.rglob("*.sql") if path != _INPUTS_SQL_PATH
    )
    return {
        path.stem: build_sql_statement(path.read_text(encoding="utf-8"))
        for path in sql_paths
    }
