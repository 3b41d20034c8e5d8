"""Helpers for comparing a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from staywatch.definitions import build_sql_statement
from staywatch.sources.tables import SCHEMAS, table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = table_path(data_dir, table)
        pattern = f"{path}/*.parquet" if Path(path).is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return connection


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a query over the shared SQL inputs and return its rows."""
    return connect(data_dir).execute(build_sql_statement(query)).fetchall()


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type


def _normalize_table(table: pa.Table) -> pa.Table:
    return pa.table(
        {
            field.name: table[field.name].cast(_normalize_type(field.type))
            for field in table.schema
        }
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if not _is_float_or_list(field.type)
    ]
    return list(zip(*map(_values, table.sort_by(sort_keys).columns)))


def _values(column: pa.ChunkedArray) -> list:
    return (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
    ).to_pylist()


def _is_float_or_list(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(data_type) or pa.types.is_list(data_type)


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected


def assert_matches_sql(result_df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that column names, types and rows (including duplicates) match the SQL result, ignoring row order."""
    actual = _normalize_table(result_df.toArrow())
    expected = _normalize_table(connect(data_dir).sql(statement).to_arrow_table())
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    if actual_rows != expected_rows:
        for actual_row, expected_row in zip(actual_rows, expected_rows):
            assert all(
                map(_values_equal, actual_row, expected_row)
            ), f"got {actual_row!r:.500}, expected {expected_row!r:.500}"
        assert len(actual_rows) == len(
            expected_rows
        ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"
