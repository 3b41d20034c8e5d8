"""Helpers for building small test tables. Timestamps are specified and compared as seconds since ``START_EPOCH``."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from staywatch.sources.tables import SCHEMAS, table_path

FIRST_DAY = dt.date(2025, 3, 1)
START_EPOCH = (FIRST_DAY - dt.date(1970, 1, 1)).days * 86400

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def nth_day(n: int) -> dt.date:
    return FIRST_DAY + dt.timedelta(days=n)


def make_arrow_table(table: str, rows: Sequence[tuple]) -> pa.Table:
    columns = {}
    for index, field in enumerate(SCHEMAS[table].split(", ")):
        name, dtype = field.split()
        values = [row[index] for row in rows]
        if dtype == "timestamp":
            values = [
                None if value is None else START_EPOCH * 10**6 + round(value * 10**6)
                for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def make_df(spark: SparkSession, table: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def add_parquet_file(
    directory: str | Path,
    table: str,
    rows: Sequence[tuple],
    modified: int | None = None,
) -> None:
    """Atomically add a Parquet file to a directory, setting its mtime to ``modified`` (epoch seconds) if given."""
    os.makedirs(directory, exist_ok=True)
    file_name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(table, rows), f"{directory}/.{file_name}")
    if modified is not None:
        os.utime(f"{directory}/.{file_name}", (modified, modified))
    os.rename(f"{directory}/.{file_name}", f"{directory}/{file_name}")


def write_tables(data_dir: str | Path, **tables: Sequence[tuple]) -> str:
    """Write every table as a directory of up to three Parquet files. Omitted tables are written empty."""
    for table in SCHEMAS:
        rows = tables.get(table, [])
        for part in range(3 if rows else 1):
            add_parquet_file(table_path(data_dir, table), table, rows[part::3])
    return str(data_dir)


def key(value: int) -> bytes:
    return value.to_bytes(4, "big", signed=True)


def make_record(
    offset: int,
    text: str | None,
    arrived_at: float,
    *,
    topic: str = "topic",
    partition: int = 0,
    **overrides,
) -> tuple:
    """Build a ``topic_records`` row. The send time defaults to ``arrived_at`` unless ``sent`` overrides it."""
    fields = {
        "key": key(partition),
        "value": None if text is None else text.encode(),
        "sent": arrived_at,
        **overrides,
    }
    return (
        topic,
        partition,
        offset,
        fields["key"],
        fields["value"],
        fields["sent"],
        arrived_at,
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps converted to seconds since ``START_EPOCH``."""
    selected_df = df.select(*columns) if columns else df
    normalized_cols = (
        (
            (unix_micros(name) - START_EPOCH * 10**6) / 10**6
            if dtype == "timestamp"
            else col(name)
        )
        for name, dtype in selected_df.dtypes
    )
    return sorted(
        (tuple(row) for row in selected_df.select(*normalized_cols).collect()),
        key=_nulls_first_key,
    )


def _nulls_first_key(row: Iterable) -> list[tuple]:
    return [(value is not None, value) for value in row]


def read_text_output(output_dir: str | Path) -> str:
    """Concatenate the text part files in a Spark output directory, ordered by file name."""
    return "".join(
        path.read_bytes().decode() for path in sorted(Path(output_dir).glob("part-*"))
    )
