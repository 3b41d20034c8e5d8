"""Schemas and readers for the Parquet tables in a data directory."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

MESSAGE_SCHEMA = (
    "topic string, partition_no int, msg_offset bigint, msg_key binary, msg_value binary, "
    "sent_at timestamp, arrived_at timestamp"
)

SCHEMAS = {
    "activity_lines": "file_name string, line_no bigint, line_text string",
    "activity_reports": (
        "report_id bigint, name string, gender string, stay_time int, "
        "reported_at timestamp, received_at timestamp"
    ),
    "user_directory": "entry_id bigint, name string, gender string",
    "topic_records": MESSAGE_SCHEMA,
    "send_receipts": (
        "send_id bigint, client_id string, topic string, partition_no int, send_key int, send_text string, "
        "sent_at timestamp, completed_at timestamp, msg_offset bigint, error_text string"
    ),
    "offset_commits": (
        "commit_id bigint, group_name string, topic string, partition_no int, "
        "next_offset bigint, committed_at timestamp"
    ),
    "topic_partitions": "topic string, partition_no int, leader string",
    "topic_settings": "topic string, retention_ms bigint",
}


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir``. The explicit schema avoids schema inference from the Parquet footers."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def create_local_table(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows (e.g. one per partition) without using a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>"))
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
