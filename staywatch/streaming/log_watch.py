"""Incrementally maintain the list of heavy users as log files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from staywatch.operators.activity import filter_above_limit, in_segment, parse_activity
from staywatch.rules import HEAVY_MINUTES, SEGMENT
from staywatch.session import settings
from staywatch.sources.saved import SavedTables
from staywatch.sources.storage import new_work_folder_path
from staywatch.sources.tables import read_table
from staywatch.sources.text import stream_lines, unpack_logs
from staywatch.streaming.replay import get_stream_sizing_conf
from staywatch.streaming.runs import Run, await_and_check_late_rows

_WATCH_LIST_SCHEMA = "name string, total_stay_time bigint, line_count bigint"


def start_log_watch(
    spark: SparkSession,
    runner: Run,
    log_dir: str,
    path: str,
    *,
    segment: str = SEGMENT,
    threshold: int = HEAVY_MINUTES,
    skip_invalid: bool = False,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Maintain a table at ``path`` of the users whose total across all files so far exceeds ``threshold``.

    Each batch contains the new totals of the users that changed. Their rows are upserted, or deleted
    if negative stay times brought the total back down, so reprocessing a batch is idempotent.
    """
    lines = stream_lines(spark, log_dir, max_files_per_batch)
    totals = (
        in_segment(parse_activity(lines, skip_invalid=skip_invalid), segment)
        .groupBy("name")
        .agg(
            F.sum("stay_time").alias("total_stay_time"), count("*").alias("line_count")
        )
    )
    tables = SavedTables(spark, path)

    def upsert(updates: DataFrame, label: str) -> None:
        unchanged = tables.latest("heavy_users", _WATCH_LIST_SCHEMA).join(
            updates, "name", "left_anti"
        )
        with tables.commit(label) as commit_dir:
            filter_above_limit(updates, threshold).unionByName(unchanged).write.parquet(
                f"{commit_dir}/heavy_users"
            )
        tables.drop_superseded()

    return runner.into_handler(totals, "totals", upsert, output_mode="update")


def read_watch_list(spark: SparkSession, path: str) -> DataFrame:
    return SavedTables(spark, path).latest("heavy_users", _WATCH_LIST_SCHEMA)


def stream_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all log files and return the female users whose total stay time exceeds two hours."""
    work_dir = new_work_folder_path(spark, "log-watch")
    log_dir = unpack_logs(spark, data_dir)
    with settings(
        spark,
        get_stream_sizing_conf(
            spark, read_table(spark, data_dir, "activity_lines").count()
        ),
    ):
        query = start_log_watch(
            spark,
            Run(f"{work_dir}/checkpoint"),
            log_dir,
            f"{work_dir}/list",
            skip_invalid=True,
        )
    await_and_check_late_rows(query)
    return read_watch_list(spark, f"{work_dir}/list")
