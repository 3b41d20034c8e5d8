"""Intermediate results of the two batch jobs on the logs, for debugging unexpected output.

Invalid lines are skipped throughout; ``quality.rejected_lines`` lists them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywatch.operators.activity import (
    filter_above_limit,
    in_segment,
    select_name_and_time,
    parse_activity,
    segment_totals,
)
from staywatch.plans.logs.heavy_users import (
    format_list_fragments,
    register_activity_view,
    write_total_lines,
)
from staywatch.rules import ACTIVITY_VIEW
from staywatch.sources.storage import materialize, new_work_folder_path
from staywatch.sources.tables import read_table
from staywatch.sources.text import read_lines, unpack_logs


def _read_activity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_lines")


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines the jobs read from text files, including invalid ones."""
    return read_lines(spark, unpack_logs(spark, data_dir)).select("line_text")


def ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines as the main job does, rejecting padded numbers."""
    return parse_activity(_read_activity_lines(spark, data_dir), skip_invalid=True)


def ingest_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines as the SQL job does, trimming only the numeric field."""
    return parse_activity(
        _read_activity_lines(spark, data_dir), trim=True, skip_invalid=True
    )


def activity_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL job's temporary view and return its contents."""
    register_activity_view(_read_activity_lines(spark, data_dir), skip_invalid=True)
    return spark.table(ACTIVITY_VIEW)


def filter_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed rows whose gender is exactly ``female``."""
    return in_segment(ingest_strict(spark, data_dir))


def project_key_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the name and stay time from female users' rows, the only columns the aggregation uses."""
    return select_name_and_time(filter_segment(spark, data_dir))


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each female user's total stay time, before applying the threshold."""
    return segment_totals(_read_activity_lines(spark, data_dir), skip_invalid=True)


def sql_group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum stay time by gender and name with a query on the SQL job's view."""
    register_activity_view(_read_activity_lines(spark, data_dir), skip_invalid=True)
    return spark.sql(
        f"SELECT gender, name, sum(stayTime) AS total_stay_time FROM {ACTIVITY_VIEW} GROUP BY ALL"
    )


def over_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the female users' totals that are strictly above two hours."""
    return filter_above_limit(sum_by_key(spark, data_dir))


def result_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the totals above the threshold as ``name,total`` text and return the lines."""
    written = write_total_lines(
        over_threshold(spark, data_dir), new_work_folder_path(spark, "result-lines")
    )
    return written.select("result_line")


def result_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the totals above the threshold as a bracketed list, with one fragment per row."""
    return format_list_fragments(
        materialize(over_threshold(spark, data_dir), "listed-totals")
    )
