"""Gender segment summaries, the user lookup table and conflicts between reports and the directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    lit,
    percentile_approx,
    row_number,
    size,
    sort_array,
    when,
)

from staywatch.operators.reports import (
    get_latest_directory_entries,
    deduplicate_reports,
    with_report_day,
)
from staywatch.rules import SEGMENT
from staywatch.session import shuffle_partitions
from staywatch.sources.saved import SavedTables
from staywatch.sources.storage import new_work_folder_path
from staywatch.sources.tables import read_table, read_tables

_LOOKUP_SCHEMA = "name string, gender string, entry_id bigint"
_GROUP_LEVELS = ["day_gender", "day", "gender", "all"]
_GROUP_KEYS = ("group_level", "report_day", "gender")


def _explode_group_levels(df: DataFrame) -> DataFrame:
    """Replicate each row per ``group_level``, like a cube, but without Spark losing track of the partitioning."""
    level = col("group_level")
    return df.withColumn("group_level", explode(lit(_GROUP_LEVELS))).withColumns(
        {
            "report_day": when(level.isin("day_gender", "day"), col("report_day")),
            "gender": when(level.isin("day_gender", "gender"), col("gender")),
        }
    )


def summarize_segments(reports: DataFrame) -> DataFrame:
    """Aggregate reports, distinct users and time online by day and gender, with subtotals and a grand total.

    Deduplication shuffles a user's reports across all tasks. Duplicates do not affect distinct user counts, so
    users are counted before deduplication. Each user then contributes one row per day and gender to their task.
    """
    keys = ["report_day", "gender", "name"]
    dated_reports = with_report_day(
        reports.filter(col("name").isNotNull() & col("reported_at").isNotNull())
    )
    totals = (
        deduplicate_reports(dated_reports, *keys, "stay_time")
        .groupBy("report_day", "gender")
        .agg(count("*").alias("reports"), F.sum("stay_time").alias("total_stay_time"))
    )
    user_days = (
        dated_reports.select(*keys)
        .distinct()
        .repartition(shuffle_partitions(reports.sparkSession), "name")
    )
    is_first = (
        row_number().over(Window.partitionBy("name", *_GROUP_KEYS).orderBy("name")) == 1
    )
    users = _explode_group_levels(user_days).select(
        *_GROUP_KEYS, is_first.alias("is_new_user")
    )
    return (
        _explode_group_levels(totals)
        .unionByName(users, allowMissingColumns=True)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("reports").alias("reports"),
            count_if("is_new_user").alias("users"),
            coalesce(F.sum("total_stay_time"), lit(0)).alias("total_stay_time"),
        )
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users and time online by day and gender, with subtotals, to compare the female segment with the rest."""
    return summarize_segments(read_table(spark, data_dir, "activity_reports"))


def find_gender_conflicts(
    reports: DataFrame, entries: DataFrame, segment: str = SEGMENT
) -> DataFrame:
    """Find users who report multiple genders, or a gender that differs from their directory entry."""
    valid_reports = reports.filter(col("name").isNotNull() & col("gender").isNotNull())
    stay_time = coalesce("stay_time", lit(0))
    per_gender = (
        deduplicate_reports(valid_reports, "name", "gender", "stay_time")
        .groupBy("name", "gender")
        .agg(F.sum(stay_time).alias("stay_time"))
    )
    is_segment = col("gender") == segment
    per_user = per_gender.groupBy("name").agg(
        sort_array(collect_list("gender")).alias("genders"),
        F.sum(when(is_segment, stay_time).otherwise(0)).alias(f"{segment}_stay_time"),
        F.sum(when(is_segment, 0).otherwise(stay_time)).alias("other_stay_time"),
    )
    directory_genders = get_latest_directory_entries(entries).select(
        "name", col("gender").alias("directory_gender")
    )
    return (
        per_user.join(directory_genders, "name", "left")
        .filter((size("genders") > 1) | (get("genders", 0) != col("directory_gender")))
        .select("name", "directory_gender", *per_user.columns[1:])
    )


def gender_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users with conflicting gender values and how much of their time the exact ``female`` filter excludes."""
    return find_gender_conflicts(
        *read_tables(spark, data_dir, "activity_reports", "user_directory")
    )


class UserLookup:
    """Persisted name-to-gender lookup table. Keeps the highest ``entry_id`` per name, regardless of load order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._saved = SavedTables(spark, path)

    def rows(self) -> DataFrame:
        return self._saved.latest("lookup", _LOOKUP_SCHEMA)

    def upsert(self, entries: DataFrame) -> None:
        merged = get_latest_directory_entries(
            self.rows().unionByName(entries.select("name", "gender", "entry_id"))
        )
        with self._saved.commit() as folder:
            merged.write.parquet(f"{folder}/lookup")
        self._saved.drop_superseded()


def upsert_user_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the older half of the directory entries, then the newer half, and return the lookup table."""
    entries = read_table(spark, data_dir, "user_directory")
    (median_entry_id,) = entries.agg(
        coalesce(percentile_approx("entry_id", 0.5), lit(0))
    ).first()
    lookup = UserLookup(spark, new_work_folder_path(spark, "user-lookup"))
    lookup.upsert(entries.filter(col("entry_id") <= median_entry_id))
    lookup.upsert(entries.filter(col("entry_id") > median_entry_id))
    return lookup.rows()
