"""Approximate distinct counts and quantiles, using fixed-size sketches to avoid holding every name or total."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from staywatch.operators.reports import daily_totals, with_report_day
from staywatch.session import settings
from staywatch.sources.storage import overwrite_partitions, new_work_folder_path
from staywatch.sources.tables import read_table

DEFAULT_PERCENTILES = (10, 25, 50, 75, 90, 95, 99)

# 2^14 registers give a standard error of 0.8% and use 16 kB per day and gender.
_SKETCH_BITS = 14
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}
_SKETCH_SCHEMA = "gender string, names binary, report_day date"


class ActiveUserSketches:
    """HyperLogLog sketches of active users per day and gender, mergeable over any date range."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def summarize(self, reports: DataFrame) -> None:
        """Overwrite the sketches for the days in ``reports``, which must contain all reports for those days."""
        valid_reports = with_report_day(
            reports.dropna(subset=["name", "gender", "reported_at"])
        )
        # Hash names first because the sketch ignores the empty string, which is a valid name here.
        sketches = valid_reports.groupBy("report_day", "gender").agg(
            hll_sketch_agg(xxhash64("name"), _SKETCH_BITS).alias("names")
        )
        with settings(self._spark, _SKETCH_AGGREGATION_CONF):
            overwrite_partitions(sketches, self._path, ["report_day"])

    def users_between(self, start_day: dt.date, end_day: dt.date) -> DataFrame:
        """Estimate distinct ``users`` per gender from ``start_day`` through ``end_day``."""
        sketches = self._read().filter(col("report_day").between(start_day, end_day))
        return sketches.groupBy("gender").agg(
            hll_sketch_estimate(hll_union_agg("names")).alias("users")
        )

    def day_and_week_users(self) -> DataFrame:
        """Estimate daily and rolling seven-day active users for each stored day and gender."""
        day_offset = col("age")
        exploded_sketches = self._read().withColumn(
            "age", explode(sequence(lit(0), lit(6)))
        )
        estimates = exploded_sketches.groupBy(
            date_add("report_day", day_offset).alias("report_day"), "gender"
        ).agg(
            F.max(when(day_offset == 0, hll_sketch_estimate("names"))).alias(
                "day_users"
            ),
            hll_sketch_estimate(hll_union_agg("names")).alias("week_users"),
        )
        return estimates.filter(col("day_users").isNotNull())

    def _read(self) -> DataFrame:
        return self._spark.read.schema(_SKETCH_SCHEMA).parquet(self._path)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly active users per gender from stored daily sketches."""
    sketches = ActiveUserSketches(spark, new_work_folder_path(spark, "active-users"))
    sketches.summarize(read_table(spark, data_dir, "activity_reports"))
    return sketches.day_and_week_users()


def estimate_total_quantiles(
    totals: DataFrame, percentiles: tuple[int, ...] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of daily totals per gender. Each is an observed value with at most 0.01% rank error."""
    fractions = [percentile / 100 for percentile in percentiles]
    per_gender = totals.groupBy("gender").agg(
        count("*").alias("user_days"),
        percentile_approx("total_stay_time", fractions).alias("estimates"),
    )
    return per_gender.select(
        "gender", "user_days", posexplode("estimates").alias("index", "estimate")
    ).select(
        "gender",
        get(lit(list(percentiles)), "index").alias("percent_point"),
        "user_days",
        "estimate",
    )


def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of daily time online for female and male users, to compare with the two-hour threshold."""
    return estimate_total_quantiles(
        daily_totals(read_table(spark, data_dir, "activity_reports"), "female", "male")
    )
