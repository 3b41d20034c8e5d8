"""Daily heavy users (over two hours online) and other metrics derived from daily totals.

Each report is attributed entirely to the UTC day on which its stay ended. Windows run over per-user
daily totals, so even a hot key sends at most one row per calendar day to a task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_date,
    datediff,
    greatest,
    lit,
    struct,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

from staywatch.functions.times import DAY, utc_date
from staywatch.operators.activity import filter_above_limit
from staywatch.operators.lookups import join_lookup
from staywatch.operators.ordered import (
    fixed_width_chunk,
    top_n_per_group,
    with_preceding_aggregates,
    with_run_no,
)
from staywatch.operators.reports import (
    filter_complete_reports,
    daily_totals,
    deduplicate_reports,
)
from staywatch.rules import HEAVY_MINUTES, SEGMENT
from staywatch.sources.storage import (
    materialize,
    overwrite_day_partitions,
    overwrite_partitions,
    new_work_folder_path,
)
from staywatch.sources.tables import read_table

_RECEIVED_SCHEMA = (
    "report_day date, name string, total_stay_time bigint, received_day date"
)
_HEAVY_SCHEMA = (
    "name string, total_stay_time bigint, late_stay_time bigint, report_day date"
)
_WEEK_DAYS = 7
_USER_DAY_KEYS = ["report_day", "name"]
_USER_SECOND_KEYS = [*_USER_DAY_KEYS, "second"]


def _midnight(day: dt.date, days_later: int = 0) -> Column:
    return timestamp_seconds(lit(((day - dt.date(1970, 1, 1)).days + days_later) * DAY))


class DailyHeavyUsers:
    """Table of users above the daily threshold, restated incrementally as late reports arrive.

    ``received`` stores partial totals by received day and report day; ``heavy`` stores the result, partitioned
    by report day. Loads overwrite whole partitions of both, so they are idempotent and can run in any order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        segment: str = SEGMENT,
        threshold: int = HEAVY_MINUTES,
    ):
        self._spark = spark
        self._received = f"{path}/received"
        self._heavy = f"{path}/heavy"
        self._segment = segment
        self._threshold = threshold

    def rows(self) -> DataFrame:
        table = self._spark.read.schema(_HEAVY_SCHEMA).parquet(self._heavy)
        return table.select("report_day", "name", "total_stay_time", "late_stay_time")

    def load(
        self,
        reports: DataFrame,
        first_day: dt.date | None = None,
        last_day: dt.date | None = None,
    ) -> None:
        """Load reports received from ``first_day`` through ``last_day`` and recompute the affected report days."""
        in_load_range = lit(True)
        if first_day is not None:
            reports = reports.filter(col("received_at") >= _midnight(first_day))
            in_load_range &= col("received_day") >= first_day
        if last_day is not None:
            reports = reports.filter(
                col("received_at") < _midnight(last_day, days_later=1)
            )
            in_load_range &= col("received_day") <= last_day

        group_keys = ["received_day", "report_day", "name"]
        dated_reports = filter_complete_reports(reports, self._segment).withColumn(
            "received_day", utc_date("received_at")
        )
        stays = deduplicate_reports(dated_reports, *group_keys, "stay_time")
        partial_totals = stays.groupBy(*group_keys).agg(
            F.sum("stay_time").alias("total_stay_time")
        )
        overwrite_partitions(
            partial_totals, self._received, ["received_day"], order=["report_day"]
        )

        received = self._spark.read.schema(_RECEIVED_SCHEMA).parquet(self._received)
        affected_days = received.filter(in_load_range).select("report_day").distinct()
        # Collects at most one value per calendar day; filtering on literals lets the scan skip all other days.
        day_values = [
            day
            for (day,) in affected_days.select(
                col("report_day").cast("string")
            ).collect()
        ]
        is_late = col("received_day") > col("report_day")
        totals = (
            received.filter(col("report_day").isin(day_values))
            .groupBy("report_day", "name")
            .agg(
                F.sum("total_stay_time").alias("total_stay_time"),
                F.sum(when(is_late, col("total_stay_time")).otherwise(0)).alias(
                    "late_stay_time"
                ),
            )
        )
        overwrite_day_partitions(
            filter_above_limit(totals, self._threshold),
            self._heavy,
            "report_day",
            affected_days,
        )


def daily_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find female users above two hours per day: backfill history, then load the last received day incrementally."""
    reports = read_table(spark, data_dir, "activity_reports")
    (last_day,) = reports.agg(
        coalesce(utc_date(F.max("received_at")), current_date())
    ).first()
    table = DailyHeavyUsers(spark, new_work_folder_path(spark, "daily-heavy-users"))
    table.load(reports, last_day=last_day - dt.timedelta(days=1))
    table.load(reports, first_day=last_day)
    return table.rows()


def measure_restatements(
    reports: DataFrame, *, segment: str = SEGMENT, threshold: int = HEAVY_MINUTES
) -> DataFrame:
    """Count users added to or removed from the daily heavy-user lists, grouped by report lateness in days."""
    days_late = greatest(datediff(utc_date("received_at"), "report_day"), lit(0)).alias(
        "days_late"
    )
    stays = deduplicate_reports(
        filter_complete_reports(reports, segment),
        *_USER_DAY_KEYS,
        days_late,
        "stay_time",
    )
    partial_totals = stays.groupBy(*_USER_DAY_KEYS, "days_late").agg(
        count("*").alias("reports"), F.sum("stay_time").alias("added")
    )
    total = col("total_stay_time")
    is_heavy = total > threshold
    was_heavy = total - col("added") > threshold
    cumulative_window = Window.partitionBy(*_USER_DAY_KEYS).orderBy("days_late")
    return (
        partial_totals.withColumn(
            "total_stay_time", F.sum("added").over(cumulative_window)
        )
        .groupBy("days_late")
        .agg(
            F.sum("reports").alias("reports"),
            count_if(is_heavy & ~was_heavy).alias("names_added"),
            count_if(was_heavy & ~is_heavy).alias("names_removed"),
        )
    )


def late_report_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late reports change the daily heavy-user lists, to help decide when a day is final."""
    return measure_restatements(read_table(spark, data_dir, "activity_reports"))


def find_streaks(totals: DataFrame, threshold: int = HEAVY_MINUTES) -> DataFrame:
    """Find each user's streaks of two or more consecutive days with a daily total above ``threshold``."""
    day_no = unix_date("report_day")
    runs = with_run_no(
        filter_above_limit(totals, threshold), ["name"], day_no, day_no, max_gap=1
    )
    streaks = runs.groupBy("name", "run_no").agg(
        F.min("report_day").alias("first_day"),
        F.max("report_day").alias("last_day"),
        count("*").cast("int").alias("streak_days"),
        F.sum("total_stay_time").alias("total_stay_time"),
    )
    return streaks.filter(col("streak_days") > 1).drop("run_no")


def heavy_day_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find female users who exceeded two hours on consecutive days."""
    return find_streaks(
        daily_totals(read_table(spark, data_dir, "activity_reports"), SEGMENT)
    )


def with_rolling_week_totals(totals: DataFrame) -> DataFrame:
    """Return each daily total with the user's rolling seven-day total and active-day count."""
    week_window = (
        Window.partitionBy("name")
        .orderBy(unix_date("report_day"))
        .rangeBetween(1 - _WEEK_DAYS, 0)
    )
    return totals.select(
        "name",
        "report_day",
        col("total_stay_time").alias("day_stay_time"),
        F.sum("total_stay_time").over(week_window).alias("week_stay_time"),
        count("*").over(week_window).cast("int").alias("active_days"),
    )


def rolling_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily and rolling seven-day time online for each female user."""
    return with_rolling_week_totals(
        daily_totals(read_table(spark, data_dir, "activity_reports"), SEGMENT)
    )


def top_users_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten female and top ten male users by time online."""
    totals = daily_totals(
        read_table(spark, data_dir, "activity_reports"), "female", "male"
    )
    return top_n_per_group(totals, ["report_day", "gender"], places=10)


def _candidate_crossing_seconds(stays: DataFrame, threshold: int) -> DataFrame:
    """Find seconds in which a user's daily total could first exceed ``threshold``, with the prior total and count.

    Pre-aggregating by second caps each user-day at 86,400 rows, regardless of the number of reports.
    """
    per_second = (
        deduplicate_reports(stays, *_USER_SECOND_KEYS, "stay_time")
        .groupBy(*_USER_SECOND_KEYS)
        .agg(
            F.sum("stay_time").alias("net"),
            F.sum(greatest("stay_time", lit(0))).alias("gain"),
            count("*").alias("reports"),
        )
    )
    cumulative_window = (
        Window.partitionBy(*_USER_DAY_KEYS)
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total_before = col("total_before")
    return (
        per_second.withColumns(
            {
                "total_before": F.sum("net").over(cumulative_window) - col("net"),
                "reports_before": F.sum("reports").over(cumulative_window)
                - col("reports"),
            }
        )
        .withColumn("peak_before", F.max(total_before).over(cumulative_window))
        .filter(
            (total_before + col("gain") > threshold) & (col("peak_before") <= threshold)
        )
        .select(*_USER_SECOND_KEYS, "total_before", "reports_before")
    )


def find_threshold_crossings(
    reports: DataFrame, *, segment: str = SEGMENT, threshold: int = HEAVY_MINUTES
) -> DataFrame:
    """Find the first report per user and day at which the running total exceeds ``threshold``.

    Only reports in the few candidate seconds are sorted individually. They are processed in chunks
    to avoid skew when a stuck clock gives many reports the same timestamp.
    """
    stays = filter_complete_reports(reports, segment).withColumn(
        "second", unix_seconds("reported_at")
    )
    candidates = materialize(
        _candidate_crossing_seconds(stays, threshold), "crossing-seconds"
    )
    candidate_reports = join_lookup(stays, candidates, _USER_SECOND_KEYS)
    with_prior_totals = with_preceding_aggregates(
        deduplicate_reports(
            candidate_reports, *candidates.columns, "reported_at", "stay_time"
        ),
        _USER_SECOND_KEYS,
        struct("reported_at", fixed_width_chunk("report_id")),
        ["report_id"],
        earlier_time=(F.sum, col("stay_time").cast("bigint")),
        earlier_reports=(F.sum, lit(1).cast("bigint")),
    ).fillna(0, ["earlier_time", "earlier_reports"])
    running_totals = with_prior_totals.select(
        *_USER_DAY_KEYS,
        "report_id",
        col("reported_at").alias("crossed_at"),
        (col("total_before") + col("earlier_time") + col("stay_time")).alias(
            "running_total"
        ),
        (col("reports_before") + col("earlier_reports") + 1).alias("reports_so_far"),
    )
    row_number = F.row_number().over(
        Window.partitionBy(*_USER_DAY_KEYS).orderBy("reports_so_far")
    )
    return (
        running_totals.filter(col("running_total") > threshold)
        .withColumn("nth", row_number)
        .filter("nth = 1")
        .drop("nth")
    )


def threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each female user first exceeded two hours on each day."""
    return find_threshold_crossings(read_table(spark, data_dir, "activity_reports"))
