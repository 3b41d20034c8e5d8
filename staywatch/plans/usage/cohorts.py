"""Daily user retention, with cohorts defined by first active day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, desc

from staywatch.operators.reports import daily_totals
from staywatch.rules import SEGMENT
from staywatch.sources.tables import read_table


def compute_cohort_retention(reports: DataFrame, segment: str = SEGMENT) -> DataFrame:
    """Compute retention for each cohort and UTC day on which a member ended a stay of positive duration.

    A user is retained through their last active day. A reverse cumulative sum of churned users gives the
    retained count without generating rows for each user's inactive days.
    """
    user_days = daily_totals(reports.filter(col("stay_time") > 0), segment)
    user_window = Window.partitionBy("name")
    member_days = user_days.withColumns(
        {
            "cohort_day": F.min("report_day").over(user_window),
            "last_day": F.max("report_day").over(user_window),
        }
    )
    cohorts = member_days.groupBy(
        "cohort_day", datediff("report_day", "cohort_day").alias("day_no")
    ).agg(
        count("*").alias("active_users"),
        count_if(col("report_day") == col("last_day")).alias("leaving_users"),
        F.sum("total_stay_time").alias("total_stay_time"),
    )
    cohort_window = Window.partitionBy("cohort_day")
    cohort_users = F.sum("leaving_users").over(cohort_window)
    return cohorts.select(
        "cohort_day",
        "day_no",
        cohort_users.alias("cohort_users"),
        "active_users",
        F.sum("leaving_users")
        .over(cohort_window.orderBy(desc("day_no")))
        .alias("remaining_users"),
        "total_stay_time",
        (col("active_users") / cohort_users).alias("active_share"),
    )


def returning_user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and time online for daily cohorts of female users."""
    return compute_cohort_retention(read_table(spark, data_dir, "activity_reports"))
