"""Tests for the summary by day and gender: edge cases and shuffle volume. All reports are synthetic."""

from __future__ import annotations

from pyspark.sql.functions import col, lit, timestamp_seconds, when, xxhash64

from staywatch.plans.usage.segments import summarize_segments
from staywatch.session import settings
from tests.tables import nth_day, make_df, collect_sorted_rows

MAX_INT32 = 2**31 - 1


def count_shuffled_rows(plan) -> int:
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_nulls_and_duplicate_ids_are_counted_consistently_at_every_grouping_level(
    spark,
):
    reports = [
        (1, "ann", "female", MAX_INT32, 0, 0),
        (1, "ann", "female", MAX_INT32, 0, 0),
        (1, "bea", "female", MAX_INT32, 0, 0),
        (2, "ann", None, None, 0, 0),
        (None, "ann", "female", -4, 86400, 0),
        (3, "", None, 7, 86400, 0),
        (4, None, "male", 9, 0, 0),
        (5, "cy", "male", 9, None, 0),
    ]
    assert collect_sorted_rows(
        summarize_segments(make_df(spark, "activity_reports", reports))
    ) == [
        ("all", None, None, 5, 3, 2 * MAX_INT32 + 3),
        ("day", nth_day(0), None, 3, 2, 2 * MAX_INT32),
        ("day", nth_day(1), None, 2, 2, 3),
        ("day_gender", nth_day(0), None, 1, 1, 0),
        ("day_gender", nth_day(0), "female", 2, 2, 2 * MAX_INT32),
        ("day_gender", nth_day(1), None, 1, 1, 7),
        ("day_gender", nth_day(1), "female", 1, 1, -4),
        ("gender", None, None, 2, 2, 7),
        ("gender", None, "female", 3, 2, 2 * MAX_INT32 - 4),
    ]
    for invalid_reports in ([], reports[-2:]):
        assert (
            summarize_segments(
                make_df(spark, "activity_reports", invalid_reports)
            ).collect()
            == []
        )


def test_only_deduplication_shuffles_one_row_per_report(spark):
    id_col = col("id")
    reports = spark.range(0, 16_000, 1, 4).select(
        xxhash64(id_col).alias("report_id"),
        when(id_col % 5 == 0, "guest")
        .otherwise((id_col % 500).cast("string"))
        .alias("name"),
        lit("female").alias("gender"),
        lit(1).alias("stay_time"),
        timestamp_seconds(id_col * 20).alias("reported_at"),
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        summary = summarize_segments(reports)
        assert ("all", None, None, 16_000, 401, 16_000) in summary.collect()
        assert (
            count_shuffled_rows(summary._jdf.queryExecution().executedPlan())
            < 1.4 * 16_000
        )
