"""Intermediate results of the alert job on the topic archive, for tracing an alert to its cause."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staywatch.operators.messages import (
    archived_stays,
    deduplicate_records,
    filter_topics,
    payload_text,
)
from staywatch.operators.windows import window_totals
from staywatch.plans.alerts.history import compute_historical_alerts
from staywatch.rules import ACTIVITY_TOPICS, SEGMENT, SlidingWindow
from staywatch.sources.tables import read_table


def payload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload text of each activity message, valid or not. Message keys do not affect alerts."""
    records = filter_topics(
        read_table(spark, data_dir, "topic_records"), ACTIVITY_TOPICS
    )
    return deduplicate_records(payload_text(records), "line_text")


def sliding_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each female user's total per 30-second arrival-time window, before applying the threshold."""
    window = SlidingWindow()
    stays = archived_stays(
        read_table(spark, data_dir, "topic_records"),
        SEGMENT,
        "arrived_at",
        seconds=window.slide,
    )
    return window_totals(stays, "arrived_at", window)


def over_window_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window totals that exceed 90% of the window length."""
    return compute_historical_alerts(read_table(spark, data_dir, "topic_records"))
