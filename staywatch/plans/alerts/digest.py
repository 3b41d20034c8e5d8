"""Publish alerts computed from the archive to the alert topic and summarize them for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from staywatch.functions.times import utc_date
from staywatch.operators.messages import (
    alert_messages,
    deduplicate_records,
    filter_topics,
    parse_alerts,
)
from staywatch.plans.alerts.history import compute_historical_alerts
from staywatch.rules import ALERT_TOPIC
from staywatch.sources.storage import new_work_folder_path
from staywatch.sources.tables import read_table
from staywatch.sources.topics import TopicFolder


def summarize_daily_alerts(records: DataFrame, topic: str = ALERT_TOPIC) -> DataFrame:
    """Compute the alert count, peak total, and first and last arrival times per arrival date and name."""
    alerts = deduplicate_records(
        parse_alerts(filter_topics(records, topic)),
        "name",
        "total_stay_time",
        "arrived_at",
    )
    return alerts.groupBy(utc_date("arrived_at").alias("alert_day"), "name").agg(
        count("*").alias("alerts"),
        F.max("total_stay_time").alias("peak_total"),
        F.min("arrived_at").alias("first_at"),
        F.max("arrived_at").alias("last_at"),
    )


def alert_topic_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily per-user digest of the alert topic."""
    return summarize_daily_alerts(read_table(spark, data_dir, "topic_records"))


def publish_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish alerts computed from the archive in one batch and return the messages read back from the topic."""
    destination = TopicFolder(new_work_folder_path(spark, "alert-topic"))
    destination.publish(
        alert_messages(
            compute_historical_alerts(read_table(spark, data_dir, "topic_records"))
        )
    )
    return destination.read(spark).select("topic", "msg_key", "msg_value", "sent_at")
