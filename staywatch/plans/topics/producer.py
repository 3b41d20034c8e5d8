"""Publish activity reports to a topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staywatch.functions.lines import serialization_error_reason
from staywatch.operators.lookups import join_lookup, drop_hot_duplicates
from staywatch.operators.messages import activity_messages, assign_partition
from staywatch.operators.reports import get_latest_directory_entries
from staywatch.rules import ACTIVITY_TOPIC
from staywatch.sources.storage import materialize, new_work_folder_path
from staywatch.sources.tables import read_table
from staywatch.sources.topics import TopicFolder, Topics

MESSAGE_COLUMNS = ("topic", "partition_no", "msg_key", "msg_value")


def get_topic_partitions(topic_partitions: DataFrame, topic: str) -> list[int]:
    """Collect a topic's sorted partition numbers from broker metadata, which does not grow with data volume."""
    partitions = sorted(
        row.partition_no
        for row in topic_partitions.filter(col("topic") == topic).collect()
    )
    if not partitions:
        raise ValueError(f"topic {topic!r} has no partitions")
    return partitions


def publish_reports(
    reports: DataFrame,
    destination: Topics,
    topic: str,
    partitions: Sequence[int],
    rejected_path: str,
) -> None:
    """Publish deduplicated reports evenly across ``partitions``, using ``report_id`` as the message ID.

    Reports that would not deserialize to the same three fields are written to ``rejected_path`` instead. Valid
    reports are deduplicated by the destination, as part of a shuffle that it already requires.
    """
    fields = [col(field) for field in ("name", "gender", "stay_time")]
    validation_results = reports.select(
        "report_id", *fields, serialization_error_reason(*fields).alias("refusal")
    )
    validation_results.filter(col("refusal").isNotNull()).distinct().write.parquet(
        rejected_path
    )
    valid_reports = validation_results.filter(col("refusal").isNull())
    messages = activity_messages(
        valid_reports, topic, "report_id", assign_partition(partitions, "report_id")
    )
    destination.publish(messages, drop_copies=True)


def run_producer(
    reports: DataFrame,
    directory_entries: DataFrame,
    topic_partitions: DataFrame,
    destination: Topics,
    rejected_path: str,
    topic: str = ACTIVITY_TOPIC,
) -> None:
    """Enrich reports with the gender from the latest user directory entry, and publish each report once."""
    partitions = get_topic_partitions(topic_partitions, topic)
    gender_lookup = materialize(
        get_latest_directory_entries(directory_entries).select("name", "gender"),
        "directory",
    )
    stays = drop_hot_duplicates(
        reports.select("report_id", "name", "stay_time"), ["report_id"]
    )
    publish_reports(
        join_lookup(stays, gender_lookup, ["name"], "left"),
        destination,
        topic,
        partitions,
        rejected_path,
    )


def publish_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the activity reports and return the resulting messages, keyed by partition number."""
    work_dir = new_work_folder_path(spark, "producer")
    destination = TopicFolder(f"{work_dir}/topics")
    run_producer(
        read_table(spark, data_dir, "activity_reports"),
        read_table(spark, data_dir, "user_directory"),
        read_table(spark, data_dir, "topic_partitions"),
        destination,
        f"{work_dir}/refused",
    )
    return destination.published(spark).select(
        col("message_id").alias("report_id"), *MESSAGE_COLUMNS
    )
