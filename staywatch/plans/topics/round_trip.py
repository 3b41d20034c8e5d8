"""Run the producer and consumer end to end to verify that activity data round-trips through a topic."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from staywatch.functions.lines import serialization_error_reason
from staywatch.operators.activity import parse_activity
from staywatch.operators.lookups import drop_hot_duplicates
from staywatch.operators.messages import activity_messages, decode_records
from staywatch.operators.offsets import end_offsets
from staywatch.operators.reports import deduplicate_reports
from staywatch.plans.topics.consumer import GroupPositions
from staywatch.plans.topics.producer import MESSAGE_COLUMNS, publish_reports
from staywatch.rules import ACTIVITY_TOPIC, CONSUMER_GROUP
from staywatch.sources.storage import new_work_folder_path
from staywatch.sources.tables import read_table
from staywatch.sources.topics import TopicFolder

_TOPIC = "round_trip"
_PARTITIONS = 4


class RoundTripResult(NamedTuple):
    """The consumed activity rows, the stored topic and the committed offsets from which a consumer would resume."""

    activity: DataFrame
    topics: TopicFolder
    positions: GroupPositions


def run_round_trip(
    reports: DataFrame,
    work_dir: str,
    topic: str = _TOPIC,
    partitions: int = _PARTITIONS,
) -> RoundTripResult:
    """Publish reports to a new topic under ``work_dir``, consume it from the beginning and commit the offsets."""
    spark = reports.sparkSession
    topics = TopicFolder(f"{work_dir}/topics")
    positions = GroupPositions(spark, f"{work_dir}/positions")
    publish_reports(
        drop_hot_duplicates(reports, ["report_id"]),
        topics,
        topic,
        range(partitions),
        f"{work_dir}/refused",
    )

    records = topics.read(spark, topic)
    positions.upsert(end_offsets(records).withColumn("group_name", lit(CONSUMER_GROUP)))
    activity = parse_activity(
        decode_records(records).withColumnRenamed("value_text", "line_text")
    )
    return RoundTripResult(
        activity.select(
            "partition_no", "msg_offset", "key_number", "name", "gender", "stay_time"
        ),
        topics,
        positions,
    )


def topic_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the activity reports through a new four-partition topic and return the consumed rows."""
    return run_round_trip(
        read_table(spark, data_dir, "activity_reports"),
        new_work_folder_path(spark, "round-trip"),
    ).activity


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize valid reports as messages, assigned round-robin to four partitions by ``report_id``."""
    reports = deduplicate_reports(
        read_table(spark, data_dir, "activity_reports"), "name", "gender", "stay_time"
    )
    valid_reports = reports.filter(
        serialization_error_reason(
            col("name"), col("gender"), col("stay_time")
        ).isNull()
    )
    round_robin_partition = pmod("report_id", lit(_PARTITIONS)).cast("int")
    messages = activity_messages(
        valid_reports, ACTIVITY_TOPIC, "report_id", round_robin_partition
    )
    return messages.select(col("message_id").alias("report_id"), *MESSAGE_COLUMNS)
