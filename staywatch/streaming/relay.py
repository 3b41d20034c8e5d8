"""Relay topics to a topic keyed by user, so that a single consumer sees all of a user's messages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from staywatch.functions.lines import name_field
from staywatch.operators.messages import RECORD_KEYS
from staywatch.plans.topics.consumer import (
    GroupPositions,
    Reading,
    import_positions,
    plan_topic_reads,
)
from staywatch.rules import ACTIVITY_TOPICS, CONSUMER_GROUP, USER_PARTITIONS, USER_TOPIC
from staywatch.sources.storage import new_work_folder_path
from staywatch.sources.topics import TopicFolder, Topics, topic_archive
from staywatch.streaming.group_reader import GroupReader, records_per_batch
from staywatch.streaming.runs import await_and_check_late_rows

# Header schema of a relayed message: its source topic, partition and offset, and its relay batch number.
ORIGIN_HEADERS = "topic string, partition_no int, msg_offset bigint, batch_no bigint"


def rekey_by_user(
    records: DataFrame, topic: str, partitions: int, batch_no: int
) -> DataFrame:
    """Convert each record to an outgoing message keyed by the bytes before the first comma in its value.

    Messages are hash-partitioned by key. Records with a null value get a null key and are distributed evenly. The
    message ID is the source offset, so publishing in order preserves the order within each source partition.
    """
    key = name_field(col("msg_value").cast("string")).cast("binary")
    partition_hash = when(key.isNull(), xxhash64(*RECORD_KEYS)).otherwise(xxhash64(key))
    return records.select(
        col("msg_offset").alias("message_id"),
        lit(topic).alias("topic"),
        pmod(partition_hash, lit(partitions)).cast("int").alias("partition_no"),
        key.alias("msg_key"),
        "msg_value",
        "sent_at",
        struct(*RECORD_KEYS, lit(batch_no).cast("bigint").alias("batch_no")).alias(
            "headers"
        ),
    )


@dataclass(frozen=True)
class _UserTopicSink:
    spark: SparkSession
    destination: Topics
    topic: str
    partitions: int

    def holds(self, label: str) -> bool:
        return self.destination.holds(self.spark, label)

    def write(self, records: DataFrame, batch_no: int, label: str) -> None:
        messages = rekey_by_user(records, self.topic, self.partitions, batch_no)
        self.destination.publish_in_order(messages, label, drop_copies=True)


def start_relay(
    spark: SparkSession,
    source: Topics,
    destination: Topics,
    positions: GroupPositions,
    ledger_path: str,
    *,
    topics: str = ACTIVITY_TOPICS,
    group: str = CONSUMER_GROUP,
    user_topic: str = USER_TOPIC,
    partitions: int = USER_PARTITIONS,
    every_seconds: int | None = 1,
    max_records: int | None = None,
    planned: Sequence[Reading] = (),
) -> StreamingQuery:
    """Relay all records, including malformed ones, from the group's committed offsets in ``GroupReader`` batches.

    Delivery is exactly-once to a directory and at-least-once to brokers: a batch is resent if the job stopped while sending
    it. Consumers can detect the duplicates by their ``ORIGIN_HEADERS``. For ``planned``, see ``GroupReader.start``.
    """
    sink = _UserTopicSink(spark, destination, user_topic, partitions)
    options = {"topics": topics, "group": group, "max_records": max_records}
    return GroupReader(spark, source, positions, sink, ledger_path, **options).start(
        every_seconds, planned
    )


def read_relayed(spark: SparkSession, destination: TopicFolder) -> DataFrame:
    """Return each relayed message with its source and destination partition and offset."""
    return destination.published(spark, ORIGIN_HEADERS).select(
        *(f"headers.{column}" for column in RECORD_KEYS),
        "msg_value",
        col("msg_key").alias("new_key"),
        col("partition_no").alias("new_partition"),
        col("msg_offset").alias("new_offset"),
        "headers.batch_no",
    )


def stream_rekey_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the consumer group's unread activity to a topic keyed by user, a quarter of the backlog per batch."""
    source = topic_archive(data_dir)
    positions = import_positions(spark, data_dir)
    read_plans = plan_topic_reads(
        spark, source, ACTIVITY_TOPICS, positions.of(CONSUMER_GROUP, ACTIVITY_TOPICS)
    )
    batch_size = records_per_batch(spark, read_plans, batches=4)
    destination = TopicFolder(new_work_folder_path(spark, "user-topic"))
    ledger_path = new_work_folder_path(spark, "relay-ledger")
    options = {"every_seconds": None, "max_records": batch_size, "planned": read_plans}
    await_and_check_late_rows(
        start_relay(spark, source, destination, positions, ledger_path, **options)
    )
    return read_relayed(spark, destination)
