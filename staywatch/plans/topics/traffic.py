"""Synthetic traffic for load testing a topic and the alert job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, conv, floor, lit, md5, substring, when

from staywatch.functions.lines import serialization_error_reason
from staywatch.operators.messages import activity_messages
from staywatch.operators.ordered import fixed_width_chunk, with_row_index
from staywatch.operators.reports import get_latest_directory_entries
from staywatch.plans.topics.producer import MESSAGE_COLUMNS
from staywatch.rules import ACTIVITY_TOPIC
from staywatch.sources.storage import materialize, new_work_folder_path
from staywatch.sources.tables import read_table
from staywatch.sources.topics import TopicFolder

# Default workload: 27 users (kafka1 to kafka27, the first 9 male), in bursts of 10,000 messages
# per partition. Each burst starts at round-robin offset 314, and stay times are 0, 1 or 2.
SAMPLE_NAME = "kafka"
SAMPLE_USERS = 27
SAMPLE_MALES = 9
BURST_SIZE = 10_000
FIRST_PLACE = 314
STAY_TIMES = 3
SEED = 42


def sample_roster(spark: SparkSession) -> DataFrame:
    """Return the default workload's users, with their round-robin position in ``place``."""
    position = col("id")
    return spark.range(SAMPLE_USERS).select(
        position.alias("place"),
        concat(lit(SAMPLE_NAME), position + 1).alias("name"),
        when(position < SAMPLE_MALES, "male").otherwise("female").alias("gender"),
    )


def directory_roster(entries: DataFrame) -> DataFrame:
    """Return directory users whose name and gender can be serialized to a line, indexed in ``entry_id`` order."""
    users = get_latest_directory_entries(entries).filter(
        serialization_error_reason(col("name"), col("gender"), lit(0)).isNull()
    )
    return with_row_index(
        users, [], fixed_width_chunk("entry_id"), ["entry_id"], "place"
    ).select("place", "name", "gender")


def generate_stays_from_ids(
    message_ids: DataFrame,
    roster: DataFrame,
    partitions: int,
    burst_size: int,
    seed: int,
) -> DataFrame:
    """Generate one stay per ``message_id`` in a batch or streaming DataFrame.

    Stay times are derived from a hash of the seed and the ID, so task retries produce the same rows.
    """
    message_id = col("message_id")
    user_count = max(roster.count(), 1)
    id_hash = conv(
        substring(md5(concat(lit(f"{seed}:"), message_id)), 1, 8), 16, 10
    ).cast("bigint")
    assignments = message_ids.select(
        message_id,
        (floor(message_id / burst_size) % partitions).cast("int").alias("partition_no"),
        ((message_id % burst_size + FIRST_PLACE) % user_count).alias("place"),
        (id_hash % STAY_TIMES).cast("int").alias("stay_time"),
    )
    return assignments.join(roster, "place").select(
        message_id, "partition_no", "name", "gender", "stay_time"
    )


def generate_traffic(
    roster: DataFrame,
    partitions: int,
    *,
    burst_size: int | None = BURST_SIZE,
    bursts: int = 1,
    seed: int = SEED,
) -> DataFrame:
    """Generate bursts of short stays for each partition, assigning the roster's users round-robin.

    If ``burst_size`` is None, each burst contains one message per user.
    """
    roster = materialize(roster, "roster")
    messages_per_burst = burst_size or max(roster.count(), 1)
    message_ids = roster.sparkSession.range(
        bursts * partitions * messages_per_burst
    ).toDF("message_id")
    return generate_stays_from_ids(
        message_ids, roster, partitions, messages_per_burst, seed
    )


def traffic_to_messages(traffic: DataFrame, topic: str = ACTIVITY_TOPIC) -> DataFrame:
    """Convert each generated stay to a message for its assigned partition, keyed by partition number."""
    return activity_messages(traffic, topic, "message_id", col("partition_no"))


def generate_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a workload in which every directory user sends ten messages to each of four partitions."""
    roster = directory_roster(read_table(spark, data_dir, "user_directory"))
    return generate_traffic(roster, partitions=4, burst_size=None, bursts=10)


def publish_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``generate_activity`` workload and read the messages back from the topic."""
    destination = TopicFolder(new_work_folder_path(spark, "traffic"))
    destination.publish(traffic_to_messages(generate_activity(spark, data_dir)))
    return destination.published(spark).select("message_id", *MESSAGE_COLUMNS)
