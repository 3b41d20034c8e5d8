"""Restore archived records into new topics and migrate every consumer group's offsets."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, collect_list, sort_array, when

from staywatch.operators.lookups import drop_hot_duplicates
from staywatch.operators.messages import (
    PARTITION_KEYS,
    RECORD_KEYS,
    deduplicate_records,
)
from staywatch.operators.offsets import (
    GROUP_PARTITION_KEYS,
    latest_committed_offsets,
    end_offsets,
)
from staywatch.operators.ordered import with_count_below
from staywatch.operators.sizing import (
    override_shuffle_partitions,
    estimate_shuffle_partitions,
)
from staywatch.plans.topics.consumer import GroupPositions
from staywatch.sources.saved import SavedTables
from staywatch.sources.storage import materialize, new_work_folder_path
from staywatch.sources.tables import read_tables
from staywatch.sources.topics import TopicFolder, Topics

_LEDGER_STEP = "restore"
_CONTENT_COLUMNS = ("msg_key", "msg_value", "sent_at")


def translate_positions(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Map the latest committed offsets onto contiguous, zero-based logs. Offsets past the log end reset to 0."""
    # Repartition first, or each scan task would hold all of its files' offsets in memory just to drop a few duplicates.
    repartitioned = drop_hot_duplicates(
        records.select(*RECORD_KEYS), RECORD_KEYS
    ).repartition(*RECORD_KEYS)
    offsets = materialize(deduplicate_records(repartitioned), "archived-offsets")
    log_end_offsets = end_offsets(offsets).withColumnRenamed("next_offset", "end")
    committed = (
        latest_committed_offsets(commits)
        .dropna()
        .join(log_end_offsets, list(PARTITION_KEYS), "left")
    )
    with_counts = with_count_below(
        committed, "next_offset", offsets, "msg_offset", PARTITION_KEYS, "below"
    )
    new_offset = when(col("next_offset") <= col("end"), col("below")).otherwise(0)
    return with_counts.select(*GROUP_PARTITION_KEYS, new_offset.alias("next_offset"))


def run_restore(
    records: DataFrame,
    commits: DataFrame,
    destination: Topics,
    positions: GroupPositions,
    ledger_path: str,
) -> None:
    """Publish deduplicated records to empty topics, preserving partition and order, then commit the translated offsets.

    The ledger records completion, so a rerun neither republishes records nor rewinds consumers. Translated offsets
    are valid only for logs that start at 0, so previously used topics are rejected. Writes to a folder are atomic,
    so an interrupted run can be retried. On brokers, the topics must be recreated before retrying.
    """
    spark = records.sparkSession
    label = f"{_LEDGER_STEP}-{hashlib.sha256(ledger_path.encode()).hexdigest()}"
    ledger = SavedTables(spark, ledger_path)
    if ledger.has(_LEDGER_STEP):
        return
    if not destination.holds(spark, label):
        topics = sorted(
            topic for (topic,) in records.select("topic").distinct().collect()
        )
        if not destination.are_unused(spark, topics):
            raise ValueError(
                f"the destination already holds records in one of the topics {topics}"
            )
        archived = drop_hot_duplicates(
            records.select(*RECORD_KEYS, *_CONTENT_COLUMNS), RECORD_KEYS
        )
        destination.publish_in_order(
            archived.withColumnRenamed("msg_offset", "message_id"),
            label,
            drop_copies=True,
        )
    with ledger.commit(_LEDGER_STEP), override_shuffle_partitions(
        spark, estimate_shuffle_partitions(records.select(*RECORD_KEYS))
    ):
        positions.upsert(translate_positions(records, commits))


def restore_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archive and return each record with its new offset and the consumer groups that resume from it."""
    work_dir = new_work_folder_path(spark, "restore")
    destination = TopicFolder(f"{work_dir}/topics")
    positions = GroupPositions(spark, f"{work_dir}/positions")
    records, commits = read_tables(spark, data_dir, "topic_records", "offset_commits")
    run_restore(records, commits, destination, positions, f"{work_dir}/ledger")
    groups_by_offset = (
        positions.rows()
        .groupBy(*PARTITION_KEYS, col("next_offset").alias("new_offset"))
        .agg(sort_array(collect_list("group_name")).alias("groups"))
    )
    restored = destination.published(spark).withColumnRenamed(
        "msg_offset", "new_offset"
    )
    return restored.join(
        groups_by_offset, [*PARTITION_KEYS, "new_offset"], "left"
    ).select(
        *PARTITION_KEYS,
        col("message_id").alias("msg_offset"),
        "new_offset",
        *_CONTENT_COLUMNS,
        coalesce("groups", array().cast("array<string>")).alias("resuming_groups"),
    )
