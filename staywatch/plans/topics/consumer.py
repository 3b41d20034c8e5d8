"""Consume a topic from a consumer group's committed offsets and commit its progress."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from staywatch.operators.lookups import drop_hot_duplicates
from staywatch.operators.messages import (
    PARTITION_KEYS,
    RECORD_KEYS,
    decode_records,
    deduplicate_records,
    filter_topics,
    count_distinct_records,
    parse_topic_names,
    with_dump_line,
)
from staywatch.operators.offsets import (
    GROUP_PARTITION_KEYS,
    below_offsets,
    latest_committed_offsets,
    end_offsets,
    matches_topic_condition,
    lookup_by_partition,
)
from staywatch.operators.sizing import (
    override_shuffle_partitions,
    estimate_shuffle_partitions,
)
from staywatch.rules import ACTIVITY_TOPIC, CONSUMER_GROUP
from staywatch.sources.saved import SavedTables
from staywatch.sources.storage import new_work_folder_path
from staywatch.sources.tables import read_table, create_local_table
from staywatch.sources.text import write_lines
from staywatch.sources.topics import Topics, topic_archive

_POSITIONS_SCHEMA = (
    "group_name string, topic string, partition_no int, next_offset bigint"
)


class GroupPositions:
    """Persistent table of committed offsets, with one row per consumer group, topic and partition."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._saved = SavedTables(spark, path)

    def rows(self) -> DataFrame:
        return self._saved.latest("positions", _POSITIONS_SCHEMA)

    def of(self, group: str, topics: str) -> DataFrame:
        """Return the group's committed ``next_offset``, if any, for each partition of the comma-separated ``topics``."""
        return filter_topics(
            self.rows().filter(col("group_name") == group), topics
        ).drop("group_name")

    def upsert(self, positions: DataFrame) -> None:
        """Atomically upsert ``positions``. A null ``next_offset`` deletes the matching row."""
        updates = positions.select(*GROUP_PARTITION_KEYS, "next_offset")
        merged = (
            self.rows()
            .join(updates, list(GROUP_PARTITION_KEYS), "left_anti")
            .unionByName(updates.dropna())
        )
        with self._saved.commit() as version_dir:
            merged.write.parquet(f"{version_dir}/positions")
        self._saved.drop_superseded()

    def move(self, group: str, offsets: Mapping[tuple[str, int], int | None]) -> None:
        """Commit a group's offsets, keyed by topic and partition number. A value of None deletes the offset."""
        rows = (
            {
                "group_name": group,
                "topic": topic,
                "partition_no": partition,
                "next_offset": offset,
            }
            for (topic, partition), offset in offsets.items()
        )
        self.upsert(create_local_table(self._saved.spark, rows, _POSITIONS_SCHEMA))

    def import_commits(self, commits: DataFrame) -> None:
        """Import the latest committed offsets from a commit log."""
        self.upsert(latest_committed_offsets(commits))


@dataclass(frozen=True)
class Reading:
    """Offset ranges to read from a topic, keyed by partition number. Later records are left for the next run."""

    source: Topics
    topic: str
    positions: dict[int, int]
    ends: dict[int, int]

    @property
    def starts(self) -> dict[int, int | None]:
        """Start offset per partition, or None (earliest) if its committed offset is missing or past the log end."""
        in_range = {
            partition: offset
            for partition, offset in self.positions.items()
            if offset <= self.ends.get(partition, offset)
        }
        return {
            partition: in_range.get(partition)
            for partition in sorted(self.ends.keys() | self.positions.keys())
        }

    @property
    def checked_starts(self) -> dict[int, int | None]:
        """Start offsets of the non-empty partitions, which have been validated against their end offsets."""
        return {
            partition: start
            for partition, start in self.starts.items()
            if partition in self.ends
        }

    def records(self, spark: SparkSession, *other_plans: Reading) -> DataFrame:
        """Return the unread records of this plan and any ``other_plans`` on the same source, so they can share a scan.

        Offset ranges are passed as literals so that the filters can be pushed down to the source.
        """
        starts = {plan.topic: plan.checked_starts for plan in (self, *other_plans)}
        ends = {plan.topic: plan.ends for plan in (self, *other_plans)}
        return self.source.read_from(spark, starts).filter(
            matches_topic_condition(below_offsets, ends)
        )

    def moves(self, spark: SparkSession) -> DataFrame:
        """Return ``previous_offset`` and ``next_offset`` per partition. Empty partitions keep their offset."""
        rows = (
            {
                "topic": self.topic,
                "partition_no": partition,
                "previous_offset": self.positions.get(partition),
                "next_offset": end,
            }
            for partition, end in (self.positions | self.ends).items()
        )
        return create_local_table(
            spark,
            rows,
            "topic string, partition_no int, previous_offset bigint, next_offset bigint",
        )


def plan_topic_reads(
    spark: SparkSession,
    source: Topics,
    topics: str,
    positions: DataFrame,
    cached_plans: Sequence[Reading] = (),
) -> Sequence[Reading]:
    """Plan a read from ``positions`` for each of the comma-separated ``topics``, with a single end offset lookup.

    ``cached_plans`` are reused if they were built from the same positions. The driver holds two offsets per partition.
    """
    committed = {topic: {} for topic in parse_topic_names(topics)}
    for topic, partition, offset in (
        filter_topics(positions, topics)
        .select(*PARTITION_KEYS, "next_offset")
        .dropna()
        .collect()
    ):
        committed[topic][partition] = offset
    if committed == {plan.topic: plan.positions for plan in cached_plans}:
        return cached_plans
    ends = source.log_ends(spark, committed)
    return [
        Reading(source, topic, committed[topic], ends[topic]) for topic in committed
    ]


def plan_topic_read(
    spark: SparkSession, source: Topics, topic: str, positions: DataFrame
) -> Reading:
    """Plan a read from ``positions`` for a single topic."""
    (plan,) = plan_topic_reads(spark, source, topic, positions)
    return plan


def _decode_messages(records: DataFrame, skip_bad_keys: bool) -> DataFrame:
    return decode_records(records, skip_bad_keys=skip_bad_keys).select(
        *RECORD_KEYS, "key_number", "value_text"
    )


def deduplicate_and_sort_messages(
    records: DataFrame, skip_bad_keys: bool = False
) -> DataFrame:
    """Deduplicate records and sort them into log order with a single range shuffle, then decode them.

    A hot topic partition spans multiple ranges. Decoding runs last so that range sampling does not repeat it.
    """
    range_partitioned = records.select(
        *RECORD_KEYS, "msg_key", "msg_value"
    ).repartitionByRange(*RECORD_KEYS)
    return _decode_messages(
        range_partitioned.distinct().sortWithinPartitions(*RECORD_KEYS), skip_bad_keys
    )


def dump_records(
    records: DataFrame,
    output_dir: str,
    *,
    skip_bad_keys: bool = False,
    may_repeat: bool = True,
) -> DataFrame:
    """Write one line per record as text, and return the decoded messages with their ``dump_line``.

    Read in filename order, the files list each partition in offset order. The returned DataFrame is lazy, so it
    costs nothing unless used. The number of tasks, and therefore output files, scales with the input size.
    """
    pre_deduplicated = (
        drop_hot_duplicates(records, RECORD_KEYS) if may_repeat else records
    )
    num_partitions = estimate_shuffle_partitions(
        records.select(*RECORD_KEYS, "msg_key", "msg_value")
    )
    with override_shuffle_partitions(records.sparkSession, num_partitions):
        write_lines(
            with_dump_line(
                deduplicate_and_sort_messages(pre_deduplicated, skip_bad_keys)
            ),
            "dump_line",
            output_dir,
        )
    # The result is evaluated after the shuffle override ends, so it needs an explicit partition count.
    repartitioned = (
        pre_deduplicated.repartition(num_partitions, *RECORD_KEYS)
        if num_partitions
        else records
    )
    return with_dump_line(_decode_messages(repartitioned, skip_bad_keys).distinct())


def run_consumer(
    spark: SparkSession,
    source: Topics,
    positions: GroupPositions,
    dump_path: str,
    *,
    topic: str = ACTIVITY_TOPIC,
    group: str = CONSUMER_GROUP,
    skip_bad_keys: bool = False,
) -> DataFrame:
    """Dump a consumer group's unread records, then commit its offsets and return the messages."""
    plan = plan_topic_read(spark, source, topic, positions.of(group, topic))
    records = plan.records(spark)
    messages = dump_records(
        records, dump_path, skip_bad_keys=skip_bad_keys, may_repeat=source.may_repeat
    )
    positions.upsert(plan.moves(spark).withColumn("group_name", lit(group)))
    return messages


def advance_positions(
    spark: SparkSession,
    source: Topics,
    positions: GroupPositions,
    *,
    topic: str = ACTIVITY_TOPIC,
    group: str = CONSUMER_GROUP,
) -> DataFrame:
    """Count a group's unread records per partition, and commit the end offsets only after counting succeeds."""
    plan = plan_topic_read(spark, source, topic, positions.of(group, topic))
    record_counts = dict(
        count_distinct_records(plan.records(spark))
        .groupBy("partition_no")
        .agg(F.sum("records"))
        .collect()
    )
    offset_updates = plan.moves(spark)
    positions.upsert(offset_updates.withColumn("group_name", lit(group)))
    return offset_updates.withColumn(
        "records_read", coalesce(lookup_by_partition(record_counts), lit(0))
    )


def import_positions(spark: SparkSession, data_dir: str) -> GroupPositions:
    """Create a positions table from the latest committed offsets in ``data_dir``."""
    positions = GroupPositions(spark, new_work_folder_path(spark, "positions"))
    positions.import_commits(read_table(spark, data_dir, "offset_commits"))
    return positions


def consume_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the group's unread activity messages and return them decoded, with their dump lines."""
    positions = import_positions(spark, data_dir)
    return run_consumer(
        spark,
        topic_archive(data_dir),
        positions,
        new_work_folder_path(spark, "dump"),
        skip_bad_keys=True,
    )


def commit_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the consumer group to the log end and return each partition's previous and new offsets."""
    return advance_positions(
        spark, topic_archive(data_dir), import_positions(spark, data_dir)
    )


def topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumer group's unread raw records without committing offsets."""
    commits = read_table(spark, data_dir, "offset_commits").filter(
        (col("group_name") == CONSUMER_GROUP) & (col("topic") == ACTIVITY_TOPIC)
    )
    plan = plan_topic_read(
        spark,
        topic_archive(data_dir),
        ACTIVITY_TOPIC,
        latest_committed_offsets(commits),
    )
    return plan.records(spark).distinct()


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and deduplicate the records of all topics, skipping those with a malformed key."""
    decoded = decode_records(topic_archive(data_dir).read(spark), skip_bad_keys=True)
    return deduplicate_records(decoded, "key_number", "value_text")


def message_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dump lines for all topics, skipping records with a malformed key."""
    messages = dump_records(
        topic_archive(data_dir).read(spark),
        new_work_folder_path(spark, "dump"),
        skip_bad_keys=True,
    )
    return messages.select(*RECORD_KEYS, "dump_line")


def next_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next offset to read in each partition after consuming the whole archive."""
    return end_offsets(topic_archive(data_dir).read(spark))
