"""Production streaming consumer: dumps each micro-batch of a topic, then commits the consumer group's offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from staywatch.operators.lookups import join_lookup
from staywatch.operators.messages import PARTITION_KEYS, RECORD_KEYS, with_dump_line
from staywatch.plans.topics.consumer import (
    GroupPositions,
    import_positions,
    deduplicate_and_sort_messages,
    plan_topic_reads,
)
from staywatch.rules import ACTIVITY_TOPIC, CONSUMER_GROUP
from staywatch.sources.saved import SavedTables
from staywatch.sources.storage import new_work_folder_path
from staywatch.sources.text import write_lines
from staywatch.sources.topics import Topics, topic_archive
from staywatch.streaming.group_reader import GroupReader, records_per_batch
from staywatch.streaming.runs import await_and_check_late_rows

_DUMPED_SCHEMA = "topic string, partition_no int, msg_offset bigint, key_number int, value_text string, batch_no bigint"


class BatchDumps:
    """Sink that writes one commit per micro-batch, with its ``lines`` as text and its ``messages`` as a table."""

    def __init__(
        self, spark: SparkSession, path: str, skip_bad_keys: bool = False
    ) -> None:
        self._saved = SavedTables(spark, path)
        self._skip_bad_keys = skip_bad_keys

    def messages(self) -> DataFrame:
        return with_dump_line(self._saved.read("messages", _DUMPED_SCHEMA))

    def holds(self, label: str) -> bool:
        return self._saved.has(label)

    def write(self, records: DataFrame, batch_no: int, label: str) -> None:
        messages = deduplicate_and_sort_messages(records, self._skip_bad_keys).persist()
        try:
            with self._saved.commit(label) as commit_dir:
                write_lines(
                    with_dump_line(messages), "dump_line", f"{commit_dir}/lines"
                )
                messages.withColumn(
                    "batch_no", lit(batch_no).cast("bigint")
                ).write.parquet(f"{commit_dir}/messages")
        finally:
            messages.unpersist()


def start_consumer(
    spark: SparkSession,
    source: Topics,
    positions: GroupPositions,
    dump_path: str,
    *,
    topic: str = ACTIVITY_TOPIC,
    group: str = CONSUMER_GROUP,
    every_seconds: int | None = 1,
    max_records: int | None = None,
    skip_bad_keys: bool = False,
) -> StreamingQuery:
    """Consume a topic from the group's offsets until stopped or, without ``every_seconds``, until caught up.

    ``GroupReader`` handles the batching. The committed offsets also advance past skipped records.
    """
    sink = BatchDumps(spark, dump_path, skip_bad_keys)
    ledger_path = f"{dump_path}/_ledger"
    reader = GroupReader(
        spark,
        source,
        positions,
        sink,
        ledger_path,
        topics=topic,
        group=group,
        max_records=max_records,
    )
    return reader.start(every_seconds)


def stream_consume_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume a quarter of the backlog per micro-batch and return the dumped lines with the final committed offsets."""
    source = topic_archive(data_dir)
    positions = import_positions(spark, data_dir)
    backlog = plan_topic_reads(
        spark, source, ACTIVITY_TOPIC, positions.of(CONSUMER_GROUP, ACTIVITY_TOPIC)
    )
    batch_size = records_per_batch(spark, backlog, batches=4)
    path = new_work_folder_path(spark, "batch-dumps")
    await_and_check_late_rows(
        start_consumer(
            spark,
            source,
            positions,
            path,
            every_seconds=None,
            max_records=batch_size,
            skip_bad_keys=True,
        )
    )
    committed_offsets = positions.of(CONSUMER_GROUP, ACTIVITY_TOPIC).withColumnRenamed(
        "next_offset", "saved_offset"
    )
    dumped_messages = join_lookup(
        BatchDumps(spark, path).messages(), committed_offsets, PARTITION_KEYS
    )
    return dumped_messages.select(*RECORD_KEYS, "dump_line", "batch_no", "saved_offset")
