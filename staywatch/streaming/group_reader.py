"""Consume topics for a consumer group in bounded batches, committing the group's offsets after each batch."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from itertools import groupby
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, struct
from pyspark.sql.streaming import StreamingQuery

from staywatch.operators.lookups import drop_hot_duplicates
from staywatch.operators.messages import (
    PARTITION_KEYS,
    RECORD_KEYS,
    count_distinct_records,
    parse_topic_names,
)
from staywatch.operators.offsets import from_offsets, matches_topic_condition
from staywatch.operators.ordered import fixed_width_chunk, with_row_index_single_shuffle
from staywatch.plans.topics.consumer import GroupPositions, Reading, plan_topic_reads
from staywatch.sources.feeds import default_batch_records
from staywatch.sources.saved import SavedTables
from staywatch.sources.storage import Location, TempFolder, new_work_folder_path
from staywatch.sources.topics import Topics
from staywatch.streaming.runs import Run

Offsets = Mapping[tuple[str, int], int | None]

_NOTE = "_batch"
_WRITTEN = "_written"
_SAVED = "_positions_saved"


class BatchSink(Protocol):
    """The destination for a reader's batches."""

    def write(self, records: DataFrame, batch_no: int, label: str) -> None:
        """Write a batch under its label, raising on failure. The records may contain duplicates."""

    def holds(self, label: str) -> bool:
        """Return whether the batch with this label is known to be fully written."""


def _split_backlog(
    records: DataFrame, max_records: int, work_dir: str
) -> Iterator[tuple[DataFrame, Offsets]]:
    """Yield batches of deduplicated records in log order, each with its end offsets.

    The backlog is shuffled once and staged on shared storage, partitioned by batch, so a batch reads only its own records.
    """
    spark = records.sparkSession
    deduplicated = drop_hot_duplicates(records, RECORD_KEYS)
    chunk_key = struct(*PARTITION_KEYS, fixed_width_chunk("msg_offset"))
    indexed = with_row_index_single_shuffle(
        deduplicated, [], chunk_key, ["msg_offset"], "place", drop_copies=True
    )
    batched = indexed.select(
        *records.columns, expr(f"place div {max_records}").alias("batch")
    )
    staging = TempFolder(spark, work_dir, "backlog")
    try:
        batched.write.partitionBy("batch").mode("append").parquet(staging.path)
        max_offsets = (
            spark.read.schema(batched.schema)
            .parquet(staging.path)
            .groupBy("batch", *PARTITION_KEYS)
            .max("msg_offset")
        )
        for batch_no, rows in groupby(
            sorted(max_offsets.collect()), lambda row: row.batch
        ):
            batch_df = spark.read.schema(records.schema).parquet(
                f"{staging.path}/batch={batch_no}"
            )
            yield batch_df, {
                (topic, partition): max_offset + 1
                for _, topic, partition, max_offset in rows
            }
    finally:
        staging.remove()


class GroupReader:
    """Writes a group's unread records to a sink in batches of at most ``max_records``, ordered within each partition.

    Only the committed offsets determine where a new run starts. Each batch is first recorded in a write-ahead log
    (the ledger), so a batch interrupted between the write and the offset commit is committed rather than rewritten.
    The driver holds one offset per partition.

    An offset past its partition's end is reset to the earliest offset. This is checked at startup or, for a
    partition that is empty at startup, when its first records arrive. If a source that never produces duplicates
    later delivers lower offsets, its log was recreated, and the offset is also reset.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Topics,
        positions: GroupPositions,
        sink: BatchSink,
        ledger_path: str,
        *,
        topics: str,
        group: str,
        max_records: int | None = None,
    ) -> None:
        self._spark = spark
        self._positions = positions
        self._sink = sink
        self._group = group
        self._max_records = (
            default_batch_records(spark) if max_records is None else max_records
        )
        if self._max_records < 1:
            raise ValueError(
                f"a batch must hold at least one record, got {max_records}"
            )
        self._source = source.in_offset_order(self._max_records)
        self._ledger = SavedTables(spark, ledger_path)
        self._folder = new_work_folder_path(spark, "group-reader")
        self._starts: dict[str, dict[int, int | None]] = {
            topic: {} for topic in parse_topic_names(topics)
        }
        self._checked: set[tuple[str, int]] = set()

    def start(
        self, every_seconds: int | None, planned: Sequence[Reading] = ()
    ) -> StreamingQuery:
        """Poll until stopped or, if ``every_seconds`` is None, until all currently available records are written.

        Pass freshly computed read plans for the group as ``planned`` to avoid looking up the end offsets twice.
        """
        self._complete_last_batch()
        stream = self._open(planned)
        return (
            Run(self._folder, every_seconds)
            .writer(stream, "records")
            .foreachBatch(self._work_off)
            .start()
        )

    def _open(self, planned: Sequence[Reading]) -> DataFrame:
        """Open one stream over all topics. Only offsets known to be in range are pushed down to the source."""
        topics = ",".join(self._starts)
        read_plans = plan_topic_reads(
            self._spark,
            self._source,
            topics,
            self._positions.of(self._group, topics),
            planned,
        )
        self._starts = {plan.topic: dict(plan.positions) for plan in read_plans}
        starts = {plan.topic: plan.checked_starts for plan in read_plans}
        validated = {
            (topic, partition): start
            for topic, offsets in starts.items()
            for partition, start in offsets.items()
        }
        self._checked.update(validated)
        self._move(validated)
        return self._source.stream_from(self._spark, starts)

    def _is_unread(self) -> Column:
        return matches_topic_condition(from_offsets, self._starts)

    def _work_off(self, micro_batch: DataFrame, _: int) -> None:
        stats = micro_batch.groupBy(*PARTITION_KEYS).agg(
            F.max("msg_offset") + 1, count("*"), count_if(self._is_unread())
        )
        resets, end_offsets, backlog_count = {}, {}, 0
        for (
            topic,
            partition,
            end_offset,
            delivered_count,
            unread_count,
        ) in stats.collect():
            may_be_duplicates = (
                self._source.may_repeat and (topic, partition) in self._checked
            )
            self._checked.add((topic, partition))
            if (
                not unread_count
                and not may_be_duplicates
                and self._starts[topic][partition] > end_offset
            ):
                resets[topic, partition], unread_count = None, delivered_count
            if unread_count:
                end_offsets[topic, partition] = end_offset
                backlog_count += unread_count
        self._move(resets)
        records = micro_batch.filter(self._is_unread())
        if backlog_count > self._max_records:
            with closing(
                _split_backlog(records, self._max_records, self._folder)
            ) as batches:
                for batch in batches:
                    self._hand_over(*batch)
        elif backlog_count:
            self._hand_over(records, end_offsets)

    def _hand_over(self, records: DataFrame, end_offsets: Offsets) -> None:
        label = uuid.uuid4().hex
        with self._ledger.commit() as commit_dir:
            Location(self._spark, f"{commit_dir}/{_NOTE}").write_text(
                json.dumps([label, list(end_offsets.items())])
            )
        entry = self._ledger.newest()
        self._sink.write(records, entry.number - 1, label)
        Location(self._spark, f"{entry.path}/{_WRITTEN}").write_text("")
        self._complete_last_batch()
        self._ledger.drop_superseded()

    def _complete_last_batch(self) -> None:
        """Commit the last batch's end offsets if the batch was written and they are not yet committed."""
        if (entry := self._ledger.newest()) is None:
            return
        metadata, written, committed = (
            Location(self._spark, f"{entry.path}/{name}")
            for name in (_NOTE, _WRITTEN, _SAVED)
        )
        label, end_offsets = json.loads(metadata.read_text())
        if not committed.exists() and (written.exists() or self._sink.holds(label)):
            self._positions.move(
                self._group,
                end_offsets := {tuple(key): offset for key, offset in end_offsets},
            )
            committed.write_text("")
            self._remember(end_offsets)

    def _move(self, offsets: Offsets) -> None:
        if changed := {
            (topic, p): offset
            for (topic, p), offset in offsets.items()
            if offset != self._starts[topic].get(p)
        }:
            self._positions.move(self._group, changed)
            self._remember(changed)

    def _remember(self, offsets: Offsets) -> None:
        for (topic, partition), offset in offsets.items():
            if topic in self._starts:
                self._starts[topic][partition] = offset


def records_per_batch(
    spark: SparkSession, read_plans: Sequence[Reading], batches: int
) -> int:
    """Return the group's current backlog divided by ``batches``, rounded up and capped at the default batch size."""
    first_plan, *other_plans = read_plans
    backlog_count = (
        count_distinct_records(first_plan.records(spark, *other_plans))
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )
    return min(default_batch_records(spark), math.ceil(backlog_count / batches) or 1)
