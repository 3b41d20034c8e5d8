"""Monitor topic partitions: throughput, consumer offsets and silences (gaps in traffic)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lead,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from staywatch.functions.times import MICROS, MINUTE, period_no
from staywatch.functions.wire import payload_bytes
from staywatch.operators.messages import PARTITION_KEYS
from staywatch.operators.offsets import end_offsets
from staywatch.operators.ordered import with_run_no
from staywatch.operators.windows import time_window
from staywatch.plans.topics.consumer import GroupPositions
from staywatch.rules import CONSUMER_GROUP, SlidingWindow
from staywatch.session import settings
from staywatch.sources.feeds import Feed
from staywatch.sources.saved import SavedTables
from staywatch.sources.storage import new_work_folder_path
from staywatch.sources.topics import topic_archive
from staywatch.streaming.intake import restore_real_time, tally_stream, apply_watermark
from staywatch.streaming.replay import replay, get_stream_sizing_conf
from staywatch.streaming.runs import Run, await_and_check_late_rows

SILENCE_SECONDS = 30 * MINUTE

_THROUGHPUT_SCHEMA = (
    "topic string, partition_no int, arrival_minute timestamp, records bigint, payload_bytes bigint, "
    "first_offset bigint, next_offset bigint"
)
_ACTIVE_INTERVALS_SCHEMA = (
    "topic string, partition_no int, first_us bigint, last_us bigint"
)
_SILENCES_SCHEMA = (
    "topic string, partition_no int, silent_from timestamp, resumed_at timestamp"
)


def start_throughput(
    spark: SparkSession, run: Run, source: Feed, path: str, *, topics: str | None = None
) -> StreamingQuery:
    """Append each partition's record count, bytes and offsets to a table as each one-minute arrival window closes."""
    # State keys must be nullable in every batch, as they are in batches with ticks, or Spark refuses to restart the query.
    size = when(
        col("arrived_at").isNotNull(), payload_bytes(col("msg_key"), col("msg_value"))
    )
    with_size = source.stream(spark, topics).withColumn("size", size)
    watermarked = apply_watermark(
        with_size, source, "arrived_at", ["size"], period=MINUTE
    )
    counts = tally_stream(watermarked, source, "arrived_at", MINUTE, ["size"])
    per_minute = counts.groupBy(
        *PARTITION_KEYS, time_window("arrived_at", SlidingWindow(MINUTE, MINUTE))
    ).agg(
        F.sum("records").alias("records"),
        F.sum(col("records") * col("size")).alias("payload_bytes"),
        F.min("lowest").alias("first_offset"),
        (F.max("highest") + 1).alias("next_offset"),
    )
    metrics = per_minute.withColumn("arrival_minute", col("window.start")).drop(
        "window"
    )
    return run.into_table(
        restore_real_time(metrics, source, "arrival_minute", period=MINUTE),
        "throughput",
        path,
    )


def stream_topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count, bytes and offset range per partition and minute."""
    path = new_work_folder_path(spark, "throughput")
    replay(spark, partial(start_throughput, path=path), topic_archive(data_dir))
    return spark.read.schema(_THROUGHPUT_SCHEMA).parquet(path)


def start_position_tracking(
    spark: SparkSession,
    run: Run,
    source: Feed,
    positions: GroupPositions,
    *,
    topics: str | None = None,
    group: str = CONSUMER_GROUP,
) -> StreamingQuery:
    """Commit each partition's end offset for ``group`` after every batch."""
    offsets = end_offsets(source.stream(spark, topics)).withColumn(
        "group_name", lit(group)
    )
    return run.into_handler(
        offsets,
        "positions",
        lambda batch, _: positions.upsert(batch),
        output_mode="update",
    )


def micro_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll all topics once a second until caught up, and return the committed offsets."""
    work_dir = new_work_folder_path(spark, "position-tracking")
    run = Run(f"{work_dir}/checkpoint", every_seconds=1)
    positions = GroupPositions(spark, f"{work_dir}/positions")
    archive = topic_archive(data_dir)
    with settings(spark, get_stream_sizing_conf(spark, archive.read(spark).count())):
        query = start_position_tracking(spark, run, archive, positions)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return positions.rows().drop("group_name")


class PartitionSilences:
    """Tracks each partition's silences, derived from its persisted intervals of continuous traffic.

    Merging intervals is order-independent and idempotent, so late or retried batches are safe
    and no watermark is needed to drop them.
    """

    def __init__(
        self, spark: SparkSession, path: str, silence_seconds: int = SILENCE_SECONDS
    ) -> None:
        self._saved = SavedTables(spark, path)
        self._seconds = silence_seconds

    def rows(self) -> DataFrame:
        """Return one row per silence. ``resumed_at`` is null while the silence is ongoing."""
        return self._saved.latest("silences", _SILENCES_SCHEMA)

    def update(self, records: DataFrame) -> None:
        """Merge in new records, pre-aggregated into periods of the threshold's length, which are too short to hide a silence."""
        start = col("first_us")
        end = col("last_us")
        max_gap_us = self._seconds * MICROS
        bounds = (F.min(start).alias("first_us"), F.max(end).alias("last_us"))
        arrival_us = unix_micros("arrived_at")
        periods = (
            records.withColumns({"first_us": arrival_us, "last_us": arrival_us})
            .groupBy(
                *PARTITION_KEYS, period_no("arrived_at", self._seconds).alias("period")
            )
            .agg(*bounds)
        )
        combined = periods.drop("period").unionByName(
            self._saved.latest("stretches", _ACTIVE_INTERVALS_SCHEMA)
        )
        merged = (
            with_run_no(combined, PARTITION_KEYS, start, end, max_gap=max_gap_us)
            .groupBy(*PARTITION_KEYS, "run_no")
            .agg(*bounds)
        )
        with self._saved.commit() as commit_dir:
            merged.drop("run_no").write.parquet(f"{commit_dir}/stretches")
            intervals = records.sparkSession.read.schema(
                _ACTIVE_INTERVALS_SCHEMA
            ).parquet(f"{commit_dir}/stretches")
            self._silences_between(intervals).write.parquet(f"{commit_dir}/silences")
        self._saved.drop_superseded()

    def _silences_between(self, intervals: DataFrame) -> DataFrame:
        """Return the gap after each active interval. A partition's trailing gap counts once it exceeds the threshold."""
        (latest_us,) = intervals.agg(coalesce(F.max("last_us"), lit(0))).first()
        next_start_us = lead("first_us").over(
            Window.partitionBy(*PARTITION_KEYS).orderBy("first_us")
        )
        return (
            intervals.withColumn("resumed_at", timestamp_micros(next_start_us))
            .filter(
                col("resumed_at").isNotNull()
                | (latest_us - col("last_us") > self._seconds * MICROS)
            )
            .select(
                *PARTITION_KEYS,
                timestamp_micros("last_us").alias("silent_from"),
                "resumed_at",
            )
        )


def start_silence_watch(
    spark: SparkSession,
    run: Run,
    source: Feed,
    silences: PartitionSilences,
    *,
    topics: str | None = None,
) -> StreamingQuery:
    """Report when a partition's latest arrival lags the overall latest by more than the threshold, and when it resumes."""
    arrivals = source.stream(spark, topics).select(*PARTITION_KEYS, "arrived_at")
    return (
        run.writer(arrivals, "silences")
        .foreachBatch(lambda batch, _: silences.update(batch))
        .start()
    )


def stream_silent_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a partition received no messages for over 30 minutes, e.g. because its producer stopped."""
    work_dir = new_work_folder_path(spark, "silences")
    silences = PartitionSilences(spark, f"{work_dir}/table")
    await_and_check_late_rows(
        start_silence_watch(
            spark, Run(f"{work_dir}/checkpoint"), topic_archive(data_dir), silences
        )
    )
    return silences.rows()
