"""The source interface for streaming jobs, and an implementation backed by a directory of Parquet files."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    timestamp_millis,
    timestamp_seconds,
)

from staywatch.operators.messages import filter_topics
from staywatch.operators.offsets import from_offsets
from staywatch.session import shuffle_partitions
from staywatch.sources.storage import NO_LIMIT, Location, file_stream_reader
from staywatch.sources.tables import SCHEMAS

MAX_DELAY_SECONDS = 60
BATCH_RECORDS_PER_TASK = 500_000

_LIVE_END = "live-end"


def default_batch_records(spark: SparkSession) -> int:
    """Return the default record limit per batch. It scales with the cluster rather than the backlog."""
    return BATCH_RECORDS_PER_TASK * shuffle_partitions(spark)


class Feed(ABC):
    """A source of topic-related rows that supports batch and streaming reads.

    ``max_delay_seconds`` is the maximum lateness of a row relative to the latest row.
    ``may_repeat`` indicates whether duplicate delivery is possible, in which case jobs must deduplicate.
    ``lead_seconds`` is how far timestamps may precede the epoch. A new stream's watermark starts at the
    epoch, so jobs shift timestamps forward by this amount during processing.
    """

    max_delay_seconds: int
    may_repeat: bool
    lead_seconds: int = 0

    @abstractmethod
    def read(self, spark: SparkSession, topics: str | None = None) -> DataFrame:
        """Read all rows for the comma-separated ``topics``, or for every topic if omitted."""

    @abstractmethod
    def stream(self, spark: SparkSession, topics: str | None = None) -> DataFrame:
        """Return the same rows as ``read`` in a streaming DataFrame."""

    @abstractmethod
    def from_live_end(self, spark: SparkSession, checkpoint: str) -> Feed:
        """Return a feed that skips the rows already present when the job at ``checkpoint`` first started."""

    def needs_first_pass(self, spark: SparkSession, checkpoint: str) -> bool:
        """Return whether ``from_live_end`` would now disable the batch limit to skip the backlog in one batch."""
        return False

    def ticks(self, spark: SparkSession) -> DataFrame | None:
        """Return a heartbeat stream of ``tick`` timestamps that advances time while the feed is idle, if any."""
        return None


@dataclass(frozen=True)
class FolderFeed(Feed):
    """A feed that ingests Parquet files as they arrive under ``path``. ``path`` may also be a single file.

    Streams process the oldest files first, with the batch limits of ``file_stream_reader``. Text files of epoch
    seconds under ``clock_path`` supply the feed's ticks. If ``flag`` names an additional boolean column in the files,
    only rows where it is true are included.
    """

    path: str
    max_delay_seconds: int = MAX_DELAY_SECONDS
    may_repeat: bool = True
    max_files_per_batch: int | None = None
    max_bytes_per_batch: int | None = None
    clock_path: str | None = None
    written_after_millis: int | None = None
    lead_seconds: int = 0
    start_offsets: Mapping[int, int | None] | None = None
    flag: str | None = None

    schema: ClassVar[str]
    time_column: ClassVar[str]
    id_columns: ClassVar[tuple[str, ...]]

    def read(self, spark: SparkSession, topics: str | None = None) -> DataFrame:
        reader = spark.read.schema(self._file_schema).options(recursiveFileLookup=True)
        return self._selected(reader.parquet(self.path), topics)

    def stream(self, spark: SparkSession, topics: str | None = None) -> DataFrame:
        reader = file_stream_reader(
            spark, self.max_files_per_batch, self.max_bytes_per_batch
        ).schema(self._file_schema)
        path = self.path
        if Location(spark, path).is_file():
            # A file stream requires a directory or a glob, so wrap the file name in a glob.
            parent_dir, separator, file_name = path.rpartition("/")
            path = f"{parent_dir}{separator}{{{file_name}}}"
        return self._selected(reader.parquet(path), topics)

    def from_live_end(self, spark: SparkSession, checkpoint: str) -> FolderFeed:
        marker = Location(spark, f"{checkpoint}/{_LIVE_END}")
        feed = self
        if not marker.exists():
            marker.write_text("")
            # Existing files are never opened, but they would count toward the batch limit and delay new files.
            # Restarts are already past them, so they keep the limit for the backlog built up during downtime.
            feed = replace(self, max_files_per_batch=None, max_bytes_per_batch=NO_LIMIT)
        return replace(feed, written_after_millis=marker.modified_millis())

    def needs_first_pass(self, spark: SparkSession, checkpoint: str) -> bool:
        return not Location(spark, f"{checkpoint}/{_LIVE_END}").exists()

    def ticks(self, spark: SparkSession) -> DataFrame | None:
        if self.clock_path is None:
            return None
        clock_df = spark.readStream.text(self.clock_path)
        return clock_df.select(
            timestamp_seconds(col("value").cast("bigint")).alias("tick")
        )

    @property
    def _file_schema(self) -> str:
        return f"{self.schema}, {self.flag} boolean" if self.flag else self.schema

    def _selected(self, rows: DataFrame, topics: str | None) -> DataFrame:
        if self.flag:
            rows = rows.filter(self.flag).drop(self.flag)
        if self.written_after_millis is not None:
            cutoff_time = timestamp_millis(lit(self.written_after_millis))
            rows = rows.filter(col("_metadata.file_modification_time") > cutoff_time)
        if self.start_offsets:
            rows = rows.filter(from_offsets(self.start_offsets))
        return filter_topics(rows, topics)


@dataclass(frozen=True)
class ReceiptFolder(FolderFeed):
    """A feed of send receipts in completion order."""

    schema = SCHEMAS["send_receipts"]
    time_column = "completed_at"
    id_columns = ("send_id",)


@dataclass(frozen=True)
class WallClockFeed(Feed):
    """A feed wrapper that sets ``arrived_at`` to processing time and emits heartbeats to keep time advancing."""

    feed: Feed
    max_delay_seconds: int = 0

    @property
    def may_repeat(self) -> bool:
        return self.feed.may_repeat

    def read(self, spark: SparkSession, topics: str | None = None) -> DataFrame:
        return self.feed.read(spark, topics).withColumn(
            "arrived_at", current_timestamp()
        )

    def stream(self, spark: SparkSession, topics: str | None = None) -> DataFrame:
        return self.feed.stream(spark, topics).withColumn(
            "arrived_at", current_timestamp()
        )

    def from_live_end(self, spark: SparkSession, checkpoint: str) -> WallClockFeed:
        return replace(self, feed=self.feed.from_live_end(spark, checkpoint))

    def needs_first_pass(self, spark: SparkSession, checkpoint: str) -> bool:
        return self.feed.needs_first_pass(spark, checkpoint)

    def ticks(self, spark: SparkSession) -> DataFrame:
        heartbeat_df = (
            spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return heartbeat_df.select(current_timestamp().alias("tick"))
