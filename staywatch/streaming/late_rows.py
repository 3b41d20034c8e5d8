"""Capture late-arriving rows that a streaming job would otherwise drop.

Spark drops rows behind the watermark without reporting which ones. A router query therefore reads the feed first,
flags each row as on time or late against its own watermark, and writes the flagged rows through Spark's file sink.
The downstream job reads that sink's metadata log, so it never lists directories, however long it runs.

The job reads a bounded number of files per batch, and the files of one router batch are not ordered by time. Even so,
it drops no rows. The router writes at most one file per task, so one router batch spans at most two job batches, and
Spark's late-row check only depends on rows from two or more batches earlier. Those rows all came from earlier
router batches, so the job's watermark is never ahead of the one that the router checked the row against.
"""

from __future__ import annotations

import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from staywatch.functions.times import DAY
from staywatch.session import settings, shuffle_partitions
from staywatch.sources.feeds import Feed, FolderFeed, ReceiptFolder
from staywatch.sources.storage import NO_LIMIT, Location
from staywatch.sources.topics import TopicFolder
from staywatch.streaming.runs import Run, await_all, allow_late_row_drops

RETENTION_SECONDS = 7 * DAY
BATCHES_AT_ONCE = 8

# Without this, Spark filters late rows by the previous batch's watermark, which the downstream job may already have passed.
_CURRENT_WATERMARK_CONF = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}


def _with_lateness_flags(df: DataFrame, feed: FolderFeed) -> DataFrame:
    """Add the ``passed`` and ``late`` flags, and drop duplicates of on-time rows.

    Each row is exploded into two consecutive candidates: one with its event time, then one with a null time. If the
    first is on time, the second is dropped as its duplicate. If the watermark drops the first, the second is emitted.
    """
    candidates = df.repartition(*feed.id_columns).withColumn(
        "passed", explode(lit([True, False]))
    )
    timestamped = candidates.withColumn(
        "judged_at", when(col("passed"), col(feed.time_column))
    )
    watermarked = timestamped.withWatermark(
        "judged_at", f"{feed.max_delay_seconds} seconds"
    )
    deduplicated = watermarked.dropDuplicatesWithinWatermark(list(feed.id_columns))
    return deduplicated.drop("judged_at").withColumn("late", ~col("passed"))


def _initial_state_partitions(spark: SparkSession, path: str) -> int:
    """Return the initial partition count of the router at ``path``. Its state store fixes this regardless of cluster size."""
    count_file = Location(spark, f"{path}/tasks")
    if not count_file.read_text():
        count_file.write_text(str(shuffle_partitions(spark)), overwrite=True)
    return int(count_file.read_text())


class LateRowRouter:
    """Splits a source into on-time rows, which the downstream job reads from ``passed``, and ``late_rows``.

    Each job batch reads up to as many files as ``batches_at_once`` full router batches write, so a lagging job
    catches up in bounded steps. Increase it if one job batch takes longer than that many router batches.

    Files expire from the sink's metadata log after ``keep_seconds`` of uptime and may then be deleted from ``path/rows``.
    Late rows are copied to ``path/late`` and retained indefinitely.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Feed,
        path: str,
        keep_seconds: int = RETENTION_SECONDS,
        batches_at_once: int = BATCHES_AT_ONCE,
    ) -> None:
        if batches_at_once < 1:
            raise ValueError(
                f"a job must take at least one batch of the gate at once, got {batches_at_once}"
            )
        self._spark = spark
        self._source = source
        self._late_path = f"{path}/late"
        self._keep_seconds = keep_seconds
        feed_cls = ReceiptFolder if isinstance(source, ReceiptFolder) else TopicFolder
        self._tasks = _initial_state_partitions(spark, path)
        max_files = batches_at_once * self._tasks
        self.passed: FolderFeed = feed_cls(
            f"{path}/rows",
            source.max_delay_seconds,
            may_repeat=False,
            max_files_per_batch=max_files,
            flag="passed",
        )
        for output_dir in (self.passed.path, self._late_path):
            Location(spark, output_dir).make_folder()

    def late_rows(self) -> DataFrame:
        """Return the rows that were at least the source's ``max_delay_seconds`` behind a row from an earlier batch."""
        return self._spark.read.schema(self.passed.schema).parquet(self._late_path)

    def start(self, runner: Run, topics: str | None = None) -> list[StreamingQuery]:
        spark = self._spark
        query_name = f"gate-{self.passed.time_column}"
        # Extend retention by the downtime, since the job may not have read the previous run's last files yet.
        downtime_seconds = max(
            0,
            round(
                time.time() - Location(spark, self.passed.path).modified_millis() / 1000
            ),
        )
        writer = runner.writer(
            _with_lateness_flags(self._source.stream(spark, topics), self.passed),
            query_name,
        )
        writer = writer.options(
            retention=f"{self._keep_seconds + downtime_seconds}s",
            maxRecordsPerFile=NO_LIMIT,
        )
        with settings(
            spark,
            _CURRENT_WATERMARK_CONF
            | {"spark.sql.shuffle.partitions": str(self._tasks)},
        ):
            router_query = writer.start(self.passed.path, "parquet")
        allow_late_row_drops(router_query)
        if runner.every_seconds is None:
            await_all(router_query)
        late_df = replace(self.passed, flag="late").stream(spark)
        return [
            router_query,
            runner.into_table(late_df, f"{query_name}-late", self._late_path),
        ]
