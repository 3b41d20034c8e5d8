"""Triggers, checkpoints and exactly-once sinks for streaming queries."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from staywatch.session import settings
from staywatch.sources.saved import SavedTables

BatchHandler = Callable[[DataFrame, str], None]
Queries = StreamingQuery | Sequence[StreamingQuery]

# Spark disables AQE for stateful streams, but a handler's joins and sorts are ordinary batch operations.
_AQE_CONF = {"spark.sql.adaptive.enabled": "true"}
_LISTENER_WAIT_SECONDS = 120


class _LateRowCounter(StreamingQueryListener):
    """Count the late rows dropped by each query run, since a query only retains progress for its recent batches."""

    def __init__(self) -> None:
        self._dropped: Counter[str] = Counter()
        self._ended: set[str] = set()
        self.excused: set[str] = set()
        self._change = threading.Condition()
        self._sessions: WeakSet[SparkSession] = WeakSet()

    def listen_to(self, spark: SparkSession) -> None:
        if spark not in self._sessions:
            self._sessions.add(spark)
            spark.streams.addListener(self)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        pass

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if dropped_count := sum(
            operator.numRowsDroppedByWatermark
            for operator in event.progress.stateOperators
        ):
            self._dropped[str(event.progress.runId)] += dropped_count

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._change:
            self._ended.add(str(event.runId))
            self._change.notify_all()

    def total(self, query: StreamingQuery) -> int:
        """Return a stopped query's late row count. Events are ordered but asynchronous, so wait for the last one."""
        with self._change:
            if not self._change.wait_for(
                lambda: query.runId in self._ended, _LISTENER_WAIT_SECONDS
            ):
                raise RuntimeError(f"cannot tell whether query {query.id} dropped rows")
            return 0 if query.runId in self.excused else self._dropped[query.runId]


_LATE_ROW_COUNTER = _LateRowCounter()


def allow_late_row_drops(query: StreamingQuery) -> None:
    """Exempt a query from the late row check when rows dropped by its watermark cause no data loss."""
    _LATE_ROW_COUNTER.excused.add(query.runId)


@dataclass(frozen=True)
class Run:
    """Trigger a micro-batch every ``every_seconds`` until stopped or, if unset, process all available data and stop.

    Offsets and state are stored under ``checkpoint``, which must be on shared storage.
    """

    checkpoint: str
    every_seconds: int | None = None

    def writer(
        self, df: DataFrame, name: str, output_mode: str = "append"
    ) -> DataStreamWriter:
        _LATE_ROW_COUNTER.listen_to(df.sparkSession)
        writer = df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", f"{self.checkpoint}/{name}"
        )
        if self.every_seconds is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.every_seconds} seconds")

    def into_table(
        self, df: DataFrame, name: str, path: str, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append to a Parquet table. Spark's file sink logs each batch's files, giving exactly-once output."""
        writer = self.writer(df, name).format("parquet")
        return (writer.partitionBy(*partition_by) if partition_by else writer).start(
            path
        )

    def into_cache(
        self,
        df: DataFrame,
        name: str,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Pass every micro-batch to ``handler``, with a label that is stable across retries.

        The batch is cached so that repeated actions update state only once. State advances only if the batch
        is fully materialised, so the handler's first action must be an aggregation over it.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch_df.persist()
            try:
                with settings(batch_df.sparkSession, _AQE_CONF):
                    handler(batch_df, f"{query_id}-{batch_id}")
            finally:
                batch_df.unpersist()

        return self.writer(df, name, output_mode).foreachBatch(process_batch).start()

    def into_handler(
        self,
        df: DataFrame,
        name: str,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Like ``into_cache``, but skip empty batches and materialise the rest so that ``handler`` need not."""

        def process_if_nonempty(batch_df: DataFrame, batch_label: str) -> None:
            if batch_df.count():
                handler(batch_df, batch_label)

        return self.into_cache(df, name, process_if_nonempty, output_mode)

    def into_commits(
        self,
        df: DataFrame,
        name: str,
        path: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Apply ``transform`` to each micro-batch and idempotently append the result to the table ``name``."""

        def commit_batch(batch_df: DataFrame, batch_label: str) -> None:
            tables = SavedTables(batch_df.sparkSession, path)
            if not tables.has(batch_label):
                with tables.commit(batch_label) as commit_dir:
                    transform(batch_df).write.parquet(f"{commit_dir}/{name}")

        return self.into_handler(df, name, commit_batch)


def as_query_list(queries: Queries) -> list[StreamingQuery]:
    return [queries] if isinstance(queries, StreamingQuery) else list(queries)


def await_all(queries: Queries) -> list[StreamingQuery]:
    """Wait for all of a job's queries to terminate. If one fails, stop the others and raise its error."""
    queries = as_query_list(queries)
    try:
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
    return queries


def await_and_check_late_rows(queries: Queries) -> None:
    """Wait for a ``Run``'s queries to finish processing their input. Raise if any dropped late rows."""
    if dropped_count := sum(map(_LATE_ROW_COUNTER.total, await_all(queries))):
        raise RuntimeError(
            f"{dropped_count} rows lay behind the watermark and were not counted"
        )
