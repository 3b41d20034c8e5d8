"""Replay archived data through a streaming job, producing the same result as consuming the live topics.

Archived rows are unordered, so streaming them file by file would advance the watermark too early and
drop most of them as late. They are first partitioned into time slices, which the job processes in order,
bounding its state to the size of a slice. A far-future clock tick then advances the watermark to close
all open windows. Only the number of slices depends on the archive's size.

Disk-backed state is several times slower than in-memory state. For jobs with per-record state, slices are therefore
sized to fit executor memory, falling back to disk only if the records are too concentrated in time to split that way.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds

from staywatch.operators.ordered import chunk_by_boundaries, quantile_boundaries
from staywatch.session import (
    IN_MEMORY_STATE_CONF,
    ROCKSDB_STATE_CONF,
    settings,
    shuffle_partitions,
)
from staywatch.sources.feeds import FolderFeed
from staywatch.sources.storage import (
    NO_LIMIT,
    Location,
    TempFolder,
    new_work_folder_path,
)
from staywatch.streaming.runs import (
    Queries,
    Run,
    as_query_list,
    await_and_check_late_rows,
)

Job = Callable[..., Queries]
SizingConf = dict[str, str]

_STATE_BYTES_PER_ROW = 1024
_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 8_000_000
# Leave headroom: a slice is evicted from state while the next one is ingested, and slice sizes are approximate.
_SLICES_IN_MEMORY = 4
# Exceeds the longest time any job retains a record in state after the watermark passes it.
_KEPT_SECONDS = 600
# Each task reads one file, so a slice needs several files to be read in parallel.
_ROWS_PER_FILE = 250_000

# Epoch seconds past the year 10000. The second tick closes the window containing the first.
_CLOSING_TICKS = "300000000000\n400000000000\n"
# Exceeds the interval from year 1 to the Unix epoch, which is a new stream's initial watermark.
_LEAD_SECONDS = 63_000_000_000


def _max_state_rows_in_memory(spark: SparkSession) -> int:
    """Estimate how many state rows fit in memory across all executors."""
    executors = spark._jsc.sc().statusTracker().getExecutorInfos()
    return (
        sum(executor.totalOnHeapStorageMemory() for executor in executors)
        // _STATE_BYTES_PER_ROW
    )


def _tasks_for(spark: SparkSession, rows: int) -> int:
    """Size the shuffle partition count to the input and cluster, as it is fixed once a stream first starts."""
    cores = spark.sparkContext.defaultParallelism
    if rows <= cores * _MAX_ROWS_PER_TASK:
        return max(1, min(cores, math.ceil(rows / _MIN_ROWS_PER_TASK)))
    return max(cores, shuffle_partitions(spark))


def get_stream_sizing_conf(spark: SparkSession, rows: int) -> SizingConf:
    """Return the Spark configuration for a bounded stream of ``rows`` rows."""
    return {
        "spark.sql.shuffle.partitions": str(_tasks_for(spark, rows)),
        "spark.sql.streaming.maxBatchesToRetainInMemory": "1",
        "spark.sql.streaming.noDataMicroBatches.enabled": "true",
        **(
            IN_MEMORY_STATE_CONF
            if rows <= _max_state_rows_in_memory(spark)
            else ROCKSDB_STATE_CONF
        ),
    }


def _plan_slice_boundaries(
    seconds: DataFrame, rows: int, min_slices: int
) -> tuple[list[int], int] | None:
    """Return slice boundaries that keep per-record state in memory, and the estimated peak state row count.

    Return None if memory is insufficient or too many rows fall within a few minutes of each other.
    """
    max_state_rows = _max_state_rows_in_memory(seconds.sparkSession)
    if max_state_rows < _SLICES_IN_MEMORY * _MIN_ROWS_PER_TASK:
        return None
    num_slices = max(min_slices, math.ceil(rows * _SLICES_IN_MEMORY / max_state_rows))
    boundaries = quantile_boundaries(seconds, "at", num_slices)
    # Boundaries in the same second are merged, and slices shorter than the retention period accumulate in state.
    merged_slices = num_slices - 1 - len(boundaries)
    retained_slices = max(
        (
            i - bisect_left(boundaries, boundary - _KEPT_SECONDS)
            for i, boundary in enumerate(boundaries)
        ),
        default=0,
    )
    peak_state_rows = min(
        rows, rows * (2 + merged_slices + retained_slices) // num_slices
    )
    return (boundaries, peak_state_rows) if peak_state_rows <= max_state_rows else None


def _write_time_slices(
    table: DataFrame, time: str, boundaries: Sequence[int], output_dir: str
) -> None:
    """Write a table as Parquet, partitioned by time slice."""
    sliced_df = table.withColumn(
        "slice", chunk_by_boundaries(boundaries, unix_seconds(time))
    ).hint("rebalance", "slice")
    sliced_df.write.partitionBy("slice").option(
        "maxRecordsPerFile", _ROWS_PER_FILE
    ).parquet(output_dir)


def _work_off(queries: Queries) -> None:
    for query in as_query_list(queries):
        query.processAllAvailable()


def replay(
    spark: SparkSession,
    job: Job,
    *archives: FolderFeed,
    topics: str | None = None,
    columns: Sequence[str] | None = None,
    min_slices: int = 1,
    per_record: bool = False,
) -> None:
    """Run ``job(spark, run, *feeds)`` over the archives until it has written its final result.

    The job is stopped after each slice and resumed from its checkpoint. ``topics`` and ``columns`` must cover
    everything it reads; other columns are passed as null. Set ``per_record`` for a job that shuffles every record for
    deduplication. The input is then also deduplicated up front, so that duplicates cannot skew a task. If such a job's
    slices fit in memory, it keeps running from the second slice onward, because each restart would reload all state.
    """
    tables = [archive.read(spark, topics) for archive in archives]
    row_count = sum(table.count() for table in tables)
    num_slices = max(
        min_slices,
        math.ceil(row_count / (_MAX_ROWS_PER_TASK * _tasks_for(spark, row_count))),
    )
    tables = [
        table.select(
            *(name for name in table.columns if name in (columns or table.columns))
        )
        for table in tables
    ]

    # Partition all tables on the same time quantiles.
    time_columns = [archive.time_column for archive in archives]
    seconds_dfs = (
        table.select(unix_seconds(time_column).alias("at"))
        for table, time_column in zip(tables, time_columns)
    )
    all_seconds_df = reduce(DataFrame.union, seconds_dfs)
    in_memory_plan = (
        _plan_slice_boundaries(all_seconds_df, row_count, min_slices)
        if per_record
        else None
    )
    boundaries, peak_state_rows = in_memory_plan or (
        quantile_boundaries(all_seconds_df, "at", num_slices),
        row_count,
    )
    num_slices = max(min_slices, len(boundaries) + 1)

    work_dir = new_work_folder_path(spark, "replay")
    staging = TempFolder(spark, work_dir, "slices")
    clock_path = f"{work_dir}/clock"
    pending_paths = [f"{staging.path}/waiting-{i}" for i in range(len(archives))]
    for table, time_column, path in zip(tables, time_columns, pending_paths):
        _write_time_slices(
            table.distinct() if per_record else table, time_column, boundaries, path
        )

    # Rows within a slice are unordered, so each slice must be read in a single micro-batch.
    feed_options = {
        "max_files_per_batch": None,
        "max_bytes_per_batch": NO_LIMIT,
        "max_delay_seconds": 1,
    }
    feed_options |= {"clock_path": clock_path, "lead_seconds": _LEAD_SECONDS}
    feeds = [
        replace(archive, path=f"{path}-inbox", **feed_options)
        for archive, path in zip(archives, pending_paths)
    ]
    for path in (clock_path, *(feed.path for feed in feeds)):
        Location(spark, path).make_folder()

    def publish_slice(slice_index: int) -> None:
        for path, feed in zip(pending_paths, feeds):
            if (slice_path := Location(spark, f"{path}/slice={slice_index}")).exists():
                slice_path.rename_to(
                    Location(spark, f"{feed.path}/slice-{slice_index}")
                )

    def publish_clock_tick(name: str, text: str) -> None:
        # Write to a temporary path and rename, so that a running job cannot read a partial file.
        temp_path = Location(spark, f"{staging.path}/{name}")
        temp_path.write_text(text)
        temp_path.rename_to(Location(spark, f"{clock_path}/{name}"))

    def start_job(trigger_seconds: int | None = None) -> Queries:
        with settings(spark, get_stream_sizing_conf(spark, peak_state_rows)):
            return job(spark, Run(f"{work_dir}/checkpoint", trigger_seconds), *feeds)

    keep_running = in_memory_plan is not None and len(boundaries) > 1
    for slice_index in range(1 if keep_running else num_slices):
        publish_slice(slice_index)
        if slice_index == num_slices - 1:
            publish_clock_tick("end", _CLOSING_TICKS)
        await_and_check_late_rows(start_job())
    if keep_running:
        queries = start_job(trigger_seconds=0)
        try:
            for slice_index, boundary in enumerate(boundaries, 1):
                publish_slice(slice_index)
                # No remaining row precedes this boundary. Without a tick, an idle feed would block state eviction.
                publish_clock_tick(f"cut-{slice_index}", f"{boundary}\n")
                _work_off(queries)
            publish_clock_tick("end", _CLOSING_TICKS)
            _work_off(queries)
        finally:
            for query in as_query_list(queries):
                query.stop()
        await_and_check_late_rows(queries)
    staging.remove()
