"""Windowed jobs return the same rows when a backlog is split into micro-batches or a task fails mid-batch."""

from __future__ import annotations

import os
import random
from collections import Counter
from dataclasses import dataclass, replace
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds, udf

from staywatch.rules import SlidingWindow
from staywatch.session import IN_MEMORY_STATE_CONF, ROCKSDB_STATE_CONF, settings
from staywatch.sources import storage
from staywatch.sources.topics import TopicFolder, open_topics
from staywatch.streaming import alerts, moving_totals
from staywatch.streaming.runs import Run, await_and_check_late_rows
from tests.tables import START_EPOCH, add_parquet_file, make_record, collect_sorted_rows

WINDOW = SlidingWindow(30, 10)
NUM_FILES = 4


def start_totals(spark, run, source, path):
    return alerts.start_window_totals(
        spark, run, source, path
    ), lambda: spark.read.parquet(path)


def start_moving_totals(spark, run, source, path):
    query = moving_totals.start_moving_totals(spark, run, source, path, window=WINDOW)
    return query, moving_totals.MovingTotals(spark, path, WINDOW).rows


def start_alerts(spark, run, source, path):
    query = alerts.start_alerts(spark, run, source, TopicFolder(path))
    return query, lambda: alerts.read_published_alerts(spark, TopicFolder(path), WINDOW)


@pytest.fixture
def backlog(spark, folder):
    """Yield a source (one file per minute, plus one that closes all windows) and its expected window totals."""
    rng = random.Random(1)
    source = TopicFolder(f"{folder}/topics", max_delay_seconds=1)
    totals = Counter()
    for minute in range(NUM_FILES - 1):
        stays = [
            (ts, f"user{rng.randrange(9)}", rng.randint(28, 60))
            for ts in range(60 * minute, 60 * minute + 60)
        ]
        records = [
            make_record(ts, f"{name},female,{seconds}", ts)
            for ts, name, seconds in stays
        ]
        add_parquet_file(
            source.path, "topic_records", records, modified=START_EPOCH + minute
        )
        for ts, name, seconds in stays:
            totals.update(
                {(ts // 10 * 10 - lookback, name): seconds for lookback in (0, 10, 20)}
            )
    watermark_records = [make_record(ts, "zed,male,0", ts) for ts in (500, 600)]
    add_parquet_file(
        source.path,
        "topic_records",
        watermark_records,
        modified=START_EPOCH + NUM_FILES,
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield source, sorted((*key, total) for key, total in totals.items())


def collect_window_totals(read_result):
    return collect_sorted_rows(read_result(), "window_start", "name", "total_stay_time")


@dataclass(frozen=True)
class FailingRun(Run):
    """A runner that fails one task of the third batch after it emits some rows, on its first ``attempts`` tries."""

    attempts: int = 1

    def writer(self, df, name, output_mode="append"):
        attempts = self.attempts
        marker_dir = f"{self.checkpoint}/failed"
        row_attempt_ids = []

        def inject_failure(_):
            task = TaskContext.get()
            if (task.getLocalProperty("streaming.sql.batchId"), task.partitionId()) == (
                "2",
                1,
            ):
                row_attempt_ids.append(task.taskAttemptId())
                if (
                    task.attemptNumber() < attempts
                    and row_attempt_ids.count(task.taskAttemptId()) > 3
                ):
                    os.makedirs(f"{marker_dir}/{task.attemptNumber()}")
                    raise OSError("the machine is gone")
            return True

        failure_udf = udf(inject_failure, "boolean").asNondeterministic()
        return super().writer(
            df.filter(failure_udf(F.hash(*df.columns))), name, output_mode
        )


@pytest.mark.parametrize("start", [start_totals, start_moving_totals, start_alerts])
def test_task_retry_after_mid_batch_failure_emits_each_window_exactly_once(
    spark, backlog, folder, start
):
    source = replace(backlog[0], max_files_per_batch=1)
    expected = backlog[1]
    with settings(spark, ROCKSDB_STATE_CONF):
        query, read_result = start(
            spark, FailingRun(f"{folder}/checkpoint"), source, f"{folder}/output"
        )
    await_and_check_late_rows(query)
    assert os.listdir(f"{folder}/checkpoint/failed") == ["0"]
    assert collect_window_totals(read_result) == expected


@pytest.mark.parametrize(
    ("start", "state"),
    [(start_totals, ROCKSDB_STATE_CONF), (start_moving_totals, IN_MEMORY_STATE_CONF)],
)
def test_job_restart_after_mid_batch_failure_emits_each_window_exactly_once(
    spark, backlog, folder, start, state
):
    source = replace(backlog[0], max_files_per_batch=1)
    expected = backlog[1]
    with settings(spark, state):
        query, read_result = start(
            spark,
            FailingRun(f"{folder}/checkpoint", attempts=9),
            source,
            f"{folder}/output",
        )
        with pytest.raises(StreamingQueryException, match="the machine is gone"):
            await_and_check_late_rows(query)
        assert set() < set(collect_window_totals(read_result)) < set(expected)
        await_and_check_late_rows(
            start(spark, Run(f"{folder}/checkpoint"), source, f"{folder}/output")[0]
        )
    assert collect_window_totals(read_result) == expected


@pytest.mark.parametrize(
    ("start", "may_repeat"), [(start_alerts, True), (start_moving_totals, False)]
)
def test_backlog_is_processed_in_multiple_batches_by_default(
    spark, backlog, folder, monkeypatch, start, may_repeat
):
    source = replace(backlog[0], may_repeat=may_repeat)
    expected = backlog[1]
    monkeypatch.setattr(storage, "BATCH_BYTES_PER_TASK", 1000)
    for num_batches, feed in [
        (NUM_FILES, source),
        (1, replace(source, max_bytes_per_batch=storage.NO_LIMIT)),
    ]:
        query, read_result = start(
            spark,
            Run(f"{folder}/checkpoint-{num_batches}"),
            feed,
            f"{folder}/output-{num_batches}",
        )
        await_and_check_late_rows(query)
        assert (
            sum(progress.numInputRows > 0 for progress in query.recentProgress)
            == num_batches
        )
        assert collect_window_totals(read_result) == expected


def test_moving_totals_step_writes_one_table_whose_size_is_independent_of_window_length(
    spark, folder
):
    stays = spark.createDataFrame(
        [("ann", 5, 7), ("ann", 65, 2), (None, 10**6, None)],
        "name string, at int, n int",
    )
    stays = stays.select(
        "name", timestamp_seconds("at").alias("arrived_at"), col("n").alias("stay_time")
    )
    for num_panes in (2, 1440):
        totals = moving_totals.MovingTotals(
            spark, f"{folder}/{num_panes}", SlidingWindow(60 * num_panes, 60)
        )
        for _ in range(2):
            totals.advance(stays)
        [table_dir] = [
            path
            for path in Path(folder).glob(f"{num_panes}/commit-*/*")
            if path.is_dir()
        ]
        assert (spark.read.parquet(str(table_dir)).count(), totals.rows().count()) == (
            3,
            num_panes + 1,
        )


def test_kafka_stream_limits_offsets_per_trigger_unless_overridden(spark):
    def get_max_offsets(source):
        return source.stream_options(spark, "topic").get("maxOffsetsPerTrigger")

    # Dummy broker address.
    kafka_source = open_topics("kafka://a:9092")
    assert (
        get_max_offsets(kafka_source) == "4000000"
        and get_max_offsets(kafka_source.in_offset_order(7)) == "7"
    )
    assert (
        get_max_offsets(replace(kafka_source, options={"maxOffsetsPerTrigger": "9"}))
        == "9"
    )
    assert (
        get_max_offsets(replace(kafka_source, max_records_per_batch=storage.NO_LIMIT))
        is None
    )
