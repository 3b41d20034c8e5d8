"""Test that a job processes a backlog in more micro-batches rather than larger ones, with the same result."""

from __future__ import annotations

import random
import time
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from staywatch.rules import AlertRule, SlidingWindow
from staywatch.session import settings
from staywatch.sources.storage import NO_LIMIT
from staywatch.sources.topics import TopicFolder
from staywatch.streaming import alerts, cooldown, monitoring, moving_totals, usage
from staywatch.streaming.late_rows import LateRowRouter
from staywatch.streaming.runs import Run, await_and_check_late_rows
from tests.tables import START_EPOCH, add_parquet_file, make_record, collect_sorted_rows

GATE_TASKS = 3
# The first batch writes fewer files than the router has tasks, so each later batch is split across downstream micro-batches.
BATCH_ROWS = [1, 40, 40, 40]
BATCH_SECONDS = 9000


def shuffle_partitions_conf(num_partitions):
    return {"spark.sql.shuffle.partitions": str(num_partitions)}


@pytest.fixture(scope="module")
def backlog(spark, tmp_path_factory):
    """Return a late-row router whose output batches span hours of records, and the records' (timestamp, name) pairs."""
    folder, rng, events = tmp_path_factory.mktemp("backlog"), random.Random(1), []
    source = TopicFolder(f"{folder}/topics", max_delay_seconds=1, max_files_per_batch=1)
    for batch_id, batch_size in enumerate(BATCH_ROWS):
        timestamps = [
            batch_id * BATCH_SECONDS + rng.choice([0, 4000, 8000]) + rng.randrange(90)
            for _ in range(batch_size)
        ]
        batch = [(ts, rng.choice(["ann", "bea"])) for ts in timestamps]
        records = [
            make_record(offset, f"{name},female,10", ts)
            for offset, (ts, name) in enumerate(batch, len(events))
        ]
        add_parquet_file(
            source.path, "topic_records", records, modified=START_EPOCH + batch_id
        )
        events += batch
    add_parquet_file(
        source.path,
        "topic_records",
        [make_record(len(events), "zed,male,0", 10**5)],
        modified=START_EPOCH + 9,
    )
    with settings(spark, shuffle_partitions_conf(GATE_TASKS)):
        router = LateRowRouter(spark, source, f"{folder}/gate", batches_at_once=1)
    with settings(
        spark, shuffle_partitions_conf(20) | {"spark.sql.files.maxRecordsPerFile": "1"}
    ):
        await_and_check_late_rows(router.start(Run(f"{folder}/checkpoint")))
    return router, events


def test_downstream_job_reads_bounded_batches_without_dropping_rows(
    spark, backlog, folder
):
    router, events = backlog
    with settings(spark, shuffle_partitions_conf(2)):
        query = alerts.start_window_totals(
            spark, Run(f"{folder}/checkpoint"), router.passed, f"{folder}/totals"
        )
    await_and_check_late_rows(query)
    batch_sizes = [
        batch.numInputRows for batch in query.recentProgress if batch.numInputRows
    ]
    assert (
        len(batch_sizes) >= len(BATCH_ROWS)
        and 1 < batch_sizes[0] < sum(BATCH_ROWS[:2])
        and max(batch_sizes) < 2 * max(BATCH_ROWS)
    )
    window_counts = Counter(
        (ts // 10 * 10 - shift, name) for ts, name in events for shift in (0, 10, 20)
    )
    totals = collect_sorted_rows(
        spark.read.parquet(f"{folder}/totals"),
        "window_start",
        "name",
        "total_stay_time",
    )
    assert totals == sorted(
        (*window_key, 10 * count) for window_key, count in window_counts.items()
    )
    assert router.late_rows().isEmpty()


def sessions(spark, run, feed, path):
    await_and_check_late_rows(usage.start_sessions(spark, run, feed, path))
    return usage.read_sessions(spark, path)


def notifications(spark, run, feed, path):
    await_and_check_late_rows(
        cooldown.start_notifications(
            spark, run, feed, table := cooldown.Notifications(spark, path)
        )
    )
    return table.rows()


def silences(spark, run, feed, path):
    await_and_check_late_rows(
        monitoring.start_silence_watch(
            spark, run, feed, table := monitoring.PartitionSilences(spark, path)
        )
    )
    return table.rows()


def moving_sums(spark, run, feed, path):
    window = SlidingWindow(3600, 60)
    await_and_check_late_rows(
        moving_totals.start_moving_totals(spark, run, feed, path, window=window)
    )
    return moving_totals.MovingTotals(spark, path, window).rows()


@pytest.mark.parametrize("job", [sessions, notifications, silences, moving_sums])
def test_splitting_router_batches_does_not_change_results(spark, backlog, folder, job):
    limited_feed = backlog[0].passed
    unlimited_feed = replace(
        limited_feed, max_files_per_batch=None, max_bytes_per_batch=NO_LIMIT
    )
    with settings(spark, shuffle_partitions_conf(1)):
        actual, expected = (
            collect_sorted_rows(
                job(spark, Run(f"{folder}/{name}-checkpoint"), feed, f"{folder}/{name}")
            )
            for name, feed in {"parted": limited_feed, "whole": unlimited_feed}.items()
        )
    assert actual == expected and len(expected) > 5


def test_job_recovers_without_data_loss_after_failing_within_a_split_batch(
    spark, backlog, folder
):
    class FailOnceSink(TopicFolder):
        def publish(self, messages, label=None):
            if not failures:
                failures.append(label)
                raise OSError("stopped partway")
            super().publish(messages, label)

    (router, events), failures = backlog, []
    run = Run(f"{folder}/checkpoint")
    sink = FailOnceSink(f"{folder}/alerts")
    with settings(spark, shuffle_partitions_conf(1)):
        with pytest.raises(StreamingQueryException, match="stopped partway"):
            await_and_check_late_rows(
                alerts.start_alerts(spark, run, router.passed, sink)
            )
        await_and_check_late_rows(alerts.start_alerts(spark, run, router.passed, sink))
    window_counts = Counter(
        (ts // 10 * 10 - shift, name) for ts, name in events for shift in (0, 10, 20)
    )
    published_alerts = collect_sorted_rows(
        alerts.read_published_alerts(spark, sink, SlidingWindow()),
        "window_start",
        "alert_text",
    )
    assert published_alerts == sorted(
        (ts, f"{name},{10 * count}")
        for (ts, name), count in window_counts.items()
        if count >= 3
    )


def test_router_keeps_batch_limit_on_smaller_cluster(spark, folder):
    source = TopicFolder(f"{folder}/topics")
    for num_partitions in (5, 2):
        with settings(spark, shuffle_partitions_conf(num_partitions)):
            assert (
                LateRowRouter(
                    spark, source, f"{folder}/gate", batches_at_once=2
                ).passed.max_files_per_batch
                == 10
            )
    with pytest.raises(ValueError, match="at least one batch"):
        LateRowRouter(spark, source, f"{folder}/gate", batches_at_once=0)


def test_live_job_rate_limits_bursts_from_first_run(spark, folder):
    source = TopicFolder(f"{folder}/topics", max_bytes_per_batch=1)
    sink = TopicFolder(f"{folder}/alerts")
    rule = AlertRule(SlidingWindow(1, 1))
    names = ["ann", "bea", "cal"]
    for offset in range(200):
        add_parquet_file(
            source.path,
            "topic_records",
            [make_record(offset, "old,female,30", 0)],
            modified=START_EPOCH,
        )
    with settings(spark, shuffle_partitions_conf(1)):
        query = alerts.start_live_alerts(
            spark, f"{folder}/checkpoint", source, sink, rule=rule
        )
    try:
        for offset, name in enumerate(names, 200):
            add_parquet_file(
                source.path,
                "topic_records",
                [make_record(offset, f"{name},female,30", 0)],
            )
        deadline = time.monotonic() + 90
        while (
            sink.published(spark).count() < len(names)
            and query.isActive
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
    finally:
        query.stop()
    assert collect_sorted_rows(
        alerts.read_published_alerts(spark, sink, rule.window), "name"
    ) == [(n,) for n in names]
    assert (
        max(
            feed.numInputRows
            for batch in query.recentProgress
            for feed in batch.sources
        )
        == 1
    )
