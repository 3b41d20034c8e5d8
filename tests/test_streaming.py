"""Multi-batch streaming tests. Each job invocation below restarts the job from its checkpoint."""

from __future__ import annotations

import itertools
import random
import time
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, timestamp_seconds, unix_seconds

from staywatch.catalog import QUERIES
from staywatch.definitions import sql_definitions
from staywatch.plans.topics.consumer import GroupPositions
from staywatch.plans.topics.traffic import (
    generate_traffic,
    sample_roster,
    traffic_to_messages,
)
from staywatch.plans.usage.segments import UserLookup
from staywatch.rules import AlertRule, SlidingWindow
from staywatch.session import settings
from staywatch.sources.feeds import ReceiptFolder
from staywatch.sources.topics import TopicFolder
from staywatch.streaming import (
    acks,
    alerts,
    consuming,
    cooldown,
    landing,
    log_watch,
    monitoring,
    moving_totals,
    replay,
    usage,
)
from staywatch.streaming.late_rows import LateRowRouter
from staywatch.streaming.runs import Run, await_all, await_and_check_late_rows
from staywatch.streaming.steady_load import start_steady_load
from tests.comparing import assert_matches_sql
from tests.odd_tables import generate_edge_case_tables
from tests.tables import (
    START_EPOCH,
    add_parquet_file,
    nth_day,
    make_df,
    make_record,
    collect_sorted_rows,
    read_text_output,
)


class TopicHarness:
    """A file-backed topic that tests populate incrementally, running a job after each write."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.source = TopicFolder(f"{folder}/topics", max_delay_seconds=1)
        self.run = Run(f"{folder}/checkpoint")
        self.output = f"{folder}/output"
        self._offsets = itertools.count()

    def records(self, *messages, **overrides):
        return [
            make_record(next(self._offsets), text, ts, **overrides)
            for ts, text in messages
        ]

    def deliver(self, records, job, *args, **kwargs):
        add_parquet_file(self.source.path, "topic_records", records)
        await_all(job(self.spark, self.run, self.source, *args, **kwargs))


@pytest.fixture
def topic(spark, folder):
    with settings(spark, replay.get_stream_sizing_conf(spark, rows=0)):
        yield TopicHarness(spark, folder)


def test_alerts_are_published_once_after_window_closes(spark, topic):
    destination = TopicFolder(topic.output)

    def run_and_collect_alerts(records):
        topic.deliver(records, alerts.start_alerts, destination)
        return collect_sorted_rows(
            alerts.read_published_alerts(spark, destination, SlidingWindow()),
            "window_start",
            "alert_text",
        )

    first_batch = topic.records(
        (1, "ann,female,10"),
        (2, "bea,female,27"),
        (3, "cal,male,99"),
        (4, "fay,female,30"),
    )
    first_batch += topic.records((10, "ann,female,10"), topic="topic_mobile")
    assert run_and_collect_alerts(first_batch) == []
    duplicates = first_batch[-1:]
    second_batch = topic.records(
        (9.5, "fay,female,-10"),
        (25, "ann,female,8"),
        (30, "ann,female,10"),
        (31, "dee,female,28"),
    )
    assert run_and_collect_alerts(duplicates + second_batch) == [(0, "ann,28")]

    all_alerts = [
        (0, "ann,28"),
        (10, "ann,28"),
        (10, "dee,28"),
        (20, "dee,28"),
        (30, "dee,28"),
    ]
    assert run_and_collect_alerts(topic.records((1000, "zed,male,0"))) == all_alerts
    assert run_and_collect_alerts(topic.records((5, "eve,female,50"))) == all_alerts
    published = collect_sorted_rows(
        destination.read(spark), "topic", "msg_key", "msg_offset"
    )
    assert published == [("default", None, offset) for offset in range(5)]


@pytest.mark.parametrize("text", ["bob,male,oops", None])
def test_alert_job_fails_on_invalid_message(topic, text):
    with pytest.raises(StreamingQueryException, match="invalid activity line"):
        topic.deliver(
            topic.records((1, "ann,female,1"), (2, text)),
            alerts.start_alerts,
            TopicFolder(topic.output),
        )


def test_retried_batch_does_not_publish_duplicates(spark, topic):
    class FailsAfterWriting(TopicFolder):
        def publish(self, messages, label=None):
            super().publish(messages, label)
            raise OSError("stopped before the checkpoint")

    records = topic.records((1, "ann,female,28"), (99, "zed,male,0"))
    with pytest.raises(StreamingQueryException):
        topic.deliver(records, alerts.start_alerts, FailsAfterWriting(topic.output))
    topic.deliver([], alerts.start_alerts, TopicFolder(topic.output))
    assert TopicFolder(topic.output).read(spark).count() == 3


def test_live_job_skips_backlog_and_aggregates_bursts_with_default_rule(spark, topic):
    add_parquet_file(
        topic.source.path, "topic_records", topic.records((0, "old,female,30"))
    )
    destination = TopicFolder(topic.output)
    deadline = time.monotonic() + 180
    query = alerts.start_live_alerts(
        spark, topic.run.checkpoint, topic.source, destination
    )
    try:
        for burst in (
            ["ann,female,14", "bea,female,14"],
            ["ann,female,14", "bea,female,13", "cal,male,99"],
        ):
            add_parquet_file(
                topic.source.path,
                "topic_records",
                topic.records(*((0, text) for text in burst)),
            )
            time.sleep(SlidingWindow().slide)
        while (
            not destination.published(spark).count()
            and query.isActive
            and time.monotonic() < deadline
        ):
            time.sleep(1)
    finally:
        query.stop()
    published = alerts.read_published_alerts(
        spark, destination, SlidingWindow()
    ).collect()
    assert {row.alert_text for row in published} == {"ann,28"}
    assert all(abs(row.window_end.timestamp() - time.time()) < 180 for row in published)


def test_live_job_skips_backlog_and_alerts_while_idle(spark, topic):
    add_parquet_file(
        topic.source.path, "topic_records", topic.records((0, "old,female,30"))
    )
    destination = TopicFolder(topic.output)
    rule = AlertRule(SlidingWindow(3, 1))
    query = alerts.start_live_alerts(
        spark, topic.run.checkpoint, topic.source, destination, rule=rule
    )
    try:
        add_parquet_file(
            topic.source.path, "topic_records", topic.records((0, "ann,female,30"))
        )
        deadline = time.monotonic() + 90
        while (
            destination.published(spark).count() < 3
            and query.isActive
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
    finally:
        query.stop()
    published = alerts.read_published_alerts(spark, destination, rule.window).collect()
    assert [row.alert_text for row in published] == ["ann,30"] * 3
    assert all(abs(row.window_end.timestamp() - time.time()) < 120 for row in published)


def test_live_feed_skips_old_files_in_one_batch_and_limits_batch_size_after_restart(
    spark, topic
):
    source = replace(topic.source, max_bytes_per_batch=1)
    backlog = ["ann,female,1", "bea,female,2", "cal,male,3"]

    def run_and_count_batches(texts):
        for text in texts:
            add_parquet_file(source.path, "topic_records", topic.records((0, text)))
        stream_df = source.from_live_end(spark, topic.run.checkpoint).stream(spark)
        (query,) = await_all(topic.run.into_table(stream_df, "live", topic.output))
        return query.lastProgress.batchId + 1

    assert run_and_count_batches(["old,female,30"] * 3) == 1
    assert run_and_count_batches(backlog) == 1 + len(backlog)
    assert (
        sorted(
            row.msg_value.decode() for row in spark.read.parquet(topic.output).collect()
        )
        == backlog
    )


def test_send_time_alerts_accept_allowed_lateness_and_quarantine_later_messages(
    spark, topic
):
    def run_and_collect_alerts(*messages):
        records = [
            topic.records((arrived_at, text), sent=sent_at)[0]
            for sent_at, arrived_at, text in messages
        ]
        topic.deliver(records, alerts.start_send_time_alerts, topic.output)
        alerts_df = spark.read.schema(alerts.WINDOW_TOTALS_SCHEMA).parquet(
            f"{topic.output}/alerts"
        )
        return collect_sorted_rows(alerts_df, "window_start", "name")

    assert (
        run_and_collect_alerts(
            (5, 5, "ann,female,20"),
            (124, 64, "fast,male,1"),
            (10**6, 64, "wrong,female,99"),
        )
        == []
    )
    assert (
        run_and_collect_alerts(
            (5, 65, "ann,female,8"), (5, 66, "bea,female,99"), (None, 66, "cal,male,1")
        )
        == []
    )
    assert run_and_collect_alerts((1000, 1000, "zed,male,0")) == [
        (-20, "ann"),
        (-10, "ann"),
        (0, "ann"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{topic.output}/set_aside"), "name"
    ) == [("bea",), ("cal",), ("wrong",)]


def test_cooldown_persists_across_restarts(spark, topic):
    notifications = cooldown.Notifications(spark, topic.output)
    for arrival_times in ([5, 15], [25, 35], [45, 55, 65], [999]):
        records = topic.records(*((ts, "ann,female,28") for ts in arrival_times))
        topic.deliver(records, cooldown.start_notifications, notifications)
    assert collect_sorted_rows(notifications.rows()) == [
        ("ann", -20, 28),
        ("ann", 40, 84),
    ]


def test_cooldown_applies_across_multi_month_backlog(spark, folder):
    month = 30 * 24 * 3600
    notifications = cooldown.Notifications(spark, folder)
    for batch_id, starts in enumerate(
        [
            [-10, 0, 50, month - 20, month + 30, month + 40],
            [],
            [month + 90, month + 100],
        ]
    ):
        alerts_df = spark.createDataFrame(
            [(ts,) for ts in starts], "at bigint"
        ).selectExpr(
            "'ann' AS name",
            "timestamp_seconds(at) AS window_start",
            "28L AS total_stay_time",
        )
        notifications.notify(alerts_df, f"backlog-{batch_id}")
    notified = collect_sorted_rows(
        notifications.rows().select(unix_seconds("window_start").alias("at"))
    )
    assert notified == [(-10,), (50,), (month - 20,), (month + 40,), (month + 100,)]


@pytest.mark.parametrize("seconds", [10, 25, 60, 5000])
def test_hourly_bucketed_cooldown_matches_sequential_reference(spark, seconds):
    rng = random.Random(seconds)
    alert_rates = {"always": 1, "often": 0.7, "seldom": 0.05, "rare": 0.002}
    starts = [
        (name, ts)
        for name, rate in alert_rates.items()
        for ts in range(-7200, 9000, 10)
        if rng.random() < rate
    ]
    cooldown_ends = {"always": -7201 + seconds, "gone": 0}
    alerts_df = spark.createDataFrame(
        rng.sample(starts, len(starts)), "name string, at bigint"
    ).select(
        "name",
        timestamp_seconds("at").alias("window_start"),
        lit(28).cast("bigint").alias("total_stay_time"),
    )
    actual_df = cooldown.apply_cooldown(
        alerts_df,
        spark.createDataFrame(cooldown_ends.items(), "name string, quiet_until bigint"),
        seconds,
    )

    expected = []
    for name, ts in starts:
        if ts >= cooldown_ends.get(name, ts):
            expected.append((name, ts))
            cooldown_ends[name] = ts + seconds
    assert collect_sorted_rows(
        actual_df.select("name", unix_seconds("window_start").alias("at"))
    ) == sorted(expected)


def test_moving_totals_evict_names_outside_window(spark, topic):
    window = SlidingWindow(30, 10)
    totals = moving_totals.MovingTotals(spark, topic.output, window)

    def run_and_collect_totals(*messages):
        topic.deliver(
            topic.records(*messages),
            moving_totals.start_moving_totals,
            topic.output,
            window=window,
        )
        return collect_sorted_rows(totals.current())

    assert run_and_collect_totals(
        (1, "ann,female,5"), (12, "ann,female,-5"), (25, "bea,female,1")
    ) == [("ann", 0)]
    assert run_and_collect_totals((41, "bea,female,2"), (55, "zed,male,0")) == [
        ("bea", 3)
    ]
    assert collect_sorted_rows(
        totals.rows(), "name", "window_end", "total_stay_time"
    ) == [
        ("ann", 10, 5),
        ("ann", 20, 0),
        ("ann", 30, 0),
        ("ann", 40, -5),
        ("bea", 30, 1),
        ("bea", 40, 1),
        ("bea", 50, 3),
    ]


def test_session_is_written_after_it_closes(spark, topic):
    def run_and_collect_sessions(*arrival_times):
        topic.deliver(
            topic.records(*((ts, "ann,female,1") for ts in arrival_times)),
            usage.start_sessions,
            topic.output,
        )
        return collect_sorted_rows(usage.read_sessions(spark, topic.output))

    assert run_and_collect_sessions(1, 31) == []
    assert run_and_collect_sessions(61, 91.001) == []
    assert run_and_collect_sessions(500) == [
        ("ann", 1, 61, 3, 3),
        ("ann", 91.001, 91.001, 1, 1),
    ]


def test_landing_deduplicates_and_quarantines_invalid_records(spark, topic):
    first_batch = topic.records((1, "ann,female,1"), (2, "broken"), (2, None))
    topic.deliver(first_batch, landing.start_landing, topic.output)
    topic.deliver(
        first_batch + topic.records((86400, "ann,female,1")),
        landing.start_landing,
        topic.output,
    )
    landed_df = landing.read_landed_activity(spark, topic.output)
    quarantine_df = landing.read_quarantine(spark, topic.output)
    assert collect_sorted_rows(landed_df, "msg_offset", "arrival_day") == [
        (0, nth_day(0)),
        (3, nth_day(1)),
    ]
    assert collect_sorted_rows(quarantine_df, "msg_offset", "msg_value") == [
        (1, b"broken"),
        (2, None),
    ]


def test_partition_silence_is_reported_while_open_and_updated_later(spark, topic):
    silences = monitoring.PartitionSilences(spark, topic.output)

    def run_and_collect_silences(*arrivals):
        records = [
            topic.records((ts, "v"), partition=partition)[0]
            for partition, ts in arrivals
        ]
        topic.deliver(records, monitoring.start_silence_watch, silences)
        return collect_sorted_rows(
            silences.rows(), "partition_no", "silent_from", "resumed_at"
        )

    assert run_and_collect_silences((0, 0), (1, 0), (1, 1800)) == []
    assert run_and_collect_silences((1, 1801)) == [(0, 0, None)]
    assert run_and_collect_silences((0, 2500)) == [(0, 0, 2500)]
    assert run_and_collect_silences((0, 1200)) == []


def test_file_is_ingested_regardless_of_modification_time(spark, topic):
    add_parquet_file(
        topic.source.path, "topic_records", topic.records((1, "ann,female,1"))
    )
    query = landing.start_archiving(
        spark, Run(topic.run.checkpoint, every_seconds=1), topic.source, topic.output
    )
    try:
        query.processAllAvailable()
        add_parquet_file(
            topic.source.path,
            "topic_records",
            topic.records((2, "bea,female,1")),
            modified=START_EPOCH,
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(TopicFolder(topic.output).read(spark), "msg_offset") == [
        (0,),
        (1,),
    ]


def test_unmatched_send_stays_pending_across_restarts_until_timeout(
    spark, topic, folder
):
    receipts = ReceiptFolder(f"{folder}/receipts", max_delay_seconds=1)

    def run_and_collect_matches(ack_times, arrival_times):
        receipt_rows = [
            (offset, "c", "topic", 0, 0, "v", 0, ts, offset, None)
            for offset, ts in ack_times.items()
        ]
        add_parquet_file(receipts.path, "send_receipts", receipt_rows)
        records = [make_record(offset, "v", ts) for offset, ts in arrival_times.items()]
        topic.deliver(records, acks.start_ack_matching, receipts, topic.output)
        return collect_sorted_rows(
            acks.read_ack_matches(spark, topic.output),
            "send_id",
            "matched",
            "arrived_at",
        )

    assert run_and_collect_matches({1: 10, 2: 10}, {3: 5}) == []
    assert run_and_collect_matches({2: 10, 3: 125, 8: 900}, {1: 130, 3: 5}) == [
        (1, True, 130),
        (3, True, 5),
    ]
    expected = [(1, True, 130), (2, False, None), (3, True, 5)]
    assert run_and_collect_matches({8: 900}, {2: 131, 7: 140}) == expected
    assert run_and_collect_matches({8: 900}, {9: 400}) == expected

    add_parquet_file(
        receipts.path, "send_receipts", [(1, "c", "topic", 0, 0, "v", 0, 10, 1, None)]
    )
    with pytest.raises(RuntimeError, match="behind the watermark"):
        await_and_check_late_rows(
            acks.start_ack_matching(
                spark, topic.run, topic.source, receipts, topic.output
            )
        )
    assert run_and_collect_matches({}, {}) == expected


def test_sends_with_skewed_offset_are_distributed_across_tasks_and_match_after_restart(
    spark, topic, folder
):
    receipts = ReceiptFolder(f"{folder}/receipts", max_delay_seconds=1)

    def make_receipt_rows(send_ids, offset, ack_time):
        return [
            (send_id, "c", "topic", 0, 0, "v", 0, ack_time, offset, None)
            for send_id in send_ids
        ]

    with settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        add_parquet_file(
            receipts.path, "send_receipts", make_receipt_rows(range(1000), 7, 10)
        )
        topic.deliver(
            [make_record(1, "v", 5)], acks.start_ack_matching, receipts, topic.output
        )
        add_parquet_file(
            receipts.path,
            "send_receipts",
            [
                *make_receipt_rows(range(1000, 1500), 8, 20),
                *make_receipt_rows([1500], None, 900),
            ],
        )
        topic.deliver(
            [make_record(7, "v", 30), make_record(9, "v", 900)],
            acks.start_ack_matching,
            receipts,
            topic.output,
        )
    matches_df = acks.read_ack_matches(spark, topic.output)
    assert collect_sorted_rows(matches_df, "send_id", "matched") == [
        (send_id, send_id < 1000) for send_id in range(1500)
    ]
    rows_per_task = collect_sorted_rows(
        matches_df.filter("matched").groupBy("_metadata.file_name").count(), "count"
    )
    assert len(rows_per_task) == 4 and max(rows_per_task) < (500,)


def test_ack_matches_are_unchanged_when_streams_advance_at_different_rates(
    spark, topic, folder, odd_dir
):
    tables = generate_edge_case_tables()
    records = sorted(tables["topic_records"], key=lambda row: row[6])
    receipt_rows = sorted(
        (row for row in tables["send_receipts"] if row[7] is not None),
        key=lambda row: row[7],
    )
    records.append(make_record(0, None, 10**6, topic="end"))
    receipt_rows.append((-1, "c", "end", 0, None, None, 0, 10**6, None, None))
    # One receipt is timestamped a second before the epoch.
    topic.source = replace(topic.source, lead_seconds=60)
    receipts = ReceiptFolder(f"{folder}/receipts", max_delay_seconds=1, lead_seconds=60)

    def slice_deciles(rows, start, end):
        return rows[len(rows) * start // 10 : len(rows) * end // 10]

    for record_deciles, receipt_deciles in [
        ((0, 1), (0, 5)),
        ((1, 7), (5, 6)),
        ((7, 8), (6, 9)),
        ((8, 10), (9, 10)),
    ]:
        add_parquet_file(
            receipts.path,
            "send_receipts",
            slice_deciles(receipt_rows, *receipt_deciles),
        )
        topic.deliver(
            slice_deciles(records, *record_deciles),
            acks.start_ack_matching,
            receipts,
            topic.output,
        )
    assert_matches_sql(
        acks.read_ack_matches(spark, topic.output),
        odd_dir,
        sql_definitions()["stream_ack_matching"],
    )


def test_steady_load_resumes_at_next_burst_after_restart(spark, topic):
    roster = sample_roster(spark)
    destination = TopicFolder(topic.output)
    for _ in range(2):
        await_all(
            start_steady_load(
                spark, topic.run, roster, destination, partitions=3, burst_size=40
            )
        )
    expected_df = traffic_to_messages(
        generate_traffic(roster, partitions=3, burst_size=40, bursts=2)
    )
    assert collect_sorted_rows(
        destination.published(spark), *expected_df.columns
    ) == collect_sorted_rows(expected_df)
    partition_offsets = collect_sorted_rows(
        destination.read(spark), "partition_no", "msg_offset"
    )
    assert partition_offsets == list(itertools.product(range(3), range(80)))


def test_watch_list_updates_from_new_log_files(spark, topic, tmp_path):
    (tmp_path / "logs").mkdir()

    def run_and_collect_watch_list(file_name, text):
        (tmp_path / "logs" / file_name).write_text(text)
        await_all(
            log_watch.start_log_watch(
                spark, topic.run, str(tmp_path / "logs"), topic.output
            )
        )
        return collect_sorted_rows(log_watch.read_watch_list(spark, topic.output))

    assert run_and_collect_watch_list(
        "a", "ann,female,121\nbea,female,60\ncat,female,200\n"
    ) == [("ann", 121, 1), ("cat", 200, 1)]
    assert run_and_collect_watch_list("b", "ann,female,-1\nbea,female,61\n") == [
        ("bea", 121, 2),
        ("cat", 200, 1),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "heavy_user_alerts",
        "incremental_window_sum",
        "stream_ack_matching",
        "stream_alert_cooldown",
        "stream_directory_totals",
        "stream_event_time_alerts",
        "stream_online_sessions",
        "stream_topic_throughput",
        "stream_topic_to_table",
        "stream_window_leaders",
    ],
)
def test_chunked_replay_of_large_archive_matches_sql(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr(replay, "_STATE_BYTES_PER_ROW", 2**40)
    monkeypatch.setattr(replay, "_MAX_ROWS_PER_TASK", 400)
    monkeypatch.setattr(replay, "_tasks_for", lambda spark, rows: 2)
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, sql_definitions()[name])


@pytest.mark.parametrize("epoch_second", [0, -3, -30_000_000])
def test_replay_includes_records_at_or_before_epoch(spark, topic, folder, epoch_second):
    add_parquet_file(
        topic.source.path,
        "topic_records",
        topic.records((epoch_second - START_EPOCH, "ann,female,28")),
    )
    window = SlidingWindow(19, 19)
    replay.replay(
        spark,
        partial(alerts.start_window_totals, path=topic.output, window=window),
        topic.source,
    )
    replay.replay(
        spark,
        partial(landing.start_landing, path=f"{folder}/landed"),
        topic.source,
        per_record=True,
    )
    assert collect_sorted_rows(spark.read.parquet(topic.output), "window_start") == [
        (epoch_second // 19 * 19 - START_EPOCH,)
    ]
    assert collect_sorted_rows(
        landing.read_landed_activity(spark, f"{folder}/landed"), "arrived_at"
    ) == [(epoch_second - START_EPOCH,)]


def test_dropped_rows_are_reported_after_batch_is_evicted_from_recent_progress(
    spark, topic
):
    topic.deliver(
        topic.records((500, "ann,female,1")), alerts.start_window_totals, topic.output
    )
    for index, ts in enumerate([1, 501, 502, 503, 504]):
        add_parquet_file(
            topic.source.path,
            "topic_records",
            topic.records((ts, "ann,female,1")),
            modified=START_EPOCH + index,
        )
    with settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}):
        query = alerts.start_window_totals(
            spark, topic.run, replace(topic.source, max_files_per_batch=1), topic.output
        )
        with pytest.raises(RuntimeError, match="behind the watermark"):
            await_and_check_late_rows(query)
    assert not any(
        state.numRowsDroppedByWatermark
        for batch in query.recentProgress
        for state in batch.stateOperators
    )


def test_router_splits_late_rows_from_on_time_rows(spark, topic, folder):
    router = LateRowRouter(spark, topic.source, f"{folder}/gate")
    for arrival_times in ([-START_EPOCH - 5, 100, 10], [5, 99, 99.5, 200], [150, 300]):
        add_parquet_file(
            topic.source.path,
            "topic_records",
            topic.records(*((ts, "ann,female,1") for ts in arrival_times)),
        )
        await_and_check_late_rows(router.start(topic.run))
        await_and_check_late_rows(
            landing.start_landing(spark, topic.run, router.passed, topic.output)
        )
    assert collect_sorted_rows(router.late_rows(), "arrived_at") == [
        (-START_EPOCH - 5,),
        (5,),
        (99,),
        (150,),
    ]
    landed = collect_sorted_rows(
        landing.read_landed_activity(spark, topic.output), "arrived_at"
    )
    assert landed == [(10,), (99.5,), (100,), (200,), (300,)]


def test_router_uses_previous_batch_watermark_and_forwards_rows_without_new_directories(
    spark, topic, folder
):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        router = LateRowRouter(
            spark,
            replace(topic.source, max_files_per_batch=1),
            f"{folder}/gate",
            keep_seconds=0,
        )
    output_dir = Path(router.passed.path)

    def run_and_list_dirs(batch_ids):
        for batch_id in batch_ids:
            records = topic.records(
                *((10 * batch_id + delta, "ann,female,1") for delta in (-15, 0, 0.5))
            )
            add_parquet_file(
                topic.source.path,
                "topic_records",
                records * 2,
                modified=START_EPOCH + batch_id,
            )
        routing_query, _ = queries = router.start(topic.run)
        await_and_check_late_rows(queries)
        assert routing_query._jsq.explainInternal(False).count("Exchange") == 1
        return [path for path in output_dir.rglob("*") if path.is_dir()]

    initial_dirs = run_and_list_dirs(range(3))
    add_parquet_file(
        output_dir, "topic_records", topic.records((999, "not in the log,female,1"))
    )
    assert (
        len(spark.read.parquet(str(output_dir)).inputFiles())
        == len(list(output_dir.glob("*.parquet"))) - 1
    )
    await_and_check_late_rows(
        landing.start_landing(spark, topic.run, router.passed, topic.output)
    )
    landed = collect_sorted_rows(
        landing.read_landed_activity(spark, topic.output), "arrived_at"
    )
    assert landed == [(ts,) for ts in (-15, 0, 0.5, 10, 10.5, 20, 20.5)]

    forwarded_files = list(output_dir.glob("part-*"))
    for path in forwarded_files:
        path.unlink()
    assert run_and_list_dirs(range(3, 10)) == initial_dirs
    assert not any(
        path.name in (output_dir / "_spark_metadata" / "9.compact").read_text()
        for path in forwarded_files
    )
    assert collect_sorted_rows(router.late_rows(), "arrived_at")[:2] == [(-5,), (5,)]


def test_consumer_processes_records_exactly_once_across_restarts(
    spark, topic, folder, monkeypatch
):
    positions = GroupPositions(spark, f"{folder}/positions")
    commits = [
        ("consumergroup", "topic", 0, 1),
        ("consumergroup", "topic", 1, 99),
        ("other", "topic", 0, 0),
    ]
    positions.import_commits(
        make_df(
            spark,
            "offset_commits",
            [(index, *row, 0) for index, row in enumerate(commits)],
        )
    )
    start = partial(
        consuming.start_consumer, spark, topic.source, positions, topic.output
    )

    def add(*partition_offsets, **overrides):
        records = [
            make_record(offset, "v", 0, partition=partition, **overrides)
            for partition, offset in partition_offsets
        ]
        add_parquet_file(topic.source.path, "topic_records", records * 2)

    add((0, 0), (0, 1), (1, 5))
    query = start()
    try:
        query.processAllAvailable()
        add((0, 1), (0, 3), (0, 2))
        query.processAllAvailable()
    finally:
        query.stop()

    add((1, 6))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(positions, "upsert", lambda _: 1 / 0)
        await_and_check_late_rows(start(every_seconds=None))
    add((0, 4), key=b"\x01")
    with pytest.raises(StreamingQueryException, match="not four bytes"):
        await_and_check_late_rows(start(every_seconds=None))
    add((0, 5))
    await_and_check_late_rows(start(every_seconds=None, skip_bad_keys=True))

    expected_batches = [[(0, 1), (1, 5)], [(0, 2), (0, 3)], [(1, 6)], [(0, 5)]]
    assert [
        read_text_output(path).splitlines()
        for path in sorted(Path(topic.output).glob("commit-*/lines"))
    ] == [
        [
            f"topic=topic, partition={partition}, offset={offset}, key={partition}, value=v"
            for partition, offset in batch
        ]
        for batch in expected_batches
    ]
    assert collect_sorted_rows(positions.rows(), "partition_no", "next_offset") == [
        (0, 0),
        (0, 6),
        (1, 7),
    ]


def test_hourly_totals_use_latest_user_lookup_at_window_close(spark, topic, folder):
    user_lookup = UserLookup(spark, f"{folder}/directory")
    topic.deliver(
        topic.records((1, "ann,female,5")),
        usage.start_directory_totals,
        topic.output,
        user_lookup,
    )
    user_lookup.upsert(make_df(spark, "user_directory", [(1, "ann", "male")]))
    topic.deliver(
        topic.records((9000, "zed,male,0")),
        usage.start_directory_totals,
        topic.output,
        user_lookup,
    )
    assert collect_sorted_rows(usage.read_directory_totals(spark, topic.output)) == [
        (0, "male", 1, 5, 1)
    ]


def test_stream_sizing_scales_shuffle_partitions_and_preserves_checkpoint_defaults(
    spark,
):
    small_conf = replay.get_stream_sizing_conf(spark, 10)
    large_conf = replay.get_stream_sizing_conf(spark, 10**6)
    assert int(small_conf["spark.sql.shuffle.partitions"]) < int(
        large_conf["spark.sql.shuffle.partitions"]
    )
    assert not any(
        "checkpointFileManager" in key or "fileChecksum" in key
        for key in small_conf | large_conf
    )


def test_replay_fails_when_watermark_drops_rows(spark, topic):
    topic.deliver(
        topic.records((500, "ann,female,1")), alerts.start_window_totals, topic.output
    )
    add_parquet_file(
        topic.source.path, "topic_records", topic.records((1, "ann,female,1"))
    )
    with pytest.raises(RuntimeError, match="behind the watermark"):
        await_and_check_late_rows(
            alerts.start_window_totals(spark, topic.run, topic.source, topic.output)
        )
