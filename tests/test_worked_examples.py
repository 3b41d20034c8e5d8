"""Small test cases with hand-computed expected results, independent of the SQL definitions."""

from __future__ import annotations

import pytest

from staywatch.catalog import QUERIES
from staywatch.plans.topics.consumer import GroupPositions
from staywatch.plans.topics.restore import run_restore
from staywatch.sources.topics import TopicFolder
from tests.tables import (
    add_parquet_file,
    nth_day,
    make_df,
    make_record,
    collect_sorted_rows,
    write_tables,
)

HOUR = 3600


@pytest.fixture
def run(spark, folder):
    return lambda query_name, **tables: QUERIES[query_name](
        spark, write_tables(folder, **tables)
    )


def make_commits(*rows):
    """Build offset commits on ``topic`` from (group, partition, offset, timestamp) tuples, with sequential IDs."""
    return [
        (commit_id, group, "topic", *rest)
        for commit_id, (group, *rest) in enumerate(rows)
    ]


def test_commit_delay(run):
    records = [
        make_record(0, "v", 10),
        make_record(1, "v", 20),
        make_record(1, "v", 20),
        make_record(5, "v", 30),
        make_record(6, "v", HOUR),
    ]
    positions = [(None, 11), (1, 12), (6, 25), (0, 26), (6, 99)]
    commits = make_commits(
        ("other", 0, 9, 0), *(("consumergroup", 0, *position) for position in positions)
    )
    # Commit delays: 2 s for offset 0, 5 s for offset 1, -5 s for offset 5 (before arrival). Offset 6 is uncommitted.
    assert collect_sorted_rows(
        run("commit_delay", topic_records=records, offset_commits=commits)
    ) == [
        (0, 0, 3, 3, pytest.approx(2000 / 3), 5000),
        (0, HOUR, 1, 0, None, None),
    ]


def test_consumer_lag(run):
    records = [
        make_record(offset, "v", 0, partition=partition)
        for partition in range(5)
        for offset in (10, 12, 12, 80)
    ]
    positions = [(0, 81), (0, 11), (1, 82), (2, 9), (3, 12), (3, None), (7, 4)]
    lag_df = run(
        "consumer_lag",
        topic_records=records,
        offset_commits=make_commits(*(("g", *position, 0) for position in positions)),
    )
    assert collect_sorted_rows(lag_df.drop("group_name", "topic")) == [
        (0, 11, 81, "ok", 2),
        (1, 82, 81, "past_end", 3),
        (2, 9, 81, "before_start", 3),
        (3, None, 81, "no_position", 3),
        (4, None, 81, "no_position", 3),
        (7, 4, None, "no_records", 0),
    ]


def test_offsets_for_time(run):
    timestamps = [
        (5, None),
        (6, 10),
        (HOUR + 1, HOUR),
        (HOUR + 2, 20),
        (2 * HOUR, 2 * HOUR - 1),
    ]
    records = [
        make_record(offset, "v", arrived_at, sent=sent_at)
        for offset, (arrived_at, sent_at) in enumerate(timestamps, start=3)
    ]
    partitions = [("topic", 0, None), ("topic", 1, None), ("idle", 0, None)]
    assert collect_sorted_rows(
        run(
            "offsets_for_time", topic_records=records, topic_partitions=partitions
        ).drop("topic")
    ) == [
        (0, 0, 4),
        (0, HOUR, 5),
        (0, 2 * HOUR, 8),
        (1, 0, None),
        (1, HOUR, None),
        (1, 2 * HOUR, None),
    ]


def test_threshold_crossings(run):
    sessions = [
        (1, "ann", 100, 10),
        (1, "ann", 100, 10),
        (3, "ann", 1, 20),
        (2, "ann", 20, 20),
        (4, "ann", -50, 30),
    ]
    sessions += [
        (5, "ann", 90, 40),
        (6, "bea", 120, 10),
        (7, "bea", 1, 24 * HOUR),
        (8, "Ann", 121, 50),
    ]
    reports = [
        (report_id, name, "female", minutes, ts, ts)
        for report_id, name, minutes, ts in sessions
    ]
    assert collect_sorted_rows(
        run(
            "threshold_crossings",
            activity_reports=[*reports, (9, "cal", "male", 500, 0, 0)],
        )
    ) == [
        (nth_day(0), "Ann", 8, 50, 121, 1),
        (nth_day(0), "ann", 3, 20, 121, 3),
    ]


def test_send_reconciliation(run):
    records = [
        make_record(1, "a", 5),
        make_record(2, "b", 5),
        make_record(3, "b", 5),
        make_record(4, None, 5),
    ]
    sends = [
        ("a", 5, 1),
        ("a", 6, 1),
        ("x", 5, 2),
        ("a", 5, 9),
        ("b", 5, None),
        ("b", 6, None),
        (None, 5, None),
    ]
    receipts = [
        (receipt_id, "c", "topic", 0, 7, value, ts, ts, offset, None)
        for receipt_id, (value, ts, offset) in enumerate(sends)
    ]
    assert collect_sorted_rows(
        run("send_reconciliation", topic_records=records, send_receipts=receipts * 2)
    ) == [
        (0, "confirmed", 1),
        (1, "changed", None),
        (2, "changed", None),
        (3, "missing", None),
        (4, "landed", 2),
        (5, "lost", None),
        (6, "landed", 4),
    ]


def test_retention_losses(run):
    # Retention starts at hours 0, 2, 2 and 3. The records are consumed at hours 6, 9, 9 and never; now is hour 20.
    records = [
        make_record(offset, "v", hour * HOUR)
        for offset, hour in [(10, 0), (11, 2), (15, 1), (16, 3)]
    ]
    commits = make_commits(
        ("g", 0, 11, 6 * HOUR),
        ("g", 0, 18, 0),
        ("g", 0, 16, 9 * HOUR),
        ("g", 0, 12, 20 * HOUR),
    )
    losses_df = run(
        "retention_losses",
        topic_records=records,
        offset_commits=commits,
        topic_settings=[("topic", -1)],
    )
    assert collect_sorted_rows(
        losses_df.drop("group_name", "topic", "partition_no", "retention_ms")
    ) == [
        ("12h", 1, 16, 16),
        ("24h", 0, None, None),
        ("48h", 0, None, None),
        ("6h", 3, 11, 16),
        ("configured", 0, None, None),
    ]


def test_restore_preserves_order_remaps_offsets_and_is_idempotent(spark, folder):
    class UnreachableTopicFolder(TopicFolder):
        def publish_in_order(self, messages, label=None, **options):
            raise OSError("the brokers are down")

    records_df = make_df(
        spark,
        "topic_records",
        [make_record(offset, str(offset), 0) for offset in (70, 5, 9, 9)],
    )
    commits = make_commits(
        ("mid", 0, 9, 0), ("done", 0, 71, 0), ("over", 0, 72, 0), ("gone", 0, None, 0)
    )
    destination = TopicFolder(f"{folder}/topics")
    positions = GroupPositions(spark, f"{folder}/positions")

    def restore(target):
        run_restore(
            records_df,
            make_df(spark, "offset_commits", commits),
            target,
            positions,
            f"{folder}/ledger",
        )

    with pytest.raises(OSError):
        restore(UnreachableTopicFolder(destination.path))
    assert positions.rows().collect() == []
    restore(destination)
    restore(UnreachableTopicFolder(destination.path))
    assert collect_sorted_rows(destination.read(spark), "msg_offset", "msg_value") == [
        (0, b"5"),
        (1, b"9"),
        (2, b"70"),
    ]
    assert collect_sorted_rows(positions.rows(), "group_name", "next_offset") == [
        ("done", 3),
        ("mid", 1),
        ("over", 0),
    ]


def test_restore_rejects_non_empty_topics_but_resumes_interrupted_run(
    spark, folder, monkeypatch
):
    records_df = make_df(
        spark, "topic_records", [make_record(offset, "v", 0) for offset in (5, 6, 7)]
    )
    commits_df = make_df(spark, "offset_commits", make_commits(("g", 0, 7, 0)))
    destination = TopicFolder(f"{folder}/topics")
    positions = GroupPositions(spark, f"{folder}/positions")
    add_parquet_file(
        destination.path,
        "topic_records",
        [make_record(0, "unrelated", 0, topic="other")],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(positions, "upsert", lambda _: 1 / 0)
        run_restore(records_df, commits_df, destination, positions, f"{folder}/ledger")
    with pytest.raises(ValueError, match="already holds records"):
        run_restore(
            records_df, commits_df, destination, positions, f"{folder}/another-ledger"
        )
    assert positions.rows().collect() == []
    run_restore(records_df, commits_df, destination, positions, f"{folder}/ledger")
    assert collect_sorted_rows(destination.read(spark, "topic"), "msg_offset") == [
        (0,),
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(positions.rows(), "next_offset") == [(2,)]
