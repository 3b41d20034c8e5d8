"""The running consumer and the relay: bounded batches, positions out of range, and stops at every step."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from contextlib import contextmanager
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from staywatch.plans.topics.consumer import GroupPositions, plan_topic_reads
from staywatch.sources import feeds
from staywatch.sources.topics import TopicFolder
from staywatch.streaming.consuming import BatchDumps, start_consumer
from staywatch.streaming.group_reader import GroupReader, records_per_batch
from staywatch.streaming.relay import read_relayed, start_relay, stream_rekey_by_user
from staywatch.streaming.runs import await_and_check_late_rows
from tests.comparing import select
from tests.tables import (
    add_parquet_file,
    make_record,
    collect_sorted_rows,
    write_tables,
)

GROUP = "consumergroup"


@pytest.fixture
def source(folder):
    add_parquet_file(f"{folder}/topics", "topic_records", [])
    return TopicFolder(f"{folder}/topics")


@pytest.fixture
def positions(spark, folder):
    return GroupPositions(spark, f"{folder}/positions")


def append_records(source, offsets, text="ann,female,1", **changes):
    add_parquet_file(
        source.path,
        "topic_records",
        [make_record(offset, text, 0, **changes) for offset in offsets],
    )


@contextmanager
def running(query):
    try:
        yield query.processAllAvailable
    finally:
        query.stop()


class RecordingSink:
    """A sink that notes the places in each batch, and the positions that were saved before it."""

    def __init__(self, positions):
        self.positions = positions
        self.batches = []
        self.saved = []

    def holds(self, label):
        return False

    def write(self, records, batch_no, label):
        self.batches.append(
            sorted(set(collect_sorted_rows(records, "partition_no", "msg_offset")))
        )
        self.saved.append(
            dict(
                collect_sorted_rows(
                    self.positions.of(GROUP, "topic"), "partition_no", "next_offset"
                )
            )
        )

    def start(self, spark, source, folder, every_seconds=None):
        reader = GroupReader(
            spark,
            source,
            self.positions,
            self,
            f"{folder}/ledger",
            topics="topic",
            group=GROUP,
        )
        return reader.start(every_seconds)


def test_a_position_on_an_empty_partition_is_checked_when_its_first_records_arrive(
    spark, source, positions, folder
):
    positions.move(GROUP, {("topic", number): 5 for number in range(3)})
    with running(
        start_consumer(spark, source, positions, f"{folder}/dumps")
    ) as catch_up:
        for partition, offsets in [
            (0, range(3)),
            (0, range(2)),
            (0, range(3, 7)),
            (1, range(3, 7)),
        ]:
            append_records(source, offsets, partition=partition)
            catch_up()
    dumped = collect_sorted_rows(
        BatchDumps(spark, f"{folder}/dumps").messages(), "partition_no", "msg_offset"
    )
    assert dumped == [*((0, offset) for offset in range(7)), (1, 5), (1, 6)]
    assert collect_sorted_rows(positions.rows(), "partition_no", "next_offset") == [
        (0, 7),
        (1, 7),
        (2, 5),
    ]


def test_a_log_that_starts_afresh_is_read_from_its_start(
    spark, source, positions, folder
):
    sink = RecordingSink(positions)
    with running(
        sink.start(spark, replace(source, may_repeat=False), folder, every_seconds=1)
    ) as catch_up:
        for offsets in ([40, 41], [0, 1]):
            append_records(source, offsets)
            catch_up()
    assert sink.batches == [[(0, 40), (0, 41)], [(0, 0), (0, 1)]]


def test_a_backlog_is_bounded_by_default_and_saved_batch_by_batch(
    spark, source, positions, folder, monkeypatch
):
    monkeypatch.setattr(feeds, "BATCH_RECORDS_PER_TASK", 1)
    positions.move(GROUP, {("topic", 0): 2, ("topic", 1): 99, ("topic", 7): 3})
    for offsets in ([2**40, 70_000], range(6, 12), range(8)):
        append_records(source, offsets)
    append_records(source, range(7), partition=1)
    sink = RecordingSink(positions)
    await_and_check_late_rows(sink.start(spark, source, folder))
    unread = [(0, offset) for offset in (*range(2, 12), 70_000, 2**40)] + [
        (1, offset) for offset in range(7)
    ]
    assert sink.batches == [unread[:8], unread[8:16], unread[16:]]
    assert sink.saved == [{0: 2, 7: 3}, {0: 10, 7: 3}, {0: 2**40 + 1, 1: 4, 7: 3}]


def test_a_written_batch_is_not_sent_again_even_if_the_sink_cannot_tell(
    spark, source, positions, folder, monkeypatch
):
    sink = RecordingSink(positions)
    append_records(source, [0])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(positions, "upsert", lambda _: 1 / 0)
        await_and_check_late_rows(sink.start(spark, source, folder))
    append_records(source, [1])
    await_and_check_late_rows(sink.start(spark, source, folder))
    assert sink.batches == [[(0, 0)], [(0, 1)]]


@pytest.mark.parametrize("after_writing", [False, True])
def test_a_relay_that_stops_within_a_batch_loses_and_doubles_nothing(
    spark, source, positions, folder, after_writing
):
    class FailsInSecondBatch(TopicFolder):
        def publish_in_order(self, messages, label=None, **options):
            is_first = self.are_unused(spark, ["topic_by_user"])
            if is_first or after_writing:
                super().publish_in_order(messages, label, **options)
            if not is_first:
                raise OSError("the brokers are down")

    def relay(kind):
        places = source, kind(f"{folder}/users"), positions, f"{folder}/ledger"
        await_and_check_late_rows(
            start_relay(spark, *places, every_seconds=None, max_records=3)
        )

    positions.move("other", {("topic", 0): 1})
    append_records(source, range(4))
    with pytest.raises(StreamingQueryException, match="brokers are down"):
        relay(FailsInSecondBatch)
    assert collect_sorted_rows(positions.of(GROUP, "topic"), "next_offset") == [(3,)]
    append_records(source, [9], topic="topic_mobile")
    relay(TopicFolder)
    relayed = collect_sorted_rows(
        read_relayed(spark, TopicFolder(f"{folder}/users")),
        "new_offset",
        "msg_offset",
        "new_key",
    )
    assert relayed == [(new, old, b"ann") for new, old in enumerate([0, 1, 2, 3, 9])]
    saved = [
        (GROUP, "topic", 0, 4),
        (GROUP, "topic_mobile", 0, 10),
        ("other", "topic", 0, 1),
    ]
    assert collect_sorted_rows(positions.rows()) == saved


def test_the_relay_opens_the_archive_once_for_each_step_and_not_for_each_topic(
    spark, folder, monkeypatch
):
    opened = []

    def watched(method):
        def open_archive(self, spark, topics=None):
            opened.append((method.__name__, topics))
            return method(self, spark, topics)

        return open_archive

    for method in (TopicFolder.read, TopicFolder.stream):
        monkeypatch.setattr(TopicFolder, method.__name__, watched(method))
    data_dir = write_tables(folder, topic_records=[make_record(0, "ann,female,1", 0)])
    assert stream_rekey_by_user(spark, data_dir).count() == 1
    assert opened == [
        (name, "topic,topic_mobile") for name in ("read", "read", "stream")
    ]


def test_topics_that_share_a_scan_keep_their_own_positions_and_their_odd_records(
    spark, source, positions, folder
):
    saved = {
        ("a", 0): 1,
        ("a", 1): 99,
        ("a", 2): 3,
        ("a", 7): 5,
        ("b", 0): 2,
        ("b", 1): 2,
        ("empty", 0): 4,
    }
    positions.move(GROUP, saved)
    # Made up for the test: records without a topic, an offset or a value, and repeated ones.
    for topic in ("a", "b", "other", None):
        for partition, text in enumerate(["ann,female,1", None, ""]):
            append_records(
                source, [0, 1, 2, 2, None], text, topic=topic, partition=partition
            )
    users = TopicFolder(f"{folder}/users")
    await_and_check_late_rows(
        start_relay(
            spark,
            source,
            users,
            positions,
            f"{folder}/ledger",
            topics="a,b,empty",
            every_seconds=None,
        )
    )
    whole = [None, 0, 1, 2]
    unread = {
        ("a", 0): [1, 2],
        ("a", 1): whole,
        ("b", 0): [2],
        ("b", 1): [2],
        ("b", 2): whole,
    }
    relayed = collect_sorted_rows(
        read_relayed(spark, users), "topic", "partition_no", "msg_offset"
    )
    assert relayed == [
        (*partition, offset)
        for partition, offsets in unread.items()
        for offset in offsets
    ]
    assert {
        (topic, no): at for _, topic, no, at in collect_sorted_rows(positions.rows())
    } == saved | dict.fromkeys(unread, 3)


def test_the_backlog_of_several_topics_is_counted_in_one_scan_that_gets_each_position(
    spark, source, positions
):
    positions.move(GROUP, {("a", 0): 3, ("b", 0): 700})
    append_records(source, [2, 3, 4, 4], topic="a")
    append_records(source, [4, 699, 700], topic="b")
    first, second = plan_topic_reads(spark, source, "a,b", positions.of(GROUP, "a,b"))
    append_records(source, [5], topic="a")
    assert records_per_batch(spark, [first, second], batches=1) == 3
    scans = (
        first.records(spark, second)._jdf.queryExecution().sparkPlan().collectLeaves()
    )
    assert scans.size() == 1
    assert "GreaterThanOrEqual(msg_offset,700)" in scans.head().metadata().apply(
        "PushedFilters"
    )


def test_planned_readings_are_not_trusted_once_the_positions_have_moved(
    spark, source, positions
):
    append_records(source, range(2))
    planned = plan_topic_reads(spark, source, "topic", positions.of(GROUP, "topic"))
    append_records(source, range(2, 6))
    positions.move(GROUP, {("topic", 0): 4})
    (reading,) = plan_topic_reads(
        spark, source, "topic", positions.of(GROUP, "topic"), planned
    )
    assert (reading.starts, reading.ends) == ({0: 4}, {0: 6})


def test_the_relay_gathers_each_user_and_keeps_each_source_in_order(spark, data_dir):
    rows = sorted(stream_rekey_by_user(spark, data_dir).collect())
    unread = """SELECT topic, partition_no, msg_offset, msg_value
                FROM records JOIN log_ends USING (topic, partition_no)
                LEFT JOIN (FROM positions WHERE group_name = 'consumergroup') USING (topic, partition_no)
                WHERE topic IN ('topic', 'topic_mobile')
                  AND (next_offset IS NULL OR next_offset > end_offset OR msg_offset >= next_offset)"""
    assert [row[:4] for row in rows] == sorted(select(data_dir, unread))
    assert all(
        row.new_key == (row.msg_value and row.msg_value.partition(b",")[0])
        for row in rows
    )

    homes = {
        (row.new_key, row.new_partition) for row in rows if row.new_key is not None
    }
    assert len(homes) == len(dict(homes)) and {
        row.new_partition for row in rows
    } <= set(range(12))
    assert (
        len(homes) < 100
        or max(Counter(dict(homes).values()).values()) <= len(homes) / 4
    )
    assert len({(row.new_partition, row.new_offset) for row in rows}) == len(rows)
    assert max(Counter(row.batch_no for row in rows).values()) <= math.ceil(
        len(rows) / 4
    )
    rising = defaultdict(list)
    for row in rows:
        rising[row.topic, row.partition_no].append(row.batch_no)
        rising[row.topic, row.partition_no, row.new_partition].append(row.new_offset)
    assert all(values == sorted(values) for values in rising.values())
