"""Test salting when an offset becomes or stops being a hot key while sends and records are in join state across a restart."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from staywatch.session import IN_MEMORY_STATE_CONF, ROCKSDB_STATE_CONF, settings
from staywatch.sources.feeds import ReceiptFolder
from staywatch.sources.topics import TopicFolder
from staywatch.streaming import acks
from staywatch.streaming.ack_lanes import SaltingPlan
from staywatch.streaming.runs import Run, await_and_check_late_rows
from tests.tables import add_parquet_file, make_record, collect_sorted_rows

NUM_PARTITIONS = 3
BULK_OFFSETS = range(900)


class AckMatchingHarness:
    """Harness for the ack matching job and its two sources. Each ``deliver`` call restarts the job."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.run = Run(f"{folder}/checkpoint")
        self.output = f"{folder}/matches"
        self.records = TopicFolder(
            f"{folder}/topics", max_delay_seconds=1, lead_seconds=60
        )
        self.receipts = ReceiptFolder(
            f"{folder}/receipts", max_delay_seconds=1, lead_seconds=60
        )
        self.calm = ReceiptFolder(f"{folder}/calm")
        add_parquet_file(self.calm.path, "send_receipts", [])

    def deliver(self, send_groups, arrival_times, **options):
        receipt_rows = [
            (send_id, "c", "topic", 0, 0, "v", 0, ts, offset, None)
            for send_ids, offset, ts in send_groups
            for send_id in send_ids
        ]
        add_parquet_file(self.receipts.path, "send_receipts", receipt_rows)
        add_parquet_file(
            self.records.path,
            "topic_records",
            [make_record(offset, "v", ts) for offset, ts in arrival_times.items()],
        )
        await_and_check_late_rows(
            acks.start_ack_matching(
                self.spark,
                self.run,
                self.records,
                self.receipts,
                self.output,
                **options,
            )
        )

    def lanes(self):
        return SaltingPlan(
            *json.loads(Path(f"{self.run.checkpoint}/acks-lanes").read_text())
        )

    def verdicts(self):
        return collect_sorted_rows(
            acks.read_ack_matches(self.spark, self.output), "send_id", "matched"
        )

    def rows_per_task(self, condition):
        matches_df = acks.read_ack_matches(self.spark, self.output).filter(condition)
        return [
            count
            for (count,) in collect_sorted_rows(
                matches_df.groupBy("_metadata.file_name").count(), "count"
            )
        ]


@pytest.fixture
def matching(spark, folder):
    with settings(spark, {"spark.sql.shuffle.partitions": str(NUM_PARTITIONS)}):
        yield AckMatchingHarness(spark, folder)


def test_newly_hot_offset_is_salted_and_earlier_send_still_matches(matching):
    matching.deliver([([-1], 7, 10)], {1: 5})
    matching.deliver([(BULK_OFFSETS, 7, 20)], {7: 30})
    assert matching.verdicts() == [(send_id, True) for send_id in [-1, *BULK_OFFSETS]]
    row_counts = matching.rows_per_task("matched")
    assert len(row_counts) == NUM_PARTITIONS and max(row_counts) < len(BULK_OFFSETS) / 2


@pytest.mark.parametrize(
    "state", [IN_MEMORY_STATE_CONF, ROCKSDB_STATE_CONF], ids=["in_memory", "on_disk"]
)
def test_sends_stay_unsalted_while_they_can_match_an_earlier_unsalted_record(
    spark, matching, state
):
    with settings(spark, state):
        matching.deliver([([-3], None, 10)], {7: 10})
        matching.deliver(
            [([-2, -1], 7, 130), (BULK_OFFSETS, 7, 130.001), ([-4], None, 900)],
            {7: 10, 9: 900},
        )
    assert matching.verdicts() == [
        (send_id, send_id < 0) for send_id in [-2, -1, *BULK_OFFSETS]
    ]
    row_counts = matching.rows_per_task("NOT matched")
    assert len(row_counts) == NUM_PARTITIONS and max(row_counts) < len(BULK_OFFSETS) / 2


def test_record_for_previously_hot_offset_is_replicated_until_salted_sends_expire(
    matching,
):
    matching.deliver([(BULK_OFFSETS, 7, 10)], {1: 5})
    matching.deliver(
        [([-1], 7, 20), ([-2], None, 900)], {7: 30, 9: 900}, history=matching.calm
    )
    assert matching.verdicts() == [(send_id, True) for send_id in [-1, *BULK_OFFSETS]]
    assert (len(matching.lanes().dealt), len(matching.lanes().copied)) == (0, 1)
    matching.deliver([], {}, history=matching.calm)
    assert matching.lanes() == SaltingPlan([], [], [])


def test_salting_survives_crash_between_table_write_and_checkpoint_commit(
    spark, matching
):
    with settings(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        matching.deliver([([-1], None, 5)], {1: 5})
        matching.deliver([(BULK_OFFSETS, 7, 10)], {2: 6})
        for file_name in ("1", ".1.crc"):
            Path(f"{matching.run.checkpoint}/acks/commits/{file_name}").unlink(
                missing_ok=True
            )
        matching.deliver([], {7: 30}, history=matching.calm)
    assert matching.verdicts() == [(send_id, True) for send_id in BULK_OFFSETS]
