"""Tests for replaying an archive that exceeds state store memory through jobs that keep per-record state."""

from __future__ import annotations

from functools import partial

import pytest

from staywatch.catalog import QUERIES
from staywatch.definitions import sql_definitions
from staywatch.session import (
    IN_MEMORY_STATE_CONF,
    ROCKSDB_STATE_CONF,
    STATE_STORE_PROVIDER_KEY,
)
from staywatch.sources.feeds import ReceiptFolder
from staywatch.sources.tables import table_path
from staywatch.sources.topics import topic_archive
from staywatch.streaming import acks, replay
from staywatch.streaming.ack_lanes import SaltingPlan
from tests.comparing import assert_matches_sql
from tests.tables import make_record, write_tables

NUM_RECORDS = 2000
MAX_STATE_ROWS = 1500


@pytest.fixture(autouse=True)
def little_memory(spark, monkeypatch):
    executors = spark._jsc.sc().statusTracker().getExecutorInfos()
    monkeypatch.setattr(
        replay,
        "_STATE_BYTES_PER_ROW",
        sum(e.totalOnHeapStorageMemory() for e in executors) // MAX_STATE_ROWS,
    )
    monkeypatch.setattr(replay, "_MIN_ROWS_PER_TASK", 300)


def write_archive(tmp_path, interval_seconds):
    """Write evenly spaced records, some duplicated. Acks stop halfway and straddle both bounds of the join window."""
    records = [
        make_record(offset, "ann,female,1", offset * interval_seconds)
        for offset in range(NUM_RECORDS)
    ]
    delays = [0, 120, -120, 120.001, -120.001]
    receipts = [
        (
            offset,
            "c",
            "topic",
            0,
            0,
            "v",
            0,
            offset * interval_seconds + delays[offset % 5],
            offset,
            None,
        )
        for offset in range(0, NUM_RECORDS // 2, 2)
    ]
    return write_tables(
        tmp_path / "data",
        topic_records=records + records[::50],
        send_receipts=receipts + receipts[::50],
    )


def run_ack_replay(spark, data_dir, path):
    """Replay ack matching, verify the result, and return the state store providers and queries of all runs."""
    runs = []

    def start_job(
        *args,
        start=partial(acks.start_ack_matching, path=path, lanes=SaltingPlan([], [])),
    ):
        runs.append((spark.conf.get(STATE_STORE_PROVIDER_KEY), start(*args)))
        return runs[-1][1]

    feeds = topic_archive(data_dir), ReceiptFolder(
        table_path(data_dir, "send_receipts")
    )
    replay.replay(spark, start_job, *feeds, min_slices=2, per_record=True)
    assert_matches_sql(
        acks.read_ack_matches(spark, path),
        data_dir,
        sql_definitions()["stream_ack_matching"],
    )
    return zip(*runs)


def test_state_stays_bounded_and_in_memory_after_one_feed_ends(spark, tmp_path):
    providers, queries = run_ack_replay(
        spark, write_archive(tmp_path, 20), f"{tmp_path}/matches"
    )
    assert providers == (IN_MEMORY_STATE_CONF[STATE_STORE_PROVIDER_KEY],) * 2
    state_row_counts = [
        state.numRowsTotal
        for query in queries
        for batch in query.recentProgress
        for state in batch.stateOperators
    ]
    assert 0 < max(state_row_counts) < NUM_RECORDS * 0.4


def test_state_uses_rocksdb_when_all_records_fall_within_join_window(spark, tmp_path):
    providers, _ = run_ack_replay(
        spark, write_archive(tmp_path, 0.01), f"{tmp_path}/matches"
    )
    assert providers == (ROCKSDB_STATE_CONF[STATE_STORE_PROVIDER_KEY],) * 2


@pytest.mark.parametrize("name", ["stream_online_sessions", "stream_topic_to_table"])
def test_other_jobs_match_sql_when_replay_is_sliced_to_fit_memory(
    spark, tmp_path, name
):
    data_dir = write_archive(tmp_path, 30)
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, sql_definitions()[name]
    )
