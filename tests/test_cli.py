"""Test that each CLI job runs and writes its output."""

from __future__ import annotations

import shlex
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from staywatch.catalog import QUERIES
from staywatch.cli import main
from staywatch.plans.logs.loads import UserTotals
from staywatch.session import settings
from staywatch.sources.storage import Location, shared_folder
from staywatch.sources.topics import TopicFolder
from staywatch.streaming.landing import read_landed_activity
from staywatch.streaming.late_rows import LateRowRouter
from staywatch.streaming.replay import get_stream_sizing_conf
from tests.tables import (
    add_parquet_file,
    make_record,
    collect_sorted_rows,
    read_text_output,
    write_tables,
)

STREAM_ARGS = "{records} {out} {tmp}/checkpoint"
COMMANDS = [
    "query consumer_lag {data} {out}",
    "heavy-users-sql {logs} {out}",
    "check-logs {logs} {out}",
    "load-logs {logs} {out}",
    "merge-totals {logs} {out}",
    "load-days {data} {out} --first-day 2025-03-01",
    "load-directory {data} {out}",
    "publish {data} {out} {tmp}/refused",
    "resend {data} {out} {tmp}/ledger",
    "restore {data} {out} {tmp}/positions {tmp}/ledger",
    "compact {records} {out}",
    "backfill {records} {out}",
    "export-logs {records} {out}",
    "erase {data}/user_directory.parquet {data} {out} {tmp}/account",
    f"arrival-alerts {STREAM_ARGS} --window 20 --slide 20",
    f"send-time-alerts {STREAM_ARGS}",
    f"notify {STREAM_ARGS}",
    f"moving-sums {STREAM_ARGS}",
    f"sessions {STREAM_ARGS}",
    f"leaderboard {STREAM_ARGS}",
    f"directory-totals {STREAM_ARGS} {{tmp}}/directory",
    f"land {STREAM_ARGS}",
    f"archive {STREAM_ARGS} --max-bytes 0",
    f"throughput {STREAM_ARGS}",
    f"silences {STREAM_ARGS}",
    f"match-acks {STREAM_ARGS} {{data}}/send_receipts.parquet",
    "watch-logs {logs} {out} {tmp}/checkpoint",
]


@pytest.fixture
def run(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        activity_reports=[(1, "ann", "female", 130, 0, 0)],
        user_directory=[(1, "ann", "female")],
        topic_records=[
            make_record(0, "ann,female,60", 1),
            make_record(1, "cal,male,1", 9000),
        ],
        send_receipts=[(1, "client", "topic", 0, 0, "lost", 0, 1, None, "timeout")],
        topic_partitions=[("topic", 0, None)],
    )
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a.log").write_text("ann,female,130\ncal,male,40\n")
    paths = {
        "tmp": tmp_path,
        "out": tmp_path / "out",
        "logs": tmp_path / "logs",
        "data": data_dir,
    }
    with settings(spark, get_stream_sizing_conf(spark, rows=0)):
        yield lambda command: main(
            shlex.split(
                command.format(records=f"{data_dir}/topic_records.parquet", **paths)
            )
        )


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.split()[0])
def test_job_writes_output(run, tmp_path, command):
    run(command)
    assert list(Path(tmp_path / "out").rglob("part-*"))


def test_options_are_passed_to_heavy_users_job(run, tmp_path):
    run("heavy-users {logs} {out} --segment male --threshold 39")
    assert read_text_output(tmp_path / "out") == "cal,40\n"


def test_reads_arguments_from_file(run, tmp_path):
    (tmp_path / "site.args").write_text("--segment=male\n--threshold=39\n")
    run("heavy-users {logs} {out} @{tmp}/site.args")
    assert read_text_output(tmp_path / "out") == "cal,40\n"


def test_generated_traffic_can_be_consumed(run, tmp_path):
    run("generate {tmp}/topics --topic load --partitions 2")
    run("consume {tmp}/topics {tmp}/positions {out} --topic load")
    lines = read_text_output(tmp_path / "out").splitlines()
    assert len(lines) == 20_000 and lines[-1].startswith(
        "topic=load, partition=1, offset=9999, key=1, value=kafka"
    )


def test_run_fails_on_rows_exceeding_source_max_delay(run, tmp_path):
    strict_command = f"land {STREAM_ARGS}"
    lenient_command = "land {records} {tmp}/all {tmp}/patient --max-delay 9000"
    run(strict_command)
    run(lenient_command)
    add_parquet_file(
        tmp_path / "data" / "topic_records.parquet",
        "topic_records",
        [make_record(2, "bea,female,1", 5)],
    )
    run(lenient_command)
    assert len(pq.read_table(tmp_path / "all")) == 3
    with pytest.raises(RuntimeError, match="behind the watermark"):
        run(strict_command)


def test_long_running_job_quarantines_late_rows(spark, run, tmp_path):
    def drain_streams():
        for query in spark.streams.active * 2:
            query.processAllAvailable()

    records_path = tmp_path / "data" / "topic_records.parquet"
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(run, f"land {STREAM_ARGS} --every 1")
        try:
            while len(spark.streams.active) < 3 and not job.done():
                time.sleep(0.2)
            drain_streams()
            add_parquet_file(
                records_path,
                "topic_records",
                [
                    make_record(2, "late,female,1", 5),
                    make_record(3, "bea,female,1", 9001),
                ],
            )
            drain_streams()
        finally:
            for query in spark.streams.active:
                query.stop()
        job.result()
    assert collect_sorted_rows(
        read_landed_activity(spark, str(tmp_path / "out")), "msg_offset"
    ) == [(0,), (1,), (3,)]
    router = LateRowRouter(
        spark, TopicFolder(str(records_path)), str(tmp_path / "checkpoint" / "records")
    )
    assert collect_sorted_rows(router.late_rows(), "msg_offset") == [(2,)]


def test_job_cleans_up_scratch_directories(spark, run):
    entries_before = Location(spark, shared_folder(spark)).child_names()
    run("query heavy_users {data} {out}")
    assert Location(spark, shared_folder(spark)).child_names() == entries_before


def test_stream_commits_can_be_merged(run, tmp_path):
    run(f"leaderboard {STREAM_ARGS}")
    run("merge-commits {out} leaders")
    (merged_path,) = (tmp_path / "out" / "_merged" / "leaders").glob("until-*")
    assert pq.read_table(merged_path)["name"].to_pylist() == ["ann"]


def test_totals_remain_correct_after_deleting_superseded_snapshots(
    spark, run, tmp_path, capsys
):
    def merge_and_list_superseded(log_name):
        (tmp_path / "logs" / log_name).write_text("ann,female,1\n")
        run("merge-totals {logs} {out}")
        run("list-superseded {out} totals --keep 1")
        return capsys.readouterr().out.splitlines()

    assert merge_and_list_superseded("b.log") == []
    (superseded_path,) = merge_and_list_superseded("c.log")
    shutil.rmtree(superseded_path)
    assert merge_and_list_superseded("d.log") == [
        f"{tmp_path}/out/commit-0000000002/totals"
    ]
    totals_df = UserTotals(spark, str(tmp_path / "out")).totals()
    assert collect_sorted_rows(totals_df, "name", "total_stay_time") == [
        ("ann", 133),
        ("cal", 40),
    ]
    with pytest.raises(ValueError, match="newest state"):
        run("list-superseded {out} totals --keep 0")


def test_live_job_rejects_window_not_multiple_of_slide(run):
    with pytest.raises(ValueError, match="multiple of the slide"):
        run(f"live-alerts {STREAM_ARGS} --window 25 --slide 10")


def test_lists_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys() and "None" not in descriptions.values()
