"""Tables that are built over several runs."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from staywatch.plans.alerts.history import backfill_alerts
from staywatch.plans.topics.archive import compact_records
from staywatch.plans.usage.daily import DailyHeavyUsers
from staywatch.plans.usage.segments import UserLookup
from staywatch.session import settings
from staywatch.sources.saved import SavedTables
from staywatch.sources.storage import (
    Location,
    scratch_space,
    shared_folder,
    new_work_folder_path,
)
from tests.tables import nth_day, make_df, make_record, collect_sorted_rows

DAY = 86400


def test_late_reports_add_and_remove_rows_of_their_day(spark, folder):
    reports = make_df(
        spark,
        "activity_reports",
        [
            (1, "ann", "female", 130, 10, 10),
            (2, "bea", "female", 100, DAY + 10, DAY + 10),
            (3, "ann", "female", -20, 20, 2 * DAY),
            (4, "bea", "female", 30, DAY + 20, 2 * DAY),
            (4, "bea", "female", 30, DAY + 20, 2 * DAY),
        ],
    )
    table = DailyHeavyUsers(spark, folder)
    table.load(reports, last_day=nth_day(1))
    assert collect_sorted_rows(table.rows()) == [(nth_day(0), "ann", 130, 0)]

    restated = [(nth_day(1), "bea", 130, 30)]
    table.load(reports, nth_day(2), nth_day(2))
    assert collect_sorted_rows(table.rows()) == restated
    table.load(reports, last_day=nth_day(1))
    assert collect_sorted_rows(table.rows()) == restated
    assert f"report_day={nth_day(1)}" in os.listdir(f"{folder}/heavy")


def test_an_older_directory_entry_never_overwrites_a_newer_one(spark, folder):
    newer = make_df(
        spark,
        "user_directory",
        [(5, "ann", None), (6, "bea", "female"), (7, None, "male")],
    )
    older = make_df(
        spark,
        "user_directory",
        [(1, "ann", "female"), (2, "bea", "male"), (3, "Bea", "male")],
    )
    for load in (newer, older, older):
        UserLookup(spark, folder).upsert(load)
    assert collect_sorted_rows(UserLookup(spark, folder).rows()) == [
        ("Bea", "male", 3),
        ("ann", None, 5),
        ("bea", "female", 6),
    ]


def test_a_backfill_replaces_its_own_days_only(spark, folder):
    first = make_record(0, "ann,female,55", 5)
    second = make_record(1, "bea,female,60", DAY + 5)
    backfill_alerts(make_df(spark, "topic_records", [first, second]), folder)
    assert collect_sorted_rows(
        backfill_alerts(make_df(spark, "topic_records", [second]), folder)
    ) == [
        (0, 60, "ann", 55, nth_day(0)),
        (DAY, DAY + 60, "bea", 60, nth_day(1)),
    ]
    correction = make_record(2, "ann,female,-1", DAY, sent=6)
    assert collect_sorted_rows(
        backfill_alerts(make_df(spark, "topic_records", [first, correction]), folder),
        "name",
    ) == [("bea",)]


def test_compaction_keeps_bad_bytes_and_can_be_repeated(spark, folder):
    # The malformed key and value are made up for the test.
    rows = [
        make_record(0, "ok", 0),
        make_record(0, "ok", 0),
        make_record(1, None, 1, value=b"\xff"),
        make_record(2, "k", DAY, key=b"\x01"),
    ]
    compact_records(make_df(spark, "topic_records", rows), folder)
    table = compact_records(make_df(spark, "topic_records", rows[:3]), folder)
    assert collect_sorted_rows(
        table, "msg_offset", "copies", "value_text", "raw_key", "raw_value"
    ) == [
        (0, 2, "ok", None, None),
        (1, 1, "\ufffd", b"\0\0\0\0", b"\xff"),
        (2, 1, "k", b"\x01", b"k"),
    ]
    assert sorted(os.listdir(f"{folder}/topic=topic")) == [
        f"arrival_day={nth_day(0)}",
        f"arrival_day={nth_day(1)}",
    ]


def commit_marker(saved: SavedTables, label: str) -> None:
    with saved.commit(label) as target:
        os.mkdir(f"{target}/marker")


def test_a_failed_commit_leaves_nothing(spark, folder):
    saved = SavedTables(spark, folder)
    with pytest.raises(OSError), saved.commit("broken"):
        raise OSError("stopped")
    assert os.listdir(folder) == [] and not saved.has("broken")


def test_a_commit_fails_if_another_run_got_there_first(spark, folder):
    with pytest.raises(RuntimeError, match="another run"), SavedTables(
        spark, folder
    ).commit("slow"):
        commit_marker(SavedTables(spark, folder), "fast")
    assert [commit.label for commit in SavedTables(spark, folder).recent()] == ["fast"]


def test_only_commits_of_the_same_run_are_dropped(spark, folder):
    commit_marker(SavedTables(spark, folder), "earlier-run")
    saved = SavedTables(spark, folder)
    for label in ("a", "b", "-7"):
        commit_marker(saved, label)
    saved.drop_superseded(keep=1)
    assert [label for label in ("earlier-run", "a", "b", "-7") if saved.has(label)] == [
        "earlier-run",
        "-7",
    ]
    assert len(list(Path(folder).glob("commit-*"))) == 2


def test_a_late_commit_touches_no_more_files_than_an_early_one(
    spark, folder, monkeypatch
):
    def lookups_for_commit(number):
        for earlier in range(1, number):
            Path(folder, f"commit-{earlier:010d}").mkdir(exist_ok=True)
        commit_marker(saved, f"before-{number}")
        calls = Counter()

        def counted(method):
            return lambda location: calls.update([method.__name__]) or method(location)

        with monkeypatch.context() as patch:
            for method in (Location.exists, Location.child_names):
                patch.setattr(Location, method.__name__, counted(method))
            assert (
                saved.has(f"before-{number}")
                and not saved.has("next")
                and saved.newest().number == number
            )
            commit_marker(saved, f"after-{number}")
        return calls

    saved = SavedTables(spark, folder)
    early = lookups_for_commit(10)
    late = lookups_for_commit(1000)
    assert early == late and "child_names" not in late


def test_a_lost_or_stale_pointer_is_mended(spark, folder):
    saved = SavedTables(spark, folder)
    for label in "abc":
        commit_marker(saved, label)
    for hint in ("1", ""):
        Location(spark, f"{folder}/_newest").write_text(hint, overwrite=True)
        assert saved.newest().label == "c"


def test_compacting_an_append_table_keeps_its_rows_in_fewer_files(spark, folder):
    saved = SavedTables(spark, folder)
    for number in range(5):
        with saved.commit() as target:
            spark.range(number, number + 1, numPartitions=1).write.parquet(
                f"{target}/numbers"
            )
        if number in (2, 3):
            saved.compact("numbers")
    table = saved.read("numbers", "id bigint")
    assert (
        collect_sorted_rows(table) == [(number,) for number in range(5)]
        and len(table.inputFiles()) == 3
    )


def test_work_folders_are_released_on_request(spark):
    with scratch_space(spark):
        inside = Location(spark, new_work_folder_path(spark, "kept-a-while"))
        inside.make_folder()
    assert not inside.exists() and "scratch" not in new_work_folder_path(spark, "a")


def test_work_goes_to_the_folder_that_the_session_names(spark):
    assert new_work_folder_path(spark, "a") != new_work_folder_path(spark, "a")
    assert new_work_folder_path(spark, "a").startswith(shared_folder(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_a_cluster_without_a_shared_folder_is_refused(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_settings_are_restored(spark):
    unset = "spark.sql.streaming.maxBatchesToRetainInMemory"
    known = "spark.sql.shuffle.partitions"
    with pytest.raises(OSError), settings(spark, {unset: "5", known: "3"}):
        raise OSError("stopped")
    assert (spark.conf.get(unset, None), spark.conf.get(known)) == (None, "8")
