"""Tests for the usage, alert and topic reports, using small inputs with hand-computed expected results."""

from __future__ import annotations

import pytest

from staywatch.catalog import QUERIES
from tests.tables import nth_day, key, make_record, collect_sorted_rows, write_tables

MINUTE, HOUR, DAY = 60, 3600, 86400


@pytest.fixture
def run(spark, folder):
    return lambda query_name, **tables: collect_sorted_rows(
        QUERIES[query_name](spark, write_tables(folder, **tables))
    )


def make_reports(*rows):
    """Reports from (name, gender, minutes, end), each delivered twice."""
    return [(report_id, *row, 0) for report_id, row in enumerate(rows)] * 2


def make_daily_female_reports(name, minutes_by_day):
    return [
        (name, "female", minutes, day_index * DAY + 5)
        for day_index, minutes in minutes_by_day
    ]


def messages(*timestamped_values, **overrides):
    """Build topic records at sequential offsets from (timestamp, value) pairs, duplicating each record."""
    return [
        make_record(offset, value, ts, **overrides)
        for offset, (ts, value) in enumerate(timestamped_values)
    ] * 2


def test_heavy_day_streaks(run):
    ann_sessions = make_daily_female_reports(
        "ann",
        [
            (0, 121),
            (1, 100),
            (1, 30),
            (2, 130),
            (2, -10),
            (3, 200),
            (4, 121),
            (5, 122),
            (7, 500),
        ],
    )
    other_sessions = [
        *make_daily_female_reports("Ann", [(6, 500)]),
        ("ann", "male", 500, 6 * DAY),
    ]
    assert run(
        "heavy_day_streaks",
        activity_reports=make_reports(*ann_sessions, *other_sessions),
    ) == [
        ("ann", nth_day(0), nth_day(1), 2, 251),
        ("ann", nth_day(3), nth_day(5), 3, 443),
    ]


def test_rolling_week_totals(run):
    ann_sessions = make_daily_female_reports(
        "ann", [(0, 10), (0, 5), (3, None), (6, -1), (7, 100), (14, 0)]
    )
    assert run("rolling_week_totals", activity_reports=make_reports(*ann_sessions)) == [
        ("ann", nth_day(0), 15, 15, 1),
        ("ann", nth_day(6), -1, 14, 2),
        ("ann", nth_day(7), 100, 99, 2),
        ("ann", nth_day(14), 0, 0, 1),
    ]


def test_returning_user_cohorts(run):
    sessions = make_daily_female_reports(
        "ann", [(0, 1), (0, 2), (3, 4)]
    ) + make_daily_female_reports("bea", [(0, 8), (1, 16), (5, 0)])
    sessions += make_daily_female_reports("cat", [(0, -1), (1, 32)])
    assert run("returning_user_cohorts", activity_reports=make_reports(*sessions)) == [
        (nth_day(0), 0, 2, 2, 2, 11, 1.0),
        (nth_day(0), 1, 2, 1, 2, 16, 0.5),
        (nth_day(0), 3, 2, 1, 1, 4, 0.5),
        (nth_day(1), 0, 1, 1, 1, 32, 1.0),
    ]


def test_concurrent_users(run):
    sessions = [
        ("ann", "female", 30, 1800),
        ("ann", "female", 5, 1000),
        ("bea", "female", 1, 901),
    ]
    sessions.append(("ann", "male", 1, 960))
    excluded_sessions = [
        ("cat", "female", 14, 900),
        ("dee", "female", 1441, 1800),
        ("eve", None, 30, 1800),
    ]
    assert run(
        "concurrent_users", activity_reports=make_reports(*sessions, *excluded_sessions)
    ) == [
        (0, "female", 1),
        (900, "female", 2),
        (900, "male", 1),
    ]


def test_continuous_online_spans(run):
    sessions = [
        ("ann", 60, DAY),
        ("ann", 61, DAY + 61 * MINUTE),
        ("ann", 5, DAY + HOUR),
        ("bea", 120, DAY),
    ]
    sessions += [
        ("cat", 100, DAY),
        ("cat", 100, DAY + 100 * MINUTE + 0.001),
        ("dee", 1441, DAY),
    ]
    reports = make_reports(*((name, "female", *rest) for name, *rest in sessions))
    assert run("continuous_online_spans", activity_reports=reports) == [
        ("ann", DAY - HOUR, DAY + 61 * MINUTE, 3, 126)
    ]


def test_segment_summary(run):
    sessions = [
        ("ann", "female", 1, 0),
        ("ann", None, None, 0),
        ("bea", "female", 4, DAY),
        (None, "male", 8, 0),
    ]
    assert run("segment_summary", activity_reports=make_reports(*sessions)) == [
        ("all", None, None, 3, 2, 5),
        ("day", nth_day(0), None, 2, 1, 1),
        ("day", nth_day(1), None, 1, 1, 4),
        ("day_gender", nth_day(0), None, 1, 1, 0),
        ("day_gender", nth_day(0), "female", 1, 1, 1),
        ("day_gender", nth_day(1), "female", 1, 1, 4),
        ("gender", None, None, 1, 1, 0),
        ("gender", None, "female", 2, 2, 5),
    ]


def test_gender_conflicts(run):
    sessions = [("ann", "female", 5), ("ann", "Female", 7), ("bea", "female", None)]
    sessions += [("cal", "male", 1), ("dan", "male", 1)]
    directory_entries = [
        (1, "bea", "female"),
        (2, "bea", "male"),
        (3, "cal", "male"),
        (4, "dan", "female"),
        (5, "dan", None),
    ]
    reports = make_reports(*((*session, 0) for session in sessions))
    assert run(
        "gender_conflicts", activity_reports=reports, user_directory=directory_entries
    ) == [
        ("ann", None, ["Female", "female"], 5, 7),
        ("bea", "male", ["female"], 0, 0),
    ]


def test_top_users_per_segment(run):
    sessions = [(name, "female", 5, 0) for name in "jihgfedcbaZ"] + [
        ("j", "female", 1, 9),
        ("j", "male", -3, 0),
    ]
    assert run(
        "top_users_per_segment",
        activity_reports=make_reports(*sessions, ("x", "Female", 99, 0)),
    ) == [
        (nth_day(0), "female", 1, "j", 6),
        *(
            (nth_day(0), "female", rank, name, 5)
            for rank, name in enumerate("Zabcdefgh", start=2)
        ),
        (nth_day(0), "male", 1, "j", -3),
    ]


def test_alert_episodes(run):
    # The windows from -20 to 50 total 28, 30, 30, 2, 0, 0, 27 and 28; the one at 60 totals 27.
    events = [
        (ts, f"ann,female,{seconds}")
        for ts, seconds in [(0, 28), (10, 2), (60, 27), (70, 1), (80, -1)]
    ]
    assert run("alert_episodes", topic_records=messages(*events)) == [
        ("ann", -20, 30, 3, 30),
        ("ann", 50, 80, 1, 28),
    ]


def test_alert_clock_diff(run):
    records = [
        make_record(0, "ann,female,28", 15, sent=5),
        make_record(1, "ann,female,3", 15),
        make_record(2, "bea,female,99", 0),
    ]
    assert run(
        "alert_clock_diff",
        topic_records=[*records, make_record(3, "cat,female,99", 0, sent=None)] * 2,
    ) == [
        (-20, "ann", 0, 28, "send"),
        (10, "ann", 31, 3, "arrival"),
    ]


def test_alert_setting_backtest(run):
    actual = run(
        "alert_setting_backtest",
        topic_records=messages((0, "ann,female,61"), (0, "bea,female,21")),
    )
    assert len(actual) == 12 and [row for row in actual if row[2:] != (0, 0)] == [
        (30, 50, 6, 2),
        (30, 70, 3, 1),
        (30, 90, 3, 1),
        *((60, percent, 6, 1) for percent in (50, 70, 90)),
        (120, 50, 12, 1),
    ]


def test_alert_topic_digest(run):
    alerts = [(9, "ann,30"), (4, "ann,30"), (5, "ann,+4294967296"), (DAY, ",-1")]
    alerts += [(1, "ann,99,"), (1, "ann, 99"), (1, None)]
    assert run(
        "alert_topic_digest",
        topic_records=messages(*alerts, topic="default") + messages((1, "ann,99")),
    ) == [
        (nth_day(0), "ann", 3, 2**32, 4, 9),
        (nth_day(1), "", 1, -1, DAY, DAY),
    ]


def test_offset_gaps(run):
    records = [
        make_record(offset, None, ts)
        for ts, offset in enumerate([60, 62, 63, 64, 2**33])
    ]
    assert run(
        "offset_gaps",
        topic_records=[*records, make_record(61, "v", 0, partition=1)] * 2,
    ) == [
        ("topic", 0, 61, 61, 1, 0, 1),
        ("topic", 0, 65, 2**33 - 1, 2**33 - 65, 3, 4),
    ]


def test_duplicate_messages(run):
    records = messages(
        (1, "a"), (1, None), (1, ""), (1, "a"), (2, "a"), (1, None), (1, "a")
    )
    records += [
        make_record(7, "a", 1, key=None),
        make_record(8, "a", 1, sent=None),
        make_record(9, "a", 1, sent=None),
    ]
    assert [row[2:] for row in run("duplicate_messages", topic_records=records)] == [
        (3, 0, 2),
        (5, 1, 2),
        (6, 0, 3),
    ]


def test_out_of_order_records(run):
    # Records after the first are late by 0 s (same millisecond), 10 s, 10.001 s, one hour and 5,000 s.
    records = messages(
        *((ts, "v") for ts in (5000.0009, 5000.0001, 4990, 4989.999, 1400, 0))
    )
    actual = run(
        "out_of_order_records",
        topic_records=[*records, make_record(9, "v", 0, sent=None)],
    )
    assert actual == [("topic", 0, 6, 4, 3, 2, 1, 5_000_000)]


def test_partition_balance(run):
    records = [
        make_record(0, "é", 0),
        make_record(1, None, 0, key=None),
        make_record(2, "v", 0, key=b"\0"),
    ]
    records.append(make_record(0, "v", 0, partition=1, key=key(0)))
    partitions = [("topic", 0, "a"), ("topic", 2, "b"), ("idle", 0, None)]
    assert run(
        "partition_balance", topic_records=records * 2, topic_partitions=partitions
    ) == [
        ("idle", 0, None, 0, 0, 0, 0, None),
        ("topic", 0, "a", 3, 8, 1, 1, 0.75),
        ("topic", 1, None, 1, 5, 0, 1, 0.25),
        ("topic", 2, "b", 0, 0, 0, 0, 0.0),
    ]


def test_producer_health(run):
    sends = [(1, 1.5, 7, "ignored"), (1, 0.9, 8, None), (1, None, 9, None)]
    sends += [(1, 2, None, None), (HOUR, None, None, None)]
    sends += [(1, 9, None, error) for error in ("b\nat x", "b\nat y", "c", "c", "a")]
    receipts = [
        (receipt_id, "client", "topic", 0, 0, "v", *send)
        for receipt_id, send in enumerate(sends)
    ]
    assert run("producer_health", send_receipts=receipts * 2) == [
        ("client", 0, 9, 3, 5, 1, 200.0, 500, "b"),
        ("client", HOUR, 1, 0, 0, 1, None, None, None),
    ]


def test_commit_rewinds(run):
    commits = [
        (commit_id, "g", "topic", 0, offset, -commit_id)
        for commit_id, offset in enumerate([5, 9, None, 3, 8, 9])
    ]
    assert run(
        "commit_rewinds", offset_commits=[*commits, (9, "other", "topic", 0, 1, 0)]
    ) == [
        (3, "g", "topic", 0, -3, 3, 9, 6),
        (4, "g", "topic", 0, -4, 8, 9, 1),
    ]


def test_send_to_read_lag(run):
    records = [
        make_record(offset, "v", 10, sent=sent_at)
        for offset, sent_at in enumerate([11, 9.9991, 8, 3, None])
    ]
    assert run(
        "send_to_read_lag",
        topic_records=[*records, make_record(0, "v", 0, partition=1, sent=None)] * 2,
    ) == [
        ("topic", 0, 5, 4, 1, -1000, 1, 7000, 7000, 2000.25),
        ("topic", 1, 1, 0, 0, None, None, None, None, None),
    ]
