"""Test tables in which nearly every row is an edge case. All data, including the malformed text, is synthetic.

Timestamps fall on or near window boundaries, totals on thresholds, and offsets on bitmap and chunk
boundaries. The data is skewed: one name, one partition and one duplicated row each make up a large
share of their table.
"""

from __future__ import annotations

import random

from tests.tables import START_EPOCH, key

HOUR, DAY = 3600, 86400

NAMES = [
    "ann",
    "Ann",
    " ann",
    "",
    '"q"',
    "éva",
    "e\u0301va",
    "\ufeffbom",
    "\U0001f600",
    "\uff5e",
    "x" * 1200,
]
GENDERS = ["female"] * 7 + ["male"] * 3 + ["Female", " female", "", "unlisted"]
NUMBERS = ["0", "1", "2", "9", "10", "27", "28", "60", "120", "+007", "-0", "-9", "-60"]
BOUNDARY_NUMBERS = ["2147483647", "-2147483648", "0" * 30 + "5"]
MALFORMED_NUMBERS = [
    " 20",
    "20\t",
    "\x0020\x00",
    "",
    " ",
    "1.5",
    "1e3",
    "x",
    "+",
    "--1",
    "2 0",
    "２",
    "2147483648",
    " 2147483648",
]
STAY_MINUTES = [1, 14, 15, 30, 60, 61, 120]
EDGE_CASE_STAY_MINUTES = [None, 0, -60, -1, 1441, 1440, 2**31 - 1]
CLOCK_SKEWS = [0] * 12 + [0.0004, 1, 10, 11, 60, -60, 60.000001, 61, -300, 12 * HOUR]
ERROR_MESSAGES = [
    "Timeout\n at a",
    "Timeout\n at b",
    "Timeout\r\n",
    "",
    "\nx",
    "\uff5e",
    "\U0001f600",
]
INVALID_UTF8_BYTES = [
    b"\xff",
    b"\x80",
    b"\xe9",
    b"\xe4\xb8",
    b"\xed\xa0\x80",
    b"\xf0\x9f\x98",
    b"\xc0\x80",
]

# (topic, partition, starting offset). The first entry is the hot partition.
PARTITIONS = [
    ("topic", 0, 65536 - 200),
    ("topic", 1, 0),
    ("topic", 2, 2**22 - 70),
    ("topic", 5, 2**33),
    ("topic_mobile", 0, 60),
    ("default", 0, 0),
    ("007", 1, 3),
    ("", 0, 0),
    ("__HIVE_DEFAULT_PARTITION__", 0, 0),
]


def _random_name(rng: random.Random) -> str:
    return "guest" if rng.random() < 1 / 3 else rng.choice(NAMES)


def _random_log_line(rng: random.Random) -> str:
    roll = rng.random()
    if roll < 0.03:
        return rng.choice(
            [
                "",
                "ann",
                "ann,female",
                ",",
                ",,",
                "name,gender,minutes",
                '"a,b",female,1',
                "5",
                "a,5",
            ]
        )
    stay_time = rng.choice(
        MALFORMED_NUMBERS
        if roll < 0.12
        else BOUNDARY_NUMBERS if roll < 0.13 else NUMBERS
    )
    return f"{_random_name(rng)},{rng.choice(GENDERS)},{stay_time}" + rng.choice(
        [""] * 8 + [",", ",more,7"]
    )


def _maybe_null(rng: random.Random, value: object, null_rate: float = 0.04) -> object:
    return None if rng.random() < null_rate else value


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = (
        rows
        + rng.sample(rows, len(rows) // 10)
        + [rows[len(rows) // 3]] * (len(rows) // 2)
    )
    rng.shuffle(rows)
    return rows


def _generate_activity_lines(rng: random.Random) -> list[tuple]:
    base_lines = [_random_log_line(rng) for _ in range(40)]
    files = {
        f"day{i % 3}/gw{i}.log": [
            _random_log_line(rng) for _ in range(rng.randint(1, 90))
        ]
        for i in range(8)
    }
    files |= {
        "day0/\uff5e.log": base_lines,
        "day0/\U0001f600.log": base_lines,
        "day2/spread.log": base_lines,
        "day1/reversed.log": base_lines[::-1],
        "day1/cut.log": base_lines[:-1],
        "day1/pairs-a.log": ["a,male,1", "a,male,1"],
        "day1/pairs-b.log": ["b,male,1", "b,male,1"],
        "day2/clean.log": [
            "even,female,120",
            "over,female,121",
            "wraps,female,2147483647",
            "wraps,female,2",
        ],
        "day2/padded.log": [
            "padded,female, 121",
            "undone,female,200",
            "undone,female,-100 ",
        ],
        "top.log": ["\ufefffirst,female,500"],
    }
    line_steps = {"day2/spread.log": 30000}
    return [
        (path, 1 + i * line_steps.get(path, 1), line)
        for path, lines in files.items()
        for i, line in enumerate(lines)
    ]


def _generate_activity_reports(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(1500):
        offset_seconds = rng.choice(
            [0, 0, 900, 1800, 60, 1, 0.000001, -0.000001, 0.5, 0.25]
        )
        reported_at = (
            rng.randrange(16) * DAY
            + rng.choice([0, 1, 2, 3, 8, 13, 22, 23]) * HOUR
            + offset_seconds
        )
        stay_time = rng.choice(
            EDGE_CASE_STAY_MINUTES if rng.random() < 0.08 else STAY_MINUTES
        )
        name = (
            rng.choice(["a,b", "two\nlines"])
            if rng.random() < 0.04
            else _random_name(rng)
        )
        gender = "fe,male" if rng.random() < 0.01 else rng.choice(GENDERS)
        received_at = reported_at + rng.choice([0] * 6 + [-HOUR, DAY, 3 * DAY])
        rows.append(
            (
                i * 97 - 5000,
                _maybe_null(rng, name),
                _maybe_null(rng, gender),
                stay_time,
                _maybe_null(rng, reported_at),
                received_at,
            )
        )
    rows += [
        (10**6, "steady", "female", 121, 5, 5),
        (10**6 + 1, "misfiled", "male", None, 5, 5),
    ]
    rows += [
        (10**6 + 2, "ancient", "female", 130, -START_EPOCH - 0.5, 5),
        (10**6 + 3, "cleared", "male", 1, 5, 5),
    ]
    rows += [
        (10**7 + i, "burst", "female", stay_time, 7, 7)
        for i, stay_time in enumerate([100, -50, 70, 1, -200, 300])
    ]
    return _add_duplicates(rng, rows)


def _generate_user_directory(rng: random.Random) -> list[tuple]:
    entries = [
        (
            _maybe_null(rng, rng.choice([*NAMES[1:], "a,b"])),
            _maybe_null(rng, rng.choice(GENDERS), 0.2),
        )
        for _ in range(40)
    ]
    entries += [
        ("guest", "female"),
        ("misfiled", "female"),
        ("cleared", "female"),
        ("cleared", None),
    ]
    entries += [("steady", "fe,male")]
    return [(i * 40000, name, gender) for i, (name, gender) in enumerate(entries)]


def _random_payload(rng: random.Random, topic: str) -> bytes | None:
    if topic == "default" and rng.random() < 0.8:
        total = rng.choice(
            [
                *NUMBERS,
                *MALFORMED_NUMBERS,
                "9223372036854775807",
                "9223372036854775808",
                "5\n",
                "5,",
            ]
        )
        return f"{_random_name(rng)},{total}".encode()
    payload = _random_log_line(rng).encode()
    corrupt_payloads = [
        None,
        b"",
        payload + b"\n",
        rng.choice(INVALID_UTF8_BYTES) + payload,
        payload + rng.choice(INVALID_UTF8_BYTES),
    ]
    return rng.choice(corrupt_payloads + [payload] * 30)


def _generate_topic_records(rng: random.Random) -> list[tuple]:
    rows = []
    for index, (topic, partition, offset) in enumerate(PARTITIONS):
        clock = DAY - 2 * HOUR + 100 * index
        gap_rate = 0.01 if index == 0 else 0.1
        for _ in range(600 if index == 0 else 130):
            clock += rng.choice(
                [1800, 1801, 600]
                if rng.random() < 0.03
                else [0, 0, 1, 2, 5, 10, 30, 31]
            )
            arrived_at = clock + rng.choice(
                [0] * 6 + [-20, 0.000001, -0.000001, 0.0005]
            )
            clock_skew = rng.choice([*CLOCK_SKEWS, START_EPOCH + clock - 3])
            message_key = rng.choice(
                [key(partition)] * 12
                + [None, b"", b"\x00\x01", b"12345", key(-1), key(-(2**31))]
            )
            row = (
                topic,
                partition,
                offset,
                message_key,
                _random_payload(rng, topic),
                _maybe_null(rng, arrived_at - clock_skew),
                arrived_at,
            )
            if rows and rows[-1][:2] == row[:2] and rng.random() < 0.1:
                row = (*row[:3], *rows[-1][3:6], arrived_at)
            rows.append(row)
            offset += (
                rng.choice([2, 3, 63, 64, 65, 70000]) if rng.random() < gap_rate else 1
            )
    return _add_duplicates(rng, rows)


def _generate_send_receipts(rng: random.Random, records: list[tuple]) -> list[tuple]:
    rows = []
    for send_id, (topic, partition, offset, _, value, sent_at, arrived_at) in enumerate(
        rng.sample(records, 700)
    ):
        text = None if value is None else value.decode(errors="replace")
        text = rng.choice([None, "", "other"]) if rng.random() < 0.1 else text
        sent_at = arrived_at if sent_at is None else sent_at
        completed_at = _maybe_null(
            rng,
            arrived_at
            + rng.choice([0, 0.0015, 0.2, -0.2, 120, -120, 120.000001, -121]),
            0.1,
        )
        acked_offset = rng.choice([offset] * 6 + [None] * 3 + [offset + 1, -5])
        error = _maybe_null(rng, rng.choice(ERROR_MESSAGES), 0.3)
        send_key = rng.choice([partition] * 5 + [None, -1, 2**31 - 1])
        rows.append(
            (
                send_id,
                rng.choice("aab"),
                topic,
                partition,
                send_key,
                text,
                sent_at,
                completed_at,
                acked_offset,
                error,
            )
        )
    rows.append(
        (
            10**6,
            "c",
            "topic",
            0,
            0,
            "early",
            -START_EPOCH,
            -START_EPOCH - 1,
            65536,
            None,
        )
    )
    return _add_duplicates(rng, rows)


def _generate_offset_commits(rng: random.Random, records: list[tuple]) -> list[tuple]:
    commits = []
    for _ in range(300):
        topic, partition, offset, *_ = rng.choice(records)
        committed_offset = rng.choice(
            [offset] * 6 + [offset + 1] * 6 + [None, 0, -3, offset + 10**7]
        )
        commits.append(
            (
                rng.choice(["consumergroup", "consumergroup", "audit", ""]),
                topic,
                partition,
                committed_offset,
            )
        )
    end_offset = 1 + max(row[2] for row in records if row[:2] == ("topic", 1))
    commits += [
        ("consumergroup", "topic", 1, end_offset),
        ("audit", "topic", 1, end_offset + 1),
        ("consumergroup", "topic", 5, None),
    ]
    commits += [
        ("consumergroup", "topic", 3, 17),
        ("consumergroup", "topic", 4, None),
        ("late", "gone", 0, 1),
    ]
    commits += [("late", "topic", 2, 5), ("consumergroup", "topic", 0, 65536)]
    return [
        (i * 3000, *commit, DAY + rng.uniform(-2, 2) * HOUR)
        for i, commit in enumerate(commits)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    records = _generate_topic_records(rng)
    topic_partitions = [
        ("topic", 0, "a"),
        ("topic", 1, None),
        ("topic", 3, "b"),
        ("topic", 5, "a"),
    ]
    topic_partitions += [("default", 0, "b"), ("idle", 0, "a")]
    return {
        "activity_lines": _generate_activity_lines(rng),
        "activity_reports": _generate_activity_reports(rng),
        "user_directory": _generate_user_directory(rng),
        "topic_records": records,
        "send_receipts": _generate_send_receipts(rng, records),
        "offset_commits": _generate_offset_commits(rng, records),
        "topic_partitions": topic_partitions,
        "topic_settings": [
            ("topic", 120_000),
            ("topic", 120_000),
            ("default", 2**62),
            ("gone", None),
        ],
    }
