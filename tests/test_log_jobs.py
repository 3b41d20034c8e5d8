"""End-to-end tests for the text log jobs, using real files."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, concat, lit

from staywatch.plans.logs.heavy_users import (
    format_list_fragments,
    run_heavy_users,
    run_heavy_users_sql,
    write_list,
)
from staywatch.plans.logs.loads import ActivityTable, UserTotals
from staywatch.session import settings
from staywatch.sources.text import read_lines, read_numbered_lines, write_lines
from tests.tables import make_df, collect_sorted_rows, read_text_output

MONDAY_LOG = "ann,female,60\nbea,female,120\ncal,male,500\ndee,female,100\ndee,male,100\ngia,female,2147483647\n"
TUESDAY_LOG = "ann,female,61\r\neve,Female,500\r\nfay,female,200\r\nfay,female,-90\r\ngia,female,1"


@pytest.fixture
def logs(tmp_path):
    for name, text in {
        "monday/gw0.log": MONDAY_LOG,
        "tuesday/gw0.log": TUESDAY_LOG,
    }.items():
        (tmp_path / "logs" / name).parent.mkdir(parents=True)
        (tmp_path / "logs" / name).write_bytes(text.encode())
    return tmp_path / "logs"


@pytest.mark.parametrize(
    "place, expected",
    [
        ("", ["ann,121", "gia,2147483648"]),
        ("*/gw?.log", ["ann,121", "gia,2147483648"]),
        ("monday/gw0.log", ["gia,2147483647"]),
    ],
)
def test_heavy_users_job_reads_directory_glob_or_file(
    spark, logs, folder, place, expected
):
    run_heavy_users(spark, str(logs / place), f"{folder}/out")
    assert sorted(read_text_output(f"{folder}/out").splitlines()) == expected


def test_sql_job_registers_view_and_writes_list(spark, logs, folder):
    (logs / "padded.log").write_text("hal,female, 130\t\n")
    totals = run_heavy_users_sql(spark, str(logs), f"{folder}/out")
    assert collect_sorted_rows(totals) == [
        ("ann", 121),
        ("gia", 2147483648),
        ("hal", 130),
    ]
    assert (
        read_text_output(f"{folder}/out/list") == "[ann,121, gia,2147483648, hal,130]"
    )
    males = spark.sql(
        "SELECT name, gender, stayTime FROM FemaleInfoTable WHERE name = 'cal'"
    )
    assert males.collect() == [("cal", "male", 500)]


def test_writes_empty_list_when_no_heavy_users(spark, logs, folder):
    run_heavy_users_sql(spark, str(logs), f"{folder}/out", segment="nobody")
    assert read_text_output(f"{folder}/out/list") == "[]"


@pytest.mark.parametrize("job", [run_heavy_users, run_heavy_users_sql])
def test_malformed_line_outside_segment_fails_job_unless_skipped(
    spark, logs, folder, job
):
    (logs / "bad.log").write_text("bob,male,oops\n")
    with pytest.raises(SparkRuntimeException, match="bob,male,oops"):
        job(spark, str(logs), f"{folder}/strict")
    assert collect_sorted_rows(
        job(spark, str(logs), f"{folder}/lenient", skip_invalid=True), "name"
    ) == [("ann",), ("gia",)]


@pytest.mark.parametrize("count", [0, 1, 2, 300])
def test_list_output_matches_exact_string_at_any_size(spark, folder, count):
    name_col = concat(lit("u"), "id").alias("name")
    totals = spark.range(count).select(name_col, col("id").alias("total_stay_time"))
    expected = "[" + ", ".join(sorted(f"u{i},{i}" for i in range(count))) + "]"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_list(totals, f"{folder}/list")
    assert read_text_output(f"{folder}/list") == expected
    assert (
        "".join(text for _, text in collect_sorted_rows(format_list_fragments(totals)))
        == expected
    )
    assert count < 300 or len(list(Path(folder, "list").glob("part-*"))) > 5


def test_text_round_trip_preserves_lines(spark, folder):
    lines = ["\ufefffirst", "", " padded\t", "nul\0", '"quoted"', "\ufefflater"]
    write_lines(
        spark.createDataFrame([(line,) for line in lines], "text string").coalesce(1),
        "text",
        f"{folder}/out",
    )
    assert [
        row.line_text for row in read_lines(spark, f"{folder}/out").collect()
    ] == lines


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    for name, count in {"long.log": 3000, "short.log": 2}.items():
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, count + 1))
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        numbered_lines = read_numbered_lines(spark, str(tmp_path)).collect()
    assert len(numbered_lines) == 3002 and all(
        str(row.line_no) == row.line_text for row in numbered_lines
    )


def test_each_line_is_loaded_or_quarantined_exactly_once(spark, folder):
    first_batch = [
        ("a", 1, "ann,female, 7"),
        ("a", 2, "oops"),
        ("a", 3, "ann,female, 7"),
        ("bad", 1, ""),
    ]
    table = ActivityTable(spark, folder)
    table.load(make_df(spark, "activity_lines", first_batch))
    table.load(make_df(spark, "activity_lines", [*first_batch, ("b", 1, ",,0")]))
    assert collect_sorted_rows(table.rows()) == [
        ("a", 1, "ann", "female", 7),
        ("a", 3, "ann", "female", 7),
        ("b", 1, "", "", 0),
    ]
    assert collect_sorted_rows(table.quarantine()) == [
        ("a", 2, "oops", "too_few_fields"),
        ("bad", 1, "", "too_few_fields"),
    ]


def test_incremental_load_skips_already_loaded_files(spark, logs, folder):
    totals = UserTotals(spark, f"{folder}/totals")
    totals.load(read_lines(spark, str(logs), totals.loaded_files()))
    assert read_lines(spark, str(logs), totals.loaded_files()).inputFiles() == []

    (logs / "late [1] 100%.log").write_text("ann,female,9\n")
    new_lines = read_lines(spark, str(logs), totals.loaded_files())
    assert len(new_lines.inputFiles()) == 1
    totals.load(new_lines)
    assert collect_sorted_rows(totals.totals().filter("name = 'ann'")) == [
        ("ann", "female", 130, 3, 3)
    ]
    assert read_lines(spark, str(logs), totals.loaded_files()).inputFiles() == []


def test_retry_after_failed_load_counts_each_file_once(spark, folder):
    class FailsAfterWrite(UserTotals):
        def _write(self, new_lines, target):
            super()._write(new_lines, target)
            raise OSError("stopped")

    first_batch, second_batch = (
        [(name, 1, "ann,female,5"), (name, 2, "ann,female,5")] for name in "ab"
    )
    UserTotals(spark, folder).load(make_df(spark, "activity_lines", first_batch))
    with pytest.raises(OSError):
        FailsAfterWrite(spark, folder).load(
            make_df(spark, "activity_lines", second_batch)
        )
    UserTotals(spark, folder).load(
        make_df(spark, "activity_lines", first_batch + second_batch)
    )
    assert collect_sorted_rows(UserTotals(spark, folder).totals()) == [
        ("ann", "female", 20, 4, 2)
    ]
