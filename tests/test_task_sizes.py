"""Tests that messages per task stay bounded, regardless of session parallelism or payload compression ratio."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import (
    col,
    input_file_name,
    lit,
    rpad,
    spark_partition_id,
    timestamp_seconds,
)

from staywatch.plans.topics.consumer import GroupPositions, dump_records
from staywatch.plans.topics.restore import run_restore
from staywatch.plans.topics.round_trip import run_round_trip
from staywatch.session import settings, shuffle_partitions
from staywatch.sources.topics import TopicFolder
from tests.tables import make_df, collect_sorted_rows

NUM_MESSAGES = 4000
PAYLOAD_BYTES = 50_000
MAX_ROWS_PER_TASK = (80 << 20) // PAYLOAD_BYTES


@pytest.fixture(autouse=True)
def one_task(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield
        assert shuffle_partitions(spark) == 1


def make_wide_rows(spark):
    """Return rows with an ``id`` and a large ``text`` payload, duplicating the first 100 IDs."""
    ids_df = spark.range(NUM_MESSAGES + 100).select(
        (col("id") % NUM_MESSAGES).alias("id")
    )
    return ids_df.withColumn("text", rpad(col("id").cast("string"), PAYLOAD_BYTES, "x"))


def make_wide_records(spark):
    return make_wide_rows(spark).select(
        lit("topic").alias("topic"),
        lit(0).alias("partition_no"),
        (col("id") * 3).alias("msg_offset"),
        lit(None).cast("binary").alias("msg_key"),
        col("text").cast("binary").alias("msg_value"),
        timestamp_seconds("id").alias("sent_at"),
    )


def max_rows_per_file(df):
    return max(
        row_count for _, row_count in df.groupBy(input_file_name()).count().collect()
    )


def test_restore_scales_tasks_with_input_size(spark, folder):
    topics = TopicFolder(f"{folder}/topics")
    positions = GroupPositions(spark, f"{folder}/positions")
    commits_df = make_df(spark, "offset_commits", [(1, "group", "topic", 0, 3001, 0)])
    run_restore(
        make_wide_records(spark), commits_df, topics, positions, f"{folder}/ledger"
    )
    published_df = topics.published(spark)
    assert collect_sorted_rows(published_df, "msg_offset", "message_id") == [
        (offset, offset * 3) for offset in range(NUM_MESSAGES)
    ]
    assert collect_sorted_rows(positions.rows(), "next_offset") == [(1001,)]
    assert max_rows_per_file(published_df) <= MAX_ROWS_PER_TASK


def test_dump_scales_tasks_with_input_size_and_preserves_order(spark, tmp_path):
    make_wide_records(spark).write.parquet(f"{tmp_path}/archive")
    messages_df = dump_records(
        TopicFolder(f"{tmp_path}/archive").read(spark), f"{tmp_path}/dump"
    )
    offsets_per_file = [
        [
            int(line.split(", ")[2].removeprefix("offset="))
            for line in file.read_text().splitlines()
        ]
        for file in sorted((tmp_path / "dump").glob("part-*"))
    ]
    assert [offset for offsets in offsets_per_file for offset in offsets] == list(
        range(0, 3 * NUM_MESSAGES, 3)
    )
    assert max(map(len, offsets_per_file)) <= MAX_ROWS_PER_TASK
    rows_per_task = [
        row_count
        for _, row_count in messages_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(rows_per_task) == NUM_MESSAGES and max(rows_per_task) <= MAX_ROWS_PER_TASK
    )


def test_round_trip_scales_tasks_and_write_parallelism_with_input_size(spark, folder):
    fields = {
        "name": col("text"),
        "gender": lit("female"),
        "stay_time": col("id").cast("int"),
    }
    result = run_round_trip(
        make_wide_rows(spark).withColumns({"report_id": col("id"), **fields}),
        folder,
        partitions=1,
    )
    assert (
        collect_sorted_rows(result.activity, "stay_time")
        == collect_sorted_rows(result.activity, "msg_offset")
        == collect_sorted_rows(spark.range(NUM_MESSAGES))
    )
    published_df = result.topics.published(spark)
    assert max_rows_per_file(published_df) <= MAX_ROWS_PER_TASK
    assert published_df.select(input_file_name()).distinct().count() > 4
