"""Ingest topics into landing tables with exactly-once semantics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from staywatch.functions.times import utc_date
from staywatch.functions.wire import decode_text
from staywatch.operators.activity import with_activity_fields
from staywatch.operators.messages import RECORD_KEYS
from staywatch.rules import ACTIVITY_TOPICS
from staywatch.sources.feeds import Feed
from staywatch.sources.storage import new_work_folder_path
from staywatch.sources.topics import TopicFolder, topic_archive
from staywatch.streaming.intake import (
    restore_real_time,
    apply_watermark,
    deduplicate_stream,
)
from staywatch.streaming.replay import replay
from staywatch.streaming.runs import Run

_ACTIVITY_FIELDS = ("name", "gender", "stay_time")
_RAW_COLUMNS = ("msg_key", "msg_value")
_TIMESTAMP_COLUMNS = ("sent_at", "arrived_at")
_LANDED_SCHEMA = (
    "topic string, partition_no int, msg_offset bigint, name string, gender string, stay_time int, "
    "msg_key binary, msg_value binary, sent_at timestamp, arrived_at timestamp, outcome string, arrival_day date"
)


def _stream_deduplicated_records(
    spark: SparkSession, source: Feed, topics: str
) -> DataFrame:
    records = source.stream(spark, topics)
    watermarked = apply_watermark(records, source, "arrived_at", records.columns)
    return restore_real_time(
        deduplicate_stream(watermarked, source, "arrived_at"), source, "arrived_at"
    ).select(*records.columns)


def start_landing(
    spark: SparkSession,
    run: Run,
    source: Feed,
    path: str,
    *,
    topics: str = ACTIVITY_TOPICS,
) -> StreamingQuery:
    """Append valid activity as typed rows and all other records as raw bytes, partitioned by arrival day.

    A single sink writes both the ``outcome=accepted`` and ``outcome=quarantined`` partitions, so every record
    lands in exactly one of them.
    """
    records = _stream_deduplicated_records(spark, source, topics)
    parsed = with_activity_fields(
        records.withColumn("line_text", decode_text(col("msg_value")))
    )
    is_valid = col("stay_time").isNotNull()
    output_df = parsed.select(
        *RECORD_KEYS,
        *(when(is_valid, col(field)).alias(field) for field in _ACTIVITY_FIELDS),
        *(when(~is_valid, col(column)).alias(column) for column in _RAW_COLUMNS),
        *_TIMESTAMP_COLUMNS,
        when(is_valid, "accepted").otherwise("quarantined").alias("outcome"),
        utc_date("arrived_at").alias("arrival_day"),
    )
    return run.into_table(
        output_df, "landing", path, partition_by=["outcome", "arrival_day"]
    )


def _read_landed_by_outcome(
    spark: SparkSession, path: str, outcome: str, columns: tuple[str, ...]
) -> DataFrame:
    table = spark.read.schema(_LANDED_SCHEMA).parquet(path)
    return table.filter(col("outcome") == outcome).select(
        *RECORD_KEYS, *columns, *_TIMESTAMP_COLUMNS, "arrival_day"
    )


def read_landed_activity(spark: SparkSession, path: str) -> DataFrame:
    return _read_landed_by_outcome(spark, path, "accepted", _ACTIVITY_FIELDS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return _read_landed_by_outcome(spark, path, "quarantined", _RAW_COLUMNS)


def stream_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the activity topics and return the typed table, excluding quarantined records."""
    path = new_work_folder_path(spark, "landed")
    replay(
        spark,
        partial(start_landing, path=path),
        topic_archive(data_dir),
        topics=ACTIVITY_TOPICS,
        per_record=True,
    )
    return read_landed_activity(spark, path).drop("arrival_day")


def start_archiving(
    spark: SparkSession,
    run: Run,
    source: Feed,
    path: str,
    *,
    topics: str = ACTIVITY_TOPICS,
) -> StreamingQuery:
    """Archive the topics' records, unmodified, in a directory that other jobs can use as their source."""
    return run.into_table(
        _stream_deduplicated_records(spark, source, topics), "archive", path
    )


def topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that a subscriber to the activity topics receives."""
    path = new_work_folder_path(spark, "subscription")
    replay(
        spark,
        partial(start_archiving, path=path),
        topic_archive(data_dir),
        topics=ACTIVITY_TOPICS,
        per_record=True,
    )
    return TopicFolder(path).read(spark)
