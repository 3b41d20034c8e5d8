"""Prepare the topic archive for replay: decode and deduplicate records, and index offsets by time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc_nulls_last, when

from staywatch.functions.times import HOUR, period_no, period_start, utc_date
from staywatch.functions.wire import decode_key, decode_text, is_bad_key, is_bad_text
from staywatch.operators.messages import PARTITION_KEYS, RECORD_KEYS
from staywatch.sources.storage import overwrite_partitions, new_work_folder_path
from staywatch.sources.tables import read_table, read_tables

_RAW_COLUMNS = ("raw_key", "raw_value")

# Spark reads these partition values back as null, so the topic name is preserved in ``raw_topic``.
_DEFAULT_PARTITION_VALUES = ("", "__HIVE_DEFAULT_PARTITION__")


def compact_records(records: DataFrame, path: str) -> DataFrame:
    """Write decoded, deduplicated records to a table partitioned by topic and arrival day, and return the table.

    The day partitions present in ``records`` are overwritten. Records that fail to decode keep their
    original bytes in ``raw_key`` and ``raw_value``, so no data is lost.
    """
    key, value = col("msg_key"), col("msg_value")
    is_malformed = is_bad_key(key) | is_bad_text(value)
    deduplicated = records.groupBy(
        *RECORD_KEYS, key, value, "sent_at", "arrived_at"
    ).agg(count("*").alias("copies"))
    is_default_partition = col("topic").isin(*_DEFAULT_PARTITION_VALUES)
    messages = deduplicated.select(
        when(~is_default_partition, col("topic")).alias("topic"),
        "partition_no",
        "msg_offset",
        decode_key(key).alias("key_number"),
        decode_text(value).alias("value_text"),
        "sent_at",
        "arrived_at",
        utc_date("arrived_at").alias("arrival_day"),
        is_bad_key(key).alias("bad_key"),
        is_bad_text(value).alias("bad_text"),
        "copies",
        when(is_malformed, key).alias("raw_key"),
        when(is_malformed, value).alias("raw_value"),
        when(is_default_partition, col("topic")).alias("raw_topic"),
    )
    overwrite_partitions(
        messages, path, ["topic", "arrival_day"], order=["partition_no", "msg_offset"]
    )
    table = records.sparkSession.read.schema(messages.schema).parquet(path)
    return (
        table.select(*messages.columns)
        .withColumn("topic", coalesce("topic", "raw_topic"))
        .drop("raw_topic")
    )


def compact_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all topics into a decoded, deduplicated message table partitioned by topic and day."""
    table = compact_records(
        read_table(spark, data_dir, "topic_records"),
        new_work_folder_path(spark, "messages"),
    )
    return table.drop(*_RAW_COLUMNS)


def hourly_start_offsets(records: DataFrame, topic_partitions: DataFrame) -> DataFrame:
    """Return the replay start offset for each listed partition and each hour in which its topic received records.

    Send times may be out of offset order, so the start is the minimum offset sent in that hour or
    later. After one pass over the records, all work runs on hourly aggregates per partition.
    """
    hourly_offsets = records.groupBy(
        *PARTITION_KEYS,
        period_no("sent_at", HOUR).alias("hour_no"),
        period_no("arrived_at", HOUR).alias("arrival_hour_no"),
    ).agg(
        F.min("msg_offset").alias("lowest"),
        (F.max("msg_offset") + 1).alias("end_offset"),
    )
    partition_hours = topic_partitions.select(*PARTITION_KEYS).join(
        hourly_offsets.select(
            "topic", col("arrival_hour_no").alias("hour_no")
        ).distinct(),
        "topic",
    )
    partition_window = Window.partitionBy(*PARTITION_KEYS)
    latest_first_window = partition_window.orderBy(desc_nulls_last("hour_no"))
    start_offset = coalesce(
        F.min("lowest").over(latest_first_window),
        F.max("end_offset").over(partition_window),
    )
    return (
        hourly_offsets.unionByName(partition_hours, allowMissingColumns=True)
        .withColumn("start_offset", start_offset)
        .filter(col("lowest").isNull())
        .select(
            *PARTITION_KEYS,
            period_start(col("hour_no"), HOUR).alias("mark_time"),
            "start_offset",
        )
    )


def offsets_for_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset, per partition and hour, from which a replay includes every record sent since that hour."""
    return hourly_start_offsets(
        *read_tables(spark, data_dir, "topic_records", "topic_partitions")
    )
