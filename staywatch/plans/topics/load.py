"""Traffic distribution across partitions and senders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    count_if,
    explode,
    inline,
    lit,
    try_divide,
    when,
)

from staywatch.functions.wire import encode_key, payload_bytes
from staywatch.operators.messages import (
    PARTITION_KEYS,
    archived_activity,
    count_distinct_records,
)
from staywatch.sources.tables import read_table, read_tables

# Tracking this many names keeps the sketch's error below 0.1% of the total message count.
_MAX_TRACKED_NAMES = 2048
_FREQUENT_SHARE = 0.0075


def count_partitions(topic_partitions: DataFrame, records: DataFrame) -> DataFrame:
    """Count each topic's partitions that are listed in broker metadata, contain records, or are listed but empty."""
    listed = topic_partitions.select(*PARTITION_KEYS, lit(True).alias("listed"))
    non_empty = records.select(*PARTITION_KEYS).distinct().withColumn("used", lit(True))
    return (
        listed.join(non_empty, list(PARTITION_KEYS), "full")
        .groupBy("topic")
        .agg(
            F.count("listed").alias("listed_partitions"),
            F.count("used").alias("partitions_with_data"),
            count_if(col("used").isNull()).alias("empty_partitions"),
        )
    )


def topic_partition_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of partitions per topic, including empty partitions."""
    return count_partitions(
        *read_tables(spark, data_dir, "topic_partitions", "topic_records")
    )


def measure_partition_balance(
    records: DataFrame, topic_partitions: DataFrame
) -> DataFrame:
    """Return each partition's record count, payload bytes, null and mismatched key counts, and share of its topic."""
    key = col("msg_key")
    grouped_counts = count_distinct_records(
        records,
        payload_bytes(key, col("msg_value")).alias("size"),
        (key == encode_key(col("partition_no"))).alias("own_key"),
    )
    count = col("records")
    metrics = {
        "records": count,
        "payload_bytes": count * col("size"),
        "null_keys": when(col("own_key").isNull(), count),
        "foreign_keys": when(~col("own_key"), count),
    }
    partition_stats = grouped_counts.groupBy(*PARTITION_KEYS).agg(
        *(F.sum(metric).alias(name) for name, metric in metrics.items())
    )
    all_partitions = topic_partitions.join(
        partition_stats, list(PARTITION_KEYS), "full"
    ).fillna(0, list(metrics))
    topic_total = F.sum(count).over(Window.partitionBy("topic"))
    return all_partitions.withColumn("record_share", try_divide(count, topic_total))


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's partition skew in records and bytes, and count keys that differ from the partition number."""
    return measure_partition_balance(
        *read_tables(spark, data_dir, "topic_records", "topic_partitions")
    )


def find_frequent_names(
    messages: DataFrame, min_share: float = _FREQUENT_SHARE
) -> DataFrame:
    """Return names whose estimated share of messages exceeds ``min_share``, using a frequent-items sketch."""
    top_k = call_function(
        "approx_top_k",
        col("name"),
        lit(int(1 / min_share) + 1),
        lit(_MAX_TRACKED_NAMES),
    )
    summary = messages.agg(F.count("*").alias("total_messages"), top_k.alias("top"))
    name_counts = summary.select(
        inline("top").alias("name", "estimated_messages"), "total_messages"
    )
    return name_counts.filter(
        col("estimated_messages") > min_share * col("total_messages")
    )


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report names that send roughly 1% or more of all activity messages. These are usually shared accounts."""
    sender_counts = count_distinct_records(
        archived_activity(read_table(spark, data_dir, "topic_records"), segment=None),
        "name",
    )
    # The sketch does not support weights, so explode the counts to one row per record after the shuffle.
    exploded_names = explode(array_repeat("name", col("records").cast("int")))
    return find_frequent_names(sender_counts.select(exploded_names.alias("name")))
