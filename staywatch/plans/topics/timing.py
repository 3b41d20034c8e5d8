"""Lag and out-of-order metrics for topic partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    unix_millis,
    when,
)

from staywatch.functions.times import HOUR, MINUTE, millis_between
from staywatch.operators.messages import PARTITION_KEYS, deduplicate_records
from staywatch.operators.ordered import (
    fixed_width_chunk,
    quantile_bucket,
    with_preceding_aggregates,
)
from staywatch.sources.tables import read_table

_LATENESS_LIMITS = {
    "late_records": 0,
    "over_10s": 10,
    "over_1m": MINUTE,
    "over_1h": HOUR,
}


def measure_send_lag(records: DataFrame) -> DataFrame:
    """Compute the exact distribution of send-to-arrival lag for each topic partition.

    Percentiles are derived from the cumulative counts of a per-millisecond histogram,
    so no single task has to hold all lag values for a partition.
    """
    lag, record_count = col("lag"), col("records")
    lags = deduplicate_records(
        records, millis_between("sent_at", "arrived_at").alias("lag")
    )
    histogram = lags.groupBy(*PARTITION_KEYS, "lag").agg(count("*").alias("records"))
    timed_count = when(lag.isNotNull(), record_count)
    partition_counts = histogram.groupBy(*PARTITION_KEYS).agg(
        coalesce(F.sum(timed_count), lit(0)).alias("timed_records")
    )
    cumulative = with_preceding_aggregates(
        histogram,
        PARTITION_KEYS,
        fixed_width_chunk(lag),
        [lag],
        below=(F.sum, timed_count),
    )

    def percentile(percent: int) -> Column:
        cumulative_count = coalesce("below", lit(0)) + record_count
        return F.min(
            when(100 * cumulative_count >= percent * col("timed_records"), lag)
        )

    total_lag = F.sum(lag.cast("decimal(19, 0)") * record_count.cast("decimal(18, 0)"))
    return (
        cumulative.join(partition_counts, list(PARTITION_KEYS))
        .groupBy(*PARTITION_KEYS)
        .agg(
            F.sum(record_count).alias("records"),
            F.max("timed_records").alias("timed_records"),
            F.sum(when(lag < 0, record_count).otherwise(0)).alias("negative_lags"),
            F.min(lag).alias("min_ms"),
            percentile(50).alias("median_ms"),
            percentile(99).alias("p99_ms"),
            F.max(lag).alias("max_ms"),
            (total_lag.cast("double") / F.sum(timed_count)).alias("mean_ms"),
        )
    )


def send_to_read_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report send-to-arrival lag per topic partition to help detect slow links and clock skew."""
    return measure_send_lag(read_table(spark, data_dir, "topic_records"))


def measure_out_of_order_records(records: DataFrame) -> DataFrame:
    """Count records sent earlier than a lower-offset record in their partition, and measure their lateness."""
    timed_records = deduplicate_records(
        records.filter(col("sent_at").isNotNull()),
        unix_millis("sent_at").alias("sent_ms"),
    )
    offset_bucket = quantile_bucket(records, "msg_offset")
    with_running_max = with_preceding_aggregates(
        timed_records,
        PARTITION_KEYS,
        offset_bucket,
        ["msg_offset"],
        latest_before=(F.max, col("sent_ms")),
    )
    lateness = greatest(col("latest_before") - col("sent_ms"), lit(0))
    return with_running_max.groupBy(*PARTITION_KEYS).agg(
        count("*").alias("timed_records"),
        *(
            count_if(lateness > seconds * 1000).alias(name)
            for name, seconds in _LATENESS_LIMITS.items()
        ),
        F.max(lateness).alias("max_lateness_ms"),
    )


def out_of_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-order records per topic partition to help size the watermark delay for send-time windows."""
    return measure_out_of_order_records(read_table(spark, data_dir, "topic_records"))
