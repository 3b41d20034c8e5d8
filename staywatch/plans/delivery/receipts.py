"""Reports on send receipts. Each send is acknowledged, failed or unfinished (no response received)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    percentile_approx,
    struct,
    substring_index,
    when,
)

from staywatch.functions.times import HOUR, floor_time, millis_between
from staywatch.functions.wire import log_line
from staywatch.sources.tables import read_table

OUTCOMES = ("acknowledged", "failed", "unfinished")

# Producer log line for an acknowledged message: key, text, partition, offset and elapsed time.
_SENT_LOG_TEMPLATE = "message({}, {}) sent to partition({}), offset({}) in {} ms"
_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def outcome() -> Column:
    """Classify each receipt as one of ``OUTCOMES``. An offset takes precedence over an error."""
    return (
        when(col("msg_offset").isNotNull(), "acknowledged")
        .when(col("error_text").isNotNull(), "failed")
        .otherwise("unfinished")
    )


def _elapsed_ms() -> Column:
    return millis_between("sent_at", "completed_at").alias("elapsed_ms")


def _send_hour() -> Column:
    return floor_time("sent_at", HOUR).alias("send_hour")


def build_delivery_report(receipts: DataFrame) -> DataFrame:
    """Return one row per send with its topic, partition, offset, outcome, latency and log line."""
    id_columns = ["send_id", "topic", "partition_no", "msg_offset"]
    sends = receipts.select(
        *id_columns, _elapsed_ms(), "send_key", "send_text", "error_text"
    ).distinct()
    acknowledged_line = log_line(
        _SENT_LOG_TEMPLATE,
        "send_key",
        "send_text",
        "partition_no",
        "msg_offset",
        "elapsed_ms",
    )
    report_line = when(col("msg_offset").isNotNull(), acknowledged_line).otherwise(
        col("error_text")
    )
    return sends.select(
        *id_columns,
        outcome().alias("outcome"),
        "elapsed_ms",
        report_line.alias("report_line"),
    )


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each send's outcome, partition, offset and latency in milliseconds."""
    return build_delivery_report(read_table(spark, data_dir, "send_receipts"))


def measure_delivery_health(receipts: DataFrame) -> DataFrame:
    """Compute outcome counts, acknowledgement latency and the most frequent error per client and hour.

    Errors are grouped by their first line; the stack trace is dropped before the shuffle.
    """
    is_outcome = {name: col("outcome") == name for name in OUTCOMES}
    sends = (
        receipts.withColumn("outcome", outcome())
        .select(
            "send_id",
            "client_id",
            _send_hour(),
            "outcome",
            when(is_outcome["acknowledged"], _elapsed_ms()).alias("ack_ms"),
            when(is_outcome["failed"], substring_index("error_text", "\n", 1)).alias(
                "error"
            ),
        )
        .distinct()
    )
    outcome_stats = sends.groupBy("client_id", "send_hour", "outcome", "error").agg(
        count("*").alias("sends"),
        avg("ack_ms").alias("mean_ack_ms"),
        F.max("ack_ms").alias("max_ack_ms"),
    )
    send_count = col("sends")
    top_error = F.min(
        when(is_outcome["failed"], struct((-send_count).alias("rarity"), "error"))
    )
    # Acknowledged sends form a single group per client and hour above, so their mean needs no reweighting.
    return outcome_stats.groupBy("client_id", "send_hour").agg(
        F.sum(send_count).alias("sends"),
        *(
            F.sum(when(condition, send_count).otherwise(0)).alias(name)
            for name, condition in is_outcome.items()
        ),
        F.max("mean_ack_ms").alias("mean_ack_ms"),
        F.max("max_ack_ms").alias("max_ack_ms"),
        top_error.getField("error").alias("top_error"),
    )


def producer_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly failures and acknowledgement latency for each producer."""
    return measure_delivery_health(read_table(spark, data_dir, "send_receipts"))


def estimate_ack_latency(receipts: DataFrame) -> DataFrame:
    """Estimate acknowledgement latency percentiles per topic and hour, with at most 0.1% rank error."""
    acknowledged = receipts.filter(
        col("msg_offset").isNotNull() & col("completed_at").isNotNull()
    )
    latencies = acknowledged.select(
        "send_id", "topic", _send_hour(), _elapsed_ms()
    ).distinct()
    percentiles = percentile_approx(
        "elapsed_ms", list(_PERCENTILES.values()), accuracy=1000
    )
    return latencies.groupBy("topic", "send_hour").agg(
        count("*").alias("sends"),
        *(percentiles[index].alias(name) for index, name in enumerate(_PERCENTILES)),
        F.max("elapsed_ms").alias("max_ms"),
    )


def approx_ack_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate median and tail acknowledgement latency per topic and hour."""
    return estimate_ack_latency(read_table(spark, data_dir, "send_receipts"))
