"""Simulate time-based retention to find records that would expire before each consumer group reads them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_multiply,
    try_subtract,
    unix_micros,
    when,
)

from staywatch.functions.times import HOUR
from staywatch.operators.messages import PARTITION_KEYS, deduplicate_records
from staywatch.operators.offsets import GROUP_PARTITION_KEYS, end_offsets
from staywatch.operators.ordered import (
    quantile_bucket,
    with_count_below,
    with_preceding_aggregates,
)
from staywatch.sources.storage import materialize
from staywatch.sources.tables import read_tables

CANDIDATE_RETENTION_HOURS = (6, 12, 24, 48)


def _index_log_records(records: DataFrame) -> DataFrame:
    """Return each record's index in its partition (``place``) and running maximum arrival time (``kept_from_us``)."""
    arrived_us = col("arrived_us")
    log = with_preceding_aggregates(
        deduplicate_records(records, unix_micros("arrived_at").alias("arrived_us")),
        PARTITION_KEYS,
        quantile_bucket(records, "msg_offset"),
        ["msg_offset"],
        place=(F.sum, lit(1).cast("bigint")),
        latest=(F.max, arrived_us),
    )
    record_index = coalesce("place", lit(0))
    retention_start_us = greatest("latest", arrived_us)
    return log.select(
        *PARTITION_KEYS,
        "msg_offset",
        record_index.alias("place"),
        retention_start_us.alias("kept_from_us"),
    )


def _consumed_ranges(commits: DataFrame, log: DataFrame, as_of_us: int) -> DataFrame:
    """Return the record index ranges ``[first, until)`` consumed at each ``read_us``, per group and partition.

    Records that a group never consumed are treated as consumed at ``as_of_us``.
    """
    log_end_offsets = end_offsets(log)
    valid_commits = commits.join(
        log_end_offsets.withColumnRenamed("next_offset", "end"), list(PARTITION_KEYS)
    ).filter("next_offset <= end")
    subscribed_partitions = (
        commits.select("group_name", "topic").distinct().join(log_end_offsets, "topic")
    )
    reads = valid_commits.select(
        *GROUP_PARTITION_KEYS, "next_offset", unix_micros("committed_at").alias("at_us")
    ).unionByName(
        subscribed_partitions.withColumn("at_us", lit(as_of_us).cast("bigint"))
    )
    indexed_reads = with_count_below(
        reads, "next_offset", log, "msg_offset", PARTITION_KEYS, "until"
    )
    progress = materialize(
        indexed_reads.groupBy(*GROUP_PARTITION_KEYS, "until").agg(
            F.min("at_us").alias("at_us")
        ),
        "read-steps",
    )
    bucket = quantile_bucket(progress, "until")
    progress = with_preceding_aggregates(
        progress, GROUP_PARTITION_KEYS, bucket, ["until"], first=(F.max, col("until"))
    )
    progress = with_preceding_aggregates(
        progress,
        GROUP_PARTITION_KEYS,
        -bucket,
        [desc("until")],
        further_us=(F.min, col("at_us")),
    )
    start_index = coalesce("first", lit(0))
    read_us = least("at_us", "further_us")
    return progress.select(
        *GROUP_PARTITION_KEYS,
        start_index.alias("first"),
        "until",
        read_us.alias("read_us"),
    )


def _explode_retention_settings(candidate_hours: tuple[int, ...]) -> Column:
    def build_setting(name: str, retention_ms: Column) -> Column:
        return struct(
            lit(name).alias("setting"),
            retention_ms.cast("bigint").alias("retention_ms"),
        )

    candidates = (
        build_setting(f"{hours}h", lit(hours * HOUR * 1000))
        for hours in candidate_hours
    )
    return inline(
        array(
            *candidates,
            build_setting(
                "configured", when(col("configured") >= 0, col("configured"))
            ),
        )
    )


def measure_retention_losses(
    records: DataFrame,
    commits: DataFrame,
    topic_settings: DataFrame,
    candidate_hours: tuple[int, ...] = CANDIDATE_RETENTION_HOURS,
) -> DataFrame:
    """Count the records that would have expired unread, per group, partition and retention setting.

    Expired records always form a prefix of the log, so a single count describes them at any point in time. Each commit
    is compared with that count, so the cost scales with records + commits rather than records * commits.
    """
    log = materialize(_index_log_records(records), "numbered-log")
    timestamps = log.select("kept_from_us").union(
        commits.select(unix_micros("committed_at"))
    )
    (as_of_us,) = timestamps.agg(coalesce(F.max("kept_from_us"), lit(0))).first()
    configured_retention = topic_settings.select(
        "topic", col("retention_ms").alias("configured")
    ).distinct()
    consumed_ranges = _consumed_ranges(commits, log, as_of_us).join(
        configured_retention, "topic", "left"
    )
    cutoff = try_subtract("read_us", try_multiply("retention_ms", lit(1000)))
    scenarios = consumed_ranges.select(
        "*", _explode_retention_settings(candidate_hours)
    ).withColumn("cutoff_us", cutoff)
    scenarios = with_count_below(
        scenarios, "cutoff_us", log, "kept_from_us", PARTITION_KEYS, "expired"
    )

    loss_end_index = least("until", "expired")
    has_losses = loss_end_index > col("first")
    grouping_keys = [*GROUP_PARTITION_KEYS, "setting", "retention_ms"]
    losses = scenarios.groupBy(*grouping_keys).agg(
        F.sum(greatest(loss_end_index - col("first"), lit(0))).alias("lost_records"),
        F.min(when(has_losses, col("first"))).alias("first_lost"),
        F.max(when(has_losses, loss_end_index - 1)).alias("last_lost"),
    )
    for boundary_col in ("first_lost", "last_lost"):
        offsets = log.select(
            *PARTITION_KEYS,
            col("place").alias(boundary_col),
            col("msg_offset").alias(f"{boundary_col}_offset"),
        )
        losses = losses.join(offsets, [*PARTITION_KEYS, boundary_col], "left")
    return losses.select(
        *grouping_keys, "lost_records", "first_lost_offset", "last_lost_offset"
    )


def retention_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's data loss under 6, 12, 24 and 48 hours of retention and the configured retention."""
    tables = read_tables(
        spark, data_dir, "topic_records", "offset_commits", "topic_settings"
    )
    return measure_retention_losses(*tables)
