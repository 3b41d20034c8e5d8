"""Ingestion steps shared by all streaming jobs: watermarking, deduplication and activity parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    window,
    window_time,
)

from staywatch.functions.times import MICROS
from staywatch.operators.activity import with_activity_fields
from staywatch.operators.messages import (
    RECORD_KEYS,
    payload_text,
    count_distinct_records,
)
from staywatch.sources.feeds import Feed

# The only record columns that the activity jobs read.
ACTIVITY_COLUMNS = (*RECORD_KEYS, "msg_value", "arrived_at")


def _shift_by_feed_lead(
    time: Column, feed: Feed, period: int, direction: int
) -> Column:
    """Shift a timestamp by the feed's lead, rounded up to whole periods to preserve window boundaries."""
    shift_seconds = -(-feed.lead_seconds // period) * period
    return (
        timestamp_micros(unix_micros(time) + direction * shift_seconds * MICROS)
        if shift_seconds
        else time
    )


def restore_real_time(
    df: DataFrame, feed: Feed, *time_columns: str, period: int = 1
) -> DataFrame:
    """Undo the shift from ``apply_watermark`` on columns derived from its time column. Call after the last stateful operator."""
    return df.withColumns(
        {
            name: _shift_by_feed_lead(col(name), feed, period, -1)
            for name in time_columns
        }
    )


def apply_watermark(
    df: DataFrame,
    feed: Feed,
    time: str,
    columns: Sequence[str],
    *,
    wanted: Column | None = None,
    slack_seconds: int = 0,
    keep_times: bool = False,
    period: int = 1,
) -> DataFrame:
    """Set a watermark on ``time`` and select the record keys, ``time`` and ``columns`` of rows matching ``wanted``.

    All records, matching or not, advance the watermark, as do the feed's heartbeat ticks, so windows close
    even when no matching records arrive. The total and matching row counts are reported in the query
    progress as observed metrics named after ``time``. That column is shifted forward by the feed's lead, in
    multiples of ``period`` seconds, until ``restore_real_time`` shifts it back. With ``keep_times``, non-matching
    records and ticks are retained, with every column except ``time`` set to null.
    """
    output_columns = dict.fromkeys([*RECORD_KEYS, time, *columns])
    flagged = df.select(
        *output_columns, (lit(True) if wanted is None else wanted).alias("_wanted")
    )
    ticks = feed.ticks(df.sparkSession)
    if ticks is not None:
        ticks = ticks.select(col("tick").alias(time), lit(False).alias("_wanted"))
        flagged = flagged.unionByName(ticks, allowMissingColumns=True)
    observed = (
        flagged.withColumn(
            time, _shift_by_feed_lead(col(time), feed, period, 1)
        ).withWatermark(time, f"{feed.max_delay_seconds + slack_seconds} seconds")
        # observe() acts as an optimizer barrier that stops Catalyst from pushing the filter below the watermark.
        .observe(time, count("*").alias("rows"), count_if("_wanted").alias("wanted"))
    )
    if keep_times:
        masked = {
            name: when(col("_wanted"), col(name))
            for name in output_columns
            if name != time
        }
        return observed.withColumns(masked).drop("_wanted")
    return observed.filter("_wanted").drop("_wanted")


def deduplicate_stream(records: DataFrame, feed: Feed, time: str) -> DataFrame:
    """Deduplicate a watermarked stream. Each record stays in state until the watermark passes it."""
    return records.dropDuplicates([*RECORD_KEYS, time]) if feed.may_repeat else records


def tally_stream(
    records: DataFrame, feed: Feed, time: str, period: int, columns: Sequence[str]
) -> DataFrame:
    """Apply ``count_distinct_records`` to a watermarked stream, for sums over windows that are multiples of ``period`` seconds.

    The state holds one bitmap per group of nearby offsets rather than one entry per record, and duplicates
    are dropped before the shuffle. ``time`` becomes the last instant of its period.
    """
    if not feed.may_repeat:
        offset = col("msg_offset")
        return records.withColumns(
            {"records": lit(1).cast("bigint"), "lowest": offset, "highest": offset}
        )
    counts = count_distinct_records(
        records, window(time, f"{period} seconds"), *columns
    )
    return counts.select(
        *counts.drop("window").columns, window_time("window").alias(time)
    )


def activity_stream(
    spark: SparkSession, feed: Feed, topics: str, skip_invalid: bool
) -> DataFrame:
    """Stream the topics' records with parsed activity fields. An invalid record fails the job unless ``skip_invalid`` is set."""
    return with_activity_fields(
        payload_text(feed.stream(spark, topics)), fail_on_invalid=not skip_invalid
    )


def is_valid_stay_in_segment(segment: str | None) -> Column:
    """Return a predicate for valid ``activity_stream`` rows in ``segment``, or in any segment if it is None."""
    is_valid = col("stay_time").isNotNull()
    return is_valid if segment is None else is_valid & (col("gender") == segment)


def preaggregate_stays(
    activity: DataFrame,
    feed: Feed,
    wanted: Column,
    period: int,
    *,
    time: str = "arrived_at",
    keys: Sequence[str] = ("name",),
    slack_seconds: int = 0,
    keep_times: bool = False,
) -> DataFrame:
    """Deduplicate and pre-aggregate stays matching ``wanted``, for sums over windows that are multiples of ``period`` seconds.

    Each row represents ``records`` stays with the same ``keys``, and ``stay_time`` is their sum. Apply
    ``restore_real_time`` to the results with the same ``period``.
    """
    columns = [*keys, "stay_time"]
    stays = apply_watermark(
        activity,
        feed,
        time,
        columns,
        wanted=wanted,
        slack_seconds=slack_seconds,
        keep_times=keep_times,
        period=period,
    )
    return tally_stream(stays, feed, time, period, columns).select(
        time, *keys, "records", (col("stay_time") * col("records")).alias("stay_time")
    )
