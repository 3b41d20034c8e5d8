"""Encode, decode and partition topic messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    format_string,
    get,
    lit,
    pmod,
    raise_error,
    when,
    xxhash64,
)

from staywatch.functions.bitmaps import bit_mask, word_index
from staywatch.functions.lines import join_fields, name_field, total_field
from staywatch.functions.times import floor_time
from staywatch.functions.wire import (
    decode_key,
    decode_text,
    encode_key,
    encode_text,
    is_bad_key,
    log_line,
)
from staywatch.operators.activity import in_segment, parse_activity
from staywatch.rules import ACTIVITY_TOPICS, ALERT_TOPIC

PARTITION_KEYS = ("topic", "partition_no")
RECORD_KEYS = (*PARTITION_KEYS, "msg_offset")

# Format of the line that a consumer prints for each record.
_DUMP_LINE = "topic={}, partition={}, offset={}, key={}, value={}"


def parse_topic_names(topics: str) -> list[str]:
    """Parse a comma-separated list of topics into distinct names."""
    names = list(
        dict.fromkeys(name.strip() for name in topics.split(",") if name.strip())
    )
    if not names:
        raise ValueError(f"no topic is named in {topics!r}")
    return names


def filter_topics(records: DataFrame, topics: str | None) -> DataFrame:
    """Filter to the comma-separated ``topics``, or return all records if ``topics`` is None."""
    return (
        records
        if topics is None
        else records.filter(col("topic").isin(parse_topic_names(topics)))
    )


def deduplicate_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each record's topic, partition, offset and ``columns``, dropping duplicates an archive may contain.

    Duplicates are identical in every column, so only the selected columns are compared and shuffled,
    and each task deduplicates map-side first.
    """
    return records.select(*RECORD_KEYS, *columns).distinct()


def count_distinct_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Count distinct ``records``, grouped by topic partition, offset bitmap word and ``columns``.

    A sum weighted by these counts equals a sum over ``deduplicate_records``, but shuffles far fewer rows
    because a producer's messages are clustered in the log. ``lowest`` and ``highest`` are offsets.
    """
    offset = col("msg_offset")
    return records.groupBy(
        *PARTITION_KEYS, word_index(offset).alias("word_no"), *columns
    ).agg(
        bit_count(bit_or(bit_mask(offset))).cast("bigint").alias("records"),
        F.min(offset).alias("lowest"),
        F.max(offset).alias("highest"),
    )


def payload_text(records: DataFrame) -> DataFrame:
    """Decode the message value into ``line_text`` and drop the raw key and value."""
    return records.withColumn("line_text", decode_text(col("msg_value"))).drop(
        "msg_key", "msg_value"
    )


def archived_activity(
    records: DataFrame, segment: str | None, topics: str = ACTIVITY_TOPICS
) -> DataFrame:
    """Return valid activity messages in ``segment`` (all segments if None), including duplicates."""
    activity = parse_activity(
        payload_text(filter_topics(records, topics)), skip_invalid=True
    )
    return activity if segment is None else in_segment(activity, segment)


def archived_stays(
    records: DataFrame, segment: str, *time_cols: str, seconds: int
) -> DataFrame:
    """Return ``name`` and ``stay_time`` of the segment's distinct records, with ``time_cols`` floored to ``seconds``.

    Stays at nearby offsets that match on all of these columns are summed into one row.
    """
    floored_times = (
        floor_time(time_col, seconds).alias(time_col) for time_col in time_cols
    )
    counts = count_distinct_records(
        archived_activity(records, segment), "name", "stay_time", *floored_times
    )
    return counts.select(
        "name", *time_cols, (col("stay_time") * col("records")).alias("stay_time")
    )


def decode_records(records: DataFrame, *, skip_bad_keys: bool = False) -> DataFrame:
    """Replace the raw key and value with the decoded ``key_number`` and ``value_text``.

    A key that is not four bytes long fails the job. With ``skip_bad_keys``, its record is dropped instead.
    """
    key = col("msg_key")
    error = format_string(
        "key of %s-%d at offset %d is not four bytes long", *RECORD_KEYS
    )
    is_valid = (
        ~is_bad_key(key)
        if skip_bad_keys
        else when(is_bad_key(key), raise_error(error)).otherwise(True)
    )
    decoded = records.filter(is_valid).withColumns(
        {"key_number": decode_key(key), "value_text": decode_text(col("msg_value"))}
    )
    return decoded.drop("msg_key", "msg_value")


def with_dump_line(messages: DataFrame) -> DataFrame:
    """Add ``dump_line``, a human-readable line with the topic, partition, offset and decoded key and value."""
    return messages.withColumn(
        "dump_line", log_line(_DUMP_LINE, *RECORD_KEYS, "key_number", "value_text")
    )


def assign_partition(partitions: Sequence[int], message_id: Column | str) -> Column:
    """Hash each message id to one of ``partitions``: uniform despite name skew, and stable across retries."""
    index = pmod(xxhash64(message_id), lit(len(partitions))).cast("int")
    return get(lit(list(partitions)), index)


def activity_messages(
    activity: DataFrame, topic: str, message_id: str, partition_no: Column
) -> DataFrame:
    """Encode activity rows as outgoing messages keyed by partition number."""
    return activity.select(
        col(message_id).alias("message_id"),
        lit(topic).alias("topic"),
        partition_no.alias("partition_no"),
        encode_key(partition_no).alias("msg_key"),
        encode_text(join_fields("name", "gender", "stay_time")).alias("msg_value"),
    )


def alert_messages(alerts: DataFrame, topic: str = ALERT_TOPIC) -> DataFrame:
    """Encode alerts as outgoing ``name,total`` messages with a null key, timestamped at the window end."""
    return alerts.select(
        xxhash64("window_end", "name").alias("message_id"),
        lit(topic).alias("topic"),
        lit(None).cast("int").alias("partition_no"),
        lit(None).cast("binary").alias("msg_key"),
        encode_text(join_fields("name", "total_stay_time")).alias("msg_value"),
        col("window_end").alias("sent_at"),
    )


def parse_alerts(records: DataFrame) -> DataFrame:
    """Parse ``alert_text``, ``name`` and ``total_stay_time``, dropping records that are not valid alerts."""
    text = col("alert_text")
    alerts = records.withColumn(
        "alert_text", decode_text(col("msg_value"))
    ).withColumns({"name": name_field(text), "total_stay_time": total_field(text)})
    return alerts.filter(col("total_stay_time").isNotNull())
