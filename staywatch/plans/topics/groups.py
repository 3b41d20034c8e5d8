"""Consumer group metrics: lag, backlog age, offset rewinds and commit delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    count,
    lit,
    unix_millis,
    when,
)

from staywatch.functions.bitmaps import lower_bits_mask, word_index
from staywatch.functions.times import HOUR, floor_time
from staywatch.operators.lookups import join_lookup
from staywatch.operators.messages import (
    PARTITION_KEYS,
    deduplicate_records,
    filter_topics,
)
from staywatch.operators.offsets import (
    GROUP_PARTITION_KEYS,
    latest_committed_offsets,
    offset_bitmaps,
)
from staywatch.operators.ordered import quantile_bucket, with_preceding_aggregates
from staywatch.rules import ACTIVITY_TOPIC, CONSUMER_GROUP
from staywatch.sources.storage import materialize
from staywatch.sources.tables import read_table, read_tables

_BITMAP_WORD_KEYS = [*PARTITION_KEYS, "word_no"]
_POSITION_COLUMNS = [*GROUP_PARTITION_KEYS, "next_offset"]


def _with_records_read(positions: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add ``records_read``, the number of records below each committed offset.

    Committed offsets are unioned into a running count over each partition's bitmaps, so the cost
    scales with groups + records rather than groups * records.
    """
    indexed_positions = positions.withColumn("word_no", word_index("next_offset"))
    combined = indexed_positions.unionByName(
        bitmaps.select(*PARTITION_KEYS, "word_no", "bits"), allowMissingColumns=True
    )
    running_counts = with_preceding_aggregates(
        combined,
        PARTITION_KEYS,
        quantile_bucket(bitmaps, "word_no"),
        ["word_no", asc_nulls_first("bits")],
        in_earlier_words=(F.sum, bit_count("bits").cast("bigint")),
    )
    position_bitmaps = (
        running_counts.filter(col("group_name").isNotNull())
        .drop("bits")
        .join(bitmaps, _BITMAP_WORD_KEYS, "left")
    )
    count_in_word = bit_count(
        col("bits").bitwiseAND(lower_bits_mask(col("next_offset")))
    )
    records_read = coalesce("in_earlier_words", lit(0)) + coalesce(
        count_in_word, lit(0)
    )
    return position_bitmaps.select(
        *positions.columns, records_read.alias("records_read")
    )


def measure_consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each group's offset state and unread record count for every partition of the topics it commits to."""
    bitmaps = materialize(offset_bitmaps(records), "offset-words")
    partition_stats = bitmaps.groupBy(*PARTITION_KEYS).agg(
        F.min("lowest").alias("lowest"),
        (F.max("highest") + 1).alias("end_offset"),
        F.sum(bit_count("bits")).alias("records"),
    )
    subscribed_partitions = (
        commits.select("group_name", "topic").distinct().join(partition_stats, "topic")
    )
    positions = _with_records_read(latest_committed_offsets(commits), bitmaps)
    committed_offset = col("next_offset")
    state = (
        when(col("end_offset").isNull(), "no_records")
        .when(committed_offset.isNull(), "no_position")
        .when(committed_offset > col("end_offset"), "past_end")
        .when(committed_offset < col("lowest"), "before_start")
        .otherwise("ok")
    )
    lag = coalesce("records", lit(0)) - when(
        state == "ok", col("records_read")
    ).otherwise(0)
    return subscribed_partitions.join(
        positions, list(GROUP_PARTITION_KEYS), "full"
    ).select(
        *GROUP_PARTITION_KEYS,
        committed_offset,
        "end_offset",
        state.alias("position_state"),
        lag.alias("unread_records"),
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag in records and flag out-of-range offsets."""
    return measure_consumer_lag(
        *read_tables(spark, data_dir, "topic_records", "offset_commits")
    )


def _arrivals_in_later_words(positions: DataFrame, records: DataFrame) -> DataFrame:
    """Return the earliest arrival in later bitmap words for each committed offset, using a reverse running minimum."""
    word_arrivals = records.groupBy(*_BITMAP_WORD_KEYS).agg(
        F.min("arrived_at").alias("word_arrival")
    )
    reverse_sort_key = bitwise_not("word_no")
    earliest_arrivals = with_preceding_aggregates(
        positions.unionByName(word_arrivals, allowMissingColumns=True),
        PARTITION_KEYS,
        quantile_bucket(records, reverse_sort_key),
        [reverse_sort_key, asc_nulls_first("word_arrival")],
        arrived_at=(F.min, col("word_arrival")),
    )
    return earliest_arrivals.dropna(subset=["group_name", "arrived_at"]).select(
        *_POSITION_COLUMNS, "arrived_at"
    )


def _arrivals_in_own_word(positions: DataFrame, records: DataFrame) -> DataFrame:
    """Return the arrival times of the records at or above each committed offset in its bitmap word (at most 64)."""
    candidates = deduplicate_records(
        join_lookup(
            records, positions.select(*_BITMAP_WORD_KEYS).distinct(), _BITMAP_WORD_KEYS
        ),
        "word_no",
        "arrived_at",
    )
    unread = candidates.join(positions, _BITMAP_WORD_KEYS).filter(
        col("msg_offset") >= col("next_offset")
    )
    return unread.select(*_POSITION_COLUMNS, "arrived_at")


def measure_backlog_age(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the arrival time and age of the oldest unread record for each committed offset with a backlog.

    Age is relative to the latest arrival across all topics. Records are bucketed into words of 64 offsets,
    so the cost scales with groups + records rather than groups * records.
    """
    committed = (
        latest_committed_offsets(commits)
        .dropna()
        .withColumn("word_no", word_index("next_offset"))
    )
    positions = materialize(committed, "positions")
    records = records.withColumn("word_no", word_index("msg_offset"))
    unread = _arrivals_in_own_word(positions, records).unionByName(
        _arrivals_in_later_words(positions, records)
    )
    oldest_unread = unread.groupBy(*_POSITION_COLUMNS).agg(
        F.min("arrived_at").alias("oldest_unread_at")
    )
    (as_of_ms,) = records.agg(F.max(unix_millis("arrived_at"))).first()
    return oldest_unread.withColumn(
        "waiting_ms", lit(as_of_ms).cast("bigint") - unix_millis("oldest_unread_at")
    )


def consumer_backlog_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of each group's oldest unread record, for comparison with the topic's retention period."""
    return measure_backlog_age(
        *read_tables(spark, data_dir, "topic_records", "offset_commits")
    )


def find_rewinds(commits: DataFrame) -> DataFrame:
    """Return commits whose offset is below the highest previously committed for the same group and partition."""
    committed_offset = col("next_offset")
    with_previous_max = with_preceding_aggregates(
        commits.filter(committed_offset.isNotNull()),
        GROUP_PARTITION_KEYS,
        quantile_bucket(commits, "commit_id"),
        ["commit_id"],
        highest_before=(F.max, committed_offset),
    )
    return with_previous_max.filter(committed_offset < col("highest_before")).select(
        "commit_id",
        *GROUP_PARTITION_KEYS,
        "committed_at",
        committed_offset,
        "highest_before",
        (col("highest_before") - committed_offset).alias("rewound_by"),
    )


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset rewinds, such as those from races between workers, that would cause records to be reprocessed."""
    return find_rewinds(read_table(spark, data_dir, "offset_commits"))


def measure_commit_delay(
    records: DataFrame,
    commits: DataFrame,
    *,
    topic: str = ACTIVITY_TOPIC,
    group: str = CONSUMER_GROUP,
) -> DataFrame:
    """Aggregate the delay until ``group`` first committed past each record, by partition and arrival hour.

    In descending offset order, the running minimum ``commit_id`` is the first commit that covers
    each record. This takes one sort instead of a range join between records and all later commits.
    """
    commits = filter_topics(commits, topic).filter(
        (col("group_name") == group) & col("next_offset").isNotNull()
    )
    arrivals = deduplicate_records(filter_topics(records, topic), "arrived_at").drop(
        "topic"
    )
    combined = arrivals.unionByName(
        commits.select(
            "partition_no", col("next_offset").alias("msg_offset"), "commit_id"
        ),
        allowMissingColumns=True,
    )
    reverse_sort_key = bitwise_not("msg_offset")
    with_first_commit = with_preceding_aggregates(
        combined,
        ["partition_no"],
        quantile_bucket(filter_topics(records, topic), reverse_sort_key),
        [reverse_sort_key, asc_nulls_first("commit_id")],
        covered_by=(F.min, col("commit_id")),
    ).filter(col("commit_id").isNull())

    hourly_keys = ["partition_no", "arrival_hour"]
    arrived_ms = unix_millis("arrived_at")
    commit_stats = (
        with_first_commit.withColumn("arrival_hour", floor_time("arrived_at", HOUR))
        .groupBy(*hourly_keys, "covered_by")
        .agg(
            count("*").alias("records"),
            F.min(arrived_ms).alias("first_ms"),
            F.sum(arrived_ms - unix_millis("arrival_hour")).alias("ms_into_hour"),
        )
    )
    commit_times = commits.select(
        col("commit_id").alias("covered_by"),
        unix_millis("committed_at").alias("committed_ms"),
    )
    covered_records = F.sum(when(col("covered_by").isNotNull(), col("records")))
    hour_to_commit_ms = (col("committed_ms") - unix_millis("arrival_hour")).cast(
        "decimal(19, 0)"
    )
    total_delay_ms = hour_to_commit_ms * col("records").cast("decimal(17, 0)") - col(
        "ms_into_hour"
    )
    return (
        commit_stats.join(commit_times, "covered_by", "left")
        .groupBy(*hourly_keys)
        .agg(
            F.sum("records").alias("records"),
            coalesce(covered_records, lit(0)).alias("covered_records"),
            (F.sum(total_delay_ms).cast("double") / covered_records).alias(
                "mean_delay_ms"
            ),
            F.max(col("committed_ms") - col("first_ms")).alias("max_delay_ms"),
        )
    )


def commit_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay between activity records arriving in the log and the consumer group committing them."""
    return measure_commit_delay(
        *read_tables(spark, data_dir, "topic_records", "offset_commits")
    )
