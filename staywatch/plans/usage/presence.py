"""Online spans and concurrent users. A stay covers the ``stay_time`` minutes ending at ``reported_at``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    count,
    explode,
    floor,
    sequence,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from staywatch.functions.bitmaps import (
    WORD_BITS,
    lower_bits_mask,
    explode_bit_positions,
    word_index,
)
from staywatch.functions.times import MICROS, MINUTE, period_no, period_start
from staywatch.operators.activity import in_segment
from staywatch.operators.ordered import with_run_no
from staywatch.operators.reports import deduplicate_reports, filter_plausible_stays
from staywatch.rules import HEAVY_MINUTES, SEGMENT
from staywatch.sources.tables import read_table

_SAMPLE_INTERVAL_SECONDS = 15 * MINUTE


def find_online_spans(
    reports: DataFrame, *, segment: str = SEGMENT, threshold: int = HEAVY_MINUTES
) -> DataFrame:
    """Merge each user's overlapping or adjacent stays and return spans longer than ``threshold`` minutes.

    Every stay lasts at least a minute, so stays that end in the same minute always overlap.
    Pre-aggregating them limits even a hot key to one row per minute.
    """
    stays = deduplicate_reports(
        in_segment(filter_plausible_stays(reports), segment),
        "name",
        "reported_at",
        "stay_time",
    )
    end_micros = unix_micros("reported_at")
    per_minute = stays.groupBy("name", period_no("reported_at", MINUTE)).agg(
        F.min(end_micros - col("stay_time").cast("bigint") * MINUTE * MICROS).alias(
            "start"
        ),
        F.max(end_micros).alias("end"),
        count("*").alias("reports"),
        F.sum("stay_time").alias("reported_minutes"),
    )
    spans = (
        with_run_no(per_minute, ["name"], col("start"), col("end"))
        .groupBy("name", "run_no")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("reports").alias("reports"),
            F.sum("reported_minutes").alias("reported_minutes"),
        )
    )
    return spans.filter(col("end") - col("start") > threshold * MINUTE * MICROS).select(
        "name",
        timestamp_micros("start").alias("span_start"),
        timestamp_micros("end").alias("span_end"),
        "reports",
        "reported_minutes",
    )


def continuous_online_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find female users who were continuously online for over two hours, counting overlaps once."""
    return find_online_spans(read_table(spark, data_dir, "activity_reports"))


def _bitmask_before_sample(sample_index: Column) -> Column:
    """Return a mask of the bits in the row's bitmap word that represent samples before ``sample_index``."""
    sample_word = word_index(sample_index)
    current_word = col("word_no")
    return (
        when(sample_word > current_word, -1)
        .when(sample_word == current_word, lower_bits_mask(sample_index))
        .otherwise(0)
    )


def count_online_users(
    reports: DataFrame, interval_seconds: int = _SAMPLE_INTERVAL_SECONDS
) -> DataFrame:
    """Count distinct online users by gender, sampled at each multiple of ``interval_seconds``.

    Each user's samples are packed into 64-bit bitmaps. This merges overlapping and duplicate stays
    before the shuffle and avoids exploding long stays into one row per sample.
    """
    last_second = unix_seconds(timestamp_micros(unix_micros("reported_at") - 1))
    second_before_start = last_second - col("stay_time").cast("bigint") * MINUTE
    stay_words = (
        filter_plausible_stays(reports)
        .filter(col("gender").isNotNull())
        .select(
            "gender",
            "name",
            (floor(second_before_start / interval_seconds) + 1).alias("first_mark"),
            (floor(last_second / interval_seconds) + 1).alias("after_mark"),
        )
        .filter(col("first_mark") < col("after_mark"))
        .withColumn(
            "word_no",
            explode(
                sequence(word_index("first_mark"), word_index(col("after_mark") - 1))
            ),
        )
    )
    stay_mask = _bitmask_before_sample(col("after_mark")).bitwiseXOR(
        _bitmask_before_sample(col("first_mark"))
    )
    user_bitmaps = stay_words.groupBy("gender", "name", "word_no").agg(
        bit_or(stay_mask).alias("bits")
    )
    online_samples = user_bitmaps.withColumn("bit", explode_bit_positions()).filter(
        bit_get("bits", "bit") == 1
    )
    sample_time = period_start(
        col("word_no") * WORD_BITS + col("bit"), interval_seconds
    )
    return online_samples.groupBy(sample_time.alias("mark_time"), "gender").agg(
        count("*").alias("online_users")
    )


def concurrent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent users by gender every 15 minutes to show the daily load curve."""
    return count_online_users(read_table(spark, data_dir, "activity_reports"))
