"""Log integrity checks for offset gaps and duplicate messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bitwise_not,
    coalesce,
    col,
    explode,
    lit,
    shiftleft,
    when,
    xxhash64,
)

from staywatch.functions.bitmaps import (
    WORD_BITS,
    lower_bits_mask,
    explode_bit_positions,
    highest_bit,
)
from staywatch.operators.lookups import join_lookup
from staywatch.operators.messages import (
    PARTITION_KEYS,
    RECORD_KEYS,
    deduplicate_records,
)
from staywatch.operators.offsets import offset_bitmaps
from staywatch.operators.ordered import (
    fixed_width_chunk,
    quantile_bucket,
    with_preceding_aggregates,
)
from staywatch.sources.storage import materialize
from staywatch.sources.tables import read_table

_CONTENT_COLUMNS = ("sent_at", "msg_key", "msg_value")


def _missing_ranges(records: DataFrame) -> DataFrame:
    """Return the offsets ``before`` and ``after`` each gap, using bitmaps of the existing offsets."""
    bitmaps = with_preceding_aggregates(
        offset_bitmaps(records),
        PARTITION_KEYS,
        fixed_width_chunk("word_no"),
        ["word_no"],
        earlier=(F.max, col("highest")),
    )
    bits = col("bits")
    base_offset = col("word_no") * WORD_BITS
    is_contiguous = (bits == -1) & (col("earlier") == base_offset - 1)
    run_starts = bits.bitwiseAND(bitwise_not(shiftleft(bits, 1)))
    runs = (
        bitmaps.filter(~coalesce(is_contiguous, lit(False)))
        .withColumn("bit", explode_bit_positions())
        .filter(bit_get(run_starts, "bit") == 1)
    )
    lower_bits = bits.bitwiseAND(lower_bits_mask(col("bit")))
    previous_offset = when(
        lower_bits != 0, base_offset + highest_bit(lower_bits)
    ).otherwise(col("earlier"))
    boundaries = runs.select(
        *PARTITION_KEYS,
        previous_offset.alias("before"),
        (base_offset + col("bit")).alias("after"),
    )
    return boundaries.filter(col("after") - 1 > col("before"))


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return each range of missing offsets, with the arrival times of the records before and after it."""
    boundaries = materialize(_missing_ranges(records), "offset-gaps").withColumn(
        "msg_offset", explode(array("before", "after"))
    )

    def get_arrival_time(boundary_col: str) -> Column:
        return F.max(when(col("msg_offset") == col(boundary_col), col("arrived_at")))

    gaps = (
        join_lookup(records, boundaries, RECORD_KEYS)
        .groupBy(*PARTITION_KEYS, "before", "after")
        .agg(
            get_arrival_time("before").alias("arrived_before"),
            get_arrival_time("after").alias("arrived_after"),
        )
    )
    return gaps.select(
        *PARTITION_KEYS,
        (col("before") + 1).alias("first_missing"),
        (col("after") - 1).alias("last_missing"),
        (col("after") - col("before") - 1).alias("missing_count"),
        "arrived_before",
        "arrived_after",
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offsets missing from the archive, which may indicate message loss."""
    return find_offset_gaps(read_table(spark, data_dir, "topic_records"))


def find_duplicate_messages(records: DataFrame) -> DataFrame:
    """Return records whose send time, key and value also appear at a lower offset in the same partition.

    The first pass shuffles only a hash per record to find a small set of candidates. These are then compared
    byte for byte, and numbered in buckets to avoid skew when one message was retried many times.
    """
    dedup_keys = (*PARTITION_KEYS, *_CONTENT_COLUMNS)
    hashed = records.filter(col("sent_at").isNotNull()).withColumn(
        "message_hash", xxhash64(*dedup_keys)
    )
    duplicate_flags = hashed.groupBy("message_hash").agg(
        (F.min("msg_offset") < F.max("msg_offset")).alias("repeated")
    )
    candidate_hashes = materialize(
        duplicate_flags.filter("repeated").select("message_hash"), "repeated-messages"
    )
    ranked_candidates = with_preceding_aggregates(
        deduplicate_records(
            join_lookup(hashed, candidate_hashes, ["message_hash"], "left_semi"),
            *_CONTENT_COLUMNS,
        ),
        dedup_keys,
        quantile_bucket(records, "msg_offset"),
        ["msg_offset"],
        first_offset=(F.min, col("msg_offset")),
        earlier_copies=(F.sum, lit(1).cast("bigint")),
    )
    return ranked_candidates.filter(col("first_offset").isNotNull()).select(
        *RECORD_KEYS, "first_offset", (col("earlier_copies") + 1).alias("copy_no")
    )


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate messages from producer retries, which inflate totals and alerts."""
    return find_duplicate_messages(read_table(spark, data_dir, "topic_records"))
