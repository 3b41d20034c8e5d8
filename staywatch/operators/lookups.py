"""Lookup joins for large tables that may be skewed by name, file or partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from staywatch.session import shuffle_partitions

# A key with at least this fraction of the rows is hot, so there are at most 100 hot keys.
_HOT_KEY_FRACTION = 0.01
# freqItems is slow, and any key frequent enough to cause skew also shows up in a sample of this size.
_SAMPLE_FRACTION = 1 / 32
# This many duplicates of one row can skew a task. About 64 of them appear in a 1/1,024 sample.
_MIN_HOT_DUPLICATES = 1 << 16
_HOT_DUPLICATE_FRACTION = 1 / 1024
_MAX_HOT_IDS = 1000


def _fits_broadcast(df: DataFrame) -> bool:
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(size))
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join against a stored table with at most a few rows per key.

    Use a broadcast join if the lookup's files fit within ``spark.sql.autoBroadcastJoinThreshold``, and a
    salted join otherwise.
    """
    if _fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    return join_salted(df, lookup, keys, how)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` of each hot key. The result may include false positives."""
    sampled = df.select(xxhash64(*keys).alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    return sampled.freqItems(["key"], _HOT_KEY_FRACTION).first()[0]


def drop_hot_duplicates(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Deduplicate the most heavily duplicated rows map-side to avoid skew in a shuffle on ``id_columns``.

    All other duplicates are kept. Usually no row is that frequent, and the only cost is sampling the ids.
    """
    key = xxhash64(*id_columns)
    counts = (
        df.select(key.alias("key"))
        .sample(_HOT_DUPLICATE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = (
        counts.filter(col("count") >= _MIN_HOT_DUPLICATES * _HOT_DUPLICATE_FRACTION)
        .orderBy(desc("count"))
        .take(_MAX_HOT_IDS)
    )
    is_hot = key.isin([row.key for row in hot_keys])
    return df.filter(~is_hot).union(df.filter(is_hot).distinct()) if hot_keys else df


def join_salted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a salted inner, left, semi or anti join against a table of any size with at most a few rows per key.

    One pass over ``df`` finds the hot keys. Their rows are salted by input partition id, and their
    lookup rows are replicated for every salt. The choice of hot keys never affects the result.
    """
    is_hot = xxhash64(*keys).isin(find_hot_keys(df, keys))
    num_salts = when(is_hot, shuffle_partitions(df.sparkSession)).otherwise(1)
    salted = df.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
