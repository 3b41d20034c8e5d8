"""Scale the number of shuffle partitions with data size to keep per-task memory bounded.

Spark's shuffle partition count is fixed, and adaptive query execution coalesces adjacent partitions by compressed
size. A task that sorts or deduplicates holds its rows uncompressed, which takes several times as much memory.
"""

from __future__ import annotations

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

from staywatch.session import settings, shuffle_partitions

MAX_BYTES_PER_TASK = 32 << 20

# Memory overhead of a row in a sort or hash table, excluding its string and binary data.
_BYTES_PER_ROW = 48
_BYTES_PER_COLUMN = 8


def estimate_shuffle_partitions(df: DataFrame) -> int | None:
    """Estimate the partition count that keeps each task within ``MAX_BYTES_PER_TASK``, in one pass over ``df``.

    Return None if one partition per core is enough, leaving the choice to Spark.
    """
    spark = df.sparkSession
    row_overhead = _BYTES_PER_ROW + _BYTES_PER_COLUMN * len(df.columns)
    length_sums = (
        F.sum(octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    row_count, *payload_bytes = df.agg(count("*"), *length_sums).first()
    num_partitions = math.ceil(
        (row_count * row_overhead + sum(filter(None, payload_bytes)))
        / MAX_BYTES_PER_TASK
    )
    if num_partitions <= min(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    ):
        return None
    return max(num_partitions, shuffle_partitions(spark))


def override_shuffle_partitions(
    spark: SparkSession, num_partitions: int | None
) -> AbstractContextManager[None]:
    """Temporarily set the shuffle partition count and disable adaptive coalescing.

    ``num_partitions`` comes from ``estimate_shuffle_partitions``; None leaves the configuration unchanged.
    """
    conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return settings(spark, conf if num_partitions else {})
