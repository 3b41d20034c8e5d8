"""Operators for partition offsets and consumer positions."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, from_json, lit

from staywatch.functions.bitmaps import bit_mask, word_index
from staywatch.operators.messages import PARTITION_KEYS
from staywatch.operators.ordered import get_latest_by_key

GROUP_PARTITION_KEYS = ("group_name", *PARTITION_KEYS)

# Offsets keyed by topic, then by partition number.
TopicOffsets = Mapping[str, Mapping[int, int | None]]


def end_offsets(records: DataFrame) -> DataFrame:
    """Return ``next_offset``, the maximum offset plus one, for each non-empty partition."""
    return records.groupBy(*PARTITION_KEYS).agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def lookup_by_partition(values: Mapping[int, int]) -> Column:
    """Look up each row's ``partition_no`` in ``values``, returning null if it is missing."""
    return from_json(lit(json.dumps(values)), "map<string, bigint>").cast(
        "map<int, bigint>"
    )[col("partition_no")]


def from_offsets(starts: Mapping[int, int | None]) -> Column:
    """Match records at or after their partition's start offset, if any. Literals allow predicate pushdown."""
    bounds = {
        partition: start for partition, start in starts.items() if start is not None
    }
    # Built as SQL because the parser turns a long OR chain into a balanced expression tree.
    predicates = [
        f"partition_no = {partition} AND msg_offset >= {start}L"
        for partition, start in bounds.items()
    ]
    return expr(
        " OR ".join(
            [f"partition_no NOT IN ({', '.join(map(str, bounds))})", *predicates]
        )
        if bounds
        else "true"
    )


def below_offsets(ends: Mapping[int, int]) -> Column:
    """Match records in the given partitions whose offset is below the partition's end offset."""
    return col("msg_offset") < lookup_by_partition(ends)


def matches_topic_condition(
    condition: Callable[..., Column], by_topic: Mapping[str, object]
) -> Column:
    """Match records whose topic is in ``by_topic`` and that satisfy ``condition(by_topic[topic])``."""
    return reduce(
        operator.or_,
        (
            (col("topic") == topic) & condition(value)
            for topic, value in by_topic.items()
        ),
    )


def min_start_offsets(starts: TopicOffsets) -> dict[int, int]:
    """Return the minimum start offset for each partition number that has one in every topic."""
    by_partition = {
        partition: [offsets.get(partition) for offsets in starts.values()]
        for partition in set().union(*starts.values())
    }
    return {
        partition: min(offsets)
        for partition, offsets in sorted(by_partition.items())
        if None not in offsets
    }


def latest_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest ``next_offset`` per consumer group and partition; null if the last commit deleted it."""
    return get_latest_by_key(
        commits, GROUP_PARTITION_KEYS, "commit_id", ["next_offset"]
    ).drop("commit_id")


def offset_bitmaps(records: DataFrame) -> DataFrame:
    """Aggregate record offsets into 64-bit bitmaps, each with its ``lowest`` and ``highest`` offset."""
    offset = col("msg_offset")
    return records.groupBy(*PARTITION_KEYS, word_index(offset).alias("word_no")).agg(
        bit_or(bit_mask(offset)).alias("bits"),
        F.min(offset).alias("lowest"),
        F.max(offset).alias("highest"),
    )
