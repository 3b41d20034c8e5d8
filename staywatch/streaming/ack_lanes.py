"""Key salting for the join of sends with the archive, which is skewed when many sends report the same offset.

Sends for a hot offset are spread across salt buckets (the ``lane`` column), and its record is replicated to each.
The hot offsets change over the life of a job, but rows buffered before a restart keep their original salt. Each
start therefore reads the join's state store and builds a salting plan under which those rows can still match.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from staywatch.functions.times import MICROS
from staywatch.operators.lookups import find_hot_keys
from staywatch.operators.messages import RECORD_KEYS
from staywatch.sources.feeds import Feed
from staywatch.sources.storage import Location

# Buffered sends keep their salt across restarts, so the bucket count cannot depend on the cluster size.
SALT_BUCKETS = 256


def _offset_hash() -> Column:
    return xxhash64(*RECORD_KEYS)


class SaltingPlan(NamedTuple):
    """Hashes of the offsets whose sends are salted (``dealt``) and whose record goes to every bucket (``copied``).

    ``held`` pairs an offset hash with its record's arrival time, in epoch microseconds, if that record is already
    buffered in bucket 0 only. Sends that can still match it stay in that bucket.
    """

    dealt: Sequence[int]
    copied: Sequence[int]
    held: Sequence[Sequence[int]] = ()

    def of_send(self, wait_seconds: int) -> Column:
        should_salt = _offset_hash().isin(self.dealt)
        if self.held:
            arrival_micros = create_map(
                *(lit(value).cast("bigint") for pair in self.held for value in pair)
            )[_offset_hash()]
            should_salt &= arrival_micros.isNull() | (
                unix_micros("completed_at") > arrival_micros + wait_seconds * MICROS
            )
        # The salt is part of the state key, so it must stay nullable even when there are no hot offsets.
        return pmod(F.hash("send_id"), when(should_salt, SALT_BUCKETS).otherwise(1))

    def of_record(self) -> Column:
        return explode(
            sequence(
                lit(0),
                when(_offset_hash().isin(self.copied), SALT_BUCKETS - 1).otherwise(0),
            )
        )


def build_salting_plan(receipts: DataFrame) -> SaltingPlan:
    """Build the salting plan for a join that starts with empty state and will process these receipts."""
    hot_keys = find_hot_keys(
        receipts.filter(col("msg_offset").isNotNull()), RECORD_KEYS
    )
    return SaltingPlan(hot_keys, hot_keys)


def _build_resumed_salting_plan(
    spark: SparkSession, checkpoint: str, history: Feed
) -> SaltingPlan:
    """Build a salting plan from the receipts since the oldest buffered send. Only rows for hot offsets are collected."""
    send_state, record_state = (
        spark.read.load(checkpoint, "statestore", joinSide=side)
        for side in ("left", "right")
    )
    salted_keys_agg = collect_set(
        when(
            col("value.lane") > 0, xxhash64(*(f"value.{name}" for name in RECORD_KEYS))
        )
    )
    oldest_send_micros, buffered_salted_keys = send_state.agg(
        F.min(unix_micros("value.completed_at")), salted_keys_agg
    ).first()
    receipts = history.read(spark)
    if oldest_send_micros is not None:
        cutoff = timestamp_micros(
            lit(oldest_send_micros - history.lead_seconds * MICROS)
        )
        receipts = receipts.filter(col("completed_at") >= cutoff)
    hot_keys = build_salting_plan(receipts).dealt
    replicas_by_key = (
        record_state.select("value.*")
        .filter(_offset_hash().isin(hot_keys))
        .groupBy(_offset_hash())
    )
    unreplicated = replicas_by_key.agg(
        F.max(unix_micros("arrived_at")), count("*").alias("lanes")
    ).filter(col("lanes") < SALT_BUCKETS)
    return SaltingPlan(
        hot_keys,
        sorted({*hot_keys, *buffered_salted_keys}),
        unreplicated.drop("lanes").collect(),
    )


def _last_batch_id(spark: SparkSession, log_path: str) -> int | None:
    file_stems = (
        name.partition(".")[0] for name in Location(spark, log_path).child_names()
    )
    return max((int(stem) for stem in file_stems if stem.isdigit()), default=None)


def resolve_salting_plan(
    spark: SparkSession, checkpoint: str, output_path: str, history: Feed
) -> SaltingPlan:
    """Return the salting plan for the next start of the join that uses ``checkpoint`` and writes to ``output_path``.

    A batch committed to the sink but not to the checkpoint is not rerun, and its state cannot be read yet. In
    that case, the previous plan is reused.
    """
    plan_path = Location(spark, f"{checkpoint}-lanes")
    last_committed_batch = _last_batch_id(spark, f"{checkpoint}/commits")
    if last_committed_batch != _last_batch_id(
        spark, f"{output_path}/_spark_metadata"
    ) and (plan_json := plan_path.read_text()):
        return SaltingPlan(*json.loads(plan_json))
    plan = (
        build_salting_plan(history.read(spark))
        if last_committed_batch is None
        else _build_resumed_salting_plan(spark, checkpoint, history)
    )
    plan_path.write_text(json.dumps(plan), overwrite=True)
    return plan
