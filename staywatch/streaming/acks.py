"""Stream-stream join that verifies that acknowledged messages reach the archive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from staywatch.operators.messages import RECORD_KEYS
from staywatch.sources.feeds import Feed, ReceiptFolder
from staywatch.sources.storage import new_work_folder_path
from staywatch.sources.tables import table_path
from staywatch.sources.topics import topic_archive
from staywatch.streaming.ack_lanes import (
    SaltingPlan,
    build_salting_plan,
    resolve_salting_plan,
)
from staywatch.streaming.intake import restore_real_time, apply_watermark
from staywatch.streaming.replay import replay
from staywatch.streaming.runs import Run

WAIT_SECONDS = 120

_QUERY_NAME = "acks"
_MATCHES_SCHEMA = "send_id bigint, topic string, partition_no int, msg_offset bigint, matched boolean, arrived_at timestamp"


def start_ack_matching(
    spark: SparkSession,
    run: Run,
    records: Feed,
    receipts: Feed,
    path: str,
    *,
    wait_seconds: int = WAIT_SECONDS,
    history: Feed | None = None,
    lanes: SaltingPlan | None = None,
) -> StreamingQuery:
    """Append each acknowledged send to a table: as matched once its record arrives, or as unmatched on timeout.

    This is a left outer join of two watermarked streams, so the state store holds only the offsets and timestamps
    of the last few minutes. The watermark follows the slower stream, however far it lags, and after a
    restart it advances once both streams have delivered a row.

    Sends that report the same hot offset, such as a client's placeholder, are salted, and its record is replicated to
    every salt bucket. Hot offsets are detected at every start from ``history``, which defaults to ``receipts``.
    A caller that knows all receipts in advance may instead pass a salting plan as ``lanes``, which must then be the
    same at every start. Salting affects only how the work is distributed.
    """
    if records.lead_seconds != receipts.lead_seconds:
        raise ValueError("both feeds must have the same lead")
    completed_receipts = receipts.stream(spark).filter(col("completed_at").isNotNull())
    sends = apply_watermark(
        completed_receipts,
        receipts,
        "completed_at",
        ["send_id"],
        wanted=col("msg_offset").isNotNull(),
    )
    arrivals = apply_watermark(records.stream(spark), records, "arrived_at", [])
    lanes = lanes or resolve_salting_plan(
        spark, f"{run.checkpoint}/{_QUERY_NAME}", path, history or receipts
    )
    send_salt = lanes.of_send(wait_seconds)
    record_salts = lanes.of_record()
    sends = (
        sends.dropDuplicatesWithinWatermark(["send_id"])
        .withColumn("lane", send_salt)
        .alias("send")
    )
    arrivals = (
        arrivals.dropDuplicatesWithinWatermark(list(RECORD_KEYS))
        .withColumn("lane", record_salts)
        .alias("record")
    )

    wait_interval = f"INTERVAL {wait_seconds} SECONDS"
    time_range_condition = expr(
        f"arrived_at >= completed_at - {wait_interval} AND arrived_at <= completed_at + {wait_interval}"
    )
    join_key_conditions = [
        col(f"send.{column}") == col(f"record.{column}")
        for column in (*RECORD_KEYS, "lane")
    ]
    matches = sends.join(
        arrivals, [*join_key_conditions, time_range_condition], "left"
    ).select(
        "send_id",
        *(f"send.{column}" for column in RECORD_KEYS),
        col("arrived_at").isNotNull().alias("matched"),
        "arrived_at",
    )
    return run.into_table(
        restore_real_time(matches, records, "arrived_at"), _QUERY_NAME, path
    )


def read_ack_matches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_MATCHES_SCHEMA).parquet(path)


def stream_ack_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each acknowledged send and whether its record reached the archive within two minutes of the ack."""
    path = new_work_folder_path(spark, "ack-matching")
    receipts = ReceiptFolder(table_path(data_dir, "send_receipts"))
    required_columns = [*RECORD_KEYS, "arrived_at", "send_id", "completed_at"]
    job = partial(
        start_ack_matching, path=path, lanes=build_salting_plan(receipts.read(spark))
    )
    replay(
        spark,
        job,
        topic_archive(data_dir),
        receipts,
        columns=required_columns,
        min_slices=2,
        per_record=True,
    )
    return read_ack_matches(spark, path)
