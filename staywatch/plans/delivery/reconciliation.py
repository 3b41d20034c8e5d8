"""Reconcile send receipts against the topic log and resend failed messages that were not delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from staywatch.functions.wire import encode_key, encode_text
from staywatch.operators.lookups import join_lookup, join_salted
from staywatch.operators.messages import (
    PARTITION_KEYS,
    RECORD_KEYS,
    deduplicate_records,
)
from staywatch.plans.delivery.receipts import outcome
from staywatch.plans.topics.producer import MESSAGE_COLUMNS
from staywatch.sources.saved import SavedTables
from staywatch.sources.storage import materialize, new_work_folder_path
from staywatch.sources.tables import read_table, read_tables
from staywatch.sources.topics import TopicFolder, Topics

_SEND_JOIN_KEYS = (*PARTITION_KEYS, "sent_at")


def _with_sent_bytes(receipts: DataFrame) -> DataFrame:
    return receipts.withColumns(
        {
            "msg_key": encode_key(col("send_key")),
            "msg_value": encode_text(col("send_text")),
        }
    )


def _with_found_offset(sends: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``found_offset``, the lowest offset in each send's partition with the same value and send time.

    ``sends`` is expected to be small, so a semi join on partition and send time prefilters the log.
    """
    sends = materialize(sends, "unacknowledged")
    # Wrapping the value in a struct makes the comparison null-safe while keeping a regular equi-join key.
    content = struct("msg_value").alias("content")
    delivered_offsets = (
        join_lookup(
            records,
            sends.select(*_SEND_JOIN_KEYS).distinct(),
            _SEND_JOIN_KEYS,
            "left_semi",
        )
        .groupBy(*_SEND_JOIN_KEYS, content)
        .agg(F.min("msg_offset").alias("found_offset"))
    )
    joined = join_lookup(
        sends.select("*", content),
        materialize(delivered_offsets, "landed"),
        [*_SEND_JOIN_KEYS, "content"],
        "left",
    )
    return joined.drop("content")


def reconcile_sends(receipts: DataFrame, records: DataFrame) -> DataFrame:
    """Determine each send's ``status`` by comparing its send time and payload with the topic log.

    An acknowledged send is ``confirmed``, ``changed`` or ``missing`` at its offset. An unacknowledged
    send is ``landed`` if a matching record exists anywhere in its partition, and ``lost`` otherwise.
    """
    sends = _with_sent_bytes(receipts).select(
        "send_id", *RECORD_KEYS, "sent_at", "msg_value"
    )
    log_records = deduplicate_records(
        records, struct("sent_at", "msg_value").alias("logged")
    )
    is_confirmed = col("logged") == struct("sent_at", "msg_value")
    acked_status = (
        when(col("logged").isNull(), "missing")
        .when(is_confirmed, "confirmed")
        .otherwise("changed")
    )
    acked_sends = materialize(
        sends.filter(col("msg_offset").isNotNull()).distinct(), "acknowledged"
    )
    acked_results = join_salted(acked_sends, log_records, RECORD_KEYS, "left").select(
        "send_id",
        acked_status.alias("status"),
        when(is_confirmed, col("msg_offset")).alias("found_offset"),
    )
    unacked_sends = _with_found_offset(
        sends.filter(col("msg_offset").isNull()).drop("msg_offset").distinct(), records
    )
    unacked_status = when(col("found_offset").isNull(), "lost").otherwise("landed")
    return acked_results.unionByName(
        unacked_sends.select("send_id", unacked_status.alias("status"), "found_offset")
    )


def send_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sends with the archive, flagging those acknowledged but missing or unacknowledged but delivered."""
    return reconcile_sends(
        *read_tables(spark, data_dir, "send_receipts", "topic_records")
    )


def resend_failures(
    receipts: DataFrame, records: DataFrame, destination: Topics, ledger_path: str
) -> None:
    """Republish each failed, undelivered send to its original topic and partition, using ``send_id`` as its ID.

    Sends are recorded in the ledger after publishing, so later runs skip them. If publishing
    fails, the job fails and the ledger is unchanged.
    """
    ledger = SavedTables(receipts.sparkSession, ledger_path)
    failed = _with_sent_bytes(receipts.filter(outcome() == "failed")).select(
        "send_id", *_SEND_JOIN_KEYS, "msg_key", "msg_value"
    )
    pending = failed.distinct().join(
        ledger.read("resent", "send_id bigint"), "send_id", "left_anti"
    )
    undelivered = _with_found_offset(pending, records).filter(
        col("found_offset").isNull()
    )
    destination.publish(
        undelivered.select(col("send_id").alias("message_id"), *MESSAGE_COLUMNS)
    )
    with ledger.commit() as folder:
        undelivered.select("send_id").write.parquet(f"{folder}/resent")


def resend_failed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish failed sends that are missing from the archive, and return the published messages."""
    folder = new_work_folder_path(spark, "resend")
    destination = TopicFolder(f"{folder}/topics")
    resend_failures(
        read_table(spark, data_dir, "send_receipts"),
        read_table(spark, data_dir, "topic_records"),
        destination,
        f"{folder}/ledger",
    )
    return destination.published(spark).select(
        col("message_id").alias("send_id"), *MESSAGE_COLUMNS
    )
