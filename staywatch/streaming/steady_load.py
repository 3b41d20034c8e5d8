"""A load generator that continuously publishes to a topic, for testing the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from staywatch.plans.topics.traffic import (
    BURST_SIZE,
    SEED,
    generate_stays_from_ids,
    traffic_to_messages,
)
from staywatch.rules import ACTIVITY_TOPIC
from staywatch.sources.topics import Topics
from staywatch.streaming.runs import Run

BURST_SECONDS = 30


def start_steady_load(
    spark: SparkSession,
    run: Run,
    users_df: DataFrame,
    destination: Topics,
    partitions: int,
    *,
    topic: str = ACTIVITY_TOPIC,
    burst_size: int = BURST_SIZE,
    seed: int = SEED,
) -> StreamingQuery:
    """Publish one burst to every partition per micro-batch. On restart, resume from the next burst."""
    rate_df = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", partitions * burst_size)
        .load()
    )
    stays_df = generate_stays_from_ids(
        rate_df.select(col("value").alias("message_id")),
        users_df,
        partitions,
        burst_size,
        seed,
    )
    return run.into_handler(
        traffic_to_messages(stays_df, topic), "load", destination.publish
    )
