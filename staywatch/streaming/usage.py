"""Streaming usage aggregations: sessions, leaderboards and hourly totals by the gender in the user directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from staywatch.functions.times import HOUR, MINUTE
from staywatch.operators.ordered import top_n_per_group
from staywatch.operators.windows import time_window, window_totals
from staywatch.plans.usage.segments import UserLookup
from staywatch.rules import ACTIVITY_TOPICS, SEGMENT, SlidingWindow
from staywatch.session import settings
from staywatch.sources.feeds import Feed
from staywatch.sources.saved import SavedTables
from staywatch.sources.storage import new_work_folder_path
from staywatch.sources.tables import read_table
from staywatch.sources.topics import topic_archive
from staywatch.streaming.intake import (
    ACTIVITY_COLUMNS,
    activity_stream,
    restore_real_time,
    is_valid_stay_in_segment,
    preaggregate_stays,
    apply_watermark,
    deduplicate_stream,
)
from staywatch.streaming.replay import replay
from staywatch.streaming.runs import Run

UNLISTED = "unlisted"

_SESSIONS_SCHEMA = "name string, first_at timestamp, last_at timestamp, messages bigint, total_stay_time bigint"
_LEADERBOARD_SCHEMA = (
    "window_start timestamp, place int, name string, total_stay_time bigint"
)
_HOURLY_SCHEMA = "arrival_hour timestamp, directory_gender string, messages bigint, total_stay_time bigint, mismatches bigint"

# Merge sessions locally first; otherwise every message for a hot key would be shuffled to a single task.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def start_sessions(
    spark: SparkSession,
    run: Run,
    source: Feed,
    path: str,
    *,
    topics: str = ACTIVITY_TOPICS,
    max_gap_seconds: int = 30,
    segment: str = SEGMENT,
    skip_invalid: bool = False,
) -> StreamingQuery:
    """Write each user session to a table after more than ``max_gap_seconds`` of inactivity."""
    activity_df = activity_stream(spark, source, topics, skip_invalid)
    stays_df = apply_watermark(
        activity_df,
        source,
        "arrived_at",
        ["name", "stay_time"],
        wanted=is_valid_stay_in_segment(segment),
    )
    session_window = F.session_window("arrived_at", f"{max_gap_seconds} seconds")
    sessions_df = (
        deduplicate_stream(stays_df, source, "arrived_at")
        .groupBy("name", session_window)
        .agg(
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("last_at"),
            count("*").alias("messages"),
            F.sum("stay_time").alias("total_stay_time"),
        )
    )
    closed_sessions_df = restore_real_time(
        sessions_df.drop("session_window"), source, "first_at", "last_at"
    )
    with settings(spark, _LOCAL_SESSION_MERGE_CONF):
        return run.into_table(closed_sessions_df, "sessions", path)


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SESSIONS_SCHEMA).parquet(path)


def stream_online_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each female user's sessions, split on inactivity gaps longer than 30 seconds."""
    path = new_work_folder_path(spark, "sessions")
    job = partial(start_sessions, path=path, skip_invalid=True)
    replay(
        spark,
        job,
        topic_archive(data_dir),
        topics=ACTIVITY_TOPICS,
        columns=ACTIVITY_COLUMNS,
        per_record=True,
    )
    return read_sessions(spark, path)


def start_leaderboard(
    spark: SparkSession,
    run: Run,
    source: Feed,
    path: str,
    *,
    topics: str = ACTIVITY_TOPICS,
    window_seconds: int = 10 * MINUTE,
    places: int = 3,
    segment: str = SEGMENT,
    skip_invalid: bool = False,
) -> StreamingQuery:
    """Write the top users per window. All of a window's totals are emitted in the micro-batch that closes it."""
    activity_df = activity_stream(spark, source, topics, skip_invalid)
    stays_df = preaggregate_stays(
        activity_df, source, is_valid_stay_in_segment(segment), window_seconds
    )
    totals_df = window_totals(
        stays_df, "arrived_at", SlidingWindow(window_seconds, window_seconds)
    ).drop("window_end")
    totals_df = restore_real_time(
        totals_df, source, "window_start", period=window_seconds
    )
    return run.into_commits(
        totals_df,
        "leaders",
        path,
        lambda batch_df: top_n_per_group(batch_df, ["window_start"], places),
    )


def read_leaderboard(spark: SparkSession, path: str) -> DataFrame:
    return SavedTables(spark, path).read("leaders", _LEADERBOARD_SCHEMA)


def stream_window_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three female users by time online in each ten-minute tumbling window."""
    path = new_work_folder_path(spark, "leaders")
    job = partial(start_leaderboard, path=path, skip_invalid=True)
    replay(
        spark,
        job,
        topic_archive(data_dir),
        topics=ACTIVITY_TOPICS,
        columns=ACTIVITY_COLUMNS,
    )
    return read_leaderboard(spark, path)


def start_directory_totals(
    spark: SparkSession,
    run: Run,
    source: Feed,
    path: str,
    directory: UserLookup,
    *,
    topics: str = ACTIVITY_TOPICS,
    skip_invalid: bool = False,
) -> StreamingQuery:
    """Write hourly totals grouped by the gender recorded in ``directory`` when each window closes.

    Messages are aggregated per user before the directory join, so that hot keys do not skew it.
    """
    activity_df = activity_stream(spark, source, topics, skip_invalid)
    stays_df = preaggregate_stays(
        activity_df,
        source,
        is_valid_stay_in_segment(None),
        HOUR,
        keys=["name", "gender"],
    )
    user_totals_df = stays_df.groupBy(
        time_window("arrived_at", SlidingWindow(HOUR, HOUR)), "name", "gender"
    ).agg(
        F.sum("records").alias("messages"), F.sum("stay_time").alias("total_stay_time")
    )

    def aggregate_by_directory_gender(batch_df: DataFrame) -> DataFrame:
        directory_df = directory.rows().select(
            "name", col("gender").alias("directory_gender")
        )
        enriched_df = batch_df.join(directory_df, "name", "left").fillna(
            {"directory_gender": UNLISTED}
        )
        mismatch_count = when(
            col("gender") != col("directory_gender"), col("messages")
        ).otherwise(0)
        return enriched_df.groupBy("arrival_hour", "directory_gender").agg(
            F.sum("messages").alias("messages"),
            F.sum("total_stay_time").alias("total_stay_time"),
            F.sum(mismatch_count).alias("mismatches"),
        )

    hourly_df = user_totals_df.withColumn("arrival_hour", col("window.start")).drop(
        "window"
    )
    hourly_df = restore_real_time(hourly_df, source, "arrival_hour", period=HOUR)
    return run.into_commits(hourly_df, "hourly", path, aggregate_by_directory_gender)


def read_directory_totals(spark: SparkSession, path: str) -> DataFrame:
    return SavedTables(spark, path).read("hourly", _HOURLY_SCHEMA)


def stream_directory_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time online by hour and directory gender, with the count of messages reporting a different gender."""
    path = new_work_folder_path(spark, "directory-totals")
    directory = UserLookup(spark, new_work_folder_path(spark, "user-lookup"))
    directory.upsert(read_table(spark, data_dir, "user_directory"))
    job = partial(
        start_directory_totals, path=path, directory=directory, skip_invalid=True
    )
    replay(
        spark,
        job,
        topic_archive(data_dir),
        topics=ACTIVITY_TOPICS,
        columns=ACTIVITY_COLUMNS,
    )
    return read_directory_totals(spark, path)
