"""Notifications: alerts throttled to at most one per user per minute."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    element_at,
    get,
    inline,
    lit,
    sort_array,
    struct,
    timestamp_seconds,
    transform,
    try_element_at,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from staywatch.functions.times import HOUR, period_no
from staywatch.rules import ACTIVITY_TOPICS, AlertRule
from staywatch.sources.feeds import Feed
from staywatch.sources.saved import SavedTables
from staywatch.sources.storage import new_work_folder_path
from staywatch.sources.topics import topic_archive
from staywatch.streaming.alerts import alert_stream
from staywatch.streaming.intake import ACTIVITY_COLUMNS
from staywatch.streaming.replay import replay
from staywatch.streaming.runs import Run

COOLDOWN_SECONDS = 60
_NOTIFICATIONS_SCHEMA = "name string, window_start timestamp, total_stay_time bigint"
_COOLDOWN_SCHEMA = "name string, quiet_until bigint"
_NO_COOLDOWN = -(2**63)
# A user's hourly summaries are collected into one array, so a long backlog is processed in chunks of this many seconds.
_STEP_SECONDS = 30 * 24 * HOUR


def _cooldown_at_hour_start(
    hourly_alerts: DataFrame, cooldowns: DataFrame, cooldown_seconds: int
) -> DataFrame:
    """Return each user's cooldown expiry, in epoch seconds, as of the start of each hour with alerts.

    Only an hour's first few alerts can be its first notification. Each hour therefore independently computes
    its final expiry for each of those candidates, and only these small summaries are folded in order per user.
    """
    alert_starts = col("alerts.start")

    def is_candidate(_: Column, index: Column) -> Column:
        return (index == 0) | (
            get(alert_starts, index - 1) < get(alert_starts, 0) + cooldown_seconds
        )

    def advance_expiry(expiry: Column, start: Column) -> Column:
        return when(start < expiry, expiry).otherwise(start + cooldown_seconds)

    def compute_outcome(first_start: Column) -> Column:
        return struct(
            first_start.alias("first"),
            aggregate(alert_starts, first_start, advance_expiry).alias("until"),
        )

    def append_next_expiry(acc: Column, hour: Column) -> Column:
        expiry = element_at(acc, -1)
        outcome = get(
            F.filter(hour["endings"], lambda candidate: candidate["first"] >= expiry), 0
        )
        return array_append(acc, coalesce(outcome["until"], expiry))

    hourly_summary = struct(
        "hour_no",
        transform(F.filter(alert_starts, is_candidate), compute_outcome).alias(
            "endings"
        ),
    )
    user_summaries = hourly_alerts.groupBy("name").agg(
        sort_array(collect_list(hourly_summary)).alias("hours")
    )
    expiries = aggregate(
        "hours", array(coalesce("quiet_until", lit(_NO_COOLDOWN))), append_next_expiry
    )
    hour_start_expiries = arrays_zip(
        col("hours.hour_no").alias("hour_no"), expiries.alias("quiet_until")
    )
    return user_summaries.join(cooldowns, "name", "left").select(
        "name", inline(hour_start_expiries)
    )


def apply_cooldown(
    alerts: DataFrame, cooldowns: DataFrame, cooldown_seconds: int
) -> DataFrame:
    """Keep the alerts that start at least ``cooldown_seconds`` after the user's last retained alert.

    ``cooldowns`` holds each user's existing cooldown expiry in epoch seconds. Although each decision depends on
    the previous one, a user's hours are throttled in parallel, and each holds at most one alert per slide.
    """
    alert_struct = struct(
        unix_seconds("window_start").alias("start"), "total_stay_time"
    )
    hourly_alerts = alerts.groupBy(
        "name", period_no("window_start", HOUR).alias("hour_no")
    ).agg(sort_array(collect_list(alert_struct)).alias("alerts"))

    def append_if_cooldown_expired(acc: Column, alert: Column) -> Column:
        expiry = coalesce(
            try_element_at(acc, lit(-1))["start"] + cooldown_seconds, col("quiet_until")
        )
        return when(alert["start"] < expiry, acc).otherwise(array_append(acc, alert))

    empty_alerts = array().cast("array<struct<start: bigint, total_stay_time: bigint>>")
    return (
        hourly_alerts.join(
            _cooldown_at_hour_start(hourly_alerts, cooldowns, cooldown_seconds),
            ["name", "hour_no"],
        )
        .select(
            "name",
            inline(aggregate("alerts", empty_alerts, append_if_cooldown_expired)),
        )
        .select(
            "name", timestamp_seconds("start").alias("window_start"), "total_stay_time"
        )
    )


class Notifications:
    """Notification history, committed together with the users' active cooldowns."""

    def __init__(
        self, spark: SparkSession, path: str, cooldown_seconds: int = COOLDOWN_SECONDS
    ) -> None:
        self._saved = SavedTables(spark, path)
        self._seconds = cooldown_seconds

    def rows(self) -> DataFrame:
        return self._saved.read("notifications", _NOTIFICATIONS_SCHEMA)

    def notify(self, alerts: DataFrame, label: str) -> None:
        """Throttle and commit alerts, whose windows must be later than all previous ones. Idempotent per ``label``."""
        if self._saved.has(label):
            return
        chunk_col = period_no("window_start", _STEP_SECONDS)
        chunks = (
            alerts.groupBy(chunk_col).agg(unix_seconds(F.max("window_start"))).collect()
        )
        if not chunks:
            return
        active_cooldowns = previous_cooldowns = self._saved.latest(
            "quiet", _COOLDOWN_SCHEMA
        )
        with self._saved.commit(label) as commit_dir:
            path = f"{commit_dir}/notifications"
            for chunk_no, max_window_start in sorted(chunks):
                apply_cooldown(
                    alerts.filter(chunk_col == chunk_no),
                    active_cooldowns,
                    self._seconds,
                ).write.mode("append").parquet(path)
                notifications = alerts.sparkSession.read.schema(
                    _NOTIFICATIONS_SCHEMA
                ).parquet(path)
                new_cooldowns = notifications.select(
                    "name",
                    (unix_seconds("window_start") + self._seconds).alias("quiet_until"),
                )
                # A user is only notified after the previous cooldown expires, so at most one per user remains active.
                active_cooldowns = new_cooldowns.unionByName(previous_cooldowns).filter(
                    col("quiet_until") > max_window_start
                )
            active_cooldowns.write.parquet(f"{commit_dir}/quiet")


def start_notifications(
    spark: SparkSession,
    run: Run,
    source: Feed,
    notifications: Notifications,
    *,
    topics: str = ACTIVITY_TOPICS,
    rule: AlertRule = AlertRule(),
    skip_invalid: bool = False,
) -> StreamingQuery:
    """Save alerts outside the cooldown as notifications. A suppressed alert does not extend the cooldown."""
    alerts = alert_stream(spark, source, topics, rule, skip_invalid)
    return run.into_handler(
        alerts.drop("window_end"), "notifications", notifications.notify
    )


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notifications for each female user, spaced at least one minute apart."""
    notifications = Notifications(spark, new_work_folder_path(spark, "notifications"))
    job = partial(start_notifications, notifications=notifications, skip_invalid=True)
    replay(
        spark,
        job,
        topic_archive(data_dir),
        topics=ACTIVITY_TOPICS,
        columns=ACTIVITY_COLUMNS,
    )
    return notifications.rows()
