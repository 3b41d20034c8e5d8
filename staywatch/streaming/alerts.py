"""Streaming alerts for users who are online for nearly all of a sliding window."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from staywatch.functions.times import MICROS
from staywatch.operators.messages import alert_messages, parse_alerts
from staywatch.operators.windows import window_alerts, window_totals
from staywatch.rules import (
    ACTIVITY_TOPICS,
    ALERT_TOPIC,
    SEGMENT,
    AlertRule,
    SlidingWindow,
)
from staywatch.sources.feeds import Feed, WallClockFeed
from staywatch.sources.storage import new_work_folder_path
from staywatch.sources.topics import TopicFolder, Topics, topic_archive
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
from staywatch.streaming.runs import Run, await_all

WINDOW_TOTALS_SCHEMA = (
    "window_start timestamp, window_end timestamp, name string, total_stay_time bigint"
)
CLOCK_TOLERANCE_SECONDS = 60
_WINDOW_BOUND_COLUMNS = ("window_start", "window_end")


def alert_stream(
    spark: SparkSession, source: Feed, topics: str, rule: AlertRule, skip_invalid: bool
) -> DataFrame:
    """Return a stream of the window totals that violate ``rule``, each emitted when its arrival-time window closes."""
    activity = activity_stream(spark, source, topics, skip_invalid)
    stays = preaggregate_stays(
        activity, source, is_valid_stay_in_segment(rule.segment), rule.window.slide
    )
    return restore_real_time(
        window_alerts(stays, "arrived_at", rule),
        source,
        *_WINDOW_BOUND_COLUMNS,
        period=rule.window.slide,
    )


def start_alerts(
    spark: SparkSession,
    run: Run,
    source: Feed,
    destination: Topics,
    *,
    topics: str = ACTIVITY_TOPICS,
    rule: AlertRule = AlertRule(),
    alert_topic: str = ALERT_TOPIC,
    skip_invalid: bool = False,
) -> StreamingQuery:
    """Publish a ``name,total`` message for each arrival-time window in which a user violates ``rule``.

    An alert is emitted once, when its window closes, so a negative correction can still prevent it.
    """
    alerts = alert_stream(spark, source, topics, rule, skip_invalid)
    return run.into_handler(
        alert_messages(alerts, alert_topic), "alerts", destination.publish
    )


def start_live_alerts(
    spark: SparkSession,
    checkpoint: str,
    source: Feed,
    destination: Topics,
    *,
    topics: str = ACTIVITY_TOPICS,
    rule: AlertRule = AlertRule(),
    alert_topic: str = ALERT_TOPIC,
    skip_invalid: bool = False,
) -> StreamingQuery:
    """Start the production alert job from the latest offsets, using wall-clock time and one micro-batch per slide.

    Windows keep closing while the source is idle. For a file source, the first start skips existing files in a
    short separate run, so every batch of the returned query is bounded.
    """

    def start_query(run: Run) -> StreamingQuery:
        live_feed = WallClockFeed(source.from_live_end(spark, checkpoint))
        return start_alerts(
            spark,
            run,
            live_feed,
            destination,
            topics=topics,
            rule=rule,
            alert_topic=alert_topic,
            skip_invalid=skip_invalid,
        )

    if source.needs_first_pass(spark, checkpoint):
        await_all(start_query(Run(checkpoint)))
    return start_query(Run(checkpoint, every_seconds=rule.window.slide))


def read_published_alerts(
    spark: SparkSession, destination: TopicFolder, window: SlidingWindow
) -> DataFrame:
    """Read the alerts in a file-backed topic, deriving their window bounds from the message timestamps."""
    return parse_alerts(destination.published(spark)).select(
        timestamp_seconds(unix_seconds("sent_at") - window.length).alias(
            "window_start"
        ),
        col("sent_at").alias("window_end"),
        "name",
        "total_stay_time",
        "alert_text",
    )


def heavy_user_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts published for female users online for over 90% of a 30-second window with a 10-second slide."""
    destination = TopicFolder(new_work_folder_path(spark, "alert-topic"))
    rule = AlertRule()
    job = partial(start_alerts, destination=destination, rule=rule, skip_invalid=True)
    replay(
        spark,
        job,
        topic_archive(data_dir),
        topics=ACTIVITY_TOPICS,
        columns=ACTIVITY_COLUMNS,
    )
    return read_published_alerts(spark, destination, rule.window)


def start_send_time_alerts(
    spark: SparkSession,
    run: Run,
    source: Feed,
    path: str,
    *,
    topics: str = ACTIVITY_TOPICS,
    rule: AlertRule = AlertRule(),
    tolerance_seconds: int = CLOCK_TOLERANCE_SECONDS,
    skip_invalid: bool = False,
) -> list[StreamingQuery]:
    """Write finalized alerts to ``path/alerts``, using the send time as event time.

    A message with no send time, or whose send and arrival times differ by more than the tolerance, is quarantined in
    ``path/set_aside``. Its send time cannot advance the watermark, so one skewed clock cannot make other messages late.
    """
    activity = activity_stream(spark, source, topics, skip_invalid)
    clock_skew = F.abs(unix_micros("arrived_at") - unix_micros("sent_at"))
    within_tolerance = coalesce(clock_skew <= tolerance_seconds * MICROS, lit(False))

    # Allow twice the tolerance: the latest send time may lead its arrival by that much, and the next may lag as much.
    stays = preaggregate_stays(
        activity.withColumn(
            "event_time",
            when(within_tolerance, col("sent_at")).otherwise(col("arrived_at")),
        ),
        source,
        within_tolerance & is_valid_stay_in_segment(rule.segment),
        rule.window.slide,
        time="event_time",
        slack_seconds=2 * tolerance_seconds,
    )
    quarantine_columns = ["sent_at", "name", "gender", "stay_time"]
    rejected = apply_watermark(
        activity,
        source,
        "arrived_at",
        quarantine_columns,
        wanted=~within_tolerance & is_valid_stay_in_segment(None),
    )
    quarantined = restore_real_time(
        deduplicate_stream(rejected, source, "arrived_at"), source, "arrived_at"
    )
    alerts = restore_real_time(
        window_alerts(stays, "event_time", rule),
        source,
        *_WINDOW_BOUND_COLUMNS,
        period=rule.window.slide,
    )
    return [
        run.into_table(alerts, "alerts", f"{path}/alerts"),
        run.into_table(quarantined, "set_aside", f"{path}/set_aside"),
    ]


def stream_event_time_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sliding-window alerts by send time, from messages with at most one minute of clock skew."""
    path = new_work_folder_path(spark, "send-time-alerts")
    job = partial(start_send_time_alerts, path=path, skip_invalid=True)
    replay(
        spark,
        job,
        topic_archive(data_dir),
        topics=ACTIVITY_TOPICS,
        columns=[*ACTIVITY_COLUMNS, "sent_at"],
    )
    return spark.read.schema(WINDOW_TOTALS_SCHEMA).parquet(f"{path}/alerts")


def start_window_totals(
    spark: SparkSession,
    run: Run,
    source: Feed,
    path: str,
    *,
    topics: str = ACTIVITY_TOPICS,
    window: SlidingWindow = SlidingWindow(),
    segment: str = SEGMENT,
    skip_invalid: bool = False,
) -> StreamingQuery:
    """Write the totals of every closed window to a table, whether or not they would trigger an alert."""
    activity = activity_stream(spark, source, topics, skip_invalid)
    stays = preaggregate_stays(
        activity, source, is_valid_stay_in_segment(segment), window.slide
    )
    totals = restore_real_time(
        window_totals(stays, "arrived_at", window),
        source,
        *_WINDOW_BOUND_COLUMNS,
        period=window.slide,
    )
    return run.into_table(totals, "window_totals", path)


def checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """All window totals from a job that is stopped partway through the archive and resumed from its checkpoint."""
    path = new_work_folder_path(spark, "window-totals")
    job = partial(start_window_totals, path=path, skip_invalid=True)
    replay(
        spark,
        job,
        topic_archive(data_dir),
        topics=ACTIVITY_TOPICS,
        columns=ACTIVITY_COLUMNS,
        min_slices=2,
    )
    return spark.read.schema(WINDOW_TOTALS_SCHEMA).parquet(path)
