"""Batch evaluation of the alert rule over the full topic archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    stack,
    struct,
    unix_seconds,
    when,
)

from staywatch.functions.times import MINUTE, utc_date
from staywatch.operators.lookups import join_lookup
from staywatch.operators.messages import RECORD_KEYS, archived_stays, filter_topics
from staywatch.operators.ordered import with_run_no
from staywatch.operators.windows import (
    WINDOW_TOTAL_COLUMNS,
    pane_deltas,
    pane_totals,
    accumulate_deltas_into_runs,
    time_window,
    window_alerts,
    with_window_bounds,
)
from staywatch.plans.topics.integrity import find_duplicate_messages
from staywatch.rules import ACTIVITY_TOPICS, SEGMENT, AlertRule, SlidingWindow
from staywatch.sources.storage import (
    materialize,
    overwrite_day_partitions,
    new_work_folder_path,
)
from staywatch.sources.tables import read_table

PER_MINUTE_RULE = AlertRule(SlidingWindow(MINUTE, MINUTE))
_BACKFILL_SCHEMA = "window_start timestamp, window_end timestamp, name string, total_stay_time bigint, window_day date"


def backfill_alerts(
    records: DataFrame, path: str, rule: AlertRule = PER_MINUTE_RULE
) -> DataFrame:
    """Recompute alerts by send time into a table partitioned by ``window_day``, and return the table.

    The partition for each send date in ``records`` is overwritten, so the input must contain complete days.
    """
    sent = records.filter(col("sent_at").isNotNull())
    stays = archived_stays(sent, rule.segment, "sent_at", seconds=rule.window.slide)
    alerts = window_alerts(stays, "sent_at", rule).withColumn(
        "window_day", utc_date("window_start")
    )
    overwrite_day_partitions(
        alerts, path, "window_day", sent.select(utc_date("sent_at").alias("window_day"))
    )
    return records.sparkSession.read.schema(_BACKFILL_SCHEMA).parquet(path)


def alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill per-minute alerts by send time, so late-arriving messages count toward the correct window."""
    table = backfill_alerts(
        read_table(spark, data_dir, "topic_records"),
        new_work_folder_path(spark, "alert-backfill"),
    )
    return table.select(*WINDOW_TOTAL_COLUMNS)


def compute_historical_alerts(
    records: DataFrame, rule: AlertRule = AlertRule()
) -> DataFrame:
    """Compute the alerts the streaming job would raise for these records, windowed by arrival time."""
    stays = archived_stays(
        records, rule.segment, "arrived_at", seconds=rule.window.slide
    )
    return window_alerts(stays, "arrived_at", rule)


def merge_consecutive_alerts(alerts: DataFrame, window: SlidingWindow) -> DataFrame:
    """Merge each name's alerts in consecutive windows into one row per episode."""
    start = unix_seconds("window_start")
    episodes = (
        with_run_no(alerts, ["name"], start, start, max_gap=window.slide)
        .groupBy("name", "run_no")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            count("*").alias("alerts"),
            F.max("total_stay_time").alias("peak_total"),
        )
    )
    return episodes.drop("run_no")


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's episodes of consecutive alerts, with their start, end and peak total."""
    rule = AlertRule()
    return merge_consecutive_alerts(
        compute_historical_alerts(read_table(spark, data_dir, "topic_records"), rule),
        rule.window,
    )


def compare_arrival_and_send_time_alerts(
    records: DataFrame, rule: AlertRule = AlertRule()
) -> DataFrame:
    """Return the windows in which a name triggers an alert by arrival time or by send time, but not both."""
    sent = records.filter(col("sent_at").isNotNull())
    stays = archived_stays(
        sent, rule.segment, "arrived_at", "sent_at", seconds=rule.window.slide
    )
    zero = lit(0).cast("bigint")
    stacked_stays = stays.select(
        "name",
        stack(
            lit(2), "arrived_at", "stay_time", zero, "sent_at", zero, "stay_time"
        ).alias("time", "on_arrival", "on_send"),
    )
    totals = stacked_stays.groupBy(time_window("time", rule.window), "name").agg(
        F.sum("on_arrival").alias("arrival_total"), F.sum("on_send").alias("send_total")
    )
    is_arrival_alert = col("arrival_total") > rule.limit
    is_send_alert = col("send_total") > rule.limit
    return totals.filter(is_arrival_alert != is_send_alert).select(
        col("window.start").alias("window_start"),
        "name",
        "arrival_total",
        "send_total",
        when(is_arrival_alert, "arrival").otherwise("send").alias("raised_by"),
    )


def alert_clock_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts caused or suppressed by delivery delays."""
    return compare_arrival_and_send_time_alerts(
        read_table(spark, data_dir, "topic_records")
    )


def find_retry_effects(records: DataFrame, rule: AlertRule = AlertRule()) -> DataFrame:
    """Find the windows in which deduplicating producer retries would change whether a name triggers an alert."""
    retries = materialize(
        find_duplicate_messages(filter_topics(records, ACTIVITY_TOPICS)), "retries"
    )
    all_stays, retried_stays = (
        archived_stays(df, rule.segment, "arrived_at", seconds=rule.window.slide)
        for df in (records, join_lookup(records, retries, RECORD_KEYS, "left_semi"))
    )
    stays = all_stays.unionByName(
        retried_stays.withColumnRenamed("stay_time", "retried"),
        allowMissingColumns=True,
    )
    totals = stays.groupBy(time_window("arrived_at", rule.window), "name").agg(
        F.sum("stay_time").alias("total_stay_time"),
        F.sum("retried").alias("retried_stay_time"),
    )
    total = col("total_stay_time")
    is_alert = total > rule.limit
    is_alert_after_dedup = total - col("retried_stay_time") > rule.limit
    effect = when(is_alert, "raised").otherwise("hidden")
    return with_window_bounds(
        totals.filter(is_alert != is_alert_after_dedup).withColumn("effect", effect)
    )


def alert_retry_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts caused by duplicate messages, or suppressed when the duplicate is a correction."""
    return find_retry_effects(read_table(spark, data_dir, "topic_records"))


def backtest_settings(
    records: DataFrame,
    window_lengths: Sequence[int] = (30, 60, 120, 300),
    alert_percents: Sequence[int] = (50, 70, 90),
    *,
    slide: int = 10,
    segment: str = SEGMENT,
) -> DataFrame:
    """Count the alerts and alerted names for every window length and percentage, in one pass.

    Window counts come from the run lengths of constant totals. Windows are never enumerated,
    so the cost is independent of window length.
    """
    windows = [SlidingWindow(length, slide) for length in window_lengths]
    panes = pane_totals(
        archived_stays(records, segment, "arrived_at", seconds=slide),
        "arrived_at",
        slide,
    )
    # Repartition by name before the explode adds rows; every step until the final aggregation is keyed by name.
    panes_by_length = panes.repartition("name").withColumn(
        "window_seconds", explode(lit([w.length for w in windows]))
    )
    deltas = pane_deltas(
        panes_by_length, (col("window_seconds") / slide).cast("bigint")
    )
    runs = accumulate_deltas_into_runs(deltas, ["name", "window_seconds"])
    runs = runs.withColumn("alert_percent", explode(lit(list(alert_percents))))

    setting_keys = ["window_seconds", "alert_percent"]
    alerting_runs = runs.filter(
        100 * col("total_stay_time") > col("alert_percent") * col("window_seconds")
    )
    alerts_per_name = alerting_runs.groupBy("name", *setting_keys).agg(
        F.sum(col("until_pane_no") - col("pane_no")).alias("alerts")
    )
    settings_grid = records.sparkSession.range(0, 1, numPartitions=1).select(
        inline(
            array(
                *(
                    struct(lit(w.length), lit(p))
                    for w in windows
                    for p in alert_percents
                )
            )
        ).alias(*setting_keys),
        lit(0).alias("alerts"),
    )
    return (
        alerts_per_name.drop("name")
        .unionByName(settings_grid)
        .groupBy(*setting_keys)
        .agg(
            F.sum("alerts").alias("alerts"),
            count_if(col("alerts") > 0).alias("alerted_names"),
        )
    )


def alert_setting_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts the archive would have raised for four window lengths and three percentage thresholds."""
    return backtest_settings(read_table(spark, data_dir, "topic_records"))
