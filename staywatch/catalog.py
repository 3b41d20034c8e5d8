"""Registry of the queries that run on the tables in a data directory, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staywatch.plans.alerts import digest, history
from staywatch.plans.alerts import steps as alert_steps
from staywatch.plans.delivery import receipts, reconciliation
from staywatch.plans.logs import export, heavy_users, loads, quality, spellings
from staywatch.plans.logs import steps as log_steps
from staywatch.plans.topics import (
    archive,
    consumer,
    groups,
    integrity,
    load,
    producer,
    restore,
    retention,
    round_trip,
    timing,
    traffic,
)
from staywatch.plans.usage import (
    cohorts,
    daily,
    erasure,
    estimates,
    prediction,
    presence,
    profiles,
    segments,
)
from staywatch.streaming import (
    acks,
    alerts,
    consuming,
    cooldown,
    landing,
    log_watch,
    monitoring,
    moving_totals,
    relay,
    usage,
)

Query = Callable[[SparkSession, str], DataFrame]

_ALL_QUERIES: tuple[Query, ...] = (
    heavy_users.heavy_users,
    heavy_users.heavy_users_sql,
    heavy_users.threshold_sweep,
    heavy_users.heavy_users_job_diff,
    quality.rejected_lines,
    quality.log_file_gate,
    quality.duplicate_log_files,
    quality.cut_log_files,
    spellings.split_name_totals,
    loads.load_activity_table,
    loads.merge_user_totals,
    export.export_topics_to_logs,
    log_steps.text_scan,
    log_steps.ingest_strict,
    log_steps.ingest_trimmed,
    log_steps.activity_view,
    log_steps.filter_segment,
    log_steps.project_key_measure,
    log_steps.sum_by_key,
    log_steps.sql_group_sum,
    log_steps.over_threshold,
    log_steps.result_lines,
    log_steps.result_list,
    daily.daily_heavy_users,
    daily.late_report_effects,
    daily.heavy_day_streaks,
    daily.rolling_week_totals,
    daily.top_users_per_segment,
    daily.threshold_crossings,
    presence.continuous_online_spans,
    presence.concurrent_users,
    cohorts.returning_user_cohorts,
    segments.segment_summary,
    segments.gender_conflicts,
    segments.upsert_user_directory,
    erasure.erase_users,
    estimates.approx_active_users,
    estimates.approx_total_quantiles,
    profiles.usage_profile_clusters,
    prediction.heavy_day_prediction,
    history.alert_backfill,
    history.alert_episodes,
    history.alert_clock_diff,
    history.alert_retry_diff,
    history.alert_setting_backtest,
    digest.alert_topic_digest,
    digest.publish_alerts,
    alert_steps.payload_lines,
    alert_steps.sliding_window_sum,
    alert_steps.over_window_fraction,
    producer.publish_activity,
    traffic.generate_activity,
    traffic.publish_keyed,
    consumer.consume_topic,
    consumer.commit_offsets,
    consumer.topic_scan,
    consumer.decode_messages,
    consumer.message_dump,
    consumer.next_offsets,
    round_trip.topic_round_trip,
    round_trip.encode_messages,
    archive.compact_topic_archive,
    archive.offsets_for_time,
    load.topic_partition_count,
    load.partition_balance,
    load.approx_frequent_names,
    integrity.offset_gaps,
    integrity.duplicate_messages,
    timing.send_to_read_lag,
    timing.out_of_order_records,
    groups.consumer_lag,
    groups.consumer_backlog_age,
    groups.commit_rewinds,
    groups.commit_delay,
    retention.retention_losses,
    restore.restore_topics,
    receipts.delivery_report,
    receipts.producer_health,
    receipts.approx_ack_latency,
    reconciliation.send_reconciliation,
    reconciliation.resend_failed_messages,
    alerts.heavy_user_alerts,
    alerts.stream_event_time_alerts,
    alerts.checkpoint_resume,
    cooldown.stream_alert_cooldown,
    moving_totals.incremental_window_sum,
    usage.stream_online_sessions,
    usage.stream_window_leaders,
    usage.stream_directory_totals,
    log_watch.stream_heavy_users,
    landing.stream_topic_to_table,
    landing.topic_stream,
    monitoring.stream_topic_throughput,
    monitoring.micro_batch_run,
    monitoring.stream_silent_partitions,
    acks.stream_ack_matching,
    consuming.stream_consume_topic,
    relay.stream_rekey_by_user,
)

QUERIES: dict[str, Query] = {query.__name__: query for query in _ALL_QUERIES}
