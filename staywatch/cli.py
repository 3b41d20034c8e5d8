"""Command-line interface. Run ``python -m staywatch JOB ...``, or pass the package's ``__main__.py`` to spark-submit."""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from staywatch import rules
from staywatch.catalog import QUERIES
from staywatch.plans.alerts.history import backfill_alerts
from staywatch.plans.delivery.reconciliation import resend_failures
from staywatch.plans.logs.export import LogExport
from staywatch.plans.logs.heavy_users import run_heavy_users, run_heavy_users_sql
from staywatch.plans.logs.loads import ActivityTable, UserTotals
from staywatch.plans.logs.quality import (
    find_truncated_files,
    find_duplicate_files,
    find_rejected_lines,
    classify_files,
)
from staywatch.plans.topics.archive import compact_records
from staywatch.plans.topics.consumer import GroupPositions, run_consumer
from staywatch.plans.topics.producer import run_producer
from staywatch.plans.topics.restore import run_restore
from staywatch.plans.topics.traffic import (
    generate_traffic,
    sample_roster,
    traffic_to_messages,
)
from staywatch.plans.usage.daily import DailyHeavyUsers
from staywatch.plans.usage.erasure import run_erasure, read_tables_with_user_data
from staywatch.plans.usage.segments import UserLookup
from staywatch.session import build_session
from staywatch.sources.feeds import MAX_DELAY_SECONDS, Feed, ReceiptFolder
from staywatch.sources.saved import RETAINED_SNAPSHOTS, SavedTables
from staywatch.sources.storage import scratch_space
from staywatch.sources.tables import read_table, read_tables
from staywatch.sources.text import read_lines, read_numbered_lines
from staywatch.sources.topics import KafkaTopics, Topics, kerberos_options, open_topics
from staywatch.streaming import (
    acks,
    alerts,
    consuming,
    cooldown,
    landing,
    log_watch,
    monitoring,
    moving_totals,
    usage,
)
from staywatch.streaming.late_rows import LateRowRouter
from staywatch.streaming.relay import start_relay
from staywatch.streaming.runs import (
    Queries,
    Run,
    as_query_list,
    await_and_check_late_rows,
)
from staywatch.streaming.steady_load import BURST_SECONDS, start_steady_load

Arguments = argparse.Namespace
JobResult = Queries | None

# Argument definitions, shared by all jobs that accept them.
_ARGUMENTS: dict[str, dict] = {
    "logs": {"help": "text logs: a file, folder or pattern"},
    "data_dir": {"help": "folder of the Parquet tables"},
    "output": {"help": "folder to write to"},
    "source": {"help": "kafka://host:port,... or a folder of stored topics"},
    "destination": {"help": "kafka://host:port,... or a folder of stored topics"},
    "receipts": {"help": "folder in which send receipts appear"},
    "directory": {"help": "folder that the job 'load-directory' keeps"},
    "saved": {"help": "folder of a job's commits"},
    "table": {"help": "name of a table that its commits append to"},
    "state": {
        "choices": ["totals", "positions", "lookup"],
        "help": "table that each commit holds whole",
    },
    "positions": {"help": "folder of the saved read positions"},
    "ledger": {"help": "folder that remembers what was sent"},
    "refused": {"help": "new folder for the reports that cannot be sent"},
    "names": {"help": "Parquet table with a column name"},
    "account": {"help": "new folder for the rows erased and kept, per name and table"},
    "checkpoint": {"help": "shared folder for the stream's position and state"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "see the job 'list'",
    },
    "--segment": {"default": rules.SEGMENT, "help": "gender to watch"},
    "--threshold": {
        "type": int,
        "default": rules.HEAVY_MINUTES,
        "help": "minutes that a total must exceed",
    },
    "--skip-invalid": {
        "action": "store_true",
        "help": "skip invalid lines instead of failing",
    },
    "--skip-bad-keys": {
        "action": "store_true",
        "help": "skip records whose key is not four bytes instead of failing",
    },
    "--topic": {"default": rules.ACTIVITY_TOPIC, "help": "topic name"},
    "--topics": {"default": rules.ACTIVITY_TOPICS, "help": "comma-separated topics"},
    "--alert-topic": {
        "default": rules.ALERT_TOPIC,
        "help": "topic that gets the alerts",
    },
    "--user-topic": {
        "default": rules.USER_TOPIC,
        "help": "topic that is keyed by user",
    },
    "--group": {"default": rules.CONSUMER_GROUP, "help": "reader group"},
    "--partitions": {"type": int, "help": "number of partitions of the topic"},
    "--bursts": {
        "type": int,
        "default": 1,
        "help": "bursts of 10,000 messages per partition",
    },
    "--pause": {
        "type": int,
        "default": BURST_SECONDS,
        "help": "seconds from one burst to the next",
    },
    "--slide": {"type": int, "help": "seconds between window starts"},
    "--window": {
        "type": int,
        "help": "window length in seconds, a multiple of the slide",
    },
    "--fraction": {
        "type": float,
        "default": rules.ALERT_FRACTION,
        "help": "share of a window that raises an alert",
    },
    "--every": {
        "type": int,
        "help": "seconds between batches; without it, work off what is there and stop",
    },
    "--max-delay": {
        "type": int,
        "default": MAX_DELAY_SECONDS,
        "help": "seconds that the source can be out of order",
    },
    "--max-records": {
        "type": int,
        "help": "most records in a batch from brokers, or in one of a reader group",
    },
    "--max-bytes": {
        "type": int,
        "help": "most bytes of files in a batch from a folder; 0 takes all that are there",
    },
    "--keep": {
        "type": int,
        "default": RETAINED_SNAPSHOTS,
        "help": "newest states to leave out of the list",
    },
    "--first-day": {
        "type": dt.date.fromisoformat,
        "help": "first UTC day of receipt to load",
    },
    "--last-day": {
        "type": dt.date.fromisoformat,
        "help": "last UTC day of receipt to load",
    },
    "--kafka": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "option for the Kafka connector",
    },
    "--kerberos": {
        "nargs": 2,
        "metavar": ("PRINCIPAL", "KEYTAB"),
        "help": "log in to the brokers",
    },
}
_BROKER_ARGS = "--kafka --kerberos"
_RATE_ARGS = "--every --max-delay --max-records --max-bytes"
_STREAM_ARGS = f"source output checkpoint {_RATE_ARGS} {_BROKER_ARGS}"
_STAY_STREAM_ARGS = f"{_STREAM_ARGS} --topics --skip-invalid"
_RULE_ARGS = "--slide --window --fraction --segment"

_JOBS: dict[Callable[[SparkSession, Arguments], JobResult], list[str]] = {}


def _register_job(arg_names: str) -> Callable:
    """Register a function as a subcommand of the same name that accepts the given ``_ARGUMENTS`` entries."""

    def decorator(job_fn: Callable[[SparkSession, Arguments], JobResult]) -> Callable:
        _JOBS[job_fn] = arg_names.split()
        return job_fn

    return decorator


def _open_topics_from_args(args: Arguments, address: str) -> Topics:
    options = dict(option.split("=", 1) for option in args.kafka)
    return open_topics(
        address,
        {**(kerberos_options(*args.kerberos) if args.kerberos else {}), **options},
    )


def _window(
    args: Arguments, default: rules.SlidingWindow = rules.SlidingWindow()
) -> rules.SlidingWindow:
    return rules.SlidingWindow(
        default.length if args.window is None else args.window,
        default.slide if args.slide is None else args.slide,
    )


def _build_alert_rule(args: Arguments) -> rules.AlertRule:
    return rules.AlertRule(_window(args), args.fraction, args.segment)


def _build_feed(spark: SparkSession, args: Arguments, source: Feed, name: str) -> Feed:
    """Configure the input feed. Long-running jobs retain late rows via ``LateRowRouter``; other jobs fail on them."""
    is_kafka = isinstance(source, KafkaTopics)
    batch_limit = (
        {"max_records_per_batch": args.max_records}
        if is_kafka
        else {"max_bytes_per_batch": args.max_bytes}
    )
    source = replace(source, max_delay_seconds=args.max_delay, **batch_limit)
    if args.every is None:
        return source
    router = LateRowRouter(spark, source, f"{args.checkpoint}/{name}")
    args.gates.extend(
        router.start(Run(args.checkpoint, args.every), getattr(args, "topics", None))
    )
    return router.passed


def _build_stream_inputs(
    spark: SparkSession, args: Arguments
) -> tuple[SparkSession, Run, Feed]:
    return (
        spark,
        Run(args.checkpoint, args.every),
        _build_feed(spark, args, _open_topics_from_args(args, args.source), "records"),
    )


def _select_args(args: Arguments, *names: str) -> dict[str, object]:
    return {name: getattr(args, name) for name in names}


@_register_job("name data_dir output")
def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a data directory and write the result as Parquet."""
    QUERIES[args.name](spark, args.data_dir).write.parquet(args.output)


@_register_job("logs output --segment --threshold --skip-invalid")
def heavy_users(spark: SparkSession, args: Arguments) -> None:
    """Write a name,total line for each user above the threshold."""
    run_heavy_users(
        spark,
        args.logs,
        args.output,
        **_select_args(args, "segment", "threshold", "skip_invalid"),
    )


@_register_job("logs output --segment --threshold --skip-invalid")
def heavy_users_sql(spark: SparkSession, args: Arguments) -> None:
    """Find heavy users with Spark SQL, accepting padded numbers, and write a table and a bracketed list."""
    run_heavy_users_sql(
        spark,
        args.logs,
        args.output,
        **_select_args(args, "segment", "threshold", "skip_invalid"),
    )


@_register_job("logs output")
def check_logs(spark: SparkSession, args: Arguments) -> None:
    """Write data quality reports: per-file status, rejected lines, and fully or partially duplicated uploads."""
    lines = read_numbered_lines(spark, args.logs)
    classify_files(lines).write.parquet(f"{args.output}/files")
    find_rejected_lines(lines).write.parquet(f"{args.output}/rejected_lines")
    find_duplicate_files(lines).write.parquet(f"{args.output}/duplicate_files")
    find_truncated_files(lines).write.parquet(f"{args.output}/cut_files")


@_register_job("logs output")
def load_logs(spark: SparkSession, args: Arguments) -> None:
    """Incrementally load new log files into the typed activity table."""
    table = ActivityTable(spark, args.output)
    table.load(read_numbered_lines(spark, args.logs, skip_files=table.loaded_files()))


@_register_job("logs output")
def merge_totals(spark: SparkSession, args: Arguments) -> None:
    """Merge new log files into the totals per user and gender."""
    table = UserTotals(spark, args.output)
    table.load(read_lines(spark, args.logs, skip_files=table.loaded_files()))


@_register_job("data_dir output --first-day --last-day --segment --threshold")
def load_days(spark: SparkSession, args: Arguments) -> None:
    """Load the reports received in a date range into the daily heavy users table."""
    table = DailyHeavyUsers(
        spark, args.output, **_select_args(args, "segment", "threshold")
    )
    table.load(
        read_table(spark, args.data_dir, "activity_reports"),
        args.first_day,
        args.last_day,
    )


@_register_job("data_dir output")
def load_directory(spark: SparkSession, args: Arguments) -> None:
    """Upsert user directory entries into the name-to-gender lookup table."""
    UserLookup(spark, args.output).upsert(
        read_table(spark, args.data_dir, "user_directory")
    )


@_register_job(f"data_dir destination refused --topic {_BROKER_ARGS}")
def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish activity reports to all partitions of a topic."""
    tables = read_tables(
        spark, args.data_dir, "activity_reports", "user_directory", "topic_partitions"
    )
    run_producer(
        *tables,
        _open_topics_from_args(args, args.destination),
        args.refused,
        args.topic,
    )


@_register_job(f"destination --topic --partitions --bursts {_BROKER_ARGS}")
def generate(spark: SparkSession, args: Arguments) -> None:
    """Publish the standard test load of 27 users."""
    traffic = generate_traffic(
        sample_roster(spark), args.partitions or 1, bursts=args.bursts
    )
    _open_topics_from_args(args, args.destination).publish(
        traffic_to_messages(traffic, args.topic)
    )


@_register_job(f"destination checkpoint --pause --topic --partitions {_BROKER_ARGS}")
def keep_generating(spark: SparkSession, args: Arguments) -> JobResult:
    """Publish bursts of the standard test load at a fixed interval until stopped."""
    runner = Run(args.checkpoint, args.pause)
    destination = _open_topics_from_args(args, args.destination)
    return start_steady_load(
        spark,
        runner,
        sample_roster(spark),
        destination,
        args.partitions or 1,
        topic=args.topic,
    )


@_register_job(
    f"source positions output --topic --group --skip-bad-keys {_BROKER_ARGS}"
)
def consume(spark: SparkSession, args: Arguments) -> None:
    """Dump a consumer group's unread records as text, then commit its offsets."""
    offset_store = GroupPositions(spark, args.positions)
    options = _select_args(args, "topic", "group", "skip_bad_keys")
    run_consumer(
        spark,
        _open_topics_from_args(args, args.source),
        offset_store,
        args.output,
        **options,
    )


@_register_job(
    f"source positions output --topic --group --max-records --skip-bad-keys {_BROKER_ARGS}"
)
def keep_consuming(spark: SparkSession, args: Arguments) -> JobResult:
    """Poll a topic every second until stopped, dumping each batch as text and then committing its offsets."""
    source = _open_topics_from_args(args, args.source)
    offset_store = GroupPositions(spark, args.positions)
    options = _select_args(args, "topic", "group", "max_records", "skip_bad_keys")
    return consuming.start_consumer(spark, source, offset_store, args.output, **options)


@_register_job(
    f"source destination positions ledger --topics --group --user-topic --partitions --max-records {_BROKER_ARGS}"
)
def rekey(spark: SparkSession, args: Arguments) -> JobResult:
    """Republish records from the source topics to a topic keyed by user, until stopped."""
    relay_args = (
        _open_topics_from_args(args, args.source),
        _open_topics_from_args(args, args.destination),
        GroupPositions(spark, args.positions),
    )
    options = _select_args(args, "topics", "group", "user_topic", "max_records")
    return start_relay(
        spark,
        *relay_args,
        args.ledger,
        partitions=args.partitions or rules.USER_PARTITIONS,
        **options,
    )


@_register_job(f"source output --topics {_BROKER_ARGS}")
def export_logs(spark: SparkSession, args: Arguments) -> None:
    """Export activity topics as daily text logs, with stay times in minutes, that both batch jobs can read."""
    LogExport(spark, args.output).export(
        _open_topics_from_args(args, args.source), args.topics
    )


@_register_job("names data_dir output account")
def erase(spark: SparkSession, args: Arguments) -> None:
    """Copy the tables that contain user data, excluding the listed users' rows."""
    tables = read_tables_with_user_data(spark, args.data_dir)
    run_erasure(spark.read.parquet(args.names), tables, args.output).write.parquet(
        args.account
    )


@_register_job("saved table")
def merge_commits(spark: SparkSession, args: Arguments) -> None:
    """Compact the small commits that a stream has appended to a table."""
    SavedTables(spark, args.saved).compact(args.table)


@_register_job("saved state --keep")
def list_superseded(spark: SparkSession, args: Arguments) -> None:
    """Print the paths of superseded snapshots from scheduled runs, which are safe to delete."""
    for snapshot_dir in SavedTables(spark, args.saved).superseded(
        args.state, args.keep
    ):
        print(snapshot_dir)


@_register_job(f"data_dir destination ledger {_BROKER_ARGS}")
def resend(spark: SparkSession, args: Arguments) -> None:
    """Resend failed messages that never reached their topic."""
    tables = read_tables(spark, args.data_dir, "send_receipts", "topic_records")
    resend_failures(
        *tables, _open_topics_from_args(args, args.destination), args.ledger
    )


@_register_job(f"data_dir destination positions ledger {_BROKER_ARGS}")
def restore(spark: SparkSession, args: Arguments) -> None:
    """Restore archived records into empty topics and migrate the consumer group offsets."""
    tables = read_tables(spark, args.data_dir, "topic_records", "offset_commits")
    run_restore(
        *tables,
        _open_topics_from_args(args, args.destination),
        GroupPositions(spark, args.positions),
        args.ledger,
    )


@_register_job(f"source output {_BROKER_ARGS}")
def compact(spark: SparkSession, args: Arguments) -> None:
    """Write all topics as a decoded table, partitioned by topic and day."""
    compact_records(_open_topics_from_args(args, args.source).read(spark), args.output)


@_register_job(f"source output {_BROKER_ARGS}")
def backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill alerts per minute of send time into a table partitioned by day."""
    backfill_alerts(_open_topics_from_args(args, args.source).read(spark), args.output)


@_register_job(
    f"source destination checkpoint --topics --alert-topic --skip-invalid {_RULE_ARGS} {_BROKER_ARGS}"
)
def live_alerts(spark: SparkSession, args: Arguments) -> JobResult:
    """Publish processing-time alerts, starting from the latest offsets, until stopped."""
    source = _open_topics_from_args(args, args.source)
    destination = _open_topics_from_args(args, args.destination)
    options = _select_args(args, "topics", "alert_topic", "skip_invalid")
    return alerts.start_live_alerts(
        spark,
        args.checkpoint,
        source,
        destination,
        rule=_build_alert_rule(args),
        **options,
    )


@_register_job(
    f"source destination checkpoint {_RATE_ARGS} --topics --alert-topic --skip-invalid {_RULE_ARGS} {_BROKER_ARGS}"
)
def arrival_alerts(spark: SparkSession, args: Arguments) -> JobResult:
    """Publish alerts by record arrival time, starting from the earliest offsets."""
    options = _select_args(args, "topics", "alert_topic", "skip_invalid")
    return alerts.start_alerts(
        *_build_stream_inputs(spark, args),
        _open_topics_from_args(args, args.destination),
        rule=_build_alert_rule(args),
        **options,
    )


@_register_job(f"{_STAY_STREAM_ARGS} {_RULE_ARGS}")
def send_time_alerts(spark: SparkSession, args: Arguments) -> JobResult:
    """Write alerts by send time, quarantining messages whose timestamp is off by more than a minute."""
    options = _select_args(args, "topics", "skip_invalid")
    return alerts.start_send_time_alerts(
        *_build_stream_inputs(spark, args),
        args.output,
        rule=_build_alert_rule(args),
        **options,
    )


@_register_job(f"{_STAY_STREAM_ARGS} {_RULE_ARGS}")
def notify(spark: SparkSession, args: Arguments) -> JobResult:
    """Write at most one alert per user per minute."""
    notifications = cooldown.Notifications(spark, args.output)
    options = _select_args(args, "topics", "skip_invalid")
    return cooldown.start_notifications(
        *_build_stream_inputs(spark, args),
        notifications,
        rule=_build_alert_rule(args),
        **options,
    )


@_register_job(f"{_STAY_STREAM_ARGS} --slide --window --segment")
def moving_sums(spark: SparkSession, args: Arguments) -> JobResult:
    """Maintain per-user totals over a long sliding window (default: one hour, sliding every minute)."""
    window = _window(args, moving_totals.LAST_HOUR_WINDOW)
    options = _select_args(args, "topics", "segment", "skip_invalid")
    return moving_totals.start_moving_totals(
        *_build_stream_inputs(spark, args), args.output, window=window, **options
    )


@_register_job(f"{_STAY_STREAM_ARGS} --segment")
def sessions(spark: SparkSession, args: Arguments) -> JobResult:
    """Sessionize continuous online activity and write each session once it closes."""
    return usage.start_sessions(
        *_build_stream_inputs(spark, args),
        args.output,
        **_select_args(args, "topics", "segment", "skip_invalid"),
    )


@_register_job(f"{_STAY_STREAM_ARGS} --segment")
def leaderboard(spark: SparkSession, args: Arguments) -> JobResult:
    """Write the top three users in each ten-minute window."""
    options = _select_args(args, "topics", "segment", "skip_invalid")
    return usage.start_leaderboard(
        *_build_stream_inputs(spark, args), args.output, **options
    )


@_register_job(f"{_STAY_STREAM_ARGS} directory")
def directory_totals(spark: SparkSession, args: Arguments) -> JobResult:
    """Write hourly totals by the gender recorded in the user directory."""
    user_lookup = UserLookup(spark, args.directory)
    options = _select_args(args, "topics", "skip_invalid")
    return usage.start_directory_totals(
        *_build_stream_inputs(spark, args), args.output, user_lookup, **options
    )


@_register_job(f"{_STREAM_ARGS} --topics")
def land(spark: SparkSession, args: Arguments) -> JobResult:
    """Ingest activity topics into a typed table, quarantining invalid records."""
    return landing.start_landing(
        *_build_stream_inputs(spark, args), args.output, topics=args.topics
    )


@_register_job(f"{_STREAM_ARGS} --topics")
def archive(spark: SparkSession, args: Arguments) -> JobResult:
    """Archive topics to a directory that other jobs can use as their source."""
    return landing.start_archiving(
        *_build_stream_inputs(spark, args), args.output, topics=args.topics
    )


@_register_job(_STREAM_ARGS)
def throughput(spark: SparkSession, args: Arguments) -> JobResult:
    """Write message counts, byte counts and offsets per partition per minute."""
    return monitoring.start_throughput(*_build_stream_inputs(spark, args), args.output)


@_register_job(f"source output checkpoint --every {_BROKER_ARGS}")
def silences(spark: SparkSession, args: Arguments) -> JobResult:
    """Maintain a table of idle partitions that received no messages for 30 minutes."""
    runner = Run(args.checkpoint, args.every)
    silence_store = monitoring.PartitionSilences(spark, args.output)
    return monitoring.start_silence_watch(
        spark, runner, _open_topics_from_args(args, args.source), silence_store
    )


@_register_job(f"{_STREAM_ARGS} receipts")
def match_acks(spark: SparkSession, args: Arguments) -> JobResult:
    """Verify that acknowledged messages appear in the topics."""
    receipt_history = ReceiptFolder(args.receipts)
    receipt_feed = _build_feed(spark, args, receipt_history, "receipts")
    return acks.start_ack_matching(
        *_build_stream_inputs(spark, args),
        receipt_feed,
        args.output,
        history=receipt_history,
    )


@_register_job("logs output checkpoint --every --segment --threshold --skip-invalid")
def watch_logs(spark: SparkSession, args: Arguments) -> JobResult:
    """Update the list of heavy users as log files arrive in a directory."""
    options = _select_args(args, "segment", "threshold", "skip_invalid")
    return log_watch.start_log_watch(
        spark, Run(args.checkpoint, args.every), args.logs, args.output, **options
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="staywatch",
        description="Spark jobs on the time users spend online.",
        epilog="@FILE stands for the arguments in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(job=None)
    for job_fn, arg_names in _JOBS.items():
        job_parser = subparsers.add_parser(
            job_fn.__name__.replace("_", "-"),
            help=job_fn.__doc__,
            description=job_fn.__doc__,
        )
        job_parser.set_defaults(job=job_fn, gates=[])
        for arg_name in arg_names:
            job_parser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.job is None:
        for name, query_fn in QUERIES.items():
            print(f"{name}: {query_fn.__doc__}")
        return
    spark = build_session(f"staywatch {args.job.__name__}")
    with scratch_space(spark):
        streaming_queries = args.job(spark, args)
        if streaming_queries is not None:
            await_and_check_late_rows([*args.gates, *as_query_list(streaming_queries)])
