"""Export activity messages (in seconds) to the daily text logs (in minutes) that the batch jobs read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract,
    sequence,
    signum,
)

from staywatch.functions.lines import join_fields
from staywatch.functions.times import MINUTE, utc_date
from staywatch.functions.wire import decode_text
from staywatch.operators.activity import parse_activity, with_activity_fields
from staywatch.operators.messages import deduplicate_records, count_distinct_records
from staywatch.rules import ACTIVITY_TOPICS
from staywatch.sources.feeds import Feed
from staywatch.sources.storage import (
    materialize,
    overwrite_partitions,
    new_work_folder_path,
)
from staywatch.sources.text import read_lines, overwrite_text_partitions
from staywatch.sources.topics import topic_archive

_USER_KEYS = ["name", "gender"]
_USER_DAY_KEYS = ["log_day", *_USER_KEYS]
_MAX_MINUTES_PER_LINE = 2**31 - 1
_SECONDS_SCHEMA = "name string, gender string, stay_seconds bigint, log_day date"
_QUARANTINE_SCHEMA = "topic string, partition_no int, msg_offset bigint, msg_key binary, msg_value binary, log_day date"


def _whole_minutes(seconds: Column) -> Column:
    return call_function("div", seconds - pmod(seconds, lit(MINUTE)), lit(MINUTE))


def with_carried_minutes(daily_totals: DataFrame) -> DataFrame:
    """Add ``minutes``, carrying over remainder seconds from earlier days. Expects one row per user and day."""
    running_total = F.sum("stay_seconds").over(
        Window.partitionBy(*_USER_KEYS).orderBy("log_day")
    )
    return daily_totals.withColumn(
        "minutes",
        _whole_minutes(running_total)
        - _whole_minutes(running_total - col("stay_seconds")),
    )


def _to_log_lines(daily_totals: DataFrame) -> DataFrame:
    """Format one line per user and day, splitting totals that would overflow 32 bits across extra lines."""
    abs_minutes = F.abs("minutes")
    max_per_line = lit(_MAX_MINUTES_PER_LINE)
    chunks = daily_totals.withColumn(
        "done",
        explode(sequence(lit(0), greatest(abs_minutes - 1, lit(0)), max_per_line)),
    )
    minutes = least(abs_minutes - col("done"), max_per_line) * signum("minutes").cast(
        "int"
    )
    return chunks.select(
        "log_day", join_fields(*_USER_KEYS, minutes).alias("line_text")
    )


class LogExport:
    """Text logs under ``logs``, partitioned by UTC arrival date, plus the state needed for incremental exports.

    A run overwrites each date present in its source, so the source must contain complete days. Daily totals in
    seconds are also persisted, so remainders carry over between runs and days can be exported in any order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.logs, self._seconds, self._set_aside = (
            f"{path}/{name}" for name in ("logs", "seconds", "set_aside")
        )

    def seconds(self) -> DataFrame:
        return self._spark.read.schema(_SECONDS_SCHEMA).parquet(self._seconds)

    def minutes(self) -> DataFrame:
        """Return the exported minutes per day and user, using the main batch job's strict parsing."""
        log_day = regexp_extract("file_name", "/log_day=([^/]+)/[^/]+$", 1).cast("date")
        lines = read_lines(self._spark, self.logs).withColumn("log_day", log_day)
        return (
            parse_activity(lines)
            .groupBy(*_USER_DAY_KEYS)
            .agg(F.sum("stay_time").alias("stay_minutes"))
        )

    def set_aside(self) -> DataFrame:
        """Return the raw quarantined records: those that are invalid or have a line break in the name or gender."""
        return self._spark.read.schema(_QUARANTINE_SCHEMA).parquet(self._set_aside)

    def export(self, source: Feed, topics: str = ACTIVITY_TOPICS) -> None:
        """Export the days in ``source`` and rewrite all later days, since their carryover may have changed."""
        derived_columns = {
            "line_text": decode_text(col("msg_value")),
            "log_day": utc_date("arrived_at"),
        }
        records = with_activity_fields(
            source.read(self._spark, topics).withColumns(derived_columns)
        )
        is_valid = col("stay_time").isNotNull() & ~concat(*_USER_KEYS).rlike(r"[\r\n]")
        invalid_records = deduplicate_records(
            records.filter(~is_valid), "msg_key", "msg_value", "log_day"
        )
        overwrite_partitions(invalid_records, self._set_aside, ["log_day"])

        record_counts = count_distinct_records(
            records.filter(is_valid), *_USER_DAY_KEYS, "stay_time"
        )
        daily_totals = record_counts.groupBy(*_USER_DAY_KEYS).agg(
            F.sum(col("stay_time") * col("records")).alias("stay_seconds")
        )
        daily_totals = materialize(daily_totals, "exported-seconds")
        overwrite_partitions(daily_totals, self._seconds, ["log_day"])
        (first_day,) = daily_totals.agg(F.min("log_day").cast("string")).first()
        restated = with_carried_minutes(self.seconds()).filter(
            col("log_day") >= lit(first_day).cast("date")
        )
        overwrite_text_partitions(
            _to_log_lines(restated), "line_text", self.logs, "log_day"
        )


def export_topics_to_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the activity topics to log files and return source seconds and exported minutes per user and day."""
    export = LogExport(spark, new_work_folder_path(spark, "log-export"))
    export.export(topic_archive(data_dir))
    return export.seconds().join(export.minutes(), _USER_DAY_KEYS, "full")
