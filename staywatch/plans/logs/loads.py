"""Incremental, idempotent loads of log files into tables. Each file is ingested only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from staywatch.functions.lines import parse_error_reason
from staywatch.operators.activity import parse_activity, with_activity_fields
from staywatch.operators.lookups import join_lookup
from staywatch.sources.saved import SavedTables
from staywatch.sources.storage import new_work_folder_path
from staywatch.sources.tables import read_table

_FILES_SCHEMA = "file_name string"
_ACTIVITY_SCHEMA = (
    "file_name string, line_no bigint, name string, gender string, stay_time int"
)
_QUARANTINE_SCHEMA = "file_name string, line_no bigint, line_text string, reason string"
_TOTALS_SCHEMA = "name string, gender string, total_stay_time bigint, line_count bigint, file_count bigint"


class _IncrementalFileLoader:
    """Base class for versioned tables in which each commit also records the files it ingested."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._saved = SavedTables(spark, path)

    def loaded_files(self) -> DataFrame:
        """Return the ``file_name`` of every loaded file. Pass the result to a reader as ``skip_files``."""
        return self._saved.read("files", _FILES_SCHEMA)

    def load(self, lines: DataFrame) -> None:
        """Atomically ingest the new files in ``lines``. An interrupted run commits nothing."""
        new_lines = join_lookup(lines, self.loaded_files(), ["file_name"], "left_anti")
        with self._saved.commit() as folder:
            self._write(new_lines, folder)
            new_lines.select("file_name").distinct().write.parquet(f"{folder}/files")

    def _write(self, new_lines: DataFrame, folder: str) -> None:
        raise NotImplementedError


class ActivityTable(_IncrementalFileLoader):
    """Parsed rows from all loaded files, with a quarantine table for invalid lines."""

    def rows(self) -> DataFrame:
        return self._saved.read("activity", _ACTIVITY_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self._saved.read("quarantine", _QUARANTINE_SCHEMA)

    def _write(self, new_lines: DataFrame, folder: str) -> None:
        parsed = with_activity_fields(new_lines, trim=True)
        is_valid = col("stay_time").isNotNull()
        parsed.filter(is_valid).select(
            "file_name", "line_no", "name", "gender", "stay_time"
        ).write.parquet(f"{folder}/activity")
        parsed.filter(~is_valid).select(
            "file_name",
            "line_no",
            "line_text",
            parse_error_reason(col("line_text")).alias("reason"),
        ).write.parquet(f"{folder}/quarantine")


class UserTotals(_IncrementalFileLoader):
    """Online time per name and gender over all loaded files. Invalid lines are skipped."""

    def totals(self) -> DataFrame:
        return self._saved.latest("totals", _TOTALS_SCHEMA)

    def _write(self, new_lines: DataFrame, folder: str) -> None:
        file_totals = (
            parse_activity(new_lines, skip_invalid=True)
            .groupBy("name", "gender", "file_name")
            .agg(
                F.sum("stay_time").alias("total_stay_time"),
                count("*").alias("line_count"),
            )
            .withColumn("file_count", lit(1))
            .drop("file_name")
        )
        sums = (
            F.sum(column).alias(column)
            for column in ("total_stay_time", "line_count", "file_count")
        )
        file_totals.unionByName(self.totals()).groupBy("name", "gender").agg(
            *sums
        ).write.parquet(f"{folder}/totals")


def load_activity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log lines into a typed table for SQL users, quarantining lines that fail to parse."""
    table = ActivityTable(spark, new_work_folder_path(spark, "activity-table"))
    table.load(read_table(spark, data_dir, "activity_lines"))
    return table.rows()


def merge_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build totals per name and gender from the earlier days' files, then merge in the latest day's files."""
    lines = read_table(spark, data_dir, "activity_lines")
    (last_file,) = lines.select("file_name").distinct().agg(F.max("file_name")).first()
    is_before_last_day = col("file_name") < (last_file or "").partition("/")[0]
    table = UserTotals(spark, new_work_folder_path(spark, "user-totals"))
    table.load(lines.filter(is_before_last_day))
    table.load(lines.filter(~is_before_last_day))
    return table.totals()
