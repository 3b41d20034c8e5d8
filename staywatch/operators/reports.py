"""Clean and aggregate activity reports, the typed records of completed stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from staywatch.functions.times import utc_date
from staywatch.operators.ordered import get_latest_by_key
from staywatch.rules import MAX_STAY_MINUTES


def deduplicate_reports(reports: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``report_id`` and ``columns``, dropping the exact duplicates that a collector writes."""
    return reports.select("report_id", *columns).distinct()


def with_report_day(reports: DataFrame) -> DataFrame:
    """Add ``report_day``, the UTC date on which a stay ended."""
    return reports.withColumn("report_day", utc_date("reported_at"))


def filter_complete_reports(reports: DataFrame, *segments: str) -> DataFrame:
    """Filter to reports in ``segments`` with a non-null name, stay time and end time, and add ``report_day``."""
    is_complete = (
        col("name").isNotNull()
        & col("stay_time").isNotNull()
        & col("reported_at").isNotNull()
    )
    return with_report_day(reports.filter(col("gender").isin(*segments) & is_complete))


def filter_plausible_stays(reports: DataFrame) -> DataFrame:
    """Filter to reports with a name, an end time and a stay time between one minute and one day."""
    has_required_fields = col("name").isNotNull() & col("reported_at").isNotNull()
    return reports.filter(
        has_required_fields & col("stay_time").between(1, MAX_STAY_MINUTES)
    )


def daily_totals(reports: DataFrame, *segments: str) -> DataFrame:
    """Compute ``total_stay_time`` per report day and name, and also per gender if given multiple ``segments``."""
    keys = ["report_day", "name", *(["gender"] if len(segments) > 1 else [])]
    stays = deduplicate_reports(
        filter_complete_reports(reports, *segments), *keys, "stay_time"
    )
    return stays.groupBy(*keys).agg(F.sum("stay_time").alias("total_stay_time"))


def get_latest_directory_entries(entries: DataFrame) -> DataFrame:
    """Return ``gender`` and ``entry_id`` from each name's latest directory entry, even if its gender is null."""
    return get_latest_by_key(
        entries.filter(col("name").isNotNull()), ["name"], "entry_id", ["gender"]
    )
