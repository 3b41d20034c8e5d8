"""Parse activity lines and aggregate totals per user. Each step supports batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    raise_error,
    when,
)

from staywatch.functions.lines import (
    gender_field,
    join_fields,
    name_field,
    stay_time_field,
)
from staywatch.rules import HEAVY_MINUTES, SEGMENT


def with_activity_fields(
    lines: DataFrame, *, trim: bool = False, fail_on_invalid: bool = False
) -> DataFrame:
    """Add ``name``, ``gender`` and ``stay_time`` parsed from ``line_text``; invalid lines get a null stay time."""
    line = col("line_text")
    stay_time = col("stay_time")
    # Catalyst inlines a plain expression into every filter that uses it. A generator's output is
    # computed once, so the regex is evaluated once per line.
    parsed = lines.withColumn("stay_time", explode(array(stay_time_field(line, trim))))
    if fail_on_invalid:
        # Derive gender from the validated line so that filters on it cannot be pushed below the validation.
        error_message = concat(
            lit("invalid activity line: "), coalesce(line, lit("<null>"))
        )
        line = when(stay_time.isNotNull(), line).otherwise(raise_error(error_message))
        parsed = parsed.filter(line.isNotNull())
    return parsed.withColumns({"name": name_field(line), "gender": gender_field(line)})


def parse_activity(
    lines: DataFrame, *, trim: bool = False, skip_invalid: bool = False
) -> DataFrame:
    """Replace ``line_text`` with the parsed ``name``, ``gender`` and ``stay_time``.

    An invalid line fails the job, regardless of its gender, unless ``skip_invalid`` is set.
    """
    parsed = with_activity_fields(lines, trim=trim, fail_on_invalid=not skip_invalid)
    if skip_invalid:
        parsed = parsed.filter(col("stay_time").isNotNull())
    passthrough_columns = [column for column in lines.columns if column != "line_text"]
    return parsed.select(*passthrough_columns, "name", "gender", "stay_time")


def in_segment(activity: DataFrame, segment: str = SEGMENT) -> DataFrame:
    """Filter to rows whose gender equals ``segment``. The match is case- and whitespace-sensitive."""
    return activity.filter(col("gender") == segment)


def select_name_and_time(activity: DataFrame) -> DataFrame:
    """Select ``name`` and ``stay_time``. Identical rows are separate stays and are not deduplicated."""
    return activity.select("name", "stay_time")


def total_by_name(stays: DataFrame) -> DataFrame:
    """Compute the 64-bit ``total_stay_time`` per name. Hot keys are partially aggregated before the shuffle."""
    return stays.groupBy("name").agg(F.sum("stay_time").alias("total_stay_time"))


def filter_above_limit(totals: DataFrame, limit: int = HEAVY_MINUTES) -> DataFrame:
    """Filter to totals strictly greater than ``limit``."""
    return totals.filter(col("total_stay_time") > limit)


def segment_totals(
    lines: DataFrame, *, segment: str = SEGMENT, skip_invalid: bool = False
) -> DataFrame:
    """Parse raw lines and compute the total stay time per name in ``segment``."""
    return total_by_name(
        select_name_and_time(
            in_segment(parse_activity(lines, skip_invalid=skip_invalid), segment)
        )
    )


def with_total_line(totals: DataFrame, output_col: str) -> DataFrame:
    """Add a column with each total formatted as ``name,total``."""
    return totals.withColumn(output_col, join_fields("name", "total_stay_time"))
