"""Find users with more than two hours of total online time in the text logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from staywatch.functions.lines import (
    gender_field,
    join_fields,
    name_field,
    stay_time_field,
    total_field,
)
from staywatch.functions.wire import wrap_to_int32
from staywatch.operators.activity import (
    filter_above_limit,
    in_segment,
    parse_activity,
    segment_totals,
    with_total_line,
)
from staywatch.rules import ACTIVITY_VIEW, HEAVY_MINUTES, SEGMENT
from staywatch.sources.storage import Location, new_work_folder_path
from staywatch.sources.tables import read_table, create_local_table
from staywatch.sources.text import read_lines, unpack_logs, write_lines

HEAVY_USERS_QUERY = f"""
    SELECT name, sum(stayTime) AS total_stay_time
    FROM {ACTIVITY_VIEW}
    WHERE gender = :segment
    GROUP BY name
    HAVING total_stay_time > :threshold
"""

DEFAULT_SWEEP_THRESHOLDS = tuple(range(0, 601, 30))
_LIST_SEPARATOR = ", "


def write_total_lines(totals: DataFrame, folder: str) -> DataFrame:
    """Write totals as ``name,total`` text and return the written rows."""
    write_lines(with_total_line(totals, "result_line"), "result_line", folder)
    line = col("line_text")
    return read_lines(totals.sparkSession, folder).select(
        name_field(line).alias("name"),
        total_field(line).alias("total_stay_time"),
        line.alias("result_line"),
    )


def run_heavy_users(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    segment: str = SEGMENT,
    threshold: int = HEAVY_MINUTES,
    skip_invalid: bool = False,
) -> DataFrame:
    """Run the main batch job: read text logs and write the users above ``threshold`` minutes as text."""
    totals = segment_totals(
        read_lines(spark, input_path), segment=segment, skip_invalid=skip_invalid
    )
    return write_total_lines(filter_above_limit(totals, threshold), output_path)


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return female users with more than two hours of total online time, skipping invalid log lines."""
    output_path = new_work_folder_path(spark, "heavy-users")
    return run_heavy_users(
        spark, unpack_logs(spark, data_dir), output_path, skip_invalid=True
    )


def register_activity_view(
    lines: DataFrame, *, skip_invalid: bool = False
) -> DataFrame:
    """Register parsed lines as the temporary view ``FemaleInfoTable (name, gender, stayTime)`` and return it.

    The view includes all genders, and padded numbers are trimmed before parsing.
    """
    activity = parse_activity(lines, trim=True, skip_invalid=skip_invalid)
    table = activity.select("name", "gender", col("stay_time").alias("stayTime"))
    table.createOrReplaceTempView(ACTIVITY_VIEW)
    return table


def _list_entries(totals: DataFrame) -> tuple[DataFrame, str | None]:
    """Return the formatted entries and the last entry. ``list_text`` is ``entry``, prefixed with ``[`` for the first."""
    entries = totals.select(join_fields("name", "total_stay_time").alias("entry"))
    first_entry, last_entry = entries.agg(F.min("entry"), F.max("entry")).first()
    prefix = when(col("entry") == lit(first_entry), "[").otherwise("")
    return entries.withColumn("list_text", concat(prefix, "entry")), last_entry


def format_list_fragments(totals: DataFrame) -> DataFrame:
    """Format totals as a list string such as ``[a,130, b,125]``, with one fragment per row.

    Concatenating ``list_text`` in ``entry`` order gives the full string. Empty input yields a single ``[]`` row.
    """
    entries, last_entry = _list_entries(totals)
    if last_entry is None:
        return create_local_table(
            totals.sparkSession, [{"list_text": "[]"}], "entry string, list_text string"
        )
    suffix = when(col("entry") == last_entry, "]").otherwise(_LIST_SEPARATOR)
    return entries.withColumn("list_text", concat("list_text", suffix))


def write_list(totals: DataFrame, folder: str) -> None:
    """Sort and write totals in parallel as text files that form the list string when concatenated in filename order."""
    entries, last_entry = _list_entries(totals)
    is_last = col("entry") == lit(last_entry)
    leading_fragments = entries.filter(~is_last).orderBy("entry").select("list_text")
    leading_fragments.write.option("lineSep", _LIST_SEPARATOR).text(folder)
    last_fragment = (
        "[" if last_entry is None else entries.filter(is_last).first().list_text
    )
    Location(totals.sparkSession, f"{folder}/part-last.txt").write_text(
        f"{last_fragment}]"
    )


def run_heavy_users_sql(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    segment: str = SEGMENT,
    threshold: int = HEAVY_MINUTES,
    skip_invalid: bool = False,
) -> DataFrame:
    """Run the SQL batch job, writing the result as Parquet to ``totals`` and as text to ``list``."""
    register_activity_view(read_lines(spark, input_path), skip_invalid=skip_invalid)
    result = spark.sql(
        HEAVY_USERS_QUERY, args={"segment": segment, "threshold": threshold}
    )
    result.write.parquet(f"{output_path}/totals")
    totals = spark.read.schema(result.schema).parquet(f"{output_path}/totals")
    write_list(totals, f"{output_path}/list")
    return totals


def heavy_users_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return female users with more than two hours of total online time, using SQL and accepting padded numbers."""
    output_path = new_work_folder_path(spark, "heavy-users-sql")
    return run_heavy_users_sql(
        spark, unpack_logs(spark, data_dir), output_path, skip_invalid=True
    )


def sweep_thresholds(
    totals: DataFrame, thresholds: tuple[int, ...] = DEFAULT_SWEEP_THRESHOLDS
) -> DataFrame:
    """For each threshold, return the number of names above it, their total time and their share of all names."""
    total = col("total_stay_time")
    threshold_aggs = [
        struct(
            lit(threshold).alias("threshold"),
            count_if(total > threshold).alias("heavy_names"),
            coalesce(F.sum(when(total > threshold, total)), lit(0)).alias(
                "heavy_stay_time"
            ),
        )
        for threshold in thresholds
    ]
    sweep = totals.agg(count("*").alias("names"), array(*threshold_aggs).alias("sweep"))
    return sweep.select("names", inline("sweep")).select(
        "threshold",
        "heavy_names",
        "heavy_stay_time",
        try_divide("heavy_names", "names").alias("name_share"),
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users the main job would report at half-hour thresholds from 0 to 10 hours, for threshold tuning."""
    return sweep_thresholds(
        segment_totals(read_table(spark, data_dir, "activity_lines"), skip_invalid=True)
    )


def compare_summing_rules(
    lines: DataFrame, *, segment: str = SEGMENT, threshold: int = HEAVY_MINUTES
) -> DataFrame:
    """Return the names that exceed ``threshold`` under exactly one of two summing rules.

    The ``plain`` rule rejects padded numbers and sums in 32 bits. The ``sql`` rule trims numbers and
    sums in 64 bits. Migrating from a job that uses the plain rule changes the result for these names.
    """
    line = col("line_text")
    stays = in_segment(
        lines.withColumns({"name": name_field(line), "gender": gender_field(line)}),
        segment,
    )
    totals = stays.groupBy("name").agg(
        coalesce(F.sum(stay_time_field(line)), lit(0)).alias("strict_total"),
        F.sum(stay_time_field(line, trim=True)).alias("trimmed_total"),
    )
    wrapped_total = wrap_to_int32(col("strict_total")).alias("wrapped_total")
    is_heavy_plain = col("wrapped_total") > threshold
    is_heavy_sql = col("trimmed_total") > threshold
    return (
        totals.select("name", "strict_total", wrapped_total, "trimmed_total")
        .filter(is_heavy_plain != is_heavy_sql)
        .withColumn("listed_by", when(is_heavy_plain, "plain").otherwise("sql"))
    )


def heavy_users_job_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users that a strict 32-bit job and the SQL job classify differently due to padding or overflow."""
    return compare_summing_rules(read_table(spark, data_dir, "activity_lines"))
