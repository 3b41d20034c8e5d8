"""User erasure across all tables containing user data, with an audit report of erased row counts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from staywatch.functions.lines import name_field
from staywatch.functions.wire import decode_text
from staywatch.operators.lookups import join_lookup
from staywatch.operators.reports import get_latest_directory_entries
from staywatch.sources.storage import (
    Location,
    TempFolder,
    materialize,
    new_work_folder_path,
)
from staywatch.sources.tables import read_table, table_path

# Per-table expression for the name of the user who owns a row. Invalid lines are also attributed to a user.
OWNER_EXPRESSIONS: dict[str, Callable[[], Column]] = {
    "activity_lines": lambda: name_field(col("line_text")),
    "activity_reports": lambda: col("name"),
    "topic_records": lambda: name_field(decode_text(col("msg_value"))),
    "send_receipts": lambda: name_field(col("send_text")),
    "user_directory": lambda: col("name"),
}


def _count_rows_by_owner(df: DataFrame, owner: Column, names: DataFrame) -> DataFrame:
    """Count rows for each user in ``names``, grouping all other rows under a null name."""
    flagged = join_lookup(
        df.select(owner.alias("name")),
        names.withColumn("listed", lit(True)),
        ["name"],
        "left",
    )
    return flagged.groupBy(when(col("listed"), col("name")).alias("name")).agg(
        count("*").alias("rows")
    )


def _sum_owned_and_other_rows(counts: DataFrame) -> tuple[int, int]:
    totals = dict(counts.groupBy(col("name").isNotNull()).sum("rows").collect())
    return totals.get(True, 0), totals.get(False, 0)


def _erase_from_table(
    table_name: str, source_df: DataFrame, names: DataFrame, destination: str
) -> DataFrame:
    spark = source_df.sparkSession
    owner = OWNER_EXPRESSIONS[table_name]()
    target = Location(spark, table_path(destination, table_name))
    if not target.exists():
        retained_df = join_lookup(
            source_df.select(struct("*").alias("row"), owner.alias("name")),
            names,
            ["name"],
            "left_anti",
        )
        staging_folder = TempFolder(spark, destination, "_draft")
        try:
            retained_df.select("row.*").write.mode("append").parquet(
                staging_folder.path
            )
        except BaseException:
            staging_folder.remove()
            raise
        staging_folder.rename_to(target)

    source_counts = materialize(
        _count_rows_by_owner(source_df, owner, names), "erased-rows"
    )
    target_df = spark.read.schema(source_df.schema).parquet(target.path)
    (unerased_count, retained_count), (_, expected_count) = _sum_owned_and_other_rows(
        _count_rows_by_owner(target_df, owner, names)
    ), _sum_owned_and_other_rows(source_counts)
    if unerased_count or retained_count != expected_count:
        raise RuntimeError(
            f"{target.path} holds {unerased_count} rows of erased users and {retained_count} of {expected_count} others"
        )
    return names.join(source_counts, "name", "left").select(
        "name",
        lit(table_name).alias("table_name"),
        coalesce("rows", lit(0)).alias("erased_rows"),
        lit(retained_count).cast("bigint").alias("kept_rows"),
    )


def run_erasure(
    names: DataFrame, tables: Mapping[str, DataFrame], destination: str
) -> DataFrame:
    """Copy the tables to ``destination`` without rows owned by the users in ``names``, and return an audit report.

    Names are matched exactly, and all other rows are copied unchanged. The output is read back for validation: the
    job fails if an erased user's rows remain or the retained row count differs from the source. Existing destination
    tables are only validated, so reruns are idempotent and resume an interrupted run. Source tables are not modified.
    """
    names_to_erase = materialize(
        names.select("name").dropna().distinct(), "erased-names"
    )
    return reduce(
        DataFrame.union,
        [
            _erase_from_table(
                table_name, tables[table_name], names_to_erase, destination
            )
            for table_name in OWNER_EXPRESSIONS
        ],
    )


def read_tables_with_user_data(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """Read the tables in ``data_dir`` that contain user data."""
    return {
        table_name: read_table(spark, data_dir, table_name)
        for table_name in OWNER_EXPRESSIONS
    }


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users whose latest directory entry has a null gender, and report erased and retained counts per table."""
    tables = read_tables_with_user_data(spark, data_dir)
    users_to_erase = get_latest_directory_entries(tables["user_directory"]).filter(
        col("gender").isNull()
    )
    return run_erasure(users_to_erase, tables, new_work_folder_path(spark, "erased"))
