"""Read and write headerless text files. An input path may be a file, a directory or a glob."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    when,
)

from staywatch.sources.storage import (
    file_stream_reader,
    materialize,
    new_work_folder_path,
)
from staywatch.sources.tables import empty_table, read_table

_BYTE_ORDER_MARK = "\ufeff"
_ROW_INDEX_MASK = (1 << 33) - 1


def _scan_text(
    spark: SparkSession, path: str, skip_files: DataFrame | None
) -> DataFrame | None:
    """Return a text scan of ``path``, or None if ``skip_files`` excludes every file."""
    paths = [path]
    if skip_files is not None:
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
        new_files_df = files_df.select(
            col("_metadata.file_path").alias("file_name"), "path"
        ).join(skip_files, "file_name", "left_anti")
        # The collected list is no larger than the file list Spark already builds on the driver to plan the scan.
        paths = [
            _escape_glob(row.path) for row in new_files_df.select("path").collect()
        ]
    return spark.read.option("recursiveFileLookup", True).text(paths) if paths else None


def _escape_glob(path: str) -> str:
    return "".join(f"\\{char}" if char in "{}[]*?\\" else char for char in path)


def _select_lines_with_file_name(
    text_df: DataFrame, *extra_columns: object
) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("value").alias("line_text"),
        *extra_columns,
    )


def read_lines(
    spark: SparkSession, path: str, skip_files: DataFrame | None = None
) -> DataFrame:
    """Read one row per line, with ``file_name`` and ``line_text``. Files in ``skip_files`` are not opened."""
    text_df = _scan_text(spark, path, skip_files)
    return (
        empty_table(spark, "file_name string, line_text string")
        if text_df is None
        else _select_lines_with_file_name(text_df)
    )


def read_numbered_lines(
    spark: SparkSession, path: str, skip_files: DataFrame | None = None
) -> DataFrame:
    """Read lines like ``read_lines``, adding a 1-based ``line_no`` within each file.

    Large files are read as parallel splits. Lines are numbered within their split and then offset
    by the line counts of the preceding splits, so no task has to process a whole file.
    """
    text_df = _scan_text(spark, path, skip_files)
    if text_df is None:
        return empty_table(spark, "file_name string, line_no bigint, line_text string")
    split_keys = ["file_name", "split_start"]
    lines_df = materialize(
        _select_lines_with_file_name(
            text_df,
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("row_id"),
        ),
        "numbered-lines",
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("split_start")
    split_offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("row_id").alias("last_row_id"))
        .select(
            *split_keys,
            (F.sum("lines").over(cumulative_window) - col("last_row_id")).alias(
                "shift"
            ),
        )
    )
    return lines_df.join(
        materialize(split_offsets_df, "split-shifts"), split_keys
    ).select("file_name", (col("row_id") + col("shift")).alias("line_no"), "line_text")


def stream_lines(
    spark: SparkSession, input_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of each file that arrives under ``input_dir``."""
    return _select_lines_with_file_name(
        file_stream_reader(spark, max_files_per_batch).text(input_dir)
    )


def write_lines(df: DataFrame, column: str, output_dir: str) -> None:
    """Write one column as text files to a new directory, preserving row order."""
    line = col(column)
    # Readers strip a byte order mark (BOM) at the start of a file, so double it when it is part of the data.
    is_first_row = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    escaped_line = when(
        is_first_row & line.startswith(_BYTE_ORDER_MARK),
        concat(lit(_BYTE_ORDER_MARK), line),
    )
    df.select(escaped_line.otherwise(line)).write.text(output_dir)


def overwrite_text_partitions(
    df: DataFrame, column: str, path: str, partition_column: str
) -> None:
    """Write one column as text partitioned by ``partition_column``, overwriting only the partitions in ``df``."""
    line = col(column)
    has_bom = line.startswith(_BYTE_ORDER_MARK)
    # Put each partition's BOM-prefixed lines at the start of one file, and double the first BOM as readers strip it.
    row_number = F.row_number().over(
        Window.partitionBy(partition_column).orderBy(column)
    )
    escaped_line = when(row_number == 1, concat(lit(_BYTE_ORDER_MARK), line)).otherwise(
        line
    )
    bom_lines_df = df.filter(has_bom).select(
        partition_column, escaped_line.alias(column), row_number.alias("_place")
    )
    other_lines_df = (
        df.filter(~has_bom)
        .select(partition_column, column)
        .hint("rebalance", partition_column)
    )
    lines_df = bom_lines_df.unionByName(other_lines_df, allowMissingColumns=True)
    writer = (
        lines_df.sortWithinPartitions(partition_column, asc_nulls_last("_place"))
        .drop("_place")
        .write
    )
    writer.partitionBy(partition_column).option(
        "partitionOverwriteMode", "dynamic"
    ).mode("overwrite").text(path)


def unpack_logs(spark: SparkSession, data_dir: str) -> str:
    """Export the archived ``activity_lines`` table as text files and return the output directory."""
    output_dir = new_work_folder_path(spark, "log-files")
    write_lines(read_table(spark, data_dir, "activity_lines"), "line_text", output_dir)
    return output_dir
