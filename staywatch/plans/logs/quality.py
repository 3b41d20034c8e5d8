"""Pre-run data quality checks for logs: malformed lines, unparseable files, and duplicate or truncated uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    min_by,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from staywatch.functions.lines import parse_error_reason, stay_time_field
from staywatch.operators.lookups import join_lookup
from staywatch.operators.ordered import (
    fixed_width_chunk,
    quantile_bucket,
    with_row_index,
    with_preceding_aggregates,
)
from staywatch.sources.storage import materialize
from staywatch.sources.tables import read_table

# A digest has three parts of 15 hexadecimal digits, the most that always fit a signed 64-bit integer.
_HASH_PART_DIGITS = 15
_HASH_COLUMNS = ("hash_1", "hash_2", "hash_3")


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that would fail the main batch job, with their file name, line number and ``reason``."""
    line = col("line_text")
    rejected = lines.filter(stay_time_field(line).isNull())
    return rejected.select(
        "file_name", "line_no", "line_text", parse_error_reason(line).alias("reason")
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every log line that the main batch job cannot parse, with the reason."""
    return find_rejected_lines(read_table(spark, data_dir, "activity_lines"))


def classify_files(lines: DataFrame) -> DataFrame:
    """Classify each file as ``clean``, ``needs_trim`` (parseable only by the SQL job) or ``refused``."""
    line = col("line_text")
    failed_line = col("failed_line")
    checked = lines.withColumn(
        "failed_line", when(stay_time_field(line).isNull(), col("line_no"))
    )
    file_stats = checked.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count(failed_line).alias("strict_failures"),
        count_if(
            failed_line.isNotNull() & stay_time_field(line, trim=True).isNull()
        ).alias("trimmed_failures"),
        F.min(failed_line).alias("first_failure_line"),
    )
    verdict = (
        when(col("strict_failures") == 0, "clean")
        .when(col("trimmed_failures") == 0, "needs_trim")
        .otherwise("refused")
    )
    return file_stats.withColumn("verdict", verdict)


def log_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each log file can be parsed by both batch jobs, only the SQL job, or neither."""
    return classify_files(read_table(spark, data_dir, "activity_lines"))


def _find_files_sharing_key(files: DataFrame, keys: list[str]) -> DataFrame:
    """Return the files that match another on ``keys``, with each group's first file name as ``kept_file``."""
    groups = files.groupBy(*keys).agg(
        F.min("file_name").alias("kept_file"), count("*").alias("files")
    )
    return files.join(groups.filter(col("files") > 1), keys)


def _hash_candidate_lines(
    lines: DataFrame, files: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the ``position`` and hash of each line in the files that match another file on ``keys``.

    The hash is 180 bits of the SHA-256 of the position and text, so the XOR over any set of lines is its digest.
    """
    candidate_files = materialize(
        _find_files_sharing_key(files, keys).select("file_name"), "suspects"
    )
    candidate_lines = join_lookup(lines, candidate_files, ["file_name"], "left_semi")
    indexed_lines = with_row_index(
        candidate_lines,
        ["file_name"],
        quantile_bucket(lines, "line_no"),
        ["line_no"],
        "position",
    )
    line_hash = sha2(concat_ws(":", col("position").cast("string"), "line_text"), 256)
    hash_parts = (
        conv(
            substring(line_hash, 1 + index * _HASH_PART_DIGITS, _HASH_PART_DIGITS),
            16,
            10,
        )
        .cast("bigint")
        .alias(column)
        for index, column in enumerate(_HASH_COLUMNS)
    )
    return indexed_lines.select("file_name", "position", *hash_parts)


def _file_digests(hashed_lines: DataFrame) -> DataFrame:
    digest = array(*map(bit_xor, _HASH_COLUMNS))
    return hashed_lines.groupBy("file_name").agg(
        count("*").alias("line_count"), digest.alias("digest")
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files that are line-for-line duplicates of a file whose name sorts earlier.

    A cheap order-independent checksum rules out most files without shuffling their lines.
    Only the remaining candidates are indexed and hashed, and no task has to hold an entire file.
    """
    checksums = lines.groupBy("file_name").agg(
        count("*").alias("line_count"), bit_xor(xxhash64("line_text")).alias("checksum")
    )
    digests = _file_digests(
        _hash_candidate_lines(lines, checksums, ["line_count", "checksum"])
    )
    duplicates = _find_files_sharing_key(digests, ["line_count", "digest"])
    return duplicates.filter(col("file_name") != col("kept_file")).select(
        "file_name", "kept_file", "line_count"
    )


def duplicate_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log files that were re-uploaded under another name and would be double-counted."""
    return find_duplicate_files(read_table(spark, data_dir, "activity_lines"))


def find_truncated_files(lines: DataFrame) -> DataFrame:
    """Find files whose lines are a prefix of a longer file, with the longest match as ``whole_file``.

    Each line gets a running digest of the preceding lines, and full-file digests are joined against
    these prefix digests. This avoids pairwise comparisons, however many files share a prefix.
    """
    first_line_hashes = lines.groupBy("file_name").agg(
        min_by(xxhash64("line_text"), "line_no").alias("opening")
    )
    hashed_lines = materialize(
        _hash_candidate_lines(lines, first_line_hashes, ["opening"]), "hashed-lines"
    )
    file_digests = materialize(_file_digests(hashed_lines), "file-digests")
    prefix_aggs = {
        f"earlier_{column}": (bit_xor, col(column)) for column in _HASH_COLUMNS
    }
    prefix_digests = with_preceding_aggregates(
        hashed_lines,
        ["file_name"],
        fixed_width_chunk("position"),
        ["position"],
        **prefix_aggs,
    ).select(
        "file_name",
        col("position").alias("line_count"),
        array(*prefix_aggs).alias("digest"),
    )
    join_keys = ["line_count", "digest"]
    longest_first = struct(
        (-col("length")).alias("shortness"), col("file_name").alias("whole_file")
    )
    longest_matches = (
        prefix_digests.join(file_digests, join_keys, "left_semi")
        .join(
            file_digests.select("file_name", col("line_count").alias("length")),
            "file_name",
        )
        .groupBy(*join_keys)
        .agg(
            F.min(longest_first).alias("longest"),
            F.max("length").alias("whole_line_count"),
        )
    )
    return file_digests.join(longest_matches, join_keys).select(
        "file_name", "longest.whole_file", "line_count", "whole_line_count"
    )


def cut_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log files that are truncated uploads of another file, whose first lines would be double-counted."""
    return find_truncated_files(read_table(spark, data_dir, "activity_lines"))
