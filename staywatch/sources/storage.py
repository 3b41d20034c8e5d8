"""Shared file system utilities: working directories, intermediate tables and date-partitioned tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from staywatch.session import is_local, settings, shuffle_partitions

# Default bytes per shuffle partition that a file stream reads in a micro-batch, and the sentinel for no limit.
BATCH_BYTES_PER_TASK = 16 << 20
NO_LIMIT = 0

_SHARED_FOLDER_KEY = "spark.checkpoint.dir"
_SCRATCH_FOLDER_KEY = "spark.staywatch.scratchDir"
_NO_AGE_LIMIT = "36500d"


class Location:
    """A path on any file system accessible through the cluster's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark._jvm
        self._location = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def modified_millis(self) -> int:
        return self._files.getFileStatus(self._location).getModificationTime()

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to avoid one Py4J call per entry.
        statuses = self._files.listStatus(self._location)
        children = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(children).mkString("\n")
        )
        return sorted(child.rpartition("/")[2] for child in listing.splitlines())

    def make_folder(self) -> None:
        self._files.mkdirs(self._location)

    def read_text(self) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        if not self.exists():
            return None
        stream = self._files.open(self._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str, overwrite: bool = False) -> None:
        self.write_bytes(text.encode(), overwrite)

    def write_bytes(self, content: bytes, overwrite: bool = False) -> None:
        """Write a small file. Fail if it already exists, unless ``overwrite`` is set."""
        stream = self._files.create(self._location, overwrite)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def rename_to(self, target: Location) -> None:
        """Atomically rename this directory to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")


class TempFolder(Location):
    """A uniquely named directory created by this run. No other path is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def rename_to(self, target: Location) -> None:
        super().rename_to(target)
        self.path, self._location = target.path, target._location

    def remove(self) -> None:
        self._files.delete(self._location, True)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_SHARED_FOLDER_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {_SHARED_FOLDER_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="staywatch-"))
    return sc.getCheckpointDir()


def new_work_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique working directory path on shared storage."""
    parent = spark.conf.get(_SCRATCH_FOLDER_KEY, None) or shared_folder(spark)
    return f"{parent.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Put the block's working directories in a scratch directory that is deleted on exit. Save results before then."""
    scratch_dir = TempFolder(spark, shared_folder(spark), "scratch")
    try:
        with settings(spark, {_SCRATCH_FOLDER_KEY: scratch_dir.path}):
            yield
    finally:
        scratch_dir.remove()


def file_stream_reader(
    spark: SparkSession, max_files: int | None = None, max_bytes: int | None = None
) -> DataStreamReader:
    """Return a recursive file stream reader with no file age limit. By default, Spark skips files over a week old.

    Each micro-batch reads the oldest files, up to ``max_files`` if set or ``max_bytes`` otherwise, but at least one.
    The default is ``BATCH_BYTES_PER_TASK`` per shuffle partition, which scales with the cluster, not the backlog.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_NO_AGE_LIMIT
    )
    if max_files:
        # Disable Spark's file listing cache, which can produce undersized batches even when more files are available.
        return reader.options(maxFilesPerTrigger=max_files, maxCachedFiles=0)
    if max_bytes == NO_LIMIT:
        return reader
    return reader.option(
        "maxBytesPerTrigger",
        max_bytes or BATCH_BYTES_PER_TASK * shuffle_partitions(spark),
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed only once.

    The copy survives executor loss, and its actual size is known, so the optimizer can decide whether
    to use a broadcast join.
    """
    path = new_work_folder_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_partitions(
    rows: DataFrame, path: str, columns: Sequence[str], order: Sequence[str] = ()
) -> None:
    """Overwrite only the table partitions present in ``rows`` (dynamic partition overwrite).

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    (
        rows.hint("rebalance", *columns)
        .sortWithinPartitions(*columns, *order)
        .write.partitionBy(*columns)
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .parquet(path)
    )


def overwrite_day_partitions(
    rows: DataFrame, path: str, day_column: str, days: DataFrame
) -> None:
    """Overwrite the partitions for ``days`` with ``rows``, truncating any that no longer have rows."""
    spark = rows.sparkSession
    existing_entries = set(Location(spark, path).child_names())
    if not existing_entries:
        overwrite_partitions(rows, path, [day_column])
        return
    rows = materialize(rows, "restated-days")
    overwrite_partitions(rows, path, [day_column])
    empty_days_df = days.select(day_column).subtract(rows.select(day_column))
    for (day,) in empty_days_df.select(
        empty_days_df[day_column].cast("string")
    ).collect():
        if f"{day_column}={day}" in existing_entries:
            rows.drop(day_column).limit(0).write.mode("overwrite").parquet(
                f"{path}/{day_column}={day}"
            )
