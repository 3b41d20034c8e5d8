"""Versioned tables with atomic commits, so an interrupted run never exposes partial writes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from staywatch.sources.storage import Location, TempFolder
from staywatch.sources.tables import empty_table

# Number of snapshots retained for in-flight readers.
RETAINED_SNAPSHOTS = 10

_COMMIT_PREFIX = "commit-"
_COMPACTED_PREFIX = "until-"
_LABEL_FILE = "_label"


class Commit(NamedTuple):
    number: int
    label: str
    path: str


class SavedTables:
    """A directory of numbered commits, each containing one or more Parquet tables.

    A commit is written to a hidden staging directory and then renamed, so its tables are published
    atomically. This requires a single writer and a file system with atomic directory renames.
    Small pointer files track the latest commit and each label, so the cost of a commit does not
    grow with the commit history.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: list[TempFolder] = []

    def recent(self) -> Iterator[Commit]:
        """Lazily yield completed commits, newest first, stopping at the first missing version."""
        version = self._newest_number()
        while (label := self._label_of(version)) is not None:
            yield Commit(version, label, self._folder(version))
            version -= 1

    def newest(self) -> Commit | None:
        return next(self.recent(), None)

    def has(self, label: str) -> bool:
        """Return whether a commit with this label already exists."""
        version = self._label_pointer(label).read_text()
        return bool(version) and self._label_of(int(version)) == label

    def read(
        self, table: str, schema: str, commits: Iterable[Commit] | None = None
    ) -> DataFrame:
        """Read the rows written to ``table`` by ``commits`` (all commits by default)."""
        if commits is not None:
            return self._read(schema, [f"{commit.path}/{table}" for commit in commits])
        compacted_paths, compacted_version = self._merged(table)
        return self._read(
            schema,
            compacted_paths
            + self._parts(table, compacted_version, self._newest_number()),
        )

    def latest(self, table: str, schema: str) -> DataFrame:
        """Read ``table`` from the latest commit only."""
        version = self._newest_number()
        return self._read(schema, self._parts(table, max(version - 1, 0), version))

    @contextmanager
    def commit(self, label: str = "run") -> Iterator[str]:
        """Yield a staging directory to write tables into, and publish it if the block succeeds."""
        version = self._newest_number() + 1
        staging = TempFolder(self.spark, self.path, "_draft")
        target = Location(self.spark, self._folder(version))
        try:
            yield staging.path
            if target.exists():
                raise RuntimeError(
                    f"another run committed to {self.path} in the meantime"
                )
        except BaseException:
            staging.remove()
            raise
        Location(self.spark, f"{staging.path}/{_LABEL_FILE}").write_text(label)
        self._label_pointer(label).write_text(str(version), overwrite=True)
        staging.rename_to(target)
        self._newest_pointer().write_text(str(version), overwrite=True)
        self._written.append(staging)

    def compact(self, table: str) -> None:
        """Compact the data appended to ``table`` since the last compaction into a few large files.

        ``read`` then uses the compacted files. Run periodically (e.g. daily); a job may keep writing concurrently.
        """
        (_, compacted_version), version = self._merged(table), self._newest_number()
        if version > compacted_version:
            staging = TempFolder(self.spark, f"{self.path}/_merged/{table}", "_draft")
            df = self.spark.read.parquet(
                *self._parts(table, compacted_version, version)
            )
            df.hint("rebalance").write.mode("append").parquet(staging.path)
            staging.rename_to(
                Location(
                    self.spark,
                    f"{self.path}/_merged/{table}/{_COMPACTED_PREFIX}{version:010d}",
                )
            )

    def drop_superseded(self, keep: int = RETAINED_SNAPSHOTS) -> None:
        """Delete this run's older commits. Intended for tables where only the latest snapshot matters.

        The last ``keep`` commits are retained for in-flight readers.
        """
        while len(self._written) > keep:
            self._written.pop(0).remove()

    def superseded(self, table: str, keep: int = RETAINED_SNAPSHOTS) -> list[str]:
        """List all but the last ``keep`` snapshot directories of a table that each commit rewrites, oldest first.

        This method deletes nothing. A cleanup job may delete these directories, but not their parent commits, which
        may also contain data for append-only tables.
        """
        if keep < 1:
            raise ValueError("the newest state must be kept")
        cutoff = self._newest_number() - keep
        versions = (
            version
            for version in _list_commit_numbers(
                Location(self.spark, self.path), _COMMIT_PREFIX
            )
            if version <= cutoff
        )
        snapshot_dirs = (f"{self._folder(version)}/{table}" for version in versions)
        return [
            snapshot_dir
            for snapshot_dir in snapshot_dirs
            if Location(self.spark, snapshot_dir).exists()
        ]

    def _read(self, schema: str, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_COMMIT_PREFIX}{version:010d}"

    def _parts(self, table: str, after_version: int, end_version: int) -> list[str]:
        return [
            f"{self._folder(version)}/{table}"
            for version in range(after_version + 1, end_version + 1)
        ]

    def _merged(self, table: str) -> tuple[list[str], int]:
        """Return a table's compacted paths and the latest commit version they include."""
        base_dir = Location(self.spark, f"{self.path}/_merged/{table}")
        versions = _list_commit_numbers(base_dir, _COMPACTED_PREFIX)
        return [
            f"{base_dir.path}/{_COMPACTED_PREFIX}{version:010d}" for version in versions
        ], max(versions, default=0)

    def _label_of(self, version: int) -> str | None:
        return Location(
            self.spark, f"{self._folder(version)}/{_LABEL_FILE}"
        ).read_text()

    def _label_pointer(self, label: str) -> Location:
        return Location(
            self.spark, f"{self.path}/_labels/label-{quote(label, safe='')}"
        )

    def _newest_pointer(self) -> Location:
        return Location(self.spark, f"{self.path}/_newest")

    def _newest_number(self) -> int:
        """Return the latest version. The pointer is only a hint: an interrupted run may leave it stale or empty."""
        hint = self._newest_pointer().read_text()
        version = (
            int(hint)
            if hint
            else max(
                _list_commit_numbers(Location(self.spark, self.path), _COMMIT_PREFIX),
                default=0,
            )
        )
        while Location(self.spark, self._folder(version + 1)).exists():
            version += 1
        return version


def _list_commit_numbers(directory: Location, prefix: str) -> list[int]:
    return [
        int(name.removeprefix(prefix))
        for name in directory.child_names()
        if name.startswith(prefix)
    ]
