"""Incremental totals over a sliding window much longer than its slide, such as the last hour every minute.

Spark's sliding window adds each record to every window that contains it. Here each record is added to
a single pane. A window's total is then the previous total, plus the incoming pane, minus the
expiring pane. Consecutive windows with the same total are stored as one run, so both the work
and the output per record are independent of the window length.
"""

from __future__ import annotations

from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from staywatch.functions.times import HOUR, MINUTE, period_no
from staywatch.operators.windows import (
    pane_deltas,
    pane_totals,
    accumulate_deltas_into_runs,
    window_totals,
    explode_runs_to_windows,
)
from staywatch.rules import ACTIVITY_TOPICS, SEGMENT, SlidingWindow
from staywatch.sources.feeds import Feed
from staywatch.sources.saved import SavedTables
from staywatch.sources.storage import new_work_folder_path
from staywatch.sources.topics import topic_archive
from staywatch.streaming.intake import (
    ACTIVITY_COLUMNS,
    activity_stream,
    restore_real_time,
    is_valid_stay_in_segment,
    preaggregate_stays,
)
from staywatch.streaming.replay import replay
from staywatch.streaming.runs import Run

LAST_HOUR_WINDOW = SlidingWindow(HOUR, MINUTE)
_TABLE = "runs"
_SCHEMA = "name string, pane_no bigint, until_pane_no bigint, total_stay_time bigint, pane_count bigint"


class MovingTotals:
    """Stores the window totals and the state needed to resume from them in one table, written once per batch.

    Each commit is labelled with the last pane it covers. Its rows are the runs of windows that it finalized; runs that
    extend to its last pane are also the next batch's starting totals. Rows with a null ``until_pane_no`` are
    pending deltas, applied when the commit's panes expire from the window.
    """

    def __init__(
        self, spark: SparkSession, path: str, window: SlidingWindow = LAST_HOUR_WINDOW
    ) -> None:
        self._saved = SavedTables(spark, path)
        self._window = window

    def rows(self) -> DataFrame:
        """Return one row per finalized window and user with a stay in it."""
        runs = self._saved.read(_TABLE, _SCHEMA).filter(
            col("until_pane_no").isNotNull()
        )
        return explode_runs_to_windows(runs, self._window)

    def current(self) -> DataFrame:
        """Return each user's total in the latest window. Users with no stays in that window are omitted."""
        latest_commit = self._saved.newest()
        return self._open_runs(int(latest_commit.label) if latest_commit else 0).select(
            "name", "total_stay_time"
        )

    def advance(self, stays: DataFrame) -> None:
        """Process all stays of a set of closed panes, and finalize every window ending at or before the last pane.

        A row with a null name only advances time. Panes that were already processed are ignored.
        """
        (last_pane,) = stays.agg(
            F.max(period_no("arrived_at", self._window.slide))
        ).first()
        latest_commit = self._saved.newest()
        committed_pane = int(latest_commit.label) if latest_commit else None
        if last_pane is None or (
            committed_pane is not None and last_pane <= committed_pane
        ):
            return

        panes = pane_totals(
            stays.filter(col("name").isNotNull()), "arrived_at", self._window.slide
        )
        deltas = pane_deltas(panes, self._window.panes)
        due_deltas = deltas.filter(col("pane_no") <= last_pane)
        if committed_pane is not None:
            due_deltas = due_deltas.unionByName(
                self._carried(committed_pane, last_pane)
            )
        runs = accumulate_deltas_into_runs(due_deltas).withColumn(
            "until_pane_no", coalesce("until_pane_no", lit(last_pane + 1))
        )
        active_panes = panes.filter(col("pane_no") > last_pane - self._window.panes)
        pending_deltas = pane_deltas(active_panes, self._window.panes).filter(
            col("pane_no") > last_pane
        )
        with self._saved.commit(str(last_pane)) as commit_dir:
            runs.unionByName(pending_deltas, allowMissingColumns=True).write.parquet(
                f"{commit_dir}/{_TABLE}"
            )

    def _open_runs(self, committed_pane: int) -> DataFrame:
        return self._saved.latest(_TABLE, _SCHEMA).filter(
            col("until_pane_no") == committed_pane + 1
        )

    def _carried(self, committed_pane: int, last_pane: int) -> DataFrame:
        """Return the deltas that earlier commits carry past ``committed_pane``: their closing totals and pane expirations."""
        commits = takewhile(
            lambda commit: int(commit.label) + self._window.panes > committed_pane,
            self._saved.recent(),
        )
        is_due = col("until_pane_no").isNull() & col("pane_no").between(
            committed_pane + 1, last_pane
        )
        closing_totals = self._open_runs(committed_pane).withColumn(
            "pane_no", col("until_pane_no")
        )
        return (
            self._saved.read(_TABLE, _SCHEMA, commits)
            .filter(is_due)
            .union(closing_totals)
            .drop("until_pane_no")
        )


def start_moving_totals(
    spark: SparkSession,
    run: Run,
    source: Feed,
    path: str,
    *,
    topics: str = ACTIVITY_TOPICS,
    window: SlidingWindow = LAST_HOUR_WINDOW,
    segment: str = SEGMENT,
    skip_invalid: bool = False,
) -> StreamingQuery:
    """Update the ``MovingTotals`` at ``path`` on every slide, even when only records outside ``segment`` arrive."""
    activity = activity_stream(spark, source, topics, skip_invalid)
    stays = preaggregate_stays(
        activity,
        source,
        is_valid_stay_in_segment(segment),
        window.slide,
        keep_times=True,
    )
    if not source.may_repeat:
        # Deduplication buffers stays until their pane closes. This source skips it, so use a windowed sum to buffer them.
        sums = window_totals(
            stays, "arrived_at", SlidingWindow(window.slide, window.slide)
        )
        stays = sums.withColumnsRenamed(
            {"window_start": "arrived_at", "total_stay_time": "stay_time"}
        )
    closed_panes = restore_real_time(
        stays.select("arrived_at", "name", "stay_time"),
        source,
        "arrived_at",
        period=window.slide,
    )
    totals = MovingTotals(spark, path, window)
    return run.into_cache(closed_panes, "panes", lambda batch, _: totals.advance(batch))


def incremental_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each female user's time online over a one-hour window that slides every minute."""
    path = new_work_folder_path(spark, "moving-totals")
    job = partial(start_moving_totals, path=path, skip_invalid=True)
    replay(
        spark,
        job,
        topic_archive(data_dir),
        topics=ACTIVITY_TOPICS,
        columns=ACTIVITY_COLUMNS,
    )
    return MovingTotals(spark, path).rows()
