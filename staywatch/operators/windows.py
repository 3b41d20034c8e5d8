"""Per-user totals over sliding time windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lead, lit, sequence, when

from staywatch.functions.times import period_no, period_start
from staywatch.operators.activity import filter_above_limit
from staywatch.rules import AlertRule, SlidingWindow

WINDOW_TOTAL_COLUMNS = ("window_start", "window_end", "name", "total_stay_time")


def time_window(time_col: Column | str, window: SlidingWindow) -> Column:
    """Build the Spark grouping expression for a sliding window. Windows are half-open: ``[start, end)``."""
    return F.window(time_col, f"{window.length} seconds", f"{window.slide} seconds")


def sum_per_window(stays: DataFrame, time_col: str, window: SlidingWindow) -> DataFrame:
    """Sum stay time per ``window`` struct and name, on a batch DataFrame or a watermarked stream."""
    return stays.groupBy(time_window(time_col, window), "name").agg(
        F.sum("stay_time").alias("total_stay_time")
    )


def with_window_bounds(totals: DataFrame) -> DataFrame:
    """Flatten the ``window`` struct into the leading columns ``window_start`` and ``window_end``."""
    other_cols = [column for column in totals.columns if column != "window"]
    return totals.select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        *other_cols,
    )


def window_totals(stays: DataFrame, time_col: str, window: SlidingWindow) -> DataFrame:
    """Return the total stay time for each window and name with at least one stay.

    Each stay is added to every window that contains it, which is fastest when a window spans only a
    few slides. For long windows, use ``pane_deltas`` and ``accumulate_deltas_into_runs``.
    """
    return with_window_bounds(sum_per_window(stays, time_col, window))


def window_alerts(stays: DataFrame, time_col: str, rule: AlertRule) -> DataFrame:
    """Return window totals that exceed the rule's limit. ``stays`` must already be filtered to its segment."""
    return filter_above_limit(window_totals(stays, time_col, rule.window), rule.limit)


def pane_totals(stays: DataFrame, time_col: str, slide: int) -> DataFrame:
    """Sum stay time per name and pane, the interval between two consecutive window starts."""
    return stays.groupBy("name", period_no(time_col, slide).alias("pane_no")).agg(
        F.sum("stay_time").alias("total_stay_time")
    )


def pane_deltas(panes: DataFrame, panes_per_window: Column | int) -> DataFrame:
    """Emit two deltas per pane, regardless of window length: one as it enters the window and one as it leaves.

    A window is identified by the number of its last pane. ``pane_count`` tracks the number of panes
    in a window, which distinguishes a zero total from a name with no data.
    """
    sign = col("pane_count")
    return panes.withColumn("pane_count", explode(array(lit(1), lit(-1)))).withColumns(
        {
            "pane_no": col("pane_no") + when(sign > 0, 0).otherwise(panes_per_window),
            "total_stay_time": col("total_stay_time") * sign,
        }
    )


def accumulate_deltas_into_runs(
    deltas: DataFrame, keys: Sequence[str] = ("name",)
) -> DataFrame:
    """Accumulate deltas into runs of windows ``[pane_no, until_pane_no)`` with the same total.

    ``until_pane_no`` is null if there is no later delta. Empty windows produce no run.
    A group has at most two deltas per slide, regardless of its number of stays.
    """
    ordered_window = Window.partitionBy(*keys).orderBy("pane_no")
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    runs = deltas.select(
        *keys,
        "pane_no",
        lead("pane_no").over(ordered_window).alias("until_pane_no"),
        F.sum("total_stay_time").over(cumulative_window).alias("total_stay_time"),
        F.sum("pane_count").over(cumulative_window).alias("pane_count"),
    )
    return runs.filter(
        (col("pane_count") > 0) & ~col("until_pane_no").eqNullSafe(col("pane_no"))
    )


def explode_runs_to_windows(runs: DataFrame, window: SlidingWindow) -> DataFrame:
    """Explode each run into one row per window, with the same columns as ``window_totals``."""
    exploded = runs.withColumn(
        "end_pane_no", explode(sequence(col("pane_no") + 1, "until_pane_no"))
    )
    return exploded.select(
        period_start(col("end_pane_no") - window.panes, window.slide).alias(
            "window_start"
        ),
        period_start(col("end_pane_no"), window.slide).alias("window_end"),
        "name",
        "total_stay_time",
    )
