"""Operators that depend on the order of rows within a group."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    from_json,
    get,
    lit,
    max_by,
    percentile_approx,
    row_number,
    shiftright,
    struct,
    when,
)

from staywatch.session import shuffle_partitions

Aggregate = tuple[Callable[[str], Column], Column]

_CHUNK_BITS = 16
_CHUNKS_PER_TASK = 4
_QUANTILE_ACCURACY = 20


def fixed_width_chunk(position: Column | str) -> Column:
    """Return a chunk id for ``with_preceding_aggregates``, with 65,536 integer positions per chunk.

    This requires no data scan and suits dense positions. Otherwise, use ``quantile_bucket``.
    """
    return shiftright(position, _CHUNK_BITS)


def quantile_boundaries(
    rows: DataFrame, position: Column | str, num_chunks: int
) -> list[int]:
    """Return ascending quantiles of an integer position that split the rows into about ``num_chunks`` equal chunks."""
    fractions = [i / num_chunks for i in range(1, num_chunks)]
    if not fractions:
        return []
    (boundaries,) = rows.agg(
        percentile_approx(position, fractions, _QUANTILE_ACCURACY * num_chunks)
    ).first()
    return sorted(set(boundaries or []))


def chunk_by_boundaries(boundaries: Sequence[int], position: Column) -> Column:
    """Count the ascending ``boundaries`` at or below ``position`` using binary search. Null maps to 0."""
    if not boundaries:
        return lit(0)
    bounds = from_json(lit(json.dumps(boundaries)), "array<bigint>")
    steps = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda low, step: when(
            get(bounds, low + step - 1) <= position, low + step
        ).otherwise(low),
    )


def quantile_bucket(rows: DataFrame, position: Column | str) -> Column:
    """Return a quantile-based chunk id for ``with_preceding_aggregates``, suitable for any distribution of positions.

    Each chunk holds a small fraction of ``rows`` and a group has at most a few chunks per shuffle
    partition, which limits both chunk size and chunk count.
    """
    position = col(position) if isinstance(position, str) else position
    num_chunks = _CHUNKS_PER_TASK * shuffle_partitions(rows.sparkSession)
    return chunk_by_boundaries(
        quantile_boundaries(rows, position, num_chunks), position
    )


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order: Sequence[Column | str],
    **aggregates: Aggregate,
) -> DataFrame:
    """Add aggregates over all preceding rows in the same group, or null if there are none.

    A plain window would sort each entire group in one task. Instead, groups are split into chunks that
    are sorted in parallel, and each chunk starts with a seed row that aggregates the preceding chunks.
    Rows are ordered by ``chunk`` and then by ``order``.

    Each aggregate is a pair such as ``(F.max, F.col("next_offset"))``. Its function must be able to
    merge its own partial results, like ``sum``, ``min`` and ``max``.
    """
    inputs = {name: f"_{name}_input" for name in aggregates}
    chunked = rows.withColumns(
        {
            "_chunk": chunk,
            **{inputs[name]: value for name, (_, value) in aggregates.items()},
        }
    )

    def aggregate_preceding(window: Window) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_func(inputs[name]).over(preceding_window)
            for name, (agg_func, _) in aggregates.items()
        }

    per_chunk = chunked.groupBy(*keys, "_chunk").agg(
        *(
            agg_func(inputs[name]).alias(inputs[name])
            for name, (agg_func, _) in aggregates.items()
        )
    )
    prefix_aggs = aggregate_preceding(Window.partitionBy(*keys).orderBy("_chunk"))
    seeds = per_chunk.select(
        *keys,
        "_chunk",
        lit(False).alias("_is_row"),
        *(prefix_aggs[name].alias(inputs[name]) for name in aggregates),
    )
    return (
        chunked.withColumn("_is_row", lit(True))
        .unionByName(seeds, allowMissingColumns=True)
        .withColumns(
            aggregate_preceding(
                Window.partitionBy(*keys, "_chunk").orderBy("_is_row", *order)
            )
        )
        .filter("_is_row")
        .select(*rows.columns, *aggregates)
    )


def with_row_index(
    rows: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a consecutive zero-based row index per group, ordered as in ``with_preceding_aggregates``."""
    counted = with_preceding_aggregates(
        rows, keys, chunk, order, **{output_col: (F.sum, lit(1).cast("bigint"))}
    )
    return counted.withColumn(output_col, coalesce(output_col, lit(0)))


def with_row_index_single_shuffle(
    rows: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order: Sequence[Column | str],
    output_col: str,
    *,
    firsts: DataFrame | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Add a row index like ``with_row_index``, shuffling wide rows only once and optionally deduplicating them.

    Only chunk sizes are shuffled again. They determine each chunk's start index, which is joined back to the
    already partitioned rows. A group's index starts at its ``output_col`` value in ``firsts``, or 0 by default.
    All duplicates of a row go to one task; see ``drop_hot_duplicates`` to avoid skew.
    """
    # A single struct key lets null keys match and avoids null filters that would prevent exchange reuse.
    chunked = rows.withColumn("_chunk", struct(*keys, chunk.alias("_no")))
    repartitioned = chunked.repartition("_chunk")
    if drop_copies:
        chunked = repartitioned = repartitioned.distinct()
    sizes = (
        chunked.groupBy("_chunk").agg(count("*").alias("_size")).select("*", "_chunk.*")
    )
    start_index = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_no")) - col(
        "_size"
    )
    if firsts is not None:
        sizes = sizes.join(firsts, list(keys), "left")
        start_index = start_index + coalesce(output_col, lit(0))
    ranked = repartitioned.withColumn(
        "_rank", row_number().over(Window.partitionBy("_chunk").orderBy(*order))
    )
    joined = ranked.join(
        sizes.select("_chunk", start_index.alias("_first")).hint("merge"), "_chunk"
    )
    return joined.select(
        *rows.columns, (col("_first") + col("_rank") - 1).alias(output_col)
    )


def with_count_below(
    probes: DataFrame,
    bound_col: str,
    rows: DataFrame,
    value_col: str,
    keys: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the number of ``rows`` in each probe's group whose integer ``value_col`` is below its ``bound_col``.

    A null bound gives 0. The probes are unioned into a running count, so the cost scales with the sum of
    the table sizes rather than their product.
    """
    increments = rows.select(
        *keys, col(value_col).alias(bound_col), lit(1).cast("bigint").alias("_one")
    )
    combined = probes.unionByName(increments, allowMissingColumns=True)
    order = [asc_nulls_first(bound_col), asc_nulls_first("_one")]
    counts = with_preceding_aggregates(
        combined,
        keys,
        quantile_bucket(increments, bound_col),
        order,
        **{output_col: (F.sum, col("_one"))},
    )
    return counts.filter(col("_one").isNull()).select(
        *probes.columns, coalesce(output_col, lit(0)).alias(output_col)
    )


def with_run_no(
    intervals: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    max_gap: int = 0,
) -> DataFrame:
    """Sessionize each group's intervals, starting a new ``run_no`` after a gap larger than ``max_gap``.

    Each group is sorted in a single task, so callers should pre-aggregate it to one row per time period.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(start, end)
    previous_max_end = F.max(end).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        intervals.withColumn(
            "_starts_run", when(start <= previous_max_end + max_gap, 0).otherwise(1)
        )
        .withColumn("run_no", F.sum("_starts_run").over(cumulative_window))
        .drop("_starts_run")
    )


def get_latest_by_key(
    rows: DataFrame, keys: Sequence[str], version_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return ``value_cols`` from the row with the highest ``version_col`` per key, including null values."""
    latest_values = (max_by(column, version_col).alias(column) for column in value_cols)
    return rows.groupBy(*keys).agg(
        *latest_values, F.max(version_col).alias(version_col)
    )


def top_n_per_group(totals: DataFrame, keys: Sequence[str], places: int) -> DataFrame:
    """Return the top ``places`` names per group by total stay time, breaking ties by ascending name.

    Spark limits each group to ``places`` rows per task before the shuffle.
    """
    rank_window = Window.partitionBy(*keys).orderBy(desc("total_stay_time"), "name")
    ranked = totals.select(
        *keys, row_number().over(rank_window).alias("place"), "name", "total_stay_time"
    )
    return ranked.filter(col("place") <= places)
