"""Exact prefix filtering for Jaccard similarity joins (Xiao et al., 2008).

Each set is sorted by ascending element frequency. Sets of sizes a and b reach similarity t only if they overlap in at
least (a + b) * t / (1 + t) elements, so both must have that many elements from their first shared element onward.
A set that shares no prefix element can therefore be pruned, regardless of how many sets share its suffix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, row_number, size, when

from staywatch.llm.storage import materialize
from staywatch.operators.lookups import join_lookup

# Tolerance that keeps rounding errors from pruning a pair exactly at the threshold.
_EPSILON = 1e-6


def shared_prefixes(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Return shingle, holders, doc_id, component and leads for prefix shingles shared across components.

    The input has the columns doc_id, component and ``shingles`` (an array of distinct shingles). Any two documents
    in different components that meet the threshold have output rows with the same shingle, and ``leads`` is true in
    the smaller document's row. Each shingle has at most ``holders`` rows.
    """

    def can_match(other_size: Column) -> Column:
        return col("remaining") + _EPSILON >= (col("size") + other_size) * threshold / (
            1 + threshold
        )

    doc_shingles = shingle_sets.select(
        "doc_id", "component", size("shingles").alias("size"), "shingles"
    )
    doc_shingles = doc_shingles.withColumn("shingle", explode("shingles")).drop(
        "shingles"
    )
    counts = materialize(
        doc_shingles.groupBy("shingle").count().filter("count > 1"), "shingle-counts"
    )
    by_count_desc = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    ranked = join_lookup(doc_shingles, counts, ["shingle"]).withColumn(
        "remaining", row_number().over(by_count_desc)
    )
    prefixes = ranked.filter(can_match(threshold * col("size"))).withColumn(
        "leads", can_match(col("size"))
    )
    prefixes = materialize(prefixes.drop("count"), "prefixes")

    shingle_stats = prefixes.groupBy("shingle").agg(
        count("*").alias("holders"),
        F.min(when(col("leads"), col("size"))).alias("smallest"),
        (F.min("component") < F.max("component")).alias("joins"),
    )
    shingle_stats = materialize(
        shingle_stats.filter("joins AND smallest IS NOT NULL"), "joining-shingles"
    )
    candidates = join_lookup(prefixes, shingle_stats, ["shingle"]).filter(
        can_match(col("smallest"))
    )
    return candidates.select("shingle", "holders", "doc_id", "component", "leads")
