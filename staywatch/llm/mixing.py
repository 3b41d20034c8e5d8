"""Mixing sources to target weights by Sainte-Laguë apportionment, with built-in functions only.

The mix is made of blocks with equally many words. They are apportioned to the sources by their targets, and
within a source to its shards by their sizes. A shard's documents lie end to end in seeded order, and its quota
takes consecutive blocks from a seeded one on, wrapping around where the source must be repeated.

Only ids and sizes are shuffled to plan the mix. Sources are ranked on a table with one row for each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from staywatch.llm.storage import materialize
from staywatch.llm.words import WORD_PATTERN
from staywatch.operators.lookups import join_lookup

# A source of n documents gets sqrt(n) / 16 shards, so neither a shard nor the list of shards gets long.
_SHARD_FACTOR = 16


def _source_key() -> Column:
    """The source in a form that joins, also where it is null."""
    return coalesce(concat(lit("="), col("source")), lit("")).alias("source_key")


def cycling_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """source, weight: the weights of ``cycle`` in turn, for the sources by code point with null last."""
    place = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = array(*(lit(float(weight)) for weight in cycle))[place % len(cycle)]
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def apportion(
    parties: DataFrame, within: Sequence[str], party: str, votes: str, seats: Column
) -> DataFrame:
    """Add ``quota``: each party's share of its group's ``seats``, by the highest quotients votes / (1, 3, 5, ...).

    Rounding moves each of n parties by half a seat at most. So the divisors for n / 2 fewer and n / 2 more seats
    settle all but about 2n quotients, and only those are ranked. Ties go to the party that sorts first.
    """
    group = Window.partitionBy(*within)
    share = coalesce(try_divide(col(votes), F.sum(votes).over(group)), lit(0.0))
    slack = count("*").over(group) / 2 + 1
    bounded = parties.withColumn("seats", seats).withColumns(
        {
            "sure": floor(share * greatest(col("seats") - slack, lit(0)) + 0.5),
            "most": floor(share * (col("seats") + slack) + 0.5),
        }
    )
    bounded = bounded.withColumn("open", col("seats") - F.sum("sure").over(group))
    claims = bounded.withColumn("held", explode(sequence("sure", "most")))
    quotient = col(votes) / (2 * col("held") + 1)
    wins = (row_number().over(group.orderBy(quotient.desc(), party)) <= col("open")) & (
        col(votes) > 0
    )
    return (
        claims.withColumn("won", wins.cast("bigint"))
        .groupBy(*parties.columns)
        .agg((F.min("sure") + F.sum("won")).alias("quota"))
    )


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add ``target``: the weight times one common level, but no more than the source can give.

    With the sources in the order in which they fill up, each gives a level that supposes all before it full.
    The highest of these is the true one.
    """
    room = max_repeats * col("source_size")
    filling = Window.orderBy(
        try_divide(room, col("weight")).asc_nulls_last(), "source_key"
    )
    wanted = share * F.sum("source_size").over(Window.partitionBy())
    filled = coalesce(
        F.sum(room).over(filling.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    open_weight = F.sum("weight").over(
        filling.rowsBetween(0, Window.unboundedFollowing)
    )
    levelled = sources.withColumn("level", try_divide(wanted - filled, open_weight))
    level = coalesce(F.max("level").over(Window.partitionBy()), lit(0.0))
    return levelled.withColumn(
        "target", least(room.cast("double"), level * col("weight"))
    ).drop("level")


def _count_words_before(position: Column) -> Column:
    """How many of a document's words come before ``position`` on its shard's endlessly repeated tape."""
    tape = greatest("shard_size", lit(1))
    laps = call_function("div", position, tape)
    return laps * col("size") + least(
        greatest(position % tape - col("start"), lit(0)), col("size")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 16,
    seed: int = 0,
) -> DataFrame:
    """For each row: doc_id, source, size, source_size, target, and ``taken``, the words that the mix takes of it.

    ``weights`` has source and weight. The targets add up to ``share`` of all words. None exceeds ``max_repeats``
    times its source, and the excess goes to the others by weight. No document is taken more often than that.

    Null is a source of its own, a source without a positive weight gets nothing, and of two weights the larger
    counts. A null text has size 0. Rows without an id are left out, and a repeated row counts each time.
    A text of any length is counted whole, an empty table gives no rows, and other columns have no effect.
    """
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")
    sized = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", "source", _source_key(), size.alias("size")
    )
    sized = materialize(sized, "document-sizes")
    weighted = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        sized.groupBy("source_key")
        .agg(
            F.sum("size").alias("source_size"),
            ceil(sqrt(count("*")) / _SHARD_FACTOR).alias("shards"),
        )
        .join(weighted, "source_key", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
    )
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast(
        "bigint"
    )
    sources = apportion(
        _with_targets(sources, share, max_repeats), [], "source_key", "target", blocks
    )
    sources = materialize(
        sources.withColumnRenamed("quota", "source_blocks"), "source-quotas"
    )

    lot = xxhash64(lit(seed), "doc_id")
    sharded = join_lookup(sized, sources, ["source_key"]).withColumn(
        "shard", pmod(lot, col("shards"))
    )
    shard = ["source_key", "shard"]
    shards = sharded.groupBy(*shard, "source_blocks").agg(
        F.sum("size").alias("shard_size")
    )
    quotas = apportion(
        shards, ["source_key"], "shard", "shard_size", col("source_blocks")
    ).drop("source_blocks")

    tape = (
        Window.partitionBy(*shard)
        .orderBy(lot, "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = sharded.withColumn("start", F.sum("size").over(tape) - col("size")).join(
        quotas, shard
    )
    shard_blocks = greatest(ceil(col("shard_size") / block_words), lit(1))
    first = pmod(xxhash64(lit(seed), *shard), shard_blocks) * block_words
    words = least(col("quota") * block_words, max_repeats * col("shard_size"))
    taken = _count_words_before(first + words) - _count_words_before(first)
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", taken.alias("taken")
    )


def mix_documents(docs: DataFrame, weights: DataFrame, **options: float) -> DataFrame:
    """The mix itself: each whole row as often as ``plan_mix``, which gets the ``options``, takes it.

    The two documents per shard that the edge of a block cuts are rounded to whole copies. Documents without words
    or without an id are not in the mix, and each repeat of a row gets the mean of what its repeats take.
    """
    copies = F.round(try_divide(F.sum("taken"), F.sum("size"))).cast("int")
    chosen = (
        plan_mix(docs, weights, **options)
        .groupBy("doc_id")
        .agg(copies.alias("copies"))
        .filter("copies > 0")
    )
    rows = docs.select("doc_id", struct("*").alias("row")).join(chosen, "doc_id")
    return rows.select("row", explode(sequence(lit(1), "copies"))).select("row.*")
