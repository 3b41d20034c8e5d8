"""Exact deduplication through an extendible-hash index on shared files, with built-in functions only.

A text's key is its hash. The directory maps the leading bits of a key to a bucket, which is a range of keys. It
doubles until no slot is overfull, and only overfull buckets split. One task owns each bucket. It chains the texts
that share a key and compares their bytes, so a collision never merges different texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from staywatch.llm.storage import (
    select_texts_with_id,
    select_documents_by_id,
    materialize,
)
from staywatch.operators.lookups import join_lookup

# Copies share their key, so splitting cannot part them. They are dealt into lanes of this share of a bucket.
_SALT_FRACTION = 1 / 16


@dataclass(frozen=True)
class HashIndex:
    """``directory`` has slot, local_depth, bucket. ``entries`` has bucket, key, copies, lanes."""

    global_depth: int
    directory: DataFrame
    entries: DataFrame


def _build_directory(slots: DataFrame, depth: int, capacity: int) -> DataFrame:
    """The buckets that remain when, starting from two, every overfull one is split by its next bit."""
    levels = slots.select(
        "*", explode(sequence(lit(1), lit(depth))).alias("local_depth")
    )
    prefix = expr(f"shiftright(slot, {depth} - local_depth)")
    parents = levels.groupBy("local_depth", shiftright(prefix, 1).alias("parent")).agg(
        array(
            *(
                F.sum(when(prefix % 2 == bit, col("load")).otherwise(0))
                for bit in (0, 1)
            )
        ).alias("loads")
    )
    split = parents.filter(
        (col("local_depth") == 1) | (col("loads")[0] + col("loads")[1] > capacity)
    )
    halves = split.select(
        "local_depth", "parent", posexplode("loads").alias("bit", "load")
    )
    buckets = halves.filter((col("load") <= capacity) | (col("local_depth") == depth))
    width = expr(f"shiftleft(1L, {depth} - local_depth)")
    first = (2 * col("parent") + col("bit")) * width
    slot = explode(sequence(first, first + width - 1))
    return buckets.select(slot.alias("slot"), "local_depth", first.alias("bucket"))


def build_index(keys: DataFrame, bucket_rows: int, key_bits: int) -> HashIndex:
    """Index a column ``key`` of ``key_bits`` bits. A bucket is named by its first slot."""
    lane_rows = math.ceil(bucket_rows * _SALT_FRACTION)
    counted = materialize(
        keys.groupBy("key").agg(count("*").alias("copies")), "hash-keys"
    )

    def slot(depth: int) -> Column:
        return shiftright("key", key_bits - depth).alias("slot")

    def slots(depth: int) -> DataFrame:
        return counted.groupBy(slot(depth)).agg(
            F.sum(least("copies", lit(lane_rows))).alias("load")
        )

    # A smaller directory could not hold this many keys, so those doublings need no look at the data.
    depth = min(key_bits, max(1, (counted.count() // bucket_rows).bit_length()))
    while (
        depth < key_bits
        and (slots(depth).agg(F.max("load")).first()[0] or 0) > bucket_rows
    ):
        depth += 1
    directory = materialize(
        _build_directory(slots(depth), depth, bucket_rows), "hash-directory"
    )
    entries = join_lookup(counted.select("*", slot(depth)), directory, ["slot"]).select(
        "bucket", "key", "copies", ceil(col("copies") / lane_rows).alias("lanes")
    )
    return HashIndex(
        depth,
        directory,
        materialize(entries.sortWithinPartitions("key"), "hash-buckets"),
    )


def _deduplicate_buckets(rows: DataFrame) -> DataFrame:
    """Let each bucket's owner chain its rows. A link of a chain is one distinct text, and its last row heads it."""
    laned = rows.withColumn("lane", pmod(xxhash64("doc_id"), col("lanes")))
    link = Window.partitionBy("bucket", "lane", "key", "text").orderBy(desc("doc_id"))
    is_head = row_number().over(link) == 1
    whole = link.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return laned.repartition("bucket", "lane").select(
        "doc_id",
        "key",
        "text_sha256",
        F.max("doc_id").over(whole).alias("head"),
        count("*").over(whole).alias("link_size"),
        when(is_head, col("text")).alias("text"),
    )


def find_exact_duplicates(
    docs: DataFrame, bucket_rows: int = 4096, key_bits: int = 62
) -> DataFrame:
    """For each row: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal if their bytes are, and null equals the empty text. The largest ``doc_id`` of a group is its
    ``keep_id``. Rows without an id are left out. A repeated row counts in ``group_size`` and is listed each time.
    ``bucket_rows`` bounds what one task compares, and fewer ``key_bits`` only make the chains longer.
    A text of any length is compared whole, an empty table gives no rows, and other columns have no effect.
    """
    rows = select_texts_with_id(docs).withColumns(
        {
            "key": shiftrightunsigned(xxhash64("text"), 64 - key_bits),
            "text_sha256": sha2("text", 256),
        }
    )
    index = build_index(rows.select("key"), bucket_rows, key_bits)
    shared = materialize(index.entries.filter(col("copies") > 1), "shared-keys")
    compared = materialize(
        _deduplicate_buckets(join_lookup(rows, shared, ["key"])), "hash-chains"
    )

    # The heads of a text's lanes are compared by their bytes too. From then on, key and digest name the group.
    groups = compared.filter(col("text").isNotNull()).groupBy(
        "key", "text_sha256", "text"
    )
    groups = groups.agg(
        F.max("head").alias("keep_id"), F.sum("link_size").alias("group_size")
    ).drop("text")
    copies = join_lookup(
        compared, materialize(groups, "equal-texts"), ["key", "text_sha256"]
    )
    alone = join_lookup(
        rows.drop("text"), shared.select("key"), ["key"], "left_anti"
    ).withColumns({"keep_id": col("doc_id"), "group_size": lit(1).cast("bigint")})
    result = [
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        "text_sha256",
    ]
    return copies.select(*result).unionByName(alone.select(*result))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One whole row for each distinct text, that with the largest id. Rows without an id go, and so do repeats."""
    return select_documents_by_id(docs, find_exact_duplicates(docs).filter("kept"))
