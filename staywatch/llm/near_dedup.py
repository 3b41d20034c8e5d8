"""Near-duplicate clustering using LSH banding of DartMinHash signatures.

Two documents are linked if they share a band and their exact weighted Jaccard similarity meets the threshold.
Clusters are the connected components of these links, computed without enumerating all pairs in a bucket:

1. Documents with identical shingles are deduplicated.
2. Each bucket member is compared with the bucket's pivot (its lowest id), which resolves near-identical groups.
3. Large buckets that still span several components, such as pages built from one template, go through an exact prefix
   filter. It moves members that share rare shingles into small buckets and prunes those that cannot match anything.
4. The remaining candidates are compared in tiles of bounded size, each emitting only links that merge components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from staywatch.llm import darts
from staywatch.llm.components import connected_components
from staywatch.llm.prefix_filter import shared_prefixes
from staywatch.llm.storage import (
    select_texts_with_id,
    select_documents_by_id,
    materialize,
)
from staywatch.llm.tasks import with_arrow_columns, map_groups
from staywatch.operators.lookups import join_lookup, join_salted

# Documents that share a prefix shingle get their own bucket if there are at most this many of them.
_LOW_DOC_FREQUENCY = 8
_TILE_COLUMNS = ["band", "low", "high", "block", "component", "doc_id"]


@dataclass(frozen=True)
class NearDedupConfig:
    """Near-duplicate detection settings. By default, a pair exactly at the threshold shares a band 99.6% of the time."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_size: int = 7
    block_documents: int = 256


def _compute_signatures(near: NearDedupConfig, texts: pa.Array) -> dict:
    shingle_sets = darts.weighted_shingles(texts, near.shingle_words)
    signatures = np.array(
        [
            darts.minhash_signature(keys, near.bands * near.band_size)
            for keys in shingle_sets
        ]
    )
    bands = darts.band_keys(signatures, near.bands).ravel()
    return {
        "fingerprint": [xxhash.xxh3_128_digest(keys) for keys in shingle_sets],
        "bands": pa.FixedSizeListArray.from_arrays(bands, near.bands),
    }


def _compute_similarities(
    near: NearDedupConfig, texts: pa.Array, pivot_texts: pa.Array
) -> dict:
    pivots = pivot_texts.dictionary_encode()
    pivot_sets = darts.weighted_shingles(pivots.dictionary, near.shingle_words)
    pairs = zip(
        darts.weighted_shingles(texts, near.shingle_words), pivots.indices.to_pylist()
    )
    return {
        "similarity": [
            darts.similarity(keys, pivot_sets[pivot]) for keys, pivot in pairs
        ]
    }


def _pivot_links(
    near: NearDedupConfig, members: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the (doc_id, pivot) pairs where a member is a near duplicate of the pivot of one of its buckets."""
    pairs = materialize(members.select("doc_id", "pivot").distinct(), "candidates")
    pivot_texts = texts.select(
        col("doc_id").alias("pivot"), col("text").alias("pivot_text")
    )
    # Texts can be much larger in memory than on disk, so use sort-merge joins to prevent a broadcast.
    with_texts = materialize(
        pairs.join(texts.hint("merge"), "doc_id"), "candidate-pairs"
    )
    text_pairs = join_salted(with_texts, pivot_texts.hint("merge"), ["pivot"])
    scored = with_arrow_columns(
        text_pairs,
        partial(_compute_similarities, near),
        "similarity double",
        col("text"),
        col("pivot_text"),
    )
    return scored.filter(col("similarity") >= near.threshold).select("doc_id", "pivot")


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that span several components.

    The columns are band, size, leaders, ``largest`` (the largest component) and ``inside`` (its member count).
    """
    sizes = members.groupBy("band", "component").agg(
        count("*").alias("inside"), count_if("leads").alias("leaders")
    )
    totals = F.sum("inside").alias("size"), F.sum("leaders").alias("leaders")
    largest = F.max(struct("inside", col("component").alias("largest"))).alias("top")
    return (
        sizes.groupBy("band")
        .agg(*totals, largest)
        .select("*", "top.*")
        .drop("top")
        .filter("size > inside")
    )


def _compute_shingles(near: NearDedupConfig, texts: pa.Array) -> dict:
    return {
        "shingles": [
            keys.view(np.int64)
            for keys in darts.weighted_shingles(texts, near.shingle_words)
        ]
    }


def _split_into_tiles(near: NearDedupConfig, members: DataFrame) -> DataFrame:
    """Split large buckets into tiles so that every remaining candidate pair shares a tile.

    Pairs within the largest component need no comparison, nor do pairs where ``leads`` is false for both members.
    The larger of these two groups is passive and is hashed into the bucket's last blocks. All other members are
    active and are hashed into the first blocks. A tile is a pair of blocks, at least one of which is active.
    """
    n_non_leaders = col("size") - col("leaders")
    n_passive = greatest("inside", n_non_leaders)
    unresolved = (
        _find_unresolved_buckets(members)
        .filter("leaders > 0")
        .select(
            "band",
            when(col("inside") >= n_non_leaders, col("largest")).alias("largest"),
            ceil((col("size") - n_passive) / near.block_documents).alias("open_blocks"),
            ceil(n_passive / near.block_documents).alias("settled_blocks"),
        )
    )
    is_passive = coalesce(col("component") == col("largest"), ~col("leads"))
    doc_hash = xxhash64("doc_id")
    active_blocks = col("open_blocks")
    passive_blocks = col("settled_blocks")
    block = when(is_passive, active_blocks + pmod(doc_hash, passive_blocks)).otherwise(
        pmod(doc_hash, active_blocks)
    )
    n_paired_blocks = when(is_passive, active_blocks).otherwise(
        active_blocks + passive_blocks
    )
    other_block = explode(sequence(lit(0), n_paired_blocks - 1))
    tiles = join_salted(members, unresolved, ["band"]).select(
        "*", block.alias("block"), other_block.alias("other")
    )
    return tiles.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    ).select(_TILE_COLUMNS)


def _as_single_tiles(members: DataFrame) -> DataFrame:
    return members.withColumns(
        {name: lit(0).cast("bigint") for name in ("low", "high", "block")}
    ).select(_TILE_COLUMNS)


def _tiles(
    near: NearDedupConfig, members: DataFrame, components: DataFrame, texts: DataFrame
) -> DataFrame:
    """Assign members to tiles of bounded size so that both endpoints of every missing link share a tile."""
    labeled = members.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "band",
        "doc_id",
        coalesce("parent", "doc_id").alias("component"),
        lit(True).alias("leads"),
    )
    sizes = materialize(
        _find_unresolved_buckets(labeled).select("band", "size"), "unsettled-buckets"
    )
    labeled = materialize(join_lookup(labeled, sizes, ["band"]), "unsettled")
    is_large = col("size") > near.block_documents
    small_tiles = _as_single_tiles(labeled.filter(~is_large))
    large_buckets = labeled.filter(is_large).drop("size", "leads")
    if large_buckets.isEmpty():
        return small_tiles

    docs = (
        large_buckets.groupBy("doc_id")
        .agg(F.min("component").alias("component"))
        .join(texts.hint("merge"), "doc_id")
    )
    shingle_sets = with_arrow_columns(
        docs, partial(_compute_shingles, near), "shingles array<bigint>", col("text")
    ).drop("text")
    prefixes = shared_prefixes(materialize(shingle_sets, "shingles"), near.threshold)
    is_rare = col("holders") <= _LOW_DOC_FREQUENCY
    member_list = sort_array(collect_list(struct("doc_id", "component"))).alias(
        "members"
    )
    rare_buckets = (
        prefixes.filter(is_rare)
        .groupBy("shingle")
        .agg(member_list)
        .select("members")
        .distinct()
    )
    rare_buckets = rare_buckets.select(
        xxhash64("members").alias("band"), inline("members")
    )
    unresolved = materialize(
        prefixes.filter(~is_rare).groupBy("doc_id").agg(F.max("leads").alias("leads")),
        "undecided",
    )
    return small_tiles.union(_as_single_tiles(rare_buckets)).union(
        _split_into_tiles(near, large_buckets.join(unresolved, "doc_id"))
    )


def _link_tile(
    near: NearDedupConfig, rows: Iterator[tuple]
) -> Iterator[tuple[int, int]]:
    """Compare a tile's first block with all tile members and yield a spanning forest over the linked components."""
    _, low_blocks, _, blocks, components, texts = zip(*rows)
    shingle_sets = [
        keys
        for text in texts
        for keys in darts.weighted_shingles(pa.array([text]), near.shingle_words)
    ]
    sizes = np.array([len(keys) for keys in shingle_sets])
    vocabulary, keys = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    labels = np.array(components)
    for member in np.flatnonzero(np.equal(blocks, low_blocks)):
        if (labels == labels[0]).all():
            return
        has_shingle = np.zeros(len(vocabulary), bool)
        has_shingle[keys[starts[member] : starts[member] + sizes[member]]] = True
        overlap = np.add.reduceat(has_shingle[keys], starts, dtype=np.int64)
        matched_labels = np.unique(
            labels[overlap / (sizes + sizes[member] - overlap) >= near.threshold]
        )
        labels[np.isin(labels, matched_labels)] = matched_labels[0]
        yield from (
            (int(matched_labels[0]), int(label)) for label in matched_labels[1:]
        )


def _cluster_documents(
    near: NearDedupConfig, unique_docs: DataFrame, all_texts: DataFrame
) -> DataFrame:
    """Return the connected components (node, parent) of documents already deduplicated by shingle set."""
    bands = unique_docs.select("doc_id", explode("bands").alias("band"))
    pivots = (
        bands.groupBy("band")
        .agg(F.min("doc_id").alias("pivot"), count("*").alias("size"))
        .filter("size > 1")
    )
    members = join_lookup(
        bands, materialize(pivots.drop("size"), "buckets"), ["band"]
    ).filter("doc_id != pivot")
    members = materialize(members, "bucket-members")
    candidate_ids = members.select(
        explode(array("doc_id", "pivot")).alias("doc_id")
    ).distinct()
    texts = materialize(
        select_documents_by_id(all_texts, candidate_ids), "candidate-texts"
    )

    components = connected_components(_pivot_links(near, members, texts))
    tiles = _tiles(near, members, components, texts).join(texts.hint("merge"), "doc_id")
    tiles = tiles.select("band", "low", "high", "block", "component", "text")
    tile_links = map_groups(
        tiles,
        ["band", "low", "high"],
        [],
        partial(_link_tile, near),
        "node bigint, parent bigint",
    )
    return connected_components(components.unionByName(tile_links))


def find_near_duplicates(
    docs: DataFrame, near: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each document's doc_id, class_id (the lowest id in its cluster) and ``kept`` (whether the two are equal).

    Shingles are lowercase word n-grams, weighted by frequency. A text shorter than one shingle matches only texts
    with the same words; null and blank texts form one cluster. Rows with a null id are dropped, and rows with the
    same id are treated as one document. Texts are never truncated, an empty input produces no rows, and other
    columns are ignored.
    """
    texts = select_texts_with_id(docs)
    signatures = with_arrow_columns(
        texts,
        partial(_compute_signatures, near),
        "fingerprint binary, bands array<bigint>",
        col("text"),
    )
    signatures = materialize(signatures.drop("text"), "signatures")
    unique_docs = signatures.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), first("bands").alias("bands")
    )
    unique_docs = materialize(unique_docs, "distinct-signatures")
    components = _cluster_documents(near, unique_docs, texts).withColumnRenamed(
        "node", "doc_id"
    )
    clusters = unique_docs.join(components, "doc_id", "left").select(
        "fingerprint", coalesce("parent", "doc_id").alias("class_id")
    )
    labeled = join_lookup(
        signatures.select("doc_id", "fingerprint"),
        materialize(clusters, "classes"),
        ["fingerprint"],
    )
    doc_clusters = labeled.groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    return doc_clusters.withColumn("kept", col("doc_id") == col("class_id"))


def drop_near_duplicates(
    docs: DataFrame, near: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep the full row with the lowest id in each cluster. Duplicate rows and rows with a null id are dropped."""
    return select_documents_by_id(docs, find_near_duplicates(docs, near).filter("kept"))
