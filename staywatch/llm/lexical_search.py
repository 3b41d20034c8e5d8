"""Exact top-k retrieval for batches of queries over a length-stratified inverted index.

A term's impact is computed once per term frequency in a segment, rather than once per document. The sum of the
maximum impacts of a query's terms is an upper bound on every score in that segment. Each task processes a shard of
segments from all strata in descending order of upper bound, and stops at the first that cannot reach the query's top k.

Shards are searched in rounds that grow eightfold. Each query's current k-th result is its threshold for the next
round: a shard prunes segments below it and returns only documents that outrank it. The number of rows to merge
therefore grows with the number of rounds instead of the number of shards, without changing the result.

Queries are broadcast in blocks of bounded size. The postings for a block's terms are shuffled once, regardless of how
many queries share a term, and the postings of a frequent term are spread across all shards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_set,
    concat_ws,
    desc,
    floor,
    ln,
    row_number,
    size,
)

from staywatch.llm.lexical_index import BUNDLE_READER_CONF, SEGMENT_KEYS, LexicalIndex
from staywatch.llm.storage import materialize, collect_text_batches
from staywatch.llm.tasks import map_tables
from staywatch.llm.words import concat_ranges, split_terms, segment_sums
from staywatch.session import settings, shuffle_partitions
from staywatch.sources.storage import new_work_folder_path

ROUND_GROWTH_FACTOR = 8


class TopKThreshold(NamedTuple):
    """The cutoff for entering the top k: a minimum score, and the highest doc_id allowed on a tie."""

    score: int = 1
    doc_id: int = np.iinfo(np.int64).max


class Segment:
    """The postings (term_no, impact, doc_ids) of one segment, sorted by term and then by descending impact."""

    def __init__(self, rows: pa.Table) -> None:
        posting_lists = rows["doc_ids"].combine_chunks()
        impacts = rows["impact"].to_numpy()
        sizes = posting_lists.value_lengths().to_numpy()
        self.terms, term_starts = np.unique(
            rows["term_no"].to_numpy(), return_index=True
        )
        self.highest = impacts[term_starts]
        self.doc_ids, self._documents = np.unique(
            posting_lists.flatten().to_numpy(), return_inverse=True
        )
        self._impacts = np.repeat(impacts, sizes)
        self._sizes = np.add.reduceat(sizes, term_starts)
        self._starts = np.cumsum(self._sizes) - self._sizes

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Sum the impacts of the given distinct terms for each document in ``doc_ids``."""
        term_indices = np.searchsorted(self.terms, terms)
        term_indices = term_indices[self.terms.take(term_indices, mode="clip") == terms]
        sizes = self._sizes[term_indices]
        postings = np.repeat(self._starts[term_indices], sizes) + concat_ranges(sizes)
        scores = np.zeros(len(self.doc_ids), np.int64)
        np.add.at(scores, self._documents[postings], self._impacts[postings])
        return scores


def top_k_documents(
    segments: Sequence[Segment],
    upper_bounds: np.ndarray,
    terms: np.ndarray,
    threshold: TopKThreshold,
    places: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top-k ids and scores. Segments whose bound ties the threshold are scored, since lower ids win ties."""
    doc_ids = scores = np.zeros(0, np.int64)
    for i in np.argsort(-upper_bounds):
        if upper_bounds[i] < threshold.score:
            break
        candidate_ids = segments[i].doc_ids
        candidate_scores = segments[i].scores(terms)
        if len(
            hits := np.flatnonzero(
                candidate_scores >= threshold.score + (candidate_ids > threshold.doc_id)
            )
        ):
            doc_ids = np.append(doc_ids, candidate_ids[hits])
            scores = np.append(scores, candidate_scores[hits])
            top_k = np.lexsort((doc_ids, -scores))[:places]
            doc_ids, scores = doc_ids[top_k], scores[top_k]
            threshold = (
                TopKThreshold(scores[-1], doc_ids[-1])
                if len(top_k) == places
                else threshold
            )
    return doc_ids, scores


class QueryBlock:
    """A batch of queries, each encoded as the distinct indices of its terms in the block's ``vocabulary``."""

    def __init__(self, queries: pa.Table) -> None:
        tokens = split_terms(queries["text"].combine_chunks())
        encoded = tokens.strings.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self._item_ids = queries["item_id"].combine_chunks()
        stride = max(len(self.vocabulary), 1)
        query_indices, self._terms = np.divmod(
            np.unique(tokens.text_numbers * stride + encoded.indices.to_numpy()), stride
        )
        self._offsets = np.searchsorted(query_indices, np.arange(len(queries) + 1))

    def _bounds(self, segment: Segment) -> np.ndarray:
        max_impacts = np.zeros(len(self.vocabulary), np.int64)
        max_impacts[segment.terms] = segment.highest
        return segment_sums(max_impacts[self._terms], self._offsets)

    def floors(self, kth_results: pa.Table) -> list[TopKThreshold]:
        """Return each query's threshold from its k-th result (item_id, doc_id, score), or the default if it has none."""
        rows = pc.index_in(
            self._item_ids, kth_results["item_id"].combine_chunks(), skip_nulls=False
        )
        scores, doc_ids = (
            kth_results[name].take(rows).to_pylist() for name in TopKThreshold._fields
        )
        return [
            TopKThreshold() if score is None else TopKThreshold(score, doc_id)
            for score, doc_id in zip(scores, doc_ids)
        ]

    def search(
        self,
        shard: pa.Table,
        places: int,
        floors: Sequence[TopKThreshold] | None = None,
    ) -> pa.Table:
        """Return item_id, doc_id and score for each query's top-k documents in one shard that meet its threshold."""
        shard = shard.sort_by(
            [
                *((name, "ascending") for name in (*SEGMENT_KEYS, "term_no")),
                ("impact", "descending"),
            ]
        )
        key_changed = np.any(
            [np.diff(shard[name].to_numpy()) for name in SEGMENT_KEYS], axis=0
        )
        offsets = [0, *(np.flatnonzero(key_changed) + 1), len(shard)]
        segments = [
            Segment(shard[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        bounds = np.column_stack([*map(self._bounds, segments)])
        terms = np.split(self._terms, self._offsets[1:-1])
        queries = zip(bounds, terms, floors or [TopKThreshold()] * len(terms))
        doc_ids, scores = zip(
            *(top_k_documents(segments, *query, places) for query in queries)
        )
        query_indices = np.repeat(np.arange(len(scores)), [*map(len, scores)])
        columns = [
            self._item_ids.take(query_indices),
            np.concatenate(doc_ids),
            np.concatenate(scores),
        ]
        return pa.table(columns, ["item_id", "doc_id", "score"])


def round_boundaries(n_shards: int) -> list[int]:
    """Return the cumulative number of shards searched after each round."""
    return (
        [*round_boundaries(math.ceil(n_shards / ROUND_GROWTH_FACTOR)), n_shards]
        if n_shards > ROUND_GROWTH_FACTOR
        else [n_shards]
    )


def _impacts(
    index: LexicalIndex, vocabulary: pa.Array, saturation_tenths: int, n_shards: int
) -> DataFrame:
    """Return the postings for ``vocabulary`` with their search round (``wave``), ``shard`` and ``impact``.

    Both broadcast tables have at most one row per term.
    """
    spark = index.postings.sparkSession
    terms = pa.table(
        {
            "term": vocabulary.cast(pa.binary()),
            "term_no": np.arange(len(vocabulary), dtype=np.int32),
        }
    )
    shard = col("segment") % n_shards
    round_no = sum((shard >= end).cast("int") for end in round_boundaries(n_shards))
    matched = index.postings.join(broadcast(spark.createDataFrame(terms)), "term").drop(
        "term"
    )
    matched = matched.withColumns({"shard": shard, "wave": round_no})
    path = new_work_folder_path(spark, "query-postings")
    with settings(spark, BUNDLE_READER_CONF):
        matched.write.partitionBy("wave").parquet(path)
    postings = spark.read.schema(matched.schema).parquet(path)

    idf_ratio = (2 * index.documents + 2) / (2 * F.sum(size("doc_ids")) + 1)
    weights = materialize(
        postings.groupBy("term_no").agg(floor(1000 * ln(idf_ratio)).alias("weight")),
        "term-weights",
    )
    tf = col("tf")
    saturated_tf = call_function(
        "div", 10**9 * tf, 1000 * tf + saturation_tenths * col("m")
    )
    impact = (col("weight") * saturated_tf).alias("impact")
    weighted = postings.join(broadcast(weights), "term_no")
    return weighted.select("wave", "shard", *SEGMENT_KEYS, "term_no", impact, "doc_ids")


def _search_shard(
    block: Broadcast, floors: Broadcast, places: int, shard: pa.Table
) -> pa.Table:
    return block.value.search(shard, places, floors.value)


def _search_block(
    impacts: DataFrame, block: QueryBlock, n_shards: int, places: int, id_type: str
) -> DataFrame:
    """Return the ranked results for a query block. Between rounds, the driver collects at most one row per query."""
    sc = impacts.sparkSession.sparkContext
    schema = f"item_id {id_type}, doc_id bigint, score bigint"
    rank = (
        row_number()
        .over(Window.partitionBy("item_id").orderBy(desc("score"), "doc_id"))
        .alias("rank")
    )
    block_bc, top_k = sc.broadcast(block), None
    for round_no, (start, end) in enumerate(pairwise([0, *round_boundaries(n_shards)])):
        thresholds_bc = sc.broadcast(
            block.floors(top_k.filter(col("rank") == places).toArrow())
            if round_no
            else None
        )
        postings = impacts.filter(col("wave") == round_no).drop("wave")
        hits = map_tables(
            postings,
            ["shard"],
            partial(_search_shard, block_bc, thresholds_bc, places),
            schema,
            end - start,
        )
        ranked = (hits.union(top_k.drop("rank")) if round_no else hits).select(
            "item_id", rank, "doc_id", "score"
        )
        top_k = materialize(ranked.filter(col("rank") <= places), "search-results")
        thresholds_bc.destroy()
    block_bc.destroy()
    return top_k


def search(
    index: LexicalIndex,
    queries: DataFrame,
    places: int = 10,
    saturation_tenths: int = 8,
    block_bytes: int = 1 << 20,
    shard_terms: int = 8_000_000,
) -> DataFrame:
    """Return item_id, rank, doc_id and score for each query's top ``places`` documents with a positive score.

    ``queries`` has the columns item_id and text. A term that occurs in df of N documents has the IDF weight
    floor(1000 ln((2N + 2) / (2df + 1))). Each distinct query term contributes its weight times
    10**9 * tf // (1000 * tf + ``saturation_tenths`` * m). Ties are broken by ascending doc_id.
    ``block_bytes`` (query text) and ``shard_terms`` (corpus terms) limit task memory and affect only performance.

    Rows with the same id, including null, are merged into one query with all their terms. Texts are never truncated.
    A null text, an empty input or an empty index produces no rows. Other columns are ignored.
    """
    spark = queries.sparkSession
    id_type = queries.schema["item_id"].dataType.simpleString()
    n_shards = max(shuffle_partitions(spark), math.ceil(index.terms / shard_terms))
    merged = queries.groupBy("item_id").agg(
        concat_ws(" ", collect_set("text")).alias("text")
    )
    results = []
    for block in map(QueryBlock, collect_text_batches(merged, block_bytes)):
        impacts = _impacts(index, block.vocabulary, saturation_tenths, n_shards)
        results.append(_search_block(impacts, block, n_shards, places, id_type))
    return reduce(DataFrame.union, results)
