"""An inverted index with documents grouped by length, for BM25 ranking in integer arithmetic.

A document's score depends only on its term frequencies and its length normaliser m. Documents with equal m form a
stratum, within which a term's postings are grouped by frequency. Each index row therefore lists documents for which
a term contributes exactly the same score, so no document length lookup is needed.

A large stratum, such as many duplicates of one text, is hash-partitioned into segments of bounded size. Segments are
numbered consecutively across strata, so a search can distribute them round-robin.

Most postings list one or two documents, and Spark has overhead for every row and value that it writes or reads. A
segment's postings of equal frequency and length are therefore packed into bundles, where each entry of ``terms``
corresponds to ``width`` consecutive ``doc_ids``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    floor,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from staywatch.llm.storage import select_texts_with_id, materialize_at, materialize
from staywatch.llm.tasks import with_arrow_columns, map_tables
from staywatch.llm.words import split_terms
from staywatch.operators.lookups import join_lookup
from staywatch.operators.ordered import with_preceding_aggregates
from staywatch.sources.storage import Location

SEGMENT_KEYS = ("m", "segment")

_POSTINGS_SCHEMA = (
    "m bigint, segment bigint, term binary, tf bigint, doc_ids array<bigint>"
)
_BUNDLES_SCHEMA = "m bigint, segment bigint, tf bigint, width int, terms array<binary>, doc_ids array<bigint>"
_LENGTHS_SCHEMA = (
    "n bigint, documents bigint, m bigint, segments bigint, first_segment bigint"
)
_STRATA_PER_TASK = 1 << 16
# No more postings are added to a bundle once it has this many ids.
_BUNDLE_IDS = 64
# Spark decodes 4,096 rows per batch regardless of row size. Bundles hold many postings, so use a smaller batch.
BUNDLE_READER_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "128"}


def _corpus_totals(lengths_df: DataFrame) -> tuple[int, int]:
    n_documents, n_terms = lengths_df.agg(
        F.sum("documents"), F.sum(col("n") * col("documents"))
    ).first()
    return n_documents or 0, n_terms or 0


def _explode_bundles(bundles_df: DataFrame) -> DataFrame:
    """Explode bundles into one row per posting."""
    terms_df = bundles_df.select("*", posexplode("terms").alias("place", "term"))
    doc_ids = F.slice("doc_ids", col("place") * col("width") + 1, col("width"))
    return terms_df.select(*SEGMENT_KEYS, "term", "tf", doc_ids.alias("doc_ids"))


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index and its corpus statistics.

    ``postings`` has columns m, segment, term, tf and doc_ids. ``documents`` counts documents with at least one term,
    and ``terms`` counts all term occurrences.
    """

    postings: DataFrame
    documents: int
    terms: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> LexicalIndex:
        """Load the index that ``build_lexical_index`` wrote to ``path``."""
        lengths_df = spark.read.schema(_LENGTHS_SCHEMA).parquet(f"{path}/lengths")
        if Location(spark, f"{path}/postings").exists():
            # Legacy format, with one stored row per posting.
            return cls(
                spark.read.schema(_POSTINGS_SCHEMA).parquet(f"{path}/postings"),
                *_corpus_totals(lengths_df),
            )
        return cls(
            _explode_bundles(
                spark.read.schema(_BUNDLES_SCHEMA).parquet(f"{path}/bundles")
            ),
            *_corpus_totals(lengths_df),
        )


def _count_terms(texts: pa.Array) -> dict:
    return {"n": split_terms(texts).counts}


def _run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows equal in all ``columns``, followed by the last run's end offset."""
    changes = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(np.concatenate([[True], changes, [True]])).astype(np.int32)


def _build_postings(segment: pa.Table) -> pa.Table:
    """Build the bundled postings for one segment. Arrow's sort is stable, so each posting's ids stay sorted."""
    segment = segment.take(
        np.unique(segment["doc_id"].to_numpy(), return_index=True)[1]
    )
    tokens = split_terms(segment["text"].combine_chunks())
    encoded = tokens.strings.dictionary_encode()
    occurrences = (
        encoded.indices.to_numpy() * np.int64(len(segment)) + tokens.text_numbers
    )
    term_doc_pairs, tfs = np.unique(occurrences, return_counts=True)
    term_ids, doc_indices = np.divmod(term_doc_pairs, len(segment))

    by_tf = pc.sort_indices(tfs).to_numpy()
    posting_sizes = np.diff(_run_bounds(tfs[by_tf], term_ids[by_tf]))
    widths = np.repeat(posting_sizes, posting_sizes)
    by_width = pc.sort_indices(widths).to_numpy()
    order = by_tf[by_width]
    widths = widths[by_width]
    tfs = tfs[order]
    term_ids = term_ids[order]

    posting_offsets = _run_bounds(tfs, term_ids)
    posting_starts = posting_offsets[:-1]
    bundle_offsets = _run_bounds(
        widths[posting_starts], tfs[posting_starts], posting_starts // _BUNDLE_IDS
    )
    bundle_starts = posting_starts[bundle_offsets[:-1]]
    return pa.table(
        {
            **{
                name: pa.repeat(segment[name][0], len(bundle_starts))
                for name in SEGMENT_KEYS
            },
            "tf": tfs[bundle_starts],
            "width": widths[bundle_starts],
            "terms": pa.ListArray.from_arrays(
                bundle_offsets,
                encoded.dictionary.take(term_ids[posting_starts]).cast(pa.binary()),
            ),
            "doc_ids": pa.ListArray.from_arrays(
                posting_offsets[bundle_offsets],
                segment["doc_id"].to_numpy()[doc_indices[order]],
            ),
        }
    )


def _with_segments(lengths_df: DataFrame, segment_terms: int) -> DataFrame:
    """Add the segment count (``segments``) and first segment id (``first_segment``) of each length's stratum."""
    strata_df = lengths_df.groupBy("m").agg(
        ceil(F.sum(col("n") * col("documents")) / segment_terms).alias("segments")
    )
    chunk = floor(col("m") / _STRATA_PER_TASK)
    strata_df = with_preceding_aggregates(
        strata_df, [], chunk, ["m"], first_segment=(F.sum, col("segments"))
    )
    return lengths_df.join(
        strata_df.select("m", "segments", "first_segment").fillna(0), "m"
    )


def build_lexical_index(
    docs_df: DataFrame,
    path: str,
    length_percent: int = 90,
    segment_terms: int = 500_000,
) -> LexicalIndex:
    """Index every term of every text, writing to a new directory on shared storage. The texts are shuffled once.

    Texts are tokenised on non-alphanumeric ASCII characters, and A to Z are lowercased. In a corpus of N documents
    with L terms, a document with n terms has m = 100 - b + b * n * N // L, where b is ``length_percent``. A segment
    holds about ``segment_terms`` terms, which affects only performance.

    Null texts, texts without terms and rows with a null id are skipped. Empty input gives an empty index.
    Duplicate rows are indexed once. Other columns are ignored, regardless of their names.
    """
    counted_df = with_arrow_columns(
        select_texts_with_id(docs_df), _count_terms, "n bigint", col("text")
    ).filter("n > 0")
    lengths_df = (
        counted_df.select("doc_id", "n")
        .distinct()
        .groupBy("n")
        .agg(count("*").alias("documents"))
    )
    lengths_df = materialize(lengths_df, "document-lengths")
    n_documents, n_terms = _corpus_totals(lengths_df)
    scaled_length = col("n").cast("decimal(19)") * (length_percent * n_documents)
    lengths_df = lengths_df.withColumn(
        "m",
        100 - length_percent + call_function("div", scaled_length, lit(n_terms or 1)),
    )
    lengths_df = materialize_at(
        _with_segments(lengths_df, segment_terms), f"{path}/lengths"
    )

    segment = (col("first_segment") + pmod(xxhash64("doc_id"), col("segments"))).alias(
        "segment"
    )
    segmented_df = join_lookup(counted_df, lengths_df, ["n"]).select(
        "m", segment, "doc_id", "text"
    )
    bundles_df = materialize_at(
        map_tables(segmented_df, SEGMENT_KEYS, _build_postings, _BUNDLES_SCHEMA),
        f"{path}/bundles",
    )
    return LexicalIndex(_explode_bundles(bundles_df), n_documents, n_terms)
