"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the
last preserve the input columns, regardless of their names. Empty input produces empty output, and texts are never
truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from staywatch.llm.bpe import encode_documents
from staywatch.llm.exact_dedup import drop_exact_duplicates
from staywatch.llm.language import fit_language_model, filter_by_language_score
from staywatch.llm.mixing import cycling_weights, mix_documents
from staywatch.llm.near_dedup import drop_near_duplicates
from staywatch.llm.queries import ENCODING_VOCABULARY, SOURCE_WEIGHTS
from staywatch.llm.storage import read_corpus, materialize
from staywatch.llm.vocabulary import tokenizer_file


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the input's ``lang`` column.

    Texts that are null, contain no letters or score poorly in every language are dropped. Rows with a null ``lang``
    are scored like any other, and duplicate rows are either all kept or all dropped.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the highest id.

    Null text is treated as empty. Duplicate rows and rows with a null id are dropped.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the lowest id in each group.

    Blank and null texts form a single group. Duplicate rows and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents, up to three times each, to match source weights that cycle through 1, 2, 3.

    The null source is ordered last. Documents with no words or a null id are dropped, and duplicate rows are
    counted separately.
    """
    return mix_documents(docs, cycling_weights(docs, SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids with their count and digest for every row, including duplicates. Null text has no tokens."""
    encoded = encode_documents(docs, tokenizer_file(ENCODING_VOCABULARY))
    digest = sha2("token_ids", 256).alias("ids_sha256")
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", digest)


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
