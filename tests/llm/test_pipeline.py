"""End-to-end pipeline tests, plus per-operator tests on empty tables, edge-case rows and a very long text."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, upper

import corpus_pipeline
from staywatch.llm import queries
from staywatch.llm.storage import read_corpus, materialize
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, random_words

CONFLICTING_COLUMNS = [
    "score",
    "kept",
    "key",
    "row",
    "copies",
    "size",
    "lane",
    "class_id",
    "n_tokens",
    "_salt",
    "meta.url",
    "a`b",
]
DOCUMENT_QUERIES = [
    queries.near_duplicate_groups,
    queries.exact_duplicate_groups,
    queries.source_mix,
    queries.document_languages,
    queries.quality_scores,
    queries.repeated_passages,
    queries.repetition_report,
    queries.token_digests,
    queries.document_token_counts,
]


def write_corpus(spark, corpus_dir, rows):
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS}
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    docs.select("doc_id", (col("doc_id") % 2).alias("quality")).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(random_words(random.Random(1), 450_000)),
    ]
    rows = [
        (n, text, ["en", None][n % 2], ["a", "b", None][n % 3], None)
        for n, text in enumerate(texts)
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("odd-corpus"), rows)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.mark.parametrize("query", DOCUMENT_QUERIES)
def test_query_returns_one_row_per_document_without_nulls(
    spark, odd_corpus, empty_corpus, query
):
    rows = query(spark, odd_corpus).drop("source").collect()
    assert sorted(row.doc_id for row in rows) == list(
        range(2 * len(EDGE_CASE_TEXTS) + 1)
    )
    assert not any(None in row for row in rows)
    assert query(spark, empty_corpus).collect() == []


def test_each_stage_transforms_previous_stage_output(spark, odd_corpus):
    docs = read_corpus(spark, odd_corpus)
    near_duplicate_doc = docs.filter("doc_id = 8").withColumns(
        {"doc_id": lit(50), "text": upper("text")}
    )
    null_id_doc = docs.filter("doc_id = 3").withColumns(
        {"doc_id": lit(None), "text": lit("no id")}
    )
    docs = (
        docs.union(near_duplicate_doc)
        .union(null_id_doc)
        .union(docs.filter("doc_id = 21"))
    )
    columns, id_counts_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, odd_corpus), name)
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    language_filtered, exact_deduped, near_deduped, mixed, encoded = id_counts_by_stage
    assert set(range(27)) - set(language_filtered) == {
        0,
        1,
        2,
        4,
        7,
        13,
        14,
        15,
        17,
        20,
    }
    assert exact_deduped == Counter([16, 18, 19, 21, 22, 23, 24, 25, 26, 50])
    assert exact_deduped - near_deduped == Counter([50])
    assert (
        set(mixed) <= set(near_deduped)
        and max(mixed.values()) == 3
        and encoded == mixed
    )


def test_pipeline_runs_on_sample_and_empty_tables(spark, sample_dir, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
    rows = corpus_pipeline.run(spark, sample_dir).collect()
    assert 500 < len({row.doc_id for row in rows}) < 950
    assert all(len(row.token_ids) == 4 * row.n_tokens > 0 for row in rows)
