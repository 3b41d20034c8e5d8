"""Tests for ranked lexical search. All texts are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from staywatch.llm import lexical_search
from staywatch.llm.lexical_index import LexicalIndex, build_lexical_index
from staywatch.llm.lexical_search import QueryBlock, Segment, search
from staywatch.llm.queries import benchmark_search
from staywatch.llm.reference_sql import BENCHMARK_SEARCH
from staywatch.llm.storage import read_corpus
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_same_as_sql,
    documents,
    random_words,
    extract_terms,
)
from tests.tables import collect_sorted_rows

QUERIES_SCHEMA = "item_id string, text string"


def brute_force_search(texts, queries):
    tf_by_doc = {
        doc_id: Counter(extract_terms(text))
        for doc_id, text in enumerate(texts)
        if extract_terms(text)
    }
    total_terms = sum(tf.total() for tf in tf_by_doc.values())
    doc_freqs = Counter(t for tf in tf_by_doc.values() for t in tf)
    query_terms = defaultdict(set)
    for item_id, text in queries:
        query_terms[item_id].update(extract_terms(text))

    def compute_score(tf, terms):
        length_norm = 10 + 90 * tf.total() * len(tf_by_doc) // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(tf_by_doc) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in terms
        }
        return sum(
            idf[term] * (10**9 * tf[term] // (1000 * tf[term] + 8 * length_norm))
            for term in terms
        )

    for item_id, terms in query_terms.items():
        top_docs = sorted(
            (-compute_score(tf, terms), doc_id) for doc_id, tf in tf_by_doc.items()
        )[:10]
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_docs, start=1)
            if neg_score
        )


@pytest.mark.parametrize(
    ("segment_terms", "options"),
    [(500_000, {}), (40, {"block_bytes": 600, "shard_terms": 900})],
)
def test_rankings_match_brute_force(spark, folder, segment_terms, options):
    rng = random.Random(3)
    texts = [
        " ".join(
            random_words(rng, rng.choice([1, 5, 6, 40, 300]), rng.choice([4, 60, 900]))
        )
        for _ in range(200)
    ]
    texts += ["w1 w2 Tie"] * 100 + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    queries = [
        (f"q{i}", " ".join(random_words(rng, rng.choice([1, 3, 30]), 100)))
        for i in range(15)
    ]
    queries += [
        ("ties", "TIE tie"),
        ("q1", "w3"),
        ("q1", "w3"),
        (None, "go"),
        ("absent", "nowhere"),
    ]
    queries += [(f"odd{i}", text) for i, text in enumerate(EDGE_CASE_TEXTS[:9])]
    index = build_lexical_index(
        documents(spark, texts), f"{folder}/index", segment_terms=segment_terms
    )
    result = search(index, spark.createDataFrame(queries, QUERIES_SCHEMA), **options)
    assert Counter(collect_sorted_rows(result)) == Counter(
        brute_force_search(texts, queries)
    )


def test_query_matches_reference_sql(spark, sample_dir):
    docs = read_corpus(spark, sample_dir)
    benchmark = read_corpus(spark, sample_dir, "benchmark")
    assert_same_as_sql(
        benchmark_search(spark, sample_dir), docs, BENCHMARK_SEARCH, benchmark=benchmark
    )


def test_reopened_index_has_postings_grouped_by_stratum_and_term_frequency(
    spark, folder
):
    texts = ["a a b", "A b a", "A b a", "a b b", "a " * 11, "lost", None, "?"]
    docs = documents(spark, texts, [1, 2, 2, 3, 4, None, 5, 6]).withColumns(
        {"n": lit("clash"), "m": lit(0)}
    )
    build_lexical_index(docs, f"{folder}/index")
    index = LexicalIndex.open(spark, f"{folder}/index")
    assert (index.documents, index.terms) == (4, 20)
    assert collect_sorted_rows(index.postings, "m", "term", "tf", "doc_ids") == [
        (64, b"a", 1, [3]),
        (64, b"a", 2, [1, 2]),
        (64, b"b", 1, [1, 2]),
        (64, b"b", 2, [3]),
        (208, b"a", 11, [4]),
    ]


def test_short_posting_lists_are_packed_into_size_bounded_rows(spark, folder):
    texts = [
        " ".join(f"w{doc_id}x{position}" for position in range(100))
        for doc_id in range(50)
    ]
    index = build_lexical_index(documents(spark, texts), f"{folder}/index")
    stored_postings = spark.read.parquet(*index.postings.inputFiles())
    assert index.postings.count() == 5000
    assert (
        stored_postings.count() < 250
        and stored_postings.agg(F.max(size("doc_ids"))).first()[0] <= 128
    )


def test_search_lowers_and_restores_parquet_reader_batch_size(
    spark, folder, monkeypatch
):
    conf_key = "spark.sql.parquet.columnarReaderBatchSize"
    batch_sizes = []

    def parquet_spy(writer, path, write=DataFrameWriter.parquet):
        if "query-postings" in path:
            batch_sizes.append(int(spark.conf.get(conf_key)))
        write(writer, path)

    index = build_lexical_index(documents(spark, ["a b", "b"]), f"{folder}/index")
    original_value = spark.conf.get(conf_key)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    assert collect_sorted_rows(
        search(index, spark.createDataFrame([("q", "a")], QUERIES_SCHEMA)), "doc_id"
    ) == [(0,)]
    assert batch_sizes == [128] and spark.conf.get(conf_key) == original_value


def test_index_stores_each_posting_once_for_edge_case_and_duplicate_rows(spark, folder):
    rng = random.Random(7)
    texts = (
        [" ".join(random_words(rng, 60, rng.choice([4, 60, 900]))) for _ in range(150)]
        + EDGE_CASE_TEXTS
        + [None, "", "?"]
    )
    ids = list(range(len(texts)))
    docs = documents(spark, [*texts, *texts[::3], "no id"], [*ids, *ids[::3], None])
    postings = collect_sorted_rows(
        build_lexical_index(docs, f"{folder}/index").postings
    )
    actual = [
        (doc_id, term.decode(), tf)
        for _, _, term, tf, doc_ids in postings
        for doc_id in doc_ids
    ]
    expected = [
        (doc_id, *term_count)
        for doc_id, text in enumerate(texts)
        for term_count in Counter(extract_terms(text)).items()
    ]
    assert sorted(actual) == sorted(expected)
    assert len({posting[:-1] for posting in postings}) == len(postings)
    assert all(doc_ids == sorted(doc_ids) for *_, doc_ids in postings)


def test_opens_legacy_index_with_one_row_per_posting_list(spark, folder):
    index = build_lexical_index(documents(spark, ["a a b", "a b c"]), f"{folder}/index")
    index.postings.write.parquet(f"{folder}/older/postings")
    spark.read.parquet(f"{folder}/index/lengths").write.parquet(
        f"{folder}/older/lengths"
    )
    assert collect_sorted_rows(
        LexicalIndex.open(spark, f"{folder}/older").postings
    ) == collect_sorted_rows(index.postings)


def test_splits_large_stratum_into_segments_and_fully_indexes_long_text(spark, folder):
    texts = ["same old text"] * 3000 + ["pad " * 700_000 + "needle"]
    index = build_lexical_index(
        documents(spark, texts), f"{folder}/index", segment_terms=300
    )
    assert index.postings.agg(F.max(size("doc_ids"))).first()[0] < 200
    queries = [("end", "needle"), ("copies", "old"), ("long", texts[-1])]
    assert collect_sorted_rows(
        search(index, spark.createDataFrame(queries, QUERIES_SCHEMA))
    ) == sorted(brute_force_search(texts, queries))


def test_segment_ids_are_sequential_across_strata(spark, folder):
    texts = ["a"] * 90 + ["a b"] * 150 + ["a b c"] * 20
    index = build_lexical_index(
        documents(spark, texts), f"{folder}/index", segment_terms=100
    )
    assert [
        segment
        for _, segment in collect_sorted_rows(
            index.postings.select("m", "segment").distinct()
        )
    ] == [0, 1, 2, 3, 4]


def test_scans_strata_by_descending_upper_bound_and_stops_below_top_k_threshold(
    monkeypatch,
):
    scored_doc_ids = []

    def scores_spy(segment, terms, scores=Segment.scores):
        scored_doc_ids.append(segment.doc_ids.tolist())
        return scores(segment, terms)

    monkeypatch.setattr(Segment, "scores", scores_spy)
    rows = [
        (10, 0, 4, [1]),
        (20, 0, 9, [7]),
        (20, 0, 2, [6]),
        (30, 0, 3, [8]),
        (30, 1, 5, [9]),
        (40, 1, 5, [2]),
    ]
    shard = pa.table(
        [*zip(*rows), [0] * len(rows)], ["m", "term_no", "impact", "doc_ids", "segment"]
    )
    result = QueryBlock(pa.table({"item_id": [0], "text": ["x y"]})).search(
        shard, places=2
    )
    assert result.to_pydict() == {"item_id": [0, 0], "doc_id": [7, 2], "score": [9, 5]}
    assert scored_doc_ids == [[6, 7], [8, 9], [2]]


def test_later_rounds_return_only_candidates_above_top_k_threshold(
    spark, folder, monkeypatch
):
    row_counts = []

    def map_tables_spy(*args, map_tables=lexical_search.map_tables):
        candidates = map_tables(*args)
        row_counts.append(candidates.count())
        return candidates

    monkeypatch.setattr(lexical_search, "map_tables", map_tables_spy)
    rng = random.Random(5)
    texts = (
        [" ".join(random_words(rng, rng.randrange(5, 12), 30)) for _ in range(2000)]
        + ["one tie"] * 1000
        + ["rare"] * 7
    )
    rng.shuffle(texts)
    queries = [(f"q{i}", " ".join(random_words(rng, 6, 30))) for i in range(8)]
    queries += [("ties", "tie"), (None, "w1"), ("few", "rare"), ("absent", "nowhere")]
    index = build_lexical_index(
        documents(spark, texts), f"{folder}/index", segment_terms=50
    )
    result = search(
        index,
        spark.createDataFrame(queries, QUERIES_SCHEMA),
        shard_terms=index.terms // 100,
    )
    assert Counter(collect_sorted_rows(result)) == Counter(
        brute_force_search(texts, queries)
    )
    # Without a shared top-k threshold, the 100 shards would return up to 1,000 rows per query.
    assert len(row_counts) == 3 and sum(row_counts) < 200 * len(queries)


@pytest.mark.parametrize("shard_terms", [1, 100])
def test_empty_tables(spark, folder, shard_terms):
    docs = documents(spark, ["a b " * 5])
    queries = spark.createDataFrame([("q", "a")], QUERIES_SCHEMA)
    assert (
        search(build_lexical_index(docs.limit(0), f"{folder}/empty"), queries).collect()
        == []
    )
    assert search(
        build_lexical_index(docs, f"{folder}/index"),
        queries.limit(0),
        shard_terms=shard_terms,
    ).isEmpty()
