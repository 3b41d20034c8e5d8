"""Tests for benchmark contamination detection. All texts are synthetic."""

from __future__ import annotations

import random
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from staywatch.llm.decontamination import drop_contaminated, find_contamination
from staywatch.llm.phrase_automaton import PhraseAutomaton
from staywatch.llm.queries import benchmark_overlap
from staywatch.llm.reference_sql import BENCHMARK_OVERLAP
from staywatch.llm.storage import read_corpus, collect_text_batches
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TERM_PATTERN,
    assert_same_as_sql,
    collect_by_doc_id,
    documents,
    random_words,
    extract_terms,
)
from tests.tables import collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=6), max_size=8),
    st.randoms(use_true_random=True),
)
def test_automaton_finds_all_phrase_matches_at_each_position(phrases, rng):
    symbols = np.array(sum(phrases, []), int)
    lengths = np.array([*map(len, phrases)], int)
    automaton = PhraseAutomaton(symbols, np.cumsum(lengths) - lengths, lengths)
    text = rng.choices([-1, *symbols], k=rng.choice([0, 127, 128, 300]))
    for end, state in enumerate(
        automaton.longest_endings(np.array(text, int)), start=1
    ):
        matched_ids = [
            phrase_id
            for phrase_id, phrase in enumerate(phrases)
            if text[:end][-len(phrase) :] == phrase
        ]
        assert automaton.depth[state] == lengths[matched_ids].max(initial=0)
        assert not matched_ids or set(
            automaton.with_shorter_endings(np.array([state]))
        ) == set(automaton.final[matched_ids])


def brute_force_contamination(text, items, window):
    words = extract_terms(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = extract_terms(item_text)
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    runs = groupby(
        enumerate(re.finditer(TERM_PATTERN, text or "")),
        lambda word: word[0] in hit_positions,
    )
    spans = [
        (run[0][1].start(), run[-1][1].end())
        for run in (list(run) for is_hit, run in runs if is_hit)
    ]
    return len(words), len(hit_positions), spans, sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    ("window", "vocabulary", "automaton_bytes"), [(10, 5000, 1 << 20), (3, 6, 500)]
)
def test_single_and_multi_pass_results_match_brute_force(
    spark, window, vocabulary, automaton_bytes
):
    rng = random.Random(window)
    items = [
        (item_id, random_words(rng, rng.choice([1, 2, 9, 10, 11, 30]), vocabulary))
        for item_id in range(14)
    ]
    items += [
        (100, items[5][1][1:]),
        (5, random_words(rng, 12)),
        (None, random_words(rng, 12)),
        items[0],
    ]
    texts = []
    for _ in range(80):
        excerpts = [
            rng.choice(items)[1][rng.randrange(3) :] for _ in range(rng.randrange(3))
        ]
        words = [
            word
            for excerpt in excerpts
            for word in [*rng.choices(["é😀", "É"], k=rng.randrange(2)), *excerpt]
        ]
        texts.append(
            "".join(
                rng.choice([word, word.upper()]) + rng.choice([" ", ",\n", "_", "\0"])
                for word in words
            )
        )
    items = [(item_id, " ".join(words)) for item_id, words in items]
    items += [(200, None), (201, "?!"), (202, "é😀 É"), (203, "straße"), (204, "οδος")]
    texts += EDGE_CASE_TEXTS
    docs = documents(spark, texts).withColumns(
        {"hit_spans": lit("clash"), "item_ids": lit(1), "a.b": lit(2)}
    )
    result = find_contamination(
        docs,
        spark.createDataFrame(items, ITEMS_SCHEMA),
        ["text"],
        window,
        automaton_bytes,
    )
    assert collect_by_doc_id(result, "n_words", "n_hit", "hit_spans", "item_ids") == {
        doc_id: brute_force_contamination(text, items, window)
        for doc_id, text in enumerate(texts)
    }


def test_query_matches_reference_sql_without_shuffle(spark, sample_dir):
    result = benchmark_overlap(spark, sample_dir)
    benchmark = read_corpus(spark, sample_dir, "benchmark")
    assert_same_as_sql(
        result, read_corpus(spark, sample_dir), BENCHMARK_OVERLAP, benchmark=benchmark
    )
    assert 0 < result.filter("contaminated").count() < 200
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()


def test_matches_benchmark_columns_separately_and_in_long_text(spark):
    benchmark = spark.createDataFrame(
        [("q1", "What is red?", "A rose")], ["item_id", "question", "answer"]
    )
    texts = [
        "what is",
        "red",
        "red a",
        "é " * 900_000 + "A ROSE!",
        "What is RED",
        "What is RED",
    ]
    docs = documents(spark, texts, [0, 1, 2, 3, None, None]).withColumn(
        "n_hit", lit("own")
    )
    contaminated_docs = find_contamination(
        docs, benchmark, ["question", "answer"]
    ).filter("n_hit > 0")
    assert collect_sorted_rows(contaminated_docs, "hit_spans", "item_ids") == [
        ([(0, 11)], ["q1"])
    ] * 2 + [([(1_800_000, 1_800_006)], ["q1"])]
    for threshold, expected_ids in [(0.0, [0, 1, 2]), (0.5, [0, 1, 2, 3])]:
        clean_docs = drop_contaminated(
            docs, benchmark, threshold, text_columns=["question", "answer"]
        )
        assert collect_sorted_rows(clean_docs, "doc_id", "n_hit") == [
            (doc_id, "own") for doc_id in expected_ids
        ]


def test_empty_tables(spark):
    docs = documents(spark, ["a b"])
    benchmark = spark.createDataFrame([(1, "a b")], ITEMS_SCHEMA)
    assert collect_by_doc_id(
        find_contamination(docs, benchmark.limit(0)), "n_words", "n_hit", "item_ids"
    ) == {0: (2, 0, [])}
    assert find_contamination(docs.limit(0), benchmark).collect() == []


def test_text_batches_are_size_bounded_and_preserve_all_rows(spark):
    rows = [(item_id, "é" * (item_id % 50)) for item_id in range(200)] + [
        (-1, "x" * 20_000)
    ]
    batches = list(
        collect_text_batches(spark.createDataFrame(rows, ITEMS_SCHEMA), 4000)
    )
    assert sorted(
        tuple(row.values()) for batch in batches for row in batch.to_pylist()
    ) == sorted(rows)
    sizes_by_batch = [
        sorted(len(text.encode()) for text in batch["text"].to_pylist())
        for batch in batches
    ]
    assert all(sizes and sum(sizes[:-1]) <= 4000 for sizes in sizes_by_batch)
