from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from staywatch.llm import substring_dedup
from staywatch.llm.queries import repeated_passages
from staywatch.llm.reference_sql import REPEATED_PASSAGES
from staywatch.llm.storage import read_corpus
from staywatch.llm.substring_dedup import remove_repeated_passages, shard_salt_counts
from staywatch.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_same_as_sql,
    collect_by_doc_id,
    documents,
    random_words,
    split_words,
)

SHORT_TEXTS = st.text("abc", max_size=14)


@given(st.lists(SHORT_TEXTS, max_size=4), SHORT_TEXTS)
def test_automaton_finds_longest_match_at_each_position(references, text):
    def get_longest_match_length(end, candidates):
        return max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in candidate for candidate in ["", *candidates])
        )

    automaton = SuffixAutomaton()
    ends = range(1, len(text) + 1)
    for reference in references:
        automaton.add(reference)
    assert automaton.matching_statistics(text) == [
        get_longest_match_length(end, references) for end in ends
    ]
    assert automaton.add(text) == [
        get_longest_match_length(end, [*references, text[: end - 1]]) for end in ends
    ]


def brute_force_substring_dedup(texts, window):
    seen_ngrams, expected = set(), {}
    for doc_id, text in enumerate(texts):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        kept_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        expected[doc_id] = (len(words), len(removed_positions), kept_text)
    return expected


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_as_sql(
        repeated_passages(spark, sample_dir),
        read_corpus(spark, sample_dir),
        REPEATED_PASSAGES,
    )


@pytest.mark.parametrize(
    ("window", "anchor_words", "vocabulary", "broadcast_words"),
    [(20, 8, 5000, 0), (9, 2, 3, 150), (4, 8, 6, 9000)],
)
def test_substring_dedup_matches_brute_force(
    spark, window, anchor_words, vocabulary, broadcast_words
):
    rng = random.Random(window)
    texts = [random_words(rng, 90, vocabulary)]
    for _ in range(60):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        copied_words = source[
            start : start + rng.choice([window - 1, window, window + 1, 70])
        ]
        texts.append(
            random_words(rng, rng.randrange(1, 25), vocabulary)
            + copied_words * rng.choice([1, 1, 2])
        )
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(words) for words in rng.sample(texts, len(texts))),
        *EDGE_CASE_TEXTS,
    ]
    deduped_docs = remove_repeated_passages(
        documents(spark, texts), window, anchor_words, 10, broadcast_words
    )
    assert collect_by_doc_id(
        deduped_docs, "n_words", "n_removed", "kept_text"
    ) == brute_force_substring_dedup(texts, window)


def test_reports_spans_with_duplicate_rows_and_null_ids(spark):
    docs = documents(
        spark, ["a b c d", "a b c d", "x\ta b c d y b c d", "x y z"], [-1, -1, 4, None]
    )
    assert collect_by_doc_id(
        remove_repeated_passages(docs, window=3), "spans", "kept_text"
    ) == {
        -1: ([], "a b c d"),
        4: ([(1, 5), (6, 9)], "x y"),
    }


def test_salt_count_scales_with_load_but_only_with_sqrt_of_long_document_copies(spark):
    rare_anchors = [(1, 2)] * 50
    short_doc_anchors = [(2, 10_000)] * 4
    long_doc_anchors = [(3, 10_000)] * 3000
    repeated_anchors = spark.createDataFrame(
        [*rare_anchors, *short_doc_anchors, *long_doc_anchors],
        "shard bigint, uses bigint",
    )
    assert dict(shard_salt_counts(repeated_anchors, lane_anchors=20_000).collect()) == {
        1: 1,
        2: 2,
        3: 100,
    }


def test_second_broadcast_round_finds_duplicates_masked_by_edited_versions(
    spark, monkeypatch
):
    automata_by_round = []

    def busiest_automata_spy(*args, busiest_automata=substring_dedup._busiest_automata):
        automata_by_round.append(busiest_automata(*args))
        return automata_by_round[-1]

    monkeypatch.setattr(substring_dedup, "_busiest_automata", busiest_automata_spy)
    passage = random_words(random.Random(1), 200)
    long_passage = random_words(random.Random(2), 2000)
    edited_versions = [
        [
            "edit" if position % 19 == offset else word
            for position, word in enumerate(passage)
        ]
        for offset in (0, 9)
    ]
    texts = [
        " ".join(words)
        for words in (*edited_versions, *[passage] * 300, *[long_passage] * 40)
    ]
    deduped_docs = remove_repeated_passages(
        documents(spark, texts), broadcast_words=1500
    )
    assert collect_by_doc_id(
        deduped_docs, "n_words", "n_removed", "kept_text"
    ) == brute_force_substring_dedup(texts, 20)
    first_round, second_round = automata_by_round
    assert {0, 1} <= set(first_round) <= {0, 1, 2} and set(second_round) == {2}
