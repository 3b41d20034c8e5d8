"""Tests for language identification, the quality model and the repetition rules."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from staywatch.llm import queries
from staywatch.llm.language import (
    TextChunks,
    PhraseCounter,
    build_reference,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    normalize_texts,
)
from staywatch.llm.quality_model import (
    extract_features,
    fit_quality_model,
    score_quality,
)
from staywatch.llm.reference_sql import BASE_REPETITION_MEASURES
from staywatch.llm.repetition import apply_repetition_rules
from staywatch.llm.storage import read_corpus
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_same_as_sql,
    collect_by_doc_id,
    documents,
    random_words,
    split_words,
)
from tests.tables import collect_sorted_rows


def greedy_parse_phrases(text, reference):
    phrase_count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


def normalize_letters(text):
    return re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode())


def test_chunked_phrase_counts_match_unchunked_greedy_parse():
    """Cover cases that defeat speculative parsing: long reference matches and periodic texts that never realign."""
    rng = random.Random(6)
    excerpt = "".join(rng.choices("abé", k=1500))
    reference = (excerpt + " xxxxxxx").encode()
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("aAbé, z", k=size)) for size in (1, 511, 512, 513, 9000)),
    ]
    data, offsets = normalize_texts(
        pa.array(
            [*texts, excerpt, excerpt * 2, "z" + excerpt[:700], "x" * 512, "x" * 1025]
        )
    )
    expected = [
        greedy_parse_phrases(bytes(data[start:end]), reference)
        for start, end in zip(offsets, offsets[1:])
    ]
    assert (
        PhraseCounter.of(reference).count(TextChunks(data, offsets)).tolist()
        == expected
    )
    assert expected[-5:] == [1, 2, 2, 74, 147]


def test_language_predictions_match_brute_force_parse(spark, sample_dir):
    docs_df = read_corpus(spark, sample_dir).filter("n_chars < 900")
    rows = docs_df.collect()
    langs = sorted({row.lang for row in rows})
    references = [
        build_reference([row.text for row in rows if row.lang == lang], 3000)
        for lang in langs
    ]

    def predict_language(text):
        return langs[
            np.argmin(
                [
                    greedy_parse_phrases(normalize_letters(text), ref)
                    * math.log2(len(ref) + 1)
                    for ref in references
                ]
            )
        ]

    predictions_df = identify_languages(
        docs_df,
        fit_language_model(docs_df, sample_documents=1000, reference_bytes=3000),
    )
    assert collect_by_doc_id(predictions_df, "lang_pred") == {
        row.doc_id: predict_language(row.text) for row in rows
    }


def test_language_model_learns_start_and_end_of_long_text(spark):
    training_rows = [
        (1, "only at the start " + "filler " * 3000 + "only at the end", "a"),
        (2, "only at the", "b"),
    ]
    model = fit_language_model(
        spark.createDataFrame(training_rows, "doc_id bigint, text string, lang string")
    )
    assert model.predict(pa.array(["only at the start", "only at the end"]))[
        "lang_pred"
    ].tolist() == ["a", "a"]


def test_language_filter_drops_gibberish_and_keeps_prose(spark, sample_dir):
    rng = random.Random(9)
    sample_df = read_corpus(spark, sample_dir)
    model = fit_language_model(sample_df.filter("doc_id % 2 = 0"))
    alphabets = [
        "bcdfghjklmnpqrstvwxz ",
        "abcdefghijklmnopqrstuvwxyz    ",
        "αβγδε ",
        sample_df.first().text,
    ]
    assert filter_by_language_score(
        documents(
            spark, ["".join(rng.choices(alphabet, k=900)) for alphabet in alphabets]
        ),
        model,
    ).isEmpty()
    high_quality_df = sample_df.join(
        read_corpus(spark, sample_dir, "labels").filter("quality = 1"),
        "doc_id",
        "left_semi",
    )
    assert (
        filter_by_language_score(high_quality_df, model).count()
        >= 0.995 * high_quality_df.count()
    )


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).filter("held_out")
    rows = predictions_df.join(read_corpus(spark, sample_dir), "doc_id").collect()
    assert (
        len(rows) > 250 and np.mean([row.lang_pred == row.lang for row in rows]) >= 0.98
    )


def test_language_model_handles_edge_cases_ties_and_missing_labels(spark):
    training_rows = [
        ("the cat sat", "b"),
        ("the cat sat", "a"),
        ("日本語のテキスト", "ja"),
    ]
    training_rows += [("zzz", None), (None, "x"), ("1", "y")]
    model = fit_language_model(
        spark.createDataFrame(
            [(None, *row, None, None) for row in training_rows], DOCUMENTS_SCHEMA
        )
    )
    assert list(model.counters) == ["a", "b", "ja"]
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS[:5], "THE CAT!", "テキスト" * 9]
    ).withColumn("Score", lit("clash"))
    predictions = collect_by_doc_id(
        identify_languages(docs_df, model), "lang_pred", "score"
    )
    assert [predictions[doc_id] for doc_id in (0, 1, 2, 4)] == [("und", 0)] * 4
    assert (
        predictions[5][0] == "a"
        and predictions[5][1] <= 0.5
        and predictions[6] == ("ja", pytest.approx(1))
    )
    assert set(
        collect_by_doc_id(
            identify_languages(docs_df, fit_language_model(docs_df)), "lang_pred"
        ).values()
    ) == {"und"}
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(docs_df.withColumn("lang", col("text")), max_languages=1)


def test_sampling_selects_lowest_hashes_for_common_and_rare_languages(spark):
    rng = random.Random(8)
    training_rows = [
        (n, "".join(rng.choices("abcdef ", k=30)), "rare" if n < 3 else "common")
        for n in range(3000)
    ]
    training_rows += [(None, "all without an id", "nameless")] * 500
    docs_df = spark.createDataFrame(
        training_rows, "doc_id bigint, text string, lang string"
    )
    expected_sample_df = (
        docs_df.filter("lang = 'common'")
        .orderBy(xxhash64("doc_id"))
        .limit(5)
        .union(docs_df.filter("lang != 'common'"))
    )
    actual = fit_language_model(docs_df, sample_documents=5)
    expected = fit_language_model(expected_sample_df, sample_documents=500)
    assert list(actual.counters) == ["common", "nameless", "rare"]
    assert all(
        np.array_equal(counter.table, expected.counters[lang].table)
        for lang, counter in actual.counters.items()
    )


def test_quality_accuracy_on_held_out_documents(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir).filter("held_out")
    rows = scored_df.join(read_corpus(spark, sample_dir, "labels"), "doc_id").collect()
    assert (
        len(rows) > 70
        and np.mean([row.predicted == row.quality for row in rows]) >= 0.97
    )


def test_factorization_machine_learns_interaction_and_matches_pairwise_scoring(spark):
    """The label is an XOR-style interaction between a word and a metadata value, which no linear model can learn."""
    cases = [
        (word, site, int(word == site))
        for word in ("red", "tan")
        for site in ("red", "tan")
    ] * 10
    training_df = spark.createDataFrame(
        [(n, *case) for n, case in enumerate(cases)],
        ["doc_id", "text", "site", "quality"],
    )
    model = fit_quality_model(training_df, training_df, ["site"])
    assert all(
        abs(row.score - row.quality) < 0.2
        for row in score_quality(training_df, model).collect()
    )

    features = extract_features(pa.array(["red tan tan\nblue"]), pa.array([[3, 77]]))
    terms = (model.parameters[:, features.features] * features.values).T
    logit = (
        model.bias[0]
        + terms[:, 0].sum()
        + sum(left[1:] @ right[1:] for left, right in combinations(terms, 2))
    )
    assert model.predict(features)[0] == pytest.approx(
        1 / (1 + np.exp(-logit)), abs=1e-4
    )


def test_quality_model_handles_edge_cases_and_missing_labels(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    labels_df = spark.createDataFrame(
        [(0, 0), (8, 1), (8, 0), (9, None), (None, 1), (99, 1)],
        "doc_id long, quality int",
    )
    scores = collect_by_doc_id(
        score_quality(docs_df, fit_quality_model(docs_df, labels_df)), "score"
    )
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[0] == scores[1] < 0.2
    )
    scored_duplicates_df = score_quality(
        docs_df.union(docs_df), fit_quality_model(docs_df.union(docs_df), labels_df)
    )
    assert collect_sorted_rows(scored_duplicates_df, "doc_id", "score") == [
        (n, pytest.approx(scores[n])) for n in sorted([*scores] * 2)
    ]
    assert set(
        collect_by_doc_id(
            score_quality(docs_df, fit_quality_model(docs_df, labels_df.limit(0))),
            "score",
        ).values()
    ) == {0.5}


def test_base_repetition_metrics_match_reference_sql(spark, sample_dir):
    sample_df = read_corpus(spark, sample_dir)
    edge_case_df = documents(spark, EDGE_CASE_TEXTS * 2)
    assert_same_as_sql(
        queries.repetition_report(spark, sample_dir),
        sample_df,
        BASE_REPETITION_MEASURES,
    )
    assert_same_as_sql(
        apply_repetition_rules(edge_case_df), edge_case_df, BASE_REPETITION_MEASURES
    )


def test_repetition_ratios_and_filter_flags(spark):
    clean_text = " ".join(random_words(random.Random(7), 60))
    texts = [
        clean_text,
        clean_text + "\nmenu" * 3,
        "aa b c d é f - aa b c d é f",
        "too short",
        None,
    ]
    result_df = apply_repetition_rules(documents(spark, texts))
    assert collect_by_doc_id(
        result_df,
        "base_failed",
        "kept",
        "dup_line_share",
        "dup_6gram_share",
        "dup_7gram_share",
    ) == {
        0: (False, True, 0, 0, 0),
        1: (False, False, 2 / 4, 0, 0),
        2: (True, False, 0, 7 / 15, 0),
        3: (True, False, 0, 0, 0),
        4: (True, False, 0, 0, 0),
    }


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]

    def get_duplicate_ngram_words(length, include_first):
        ngrams = [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        counts = Counter(ngrams)
        first_positions = {
            ngram: start for start, ngram in reversed(list(enumerate(ngrams)))
        }
        starts = (
            i
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1 and (include_first or i > first_positions[ngram])
        )
        return [
            words[position]
            for position in {
                start + offset for start in starts for offset in range(length)
            }
        ]

    def compute_char_ratio(subset, all_items):
        return len("".join(subset)) / max(len("".join(all_items)), 1)

    ratios = [
        len(duplicate_lines) / max(len(lines), 1),
        compute_char_ratio(duplicate_lines, lines),
    ]
    ratios += [
        compute_char_ratio(get_duplicate_ngram_words(length, False), words)
        for length in range(5, 11)
    ]
    base_failed = len(words) < 10 or 100 * len(
        get_duplicate_ngram_words(5, True)
    ) > 20 * len(words)
    passes_filters = not base_failed and all(
        np.less_equal(ratios, [0.3, 0.2, 0.15, 0.14, 0.13, 0.12, 0.11, 0.1])
    )
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(duplicate_lines),
        len(get_duplicate_ngram_words(5, True)),
        *ratios,
        base_failed,
        passes_filters,
    )


def test_metrics_match_python_reference_and_single_ngram_threshold_can_reject(
    spark, sample_dir
):
    rng = random.Random(10)
    long_phrase = [f"verylongword{i}" for i in range(10)]
    borderline_text = " ".join([*long_phrase, *random_words(rng, 200), *long_phrase])
    *_, dup_9gram_ratio, dup_10gram_ratio, base_failed, passes_filters = (
        reference_quality_metrics(borderline_text)
    )
    assert (
        0.1 < dup_10gram_ratio == dup_9gram_ratio <= 0.11
        and not base_failed
        and not passes_filters
    )

    texts = [
        borderline_text,
        *EDGE_CASE_TEXTS,
        *(row.text for row in read_corpus(spark, sample_dir).collect()),
    ]
    result_df = apply_repetition_rules(
        documents(spark, texts * 2, [*range(len(texts))] * 2).select("doc_id", "text")
    )
    assert collect_sorted_rows(result_df.drop("text")) == sorted(
        [(n, *reference_quality_metrics(text)) for n, text in enumerate(texts)] * 2
    )
