from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from staywatch.llm import darts, near_dedup
from staywatch.llm.components import connected_components
from staywatch.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from staywatch.llm.queries import near_duplicate_groups
from staywatch.llm.storage import read_corpus
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_words,
    split_words,
)
from tests.tables import collect_sorted_rows


def shingle_counts(text):
    words = split_words((text or "").lower())
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def weighted_jaccard(left, right):
    return (left & right).total() / (left | right).total()


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return words


@pytest.mark.parametrize(
    ("length", "vocabulary", "edits"),
    [(6, 50, 1), (300, 5000, 9), (400, 2, 12), (9000, 900, 700)],
)
def test_minhash_match_rate_approximates_weighted_jaccard(length, vocabulary, edits):
    rng = random.Random(length)
    words = random_words(rng, length, vocabulary)
    texts = [
        " ".join(words),
        " ".join(apply_random_edits(rng, words, edits) + words[: length // 5]),
    ]
    left, right = darts.weighted_shingles(pa.array(texts), 5)
    exact_similarity = weighted_jaccard(*map(shingle_counts, texts))
    assert darts.similarity(left, right) == pytest.approx(exact_similarity)
    assert np.mean(
        darts.minhash_signature(left, 4096) == darts.minhash_signature(right, 4096)
    ) == pytest.approx(exact_similarity, abs=0.03)


@pytest.mark.parametrize("task_links", [3, 1000])
def test_connected_components_of_chains_stars_and_cycles(spark, task_links):
    rng = random.Random(1)
    chain = rng.sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 140)),
        (200, 201),
        (201, 200),
        (300, 300),
    ]
    expected = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), task_links
    )
    assert collect_sorted_rows(result) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize(
    "near",
    [NearDedupConfig(), NearDedupConfig(bands=12, band_size=1, block_documents=8)],
)
def test_duplicate_groups_match_brute_force(spark, near):
    """Narrow LSH bands put unrelated documents in one bucket, so only the tiled comparison finds the matching pairs."""
    rng = random.Random(2)
    base_words = random_words(rng, 300)
    shared_prefix = random_words(rng, 150)
    chain_words = random_words(rng, 300)
    texts = [apply_random_edits(rng, base_words, 1) for _ in range(40)]
    for _ in range(25):
        doc_words = shared_prefix + random_words(rng, 60)
        texts += [doc_words, apply_random_edits(rng, doc_words, 1)]
    for _ in range(10):
        texts.append(chain_words := apply_random_edits(rng, chain_words, 3))
    texts = [" ".join(words) for words in rng.sample(texts, len(texts))]
    texts += [*EDGE_CASE_TEXTS, texts[0].upper().replace(" ", " \n"), "go " * 30, "A"]
    doc_shingles = list(map(shingle_counts, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(doc_shingles)), 2)
        if weighted_jaccard(doc_shingles[a], doc_shingles[b]) >= 0.8
    ]
    expected = label_connected_components(range(len(texts)), edges)
    result = collect_by_doc_id(
        find_near_duplicates(documents(spark, texts), near), "class_id", "kept"
    )
    assert result == {
        doc_id: (root, doc_id == root) for doc_id, root in expected.items()
    }


def test_keeps_one_complete_row_per_duplicate_group(spark):
    docs = documents(
        spark,
        ["a b", "A  b", "A  b", "other", "lost", None, " "],
        [5, 3, 3, 9, None, 7, 8],
    )
    deduped_docs = drop_near_duplicates(docs.withColumnRenamed("source", "class_id"))
    assert deduped_docs.columns == ["doc_id", "text", "lang", "class_id", "n_chars"]
    assert collect_sorted_rows(deduped_docs, "doc_id", "text") == [
        (3, "A  b"),
        (7, None),
        (9, "other"),
    ]


def brute_force_duplicate_groups(texts):
    """Map each document to its near-duplicate group. Pairs with no shared shingle cannot match and are skipped."""
    doc_shingles = {doc_id: shingle_counts(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in doc_shingles.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    return label_connected_components(
        texts,
        [
            (a, b)
            for a, b in pairs
            if weighted_jaccard(doc_shingles[a], doc_shingles[b]) >= 0.8
        ],
    )


def test_sample_duplicate_groups_match_brute_force(spark, sample_dir):
    expected = brute_force_duplicate_groups(
        collect_by_doc_id(read_corpus(spark, sample_dir), "text")
    )
    assert (
        collect_by_doc_id(near_duplicate_groups(spark, sample_dir), "class_id")
        == expected
    )


def test_prefix_filter_keeps_pairs_sharing_only_frequent_shingles(spark):
    """Pages add increasing unique text to a template; all are first compared with the lowest ID, which matches none."""
    rng = random.Random(3)
    template = random_words(rng, 104)
    texts = [
        " ".join(template + random_words(rng, suffix_length))
        for suffix_length in (60, *[*range(8, 30)] * 3, *[17] * 40)
    ]
    result = find_near_duplicates(
        documents(spark, texts),
        NearDedupConfig(bands=12, band_size=1, block_documents=8),
    )
    assert collect_by_doc_id(result, "class_id") == brute_force_duplicate_groups(
        dict(enumerate(texts))
    )


def test_pages_sharing_a_template_avoid_all_pairs_comparison(spark, monkeypatch):
    tile_row_counts = []

    def tiles_spy(*args, tiles=near_dedup._tiles):
        tiles_df = tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_dedup, "_tiles", tiles_spy)
    rng = random.Random(4)
    template = random_words(rng, 170)
    for num_pages in (2000, 4000):
        texts = [" ".join(template + random_words(rng, 30)) for _ in range(num_pages)]
        result = find_near_duplicates(documents(spark, [*texts, texts[-1] + " more"]))
        assert collect_sorted_rows(result.filter("NOT kept")) == [
            (num_pages, num_pages - 1, False)
        ]
    assert tile_row_counts[1] <= 2 * tile_row_counts[0] <= 4000
