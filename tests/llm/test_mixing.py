from __future__ import annotations

import heapq
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from staywatch.llm.mixing import apportion, cycling_weights, mix_documents, plan_mix
from staywatch.llm.queries import source_mix
from staywatch.llm.storage import read_corpus
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, split_words
from tests.tables import collect_sorted_rows

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"


def apportion_by_highest_quotient(votes, seats):
    quotas = dict.fromkeys(votes, 0)
    heap = sorted((-count, party) for party, count in votes.items() if count)
    for _ in range(seats if heap else 0):
        _, party = heapq.heappop(heap)
        quotas[party] += 1
        heapq.heappush(heap, (-votes[party] / (2 * quotas[party] + 1), party))
    return quotas


def compute_capped_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_matches_mix_weights(docs, plan):
    rows = plan.collect()
    sizes = Counter()
    sampled_sizes = Counter()
    texts = collect_by_doc_id(docs, "text")
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (
            row.size == len(split_words(texts[row.doc_id]))
            and 0 <= row.taken <= 3 * row.size
        )
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = compute_capped_targets(sizes)
    assert all(
        (row.source_size, row.target)
        == pytest.approx((sizes[row.source], targets[row.source]))
        for row in rows
    )
    assert all(
        abs(sampled_sizes[source] - target) <= 32 for source, target in targets.items()
    )


def test_apportion_matches_sequential_highest_quotient_allocation(spark):
    rng = random.Random(4)
    groups = [
        (
            {
                party: rng.choice([0, 1, 3, 3, 9, rng.randrange(10**6)])
                for party in range(rng.randint(1, 12))
            },
            seats,
        )
        for seats in [0, 1, 2, 5, 17, 100, 3001] * 6
    ]
    rows = [
        (group_id, seats, *party_votes)
        for group_id, (votes, seats) in enumerate(groups)
        for party_votes in votes.items()
    ]
    parties = spark.createDataFrame(
        rows, "poll int, house bigint, party int, votes bigint"
    )
    assert collect_sorted_rows(
        apportion(parties, ["poll"], "party", "votes", col("house")),
        "poll",
        "party",
        "quota",
    ) == [
        (group_id, *party_quota)
        for group_id, group in enumerate(groups)
        for party_quota in apportion_by_highest_quotient(*group).items()
    ]


def test_query_meets_source_targets_without_python_udfs(spark, sample_dir):
    plan = source_mix(spark, sample_dir)
    assert_matches_mix_weights(read_corpus(spark, sample_dir), plan)
    assert not re.search(
        "Python|Arrow|Pandas", plan._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_small_null_and_skewed_sources(spark):
    rng = random.Random(5)
    rows = [
        ("w " * rng.randrange(60), source)
        for source in ["hot"] * 900 + ["é", "Z", "", "😀", "\uffff"] * 9
    ]
    rows += [(text, None) for text in EDGE_CASE_TEXTS] + [(None, "blank")]
    docs = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], SOURCE_DOCS_SCHEMA
    )
    weights = cycling_weights(docs, [1, 2, 3])
    plan = plan_mix(docs, weights)
    assert_matches_mix_weights(docs, plan)
    assert collect_by_doc_id(plan, "taken") == collect_by_doc_id(
        plan_mix(docs.repartition(5), weights), "taken"
    )
    assert collect_by_doc_id(plan, "taken") != collect_by_doc_id(
        plan_mix(docs, weights, seed=1), "taken"
    )


def test_mix_upsamples_and_downsamples_whole_rows(spark):
    text = "w " * 16
    rows = [(doc_id, text, "big") for doc_id in range(11)] + [(20, text, "small")] * 2
    rows += [(30, text, "unweighted"), (None, text, "small"), (31, None, "small")]
    docs = spark.createDataFrame(rows, SOURCE_DOCS_SCHEMA).withColumn(
        "copies", lit("own")
    )
    weights = spark.createDataFrame(
        [("big", 1.0), ("small", 9.0), ("absent", 5.0)], "source string, weight double"
    )
    mixed_docs = mix_documents(docs, weights)
    assert Counter(collect_sorted_rows(mixed_docs, "source", "text", "copies")) == {
        ("big", text, "own"): 8,
        ("small", text, "own"): 6,
    }
