from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from staywatch.llm.exact_dedup import (
    build_index,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from staywatch.llm.queries import exact_duplicate_groups
from staywatch.llm.reference_sql import EXACT_DUPLICATE_GROUPS
from staywatch.llm.storage import read_corpus
from staywatch.session import settings
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_same_as_sql, documents
from tests.tables import collect_sorted_rows


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir):
    result = exact_duplicate_groups(spark, sample_dir)
    assert_same_as_sql(result, read_corpus(spark, sample_dir), EXACT_DUPLICATE_GROUPS)
    assert not re.search(
        "Python|Arrow|Pandas", result._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("key_bits", [2, 62])
def test_hash_collisions_and_skew_do_not_affect_results(spark, key_bits):
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            "A",
            "a ",
            *["hot"] * 60,
            *map(str, range(90)),
        ],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_as_sql(
            find_exact_duplicates(docs, 32, key_bits), docs, EXACT_DUPLICATE_GROUPS
        )


def test_index_doubles_directory_and_splits_only_overflowing_buckets(spark):
    keys = [*range(16), 130, 200]
    index = build_index(
        spark.createDataFrame([(key,) for key in keys], "key bigint"),
        bucket_rows=4,
        key_bits=8,
    )
    assert index.global_depth == 6
    assert [slot for (slot,) in collect_sorted_rows(index.directory, "slot")] == list(
        range(64)
    )
    expected_depths = {0: 6, 1: 6, 2: 6, 3: 6, 4: 4, 8: 3, 16: 2, 32: 1}
    assert (
        dict(collect_sorted_rows(index.directory, "bucket", "local_depth"))
        == expected_depths
    )
    assert Counter(
        bucket for (bucket,) in collect_sorted_rows(index.entries, "bucket")
    ) == {0: 4, 1: 4, 2: 4, 3: 4, 32: 2}


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = documents(
        spark, ["a", "a", "a", "a", None, ""], [1, 2, 2, None, 3, 4]
    ).withColumn("kept", lit("own"))
    assert collect_sorted_rows(
        find_exact_duplicates(docs), "doc_id", "keep_id", "group_size"
    ) == [
        (1, 2, 3),
        (2, 2, 3),
        (2, 2, 3),
        (3, 4, 2),
        (4, 4, 2),
    ]
    assert collect_sorted_rows(
        drop_exact_duplicates(docs), "doc_id", "text", "kept"
    ) == [(2, "a", "own"), (4, "", "own")]


def test_duplicate_groups_match_python_reference(spark):
    rng, long_text = random.Random(1), "é" * 300_000
    texts = [
        *rng.choices([*EDGE_CASE_TEXTS, "A", "a ", *map(str, range(200))], k=500),
        long_text,
        long_text,
        long_text + "!",
    ]
    ids = rng.sample(range(-9999, 9999), len(texts))
    expected = []
    for doc_id, text in zip(ids, texts):
        member_ids = [
            other_id
            for other_id, other_text in zip(ids, texts)
            if (other_text or "") == (text or "")
        ]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append(
            (
                doc_id,
                max(member_ids),
                len(member_ids),
                doc_id == max(member_ids),
                digest,
            )
        )
    assert collect_sorted_rows(
        find_exact_duplicates(documents(spark, texts, ids), bucket_rows=32, key_bits=6)
    ) == sorted(expected)
