"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Synthetic edge cases for tokenisation, normalisation and counting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "a",
    "12 34 !!",
    "nul\0byte and\x1cseparators\x1f \x85next\xa0line\u2028 wide\u3000space",
    "İstanbul ΟΔΟΣ Straße ǅ ﬁ e\u0301 한국어 日本語のテキスト ١٢٣ ½ Ⅷ",
    "👩\u200d👩\u200d👧 🇫🇷 \ufeff\ufffd",
    "it's I'LL they've ''s 'tis  two  spaces   \n\n\nend  ",
    "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "same line\nsame line\n\n\n \n \nsame line\r\n#*$%&|<>",
    "go " * 70,
    "x" * 3000 + "=" * 700,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_terms(text: str | None) -> list[str]:
    return [
        term.encode().lower().decode() for term in re.findall(TERM_PATTERN, text or "")
    ]


def random_words(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs from 0 unless ``ids`` is given."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame(
        [(doc_id, text, None, None, None) for doc_id, text in zip(ids, texts)],
        DOCUMENTS_SCHEMA,
    )


def collect_by_doc_id(result_df: DataFrame, *columns: str) -> dict:
    """Return a dict mapping each ``doc_id`` to its column value, or to a tuple of values for multiple columns."""
    rows = result_df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def assert_same_as_sql(
    result_df: DataFrame, docs_df: DataFrame, statement: str, **tables: DataFrame
) -> None:
    """Assert that ``result_df`` matches a DuckDB query over ``docs_df`` and ``tables``, on the query's columns."""
    connection = duckdb.connect()
    for name, table in {"documents": docs_df, **tables}.items():
        connection.register(name, table.toArrow())
    expected = connection.sql(statement)
    assert sorted(map(tuple, result_df.select(*expected.columns).collect())) == sorted(
        expected.fetchall()
    )
