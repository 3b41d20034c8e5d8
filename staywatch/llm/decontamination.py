"""Detect corpus passages that also appear in a benchmark, to keep test data from leaking into training data.

All word windows of the benchmark's normalised questions and answers are compiled into one Aho-Corasick automaton,
which is broadcast. Each text is scanned once, without a shuffle. Words are compared by their bytes, not by
hashes. A benchmark that is too large for one automaton is processed in multiple passes, with the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, struct

from staywatch.llm.phrase_automaton import UNKNOWN, PhraseAutomaton
from staywatch.llm.storage import materialize, collect_text_batches
from staywatch.llm.tasks import with_arrow_columns
from staywatch.llm.words import Spans, concat_ranges, split_terms

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_CONTAMINATION_SCHEMA = (
    f"n_words bigint, n_hit bigint, hit_spans {_SPANS_TYPE}, item_ids array<string>"
)


class BenchmarkMatcher:
    """Matches the word windows of a batch of benchmark texts and maps each window to the items that contain it."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: pa.Array, window: int
    ) -> None:
        words = split_terms(texts)
        encoded = words.strings.dictionary_encode()
        lengths = np.minimum(words.counts, window)[words.text_numbers]
        starts = np.flatnonzero(words.following() >= lengths)
        self._vocabulary = encoded.dictionary
        self._automaton = PhraseAutomaton(
            encoded.indices.to_numpy(), starts, lengths[starts]
        )
        order = np.argsort(self._automaton.final)
        self._window_states = self._automaton.final[order]
        self._window_items = words.text_numbers[starts][order]
        self._item_ids = item_ids

    def _items(self, states: np.ndarray) -> set[str]:
        states = self._automaton.with_shorter_endings(states)
        starts, ends = (
            np.searchsorted(self._window_states, states, side)
            for side in ("left", "right")
        )
        items = np.unique(
            self._window_items[
                np.repeat(starts, ends - starts) + concat_ranges(ends - starts)
            ]
        )
        return {self._item_ids[item] for item in items} - {None}

    def _endings(self, words: Spans) -> np.ndarray:
        """Return the state of the longest window ending at each word. UNKNOWN separators prevent cross-text matches."""
        symbols = (
            pc.index_in(words.strings, self._vocabulary).fill_null(UNKNOWN).to_numpy()
        )
        match_states = self._automaton.longest_endings(
            np.insert(symbols, words.offsets[1:], UNKNOWN)
        )
        return match_states[np.arange(len(symbols)) + words.text_numbers]

    def scan(
        self, texts: pa.Array, prior_spans: pa.Array, prior_items: pa.Array
    ) -> dict:
        """Find the matches in each text and merge them with those from earlier benchmark batches."""
        words = split_terms(texts)
        match_states = self._endings(words)
        match_ends = np.flatnonzero(match_states)
        text_offsets, starts, ends = words.in_code_points(
            words.bounds, words.starts, words.ends
        )

        base_offsets = np.repeat(
            text_offsets[:-1], prior_spans.value_lengths().to_numpy()
        )
        prior_bounds = (
            np.searchsorted(starts, base_offsets + bound.to_numpy())
            for bound in prior_spans.flatten().flatten()
        )
        new_bounds = (
            match_ends + 1 - self._automaton.depth[match_states[match_ends]],
            match_ends + 1,
        )
        opened, closed = (
            np.bincount(np.append(*bounds), minlength=len(starts) + 1)
            for bounds in zip(new_bounds, prior_bounds)
        )
        hit_mask = np.cumsum(opened - closed)[:-1] > 0

        items = prior_items.to_pylist()
        match_offsets = np.searchsorted(match_ends, words.offsets)
        for i in np.flatnonzero(np.diff(match_offsets)):
            items[i] = sorted(
                self._items(
                    match_states[match_ends[match_offsets[i] : match_offsets[i + 1]]]
                ).union(items[i])
            )
        runs = Spans(hit_mask, words.offsets, hit_mask)
        base_offsets = text_offsets[runs.text_numbers]
        bounds = [
            starts[runs.starts] - base_offsets,
            ends[runs.ends - 1] - base_offsets,
        ]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return {
            "n_words": words.counts,
            "n_hit": words.per_text(hit_mask),
            "hit_spans": pa.ListArray.from_arrays(runs.offsets.astype(np.int32), spans),
            "item_ids": items,
        }


def _scan(matcher: Broadcast, *columns: pa.Array) -> dict:
    return matcher.value.scan(*columns)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 4 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans`` and the sorted ``item_ids`` (as strings) of matching benchmark items.

    ``benchmark`` has ``item_id`` and ``text_columns``, such as a question and its answer. A window is ``window``
    consecutive words of one such text, or the entire text if it is shorter. Words are split on non-alphanumeric ASCII
    characters, and A to Z are lowercased. A word is a hit if it falls within a matched window. A span is a run of
    hits, given as code point offsets into the original text with an exclusive end. Each automaton covers at most
    ``automaton_bytes`` of benchmark text plus one more text, and needs about 200 bytes per word.

    Null or empty text has no words, and texts are never truncated. Rows are scanned independently, so duplicate rows
    get the same result. Benchmark rows that share an id form one item; rows with a null id match but are not listed.
    An empty benchmark matches nothing, and empty input yields empty output. Existing columns with the same names are
    overwritten.
    """
    texts = explode(array(*text_columns)).alias("text")
    items = (
        benchmark.select(col("item_id").cast("string"), texts)
        .filter(col("text") != "")
        .distinct()
    )
    prior_matches = (array().cast(_SPANS_TYPE), array().cast("array<string>"))
    matcher = None
    for batch in collect_text_batches(items, automaton_bytes):
        if matcher is not None:
            # Materialize the previous pass first so that executors hold only one automaton at a time.
            docs = materialize(docs, "contamination")
            prior_matches = (col("hit_spans"), col("item_ids"))
            matcher.destroy()
        local_matcher = BenchmarkMatcher(
            batch["item_id"].to_pylist(), batch["text"].combine_chunks(), window
        )
        matcher = docs.sparkSession.sparkContext.broadcast(local_matcher)
        docs = with_arrow_columns(
            docs,
            partial(_scan, matcher),
            _CONTAMINATION_SCHEMA,
            col("text"),
            *prior_matches,
        )
    return docs


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, max_share: float = 0.0, **options: object
) -> DataFrame:
    """Drop rows whose fraction of hit words exceeds ``max_share``. ``options`` are passed to ``find_contamination``."""
    scanned = find_contamination(
        docs.select(struct("*").alias("row"), "text"), benchmark, **options
    )
    return scanned.filter(col("n_hit") <= max_share * col("n_words")).select("row.*")
