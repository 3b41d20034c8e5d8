"""Substring deduplication: remove passages seen earlier in the corpus, using matching statistics on suffix automata.

Matching every document against the automata of all shards would be quadratic, so each passage is routed only to the
one shard that can contain its first occurrence:

1. Every window has an anchor (minimizer), its n-gram with the lowest hash. Equal windows have equal anchors, so a
   window whose anchor occurs once is unique. Every other anchor is assigned to the first document that has it.
2. A reference shard is the text around the anchors assigned to one document. The automata of the hottest shards are
   broadcast, up to a fixed size, and later passages are matched against them without a shuffle. Every other shard is
   salted: it is replicated to as many tasks as its load requires, each of which builds the automaton and matches a
   subset of the passages. The ``lane`` column holds the salt, and ``lanes`` the number of salts.
3. A window that shares an anchor with the shard but does not occur in it can only equal other such windows. These
   passages are the input to another round, in which each window is its own anchor.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    sqrt,
    struct,
    when,
)

from staywatch.llm.storage import select_texts_with_id, materialize
from staywatch.llm.suffix_automaton import SuffixAutomaton
from staywatch.llm.tasks import with_arrow_columns, map_groups, map_rows
from staywatch.llm.words import ngram_hashes, mix64, split_words
from staywatch.operators.lookups import join_lookup

_ANCHORS_SCHEMA = "anchors array<struct<anchor: bigint, start: int, windows: int>>"
_PASSAGES_SCHEMA = (
    "shard bigint, lane bigint, doc_id bigint, start int, words int, passage binary"
)
_MATCHES_SCHEMA = "doc_id bigint, start int, windows int, unmatched binary"
_FRAGMENT_KEYS = ["doc_id", "origin"]
_LONG_WORD_BYTES = 64
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_anchors(window: int, anchor_words: int, texts: pa.Array) -> dict:
    """Find each text's runs of consecutive windows that share the same n-gram occurrence as their anchor."""
    words = split_words(texts)
    hashes = mix64(ngram_hashes(words.hashes, anchor_words))
    sort_keys = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    window_starts = np.flatnonzero(words.following() >= window)
    positions = (
        _sliding_minimum(sort_keys, window - anchor_words + 1)[window_starts]
        & _POSITION_MASK
    ).view(np.int64)
    run_offsets = np.flatnonzero(np.diff(positions, prepend=-1))
    run_starts = window_starts[run_offsets]
    anchors = pa.StructArray.from_arrays(
        [
            hashes[positions[run_offsets]].view(np.int64),
            run_starts - words.offsets[words.text_numbers[run_starts]],
            np.diff(run_offsets, append=len(window_starts)),
        ],
        ["anchor", "start", "windows"],
    )
    return {
        "anchors": pa.ListArray.from_arrays(
            np.searchsorted(run_starts, words.offsets).astype(np.int32), anchors
        )
    }


def shard_salt_counts(recurring_anchors: DataFrame, lane_anchors: int) -> DataFrame:
    """Return (shard, lanes): the number of salts for each shard, based on the ``uses`` of its anchors.

    A single task replicates a shard to all its salts. A shard whose anchors average n uses is therefore capped at
    sqrt(n) salts, so that neither that task nor any salt handles more than sqrt(n) copies of a long document.
    """
    total_uses = F.sum("uses")
    num_salts = least(total_uses / lane_anchors, sqrt(total_uses / count("*")))
    return recurring_anchors.groupBy("shard").agg(ceil(num_salts).alias("lanes"))


def _route_to_shards(
    fragments: DataFrame, window: int, anchor_words: int, lane_anchors: int
) -> DataFrame:
    """Return (doc_id, origin, routes): the runs of windows whose anchor recurs, with their shard and its salt count."""
    anchored = with_arrow_columns(
        fragments,
        partial(_find_anchors, window, anchor_words),
        _ANCHORS_SCHEMA,
        col("text"),
    )
    anchors = materialize(anchored.drop("text"), "anchors").select(
        *_FRAGMENT_KEYS, inline("anchors")
    )
    recurring = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("shard"), count("*").alias("uses")
    )
    recurring = materialize(recurring.filter("uses > 1"), "recurring-anchors")
    shards = materialize(
        recurring.join(shard_salt_counts(recurring, lane_anchors), "shard").drop(
            "uses"
        ),
        "anchor-shards",
    )
    routes = join_lookup(anchors, shards, ["anchor"]).groupBy(*_FRAGMENT_KEYS)
    route = array("start", "windows", "shard", "lanes")
    return materialize(
        routes.agg(flatten(array_sort(collect_set(route))).alias("routes")), "routes"
    )


def _build_passages(window: int, rows: Iterable[tuple]) -> Iterator[tuple]:
    """Merge adjacent runs routed to the same shard into passages.

    Reference passages are replicated to every salt of their shard; other passages are hashed to a single salt.
    """
    for doc_id, origin, text, routes in rows:
        words = text.split()
        starts, window_counts, shards, salt_counts = np.array(routes).reshape(-1, 4).T
        ends = starts + window_counts
        boundaries = (
            np.flatnonzero((starts[1:] != ends[:-1]) | (shards[1:] != shards[:-1])) + 1
        )
        for first, last in zip([0, *boundaries], [*(boundaries - 1), -1]):
            shard = int(shards[first])
            num_salts = int(salt_counts[first])
            start = int(starts[first])
            passage_words = words[start : ends[last] + window - 1]
            passage = b" ".join(passage_words)
            key_hash = xxhash.xxh3_64_intdigest(f"{doc_id} {origin + start}".encode())
            for salt in range(num_salts) if shard == doc_id else [key_hash % num_salts]:
                yield shard, salt, doc_id, origin + start, len(passage_words), passage


def _match_passage(
    window: int, row: tuple, automaton: SuffixAutomaton
) -> Iterator[tuple]:
    """Yield a passage's maximal runs of previously seen windows, and its unmatched runs along with their text.

    A reference passage is added to the automaton, which reports its matches against earlier reference text.
    """
    shard, salt, doc_id, start, _, passage = row
    words = passage.split()
    is_reference = doc_id == shard
    match_lengths = (
        automaton.add(words) if is_reference else automaton.matching_statistics(words)
    )
    if is_reference and salt > 0:
        return
    is_duplicate = np.array(match_lengths[window - 1 :]) >= window
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(is_duplicate)) + 1).tolist(),
        len(is_duplicate),
    ]
    for run_start, run_end in zip(boundaries, boundaries[1:]):
        if is_duplicate[run_start]:
            yield doc_id, start + run_start, run_end - run_start, None
        elif not is_reference:
            yield doc_id, start + run_start, run_end - run_start, b" ".join(
                words[run_start : run_end + window - 1]
            )


def _match_salted_shard(window: int, rows: Iterable[tuple]) -> Iterator[tuple]:
    """Match the passages of one (shard, salt) group. Rows arrive in corpus order, so reference passages come first."""
    automaton = SuffixAutomaton()
    for row in rows:
        yield from _match_passage(window, row, automaton)


def _match_with_broadcast(
    window: int, automata: Broadcast, rows: Iterable[tuple]
) -> Iterator[tuple]:
    for row in rows:
        yield from _match_passage(window, row, automata.value[row[0]])


def _busiest_automata(
    passages: DataFrame, window: int, broadcast_words: int
) -> dict[int, SuffixAutomaton]:
    """Build automata for the hottest shards that fit in the broadcast budget. Long words count as multiple words."""
    is_reference = (col("doc_id") == col("shard")) & (col("lane") == 0)
    size = F.sum(
        when(
            is_reference, greatest("words", octet_length("passage") / _LONG_WORD_BYTES)
        )
    ).alias("size")
    hot_shards, remaining_budget = [], broadcast_words
    shards = (
        passages.groupBy("shard")
        .agg(size, F.sum("words").alias("traffic"))
        .filter(col("size") <= remaining_budget)
    )
    for shard, shard_size, _ in shards.orderBy(desc("traffic"), "shard").take(
        remaining_budget // window
    ):
        if shard_size <= remaining_budget:
            hot_shards.append(shard)
            remaining_budget -= shard_size
    automata = defaultdict(SuffixAutomaton)
    for shard, passage in (
        passages.filter(is_reference & _in_shards(hot_shards))
        .select("shard", "passage")
        .collect()
    ):
        automata[shard].add(bytes(passage).split())
    return dict(automata)


def _in_shards(shards: Iterable[int]) -> Column:
    literals = ", ".join(f"{shard}L" for shard in shards)
    return expr(f"shard IN ({literals})" if literals else "false")


def _match_fragments(
    fragments: DataFrame,
    window: int,
    anchor_words: int,
    lane_anchors: int,
    broadcast_words: int,
) -> DataFrame:
    """Run one matching round on (doc_id, origin, text) fragments. ``origin`` is the word offset in the document."""
    routes = _route_to_shards(fragments, window, anchor_words, lane_anchors)
    routed = fragments.dropDuplicates(_FRAGMENT_KEYS).join(
        routes.hint("merge"), _FRAGMENT_KEYS
    )
    passages = materialize(
        map_rows(routed, partial(_build_passages, window), _PASSAGES_SCHEMA), "passages"
    )
    automata = _busiest_automata(passages, window, broadcast_words)
    use_broadcast = _in_shards(automata) & (col("doc_id") != col("shard"))
    automata_bc = fragments.sparkSession.sparkContext.broadcast(automata)
    hot_matches = map_rows(
        passages.filter(use_broadcast),
        partial(_match_with_broadcast, window, automata_bc),
        _MATCHES_SCHEMA,
    )
    group_spec = ["shard", "lane"], ["doc_id", "start"]
    matches = hot_matches.union(
        map_groups(
            passages.filter(~use_broadcast),
            *group_spec,
            partial(_match_salted_shard, window),
            _MATCHES_SCHEMA,
        )
    )
    matches = materialize(matches, "matches")
    automata_bc.destroy()
    return matches


def _find_repeated_windows(
    texts: DataFrame, window: int, anchor_words: int, *limits: int
) -> DataFrame:
    """Return (doc_id, start, windows) for each run of duplicate windows. Only hash collisions need over two rounds."""
    fragments = texts.select(
        "doc_id", lit(0).alias("origin"), col("text").cast("binary")
    )
    round_results = []
    while not round_results or not fragments.isEmpty():
        matches = _match_fragments(
            fragments, window, window if round_results else anchor_words, *limits
        )
        round_results.append(matches.filter(col("unmatched").isNull()))
        fragments = (
            matches.select("doc_id", "start", "unmatched")
            .toDF(*_FRAGMENT_KEYS, "text")
            .dropna()
        )
    return reduce(DataFrame.union, round_results)


def _remove_spans(window: int, texts: pa.Array, runs: pa.Array) -> dict:
    words = split_words(texts)
    starts, window_counts = (column.to_numpy() for column in runs.flatten().flatten())
    text_idx = np.repeat(
        np.arange(len(texts)), runs.value_lengths().fill_null(0).to_numpy()
    )
    deltas = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(
        deltas,
        np.minimum(words.offsets[text_idx] + starts, words.offsets[text_idx + 1]),
        1,
    )
    np.add.at(
        deltas,
        np.minimum(
            words.offsets[text_idx] + starts + window_counts + window - 1,
            words.offsets[text_idx + 1],
        ),
        -1,
    )
    is_removed = np.cumsum(deltas[:-1]) > 0
    kept_texts, spans = [], []
    for text, text_start, text_end in zip(
        texts.cast(pa.binary()).to_pylist(), words.offsets, words.offsets[1:]
    ):
        kept_words = text.split()
        boundaries = np.flatnonzero(
            np.diff(is_removed[text_start:text_end], prepend=False, append=False)
        ).tolist()
        spans.append(list(zip(boundaries[::2], boundaries[1::2])))
        for start, stop in reversed(spans[-1]):
            del kept_words[start:stop]
        kept_texts.append(b" ".join(kept_words))
    return {
        "n_words": words.counts,
        "n_removed": words.per_text(is_removed),
        "spans": spans,
        "kept_text": kept_texts,
    }


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    anchor_words: int = 8,
    lane_anchors: int = 20_000,
    broadcast_words: int = 100_000,
) -> DataFrame:
    """Deduplicate passages, returning doc_id, n_words, n_removed, the removed word ``spans`` and ``kept_text``.

    A word is removed if it lies in a sequence of ``window`` words that also starts earlier, either in a document with
    a smaller id or in the same document. Matches are computed on the original input. The remaining words are joined
    with single spaces, and span ends are exclusive. ``anchor_words``, ``lane_anchors`` (target anchor occurrences per
    task) and ``broadcast_words`` (total size of the broadcast shards, at about 400 bytes per word) affect only
    performance.

    A null text has no words, and texts are never truncated. Rows with a null id are dropped, and rows that share
    an id are treated as one document. Empty input produces empty output, and other columns are ignored.
    """
    texts = select_texts_with_id(docs)
    repeated = _find_repeated_windows(
        texts, window, min(anchor_words, window), lane_anchors, broadcast_words
    )
    runs = materialize(
        repeated.groupBy("doc_id").agg(
            collect_list(struct("start", "windows")).alias("runs")
        ),
        "runs",
    )
    schema = "n_words bigint, n_removed bigint, spans array<struct<start: int, end: int>>, kept_text string"
    with_runs = texts.dropDuplicates(["doc_id"]).join(runs, "doc_id", "left")
    return with_arrow_columns(
        with_runs, partial(_remove_spans, window), schema, col("text"), col("runs")
    ).drop("text", "runs")
