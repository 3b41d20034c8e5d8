"""Quality rules based on line and n-gram repetition within a document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest

from staywatch.llm.tasks import with_arrow_columns
from staywatch.llm.words import (
    GOLDEN_GAMMA,
    Spans,
    byte_mask,
    mix64,
    duplicate_masks,
    split_lines,
    split_words,
)

_SYMBOLS = byte_mask(b"#*$%&|<>")
_WINDOW = 5

# Maximum share of characters in duplicate n-grams, keyed by n-gram size in words (Rae et al., 2021).
_NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a text must satisfy. A value equal to its threshold passes."""

    min_words: int = 10
    max_repeat_word_percent: int = 20
    max_ngram_shares: dict[int, float] = field(default_factory=_NGRAM_LIMITS.copy)
    max_line_share: float = 0.30
    max_line_char_share: float = 0.20


def _repeated_ngrams(
    words: Spans, ngram_sizes: set[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (n, starts of all occurrences, starts of all but the first) for n-grams repeated within a text.

    The rolling hash is extended one word at a time. An n-gram can repeat only if its prefix does, so each size
    checks only the candidates remaining from the previous size.
    """
    remaining_words = words.following()
    positions = np.arange(len(remaining_words))
    rolling_hashes = mix64(words.text_numbers.astype(np.uint64))
    for n in range(1, max(ngram_sizes) + 1):
        in_bounds = remaining_words[positions] >= n
        positions = positions[in_bounds]
        rolling_hashes = (
            rolling_hashes[in_bounds] * GOLDEN_GAMMA + words.hashes[positions + n - 1]
        )
        if n >= min(ngram_sizes):
            is_repeated, seen_before = duplicate_masks(rolling_hashes)
            if n in ngram_sizes:
                yield n, positions[is_repeated], positions[seen_before]
            positions = positions[is_repeated]
            rolling_hashes = rolling_hashes[is_repeated]


def _covered_word_indices(
    words: Spans, starts: np.ndarray, ngram_size: int
) -> np.ndarray:
    covered = np.zeros(len(words.starts), bool)
    for offset in range(ngram_size):
        covered[starts + offset] = True
    return np.flatnonzero(covered)


def _measure_repetition(
    texts: pa.Array, ngram_sizes: list[int]
) -> dict[str, np.ndarray]:
    words = split_words(texts)
    lines, has_word = split_lines(words)
    _, seen_before = duplicate_masks(
        lines.hashes + mix64(lines.text_numbers.astype(np.uint64))
    )
    is_duplicate = has_word & seen_before
    word_chars = words.per_text(words.lengths)
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": words.count_bytes(_SYMBOLS),
        "n_dup_lines": lines.per_text(is_duplicate),
        "dup_line_share": lines.per_text(is_duplicate)
        / np.maximum(lines.per_text(has_word), 1),
        "dup_line_char_share": lines.per_text(lines.lengths * is_duplicate)
        / np.maximum(lines.per_text(lines.lengths * has_word), 1),
    }
    for n, all_starts, later_starts in _repeated_ngrams(words, {_WINDOW, *ngram_sizes}):
        if n == _WINDOW:
            metrics["n_repeat_words"] = np.diff(
                np.searchsorted(
                    _covered_word_indices(words, all_starts, n), words.offsets
                )
            )
        covered_indices = _covered_word_indices(words, later_starts, n)
        duplicate_chars = np.bincount(
            words.text_numbers[covered_indices],
            words.lengths[covered_indices],
            len(texts),
        )
        metrics[f"dup_{n}gram_share"] = duplicate_chars / np.maximum(word_chars, 1)
    return metrics


def apply_repetition_rules(
    docs: DataFrame, rules: RepetitionRules | None = None
) -> DataFrame:
    """Add repetition metrics and a ``kept`` flag to each document, without a shuffle.

    - ``n_words``, ``word_chars`` and ``n_symbols`` count words, their code points and ``#*$%&|<>``.
    - ``n_dup_lines`` counts non-blank lines that duplicate an earlier line; ``dup_line_share`` and
      ``dup_line_char_share`` are their share of all non-blank lines, by count and by characters.
    - ``n_repeat_words`` counts the words in repeated five-word windows, including the first occurrence.
    - ``dup_Ngram_share`` is the share of word characters in n-grams that occurred earlier in the text.
    - ``base_failed`` flags too few words or too many repeated words. ``kept`` also requires every share to be
      within its threshold.

    A null or empty text has all-zero metrics and fails the minimum word count. Rows are evaluated independently, so
    duplicate rows get the same result and ids may be null. Texts are never truncated. Empty input produces empty
    output, and the new columns overwrite existing columns of the same name.
    """
    rules = rules or RepetitionRules()
    ngram_sizes = sorted(rules.max_ngram_shares)
    thresholds = {
        "dup_line_share": rules.max_line_share,
        "dup_line_char_share": rules.max_line_char_share,
        **{f"dup_{n}gram_share": rules.max_ngram_shares[n] for n in ngram_sizes},
    }
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in count_cols),
            *(f"{name} double" for name in thresholds),
        ]
    )
    with_metrics = with_arrow_columns(
        docs, lambda texts: _measure_repetition(texts, ngram_sizes), schema, col("text")
    )
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_word_percent * col("n_words")
    )
    exceeds_threshold = greatest(
        *(col(name) > threshold for name, threshold in thresholds.items())
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~exceeds_threshold}
    )
