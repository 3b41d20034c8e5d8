"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's reference text. Encoding one phrase
takes log2(reference length) bits, so the phrase count times that cost estimates the cross entropy. The language with
the lowest cost is predicted. If that cost is no lower than for randomly shuffled letters, the text matches no language.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, row_number, struct, xxhash64

from staywatch.llm.suffix_automaton import ROOT, SuffixAutomaton
from staywatch.llm.tasks import with_arrow_columns, map_groups
from staywatch.llm.words import concat_ranges, utf8_bytes

UNDETERMINED = "und"

# Parsing is vectorised over chunks of this many bytes. Each chunk's initial state is predicted from the preceding bytes.
_CHUNK_BYTES = 512
_WARMUP_BYTES = 64
_SAMPLE_MARGIN = 32
_PADDING, _UNKNOWN = 0, 1
# Phrases are far from independent, so their bit costs are damped before conversion to a probability.
_DAMPING = 0.25
# The score is penalised beyond this fraction of the gap from a language's expected phrase rate to its random baseline.
_PENALTY_THRESHOLD = 0.5
_SPACE = 0x20
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, collapse each run of ASCII non-letters to one space, and return the bytes and offsets."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    data = _BYTE_NORMALIZATION_TABLE[data]
    is_space = data == _SPACE
    is_extra_space = np.zeros(len(data) + 1, bool)
    is_extra_space[1:-1] = is_space[1:] & is_space[:-1]
    is_extra_space[offsets] = False
    return data[~is_extra_space[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


class TextChunks:
    """Texts split into padded chunks, one per column of ``steps``. ``continues`` flags chunks after a text's first."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.lengths = np.diff(offsets)
        chunk_counts = -(-self.lengths // _CHUNK_BYTES)
        padded = np.full((chunk_counts.sum(), _CHUNK_BYTES), _PADDING, np.uint8)
        remaining_bytes = np.repeat(
            self.lengths, chunk_counts
        ) - _CHUNK_BYTES * concat_ranges(chunk_counts)
        padded[np.arange(_CHUNK_BYTES) < remaining_bytes[:, None]] = data
        self.steps = np.ascontiguousarray(padded.T)
        self.owners = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        self.continues = concat_ranges(chunk_counts) > 0


@dataclass(frozen=True)
class PhraseCounter:
    """A reference's suffix automaton as a flat transition table, in which a missing transition starts a new phrase.

    Each entry is twice the offset of the next state's row, plus one if the transition starts a phrase. The row at
    offset 0 has only missing transitions.
    """

    symbols: np.ndarray
    table: np.ndarray
    phrase_bits: float

    @classmethod
    def of(cls, reference: bytes) -> PhraseCounter:
        alphabet = sorted(set(reference))
        symbols = np.full(256, _UNKNOWN, np.uint8)
        symbols[0] = _PADDING
        symbols[alphabet] = np.arange(2, len(alphabet) + 2)
        automaton = SuffixAutomaton()
        automaton.add(symbols[list(reference)].tolist())
        width = len(alphabet) + 2
        table = np.ones((len(automaton.moves) + 1, width), np.int32)
        table[:, _PADDING] = 0
        for symbol, target in automaton.moves[ROOT].items():
            table[:, symbol] = 2 * (target + 1) * width + 1
        for state, transitions in enumerate(automaton.moves):
            for symbol, target in transitions.items():
                table[state + 1, symbol] = 2 * (target + 1) * width
        return cls(symbols, table.ravel(), math.log2(len(reference) + 1))

    def _run(
        self, steps: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of phrases started and the final state for each column of a byte matrix."""
        phrase_counts = np.zeros_like(entries)
        for step in steps:
            entries = self.table.take((entries >> 1) + self.symbols.take(step))
            phrase_counts += entries & 1
        return phrase_counts, entries & ~1

    def _run_alone(self, chunk: np.ndarray, entry: int) -> tuple[int, int]:
        table, phrase_count = memoryview(self.table), 0
        for symbol in self.symbols[chunk].tolist():
            entry = table[(entry >> 1) + symbol]
            phrase_count += entry & 1
        return phrase_count, entry & ~1

    def count(self, lanes: TextChunks) -> np.ndarray:
        """Count the phrases in each text, with the same result as an unchunked greedy parse.

        Two parses of the same bytes converge quickly, so nearly every predicted initial state is correct. Any chunk
        whose initial state differs from the previous chunk's final state is reparsed from that state.
        """
        _, predicted_states = self._run(
            lanes.steps[-_WARMUP_BYTES:], np.zeros(len(lanes.owners), np.int32)
        )
        initial_states = np.roll(predicted_states, 1) * lanes.continues
        phrase_counts, final_states = self._run(lanes.steps, initial_states)
        for i in np.flatnonzero(
            initial_states != np.roll(final_states, 1) * lanes.continues
        ):
            while (
                i < len(phrase_counts)
                and lanes.continues[i]
                and initial_states[i] != final_states[i - 1]
            ):
                initial_states[i] = final_states[i - 1]
                phrase_counts[i], final_states[i] = self._run_alone(
                    lanes.steps[:, i], int(initial_states[i])
                )
                i += 1
        return np.bincount(lanes.owners, phrase_counts, len(lanes.lengths))

    def rate(self, text_bytes: np.ndarray) -> float:
        """Return the number of phrases per byte for one text."""
        return self.count(TextChunks(text_bytes, np.array([0, len(text_bytes)])))[
            0
        ] / max(len(text_bytes), 1)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language phrase counters and their ``rates`` on held-out and shuffled text, sorted by language name."""

    counters: dict[str, PhraseCounter]
    rates: np.ndarray

    @classmethod
    def of(cls, references: Mapping[str, bytes]) -> LanguageModel:
        """Build a model, estimating each expected phrase rate by parsing the reference's last quarter against the rest."""
        counters, rates = {}, []
        for lang, reference in sorted(references.items()):
            counters[lang], split_index = (
                PhraseCounter.of(reference),
                len(reference) * 3 // 4,
            )
            text_bytes = np.frombuffer(reference, np.uint8)
            random_rate = counters[lang].rate(
                np.random.default_rng(0).permutation(text_bytes)
            )
            rates.append(
                (
                    PhraseCounter.of(reference[:split_index]).rate(
                        text_bytes[split_index:]
                    ),
                    random_rate,
                )
            )
        return cls(counters, np.array(rates))

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        if not self.counters:
            return {
                "lang_pred": np.full(len(texts), UNDETERMINED),
                "score": np.zeros(len(texts)),
            }
        chunks = TextChunks(*normalize_texts(texts))
        phrase_counts = np.array(
            [counter.count(chunks) for counter in self.counters.values()]
        )
        bits = phrase_counts * np.array(
            [[counter.phrase_bits] for counter in self.counters.values()]
        )
        best = bits.argmin(axis=0)
        confidence = 1 / np.exp2(_DAMPING * (bits.min(axis=0) - bits)).sum(axis=0)
        expected_rate, random_rate = self.rates[best].T
        # Exclude the first phrase: every text needs one, so it carries no information.
        rate = (phrase_counts[best, np.arange(len(texts))] - 1) / np.maximum(
            chunks.lengths, 1
        )
        fit = np.clip(
            (random_rate - rate)
            / np.maximum(
                (1 - _PENALTY_THRESHOLD) * (random_rate - expected_rate), 1e-9
            ),
            0,
            1,
        )
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        labels = np.array(list(self.counters), object)[best]
        return {
            "lang_pred": np.where(has_letter, labels, UNDETERMINED),
            "score": np.where(has_letter, confidence * fit, 0.0),
        }


def build_reference(texts: Iterable[str], size: int) -> bytes:
    """Concatenate middle excerpts of the distinct texts, equally sized where length allows, up to ``size`` bytes."""
    data, offsets = normalize_texts(pa.array(sorted(set(texts)), pa.large_string()))
    samples = sorted(
        (data[start:end].tobytes() for start, end in zip(offsets, offsets[1:])), key=len
    )
    reference = bytearray()
    for i, sample in enumerate(samples):
        byte_budget = (size - len(reference)) // (len(samples) - i)
        reference += (b" " + sample[max(len(sample) - byte_budget, 0) // 2 :])[
            :byte_budget
        ]
    return bytes(reference)


def _language_reference(
    size: int, rows: Iterator[tuple]
) -> Iterator[tuple[str, bytes]]:
    langs, texts = zip(*rows)
    yield langs[0], build_reference(texts, size)


def _prefilter_sample(
    texts_df: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Keep rows whose hash (``lot``) is likely among the ``sample_size`` lowest for their language, plus a margin.

    The hashes are uniform, so each threshold can be estimated from the language's row count. The task for a language
    then receives the same small set of rows regardless of how many tasks read the corpus.
    """
    language_stats = (
        texts_df.groupBy("lang").agg(F.count("*"), F.min("lot")).take(max_languages + 1)
    )
    if len(language_stats) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    if not language_stats:
        return texts_df
    expected_rows = 2 * sample_size + _SAMPLE_MARGIN
    thresholds = [
        (lang, min(min_hash + 2**64 * expected_rows // count, 2**63 - 1))
        for lang, count, min_hash in language_stats
    ]
    threshold_by_lang = create_map(
        *(lit(value) for pair in thresholds for value in pair)
    )
    return texts_df.filter(col("lot") <= threshold_by_lang[col("lang")])


def fit_language_model(
    labelled_df: DataFrame,
    sample_documents: int = 256,
    reference_bytes: int = 48_000,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Only two parameters bound the training sample: up to ``sample_documents`` whole texts per language are sampled by a
    hash of ``doc_id`` and reduced to at most ``reference_bytes`` in total. Only those bytes are collected to the
    driver. Raises ``ValueError`` if there are more than ``max_languages`` labels.
    """
    texts_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    hashed_df = texts_df.select("lang", xxhash64("doc_id").alias("lot"), "text")
    sample_rank = row_number().over(Window.partitionBy("lang").orderBy("lot", "text"))
    candidates_df = _prefilter_sample(
        hashed_df, sample_documents, max_languages
    ).withColumn("drawn", sample_rank)
    sample_df = candidates_df.filter(col("drawn") <= sample_documents).select(
        "lang", "text"
    )
    reference_builder = partial(_language_reference, reference_bytes)
    return LanguageModel.of(
        dict(
            map_groups(
                sample_df,
                ["lang"],
                [],
                reference_builder,
                "lang string, reference binary",
            ).collect()
        )
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, based only on ``text``.

    The score is the confidence in the predicted language relative to the others, and falls to 0 for text that fits it
    no better than the random baseline. Text that is null or has no letters gets ``und`` and 0, as does every text if
    the model has no languages. Ties are broken by language name. Neither text length nor match length is capped.
    Rows are scored independently, so duplicates get the same result and empty input gives empty output. The two
    columns overwrite any existing columns with the same names.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    return with_arrow_columns(
        docs_df,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
        col("text"),
    )


def filter_by_language_score(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with a score of at least ``min_score``."""
    packed_df = docs_df.select(struct("*").alias("row"), "text")
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return identify_languages(packed_df, model).filter(is_confident).select("row.*")
