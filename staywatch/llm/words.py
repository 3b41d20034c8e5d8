"""Vectorized word splitting, line splitting and n-gram hashing for batches of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Translation table that lowercases ASCII letters and maps term delimiters to 0.
_TERM_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


def byte_mask(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is True for ``byte_values``."""
    mask = np.zeros(256, bool)
    mask[list(byte_values)] = True
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each n in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the integer sum of ``values`` between each pair of consecutive bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the rolling hash of every sequence of ``n`` consecutive items."""
    count = max(len(hashes) - n + 1, 0)
    rolling_hashes = hashes[:count].copy()
    for offset in range(1, n):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += hashes[offset : offset + count]
    return rolling_hashes


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the boundary offsets of the texts. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


class Spans:
    """Maximal runs of bytes where ``mask`` is True. Spans never cross text boundaries."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, mask: np.ndarray) -> None:
        self.data, self.bounds = data, bounds
        continues_span = np.zeros(len(data) + 1, bool)
        continues_span[1:-1] = mask[1:] & mask[:-1]
        continues_span[bounds] = False
        self.starts = np.flatnonzero(mask & ~continues_span[:-1])
        self.ends = np.flatnonzero(mask & ~continues_span[1:]) + 1
        self.offsets = np.searchsorted(self.starts, bounds)
        self.counts = np.diff(self.offsets)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text containing each span."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def strings(self) -> pa.Array:
        """The bytes of each span."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        spans_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return spans_and_gaps.take(np.arange(0, len(offsets) - 1, 2))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each span's bytes; each distinct span is hashed once."""
        encoded = self.strings.dictionary_encode()
        uniques = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, uniques), np.uint64, len(uniques)
        )[encoded.indices.to_numpy()]

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each span in code points."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        span_indices = np.searchsorted(self.starts, continuations, "right") - 1
        return (
            self.ends
            - self.starts
            - np.bincount(span_indices, minlength=len(self.starts))
        )

    def in_code_points(self, *byte_offsets: np.ndarray) -> list[np.ndarray]:
        """Convert arrays of byte offsets into the texts to code point offsets."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        return [
            offsets - np.searchsorted(continuations, offsets)
            for offsets in byte_offsets
        ]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-span ``values`` for each text."""
        return segment_sums(values, self.offsets)

    def following(self) -> np.ndarray:
        """For each span, count the spans remaining in its text, including itself."""
        return self.offsets[1:][self.text_numbers] - np.arange(len(self.starts))

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text that match a ``byte_mask``."""
        return np.diff(np.searchsorted(np.flatnonzero(mask[self.data]), self.bounds))


def split_words(texts: pa.Array) -> Spans:
    """Split texts into words on ASCII whitespace."""
    data, bounds = utf8_bytes(texts)
    return Spans(data, bounds, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def split_terms(texts: pa.Array) -> Spans:
    """Split texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    data, bounds = utf8_bytes(texts)
    data = np.frombuffer(data.tobytes().translate(_TERM_BYTES), np.uint8)
    return Spans(data, bounds, data != 0)


def split_lines(words: Spans) -> tuple[Spans, np.ndarray]:
    """Return the non-empty lines of the underlying texts and a mask of the lines that contain a word."""
    lines = Spans(words.data, words.bounds, words.data != 0x0A)
    return lines, np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )


def duplicate_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated keys, and all occurrences after the first."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    group_starts = np.flatnonzero(
        np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])[: len(keys)]
    )
    group_sizes = np.diff(group_starts, append=len(keys))
    is_duplicated = np.empty(len(keys), bool)
    seen_before = np.ones(len(keys), bool)
    is_duplicated[order] = np.repeat(group_sizes > 1, group_sizes)
    seen_before[np.minimum.reduceat(order, group_starts)] = False
    return is_duplicated, seen_before
