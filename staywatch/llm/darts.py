"""Weighted sets of word shingles, and their DartMinHash signatures (Christiani, 2020).

Each element has a plane with a weight axis and a rank axis, divided into unit regions. A region's hash determines
the number and positions of its darts, so the darts are the same for all texts. A text selects the darts below its
weight for the element. Each dart maps to one signature coordinate, which keeps the dart with the minimum rank. The
probability that two texts agree in a coordinate then equals their weighted Jaccard similarity.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staywatch.llm.words import (
    GOLDEN_GAMMA,
    concat_ranges,
    ngram_hashes,
    mix64,
    split_words,
)

# Hash thresholds for a region to contain 0, 1, 2, ... darts: the Poisson(1) CDF scaled to 64 bits.
_POISSON_THRESHOLDS = np.array(
    [
        int(cdf * 2**64)
        for cdf in accumulate(math.exp(-1) / math.factorial(n) for n in range(14))
    ],
    np.uint64,
)
_ROW_STEP = np.uint64(0xD1B54A32D192ED03)
_LOW_BITS = np.uint64(0xFFFFFFFF)


def weighted_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's shingle keys, one per unit of weight: the n-th occurrence of a shingle gets its n-th key.

    Shingling is case-insensitive. A text that is empty or shorter than a shingle yields a single shingle. The
    intersection over union of two texts' keys is their weighted Jaccard similarity.
    """
    words = split_words(pc.utf8_lower(texts))
    keys_per_text = []
    for start, end in zip(words.offsets, words.offsets[1:]):
        hashes = words.hashes[start:end]
        if len(hashes) < shingle_words:
            hashes = np.pad(hashes, (0, shingle_words - len(hashes)))
        shingles = np.sort(ngram_hashes(hashes, shingle_words))
        occurrence = np.arange(len(shingles)) - np.searchsorted(shingles, shingles)
        keys_per_text.append(mix64(mix64(shingles) + occurrence.view(np.uint64)))
    return keys_per_text


def similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Return the exact weighted Jaccard similarity of two key arrays from ``weighted_shingles``."""
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return intersection_size / (len(left) + len(right) - intersection_size)


def minhash_signature(keys: np.ndarray, size: int) -> np.ndarray:
    """Return the minimum dart rank for each of ``size`` signature coordinates.

    Only the lowest rows of regions are scanned: enough for size * (ln size + 2) darts, doubling while any coordinate
    is empty. The cost is therefore roughly the total weight plus that dart count, rather than weight times size.
    """
    min_ranks = np.full(size, np.iinfo(np.uint64).max)
    start_row = 0
    end_row = math.ceil(size * (math.log(size) + 2) / len(keys))
    while True:
        row_numbers = np.arange(start_row, end_row, dtype=np.uint64)
        regions = mix64(keys + row_numbers[:, None] * _ROW_STEP).ravel()
        counts = np.searchsorted(_POISSON_THRESHOLDS, regions)
        darts = mix64(
            np.repeat(regions, counts)
            + (concat_ranges(counts) + 1).view(np.uint64) * GOLDEN_GAMMA
        )
        dart_rows = np.repeat(
            row_numbers, counts.reshape(len(row_numbers), -1).sum(axis=1)
        )
        coordinates = ((darts & _LOW_BITS) * np.uint64(size)) >> np.uint64(32)
        ranks = (dart_rows << np.uint64(32)) | (darts >> np.uint64(32))
        np.minimum.at(min_ranks, coordinates.view(np.int64), ranks)
        if min_ranks.max() >> np.uint64(32) < end_row:
            return min_ranks
        start_row, end_row = end_row, 2 * end_row


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature (row), seeded by band index so that different bands hash differently."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for coordinate in np.moveaxis(
        signatures.reshape(len(signatures), num_bands, -1), 2, 0
    ):
        keys = mix64(keys * GOLDEN_GAMMA + coordinate)
    return keys.view(np.int64)
