"""Bitmaps that store sets of integers, such as offsets, in 64-bit words.

A value belongs to word ``value >> 6``. Setting a bit is idempotent, so aggregating words with ``bit_or``
deduplicates exactly, and up to 64 adjacent values are shuffled as a single row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    explode,
    length,
    lit,
    sequence,
    shiftright,
)

WORD_BITS = 64


def _shift_left(bits: int, shift: Column) -> Column:
    return call_function(
        "shiftleft",
        lit(bits).cast("bigint"),
        shift.bitwiseAND(WORD_BITS - 1).cast("int"),
    )


def word_index(value: Column | str) -> Column:
    """Return the index of the word that contains ``value``."""
    return shiftright(value, 6)


def bit_mask(value: Column) -> Column:
    """Return a mask with only the bit for ``value`` set."""
    return _shift_left(1, value)


def lower_bits_mask(value: Column) -> Column:
    """Return a mask of all bits below the bit for ``value`` in the same word."""
    return bitwise_not(_shift_left(-1, value))


def highest_bit(word: Column) -> Column:
    """Return the position (0 to 63) of the highest set bit in a nonzero word."""
    return length(F.bin(word)) - 1


def explode_bit_positions() -> Column:
    """Generate one row for each bit position from 0 to 63."""
    return explode(sequence(lit(0), lit(WORD_BITS - 1)))
