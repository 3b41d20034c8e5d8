"""Message wire format: keys are four-byte big-endian signed integers and values are UTF-8 text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    is_valid_utf8,
    lit,
    lpad,
    make_valid_utf8,
    octet_length,
    shiftleft,
    shiftright,
    unhex,
    when,
)

_KEY_BYTES = 4


def wrap_to_int32(value: Column) -> Column:
    """Interpret the low 32 bits of a 64-bit integer as a signed integer."""
    return shiftright(shiftleft(value, 32), 32).cast("int")


def encode_key(key: Column) -> Column:
    """Encode a 32-bit integer as key bytes. Nulls are preserved."""
    unsigned = key.cast("bigint").bitwiseAND(0xFFFFFFFF)
    return unhex(lpad(F.hex(unsigned), 2 * _KEY_BYTES, "0"))


def decode_key(key: Column) -> Column:
    """Decode key bytes as an integer, returning null if the key is null or not four bytes long."""
    unsigned = conv(F.hex(key), 16, 10).cast("bigint")
    return when(octet_length(key) == _KEY_BYTES, wrap_to_int32(unsigned))


def is_bad_key(key: Column) -> Column:
    """Check whether a key is non-null but cannot be decoded as an integer."""
    return key.isNotNull() & (octet_length(key) != _KEY_BYTES)


def encode_text(text: Column) -> Column:
    """Encode text as UTF-8 bytes. Nulls are preserved."""
    return text.cast("binary")


def decode_text(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD. Nulls are preserved."""
    return make_valid_utf8(value.cast("string"))


def is_bad_text(value: Column) -> Column:
    """Check whether a value is non-null but not valid UTF-8."""
    return value.isNotNull() & ~is_valid_utf8(value.cast("string"))


def payload_bytes(key: Column, value: Column) -> Column:
    """Return the combined size of a message's key and value in bytes."""
    return coalesce(octet_length(key), lit(0)) + coalesce(octet_length(value), lit(0))


def log_line(template: str, *columns: str) -> Column:
    """Fill each ``{}`` placeholder in ``template`` with a column value, rendering nulls as the string ``null``."""
    prefix, *literals = template.split("{}")
    parts = [lit(prefix)]
    for column, literal in zip(columns, literals, strict=True):
        parts += [coalesce(col(column).cast("string"), lit("null")), lit(literal)]
    return concat(*parts)
