"""Parsing and serialization for the ``name,gender,stay time`` line format.

The format is not CSV: every comma is a delimiter, quotes are literal characters, an empty field
parses as the empty string, and fields after the third are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    when,
)

_FIELD = "[^,]*+"
_NUMBER = "[+-]?[0-9]++"
_PADDING = r"[\x00-\x20]*+"


def _capture(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def _extract_stay_digits(line: Column, trim: bool) -> Column:
    padding = _PADDING if trim else ""
    return _capture(line, rf"\A{_FIELD},{_FIELD},{padding}({_NUMBER}){padding}(?:,|\z)")


def name_field(line: Column) -> Column:
    """Extract the first field verbatim."""
    return substring_index(line, ",", 1)


def gender_field(line: Column) -> Column:
    """Extract the second field verbatim. Assumes the line has at least two fields."""
    return substring_index(substring_index(line, ",", 2), ",", -1)


def stay_time_field(line: Column, trim: bool = False) -> Column:
    """Parse the third field as a 32-bit integer, returning null if the line is invalid.

    Only ASCII digits with an optional sign are accepted. With ``trim``, surrounding spaces and
    control characters are ignored.
    """
    return _extract_stay_digits(line, trim).try_cast("int")


def parse_error_reason(line: Column) -> Column:
    """Return the error reason for a line whose stay time fails strict (untrimmed) parsing."""
    return (
        when(~line.rlike(rf"\A{_FIELD},{_FIELD},"), "too_few_fields")
        .when(_extract_stay_digits(line, trim=True).isNull(), "not_integer")
        .when(stay_time_field(line, trim=True).isNull(), "out_of_range")
        .otherwise("padded")
    )


def total_field(line: Column) -> Column:
    """Parse the total from a ``name,total`` line as a 64-bit integer, returning null for any other input."""
    return _capture(line, rf"\A{_FIELD},({_NUMBER})\z").try_cast("bigint")


def join_fields(*fields: Column | str) -> Column:
    """Join the fields with commas. A null field makes the whole line null instead of shifting later fields."""
    parts: list[Column] = []
    for field in fields:
        parts += [
            lit(","),
            (col(field) if isinstance(field, str) else field).cast("string"),
        ]
    return concat(*parts[1:])


def serialization_error_reason(
    name: Column, gender: Column, stay_time: Column
) -> Column:
    """Return the reason these fields cannot be serialized losslessly as a line, or null if they can."""
    return (
        when(name.isNull(), "no_name")
        .when(stay_time.isNull(), "no_stay_time")
        .when(gender.isNull(), "no_gender")
        .when(name.contains(",") | gender.contains(","), "comma_in_field")
    )
