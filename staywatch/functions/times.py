"""UTC time arithmetic on epoch values, so that results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_millis,
    unix_seconds,
)

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS = 1_000_000


def period_no(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``, counted from the epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(period_index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_seconds(period_index * period_seconds)


def floor_time(timestamp: Column | str, period_seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``period_seconds``."""
    return period_start(period_no(timestamp, period_seconds), period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return date_from_unix_date(period_no(timestamp, DAY).cast("int"))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in milliseconds, truncating each to millisecond precision first."""
    return unix_millis(end) - unix_millis(start)
