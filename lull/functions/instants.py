"""Microsecond arithmetic, truncation and formatting of timestamps, always in UTC."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MILLISECOND = 1_000
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Exceeds the supported date range, but can be added to any timestamp in it without overflow.
_MAX_SPAN_MICROS = 10**18
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def to_micros(seconds: float) -> int:
    """Convert a setting in seconds to whole microseconds."""
    return round(min(seconds * SECOND, _MAX_SPAN_MICROS))


def epoch_micros(instant: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the epoch."""
    return (instant - _EPOCH) // timedelta(microseconds=1)


def from_epoch_micros(micros: int) -> datetime:
    """Convert microseconds since the epoch to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def add_micros(instant: Column | str, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to a timestamp."""
    return timestamp_micros(unix_micros(instant) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def floor_to(instant: Column | str, micros: int) -> Column:
    """Round a timestamp down to a multiple of ``micros`` since the epoch."""
    since_epoch = unix_micros(instant)
    return timestamp_micros(since_epoch - pmod(since_epoch, lit(micros)))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        (unix_seconds(floor_to(instant, DAY)) / 86_400).cast("int")
    )


def ntz_to_utc(timestamp_ntz: Column) -> Column:
    """Interpret a ``TIMESTAMP_NTZ`` as a UTC timestamp."""
    since_epoch = (timestamp_ntz - expr(_EPOCH_NTZ)).cast("interval second")
    return timestamp_seconds(since_epoch.cast("decimal(20,6)"))


def format_iso_timestamp(instant: Column | str) -> Column:
    """Format a timestamp like ``2025-03-03T08:00:05+00:00``, with microseconds if nonzero."""
    truncated = timestamp_add("SECOND", unix_seconds(instant), expr(_EPOCH_NTZ))
    fraction = pmod(unix_micros(instant), lit(SECOND))
    fraction_suffix = concat(lit("."), lpad(fraction.cast("string"), 6, "0"))
    return concat(
        replace(truncated.cast("string"), lit(" "), lit("T")),
        when(fraction == 0, "").otherwise(fraction_suffix),
        lit("+00:00"),
    )
