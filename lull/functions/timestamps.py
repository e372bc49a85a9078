"""Parsers for the timestamps that producers send and that the sinks write.

Spark's built-in cast is both too lenient (``now``, ``2025-03``, padding, zone names) and too strict
(compact ISO 8601, offsets beyond 18 hours), so a regex validates the format and the cast only
validates that the date and time exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat,
    date_add,
    lit,
    make_date,
    regexp_extract,
    regexp_replace,
    rpad,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    weekofyear,
    when,
)

from lull.functions.columns import with_columns_once
from lull.functions.instants import MINUTE, SECOND, add_micros

# ISO 8601 calendar date, extended or compact; hour, minute, second, fraction and zone are optional.
_ISO_PATTERN = (
    r"\A(?!0000)(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)"
    r"(?:[T ](?<hour>\d\d)"
    r"(?:(?<colon>:?)(?<minute>\d\d)(?:\k<colon>(?<second>\d\d)(?:[.,](?<fraction>\d+))?)?)?"
    r"(?:Z|(?<sign>[+-])(?<zoneHour>[01]\d|2[0-3])(?::?(?<zoneMinute>[0-5]\d))?)?)?\z"
)
# ISO 8601 week date, accepted in place of a calendar date: year, dash, week and optional weekday.
_WEEK_DATE_PATTERN = r"\A(?!0000)(\d{4})(-?)W(\d\d)(?:\2([1-7]))?(?=[T ]|\z)"
_LOCAL_DIGITS = "${year}${month}${day}${hour}${minute}${second}${fraction}"
_ZONE_DIGITS = "${sign}${zoneHour}${zoneMinute}"
_DIGIT_GROUPS = r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)(\d{6})"

# Fast path for the common format, which a direct cast parses correctly and several times faster.
_CASTABLE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-](?:0\d|1[0-7]):[0-5]\d)\z"

# The exact format that the sinks write.
_STORED_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{6})?[+-]\d\d:\d\d\z"

# Microseconds since the epoch at the start of year 1 and at the end of year 9999.
_MIN_EPOCH_MICROS = -62_135_596_800_000_000
_MAX_EPOCH_MICROS = 253_402_300_799_999_999


def with_parsed_timestamp(
    df: DataFrame, name: str, text: Column, value_type: Column
) -> DataFrame:
    """Add a timestamp column parsed from a JSON value's text and type, or null if invalid.

    Strings are ISO 8601, numbers are Unix seconds, and true and false count as 1 and 0.
    """
    calendar_text = col("_calendar_text")
    numeric_timestamp = col("_as_number")
    timestamp = (
        when(value_type == "string", parse_iso_timestamp(calendar_text))
        .when(value_type == "boolean", timestamp_seconds((text == "true").cast("int")))
        .otherwise(numeric_timestamp)
    )
    parsed = with_columns_once(
        df,
        _calendar_text=when(
            text.contains("W"), _week_date_to_calendar_date(text)
        ).otherwise(text),
        _as_number=when(value_type == "number", parse_unix_timestamp(text)),
        **{name: timestamp},
    )
    return parsed.drop(calendar_text, numeric_timestamp)


def timestamp_status(timestamp: Column, value_type: Column) -> Column:
    """Return ``ok``, or the reason a value of the given type failed to parse."""
    return (
        when(timestamp.isNotNull(), "ok")
        .when(value_type == "string", "invalid_iso")
        .when(value_type == "number", "out_of_range")
        .when(value_type.isNotNull(), "unsupported_type")
    )


def _week_date_to_calendar_date(text: Column) -> Column:
    """Replace a leading ISO week date with its calendar date, or return null if it is invalid."""
    year, week, weekday = (
        regexp_extract(text, _WEEK_DATE_PATTERN, n).try_cast("int") for n in (1, 3, 4)
    )
    # 4 January is always in week 1.
    date_in_week = date_add(make_date(year, lit(1), lit(4)), 7 * (week - 1))
    day = date_add(trunc(date_in_week, "week"), coalesce(weekday, lit(1)) - 1)
    calendar_text = concat(
        day.cast("string"), regexp_replace(text, _WEEK_DATE_PATTERN, "")
    )
    return when(weekofyear(date_in_week) == week, calendar_text)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ISO 8601 text, defaulting to UTC and midnight and truncating to microseconds."""
    digits = rpad(regexp_replace(text, _ISO_PATTERN, _LOCAL_DIGITS), 20, "0")
    local_time = regexp_replace(
        digits, _DIGIT_GROUPS, "$1-$2-$3T$4:$5:$6.$7Z"
    ).try_cast("timestamp")
    signed_hhmm = rpad(
        regexp_replace(text, _ISO_PATTERN, _ZONE_DIGITS), 5, "0"
    ).try_cast("long")
    offset_minutes = signed_hhmm - 40 * (signed_hhmm / 100).cast("long")
    return when(text.rlike(_CASTABLE_PATTERN), text.try_cast("timestamp")).when(
        text.rlike(_ISO_PATTERN), add_micros(local_time, offset_minutes * -MINUTE)
    )


def parse_unix_timestamp(number_text: Column, unit: int = SECOND) -> Column:
    """Parse epoch time in units of ``unit`` microseconds; return null outside years 1 to 9999."""
    # The cost of rescaling a decimal grows with its exponent, so handle extreme values first.
    magnitude = F.abs(number_text.try_cast("double"))
    bounded_text = when(magnitude < 1e-15, "0").when(magnitude < 1e15, number_text)
    exact_micros = bounded_text.try_cast("decimal(30,15)") * lit(unit).cast(
        "decimal(7,0)"
    )
    micros = bround(exact_micros).try_cast("bigint")
    return when(
        micros.between(_MIN_EPOCH_MICROS, _MAX_EPOCH_MICROS), timestamp_micros(micros)
    )


def parse_stored_timestamp(text: Column) -> Column:
    """Parse a timestamp in the sink format, with any offset; return null for other formats."""
    return when(text.rlike(_STORED_PATTERN), parse_iso_timestamp(text))


def parse_stored_local_time(text: Column) -> Column:
    """Parse an envelope's timezone-naive write time as UTC."""
    return parse_stored_timestamp(concat(text, lit("+00:00")))
