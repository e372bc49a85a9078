"""Build events from tables that already have typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, to_json
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from lull.functions.instants import ntz_to_utc
from lull.functions.timestamps import parse_iso_timestamp, parse_unix_timestamp
from lull.operators.cleaning import drop_incomplete_rows


def events_from(
    df: DataFrame, id: str, timestamp: str, payload: str, seq: str | None = None
) -> DataFrame:
    """Map the given columns to the event schema, dropping rows without an id or a timestamp.

    Args:
        id: a column of any type; it is cast to string.
        timestamp: a timestamp, a timestamp_ntz or date (assumed UTC), ISO string or Unix seconds.
        payload: a string, which is kept unchanged, or a struct, map or variant, serialized as JSON.
        seq: tiebreaker for equal timestamps. Remaining ties go to the greater payload string.
    """
    raw_ts = df[timestamp]
    match df.select(raw_ts).schema[0].dataType:
        case TimestampType():
            event_ts = raw_ts
        case TimestampNTZType() | DateType():
            event_ts = ntz_to_utc(raw_ts.cast("timestamp_ntz"))
        case StringType():
            event_ts = parse_iso_timestamp(raw_ts)
        case NumericType():
            event_ts = parse_unix_timestamp(raw_ts.cast("string"))
        case unsupported_type:
            raise TypeError(
                f"Unsupported timestamp type: {unsupported_type.simpleString()}"
            )
    is_string_payload = isinstance(df.select(payload).schema[0].dataType, StringType)
    events_df = df.select(
        df[id].cast("string").alias("id"),
        event_ts.alias("event_ts"),
        (df[payload] if is_string_payload else to_json(payload)).alias("payload"),
        (lit(0).cast("long") if seq is None else df[seq]).alias("seq"),
    )
    return drop_incomplete_rows(events_df)
