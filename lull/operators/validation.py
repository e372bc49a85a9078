"""Ordered validation rules that turn raw JSON into typed events or dead letters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    current_timestamp,
    lit,
    struct,
    to_json,
    when,
)

from lull.functions.columns import map_lookup, with_columns_once
from lull.functions.instants import MILLISECOND, format_iso_timestamp
from lull.functions.json_values import with_members
from lull.functions.timestamps import (
    timestamp_status,
    parse_unix_timestamp,
    with_parsed_timestamp,
)

VALID = "valid"

# The error message for each rule, in evaluation order.
ERROR_PREFIX = "Failed to process event data: "
ERRORS = {
    "not_object": "Event data must be a dictionary",
    "missing_id": "Event data missing required field: 'id'",
    "missing_timestamp": "Event data missing required field: 'timestamp'",
    "missing_payload": "Event data missing required field: 'payload'",
    "empty_id": "Event ID cannot be empty",
    "bad_timestamp": "Invalid timestamp format",
    "bad_payload": "Event payload must be a dictionary",
}

# Characters trimmed from ids: those with the Unicode White_Space property, and the four
# information separators.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\x1c\x1d\x1e\x1f"
)

# Matches the compact JSON of non-string values that count as an empty id.
_EMPTY_ID = r"\A(?:null|false|-?[0.]+(?:[eE].*)?|\[\]|\{\})\z"

_UNKNOWN_ID = "unknown"
_EVENT_COLUMNS = ("id", "event_ts", "payload")
_ERROR_COLUMNS = ("event_data", "detail", "logged_id")
_DIAGNOSTIC_COLUMNS = ("raw_id", "id_is_string", "timestamp_status", "parsed_ts")


def validate_text(
    messages: DataFrame, text: str = "body", repair: bool = False
) -> DataFrame:
    """Validate the JSON in the column ``text``, regardless of size or nesting depth, and add:

    ``outcome``
        ``valid`` or the first rule in :data:`ERRORS` that fails
    ``id``, ``event_ts``, ``payload``
        the normalised event; null unless valid
    ``event_data``, ``detail``, ``logged_id``
        the input, the offending type or value, and an id that is safe to log; null if valid
    ``raw_id``, ``id_is_string``, ``timestamp_status``, ``parsed_ts``
        the untrimmed id and the timestamp parse result, regardless of the outcome

    With ``repair``, a double-encoded event or payload is decoded, and a number too large for Unix
    seconds is parsed as Unix milliseconds.
    """
    parsed = (_parse_and_repair_fields if repair else _parse_event_fields)(
        messages, col(text)
    )
    return _apply_validation_rules(parsed, col(text), messages.columns)


def validate_typed(rows: DataFrame) -> DataFrame:
    """Validate that typed rows have an id and a timestamp, without normalising them."""
    outcome = (
        when(col("id").isNull(), "missing_id")
        .when(col("event_ts").isNull(), "missing_timestamp")
        .otherwise(VALID)
    )
    raw_event = struct(
        "id", format_iso_timestamp("event_ts").alias("timestamp"), "payload"
    )
    return rows.withColumns(
        {
            "outcome": outcome,
            "event_data": when(outcome != VALID, to_json(raw_event)),
            "detail": lit(None).cast("string"),
            "logged_id": when(outcome != VALID, coalesce("id", lit(_UNKNOWN_ID))),
        }
    )


def valid_events(validated: DataFrame) -> DataFrame:
    """Return the valid rows as typed events, preserving their source columns."""
    valid_rows = validated.filter(col("outcome") == VALID)
    return valid_rows.drop("outcome", *_ERROR_COLUMNS, *_DIAGNOSTIC_COLUMNS)


def dead_letters(validated: DataFrame, failed_at: Column | None = None) -> DataFrame:
    """Return the malformed rows with ``error`` and ``failed_at`` (default: the current time)."""
    return (
        validated.filter(col("outcome") != VALID)
        .withColumn(
            "error", concat(lit(ERROR_PREFIX), map_lookup(col("outcome"), ERRORS))
        )
        .withColumn(
            "failed_at", current_timestamp() if failed_at is None else failed_at
        )
        .drop(*_EVENT_COLUMNS, *_DIAGNOSTIC_COLUMNS)
    )


def drop_diagnostic_columns(validated: DataFrame) -> DataFrame:
    """Drop the columns that neither events nor dead letters need, before caching."""
    return validated.drop(*_DIAGNOSTIC_COLUMNS)


def _parse_event_fields(rows: DataFrame, text: Column) -> DataFrame:
    """Extract the three required fields, and normalise the id and the timestamp."""
    extracted = with_members(
        rows, "_sent", text, ["id", "timestamp", "payload"], spelled=["id"]
    )
    trimmed = with_columns_once(extracted, _id=btrim("_sent_id_text", lit(WHITE_SPACE)))
    timestamp_text = col("_sent_timestamp_text")
    timestamp_type = col("_sent_timestamp_type")
    return with_parsed_timestamp(trimmed, "_instant", timestamp_text, timestamp_type)


def _parse_and_repair_fields(rows: DataFrame, text: Column) -> DataFrame:
    def get_string_value(prefix: str) -> Column:
        return when(col(f"{prefix}_type") == "string", col(f"{prefix}_text"))

    parsed = _parse_event_fields(
        with_members(rows, "_outer", text, []),
        coalesce(get_string_value("_outer"), text),
    )
    decoded = with_members(parsed, "_inner", get_string_value("_sent_payload"), [])
    epoch_text = when(
        col("_sent_timestamp_type") == "number", col("_sent_timestamp_text")
    )
    decoded_payload_type = when(col("_inner_type") == "object", "object")
    return with_columns_once(
        decoded, _as_millis=parse_unix_timestamp(epoch_text, MILLISECOND)
    ).withColumns(
        {
            "_instant": coalesce("_instant", "_as_millis"),
            "_sent_payload_type": coalesce(decoded_payload_type, "_sent_payload_type"),
        }
    )


def _apply_validation_rules(
    parsed: DataFrame, raw_text: Column, source_columns: list[str]
) -> DataFrame:
    raw_id = col("_sent_id_text")
    id_is_string = col("_sent_id_type") == "string"
    timestamp_type = col("_sent_timestamp_type")
    payload_type = col("_sent_payload_type")
    parsed_ts = col("_instant")
    outcome = col("outcome")
    root_type = coalesce("_sent_type", lit("no single JSON value"))
    first_failed_rule = (
        when(root_type != "object", "not_object")
        .when(raw_id.isNull(), "missing_id")
        .when(timestamp_type.isNull(), "missing_timestamp")
        .when(payload_type.isNull(), "missing_payload")
        .when(
            (col("_id") == "") | (~id_is_string & raw_id.rlike(_EMPTY_ID)), "empty_id"
        )
        .when(parsed_ts.isNull(), "bad_timestamp")
        .when(payload_type != "object", "bad_payload")
        .otherwise(VALID)
    )
    status = timestamp_status(parsed_ts, timestamp_type)
    quote = when(id_is_string, '"').otherwise("")
    detail = (
        when(outcome == "not_object", concat(lit("got "), root_type))
        .when(outcome == "bad_payload", concat(lit("got "), payload_type))
        .when(outcome == "empty_id", concat(lit("got "), quote, raw_id, quote))
        .when(
            outcome == "bad_timestamp",
            concat(status, lit(": "), "_sent_timestamp_text"),
        )
    )
    is_loggable = id_is_string | raw_id.rlike(r"\A-?[1-9]\d*\z")
    is_valid = outcome == VALID
    return with_columns_once(parsed, outcome=first_failed_rule).select(
        *source_columns,
        outcome,
        when(is_valid, col("_id")).alias("id"),
        when(is_valid, parsed_ts).alias("event_ts"),
        when(is_valid, col("_sent_payload_text")).alias("payload"),
        when(~is_valid, raw_text).alias("event_data"),
        detail.alias("detail"),
        when(~is_valid, when(is_loggable, raw_id).otherwise(_UNKNOWN_ID)).alias(
            "logged_id"
        ),
        raw_id.alias("raw_id"),
        id_is_string.alias("id_is_string"),
        status.alias("timestamp_status"),
        parsed_ts.alias("parsed_ts"),
    )
