"""Downstream record formats: put-item envelopes and compact keyed items."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    struct,
    substring_index,
    when,
)

from lull.functions.columns import with_columns_once
from lull.functions.instants import format_iso_timestamp
from lull.functions.timestamps import parse_stored_timestamp

DEFAULT_TABLE_NAME = "conflated_events"

# Envelope attributes and their type tags: S for strings, N for string-encoded numbers.
ATTRIBUTE_TYPES = {
    "id": "S",
    "first_event_timestamp": "S",
    "last_event_timestamp": "S",
    "event_count": "N",
    "final_payload": "S",
    "conflation_timestamp": "S",
}
ITEM_TYPE = "struct<{}>".format(
    ", ".join(f"{name}: struct<{tag}: string>" for name, tag in ATTRIBUTE_TYPES.items())
)
ENVELOPE_SCHEMA = (
    f"operation string, table_name string, item {ITEM_TYPE}, timestamp string"
)

COMPACT_COLUMNS = (
    "id",
    "last_event_timestamp",
    "total_events",
    "conflation_timestamp",
    "payload",
)
_TIMESTAMP_COLUMNS = (
    "first_event_timestamp",
    "last_event_timestamp",
    "conflation_timestamp",
)


def to_envelopes(
    records: DataFrame,
    table_name: str = DEFAULT_TABLE_NAME,
    extra_cols: Sequence[str] = (),
    now: datetime | None = None,
) -> DataFrame:
    """Wrap records in put-item envelopes, with the write time in UTC and no offset suffix.

    ``extra_cols`` are passed through alongside the item, for example to track lineage.
    """
    values = {
        "id": col("id"),
        "event_count": col("total_events").cast("string"),
        "final_payload": coalesce("final_payload", lit("null")),
        **{name: format_iso_timestamp(name) for name in _TIMESTAMP_COLUMNS},
    }
    item = (
        struct(values[name].alias(tag)).alias(name)
        for name, tag in ATTRIBUTE_TYPES.items()
    )
    written_at = format_iso_timestamp(current_timestamp() if now is None else lit(now))
    return records.select(
        lit("put_item").alias("operation"),
        lit(table_name).alias("table_name"),
        struct(*item).alias("item"),
        substring_index(written_at, "+", 1).alias("timestamp"),
        *extra_cols,
    )


def to_compact_items(records: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Project records onto the keyed table's five string attributes, plus ``extra_cols``."""
    return records.select(
        "id",
        format_iso_timestamp("last_event_timestamp").alias("last_event_timestamp"),
        col("total_events").cast("string").alias("total_events"),
        format_iso_timestamp("conflation_timestamp").alias("conflation_timestamp"),
        col("final_payload").alias("payload"),
        *extra_cols,
    )


def flatten_envelopes(envelopes: DataFrame) -> DataFrame:
    """Replace ``item`` with one string column per attribute."""
    attributes = {name: col("item")[name][tag] for name, tag in ATTRIBUTE_TYPES.items()}
    return envelopes.withColumns(attributes).drop("item")


def decode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Replace ``item`` with typed columns (null if invalid); ``sound`` flags fully valid rows."""
    flattened = flatten_envelopes(envelopes).withColumnsRenamed(
        {name: f"_{name}" for name in _TIMESTAMP_COLUMNS}
    )
    parsed = with_columns_once(
        flattened,
        **{
            name: parse_stored_timestamp(col(f"_{name}")) for name in _TIMESTAMP_COLUMNS
        },
    )
    raw_count = col("event_count")
    count = when(raw_count.rlike(r"\A(?!0+\z)\d{1,9}\z"), raw_count.try_cast("long"))
    is_valid = reduce(and_, (col(name).isNotNull() for name in ATTRIBUTE_TYPES))
    other_cols = [name for name in envelopes.columns if name != "item"]
    return parsed.withColumn("event_count", count).select(
        *other_cols, *ATTRIBUTE_TYPES, is_valid.alias("sound")
    )


def get_valid_entries(envelopes: DataFrame) -> DataFrame:
    """Decode envelopes and keep those whose attributes are all valid."""
    return decode_envelopes(envelopes).filter("sound").drop("sound")
