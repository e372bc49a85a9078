"""Extract fields from schemaless JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from lull.functions.json_values import with_members


def with_string_member(
    events: DataFrame, name: str, payload: Column | None = None
) -> DataFrame:
    """Add the top-level payload field ``name`` as a column; null if missing or not a string."""
    payload_col = col("payload") if payload is None else payload
    parsed = with_members(events, "_payload", payload_col, [name])
    value = when(col(f"_payload_{name}_type") == "string", col(f"_payload_{name}_text"))
    return parsed.select(*events.columns, value.alias(name))
