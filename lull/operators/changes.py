"""Change detection and upserts against existing downstream data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lag, struct, when

from lull.functions.timestamps import parse_stored_timestamp
from lull.operators.items import COMPACT_COLUMNS, to_compact_items
from lull.operators.latest import get_latest_per_key

RECORD_KEY = ("id", "first_event_timestamp")
_ATTRIBUTE_COLUMNS = COMPACT_COLUMNS[1:]


def diff_records(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes from ``old`` to ``new`` event-time records.

    Late events can only grow a burst, so a record has changed if and only if its event count has.
    The result has the columns of ``new`` (non-key columns are null for deletes), ``change_type``
    and ``old_total_events``.
    """
    old_count = col("old_total_events")
    new_count = col("total_events")
    old_totals = old.select(*RECORD_KEY, new_count.alias("old_total_events"))
    change_type = (
        when(old_count.isNull(), "insert")
        .when(new_count.isNull(), "delete")
        .otherwise("update")
    )
    joined = new.join(old_totals, list(RECORD_KEY), "full")
    return joined.filter(~old_count.eqNullSafe(new_count)).withColumn(
        "change_type", change_type
    )


def change_feed(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one keyed-table put per burst record, along with the item it replaces."""
    item = struct("last_event_timestamp", "total_events", "payload")
    puts = to_compact_items(records, ["record_no"]).withColumn(
        "put_before", lag(item).over(Window.partitionBy("id").orderBy("record_no"))
    )
    old_item = coalesce("put_before", "stored")
    return puts.join(stored.select("id", item.alias("stored")), "id", "left").select(
        "id",
        col("record_no").alias("put_no"),
        when(old_item.isNull(), "insert").otherwise("replace").alias("change_type"),
        *_ATTRIBUTE_COLUMNS,
        old_item["last_event_timestamp"].alias("old_last_event_timestamp"),
        old_item["total_events"].alias("old_total_events"),
        old_item["payload"].alias("old_payload"),
    )


def upsert_latest(entries: DataFrame, stored: DataFrame) -> DataFrame:
    """Upsert each id's latest log entry, unless the stored item is at least as recent.

    ``merge_action`` is ``inserted``, ``updated``, ``kept`` or, for ids without an entry,
    ``untouched``. An item whose timestamp cannot be parsed is updated.
    """
    latest = get_latest_per_key(
        entries, ["id"], ["last_event_timestamp", "entry_no"]
    ).withColumns(
        {"total_events": col("event_count"), "logged_time": col("last_event_timestamp")}
    )
    item = struct(*_ATTRIBUTE_COLUMNS)
    updates = to_compact_items(latest, ["logged_time"])
    joined = stored.select("id", item.alias("stored")).join(
        updates.select("id", "logged_time", item.alias("logged")), "id", "full"
    )
    action = (
        when(col("stored").isNull(), "inserted")
        .when(col("logged").isNull(), "untouched")
        .when(
            col("logged_time")
            <= parse_stored_timestamp(col("stored.last_event_timestamp")),
            "kept",
        )
        .otherwise("updated")
    )
    should_upsert = col("merge_action").isin("inserted", "updated")
    merged_item = when(should_upsert, col("logged")).otherwise(col("stored"))
    return joined.withColumn("merge_action", action).select(
        "id",
        "merge_action",
        *(merged_item[name].alias(name) for name in _ATTRIBUTE_COLUMNS),
    )
