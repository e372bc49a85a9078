"""Upserts into a keyed table of records, supporting arbitrarily late events.

Bind the table arguments with ``functools.partial`` to use these functions as micro-batch handlers.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros

from lull.functions.instants import DAY, floor_to, to_micros
from lull.operators.bursts import Measures, to_singleton_groups, merge, merge_nearby
from lull.operators.changes import diff_records
from lull.session import cached, spread
from lull.settings import DEFAULT_INTERVAL
from lull.sinks.keyed import KeyedTable
from lull.sinks.quarantine import quarantined
from lull.sinks.table import Table
from lull.sources.files import judged_elements

# A batch with more distinct event days than this is merged with all stored records for its ids.
_MAX_DAYS_TO_FILTER = 128


def absorb_events(
    records: KeyedTable,
    events: DataFrame,
    label: str,
    interval: float = DEFAULT_INTERVAL,
    measures: Measures | None = None,
) -> None:
    """Upsert events, however late, into event-time records keyed by id and first timestamp.

    Only the ids and days in the batch are looked up, and only changed records are written. When a
    record is extended backwards or merged into another, its old key is tombstoned.
    """
    groups = to_singleton_groups(events)
    if not records.exists():
        records.put(
            merge_nearby(groups, interval, measures=measures).drop("record_no"), label
        )
        return
    with cached(
        records.read(events, _build_day_overlap_filter(events, interval))
    ) as stored:
        combined = groups.unionByName(stored, allowMissingColumns=True)
        merged = merge_nearby(combined, interval, measures=measures)
        changes = diff_records(stored, merged).select(stored.columns)
        records.put(changes, label, deleted=col("total_events").isNull())


def _build_day_overlap_filter(events: DataFrame, interval: float) -> Column | None:
    """Build a predicate for records within ``interval`` of any day that contains an event.

    Return None if there are too many distinct days to filter on.
    """
    event_days = events.select(unix_micros(floor_to("event_ts", DAY))).distinct()
    days = {day for (day,) in event_days.take(_MAX_DAYS_TO_FILTER + 1)}
    if len(days) > _MAX_DAYS_TO_FILTER:
        return None
    margin = to_micros(interval)
    range_starts = sorted(day - margin for day in days if day - DAY not in days)
    range_ends = sorted(day + DAY + margin for day in days if day + DAY not in days)
    first_ts = col("first_event_timestamp")
    last_ts = col("last_event_timestamp")
    # Tombstones have no last timestamp, and must be read to supersede their earlier versions.
    overlap_conditions = (
        (first_ts <= timestamp_micros(lit(end)))
        & (last_ts.isNull() | (last_ts >= timestamp_micros(lit(start))))
        for start, end in zip(range_starts, range_ends)
    )
    return reduce(or_, overlap_conditions, lit(False))


def absorb_files(
    records: KeyedTable, quarantine: Table, files: DataFrame, label: str
) -> None:
    """Upsert events from JSON array files into one cumulative record per id.

    ``final_seq`` holds the ``file_id`` and ``pos`` of the latest event, and ``files`` counts the
    files in which the id has appeared.
    """
    validated = judged_elements(spread(files.select("file_id", "file_text")))
    with quarantined(validated, quarantine, label) as ingest_result:
        events = ingest_result.events.withColumn("seq", struct("file_id", "pos"))
        groups = merge(to_singleton_groups(events), ["id", "file_id"]).withColumn(
            "files", lit(1)
        )
        if records.exists():
            groups = groups.drop("file_id").unionByName(records.read(events))
        records.put(merge(groups, ["id"], {"files": F.sum}), label)
