"""Conflation without an event limit, using partial aggregation before the shuffle.

A *group* is a partial aggregate of one id's events, and groups can be merged in any order. Time is
divided into buckets (the ``cell`` column) one interval wide, so events in the same bucket belong to
the same burst. Events are pre-aggregated per bucket, which reduces hot keys map-side. Only the
buckets are then sorted per id: at most 2,880 a day at the default interval, regardless of volume.

Columns of a group, besides its keys:

``opened_at``, ``first_seq``, ``first_event_timestamp``
    clock time, ``seq`` and ``event_ts`` of its first event
``last_at``, ``final_seq``, ``last_event_timestamp``, ``final_payload``
    clock time, ``seq``, ``event_ts`` and payload of its last event
``total_events``
    number of events in the group
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    least,
    lit,
    struct,
    when,
)

from lull.functions.instants import floor_to, micros_between, add_micros, to_micros
from lull.operators.timeline import preceding_rows_frame, cumulative_frame
from lull.settings import DEFAULT_INTERVAL

EVENT_TIME = "event_ts"
ARRIVAL_TIME = "arrived_at"

RECORD_COLUMNS = (
    "id",
    "first_event_timestamp",
    "last_event_timestamp",
    "total_events",
    "final_payload",
    "conflation_timestamp",
)
FIRST_EVENT_COLUMNS = ("opened_at", "first_seq", "first_event_timestamp")
LAST_EVENT_COLUMNS = ("last_at", "final_seq", "last_event_timestamp", "final_payload")

# Extra output columns, each mapped to an aggregate that can be reapplied to partial results.
Measures = Mapping[str, Callable[[str], Column]]


def conflate(
    events: DataFrame,
    interval: float = DEFAULT_INTERVAL,
    clock: str = EVENT_TIME,
    keys: Sequence[str] = ("id",),
    measures: Measures | None = None,
) -> DataFrame:
    """Return one record per burst; a gap over ``interval`` seconds on ``clock`` ends a burst.

    Events are ordered by ``clock`` and ``seq``. With :data:`ARRIVAL_TIME` this reproduces the live
    timers, so the last arrival is the final event even if its event timestamp is older.

    Returns:
        Groups with ``record_no`` (1-based per key) and ``conflation_timestamp``.
    """
    return merge_nearby(to_singleton_groups(events, clock), interval, keys, measures)


def conflate_all(
    events: DataFrame,
    clock: str = EVENT_TIME,
    keys: Sequence[str] = ("id",),
    now: datetime | None = None,
) -> DataFrame:
    """Return one record per key, as if the log were replayed before any timer could fire."""
    run_time = current_timestamp() if now is None else lit(now)
    return merge(to_singleton_groups(events, clock), keys).withColumn(
        "conflation_timestamp", run_time
    )


def conflate_as_of(
    events: DataFrame,
    cutoff: datetime,
    interval: float = DEFAULT_INTERVAL,
    clock: str = EVENT_TIME,
) -> DataFrame:
    """Conflate up to ``cutoff``, marking completed bursts ``idle`` and pending ones ``drain``."""
    return flush_pending(
        conflate(events.filter(col(clock) <= cutoff), interval, clock), cutoff
    )


def pending_as_of(
    events: DataFrame,
    cutoff: datetime,
    interval: float = DEFAULT_INTERVAL,
    clock: str = EVENT_TIME,
) -> DataFrame:
    """Return the groups whose idle timer (``timer_due``) has not expired at ``cutoff``."""
    bursts = conflate(events.filter(col(clock) <= cutoff), interval, clock)
    pending = bursts.filter(col("conflation_timestamp") > cutoff)
    return pending.withColumnRenamed("conflation_timestamp", "timer_due")


def flush_pending(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Flush records still pending at ``cutoff`` and add ``emit_reason`` to every record."""
    timer_due = col("conflation_timestamp")
    return records.withColumns(
        {
            "emit_reason": when(timer_due > cutoff, "drain").otherwise("idle"),
            "conflation_timestamp": least(timer_due, lit(cutoff)),
        }
    )


def to_singleton_groups(events: DataFrame, clock: str = EVENT_TIME) -> DataFrame:
    """Convert each event to a single-event group."""
    return events.withColumns(
        {
            **dict(zip(FIRST_EVENT_COLUMNS, map(col, (clock, "seq", "event_ts")))),
            **dict(
                zip(LAST_EVENT_COLUMNS, map(col, (clock, "seq", "event_ts", "payload")))
            ),
            "total_events": lit(1).cast("long"),
        }
    )


def merge(
    groups: DataFrame, keys: Sequence[str], measures: Measures | None = None
) -> DataFrame:
    """Merge all groups with the same ``keys``."""
    first = F.min(struct(*FIRST_EVENT_COLUMNS))
    last = F.max(struct(*LAST_EVENT_COLUMNS))
    # Aggregate the clock bounds separately so timing reports can prune the payload column.
    return groups.groupBy(*keys).agg(
        F.min("opened_at").alias("opened_at"),
        *(first[name].alias(name) for name in FIRST_EVENT_COLUMNS[1:]),
        F.max("last_at").alias("last_at"),
        *(last[name].alias(name) for name in LAST_EVENT_COLUMNS[1:]),
        F.sum("total_events").alias("total_events"),
        *(agg_func(name).alias(name) for name, agg_func in (measures or {}).items()),
    )


def merge_nearby(
    groups: DataFrame,
    interval: float = DEFAULT_INTERVAL,
    keys: Sequence[str] = ("id",),
    measures: Measures | None = None,
) -> DataFrame:
    """Transitively merge groups that overlap or are at most ``interval`` seconds apart."""
    bucketed = groups.withColumn("cell", time_cell("opened_at", interval))
    buckets = merge(bucketed, [*keys, "cell"], measures)
    numbered = buckets.withColumn("record_no", burst_number(interval, keys))
    bursts = merge(numbered, [*keys, "record_no"], measures)
    return bursts.withColumn(
        "conflation_timestamp", add_micros("last_at", to_micros(interval))
    )


def time_cell(timestamp: Column | str, interval: float) -> Column:
    """Return a timestamp's bucket; timestamps in one bucket are at most ``interval`` apart."""
    return floor_to(timestamp, to_micros(interval) + 1)


def burst_number(interval: float, keys: Sequence[str] = ("id",)) -> Column:
    """Return the burst number of each time bucket, 1-based per key."""
    window = Window.partitionBy(*keys).orderBy("opened_at")
    gap = micros_between(
        F.max("last_at").over(preceding_rows_frame(window)), "opened_at"
    )
    return count_if(gap.isNull() | (gap > to_micros(interval))).over(
        cumulative_frame(window)
    )
