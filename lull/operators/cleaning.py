"""Optional filtering and deduplication of events before conflation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lull.functions.instants import micros_between, to_micros
from lull.settings import DEFAULT_SKEW_TOLERANCE


def has_required_fields() -> Column:
    """Return true for typed rows that have both an id and a timestamp."""
    return col("id").isNotNull() & col("event_ts").isNotNull()


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop typed rows that cannot be conflated because they lack an id or a timestamp."""
    return df.filter(has_required_fields())


def lateness_us() -> Column:
    """Return arrival time minus event time in microseconds; negative for early arrivals."""
    return micros_between("event_ts", "arrived_at")


def is_late(tolerance: float = DEFAULT_SKEW_TOLERANCE) -> Column:
    """Return true for events that arrived more than ``tolerance`` seconds after their timestamp."""
    return lateness_us() > to_micros(tolerance)


def is_outside_tolerance(tolerance: float = DEFAULT_SKEW_TOLERANCE) -> Column:
    """Return true for events that arrived more than ``tolerance`` seconds late or early."""
    return F.abs(lateness_us()) > to_micros(tolerance)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate on id, timestamp and payload, keeping the lowest ``seq`` and a removed count."""
    return events.groupBy("id", "event_ts", "payload").agg(
        F.min("seq").alias("seq"), (count("*") - 1).alias("duplicates_removed")
    )
