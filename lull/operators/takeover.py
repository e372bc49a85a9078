"""Resume conflation from pending groups saved by other nodes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from lull.operators.bursts import ARRIVAL_TIME, conflate
from lull.operators.latest import get_latest_per_key
from lull.settings import DEFAULT_INTERVAL


def get_latest_states(states: DataFrame) -> DataFrame:
    """Resolve conflicts by keeping the most recently saved state for each id."""
    return get_latest_per_key(states, ["id"], ["saved_at", "state_no"])


def resume_conflation(
    restored: DataFrame,
    events: DataFrame,
    restarted_at: datetime,
    interval: float = DEFAULT_INTERVAL,
) -> DataFrame:
    """Conflate ``events`` on arrival time, starting from one ``restored`` group per id.

    Missing or overdue timers fire at the restart. ``origin`` is ``continued`` if an id's first
    burst began before its restored timer fired, ``restored`` if the saved group was emitted without
    new events, and ``new`` for all other bursts.
    """
    saved_record = struct(
        "first_event_timestamp",
        "last_event_timestamp",
        col("event_count").alias("total_events"),
        col("payload").alias("final_payload"),
        greatest("timer_due", lit(restarted_at)).alias("conflation_timestamp"),
        lit("restored").alias("origin"),
    )
    joined = conflate(events, interval, ARRIVAL_TIME).join(
        restored.select("id", saved_record.alias("saved")), "id", "full"
    )

    saved = when(coalesce("record_no", lit(1)) == 1, col("saved"))
    is_continued = (col("opened_at") <= saved["conflation_timestamp"]).eqNullSafe(True)
    initial_state = when(is_continued, saved)
    burst_record = struct(
        coalesce(initial_state["first_event_timestamp"], "first_event_timestamp").alias(
            "first_event_timestamp"
        ),
        "last_event_timestamp",
        (col("total_events") + coalesce(initial_state["total_events"], lit(0))).alias(
            "total_events"
        ),
        "final_payload",
        "conflation_timestamp",
        when(is_continued, "continued").otherwise("new").alias("origin"),
    )
    records = array(
        when(~is_continued, saved), when(col("record_no").isNotNull(), burst_record)
    )
    return joined.select("id", inline(records)).filter(col("origin").isNotNull())
