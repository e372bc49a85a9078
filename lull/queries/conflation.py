"""Batch conflation jobs by event time or arrival time under each policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lull.operators.bursts import (
    ARRIVAL_TIME,
    EVENT_TIME,
    RECORD_COLUMNS,
    conflate,
    conflate_all,
    conflate_as_of,
    pending_as_of,
)
from lull.operators.changes import RECORD_KEY
from lull.operators.cleaning import deduplicate_events
from lull.operators.payloads import with_string_member
from lull.operators.takeover import get_latest_states, resume_conflation
from lull.operators.timers import (
    build_event_timeline,
    build_event_lineage,
    aggregate_records,
)
from lull.plans import rebuilds
from lull.plans.daily import DailyConflation
from lull.queries.common import RESTART_TIME, STOP_TIME, Workspace, read_pushed_events
from lull.settings import DEFAULT_MAX_EVENTS
from lull.sinks.keyed import KeyedTable
from lull.sources.tables import read_table
from lull.sources.typed import events_from

_SIX_HOURS = 6 * 3600


def conflate_event_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one record per burst, measuring the idle interval in event time."""
    return conflate(read_pushed_events(spark, sf_dir)).select(*RECORD_COLUMNS)


def conflate_arrival_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the records emitted by live timers from the logged arrival times."""
    records = conflate(read_pushed_events(spark, sf_dir), clock=ARRIVAL_TIME)
    return records.select(*RECORD_COLUMNS, "opened_at")


def conflate_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conflate the full log into one record per id, keeping the latest payload by event time."""
    return conflate_all(read_pushed_events(spark, sf_dir)).select(*RECORD_COLUMNS)


def conflate_replay_arrival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conflate the full log into one record per id, keeping the last arrival even if stale."""
    return conflate_all(read_pushed_events(spark, sf_dir), ARRIVAL_TIME).select(
        *RECORD_COLUMNS
    )


def conflate_typed_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map the sparse ``events`` table to the event schema and conflate at a six-hour interval."""
    source_df = read_table(spark, sf_dir, "events")
    events = events_from(
        source_df, id="user_id", timestamp="ts", payload="props", seq="event_id"
    )
    return conflate(events, _SIX_HOURS).select(*RECORD_COLUMNS)


def conflate_capped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conflate by event time with the default event limit and with a limit of 100."""
    timeline = build_event_timeline(read_pushed_events(spark, sf_dir), EVENT_TIME)
    records = aggregate_records(timeline, limits=(DEFAULT_MAX_EVENTS, 100))
    return records.select(
        "max_events", "id", "record_no", *RECORD_COLUMNS[1:], "emit_reason"
    )


def conflate_drop_late(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conflate on-time events by event time and route late events to a side table."""
    late_events = Workspace(spark, "drop-late").table("late_events")
    records, _ = rebuilds.conflate_on_time_events(
        read_pushed_events(spark, sf_dir), late_events
    )
    return records.select(*RECORD_COLUMNS)


def conflate_deduplicated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate repeated and resent events, then conflate by event time."""
    events = deduplicate_events(read_pushed_events(spark, sf_dir))
    records = conflate(events, measures={"duplicates_removed": F.sum})
    return records.select(*RECORD_COLUMNS, "duplicates_removed")


def conflate_by_id_and_action(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conflate by event time per id and payload action, so actions do not overwrite each other."""
    events = with_string_member(read_pushed_events(spark, sf_dir), "action").fillna(
        {"action": ""}
    )
    return conflate(events, keys=["id", "action"]).select(
        "id", "action", *RECORD_COLUMNS[1:]
    )


def conflate_all_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conflate the union of files, the raw feed and pushed events by event time."""
    workspace = Workspace(spark, "all-sources")
    records = workspace.table("records")
    rebuilds.conflate_sources(
        read_table(spark, sf_dir, "input_files"),
        read_table(spark, sf_dir, "feed_messages"),
        read_table(spark, sf_dir, "object_events"),
        records,
        workspace.table("dead_letters"),
    )
    return records.read()


def feed_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill all event-time records from the archived feed."""
    workspace = Workspace(spark, "backfill")
    records = workspace.table("records")
    messages = read_table(spark, sf_dir, "feed_messages").select("msg_no", "body")
    rebuilds.backfill(messages, records, workspace.table("dead_letters"))
    return records.read()


def active_ids_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ids with a pending group as of ``STOP_TIME``, in event time."""
    return pending_as_of(read_pushed_events(spark, sf_dir), STOP_TIME).select(
        "id",
        col("opened_at").alias("first_event_timestamp"),
        col("last_at").alias("last_event_timestamp"),
        col("total_events").alias("pending_events"),
        "timer_due",
    )


def drain_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conflate by event time up to ``STOP_TIME`` and flush the pending groups."""
    return conflate_as_of(read_pushed_events(spark, sf_dir), STOP_TIME).select(
        *RECORD_COLUMNS, "emit_reason"
    )


def event_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each event to the event-time record it was conflated into."""
    return build_event_lineage(read_pushed_events(spark, sf_dir)).select(
        "id",
        "record_no",
        "pos",
        "seq",
        "event_ts",
        "total_events",
        "final_seq",
        "conflation_timestamp",
        "is_final",
    )


def incremental_daily_conflation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily job for each day in the log and return the stored records."""
    daily_job = DailyConflation(spark, Workspace(spark, "daily").path("runs"))
    daily_job.catch_up(read_pushed_events(spark, sf_dir))
    return daily_job.records.read()


def late_event_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish records as of ``STOP_TIME``, correct them for late arrivals and return the diff."""
    events = read_pushed_events(spark, sf_dir)
    published = KeyedTable(
        spark, Workspace(spark, "corrections").path("published"), RECORD_KEY
    )
    published.put(
        rebuilds.get_finalized_records(
            events.filter(col(ARRIVAL_TIME) <= STOP_TIME), STOP_TIME
        )
    )
    changes = rebuilds.apply_corrections(
        published, rebuilds.get_finalized_records(events, STOP_TIME)
    )
    return changes.select(
        *RECORD_KEY,
        "change_type",
        "old_total_events",
        col("total_events").alias("new_total_events"),
        "last_event_timestamp",
        "final_payload",
    )


def resume_from_pending_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore pending groups saved by other nodes and resume conflation by arrival time."""
    workspace = Workspace(spark, "takeover")
    saved_state = read_table(spark, sf_dir, "pending_state")
    restored = workspace.table("restored")
    records = workspace.table("records")
    restored.replace(get_latest_states(saved_state))
    workspace.table("losing_copies").replace(
        saved_state.join(restored.read(), "state_no", "left_anti")
    )
    records.replace(
        resume_conflation(
            restored.read(), read_pushed_events(spark, sf_dir), RESTART_TIME
        )
    )
    return records.read()
