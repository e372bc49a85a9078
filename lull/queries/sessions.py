"""Streaming conflation jobs without an event limit, using a replay of ``object_events``."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from lull.operators.bursts import ARRIVAL_TIME, RECORD_COLUMNS
from lull.operators.changes import RECORD_KEY
from lull.operators.cleaning import is_outside_tolerance, drop_incomplete_rows
from lull.queries.common import STOP_TIME, Workspace
from lull.settings import DEFAULT_SKEW_TOLERANCE
from lull.sinks.emitters import Emitter, RetryingEmitter, RetryableError
from lull.sinks.keyed import KeyedTable
from lull.sinks.table import Table
from lull.sources.replay import Replay
from lull.sources.tables import read_table
from lull.streaming.batches import running, start_batches
from lull.streaming.sessions import SessionStream
from lull.streaming.upserts import absorb_events

log = logging.getLogger(__name__)


def stream_event_time_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conflate by event time with bounded state, quarantining events outside the skew tolerance."""
    workspace = Workspace(spark, "sessions")
    records_table = workspace.table("records")
    quarantine_table = workspace.table("set_aside")
    replay = _create_replay(spark, sf_dir)
    events_df = drop_incomplete_rows(replay.stream())
    on_time_df = events_df.filter(~is_outside_tolerance())
    out_of_tolerance_df = events_df.filter(is_outside_tolerance())

    # One on-time event may be ahead by the full tolerance and the next behind by the same amount.
    watermark_delay = 2 * DEFAULT_SKEW_TOLERANCE
    sessions = SessionStream(
        on_time_df,
        workspace.path("state"),
        records_table.append,
        disorder=watermark_delay,
        count_dropped=False,
    )
    with (
        running(sessions.start()) as session_query,
        running(
            start_batches(
                out_of_tolerance_df, workspace.path("progress"), quarantine_table.append
            )
        ) as quarantine_query,
    ):
        replay.play(session_query.processAllAvailable)
        quarantine_query.processAllAvailable()
    sessions.drain()
    log.info("Set aside %d events", quarantine_table.rows_written)
    return records_table.read().select(*RECORD_COLUMNS)


def stream_keep_late_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert event-time records so they stay correct however late or early events arrive."""
    workspace = Workspace(spark, "keep-late")
    records_table = KeyedTable(spark, workspace.path("records"), RECORD_KEY)
    replay = _create_replay(spark, sf_dir)
    events_df = drop_incomplete_rows(replay.stream()).withColumn(
        "settled_at", col(ARRIVAL_TIME)
    )
    handler = partial(absorb_events, records_table, measures={"settled_at": F.max})
    with running(
        start_batches(events_df, workspace.path("progress"), handler)
    ) as query:
        replay.play(query.processAllAvailable)
    records_table.compact()
    return records_table.read().select(*RECORD_COLUMNS, "settled_at")


def stream_pending_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop the stream without draining and return the open bursts in its checkpointed state."""
    workspace = Workspace(spark, "pending-state")
    replay = Replay(
        read_table(spark, sf_dir, "object_events"), ARRIVAL_TIME, [STOP_TIME]
    )
    sessions = _create_arrival_time_stream(
        replay, workspace, workspace.table("records").append
    )
    with running(sessions.start()) as query:
        replay.play(query.processAllAvailable, until=STOP_TIME)
    # The watermark only advances to the last arrival, so exclude timers that have expired since.
    state_df = sessions.pending().withColumnRenamed("conflation_timestamp", "timer_due")
    return state_df.filter(col("timer_due") > STOP_TIME).select(
        *RECORD_COLUMNS[:-1], "timer_due"
    )


def stream_emit_retries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream records to a store that throttles and rejects writes; return each record's status."""
    workspace = Workspace(spark, "retries")
    delivered_table = workspace.table("delivered")
    dead_letter_table = workspace.table("refused")
    emitter = RetryingEmitter(_ThrottledStore(delivered_table), dead_letter_table)
    replay = _create_replay(spark, sf_dir)
    sessions = _create_arrival_time_stream(replay, workspace, emitter)
    with running(sessions.start()) as query:
        replay.play(query.processAllAvailable)
    sessions.drain()

    def read_with_status(table: Table, status: str) -> DataFrame:
        return table.read().select(*RECORD_COLUMNS, lit(status).alias("status"))

    return read_with_status(delivered_table, "delivered").union(
        read_with_status(dead_letter_table, "refused")
    )


@dataclass
class _ThrottledStore:
    """A simulated downstream store that writes each batch, then times out on the first attempt.

    Rejects records whose payload is null or exceeds the size limit.
    """

    delivered: Table
    max_payload_bytes: int = 4096
    offered: set[str] = field(default_factory=set)

    def __call__(self, records: DataFrame, label: str) -> DataFrame:
        has_valid_payload = (
            octet_length("final_payload") <= self.max_payload_bytes
        ).eqNullSafe(True)
        self.delivered.append(records.filter(has_valid_payload), label)
        if label not in self.offered:
            self.offered.add(label)
            raise RetryableError("the write was not acknowledged in time")
        return records.filter(~has_valid_payload)


def _create_arrival_time_stream(
    replay: Replay, workspace: Workspace, emitter: Emitter
) -> SessionStream:
    events_df = drop_incomplete_rows(replay.stream())
    state_path = workspace.path("state")
    return SessionStream(
        events_df,
        state_path,
        emitter,
        clock=ARRIVAL_TIME,
        disorder=0,
        count_dropped=False,
    )


def _create_replay(spark: SparkSession, sf_dir: str) -> Replay:
    return Replay(read_table(spark, sf_dir, "object_events"), ARRIVAL_TIME)
