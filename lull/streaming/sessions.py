"""Conflation without an event limit, built on Spark's session windows and state store."""

from __future__ import annotations

import math
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    session_window,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from lull.folders import Folder
from lull.functions.instants import to_micros
from lull.operators.bursts import (
    EVENT_TIME,
    FIRST_EVENT_COLUMNS,
    LAST_EVENT_COLUMNS,
    to_singleton_groups,
    flush_pending,
)
from lull.session import SHUFFLE_PARTITIONS, cached, defaults, create_small_dataframe
from lull.settings import DEFAULT_INTERVAL, DEFAULT_SKEW_TOLERANCE
from lull.sinks.emitters import Emitter
from lull.sinks.journal import CommitLog
from lull.streaming.batches import start_batches

_MERGE_BEFORE_SHUFFLE = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)
_DRAINED_MARKER = "_DRAINED"
_UNBOUNDED_SESSION_GAP = f"{10_000 * 366 * 24} hours"


def conflate_stream(
    events: DataFrame,
    interval: float = DEFAULT_INTERVAL,
    clock: str = EVENT_TIME,
    disorder: float = DEFAULT_SKEW_TOLERANCE,
) -> DataFrame:
    """Conflate a stream of events into a stream of records for any append-mode sink.

    A record is emitted, and its state evicted, once the stream has seen a ``clock`` time more than
    ``disorder`` seconds past its timer's expiry. Events behind this watermark may be dropped; use
    :class:`SessionStream` to count them.
    """
    return _sessions_to_records(
        _sessionize(events, interval, clock, disorder, tally=False)
    )


def _sessionize(
    events: DataFrame, interval: float, clock: str, disorder: float, tally: bool
) -> DataFrame:
    """Aggregate events into session windows per id.

    With ``tally``, every event is also added to one unbounded session, where it is never late.
    Spark counts dropped rows only after merging, whereas this session keeps an exact event count
    and is checkpointed with the other sessions.
    """
    # The extra millisecond keeps a session open for an event that arrives exactly at its expiry.
    watermark_delay = f"{math.ceil(disorder * 1000) + 1} milliseconds"
    keys = ["id"]
    gap = f"{to_micros(interval)} microseconds"
    session_input = to_singleton_groups(events, clock).select(
        "id",
        col(clock).alias("clock"),
        struct(*FIRST_EVENT_COLUMNS).alias("first_event"),
        struct(*LAST_EVENT_COLUMNS).alias("last_event"),
    )
    if tally:
        is_original = col("is_own")
        masked_columns = {
            name: when(is_original, col(name))
            for name in ("id", "first_event", "last_event")
        }
        session_input = session_input.withColumn(
            "is_own", explode(lit([True, False]))
        ).withColumns(masked_columns)
        keys = ["is_own", "id"]
        gap = when(is_original, gap).otherwise(_UNBOUNDED_SESSION_GAP)
    sessions = session_input.withWatermark("clock", watermark_delay).groupBy(
        *keys, session_window("clock", gap)
    )
    # Match the state store's column names so that query output and state can be read the same way.
    return sessions.agg(
        F.min("first_event").alias("min"),
        F.max("last_event").alias("max"),
        count("*").alias("count"),
    )


class SessionStream:
    """Writes the output of :func:`conflate_stream` to an emitter and exposes its saved state.

    Disable ``count_dropped`` to reduce overhead if no event can arrive behind the watermark.
    """

    def __init__(
        self,
        events: DataFrame,
        checkpoint: str,
        emitter: Emitter,
        interval: float = DEFAULT_INTERVAL,
        clock: str = EVENT_TIME,
        disorder: float = DEFAULT_SKEW_TOLERANCE,
        count_dropped: bool = True,
    ) -> None:
        self._spark = events.sparkSession
        self._records = _sessions_to_records(
            _sessionize(events, interval, clock, disorder, count_dropped)
        )
        self._count_dropped = count_dropped
        self._checkpoint = Folder(self._spark, checkpoint)
        self._emitted = CommitLog(self._spark, f"{checkpoint}/emitted")
        self._emitter = emitter

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if one exists."""
        if self._checkpoint.exists(_DRAINED_MARKER):
            raise RuntimeError(
                f"{self._checkpoint.path} was drained and would emit records twice"
            )
        # Merge before the shuffle so that a hot id's events do not all go to one task. Use one
        # state partition per core because adaptive query execution cannot resize them.
        parallelism = str(self._spark.sparkContext.defaultParallelism)
        with defaults(
            self._spark,
            {_MERGE_BEFORE_SHUFFLE: "true", SHUFFLE_PARTITIONS: parallelism},
        ):
            return start_batches(
                self._records, self._checkpoint.path, self._emit, **trigger
            )

    def pending(self) -> DataFrame:
        """Return the open sessions in the state store as the records they would produce."""
        if self._last_batch() is None:
            return create_small_dataframe(self._spark, [], self._records.schema)
        state = self._state()
        return _sessions_to_records(
            state.filter("is_own") if self._count_dropped else state
        )

    def events_dropped(self) -> int:
        """Count events dropped by the watermark across all runs. The stream must be stopped."""
        if not self._count_dropped:
            raise RuntimeError("This stream was told not to count what it drops")
        if (last_batch_id := self._last_batch()) is None:
            return 0
        non_pending_count = F.sum(
            when(col("is_own"), -col("count")).otherwise(col("count"))
        )
        last_commit = {"batch": 0, "before": 0, "events": 0} | self._emitted.note
        emitted_count = last_commit["before"] + (
            last_commit["events"] if last_commit["batch"] <= last_batch_id else 0
        )
        return (
            self._state().agg(zeroifnull(non_pending_count)).first()[0] - emitted_count
        )

    def drain(self, now: datetime | None = None) -> None:
        """Emit the open sessions of a stopped stream. Its checkpoint cannot be resumed afterwards.

        Sessions are emitted as if their timers had expired, or force-flushed at ``now`` if given.
        """
        if self._checkpoint.exists(_DRAINED_MARKER):
            return
        metadata = self._spark.read.json(
            f"{self._checkpoint.path}/metadata", "id string"
        ).first()
        records = self.pending() if now is None else flush_pending(self.pending(), now)
        self._emitter(records, f"{metadata['id']}.drain")
        self._checkpoint.touch(_DRAINED_MARKER)

    def _emit(self, batch: DataFrame, label: str) -> None:
        # Spark fails to cache a batch that is still sorted by session; coalescing drops the order.
        num_partitions = int(batch.sparkSession.conf.get(SHUFFLE_PARTITIONS))
        with cached(batch.coalesce(num_partitions)) as records:
            # Always compute the batch so that state is saved, even if the emitter skips a replay.
            event_count = records.agg(F.sum("total_events")).first()[0]
            if event_count:
                self._emitter(records, label)
                self._count_emitted(int(label.rpartition(".")[2]), event_count)

    def _count_emitted(self, batch_id: int, events: int) -> None:
        last_commit = self._emitted.note
        if self._count_dropped and batch_id != last_commit.get("batch"):
            previous_total = last_commit.get("before", 0) + last_commit.get("events", 0)
            self._emitted.commit(batch=batch_id, before=previous_total, events=events)

    def _last_batch(self) -> int | None:
        return max(
            map(int, self._checkpoint.names(r"\d+", within="commits")), default=None
        )

    def _state(self) -> DataFrame:
        return self._spark.read.load(self._checkpoint.path, "statestore").select(
            "value.*"
        )


def _sessions_to_records(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "id",
        "min.*",
        "max.*",
        col("count").alias("total_events"),
        col("session_window.end").alias("conflation_timestamp"),
        lit("idle").alias("emit_reason"),
    )
