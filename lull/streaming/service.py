"""Conflation service that ingests events, resets idle timers and sends records to an emitter.

Spark's keyed state would send all of a hot id's events through one task. The service therefore runs
the batch operators, which split hot ids, on each micro-batch together with the pending groups that
it affects, and persists the changed groups. They can be queried at any time and survive a crash.

Streams that need neither the event limit nor warnings can use :mod:`lull.streaming.sessions`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from typing import Any, Protocol, runtime_checkable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from lull.folders import Folder
from lull.functions.instants import from_epoch_micros
from lull.operators.bursts import ARRIVAL_TIME, flush_pending
from lull.operators.cleaning import has_required_fields, drop_incomplete_rows
from lull.operators.timers import (
    build_event_timeline,
    new_events,
    aggregate_records,
    trace_events,
    extract_watched_events,
)
from lull.session import cached, materialize, scratch_scope
from lull.settings import DEFAULTS, Settings
from lull.sinks.emitters import Emitter
from lull.sinks.output import resolve_label
from lull.streaming.batches import start_batches
from lull.streaming.pending import GROUP_COLUMNS, PendingGroupStore
from lull.streaming.reload import SettingsPeriod, SettingChanges

# Callback that receives the input batch, the timer trace of its valid events and the batch label.
Monitor = Callable[[DataFrame, DataFrame, str], object]

RECORD_SCHEMA = (
    f"{GROUP_COLUMNS}, emit_order struct<step: bigint, period: int, record_no: bigint>"
)


@runtime_checkable
class EventMonitor(Protocol):
    """A monitor that matches at most one event per group in each batch.

    It receives only the timestamps and positions of those events. They are selected during
    aggregation, which avoids tracing the batch a second time.
    """

    def watch(self) -> Column:
        """Return a predicate that selects the traced events to monitor."""

    def __call__(
        self, batch: DataFrame, traced_events: DataFrame, label: str
    ) -> object:
        """Process a batch and its matching events."""


@dataclass(frozen=True)
class ServiceStats:
    """Lifetime counters for a service, preserved across restarts."""

    total_events_processed: int
    total_conflated_records: int
    active_timers: int
    clock_skew_events: int
    events_dropped: int = 0


class ConflationService:
    """Conflates typed events in arrival order, using ``arrived_at`` as the timer clock.

    Batches must be pushed in arrival order; rows within a batch may be unordered. Rows without
    an id or a timestamp are skipped. Late events are never dropped: they join the pending group
    for their id or start a new one.

    Records follow :data:`RECORD_SCHEMA`. An id's state is evicted once its record is emitted, so
    records are not numbered, but they can be sorted within an id by ``emit_order``.

    Args:
        state_dir: directory for the checkpoint and pending groups. A service created on an
            existing directory resumes from the saved state.
        emitter: receives the completed records of each step.
        settings: static settings, or a table of changes that is reloaded for every batch.
        monitor: called for every batch before its result is committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        emitter: Emitter,
        settings: Settings | SettingChanges = DEFAULTS,
        monitor: Monitor | None = None,
    ) -> None:
        self.checkpoint = f"{state_dir}/progress"
        self._groups = PendingGroupStore(spark, f"{state_dir}/groups")
        self._emitted = Folder(spark, f"{state_dir}/emitted")
        self._emitter = emitter
        self._settings = settings
        self._monitor = monitor

    def start(self, events: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start a streaming query that passes each micro-batch of ``events`` to :meth:`push`."""
        self.flush()
        return start_batches(events, self.checkpoint, self.push, **trigger)

    def push(
        self, events: DataFrame, label: str | None = None, at: datetime | None = None
    ) -> None:
        """Ingest a batch and emit the groups whose timers expired before its latest arrival.

        Args:
            label: idempotency key for the batch; pushing the same label again is a no-op.
            at: arrival time to use for all events, which are still ordered by ``arrived_at``.
        """
        label = resolve_label(label)
        self.flush()
        if self._emitted.exists(label):
            return
        with cached(events), scratch_scope():
            arrival_micros = unix_micros(ARRIVAL_TIME)
            summary = events.agg(
                F.min(arrival_micros),
                F.max(arrival_micros),
                count_if(has_required_fields()),
            )
            *arrival_range, valid_count = summary.first()
            if arrival_range[0] is not None:
                first, last = (at, at) if at else map(from_epoch_micros, arrival_range)
                self._advance(
                    events, valid_count, self._periods(first, last), label, at
                )
        self.flush()

    def expire(self, now: datetime | None = None) -> None:
        """Fire the timers due at or before ``now``, or all timers if ``now`` is None."""
        if now is None:
            self._finish_all(self._groups.all())
        elif self._groups.may_fire_before(clock := now + timedelta(microseconds=1)):
            full_rewrite = self._groups.is_worth_rewriting(events=0)
            stored_groups = (
                self._groups.all()
                if full_rewrite
                else self._groups.affected(None, clock)
            )
            updated_groups = stored_groups.withColumn(
                "is_pending", col("conflation_timestamp") > now
            )
            self._timer_step(updated_groups, clock, full_rewrite)

    def drain(self, now: datetime) -> None:
        """Emit every pending group, force-flushing at ``now`` those whose timers are due later."""
        self._finish_all(flush_pending(self._groups.all(), now))

    def flush(self) -> None:
        """Emit the records of the last step, unless they have already been emitted.

        Each step is persisted before it is emitted, so an emitter failure causes no data loss.
        """
        label = self._groups.label
        if label is not None and not self._emitted.exists(label):
            order_columns = ("step", "period", "record_no")
            records = self._groups.last_records().withColumn(
                "emit_order", struct(*order_columns)
            )
            self._emitter(records.drop(*order_columns, "is_pending"), label)
            self._emitted.touch(label)

    def shutdown(self, query: StreamingQuery, now: datetime) -> None:
        """Stop the query and drain pending groups. A restart resumes at the first unread event."""
        query.stop()
        self.drain(now)

    def pending(self) -> DataFrame:
        """Return the stored groups with active timers, one per id, valid until the next step."""
        return _to_pending_groups(self._groups.all())

    def is_idle(self) -> bool:
        """Return whether every event has been emitted in a record, without reading the groups."""
        return self._groups.totals["taken"] == self._groups.totals["events"]

    def stats(self) -> ServiceStats:
        """Return cumulative counts since the first start and the number of active timers."""
        totals = self._groups.totals
        active_timers, pending_skew_count = (
            self.pending().agg(count("*"), F.sum("clock_skew_events")).first()
        )
        total_skew_count = totals["skewed"] + (pending_skew_count or 0)
        return ServiceStats(
            totals["taken"], totals["records"], active_timers, total_skew_count
        )

    def _periods(self, first: datetime, last: datetime) -> list[SettingsPeriod]:
        if isinstance(self._settings, Settings):
            return [SettingsPeriod(first, last, self._settings)]
        return self._settings.periods(first, last)

    def _advance(
        self,
        events: DataFrame,
        valid_count: int,
        periods: list[SettingsPeriod],
        label: str,
        at: datetime | None,
    ) -> None:
        """Apply the batch's valid events to the timers and persist the changed groups."""
        clock = periods[-1].last
        max_rows = valid_count + self._groups.at_most
        full_rewrite = self._groups.is_worth_rewriting(valid_count)
        if full_rewrite:
            pending = self.pending() if self._groups.at_most else None
        else:
            # Materialize so that hot id detection and the monitor do not each repeat the lookup.
            pending = materialize(
                _to_pending_groups(self._groups.affected(events.select("id"), clock))
            )
        arrival_override = None if at is None else lit(at)
        watch_condition = (
            self._monitor.watch() if isinstance(self._monitor, EventMonitor) else None
        )
        traces = []
        with self._groups.step(label, clock, valid_count, full_rewrite):
            for period_no, period in enumerate(periods, 1):
                valid_events = drop_incomplete_rows(events).withColumn(
                    "seq", col("seq").cast("long")
                )
                if len(periods) > 1:
                    in_period = col(ARRIVAL_TIME).between(period.first, period.last)
                    valid_events = valid_events.filter(in_period)
                timeline = build_event_timeline(
                    valid_events,
                    ARRIVAL_TIME,
                    ["id"],
                    pending,
                    arrival_override,
                    max_rows,
                )
                # The bound is inclusive because an event may arrive exactly when a timer is due.
                not_fired = col("conflation_timestamp") >= period.last
                is_pending = (col("emit_reason") == "idle") & not_fired
                groups = aggregate_records(
                    timeline, period.settings, watch=watch_condition
                ).withColumns({"period": lit(period_no), "is_pending": is_pending})
                written_groups = self._groups.write(groups)
                pending = _to_pending_groups(written_groups)
                if watch_condition is not None:
                    traces.append(extract_watched_events(written_groups))
                elif self._monitor is not None:
                    traces.append(trace_events(timeline, period.settings))
            if self._monitor is not None:
                self._monitor(
                    events,
                    reduce(DataFrame.unionByName, map(new_events, traces)),
                    label,
                )

    def _finish_all(self, groups: DataFrame) -> None:
        self._timer_step(
            groups.withColumn("is_pending", lit(False)), clock=None, whole=True
        )

    def _timer_step(
        self, groups: DataFrame, clock: datetime | None, whole: bool
    ) -> None:
        self.flush()
        with self._groups.step(resolve_label(None), clock, 0, whole):
            self._groups.write(groups)
        self.flush()


def _to_pending_groups(groups: DataFrame) -> DataFrame:
    internal_columns = ("emit_reason", "step", "period", "record_no", "is_pending")
    pending = groups.filter("is_pending").drop(*internal_columns)
    return pending.withColumnRenamed("conflation_timestamp", "timer_due")
