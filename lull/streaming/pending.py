"""Incremental state store for pending groups, so the cost of a step scales with its batch size.

Each step writes one table per settings period, containing only the groups it changed: completed
records and, in separate files, the pending groups of the ids it processed. The latest row for an id
determines whether it is pending. All groups in a table are due at about the same time, so the whole
table is dropped once that time has passed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros, when

from lull.folders import escape_glob
from lull.functions.instants import epoch_micros
from lull.operators.latest import get_latest_per_key
from lull.operators.lookup import KeyLookup
from lull.session import defaults
from lull.sinks.journal import CommitLog

GROUP_COLUMNS = (
    "id string, opened_at timestamp, first_seq bigint, first_event_timestamp timestamp, "
    "last_at timestamp, final_seq bigint, last_event_timestamp timestamp, final_payload string, "
    "conflation_timestamp timestamp, emit_reason string, total_events bigint, "
    "clock_skew_events bigint, out_of_order_events bigint"
)
_STEP_SCHEMA = (
    f"{GROUP_COLUMNS}, step bigint, period int, record_no bigint, is_pending boolean"
)

# Compact the state at this many tables, which accumulate when the interval spans many steps.
MAX_TABLES = 64
_MAX_TIME_MICROS = 2**62

# Per-table statistics: sums over completed records and aggregates over active timers.
_TOTAL_EXPRESSIONS = {
    "records": "1",
    "events": "total_events",
    "skewed": "clock_skew_events",
}
_TIMER_AGGREGATES = {"held": count, "first": F.min, "last": F.max}

# Let each task write both output partitions concurrently to avoid a sort on the partition column.
_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


class PendingGroupStore:
    """Persists the pending groups and completed records of each service step.

    After a step, every timer due before that step's ``clock`` has fired.
    """

    def __init__(self, spark: SparkSession, state_path: str) -> None:
        self.journal = CommitLog(spark, state_path, _STEP_SCHEMA)
        self._written: dict[str, dict[str, int]] = {}

    @property
    def label(self) -> str | None:
        """The label of the last committed step."""
        return self.journal.note.get("label")

    @property
    def totals(self) -> Counter[str]:
        """Running counts of input (``taken``) and output (``records``, ``events``, ``skewed``)."""
        return Counter(self.journal.note.get("totals"))

    @property
    def at_most(self) -> int:
        """An upper bound on the number of pending groups."""
        return sum(timer_stats["held"] for timer_stats in self._timers.values())

    @property
    def _timers(self) -> dict[str, dict[str, int]]:
        return self.journal.note.get("timers", {})

    def last_records(self) -> DataFrame:
        """Return the groups completed by the last step."""
        num_periods = self.journal.note.get("periods", 1)
        return self.journal.read(self.journal.tables[-num_periods:]).filter(
            ~col("is_pending")
        )

    def all(self) -> DataFrame:
        """Return all pending groups."""
        return self._pending()

    def is_worth_rewriting(self, events: int) -> bool:
        """Return whether a step with this many events should use a full rewrite over key lookups."""
        return self.at_most <= events or len(self.journal.tables) >= MAX_TABLES

    def may_fire_before(self, clock: datetime) -> bool:
        """Return whether any timer may be due before ``clock``, using only commit metadata."""
        return bool(self._due_tables(clock))

    def affected(self, ids_df: DataFrame | None, clock: datetime) -> DataFrame:
        """Return the pending groups that match ``ids_df`` or are due before ``clock``."""
        previous_clock = timestamp_micros(lit(self.journal.note["clock"]))
        due_at = col("conflation_timestamp")
        timers_df = self.journal.read(self._due_tables(clock)).filter("is_pending")
        due_ids_df = timers_df.filter(
            (due_at >= previous_clock) & (due_at < clock)
        ).select("id")
        lookup = KeyLookup.of(
            due_ids_df if ids_df is None else due_ids_df.union(ids_df), "id"
        )
        return self._pending(lookup)

    @contextmanager
    def step(
        self, label: str, clock: datetime | None, event_count: int, full_rewrite: bool
    ) -> Iterator[None]:
        """Open a step that ingests ``event_count`` events, and commit it on exit.

        The block must :meth:`write` the step's groups, including every pending group if
        ``full_rewrite`` is set. If the block raises, its writes are rolled back.
        """
        self._written = {}
        try:
            yield
        except BaseException:
            for table in self._written:
                self.journal.folder.retire(table)
            raise
        self._commit(label, clock, event_count, full_rewrite)

    def write(self, groups_df: DataFrame) -> DataFrame:
        """Write one period of the current :meth:`step` and return its pending and watched groups.

        The next period of the same step must carry forward all of the returned pending groups.
        """
        is_pending = col("is_pending")
        is_completed = ~col("is_pending")
        observation = Observation()
        due_micros = when(is_pending, unix_micros("conflation_timestamp"))
        total_aggs = (
            F.sum(when(is_completed, F.expr(expr))).alias(name)
            for name, expr in _TOTAL_EXPRESSIONS.items()
        )
        timer_aggs = (
            aggregate(due_micros).alias(name)
            for name, aggregate in _TIMER_AGGREGATES.items()
        )
        observed_df = groups_df.observe(observation, *total_aggs, *timer_aggs)
        step_number = lit(self.journal.number + 1).cast("long")
        in_use = (
            is_pending | col("watched").isNotNull()
            if "watched" in groups_df.columns
            else is_pending
        )
        output_df = observed_df.withColumns(
            {"step": step_number, "in_use": in_use.eqNullSafe(True)}
        )
        with defaults(output_df.sparkSession, _WRITE_CONF):
            table, _ = self.journal.write(
                output_df.sortWithinPartitions("id"), by=["in_use"]
            )
        self._written[table] = observation.get
        path = escape_glob(f"{self.journal.folder.path}/{table}")
        return (
            output_df.sparkSession.read.schema(output_df.schema)
            .parquet(path)
            .filter("in_use")
        )

    def _commit(
        self, label: str, clock: datetime | None, event_count: int, full_rewrite: bool
    ) -> None:
        *earlier_tables, latest_table = self._written
        clock_micros = _MAX_TIME_MICROS if clock is None else epoch_micros(clock)
        active_tables = [] if full_rewrite else list(self._timers.items())
        # Evict oldest first: a later table may hold the records that close an earlier one's groups.
        while active_tables and (
            not active_tables[0][1]["held"]
            or active_tables[0][1]["last"] < clock_micros
        ):
            del active_tables[0]
        retained_tables = dict(active_tables) | dict.fromkeys(
            earlier_tables, {"held": 0}
        )
        retained_tables[latest_table] = {
            name: self._written[latest_table][name] for name in _TIMER_AGGREGATES
        }
        totals = self.totals + Counter(taken=event_count)
        for metrics in self._written.values():
            totals += Counter({name: metrics[name] or 0 for name in _TOTAL_EXPRESSIONS})
        self.journal.commit(
            retained_tables,
            label=label,
            clock=clock_micros,
            totals=totals,
            timers=retained_tables,
            periods=len(self._written),
        )

    def _due_tables(self, clock: datetime) -> list[str]:
        start_micros = self.journal.note.get("clock")
        end_micros = epoch_micros(clock)
        return [
            table
            for table, timer_stats in self._timers.items()
            if timer_stats["held"]
            and timer_stats["first"] < end_micros
            and timer_stats["last"] >= start_micros
        ]

    def _pending(self, lookup: KeyLookup | None = None) -> DataFrame:
        tables = list(self.journal.tables)
        while len(tables) > 1 and not self._timers[tables[0]]["held"]:
            del tables[0]
        state_df = self.journal.read(tables)
        if lookup is not None:
            state_df = lookup.apply(state_df)
        if len(tables) > 1:
            state_df = get_latest_per_key(
                state_df, ["id"], ["step", "period", "is_pending"]
            )
        return state_df.filter("is_pending")
