"""Incremental arrival-time conflation that runs once per UTC day."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lull.functions.instants import utc_date
from lull.operators.bursts import (
    ARRIVAL_TIME,
    RECORD_COLUMNS,
    to_singleton_groups,
    merge_nearby,
)
from lull.session import cached, collect_bounded
from lull.settings import DEFAULT_INTERVAL
from lull.sinks.journal import CommitLog
from lull.sinks.table import Table

_RECORD_SCHEMA = (
    "id string, first_event_timestamp timestamp, last_event_timestamp timestamp, "
    "total_events bigint, final_payload string, conflation_timestamp timestamp, "
    "run_day date, carried_over boolean"
)
_MAX_DAYS = 100_000
_ONE_DAY = timedelta(days=1)


class DailyConflation:
    """Conflates one day's arrivals at a time and carries open groups over to the next day.

    Attributes:
        records: all records so far, with the ``run_day`` that emitted them.
        open_groups: the groups that were pending at the end of the last run.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interval: float = DEFAULT_INTERVAL
    ) -> None:
        self.records = Table(spark, f"{folder}/records", schema=_RECORD_SCHEMA)
        self.open_groups = CommitLog(spark, f"{folder}/open_groups")
        self._interval = interval

    def run_day(self, events: DataFrame, day: date) -> int:
        """Emit the records due during ``day`` and return the number of groups still open.

        Only that day's arrivals are read from ``events``. Days must be run in order, and reruns
        are idempotent.
        """
        label = day.isoformat()
        last_day = self.open_groups.note.get("day")
        if last_day and label <= last_day:
            if not self.records.has(label):
                raise ValueError(f"{label} cannot be run after {last_day}")
            return self.open_groups.read().count()

        day_start = datetime.combine(day, time(), UTC)
        arrived_at = col(ARRIVAL_TIME)
        day_end = day_start + _ONE_DAY
        groups = to_singleton_groups(
            events.filter((arrived_at >= day_start) & (arrived_at < day_end)),
            ARRIVAL_TIME,
        )
        if last_day:
            groups = groups.unionByName(
                self.open_groups.read(), allowMissingColumns=True
            )

        is_due = col("conflation_timestamp") < day_end
        carried_over = (col("opened_at") < day_start).alias("carried_over")
        with cached(merge_nearby(groups, self._interval)) as bursts:
            due_records = bursts.filter(is_due).withColumn(
                "run_day", lit(label).cast("date")
            )
            self.records.append(
                due_records.select(*RECORD_COLUMNS, "run_day", carried_over), label
            )
            table, num_open_groups = self.open_groups.write(bursts.filter(~is_due))
        self.open_groups.commit([table], day=label)
        return num_open_groups

    def catch_up(self, events: DataFrame) -> None:
        """Backfill every day on which events arrived or a group was still open."""
        days = events.select(utc_date(ARRIVAL_TIME)).distinct()
        pending_days = {row[0] for row in collect_bounded(days, _MAX_DAYS, "days")}
        while pending_days:
            day = min(pending_days)
            pending_days.remove(day)
            if self.run_day(events, day):
                pending_days.add(day + _ONE_DAY)
