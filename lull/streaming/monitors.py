"""Metrics and alerts for a running :class:`~lull.streaming.service.ConflationService`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lull.functions.instants import HOUR, floor_to, micros_between, to_micros
from lull.operators.cleaning import has_required_fields
from lull.sinks.table import Table

_COUNTERS = (
    "events_processed",
    "skipped_events",
    "conflated_records",
    "clock_skew_events",
    "out_of_order_events",
)


@dataclass(frozen=True)
class HourlyMetrics:
    """Counters per UTC hour. Each batch appends its increments idempotently, keyed by its label."""

    increments: Table

    def count_arrivals(
        self, batch: DataFrame, traced_df: DataFrame, label: str
    ) -> None:
        """Count a batch's events, skipped rows and warnings. Use as a monitor callback."""
        skipped_df = _build_hourly_increments(
            batch.filter(~has_required_fields()), "arrived_at", skipped_events=lit(True)
        )
        processed_df = _build_hourly_increments(
            traced_df,
            "at",
            events_processed=lit(True),
            clock_skew_events=col("is_skewed"),
            out_of_order_events=col("is_out_of_order"),
        )
        self.increments.append(
            _sum_hourly_increments(processed_df.union(skipped_df)), f"{label}.in"
        )

    def count_records(self, records_df: DataFrame, label: str) -> None:
        """Count records by the hour they were emitted. Use as an emitter callback."""
        emitted_df = _build_hourly_increments(
            records_df, "conflation_timestamp", conflated_records=lit(True)
        )
        self.increments.append(_sum_hourly_increments(emitted_df), f"{label}.out")

    def read(self) -> DataFrame:
        """Return the current totals for each hour with at least one arrival or emitted record."""
        return _sum_hourly_increments(self.increments.read())


@dataclass(frozen=True)
class NeverIdleAlerts:
    """A monitor that alerts once for each group that stays open longer than ``patience`` seconds.

    An id that never goes idle emits no records downstream, despite being highly active.
    """

    SCHEMA = (
        "id string, opened_at timestamp, alerted_at timestamp, alert_seq bigint, "
        "pending_events bigint"
    )

    alerts: Table
    patience: float = 300.0

    def watch(self) -> Column:
        """Return a predicate for the first traced event where a group's age exceeds ``patience``."""

        def exceeds_threshold(time_column: str) -> Column:
            return micros_between("burst_opened_at", time_column) > to_micros(
                self.patience
            )

        return exceeds_threshold("at") & ~exceeds_threshold("previous_at")

    def __call__(self, batch: DataFrame, traced_df: DataFrame, label: str) -> None:
        alerts_df = traced_df.filter(self.watch()).select(
            "id",
            col("burst_opened_at").alias("opened_at"),
            col("at").alias("alerted_at"),
            col("seq").alias("alert_seq"),
            col("pos").alias("pending_events"),
        )
        self.alerts.append(alerts_df, label)


def _build_hourly_increments(
    df: DataFrame, time_column: str, **conditions: Column
) -> DataFrame:
    increment_columns = (
        conditions.get(name, lit(False)).cast("long").alias(name) for name in _COUNTERS
    )
    return df.select(
        floor_to(time_column, HOUR).alias("hour_start"), *increment_columns
    )


def _sum_hourly_increments(increments_df: DataFrame) -> DataFrame:
    return increments_df.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in _COUNTERS)
    )
