"""Diagnostics, capacity metrics and what-if reports for the pushed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lull.analysis import clocks, payloads, traffic, tuning
from lull.queries.common import MAX_CONFIGS, read_pushed_events
from lull.session import collect_bounded
from lull.settings import Settings
from lull.sources.tables import read_table


def clock_skew_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find events that trigger a clock-skew warning relative to their id's pending event."""
    return clocks.find_clock_skewed_events(read_pushed_events(spark, sf_dir))


def out_of_order_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find events that arrived directly after a newer event with the same id."""
    return clocks.find_out_of_order_events(read_pushed_events(spark, sf_dir))


def stale_final_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find arrival-time records that emitted a stale payload despite containing a newer event."""
    return clocks.find_stale_records(read_pushed_events(spark, sf_dir))


def lateness_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how allowed lateness from one second to one day affects events and records."""
    return clocks.evaluate_allowed_lateness(
        read_pushed_events(spark, sf_dir), (1, 5, 30, 300, 3600, 86400)
    )


def producer_clock_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate clock offsets per id, distinguishing persistent from intermittent skew."""
    return clocks.estimate_clock_offsets(read_pushed_events(spark, sf_dir))


def run_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the service's running statistics at the end of each day."""
    return traffic.compute_daily_stats(read_pushed_events(spark, sf_dir))


def active_timers_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the hourly peak of concurrently pending ids, to size the service's state."""
    return traffic.compute_hourly_peak_timers(read_pushed_events(spark, sf_dir))


def throughput_by_minute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute input events, output records, peak rate and backlog per minute."""
    return traffic.compute_throughput_per_minute(read_pushed_events(spark, sf_dir))


def conflation_latency_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily event-to-emission latency."""
    return traffic.compute_daily_latency(read_pushed_events(spark, sf_dir))


def hot_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 ids by event count and how much conflation reduces their volume."""
    return traffic.get_top_ids(read_pushed_events(spark, sf_dir), top=20)


def burst_size_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a burst size histogram with power-of-two buckets, to help choose the event limit."""
    return traffic.compute_burst_size_histogram(read_pushed_events(spark, sf_dir))


def payload_field_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the types and frequencies of payload fields."""
    return payloads.profile_fields(read_table(spark, sf_dir, "object_events"))


def payload_fields_lost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how often conflation drops each payload field."""
    return payloads.count_dropped_fields(read_pushed_events(spark, sf_dir))


def compare_configs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare writes, forced emissions, warnings and latency across configs on the same log."""
    rows = collect_bounded(
        read_table(spark, sf_dir, "run_configs"), MAX_CONFIGS, "configurations"
    )
    candidates = {
        row["config_name"]: Settings.from_mapping(row.asDict()) for row in rows
    }
    return tuning.compare_settings(read_pushed_events(spark, sf_dir), candidates)


def interval_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute record counts and sizes for intervals from one second to one hour."""
    intervals = (1, 5, 10, 30, 60, 120, 300, 900, 3600)
    return tuning.sweep_intervals(read_pushed_events(spark, sf_dir), intervals)


def interval_for_write_budget(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the shortest interval that meets each write budget, given as a percentage of events."""
    return tuning.find_intervals_for_budgets(
        read_pushed_events(spark, sf_dir), (50, 30, 25, 20, 10, 1)
    )
