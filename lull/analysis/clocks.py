"""Reports on producer clock skew, out-of-order events and late arrivals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    pmod,
    struct,
    when,
    zeroifnull,
)

from lull.functions.columns import with_columns_once
from lull.functions.instants import MINUTE, SECOND, micros_between, to_micros
from lull.functions.timestamps import parse_stored_local_time
from lull.operators.bursts import ARRIVAL_TIME, conflate
from lull.operators.cleaning import is_late, lateness_us
from lull.operators.quantiles import compute_distribution, percentile, count_rows_where
from lull.operators.timeline import Timeline, key_total, previous, sum_before
from lull.operators.timers import build_event_timeline, trace_events
from lull.settings import DEFAULT_INTERVAL, DEFAULT_SKEW_TOLERANCE, DEFAULTS, Settings


def find_clock_skewed_events(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return events that exceed the clock skew tolerance relative to their id's pending event."""
    traced = trace_events(build_event_timeline(events, ARRIVAL_TIME), settings)
    difference = micros_between("previous_event_ts", "event_ts").alias("difference_us")
    return traced.filter("is_skewed").select(
        "seq", "id", "arrived_at", "event_ts", "previous_event_ts", difference
    )


def find_out_of_order_events(events: DataFrame) -> DataFrame:
    """Return events with an earlier ``event_ts`` than their id's previous arrival, at any gap."""
    timeline = Timeline.of(events, ["id"], [ARRIVAL_TIME, "seq"])
    return (
        timeline.scan(previous=previous(struct("seq", "event_ts")))
        .filter(col("event_ts") < col("previous.event_ts"))
        .select(
            "seq",
            "id",
            "event_ts",
            col("previous.seq").alias("previous_seq"),
            col("previous.event_ts").alias("previous_event_ts"),
            micros_between("event_ts", "previous.event_ts").alias("behind_us"),
        )
    )


def find_stale_records(
    events: DataFrame, interval: float = DEFAULT_INTERVAL
) -> DataFrame:
    """Return arrival-time records whose emitted event is older than the group's newest event."""
    candidates = events.withColumn("newest", struct("event_ts", "seq", "payload"))
    records = conflate(candidates, interval, ARRIVAL_TIME, measures={"newest": F.max})
    return records.filter(col("last_event_timestamp") < col("newest.event_ts")).select(
        "id",
        "conflation_timestamp",
        "total_events",
        col("final_seq").alias("emitted_seq"),
        col("last_event_timestamp").alias("emitted_event_ts"),
        col("newest.seq").alias("newest_seq"),
        col("newest.event_ts").alias("newest_event_ts"),
        (~col("final_payload").eqNullSafe(col("newest.payload"))).alias(
            "payload_differs"
        ),
    )


def evaluate_allowed_lateness(
    events: DataFrame, thresholds: Sequence[int], interval: float = DEFAULT_INTERVAL
) -> DataFrame:
    """Count dropped events and affected event-time records per lateness threshold, in seconds."""
    thresholds_by_col = {f"late_{i}": seconds for i, seconds in enumerate(thresholds)}
    # Replace the payload with lateness so final_payload holds the lateness of a burst's last event.
    flagged = events.withColumns(
        {
            "payload": lateness_us(),
            **{n: is_late(s).cast("int") for n, s in thresholds_by_col.items()},
        }
    )
    bursts = conflate(
        flagged, interval, measures=dict.fromkeys(thresholds_by_col, F.sum)
    )

    per_id_aggs, overall_aggs = [], []
    for name, seconds in thresholds_by_col.items():
        late_col = col(name)
        impact_conditions = {
            "records_touched": late_col > 0,
            "final_events_lost": col("final_payload") > to_micros(seconds),
            "records_lost": late_col == col("total_events"),
        }
        impact_counts = (
            count_if(condition).alias(metric)
            for metric, condition in impact_conditions.items()
        )
        per_id_aggs.append(
            struct(F.sum(late_col).alias("events"), *impact_counts).alias(name)
        )
        overall_aggs.append(
            struct(
                lit(seconds).alias("allowed_seconds"),
                zeroifnull(F.sum(late_col["events"])).alias("late_events"),
                (F.sum(late_col["events"]) / F.sum("events")).alias("late_share"),
                count_if(late_col["events"] > 0).alias("late_ids"),
                *(
                    zeroifnull(F.sum(late_col[metric])).alias(metric)
                    for metric in impact_conditions
                ),
            )
        )
    id_stats = bursts.groupBy("id").agg(
        F.sum("total_events").alias("events"), *per_id_aggs
    )
    return id_stats.agg(array(*overall_aggs).alias("profile")).select(inline("profile"))


def estimate_clock_offsets(
    events: DataFrame, tolerance: float = DEFAULT_SKEW_TOLERANCE
) -> DataFrame:
    """Classify clock skew by median offset for ids with any event outside the tolerance."""
    tolerance_us = to_micros(tolerance)
    offset = col("value")
    unit_weight = lit(1)
    offsets = events.select(
        "id", "seq", (-lateness_us()).alias("value"), unit_weight.alias("weight")
    )
    ranked = Timeline.of(offsets, ["id"], ["value", "seq"]).scan(
        below=sum_before(unit_weight), population=key_total(unit_weight)
    )
    median = col("median_offset_us")
    skew_direction = when(median > tolerance_us, "ahead").when(
        median < -tolerance_us, "behind"
    )
    return (
        ranked.groupBy("id")
        .agg(
            count("*").alias("events"),
            count_rows_where(F.abs(offset) > tolerance_us).alias("outside_events"),
            F.min(offset).alias("min_offset_us"),
            percentile(50).alias("median_offset_us"),
            F.max(offset).alias("max_offset_us"),
        )
        .filter(col("outside_events") > 0)
        .withColumn("verdict", skew_direction.otherwise("occasional"))
    )


def compute_write_delays(entries: DataFrame) -> DataFrame:
    """Compute conflation-to-write delays per writer UTC offset from local envelope timestamps.

    Assumes UTC offsets are multiples of 15 minutes and delays are under 15 minutes, so both can be
    derived from a single timestamp difference.
    """
    quarter_hour = 15 * MINUTE
    parsed = with_columns_once(
        entries, written=parse_stored_local_time(col("written_local"))
    )
    difference = micros_between("conflation_timestamp", "written")
    delay = pmod(difference, lit(quarter_hour))
    offset_minutes = F.round((difference - delay) / MINUTE).cast("long")
    with_offset = parsed.dropna(subset="written").withColumn(
        "utc_offset_minutes", offset_minutes
    )
    return (
        compute_distribution(with_offset, ["utc_offset_minutes"], delay)
        .groupBy("utc_offset_minutes")
        .agg(
            F.sum("weight").alias("entries"),
            count_rows_where(col("value") > SECOND).alias("held_entries"),
            percentile(50).alias("median_delay_us"),
            F.max("value").alias("max_delay_us"),
        )
    )
