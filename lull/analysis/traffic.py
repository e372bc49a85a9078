"""Service load, backlog and latency metrics, reconstructed from the arrival log.

Running totals across all ids use an unpartitioned window, but only after aggregating to one row per
day, hour or minute, so the window size scales with the time range rather than the event volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    zeroifnull,
)

from lull.functions.instants import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_to,
    micros_between,
    add_micros,
    utc_date,
)
from lull.operators.bursts import ARRIVAL_TIME, conflate
from lull.operators.quantiles import compute_distribution, percentile
from lull.operators.timeline import cumulative_frame
from lull.operators.timers import (
    build_event_timeline,
    build_event_lineage,
    trace_events,
)
from lull.settings import DEFAULT_INTERVAL, DEFAULTS, Settings


def compute_daily_stats(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the service's cumulative counters as of the end of each day with arrivals."""
    traced = trace_events(build_event_timeline(events, ARRIVAL_TIME), settings)
    opens_group = col("opens_group")
    arrival_aggs = {
        "arrived": F.count("*"),
        "new_ids": count_if(opens_group & (col("record_no") == 1)),
        "opened": count_if(opens_group),
        "skewed": count_if("is_skewed"),
    }
    emit_day = when(col("emit_reason").isNotNull(), floor_to("held_until", DAY))
    counts = traced.groupBy(
        floor_to("at", DAY).alias("in_day"), emit_day.alias("out_day")
    ).agg(*(count.alias(name) for name, count in arrival_aggs.items()))

    def sum_for_day(day_col: str, count_col: str) -> Column:
        return F.sum(when(col("day") == col(day_col), col(count_col)).otherwise(0))

    days = array_distinct(array_compact(array("in_day", "out_day")))
    daily_counts = (
        counts.withColumn("day", explode(days))
        .groupBy("day")
        .agg(
            *(sum_for_day("in_day", n).alias(n) for n in arrival_aggs),
            sum_for_day("out_day", "arrived").alias("out"),
        )
    )
    totals = daily_counts.select(
        "arrived",
        add_micros("day", DAY).alias("as_of"),
        _running_sum("arrived", "day").alias("total_events_processed"),
        _running_sum("new_ids", "day").alias("unique_ids"),
        _running_sum("out", "day").alias("total_conflated_records"),
        _running_sum(col("opened") - col("out"), "day").alias("active_timers"),
        _running_sum("skewed", "day").alias("clock_skew_events"),
        lit(0).cast("long").alias("events_dropped"),
    )
    return totals.filter(col("arrived") > 0).drop("arrived")


def compute_hourly_peak_timers(
    events: DataFrame, interval: float = DEFAULT_INTERVAL
) -> DataFrame:
    """Return the peak number of concurrent timers per hour and when it was first reached.

    Each burst increments a counter when it opens and decrements it when its timer fires. Each period
    is summarised by its net change and peak count, which roll up from timestamps to seconds to
    hours. This avoids a global sort of all deltas.
    """
    opened_at = col("opened_at")
    fired_at = col("conflation_timestamp")

    def make_delta(ts: Column, step: int) -> Column:
        return struct(ts.alias("at"), lit(step).alias("step"))

    hours = sequence(
        *(unix_micros(floor_to(ts, HOUR)) for ts in (opened_at, fired_at)), lit(HOUR)
    )
    hour_starts = transform(hours, lambda hour: make_delta(timestamp_micros(hour), 0))
    deltas = concat(
        array(make_delta(opened_at, 1), make_delta(fired_at, -1)), hour_starts
    )
    net_deltas = (
        conflate(events, interval, ARRIVAL_TIME)
        .select(inline(deltas))
        .groupBy("at")
        .agg(*(F.sum("step").alias(name) for name in ("net", "initial", "peak")))
        .withColumn("peak_at", col("at"))
    )
    prior_total = _running_sum("net", "at") - col("net")
    return (
        _roll_up_periods(_roll_up_periods(net_deltas, SECOND), HOUR)
        .select(
            col("at").alias("hour_start"),
            (prior_total + col("peak")).alias("peak_active_timers"),
            "peak_at",
            (prior_total + col("initial")).alias("active_at_start"),
        )
        .filter(col("peak_active_timers") > 0)
    )


def _roll_up_periods(summaries: DataFrame, period_us: int) -> DataFrame:
    period_window = cumulative_frame(Window.partitionBy("period").orderBy("at"))
    level = F.sum("net").over(period_window) - col("net") + col("peak")
    return (
        summaries.withColumn("period", floor_to("at", period_us))
        .withColumn("level", level)
        .groupBy("period")
        .agg(
            F.sum("net").alias("net"),
            min_by("initial", "at").alias("initial"),
            F.max("level").alias("peak"),
            min_by("peak_at", struct(-col("level"), "at")).alias("peak_at"),
        )
        .withColumnRenamed("period", "at")
    )


def compute_throughput_per_minute(
    events: DataFrame, interval: float = DEFAULT_INTERVAL
) -> DataFrame:
    """Return events received, records emitted and the backlog of pending events per minute."""
    arrivals = events.groupBy(floor_to(ARRIVAL_TIME, SECOND).alias("at")).count()
    emissions = conflate(events, interval, ARRIVAL_TIME).select(
        col("conflation_timestamp").alias("at"), "total_events"
    )
    backlog = _running_sum(col("events_in") - col("events_out"), "minute_start")
    return (
        arrivals.unionByName(emissions, allowMissingColumns=True)
        .groupBy(floor_to("at", MINUTE).alias("minute_start"))
        .agg(
            zeroifnull(F.sum("count")).alias("events_in"),
            zeroifnull(F.max("count")).alias("peak_events_per_second"),
            F.count("total_events").alias("records_out"),
            zeroifnull(F.sum("total_events")).alias("events_out"),
            avg("total_events").alias("events_per_record"),
        )
        .withColumn("events_waiting", backlog)
    )


def compute_daily_latency(
    events: DataFrame,
    interval: float = DEFAULT_INTERVAL,
    percents: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Return the daily mean, exact percentiles and maximum of arrival-to-emission latency."""
    lineage = build_event_lineage(events, interval, ARRIVAL_TIME)
    with_day = lineage.withColumn("arrival_day", utc_date(ARRIVAL_TIME))
    latency = micros_between(ARRIVAL_TIME, "conflation_timestamp")
    total_latency = F.sum(col("value").cast("double") * col("weight"))
    return (
        compute_distribution(with_day, ["arrival_day"], latency)
        .groupBy("arrival_day")
        .agg(
            F.sum("weight").alias("events"),
            (total_latency / F.sum("weight")).alias("mean_wait_us"),
            *(percentile(percent).alias(f"p{percent}_wait_us") for percent in percents),
            F.max("value").alias("max_wait_us"),
        )
    )


def get_top_ids(
    events: DataFrame, top: int = 20, interval: float = DEFAULT_INTERVAL
) -> DataFrame:
    """Return the ``top`` ids by event count, with their record counts and longest hold times."""
    sort_keys = (col("total_events").desc(), col("id"))
    overall_event_count = events.agg(F.count("*")).scalar()
    return (
        conflate(events, interval, ARRIVAL_TIME)
        .groupBy("id")
        .agg(
            F.sum("total_events").alias("total_events"),
            F.count("*").alias("records"),
            F.max("total_events").alias("largest_record"),
            F.max(micros_between("opened_at", "conflation_timestamp")).alias(
                "longest_hold_us"
            ),
        )
        .orderBy(*sort_keys)
        .limit(top)
        .select(
            "id",
            row_number().over(Window.orderBy(*sort_keys)).alias("id_rank"),
            "total_events",
            (col("total_events") / overall_event_count).alias("event_share"),
            "records",
            "largest_record",
            "longest_hold_us",
        )
    )


def compute_burst_size_histogram(
    events: DataFrame, interval: float = DEFAULT_INTERVAL
) -> DataFrame:
    """Return a histogram of event-time burst sizes, with buckets starting at powers of two."""
    bucket_start = expr("shiftleft(1L, length(bin(total_events)) - 1)").alias(
        "size_from"
    )
    cumulative_share = _running_sum("events", "size_from") / F.sum("events").over(
        Window.partitionBy()
    )
    return (
        conflate(events, interval)
        .groupBy(bucket_start)
        .agg(
            F.count("*").alias("records"),
            F.sum("total_events").alias("events"),
            count_distinct("id").alias("unique_ids"),
            (avg(micros_between("opened_at", "last_at")) / SECOND).alias(
                "mean_span_seconds"
            ),
        )
        .withColumn("cumulative_event_share", cumulative_share)
    )


def _running_sum(value: Column | str, order_col: str) -> Column:
    return F.sum(value).over(cumulative_frame(Window.orderBy(order_col)))
