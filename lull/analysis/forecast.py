"""Forecast hourly load from the daily seasonality of historical traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from lull.functions.instants import DAY, HOUR, floor_to, micros_between, add_micros


def forecast_last_day(
    events: DataFrame, history_days: int = 7, recency_weight: float = 0.5
) -> DataFrame:
    """Return hourly forecast and actual load for the log's last UTC day, forecast from prior days.

    The forecast is a weighted average of the same hour's median over ``history_days``, which is
    robust to one-off spikes, and the previous day's count, which tracks growth and is weighted by
    ``recency_weight``. The previous day's count is also returned as ``baseline_events``.
    """
    hourly_counts = events.groupBy(floor_to("arrived_at", HOUR).alias("hour")).count()
    day = floor_to("hour", DAY)
    global_window = Window.partitionBy()
    last_day = col("last_day")
    available_days = (micros_between(F.min("first_day"), last_day) / DAY).cast("int")
    forecast_hours = (
        hourly_counts.withColumns(
            {
                "first_day": F.min(day).over(global_window),
                "last_day": F.max(day).over(global_window),
            }
        )
        .filter(col("hour") >= add_micros(last_day, -history_days * DAY))
        .groupBy(last_day)
        .agg(
            map_from_entries(collect_list(struct("hour", "count"))).alias("counts"),
            greatest(least(available_days, lit(history_days)), lit(1)).alias("days"),
        )
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
        .withColumn("hour_start", add_micros(last_day, col("hour_of_day") * HOUR))
    )

    def get_event_count(days_ago: Column | int) -> Column:
        return zeroifnull(
            try_element_at("counts", add_micros("hour_start", -days_ago * DAY))
        )

    sorted_counts = array_sort(transform(sequence(lit(1), "days"), get_event_count))
    median_index = (col("days") - 1) / 2
    median = (
        sorted_counts[floor(median_index)] + sorted_counts[ceil(median_index)]
    ) / 2
    return forecast_hours.select(
        "hour_start",
        get_event_count(0).alias("actual_events"),
        get_event_count(1).alias("baseline_events"),
        ((1 - recency_weight) * median + recency_weight * get_event_count(1)).alias(
            "forecast_events"
        ),
    )
