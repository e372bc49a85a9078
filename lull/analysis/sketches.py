"""Sketch-based estimates whose memory use is independent of the number of ids or events."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from lull.analysis.tuning import with_gaps
from lull.functions.instants import utc_date
from lull.operators.timeline import cumulative_frame

# 2^15 registers: 32 KB per sketch and a standard error of about 0.6 percent.
_LOG2_REGISTERS = 15


def build_daily_id_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog sketch of ids for each UTC arrival date."""
    # Hash the id first: the sketch ignores empty strings, which are valid ids.
    sketch = hll_sketch_agg(xxhash64("id"), _LOG2_REGISTERS)
    return events.groupBy(utc_date("arrived_at").alias("arrival_day")).agg(
        F.count("*").alias("events"), sketch.alias("sketch")
    )


def estimate_distinct_ids(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct id counts from :func:`build_daily_id_sketches`."""
    cumulative_sketch = hll_union_agg("sketch").over(
        cumulative_frame(Window.orderBy("arrival_day"))
    )
    return sketches.select(
        "arrival_day",
        "events",
        _estimate_cardinality(col("sketch")).alias("unique_ids"),
        _estimate_cardinality(cumulative_sketch).alias("unique_ids_to_date"),
    )


def _estimate_cardinality(sketch: Column) -> Column:
    # Union the sketch with itself, because an unmerged sketch's estimate depends on insertion order.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_gap_quantiles(
    events: DataFrame, percents: Sequence[int], rank_error: float = 1e-4
) -> DataFrame:
    """Estimate daily quantiles of per-id inter-arrival gaps, within a relative ``rank_error``."""
    probabilities = [percent / 100 for percent in percents]
    quantiles = percentile_approx("gap_us", probabilities, math.ceil(1 / rank_error))
    return (
        with_gaps(events)
        .filter(col("gap_us").isNotNull())
        .groupBy(utc_date("arrived_at").alias("arrival_day"))
        .agg(F.count("*").alias("gaps"), quantiles.alias("quantiles"))
        .select("*", explode(map_from_arrays(lit(list(percents)), "quantiles")))
        .select(
            "arrival_day", col("key").alias("pct"), "gaps", col("value").alias("gap_us")
        )
    )


def find_heavy_hitters(events: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Return ids that account for at least ``min_percent`` percent of all events.

    A frequent-items summary with ``200 / min_percent`` counters finds every such id, but may include
    false positives. A second pass counts the candidates exactly and all other ids as one group.
    """
    frequent_items = events.stat.freqItems(["id"], support=min_percent / 200).first()
    candidate_id = when(col("id").isin(frequent_items[0]), col("id"))
    count = col("estimated_events")
    total = col("all_events")
    return (
        events.groupBy(candidate_id.alias("id"))
        .agg(F.count("*").alias("estimated_events"))
        .withColumn("all_events", F.sum(count).over(Window.partitionBy()))
        .filter(col("id").isNotNull() & (count * 100 >= total * min_percent))
    )
