"""What-if reports for choosing the idle interval and the event limit."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lag,
    lead,
    least,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from lull.functions.instants import (
    DAY,
    MILLISECOND,
    SECOND,
    floor_to,
    micros_between,
    to_micros,
)
from lull.operators.bursts import (
    ARRIVAL_TIME,
    EVENT_TIME,
    to_singleton_groups,
    time_cell,
    merge,
)
from lull.operators.quantiles import compute_distribution, percentile
from lull.operators.timeline import (
    Timeline,
    key_total,
    previous,
    cumulative_frame,
    sum_before,
)
from lull.operators.timers import build_event_timeline, trace_events
from lull.session import create_small_dataframe
from lull.settings import DEFAULT_INTERVAL, Settings

_COMPARISON_SCHEMA = (
    "config_name string, total_conflated_records bigint, forced_records bigint, "
    "clock_skew_events bigint, mean_wait_seconds double"
)


def with_gaps(events: DataFrame) -> DataFrame:
    """Add ``gap_us``, the time since the id's previous arrival, or null for its first event."""
    timeline = Timeline.of(events, ["id"], [ARRIVAL_TIME, "seq"])
    scanned = timeline.scan(previous_at=previous(col(ARRIVAL_TIME)))
    gap = micros_between("previous_at", ARRIVAL_TIME)
    return scanned.withColumn("gap_us", gap).drop("previous_at")


def compare_settings(
    events: DataFrame, candidates: Mapping[str, Settings]
) -> DataFrame:
    """Evaluate each named configuration on the same events, shuffling them only once."""
    names_by_settings = defaultdict(list)
    for name, settings in candidates.items():
        names_by_settings[settings].append(name)
    if not names_by_settings:
        return create_small_dataframe(events.sparkSession, [], _COMPARISON_SCHEMA)

    timeline = build_event_timeline(events, ARRIVAL_TIME)
    # Every event buffered in the group accrues wait time until the next event or the emission.
    wait_seconds = col("pos") * (micros_between("at", "held_until") / SECOND)
    summaries = (
        trace_events(timeline, settings)
        .agg(
            count("emit_reason").alias("total_conflated_records"),
            count_if(col("emit_reason") == "cap").alias("forced_records"),
            count_if("is_skewed").alias("clock_skew_events"),
            avg(wait_seconds).alias("mean_wait_seconds"),
        )
        .select(explode(lit(config_names)).alias("config_name"), "*")
        for settings, config_names in names_by_settings.items()
    )
    return reduce(DataFrame.union, summaries)


def sweep_intervals(events: DataFrame, intervals: Sequence[int]) -> DataFrame:
    """Report the count and size of event-time records for each candidate interval, in seconds.

    Events are pre-aggregated into time buckets sized to the shortest interval. A single pass over
    each id's daily buckets then finds the bursts for all intervals. Bursts are aggregated directly,
    except those near midnight, which are first merged with adjacent bursts from other days.
    """
    max_gap = lit([*map(to_micros, intervals)]).cast("array<bigint>")[col("candidate")]
    boundary_gap = least(
        micros_between("day", "opened_at"), DAY - micros_between("day", "last_at")
    )
    near_boundary = col("unfinished")
    size = col("size")
    partial_aggregates = (
        _compute_daily_bursts(events, intervals)
        .withColumn("unfinished", boundary_gap <= max_gap)
        .groupBy(
            "candidate",
            "unfinished",
            *(
                when(near_boundary, col(name)).alias(name)
                for name in ("id", "opened_at")
            ),
        )
        .agg(
            F.max("last_at").alias("last_at"),
            F.sum(size).alias("events"),
            count("*").alias("records"),
            count_if(size == 1).alias("singles"),
            F.max(size).alias("largest"),
            F.max(micros_between("opened_at", "last_at")).alias("longest"),
        )
    )

    keys = ("candidate", "unfinished", "id")
    total_events = F.sum("events")
    window = Window.partitionBy(*keys).orderBy("opened_at")
    gap = micros_between(lag("last_at").over(window), "opened_at")
    merged_burst_metrics = {
        "records": lit(1),
        "singles": (total_events == 1).cast("long"),
        "largest": total_events,
        "longest": micros_between(F.min("opened_at"), F.max("last_at")),
    }
    metrics = (
        when(near_boundary, metric).otherwise(F.max(name)).alias(name)
        for name, metric in merged_burst_metrics.items()
    )
    merged = (
        partial_aggregates.withColumn(
            "burst", count_if(gap > max_gap).over(cumulative_frame(window))
        )
        .groupBy(*keys, "burst")
        .agg(total_events.alias("events"), *metrics)
    )

    # One placeholder per interval keeps its row in the report when there are no events.
    placeholders = events.sparkSession.range(0, len(intervals), 1, 1).toDF("candidate")
    interval = lit(list(intervals))[col("candidate")].alias("interval_seconds")
    return (
        merged.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(interval)
        .agg(
            zeroifnull(F.sum("records")).alias("records"),
            zeroifnull(F.sum("singles")).alias("single_event_records"),
            F.max("largest").alias("largest_record"),
            F.max("longest").alias("longest_span_us"),
            (1 - F.sum("records") / total_events).alias("writes_saved_share"),
        )
    )


def _compute_daily_bursts(events: DataFrame, intervals: Sequence[int]) -> DataFrame:
    """Compute the bursts per UTC ``day`` for each interval, indexed by ``candidate``.

    Each burst is represented by its last time bucket, and its ``size`` is derived from running
    totals, so bursts are never held in memory.
    """
    bucket_columns = {
        "day": floor_to(EVENT_TIME, DAY),
        "cell": time_cell(EVENT_TIME, min(intervals)),
    }
    window = Window.partitionBy("id", "day").orderBy("opened_at")
    cumulative_window = cumulative_frame(window)
    buckets = merge(
        to_singleton_groups(events).withColumns(bucket_columns), ["id", *bucket_columns]
    ).withColumns(
        {
            "pause_before": micros_between(lag("last_at").over(window), "opened_at"),
            "pause_after": micros_between("last_at", lead("opened_at").over(window)),
            "seen": F.sum("total_events").over(cumulative_window),
        }
    )

    def build_burst_struct(seconds: int) -> Column:
        is_start, is_end = (
            col(gap_column).isNull() | (col(gap_column) > to_micros(seconds))
            for gap_column in ("pause_before", "pause_after")
        )
        opened_at = F.max(when(is_start, col("opened_at"))).over(cumulative_window)
        prior_events = F.max(when(is_start, col("seen") - col("total_events"))).over(
            cumulative_window
        )
        size = when(is_end, col("seen") - prior_events)
        return struct(opened_at.alias("opened_at"), size.alias("size"))

    bursts = array(*map(build_burst_struct, intervals)).alias("bursts")
    return (
        buckets.select("id", "day", "last_at", bursts)
        .select(
            "id", "day", "last_at", posexplode("bursts").alias("candidate", "burst")
        )
        .select("id", "day", "last_at", "candidate", "burst.*")
        .dropna(subset="size")
    )


def find_intervals_for_budgets(
    events: DataFrame, budget_percents: Sequence[int]
) -> DataFrame:
    """Find the shortest interval, in whole milliseconds, that meets each record budget.

    A budget caps the record count at a percentage of the event count. Every gap within the interval
    saves one record, so the result is an order statistic of the gaps. It is null if even one record
    per id exceeds the budget.
    """
    gap_ms = expr(f"(gap_us + {MILLISECOND - 1}) div {MILLISECOND}")
    # An id's first event has no gap and always starts a record, so it sorts last.
    sort_key = struct(gap_ms.isNull().alias("is_first"), gap_ms.alias("interval_ms"))
    gaps = compute_distribution(
        with_gaps(events).withColumn("everything", lit(0)), ["everything"], sort_key
    )

    total_events = zeroifnull(F.max("population"))
    records = col("population") - col("below") - col("weight")
    candidate = struct("value.interval_ms", records.alias("records"))
    no_conflation = struct(
        lit(0).cast("long").alias("interval_ms"), total_events.alias("records")
    )
    zero_interval = coalesce(
        F.min(when(col("value.interval_ms") == 0, candidate)), no_conflation
    )

    budget_rows = []
    for percent in budget_percents:
        within_budget = ~col("value.is_first") & (
            records * 100 <= col("population") * percent
        )
        max_records = floor(total_events.cast("decimal(20,0)") * percent / 100).cast(
            "long"
        )
        best = when(total_events <= max_records, zero_interval).otherwise(
            F.min(when(within_budget, candidate))
        )
        budget_rows.append(
            struct(
                lit(percent).alias("budget_percent"),
                max_records.alias("allowed_records"),
                best["interval_ms"].alias("interval_ms"),
                best["records"].alias("records"),
            )
        )
    return gaps.agg(array(*budget_rows).alias("budgets")).select(inline("budgets"))


def learn_intervals(
    events: DataFrame,
    default: int = int(DEFAULT_INTERVAL),
    max_gap_seconds: int = 300,
    percent: int = 95,
    min_gaps: int = 10,
) -> DataFrame:
    """Learn each id's interval, in whole seconds, as the ``percent`` percentile of its gaps.

    Only positive gaps up to ``max_gap_seconds`` count. Ids with fewer than ``min_gaps`` such gaps
    get ``default``; ids with none are omitted.
    """
    gaps = with_gaps(events).filter(
        col("gap_us").between(1, to_micros(max_gap_seconds))
    )
    histogram = gaps.groupBy("id", ceil(col("gap_us") / SECOND).alias("value")).agg(
        count("*").alias("weight")
    )
    weight = col("weight")
    ranked = Timeline.whole(histogram, ["id"], ["value"]).scan(
        below=sum_before(weight), population=key_total(weight)
    )
    learned_interval = when(F.sum(weight) >= min_gaps, percentile(percent)).otherwise(
        default
    )
    return ranked.groupBy("id").agg(
        F.sum(weight).alias("training_gaps"),
        learned_interval.cast("int").alias("interval_seconds"),
    )


def evaluate_intervals(
    events: DataFrame,
    learned_intervals: DataFrame,
    test_from: datetime,
    default: int = int(DEFAULT_INTERVAL),
    max_gap_seconds: int = 300,
) -> DataFrame:
    """Count each id's records from ``test_from`` onward under the learned and default intervals.

    Gaps are pre-aggregated into one-second buckets, up to ``max_gap_seconds``, so the join has few
    rows per id.
    """
    is_test = col(ARRIVAL_TIME) >= test_from
    # An id's first test event has no gap, so it goes in the overflow bucket and starts a record.
    gap_seconds = least(
        ceil(col("gap_us") / SECOND), lit(max(max_gap_seconds, default) + 1)
    )
    test_histogram = (
        with_gaps(events.filter(is_test))
        .groupBy("id", gap_seconds.alias("seconds"))
        .count()
    )
    training_ids = events.filter(~is_test).select("id").distinct()

    def count_records(interval: Column | int) -> Column:
        return F.sum(when(col("seconds") > interval, col("count")).otherwise(0))

    return (
        test_histogram.unionByName(training_ids, allowMissingColumns=True)
        .join(learned_intervals, "id", "left")
        .fillna({"training_gaps": 0, "interval_seconds": default, "count": 0})
        .groupBy("id", "training_gaps", "interval_seconds")
        .agg(
            F.sum("count").alias("test_events"),
            count_records(default).alias("records_default"),
            count_records(col("interval_seconds")).alias("records_learned"),
        )
    )
