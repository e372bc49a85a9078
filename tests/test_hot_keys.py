"""Test that a hot key with a third of all rows is split into slices without changing results."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from lull import ARRIVAL_TIME, RECORD_COLUMNS, Settings, conflate_capped
from lull.operators import timeline
from lull.operators.quantiles import compute_distribution, percentile
from lull.operators.timeline import MIN_SLICE_ROWS_CONF, Timeline
from lull.operators.timers import WARNING_COUNTS
from tests.brute_force.parsing import SECOND
from tests.brute_force.timers import NEVER, simulate_timers
from tests.support import (
    assert_same_rows,
    conf,
    make_events_df,
    collect_dicts,
    collect_tuples,
)

ROW_COUNT = 30_000


@pytest.fixture(autouse=True)
def small_slices(spark):
    with conf(spark, {MIN_SLICE_ROWS_CONF: "2"}):
        yield


def skewed(spark, hot_time, hot_seq):
    return spark.range(ROW_COUNT).selectExpr(
        "IF(id % 3 = 0, 'hot', CAST(id % 1000 AS STRING)) AS key",
        f"timestamp_micros(IF(id % 3 = 0, {hot_time}, id)) AS time",
        f"IF(id % 3 = 0, {hot_seq}, id) AS seq",
    )


HOT_KEY_CASES = pytest.mark.parametrize(
    ("hot_time", "hot_seq"),
    [("id * 1000000", "id"), ("7", "id"), ("7", "0")],
    ids=["spread over time", "all at one instant", "all copies of one row"],
)


@HOT_KEY_CASES
def test_slice_sizes_are_bounded(spark, hot_time, hot_seq):
    sliced = Timeline.of(skewed(spark, hot_time, hot_seq), ["key"], ["time", "seq"])
    slice_sizes_df = sliced.rows.groupBy("key", "slice").count()
    max_slice_rows, total_rows = slice_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert total_rows == ROW_COUNT
    assert max_slice_rows < ROW_COUNT / 20


@HOT_KEY_CASES
def test_sliced_scans_match_unsliced_scans(spark, hot_time, hot_seq):
    df = skewed(spark, hot_time, hot_seq)
    value = xxhash64("seq") % 1000
    scan_names = (
        "previous",
        "following",
        "max_before",
        "min_before",
        "sum_before",
        "key_total",
    )
    scans = {name: getattr(timeline, name)(value) for name in scan_names}
    sliced = Timeline.of(df, ["key"], ["time", "seq"])
    assert sliced.is_hot is not None
    unsliced = Timeline.whole(df, ["key"], ["time", "seq"])
    assert collect_tuples(sliced.scan(**scans)) == collect_tuples(
        unsliced.scan(**scans)
    )


@HOT_KEY_CASES
def test_removes_duplicates_across_slices(spark, hot_time, hot_seq):
    df = skewed(spark, hot_time, hot_seq)
    deduplicated_df = (
        Timeline.of(df.union(df), ["key"], ["time", "seq"]).without_repeats().rows
    )
    assert collect_tuples(deduplicated_df, *df.columns) == collect_tuples(df.distinct())


def test_uniformly_distributed_keys_are_not_sliced(spark):
    df = spark.range(ROW_COUNT).selectExpr("id % 1000 AS key", "id AS seq")
    assert Timeline.of(df, ["key"], ["seq"]).is_hot is None


def test_plan_stays_small_with_thousands_of_slices(spark, capsys):
    with conf(spark, {"spark.sql.shuffle.partitions": "4096"}):
        sliced = Timeline.of(
            spark.range(ROW_COUNT).withColumn("key", col("id") % 2), ["key"], ["id"]
        )
    scanned_df = sliced.scan(before=timeline.sum_before(lit(1)))
    scanned_df.explain()
    assert len(capsys.readouterr().out) < 100_000
    assert sliced.rows.select("slice").distinct().count() > 10_000
    assert scanned_df.filter("before != id DIV 2").isEmpty()


def test_percentiles_are_exact_for_single_large_group(spark):
    df = spark.range(1, ROW_COUNT + 1).withColumn("key", lit(0))
    percentiles_df = compute_distribution(df, ["key"], col("id")).agg(
        *map(percentile, (1, 50, 100))
    )
    assert collect_tuples(percentiles_df) == [(300, 15_000, ROW_COUNT)]


@pytest.mark.parametrize("limit", [1, 2, 7, 50, None])
def test_capped_conflation_matches_reference_when_bursts_span_slices(spark, limit):
    rng = random.Random(limit or 0)
    now = 0
    arrivals = []
    for _ in range(600):
        now += rng.choice([0] * 20 + [1] * 20 + [30, 31])
        arrivals.append((rng.choice("aaaaaab"), now + rng.choice([0, 0, -2, 400]), now))
    events_df = make_events_df(spark, *arrivals)

    expected = (
        group.record(
            clock_skew_events=len(group.skewed()),
            out_of_order_events=len(group.overtaken()),
        )
        for group in simulate_timers(
            collect_dicts(events_df), "arrived_at", 30 * SECOND, limit or NEVER
        )
    )
    records_df = conflate_capped(
        events_df, Settings(max_events_per_id=limit), ARRIVAL_TIME
    )
    columns = [*RECORD_COLUMNS, *WARNING_COUNTS, "record_no", "emit_reason"]
    assert_same_rows(collect_dicts(records_df), expected, columns)
