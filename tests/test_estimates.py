"""Test sketches against exact counts and models against held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from dataclasses import replace
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from lull.analysis import sketches
from lull.analysis.burst_end import BurstEndModel, EarlyEmission, label_arrivals
from lull.analysis.forecast import forecast_last_day
from lull.analysis.gap_mixture import fit_mixture
from lull.queries import estimates
from lull.queries.common import TRAINING_CUTOFF, read_pushed_events
from lull.queries.service import predictive_conflation
from tests.brute_force import timers
from tests.brute_force.parsing import action_of
from tests.brute_force.timers import (
    DAY,
    HOUR,
    to_utc_date,
    floor_timestamp,
    gaps,
    group_by,
    simulate_timers,
)
from tests.support import make_events_df, collect_dicts, collect_tuples


@pytest.fixture(params=["sample_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_id_estimates_are_within_five_percent(spark, tables):
    events_by_day = group_by(tables.pushed, lambda row: to_utc_date(row["arrived_at"]))
    seen_ids = set()
    result = collect_tuples(estimates.approx_unique_ids(spark, tables.folder))
    assert [row[0] for row in result] == sorted(events_by_day)
    for day, event_count, daily_estimate, cumulative_estimate in result:
        daily_ids = {row["id"] for row in events_by_day[day]}
        seen_ids |= daily_ids
        assert event_count == len(events_by_day[day])
        assert daily_estimate == pytest.approx(len(daily_ids), rel=0.05, abs=2)
        assert cumulative_estimate == pytest.approx(len(seen_ids), rel=0.05, abs=2)


def test_high_cardinality_sketches_are_compact_and_mergeable(spark):
    events_df = spark.range(600_000).selectExpr(
        "CAST(id % 400000 AS STRING) AS id",
        "timestamp_seconds(id DIV 200000 * 86400) AS arrived_at",
    )
    sketches_df = sketches.build_daily_id_sketches(events_df)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 40_000
    cumulative_estimates = [
        row[-1] for row in collect_tuples(sketches.estimate_distinct_ids(sketches_df))
    ]
    assert cumulative_estimates == pytest.approx([200_000, 400_000, 400_000], rel=0.05)


def test_distinct_id_estimate_ignores_duplicates_and_row_order(spark):
    events_df = spark.range(0, 50_000, 1, 1).selectExpr(
        "id", "timestamp_seconds(0) AS arrived_at"
    )
    without_duplicates, with_duplicates = (
        collect_tuples(
            sketches.estimate_distinct_ids(sketches.build_daily_id_sketches(df)).drop(
                "events"
            )
        )
        for df in (events_df, events_df.union(events_df).repartition(5))
    )
    assert without_duplicates == with_duplicates


def test_gap_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    gaps_by_day = group_by(
        gaps(tables.pushed), lambda gap: to_utc_date(gap[0]["arrived_at"])
    )
    result = collect_tuples(estimates.approx_gap_quantiles(spark, tables.folder))
    assert len(result) == 6 * len(gaps_by_day)
    for day, percent, count, value in result:
        sorted_gaps = sorted(gap for _, gap in gaps_by_day[day])
        min_rank = bisect_left(sorted_gaps, value) + 1
        max_rank = bisect_right(sorted_gaps, value)
        tolerance = 1 + 0.005 * count
        assert count == len(sorted_gaps) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percent / 100 <= max_rank + tolerance


def test_heavy_hitters_are_ids_with_at_least_one_percent_of_events(spark, tables):
    counts = Counter(row["id"] for row in tables.pushed)
    total = counts.total()
    assert collect_tuples(estimates.approx_heavy_ids(spark, tables.folder)) == sorted(
        (key, count, total) for key, count in counts.items() if count * 100 >= total
    )


@pytest.mark.parametrize("is_heavy", ["id < 500", "id >= 49500", "id % 100 = 0"])
def test_finds_heavy_hitter_among_unique_ids_regardless_of_row_order(spark, is_heavy):
    events_df = spark.range(50_000).selectExpr(
        f"IF({is_heavy}, '', CAST(id AS STRING)) AS id"
    )
    assert collect_tuples(sketches.find_heavy_hitters(events_df)) == [("", 500, 50_000)]


def test_mixture_parameters_are_finite_for_identical_gaps(spark):
    components = collect_dicts(
        fit_mixture(make_events_df(spark, *(("a", second) for second in range(5))))
    )
    assert sum(row["weight"] for row in components) == pytest.approx(1)
    assert [row["sd_log_gap"] for row in components] == pytest.approx([0.01, 0.01])
    assert [row["typical_gap_seconds"] for row in components] == pytest.approx([1, 1])


def split_labelled_arrivals(tables):
    distinct_events = {row["seq"]: row for row in tables.pushed}.values()
    groups = simulate_timers(distinct_events, "arrived_at")
    labelled_rows = [
        row | {"is_last": row is group.last} for group in groups for row in group.rows
    ]
    splits = group_by(
        labelled_rows, lambda row: row["arrived_at"] >= timers.END_OF_TRAINING
    )
    return splits[False], splits[True]


def test_every_held_out_event_has_label_and_probability(spark, tables):
    result = collect_tuples(estimates.predict_burst_end(spark, tables.folder))
    _, held_out = split_labelled_arrivals(tables)
    labels = sorted((row["seq"], row["id"], row["is_last"]) for row in held_out)
    assert [row[:3] for row in result] == labels
    assert all(0 <= row[3] <= 1 for row in result)


def test_burst_end_model_outperforms_per_action_baseline(spark, sample_tables):
    training, held_out = split_labelled_arrivals(sample_tables)
    action_groups = group_by(training, action_of).items()
    rates = {
        action: fmean(row["is_last"] for row in rows) for action, rows in action_groups
    }
    overall_rate = fmean(row["is_last"] for row in training)
    baseline_brier = fmean(
        (row["is_last"] - rates.get(action_of(row), overall_rate)) ** 2
        for row in held_out
    )
    predictions = collect_dicts(
        estimates.predict_burst_end(spark, sample_tables.folder)
    )
    assert (
        fmean((row["is_last"] - row["p_last"]) ** 2 for row in predictions)
        < baseline_brier
    )


def test_burst_end_model_ignores_arrivals_after_training_cutoff(spark, odd_tables):
    events_df = read_pushed_events(spark, odd_tables.folder)
    training_df = events_df.filter(col("arrived_at") < TRAINING_CUTOFF)
    full_model, cutoff_model = (
        BurstEndModel.fit(label_arrivals(df), TRAINING_CUTOFF)
        for df in (events_df, training_df)
    )
    assert collect_tuples(full_model.rates) == collect_tuples(cutoff_model.rates)


def test_scores_match_when_model_is_too_large_to_broadcast(spark, odd_tables):
    arrivals_df = label_arrivals(read_pushed_events(spark, odd_tables.folder))
    model = BurstEndModel.fit(arrivals_df, TRAINING_CUTOFF)
    assert collect_tuples(
        replace(model, size=10**9).score(arrivals_df)
    ) == collect_tuples(model.score(arrivals_df))


def test_early_emission_accounts_for_every_event_in_order(spark, odd_tables):
    records_by_id = group_by(
        collect_dicts(predictive_conflation(spark, odd_tables.folder)), "id"
    )
    for key, events in group_by(odd_tables.pushed, "id").items():
        remaining = timers.sort_by_clock(events, "arrived_at")
        for record in sorted(records_by_id[key], key=lambda row: row["record_no"]):
            event_count = record["total_events"]
            last_event = remaining[event_count - 1]
            remaining = remaining[event_count:]
            assert record["last_event_timestamp"] == last_event["event_ts"]
            assert record["final_payload"] == last_event["payload"]
        assert not remaining


def test_early_emission_reduces_latency_and_matches_tradeoff_report(
    spark, sample_tables
):
    folder = sample_tables.folder
    records = collect_dicts(predictive_conflation(spark, folder))
    held_out = [
        row for row in records if row["conflation_timestamp"] >= timers.END_OF_TRAINING
    ]
    baseline_groups = simulate_timers(sample_tables.pushed, "arrived_at")
    baseline_count = sum(
        group.emitted_at >= timers.END_OF_TRAINING for group in baseline_groups
    )
    assert sum(row["total_events"] for row in records) == len(sample_tables.pushed)
    assert baseline_count <= len(held_out) <= 1.15 * baseline_count
    assert fmean(row["seconds_saved"] for row in held_out) > 5

    tradeoffs = group_by(
        collect_dicts(estimates.early_emission_tradeoff(spark, folder)), "threshold"
    )
    (tradeoff,) = tradeoffs[EarlyEmission.threshold]
    early_count = sum(row["emit_reason"] == "predicted" for row in records)
    assert tradeoff["extra_records"] == len(records) - len(baseline_groups)
    assert tradeoff["extra_records"] + tradeoff["hastened_records"] == early_count


def test_every_threshold_is_evaluated_on_all_held_out_bursts(spark, tables):
    burst_counts = collect_tuples(
        estimates.early_emission_tradeoff(spark, tables.folder), "bursts"
    )
    assert (
        burst_counts
        == [(sum(row["is_last"] for row in split_labelled_arrivals(tables)[1]),)] * 7
    )


def test_higher_threshold_reduces_early_emissions_and_burst_splits(
    spark, sample_tables
):
    tradeoffs = collect_tuples(
        estimates.early_emission_tradeoff(spark, sample_tables.folder)
    )
    _, _, early_counts, extra_counts, _ = zip(*tradeoffs)
    assert early_counts[0] > 0 and list(early_counts) == sorted(
        early_counts, reverse=True
    )
    assert extra_counts[0] > 0 and list(extra_counts) == sorted(
        extra_counts, reverse=True
    )


def test_forecast_covers_every_hour_of_last_day(spark, tables):
    hourly_counts = Counter(
        floor_timestamp(row["arrived_at"], HOUR) for row in tables["object_events"]
    )
    hours = range(
        floor_timestamp(max(hourly_counts), DAY),
        floor_timestamp(max(hourly_counts), DAY) + DAY,
        HOUR,
    )
    result = collect_dicts(estimates.forecast_hourly_load(spark, tables.folder))
    actual = sorted(
        (row["hour_start"], row["actual_events"], row["baseline_events"])
        for row in result
    )
    assert actual == [
        (hour, hourly_counts[hour], hourly_counts[hour - DAY]) for hour in hours
    ]
    assert all(0 <= row["forecast_events"] < math.inf for row in result)


def test_forecast_outperforms_previous_day_baseline(spark, sample_tables):
    result = collect_dicts(estimates.forecast_hourly_load(spark, sample_tables.folder))
    forecast_error, baseline_error = (
        fmean(abs(row[column] - row["actual_events"]) for row in result)
        for column in ("forecast_events", "baseline_events")
    )
    assert forecast_error < baseline_error


def test_forecast_has_no_leakage_from_target_day(spark):
    history = [("a", day * 86_400) for day in (0, 0, 1, 2, 2, 2)]
    low_load_df, high_load_df = (
        forecast_last_day(make_events_df(spark, *history, *[("a", 3 * 86_400)] * n))
        for n in (1, 50)
    )
    columns = ("hour_start", "forecast_events")
    assert collect_tuples(low_load_df, *columns) == collect_tuples(
        high_load_df, *columns
    )
