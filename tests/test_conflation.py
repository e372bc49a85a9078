import pytest
from pyspark.sql.functions import lit, xxhash64

from lull import (
    ARRIVAL_TIME,
    RECORD_COLUMNS,
    Settings,
    conflate,
    conflate_all,
    conflate_as_of,
    conflate_capped,
    pending_as_of,
)
from lull.analysis.clocks import find_out_of_order_events
from lull.operators.timers import conflate_run
from lull.queries.common import read_pushed_events
from tests.support import at, make_events_df, collect_tuples

# Timestamps 10, 5, 15 and 12 arriving in that order.
OUT_OF_ORDER_EVENTS = [("a", 10, 20), ("a", 5, 21), ("a", 15, 22), ("a", 12, 23)]


def test_single_events_emit_one_record_each(spark):
    records_df = conflate(make_events_df(spark, ("a", 5), ("b", 10), ("c", 15)))
    assert collect_tuples(records_df, *RECORD_COLUMNS) == [
        ("a", at(5), at(5), 1, "p0", at(35)),
        ("b", at(10), at(10), 1, "p1", at(40)),
        ("c", at(15), at(15), 1, "p2", at(45)),
    ]


@pytest.mark.parametrize("times", [(5, 10, 15, 20), (5, 5.1, 5.2, 5.3, 5.4), (5, 5, 5)])
def test_burst_emits_one_record_with_latest_payload(spark, times):
    records_df = conflate(make_events_df(spark, *(("a", time) for time in times)))
    assert collect_tuples(records_df, *RECORD_COLUMNS) == [
        (
            "a",
            at(5),
            at(times[-1]),
            len(times),
            f"p{len(times) - 1}",
            at(times[-1] + 30),
        )
    ]


@pytest.mark.parametrize("operator", [conflate, conflate_capped])
def test_splits_burst_only_when_gap_exceeds_interval(spark, operator):
    events_df = make_events_df(spark, ("a", 0), ("a", 30), ("a", 60.000001))
    assert collect_tuples(operator(events_df), "record_no", "total_events") == [
        (1, 2),
        (2, 1),
    ]


def test_orders_events_by_event_time_or_arrival_time(spark):
    events_df = make_events_df(spark, *OUT_OF_ORDER_EVENTS)
    assert collect_tuples(conflate(events_df), *RECORD_COLUMNS) == [
        ("a", at(5), at(15), 4, "p2", at(45))
    ]
    assert collect_tuples(conflate(events_df, clock=ARRIVAL_TIME), *RECORD_COLUMNS) == [
        ("a", at(10), at(12), 4, "p3", at(53))
    ]
    assert collect_tuples(find_out_of_order_events(events_df), "event_ts") == [
        (at(5),),
        (at(12),),
    ]


def test_conflate_all_ignores_gaps_and_uses_one_run_timestamp(spark):
    events_df = make_events_df(spark, ("a", 0), ("a", 4000), ("b", 1))
    assert collect_tuples(conflate_all(events_df, now=at(9)), *RECORD_COLUMNS) == [
        ("a", at(0), at(4000), 2, "p1", at(9)),
        ("b", at(1), at(1), 1, "p2", at(9)),
    ]
    (first_ts,), (second_ts,) = collect_tuples(
        conflate_all(events_df), "conflation_timestamp"
    )
    assert first_ts is not None and first_ts == second_ts


def test_clock_skewed_event_is_counted_and_retained(spark):
    events_df = make_events_df(spark, ("a", 5), ("a", 405), ("a", 705))
    records_df = conflate_run(events_df, lit(at(0)))
    assert collect_tuples(
        records_df, "total_events", "clock_skew_events", "conflation_timestamp"
    ) == [(3, 1, at(30))]


def test_group_at_cap_is_flushed_early_only_by_next_event(spark):
    events_df = make_events_df(spark, *(("a", second) for second in range(4)))
    records_df = conflate_capped(events_df, Settings(max_events_per_id=2))
    assert collect_tuples(
        records_df, "record_no", "total_events", "emit_reason", "conflation_timestamp"
    ) == [
        (1, 2, "cap", at(2)),
        (2, 2, "idle", at(33)),
    ]


def test_extra_input_columns_do_not_collide_with_internal_columns(spark):
    events_df = make_events_df(spark, *OUT_OF_ORDER_EVENTS)
    extra_columns_df = events_df.withColumns(
        dict.fromkeys(("pos", "at", "held", "slice", "weight"), lit("x"))
    )
    assert collect_tuples(conflate_capped(extra_columns_df)) == collect_tuples(
        conflate_capped(events_df)
    )


def test_warnings_are_not_counted_across_cap_boundary(spark):
    events_df = make_events_df(spark, ("a", 1000, 0), ("a", 0, 1), ("a", -1000, 2))
    records_df = conflate_capped(events_df, Settings(max_events_per_id=2), ARRIVAL_TIME)
    assert collect_tuples(
        records_df, "record_no", "clock_skew_events", "out_of_order_events"
    ) == [
        (1, 1, 1),
        (2, 0, 0),
    ]


def test_conflate_as_of_drains_only_pending_groups(spark):
    events_df = make_events_df(
        spark, ("due", 0), ("open", 1), ("open", 30), ("open", 31)
    )
    assert collect_tuples(
        pending_as_of(events_df, at(30)), "id", "total_events", "timer_due"
    ) == [("open", 2, at(60))]
    assert collect_tuples(
        conflate_as_of(events_df, at(30)), "id", "emit_reason", "conflation_timestamp"
    ) == [
        ("due", "idle", at(30)),
        ("open", "drain", at(30)),
    ]


def test_conflate_and_conflate_capped_match_regardless_of_row_order(
    spark, sample_tables
):
    events_df = read_pushed_events(spark, sample_tables.folder)
    shuffled_df = events_df.repartition(13).sortWithinPartitions(xxhash64("seq"))
    expected = collect_tuples(conflate(events_df), *RECORD_COLUMNS)
    assert collect_tuples(conflate(shuffled_df), *RECORD_COLUMNS) == expected
    uncapped_settings = Settings(max_events_per_id=None)
    assert (
        collect_tuples(conflate_capped(shuffled_df, uncapped_settings), *RECORD_COLUMNS)
        == expected
    )


@pytest.mark.parametrize("value", [None, 0, -1, float("nan"), float("inf"), "5", True])
def test_invalid_config_values_fall_back_to_defaults(value):
    config_keys = ("conflation_interval", "max_events_per_id", "clock_skew_tolerance")
    assert Settings.from_mapping(dict.fromkeys(config_keys, value)) == Settings(
        30.0, 10_000, 300.0
    )


@pytest.mark.parametrize("arguments", [(0,), (30, 0), (30, 1.5), (30, 1, float("inf"))])
def test_settings_constructor_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Settings(*arguments)
