"""Test that streaming jobs avoid redundant scans and remain correct on edge-case input."""

import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from lull import ConflationService, Settings, Table
from lull.operators.timeline import MIN_SLICE_ROWS_CONF
from lull.operators.timers import add_record_numbers
from lull.session import create_small_dataframe
from lull.sources.tables import EVENT_SCHEMA, MESSAGE_SCHEMA, SCHEMAS
from lull.streaming.feed import RedeliveryFilter, make_validating_handler
from lull.streaming.monitors import NeverIdleAlerts
from lull.streaming.reload import SettingChanges
from lull.streaming.service import ServiceStats
from tests.support import at, conf, make_event_rows, make_events_df, collect_tuples


@pytest.fixture
def records(spark, tmp_path):
    return Table(spark, f"{tmp_path}/records")


@pytest.fixture
def state(tmp_path):
    return f"{tmp_path}/state"


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the optimized logical plan of every DataFrame written during the test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


def count_parquet_scans(plans):
    return sum(plan.count("] parquet") for plan in plans)


def make_setting_changes(spark, *changes):
    return SettingChanges(
        lambda: create_small_dataframe(spark, changes, SCHEMAS["setting_changes"])
    )


def make_event_json(key):
    return json.dumps({"id": key, "timestamp": 1, "payload": {}})


def test_alerts_and_records_share_one_window_computation(
    spark, records, state, written_plans
):
    monitor = NeverIdleAlerts(records, patience=40)
    service = ConflationService(spark, state, lambda *_: None, monitor=monitor)
    service.push(
        make_events_df(spark, *(("a", second) for second in (0, 20, 40, 41, 42)))
    )
    assert collect_tuples(records.read()) == [("a", at(0), at(41), 3, 4)]
    assert sum("Window" in plan for plan in written_plans) == 1


@pytest.mark.parametrize(("limit", "slice_rows"), [(None, "2"), (4, "1000")])
def test_alerts_match_full_trace_on_edge_case_rows(spark, tmp_path, limit, slice_rows):
    first_batch = make_event_rows(
        ("a", 0), ("a", 20), (None, 41), ("a", 41), ("", 5), ("", 30), ("a", 42)
    )
    first_batch += [first_batch[3], (7, "", None, at(46), None)]
    # One event is late, so its group crosses the alert threshold a second time.
    second_batch = make_event_rows(
        ("a", 30), ("a", 50), ("a", 99), ("a", 120), ("a", 140), first_seq=8
    )
    second_batch += [(13, "", at(0), at(47), None)]

    def collect_alerts(name, wrap_monitor):
        alerts = Table(spark, f"{tmp_path}/{name}/alerts")
        monitor = wrap_monitor(NeverIdleAlerts(alerts, 40))
        settings = Settings(max_events_per_id=limit)
        service = ConflationService(
            spark, f"{tmp_path}/{name}", lambda *_: None, settings, monitor
        )
        for rows in (first_batch, [], second_batch):
            service.push(create_small_dataframe(spark, rows, EVENT_SCHEMA))
        return collect_tuples(alerts.read())

    with conf(spark, {MIN_SLICE_ROWS_CONF: slice_rows}):
        actual = collect_alerts("watched", lambda monitor: monitor)
    assert actual == collect_alerts("traced", lambda monitor: monitor.__call__)
    assert {("", at(5), at(47), 13, 3), ("a", at(0), at(41), 3, 3)} < set(actual)


def test_batch_can_be_retried_after_alert_write_failure(
    spark, records, state, monkeypatch
):
    def fail_append(*_):
        raise OSError("made-up outage")

    batch_df = make_events_df(spark, ("a", 0), ("a", 20))
    service = ConflationService(
        spark, state, lambda *_: None, monitor=NeverIdleAlerts(records, 10)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(records, "append", fail_append)
        service.push(batch_df, "b0")
    assert not list(Path(state).rglob("part-*"))
    service.push(batch_df, "b0")
    assert collect_tuples(records.read()) == [("a", at(0), at(20), 1, 2)]
    assert collect_tuples(service.pending(), "total_events") == [(2,)]


def test_reading_pending_groups_does_not_scan_finalized_records(spark, records, state):
    service = ConflationService(spark, state, records.append)
    service.push(make_events_df(spark, *(("a", 100 * n) for n in range(50))))
    pending_df = service.pending()
    assert len(pending_df.collect()) == 1
    scan = pending_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1


def test_records_of_each_settings_period_are_materialized_once(
    spark, records, state, written_plans
):
    changes = make_setting_changes(
        spark, (1, at(100), 5.0, None), (2, at(200), 7.0, None)
    )
    service = ConflationService(spark, state, records.append, changes)
    service.push(make_events_df(spark, ("a", 0), ("a", 100), ("a", 200)))
    assert collect_tuples(records.read(), "conflation_timestamp") == [
        (at(30),),
        (at(105),),
    ]
    # Two periods scan the previous period's pending state, and the emitter scans the records.
    assert count_parquet_scans(written_plans) == 3


def test_settings_periods_in_small_batch_handle_edge_cases_and_restarts(
    spark, records, state
):
    changes = make_setting_changes(
        spark, (1, at(4), 2.0, 2), (2, at(8), None, 0), (3, at(9), 50.0, None)
    )
    initial_rows = make_event_rows(*((key, 0) for key in "abcdefgh"))
    # The third of these four periods has no events, and b is pending only after the first.
    edge_case_rows = make_event_rows(
        ("a", 1), ("b", 2), (None, 3), ("a", 4), ("b", 5), ("", 9), first_seq=8
    )
    edge_case_rows += [edge_case_rows[0], (14, "c", None, at(5), None)]
    for rows in (
        initial_rows,
        edge_case_rows,
        [],
        make_event_rows(("b", 10), first_seq=15),
    ):
        service = ConflationService(spark, state, records.append, changes)
        service.push(create_small_dataframe(spark, rows, EVENT_SCHEMA))
    assert service.stats() == ServiceStats(15, 4, 8, 0)
    service.expire()
    columns = ("id", "record_no", "total_events", "emit_reason", "conflation_timestamp")
    assert collect_tuples(add_record_numbers(records.read()), *columns) == [
        ("", 1, 1, "idle", at(59)),
        ("a", 1, 3, "cap", at(4)),
        ("a", 2, 1, "idle", at(6)),
        ("b", 1, 2, "cap", at(5)),
        ("b", 2, 1, "idle", at(7)),
        ("b", 3, 1, "idle", at(60)),
        *((key, 1, 1, "idle", at(30)) for key in "cdefgh"),
    ]


def test_deduplication_state_is_scanned_once(spark, records, state, written_plans):
    redelivery_filter = RedeliveryFilter(spark, state)
    handle_batch = make_validating_handler(lambda *_: None, records, redelivery_filter)
    for batch_id in range(2):
        message = (batch_id, at(batch_id), make_event_json("a"))
        handle_batch(
            create_small_dataframe(spark, [message], MESSAGE_SCHEMA), f"b{batch_id}"
        )
    assert redelivery_filter.dropped == 1
    assert count_parquet_scans(written_plans) == 1


def test_deduplicates_redeliveries_across_edge_case_batches_and_restarts(
    spark, records, state, tmp_path
):
    dead_letters = Table(spark, f"{tmp_path}/letters")
    body_a = make_event_json("a")
    body_b = make_event_json("b")
    # The malformed bodies are synthetic test data.
    batches = [
        [(0, at(0), None), (1, at(0), "")],
        [(2, at(1), body_a), (2, at(1), body_a), (3, at(301), body_b)],
        [],
        [(4, at(301), make_event_json(None))],
        [(5, at(301), body_a), (6, at(601.000001), body_b)],
    ]
    for batch_id, rows in enumerate(batches):
        redelivery_filter = RedeliveryFilter(spark, state)
        handle_batch = make_validating_handler(
            records.append, dead_letters, redelivery_filter
        )
        handle_batch(
            create_small_dataframe(spark, rows, MESSAGE_SCHEMA), f"b{batch_id}"
        )
    assert collect_tuples(records.read(), "seq") == [(2,), (3,), (6,)]
    assert collect_tuples(dead_letters.read(), "msg_no") == [(0,), (1,), (4,)]
    assert redelivery_filter.dropped == 2
