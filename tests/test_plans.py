"""Test the physical plan properties that queries need to scale to large inputs."""

import re

import pytest

from lull import conflate_capped, judged_elements
from lull.operators.timeline import MIN_SLICE_ROWS_CONF
from lull.queries.common import read_pushed_events
from lull.sources.tables import read_table
from tests.support import all_queries, conf

QUERIES = all_queries()

# HotSpot interprets methods with more bytecode than this instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(spark, sample_tables, capsys):
    """Return a function that captures a query's plan with AQE and auto-broadcast joins disabled."""

    def explain(name, mode="simple", split=False):
        settings = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
            MIN_SLICE_ROWS_CONF: "100" if split else "1000000",
        }
        with conf(spark, settings):
            QUERIES[name](spark, sample_tables.folder).explain(mode)
        return capsys.readouterr().out

    return explain


def find_shuffle_exchanges(plan):
    return re.findall(r"(?<![\w,] )(?<!\w)Exchange (\w+(?:\([^)]*\))?)", plan)


def test_events_are_partially_aggregated_before_shuffle(plan_of):
    plan = plan_of("conflate_event_time")
    assert len(find_shuffle_exchanges(plan)) == 2
    assert "partial_" in plan[plan.rindex("Exchange") :]


@pytest.mark.parametrize(
    "name",
    [
        "active_ids_as_of",
        "clock_skew_events",
        "hot_ids",
        "interval_sweep",
        "throughput_by_minute",
    ],
)
def test_timing_reports_prune_payload_column(plan_of, name):
    read_schemas = re.findall(r"ReadSchema: (.*)", plan_of(name, split=True))
    assert read_schemas and not any("payload" in schema for schema in read_schemas)


def test_drain_cutoff_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: \[.*LessThanOrEqual\(event_ts", plan_of("drain_as_of")
    )


@pytest.mark.parametrize(
    "name", ["conflate_capped", "compare_configs", "event_lineage"]
)
def test_events_are_shuffled_once_without_hot_keys(plan_of, name):
    assert (
        sum(
            shuffle.startswith("hashpartitioning")
            for shuffle in find_shuffle_exchanges(plan_of(name))
        )
        == 1
    )


def test_events_are_shuffled_by_slice_with_hot_keys(plan_of):
    plan = plan_of("clock_skew_events", split=True)
    for plan_fragment in plan.split("FileScan")[:-1]:
        assert "slice" in find_shuffle_exchanges(plan_fragment)[-1]


@pytest.mark.parametrize(
    "name", ["validate_feed", "id_spelling_collisions", "payload_fields_lost"]
)
def test_json_is_parsed_once_in_jvm_with_python_udf_only_as_fallback(plan_of, name):
    plan = plan_of(name)
    assert plan.count("parseJson") == 1
    assert plan.count("Python") == plan.count("ArrowEvalPython") == 1
    assert re.search(r"json_outline\((cast\()?CASE WHEN", plan)


def test_array_files_are_scanned_and_split_once(spark, sample_tables, capsys):
    judged_elements(read_table(spark, sample_tables.folder, "input_files")).explain()
    plan = capsys.readouterr().out
    assert [
        plan.count(step) for step in ("FileScan", "json_elements(", "parseJson")
    ] == [1, 1, 1]
    assert not find_shuffle_exchanges(plan)


def test_multiple_caps_add_no_window_operators(spark, sample_tables, plan_of, capsys):
    with conf(spark, {MIN_SLICE_ROWS_CONF: "100"}):
        conflate_capped(read_pushed_events(spark, sample_tables.folder)).explain()
    single_cap_window_count = capsys.readouterr().out.count("Window [")
    assert (
        plan_of("conflate_capped", split=True).count("Window [")
        == single_cap_window_count
    )


@pytest.mark.parametrize(
    "name", ["validate_feed", "repeated_emissions", "conflate_capped"]
)
def test_generated_methods_stay_below_jit_size_limit(plan_of, name):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(name, "codegen", split=True)
    )
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
