"""Compare each exact query with its Python reference implementation and, if available, its SQL."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from lull.operators.timeline import MIN_SLICE_ROWS_CONF
from lull.queries.sql import load_statements
from tests.brute_force import records, reports
from tests.brute_force.timers import arrow_to_rows
from tests.made_up_tables import TABLE_COLUMNS
from tests.support import all_queries, assert_same_rows

QUERIES = all_queries()
SQL_STATEMENTS = load_statements()

# These queries are tested for accuracy in test_estimates.py.
APPROXIMATE_QUERIES = {
    "approx_gap_quantiles",
    "approx_heavy_ids",
    "approx_unique_ids",
    "early_emission_tradeoff",
    "forecast_hourly_load",
    "predict_burst_end",
    "predictive_conflation",
}
EXACT_QUERIES = sorted(QUERIES.keys() - APPROXIMATE_QUERIES)

# Columns that depend on wall-clock time or contain free text; other tests cover them.
NONDETERMINISTIC_COLUMNS = {
    "conflate_replay": "conflation_timestamp",
    "conflate_replay_arrival": "conflation_timestamp",
    "feed_dead_letters": "detail",
    "stream_wall_clock_timers": "records",
}

# Spark config per dataset fixture. For odd_tables, even low-volume ids are split like hot keys.
DATASETS = {
    "sample_tables": {},
    "odd_tables": {MIN_SLICE_ROWS_CONF: "2"},
    "empty_tables": {},
}


def run_job(spark, name, folder, settings):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    result = QUERIES[name](session, folder).toArrow()
    assert not session.streams.active
    return result


def run_reference_sql(name, tables):
    with duckdb.connect() as connection:
        for table in TABLE_COLUMNS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{tables.folder}/{table}.parquet'"
            )
        return connection.sql(SQL_STATEMENTS[name]).to_arrow_table()


def assert_query_result(name, result, tables):
    rows = arrow_to_rows(result)
    reference_impl = getattr(records, name, None) or getattr(reports, name)
    columns = [
        column
        for column in result.column_names
        if column != NONDETERMINISTIC_COLUMNS.get(name)
    ]
    assert_same_rows(rows, reference_impl(tables), columns)
    if name in SQL_STATEMENTS:
        sql_result = run_reference_sql(name, tables)
        assert sql_result.column_names == result.column_names
        assert_same_rows(rows, arrow_to_rows(sql_result), columns)


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected jobs in a thread pool, since query planning dominates on small datasets."""
    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["dataset"]): pool.submit(
            run_job,
            spark,
            case["name"],
            request.getfixturevalue(case["dataset"]).folder,
            DATASETS[case["dataset"]],
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
@pytest.mark.parametrize("dataset", DATASETS)
def test_exact_query_matches_reference(request, results, dataset, name):
    assert_query_result(
        name, results[name, dataset].result(), request.getfixturevalue(dataset)
    )


@pytest.mark.parametrize("name", sorted(APPROXIMATE_QUERIES))
def test_approximate_query_returns_no_rows_for_empty_tables(spark, empty_tables, name):
    assert QUERIES[name](spark, empty_tables.folder).collect() == []
