"""Helpers for building small inputs and comparing results."""

import importlib
import inspect
import math
import pkgutil
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import lull.queries
from lull.session import create_small_dataframe
from lull.sources.tables import EVENT_SCHEMA
from tests.brute_force.parsing import Json
from tests.brute_force.timers import arrow_to_rows

START = datetime(2025, 1, 1, 14, 23, tzinfo=UTC)


def at(seconds):
    """Return the timestamp ``seconds`` after :data:`START`."""
    return START + timedelta(seconds=seconds)


def make_event_rows(*events, first_seq=0):
    """Build rows from ``(id, event seconds[, arrival seconds])``, with payload ``p<seq>``."""
    return [
        (seq, key, at(offsets[0]), at(offsets[-1]), f"p{seq}")
        for seq, (key, *offsets) in enumerate(events, first_seq)
    ]


def make_events_df(spark, *events, first_seq=0):
    """Build an events DataFrame from :func:`make_event_rows`."""
    return create_small_dataframe(
        spark, make_event_rows(*events, first_seq=first_seq), EVENT_SCHEMA
    )


def collect_tuples(df, *columns):
    """Collect ``columns`` (default: all) as sorted tuples, with timestamps as UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_dicts(df):
    """Collect rows as dicts, with timestamps as epoch microseconds."""
    return arrow_to_rows(df.toArrow())


def all_queries():
    """Return every public query function in ``lull.queries``, keyed by name."""
    module_infos = pkgutil.iter_modules(lull.queries.__path__, "lull.queries.")
    modules = [
        importlib.import_module(m.name)
        for m in module_infos
        if not m.name.endswith(".common")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }


def assert_same_rows(actual, expected, columns):
    """Assert that rows match on ``columns``, ignoring order but counting duplicates.

    Doubles are compared to nine significant digits and JSON by parsed value.
    """
    expected = list(expected)
    assert len(actual) == len(expected)
    inexact_columns = {
        c for row in expected for c in columns if isinstance(row[c], float | Json)
    }

    def sort_key(row):
        return [
            (row[c] is not None, row[c]) for c in columns if c not in inexact_columns
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for column in columns:
            if (
                isinstance(expected_row[column], float)
                and actual_row[column] is not None
            ):
                matches = math.isclose(
                    actual_row[column],
                    expected_row[column],
                    rel_tol=1e-9,
                    abs_tol=1e-12,
                )
            else:
                matches = expected_row[column] == actual_row[column]
            assert (
                matches
            ), f"{column}: expected {expected_row[column]!r} in {actual_row}"


@contextmanager
def conf(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
