"""General helpers for building expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
)


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns, in order, that are evaluated only once per row.

    A plain projection is copied into every later filter that mentions it, which repeats the parsing
    of a text many times over; the output of a generator is not. One generator per column also keeps
    each generated method small enough for the JVM to compile it.
    """
    for name, column in columns.items():
        rows = rows.select("*", explode(array(column)).alias(name))
    return rows


def with_independent_columns_once(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Like :func:`with_costly`, in one step, for small columns that do not use each other."""
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(fields)))


def map_lookup(key: Column, table: Mapping[str, str]) -> Column:
    """The entry of a small fixed ``table`` for ``key``, or null."""
    return try_element_at(
        map_from_arrays(lit(list(table)), lit(list(table.values()))), key
    )
