"""Corpus normalization and join helpers that minimize shuffling of document text.

All text operators handle edge cases the same way. Null text is treated as empty. Rows with a null
id are dropped, since no result could reference them. Extra columns are ignored regardless of name.
Rows with duplicate ids are each evaluated on their own text and keyed by :data:`ROW_KEY` if needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from lull.session import materialize

ROW_KEY = ["doc_id", "text_hash"]

# This many 64-bit ids take about 100 MB in a Spark hash table.
MAX_BROADCAST_IDS = 2_000_000


def texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select non-null ``doc_id``, ``text`` and ``text_hash``, followed by ``extra_columns``."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"),
        text.alias("text"),
        xxhash64(text).alias("text_hash"),
        *extra_columns,
    )


def filter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join ``rows`` with ``ids``, a materialized table whose only column is the join key."""
    return rows.join(broadcast_if_small(ids), ids.columns, "left_semi")


def exclude_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose id is non-null and not in ``ids``, preserving column order."""
    (id_column,) = ids.columns
    excluded_ids = broadcast_if_small(ids).alias("listed")
    condition = col(f"rows.{id_column}") == col(f"listed.{id_column}")
    return (
        rows.filter(col(id_column).isNotNull())
        .alias("rows")
        .join(excluded_ids, condition, "left_anti")
    )


def attach(rows: DataFrame, annotations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a materialized table that matches only a subset of the wide ``rows``.

    The first join key must be a numeric id. If the ids in ``annotations`` fit the broadcast limit,
    unmatched rows skip the shuffle. Otherwise this falls back to an equivalent plain left join.
    """
    if annotations.count() > MAX_BROADCAST_IDS:
        return rows.join(annotations, list(keys), "left")
    ids = broadcast(annotations.select(keys[0]))
    matched = rows.join(ids, keys[0], "left_semi").join(annotations, list(keys), "left")
    return matched.unionByName(
        rows.join(ids, keys[0], "left_anti"), allowMissingColumns=True
    )


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join an aggregate back onto rows that may be heavily skewed on ``key``.

    The aggregate is materialized first. Spark's skew join optimization only applies when both sides
    come directly from a shuffle, which is not the case for the output of an aggregation.
    """
    return rows.join(materialize(aggregated), key, how)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of ids or short keys if it fits the limit."""
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
