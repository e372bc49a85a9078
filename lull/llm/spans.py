"""Helpers for half-open intervals ``[start, end)`` within documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    col,
    collect_list,
    lit,
    struct,
    when,
)

SPANS_TYPE = "array<struct<start: long, end: long>>"


def merge_spans(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each document's ``start, end`` ranges into a sorted ``spans`` array.

    Overlapping and adjacent ranges are merged. A group has at most one row per document offset.
    """
    longest_ranges = ranges.groupBy(*keys, "start").agg(F.max("end").alias("end"))
    window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    span_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    with_span_start = longest_ranges.withColumn("opening", span_start).select(
        *keys, F.max("opening").over(window).alias("start"), "end"
    )
    spans = with_span_start.groupBy(*keys, "start").agg(F.max("end").alias("end"))
    sorted_spans = array_sort(collect_list(struct("start", "end"))).cast(SPANS_TYPE)
    return spans.groupBy(*keys).agg(sorted_spans.alias("spans"))


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return array().cast(SPANS_TYPE)


def covered_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
