"""Compute exact percentiles without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from lull.operators.timeline import Timeline, key_total, sum_before
from lull.session import materialize


def compute_distribution(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return a frequency distribution with one row per key and distinct ``value``.

    Within each key, ``weight`` counts the rows with that value, ``below`` counts the rows with a
    smaller value and ``population`` is the total row count.
    """
    value_counts = df.groupBy(*keys, value.alias("value")).agg(
        count("*").alias("weight")
    )
    weight = col("weight")
    timeline = Timeline.of(materialize(value_counts), keys, ["value"])
    return timeline.scan(below=sum_before(weight), population=key_total(weight))


def percentile(percent: int) -> Column:
    """Aggregate :func:`compute_distribution` output to the nearest-rank percentile."""
    meets_rank = (col("below") + col("weight")) * 100 >= col("population") * percent
    return F.min(when(meets_rank, col("value")))


def count_rows_where(condition: Column) -> Column:
    """Count the source rows matching ``condition`` from :func:`compute_distribution` output."""
    return F.sum(when(condition, col("weight")).otherwise(0))
