"""Skew-resistant window functions over each key's ordered rows.

A window partitioned by key sorts a hot key in a single task. A :class:`Timeline` samples the rows,
range-partitions each hot key into *slices* of similar size and partitions windows by key and slice.
Cross-slice state is aggregated into one row per slice and joined back with a broadcast join.
Sampling only determines the split points; it does not affect the results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    from_json,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from lull.functions.columns import with_columns_once
from lull.session import SHUFFLE_PARTITIONS, materialize, create_small_dataframe

# Below this row count, sorting a key in a single task is faster than splitting it.
MIN_SLICE_ROWS_CONF = "spark.lull.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 100_000

# Limits the split points collected to the driver, and thus the broadcast per-slice summaries.
MAX_SPLIT_POINTS = 32_768

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 64
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class WindowScan:
    """A window function that can be computed slice by slice.

    Attributes:
        value: the input expression.
        over: applies the function over a window of either rows or slice summaries.
        summarise: aggregates a slice's values, given the rows' sort key.
        combine: merges the within-slice result with the cross-slice result.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows strictly before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def previous(value: Column) -> WindowScan:
    """Build a scan for the previous row's value (lag). ``value`` must not be null."""
    return WindowScan(value, lambda v, w: lag(v).over(w), max_by, coalesce)


def following(value: Column) -> WindowScan:
    """Build a scan for the next row's value (lead). ``value`` must not be null."""
    return WindowScan(value, lambda v, w: lead(v).over(w), min_by, coalesce)


def max_before(value: Column) -> WindowScan:
    """Build a scan for the maximum over all preceding rows."""
    return WindowScan(
        value,
        lambda v, w: F.max(v).over(preceding_rows_frame(w)),
        lambda v, _: F.max(v),
        greatest,
    )


def min_before(value: Column) -> WindowScan:
    """Build a scan for the minimum over all preceding rows."""
    return WindowScan(
        value,
        lambda v, w: F.min(v).over(preceding_rows_frame(w)),
        lambda v, _: F.min(v),
        least,
    )


def sum_before(value: Column) -> WindowScan:
    """Build a scan for the sum over all preceding rows, which is zero for the first row."""
    return WindowScan(
        value,
        lambda v, w: coalesce(F.sum(v).over(preceding_rows_frame(w)), lit(0)),
        lambda v, _: F.sum(v),
        lambda slice_sum, preceding_sum: slice_sum + coalesce(preceding_sum, lit(0)),
    )


def key_total(value: Column) -> WindowScan:
    """Build a scan for the sum over all rows of the key."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowScan(
        value,
        lambda v, w: F.sum(v).over(w.rowsBetween(*unbounded_frame)),
        lambda v, _: F.sum(v),
        lambda slice_sum, key_sum: coalesce(key_sum, slice_sum),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows range-partitioned within each key by a ``slice`` number that follows the sort order.

    Attributes:
        rows: the input with its ``slice`` column.
        keys: the partition key columns.
        order: the sort columns; rows that tie on all of them must be interchangeable.
        is_hot: a predicate matching the rows of split keys, or ``None`` if no key was split.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_hot: Column | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        at_most: int | None = None,
    ) -> Timeline:
        """Build a timeline by detecting hot keys and splitting them into slices.

        This eagerly reads the key and sort columns, unless ``at_most``, an upper bound on the row
        count, is too low for any key to be hot.
        """
        if at_most is not None and at_most <= _min_slice_rows(rows):
            return cls.whole(rows, keys, order_by)
        key_hash = xxhash64(*keys)
        position = struct(key_hash.alias("key_hash"), *order_by)
        positions = rows.select(position.alias("position"))
        boundaries = _sample_slice_boundaries(positions)
        if boundaries is None:
            return cls.whole(rows, keys, order_by)
        if boundaries.has_ties and "copy_no" not in order_by:
            # Tied rows exceed a slice. Materialize a tiebreaker so they split deterministically.
            numbered = materialize(
                rows.withColumn("copy_no", monotonically_increasing_id())
            )
            return cls.of(numbered, keys, [*order_by, "copy_no"])
        split_points_type = ArrayType(positions.schema["position"].dataType)
        # Use a scalar subquery, since thousands of literal split points would bloat the query plan.
        json_df = create_small_dataframe(
            rows.sparkSession, [(boundaries.cuts,)], "cuts string"
        ).coalesce(1)
        split_points = json_df.select(
            from_json("cuts", split_points_type, _LOSSLESS_JSON_OPTIONS)
        ).scalar()
        is_hot = key_hash.isin(boundaries.hot_keys)
        sliced = _with_slice(
            rows, when(is_hot, position), split_points, boundaries.cut_count
        )
        return cls(sliced, tuple(keys), tuple(order_by), is_hot)

    @classmethod
    def whole(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Timeline:
        """Build a timeline with one slice per key, for input known to have few rows per key."""
        return cls(rows.withColumn("slice", lit(0)), tuple(keys), tuple(order_by), None)

    @property
    def slice_keys(self) -> list[str]:
        """The columns that identify a slice."""
        return list(self.keys) if self.is_hot is None else [*self.keys, "slice"]

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by :attr:`slice_keys` and ordered by the sort columns."""
        return Window.partitionBy(*self.slice_keys).orderBy(*self.order)

    @property
    def sorted_rows(self) -> DataFrame:
        """The rows, repartitioned and sorted to match :attr:`window`.

        Columns derived afterwards are neither shuffled nor sorted, and several computations in one
        query reuse the shuffle.
        """
        keys = self.slice_keys
        return self.rows.repartition(*keys).sortWithinPartitions(*keys, *self.order)

    def transform(self, projection: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Apply a projection that is too expensive to run during hot key detection."""
        return replace(self, rows=projection(self.rows))

    def without_repeats(self) -> Timeline:
        """Deduplicate rows on the key and sort columns."""
        order_by = tuple(name for name in self.order if name != "copy_no")
        if order_by != self.order:
            deduplicated = self.rows.dropDuplicates([*self.keys, *order_by]).drop(
                "slice", "copy_no"
            )
            return Timeline.of(materialize(deduplicated), self.keys, order_by)
        position = struct(*order_by)
        is_duplicate = position.eqNullSafe(lag(position).over(self.window))
        flagged = self.rows.withColumn("repeats", is_duplicate)
        return replace(self, rows=flagged.filter(~col("repeats")).drop("repeats"))

    def attach(self, rows: DataFrame, slice_summaries: DataFrame) -> DataFrame:
        """Broadcast-join one summary per hot slice (at most ``2 * MAX_SPLIT_POINTS``) to ``rows``."""
        return rows.join(broadcast(slice_summaries), self.slice_keys, "left")

    def scan(self, **scans: WindowScan) -> DataFrame:
        """Return the rows with a result column added for each scan."""
        window = self.window
        partial_results = self.rows.withColumns(
            {name: s.over(s.value, window) for name, s in scans.items()}
        )
        columns = [
            name for name in partial_results.columns if name not in ("slice", "copy_no")
        ]
        if self.is_hot is None:
            return partial_results.select(columns)

        position = struct(*self.order)
        key_window = Window.partitionBy(*self.keys).orderBy("slice")
        cross_slice_results = struct(
            *(s.over(col(name), key_window).alias(name) for name, s in scans.items())
        )
        slice_summaries = (
            self.rows.filter(self.is_hot)
            .groupBy(*self.slice_keys)
            .agg(
                *(
                    s.summarise(s.value, position).alias(name)
                    for name, s in scans.items()
                )
            )
            .select(*self.slice_keys, cross_slice_results.alias("outside"))
        )
        combined = {n: s.combine(col(n), col("outside")[n]) for n, s in scans.items()}
        return (
            self.attach(partial_results, slice_summaries)
            .withColumns(combined)
            .select(columns)
        )


def _min_slice_rows(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(MIN_SLICE_ROWS_CONF, str(DEFAULT_MIN_SLICE_ROWS))
    )


def _sample_slice_boundaries(positions: DataFrame) -> Row | None:
    """Use every n-th sampled position of a key as a split point, so small keys are not split."""
    spark = positions.sparkSession
    num_tasks = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism
    )
    num_slices = min(num_tasks * _SLICES_PER_PARTITION, MAX_SPLIT_POINTS // 2)
    row_count = positions.count()
    rows_per_slice = max(_min_slice_rows(positions), math.ceil(row_count / num_slices))
    if row_count <= rows_per_slice:
        return None

    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    row_number = F.row_number().over(
        Window.partitionBy("position.key_hash").orderBy("position")
    )
    split_points = collect_set("position")
    boundaries = (
        positions.sample(stride / rows_per_slice, seed=0)
        .withColumn("nth", row_number)
        .filter(col("nth") % stride == 0)
        .limit(MAX_SPLIT_POINTS)
        .agg(
            collect_set("position.key_hash").alias("hot_keys"),
            to_json(sort_array(split_points), _LOSSLESS_JSON_OPTIONS).alias("cuts"),
            size(split_points).alias("cut_count"),
            (size(split_points) < count("*")).alias("has_ties"),
        )
        .first()
    )
    return boundaries if boundaries.cut_count else None


def _with_slice(
    rows: DataFrame, position: Column, split_points: Column, num_split_points: int
) -> DataFrame:
    """Add ``slice``, the number of split points at or before ``position``, or 0 if it is null.

    The binary search uses one projection per step because projections, unlike lambdas, support
    codegen. The result needs an optimiser barrier; otherwise Catalyst would inline the steps into
    one exponentially large expression when it traces the slice as a join key.
    """
    lower_bound = col("_passed")
    search_df = rows.withColumns({"_position": position, "_passed": lit(0)})
    for bit in reversed(range(num_split_points.bit_length())):
        probe_index = lower_bound + (1 << bit)
        should_advance = try_element_at(split_points, probe_index) <= col("_position")
        search_df = search_df.withColumn(
            "_passed", when(should_advance, probe_index).otherwise(lower_bound)
        )
    return with_columns_once(search_df, slice=lower_bound).drop("_position", "_passed")
