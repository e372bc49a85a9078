"""Select one row per key with an aggregate, which unlike a ranking window combines map-side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return each key's latest row by ``order_by``, plus ``aggregates`` over all of its rows."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by))
    return df.groupBy(*keys).agg(
        *(latest[name].alias(name) for name in value_cols), *aggregates
    )
