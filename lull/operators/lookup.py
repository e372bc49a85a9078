"""Filter a large stored table to a batch's keys, avoiding a shuffle when the key set is small."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    lit,
    octet_length,
    zeroifnull,
)

# Key set size limits for Parquet predicate pushdown and for a broadcast join, respectively.
_MAX_FILTER_BYTES = 4 << 10
_MAX_BROADCAST_BYTES = 16 << 20
_BYTES_PER_ROW = 16


@dataclass(frozen=True)
class KeyLookup:
    """A key column's distinct values, their estimated size in bytes and their ``partitions``."""

    keys: DataFrame
    size: int
    partitions: list[int]

    @classmethod
    def of(cls, df: DataFrame, key: str, partition: Column | None = None) -> KeyLookup:
        """Build a lookup from the keys in ``df``. ``partition`` must have bounded cardinality."""
        keys = df.select(key).distinct()
        size = zeroifnull(F.sum(octet_length(col(key).cast("string")) + _BYTES_PER_ROW))
        return cls(
            keys, *keys.agg(size, collect_set(lit(partition).cast("int"))).first()
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match one of the keys."""
        (key,) = self.keys.columns
        if self.size <= _MAX_FILTER_BYTES:
            return df.filter(col(key).isin([value for (value,) in self.keys.collect()]))
        keys = broadcast(self.keys) if self.size <= _MAX_BROADCAST_BYTES else self.keys
        return df.join(keys, key, "left_semi").select(df.columns)
