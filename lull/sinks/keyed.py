"""A Parquet table that holds one row per key, partitioned by a hash of the first key column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from lull.folders import escape_glob
from lull.operators.latest import get_latest_per_key
from lull.operators.lookup import KeyLookup
from lull.sinks.output import OutputFolder, resolve_label

_BUCKET, _DELETED = "bucket", "is_deleted"
_LAYOUT = "_layout"
_PUT = "_put-"
_FOLDED = "_folded"
_LABELS = "_labels"


class KeyedTable:
    """A merge-on-read table that supports upserts and deletes by key.

    Each put writes only its own rows to a hidden delta directory, which :meth:`read` merges in.
    :meth:`compact` merges the deltas into the affected ``bucket=<n>`` partitions, where any Parquet
    reader sees one row per key. It runs after ``compact_after`` puts and should also be called at
    the end of every job.

    The first put fixes the schema and the number of ``buckets``. Use about one bucket per gigabyte.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = ("id",),
        compact_after: int = 32,
        buckets: int = 8,
    ) -> None:
        self.keys = list(keys)
        self._spark = spark
        self._folder = OutputFolder(spark, path)
        self._compact_after = compact_after
        self._buckets = buckets

    def exists(self) -> bool:
        """Return whether the table has been initialized by a put."""
        return self._folder.exists(_LAYOUT)

    def put(
        self, df: DataFrame, label: str | None = None, deleted: Column | None = None
    ) -> int:
        """Upsert ``df``, which must have one row per key; rows matching ``deleted`` are tombstones.

        Returns the number of rows written, or 0 if a put with this ``label`` was already applied.
        """
        label = resolve_label(label)
        pending_puts = self._puts()
        if label in map(_parse_put_label, pending_puts) or self._folder.exists(
            f"{_LABELS}/{label}"
        ):
            return 0
        if not self.exists():
            self._folder.write_text(
                _LAYOUT, f"{self._buckets} {df.schema.toNullable().toDDL()}"
            )
        put_no = int(pending_puts[-1].split("-")[1]) + 1 if pending_puts else 1
        changes_df = df.withColumns(
            {
                _BUCKET: self._bucket(),
                _DELETED: lit(False) if deleted is None else deleted,
                "put_no": lit(put_no),
            }
        )
        # Sort so that range filters on the last key column can skip most Parquet pages.
        sorted_df = changes_df.sortWithinPartitions(self.keys[-1])
        rows_written = self._folder.publish(
            sorted_df, f"{_PUT}{put_no:06d}-{label}/rows"
        )
        if len(pending_puts) >= self._compact_after:
            self.compact()
        return rows_written

    def read(
        self, matching: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the current snapshot. Both filters are applied before versions are deduplicated.

        Args:
            matching: read only rows whose first key column value appears in this DataFrame.
            where: a predicate that, if true for one version of a key, must be true for all later ones.
        """
        versions_df = self._versions()
        if where is not None:
            versions_df = versions_df.filter(where)
        if matching is not None:
            key_lookup = KeyLookup.of(matching, self.keys[0], self._bucket())
            versions_df = key_lookup.apply(
                versions_df.filter(col(_BUCKET).isin(key_lookup.partitions))
            )
        return self._newest(versions_df).drop(_BUCKET)

    def compact(self) -> None:
        """Rewrite the partitions affected by pending puts. Safe to rerun after a crash."""
        if not (pending_puts := self._puts()):
            return
        affected_buckets = [
            bucket for (bucket,) in self._waiting().select(_BUCKET).distinct().collect()
        ]
        merged_df = self._newest(
            self._versions().filter(col(_BUCKET).isin(affected_buckets))
        )
        sorted_df = merged_df.hint("rebalance", _BUCKET).sortWithinPartitions(
            _BUCKET, self.keys[-1]
        )
        self._folder.publish(sorted_df, _FOLDED, by=[_BUCKET])
        for bucket in affected_buckets:
            # If all rows in a partition were deleted, replace it with an empty directory.
            self._folder.create(f"{_FOLDED}/{_BUCKET}={bucket}")
        self._swap_in_folded()
        for put in pending_puts:
            self._folder.touch(f"{_LABELS}/{_parse_put_label(put)}")
            self._folder.retire(put)

    def _swap_in_folded(self) -> None:
        for partition in self._folder.names(f"{_BUCKET}=.*", within=_FOLDED):
            self._folder.lift(_FOLDED, partition)
        self._folder.retire(_FOLDED)

    def _layout(self) -> tuple[int, StructType]:
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been put into {self._folder.path}")
        buckets, data_ddl = self._folder.read_text(_LAYOUT).split(" ", 1)
        metadata_ddl = f"{_DELETED} boolean, put_no int, {_BUCKET} int"
        return int(buckets), StructType.fromDDL(f"{data_ddl}, {metadata_ddl}")

    def _bucket(self) -> Column:
        key_hash = xxhash64(col(self.keys[0]).cast("string"))
        return pmod(key_hash, lit(self._layout()[0])).cast("int")

    def _puts(self) -> list[str]:
        return self._folder.names(f"{_PUT}.*")

    def _waiting(self) -> DataFrame:
        paths = [escape_glob(f"{self._folder.path}/{put}/rows") for put in self._puts()]
        return self._spark.read.schema(self._layout()[1]).parquet(*paths)

    def _versions(self) -> DataFrame:
        self._swap_in_folded()
        compacted_df = self._spark.read.schema(self._layout()[1]).parquet(
            escape_glob(self._folder.path)
        )
        return (
            compacted_df.unionByName(self._waiting()) if self._puts() else compacted_df
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        latest_df = (
            get_latest_per_key(versions_df, self.keys, ["put_no"])
            if self._puts()
            else versions_df
        )
        active_df = latest_df.filter(~col(_DELETED).eqNullSafe(True))
        return active_df.select(versions_df.drop(_DELETED, "put_no").columns)


def _parse_put_label(put: str) -> str:
    return put.split("-", 2)[2]
