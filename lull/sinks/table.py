"""A directory of standard Spark output files with atomic, idempotent writes.

Each write goes to the subdirectory ``batch=<label>`` and is skipped if that already exists. This
makes a micro-batch or a daily run safe to retry, at a cost independent of the number of previous
writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lull.folders import Folder, escape_glob
from lull.session import create_small_dataframe
from lull.sinks.output import OutputFolder, resolve_label


class Table:
    """A table of Parquet, JSON or text files under ``path``. ``schema`` is inferred if omitted."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        schema: StructType | str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = OutputFolder(spark, path)
        self.rows_written = 0
        self._format = file_format
        self._schema = schema

    def has(self, label: str) -> bool:
        """Return whether the table contains a batch with this label."""
        return self.folder.exists(f"batch={label}")

    def append(
        self, rows: DataFrame, label: str | None = None, subfolder: str = ""
    ) -> int:
        """Append ``rows`` and return the row count, or 0 if the batch ``label`` already exists."""
        label = resolve_label(label)
        self._schema = self._schema or rows.schema
        if self.has(label):
            return 0
        row_count = self.folder.publish(
            rows, f"batch={label}/{subfolder}", self._format
        )
        self.rows_written += row_count
        return row_count

    def replace(
        self, rows: DataFrame, label: str | None = None, subfolder: str = ""
    ) -> int:
        """Append ``rows``, then delete or archive all other batches. Rerun if interrupted."""
        label = resolve_label(label)
        row_count = self.append(rows, label, subfolder)
        for batch_dir in set(self.folder.names("batch=.*")) - {f"batch={label}"}:
            self.folder.retire(batch_dir)
        return row_count

    def read(self, label: str | None = None) -> DataFrame:
        """Read the whole table, or only the batch with the given ``label``."""
        batch_glob = f"{escape_glob(self.folder.path)}/batch={label or '*'}"
        if not Folder(self.spark, batch_glob).matches_anything():
            if self._schema is None:
                raise FileNotFoundError(
                    f"Nothing has been written to {self.folder.path}"
                )
            return create_small_dataframe(self.spark, [], self._schema)
        return self.spark.read.load(
            batch_glob, self._format, self._schema, recursiveFileLookup=True
        )
