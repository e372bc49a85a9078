"""A commit log that persists an incremental job's state between steps."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lull.folders import escape_glob
from lull.session import create_small_dataframe
from lull.sinks.output import OutputFolder

_COMMIT_FILE_TEMPLATE = "step-{:012d}.json"


class CommitLog:
    """Tracks the latest commit's JSON metadata (``note``) and its active Parquet ``tables``.

    Commits are atomic: a step writes its tables first and takes effect only once its commit file
    exists. Before the first commit, ``number`` is 0 and ``note`` is empty.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> None:
        self.folder = OutputFolder(spark, path)
        self.number = 0
        self.note: dict[str, Any] = {}
        self.tables: list[str] = []
        self._spark = spark
        self._schema = schema
        for commit_file in self.folder.names(r"step-\d+\.json")[-1:]:
            self.note = json.loads(self.folder.read_text(commit_file))
            self.number, self.tables = self.note.pop("number"), self.note.pop("tables")

    def write(self, df: DataFrame, by: Sequence[str] = ()) -> tuple[str, int]:
        """Stage a table for the next commit and return its name and row count.

        The ``by`` columns are used only for partitioning; :meth:`read` does not return them.
        """
        table_name = f"rows-{uuid.uuid4().hex}"
        return table_name, self.folder.publish(df, table_name, by=by)

    def read(self, tables: Iterable[str] | None = None) -> DataFrame:
        """Read the given tables, or all active tables by default."""
        table_names = self.tables if tables is None else tables
        paths = [escape_glob(f"{self.folder.path}/{name}") for name in table_names]
        if not paths:
            return create_small_dataframe(self._spark, [], self._schema)
        return self._spark.read.load(
            paths, "parquet", self._schema, recursiveFileLookup=True
        )

    def commit(self, tables: Iterable[str] = (), **metadata: Any) -> None:
        """Commit ``tables`` as the active set, then clean up the previous commit and stale tables."""
        version = self.number + 1
        active_tables = list(tables)
        commit_json = json.dumps(
            {"number": version, "tables": active_tables, **metadata}
        )
        self.folder.write_text(_COMMIT_FILE_TEMPLATE.format(version), commit_json)
        stale_entries = [
            _COMMIT_FILE_TEMPLATE.format(self.number),
            *(set(self.tables) - set(active_tables)),
        ]
        self.number, self.tables, self.note = version, active_tables, metadata
        for name in stale_entries:
            self.folder.retire(name)
