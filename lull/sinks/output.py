"""Directory operations shared by all sinks: atomic writes and cleanup of superseded output."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from lull.folders import Folder
from lull.session import PARQUET_CONF, defaults

_REPLACED = "_replaced"


def resolve_label(label: str | None) -> str:
    """Validate ``label`` for use in a directory name and return it, or generate one if missing."""
    if label and not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", label):
        raise ValueError(
            f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
        )
    return label or uuid.uuid4().hex


class OutputFolder(Folder):
    """A single-writer output directory. Like a streaming checkpoint, it requires atomic renames."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._made_here: set[str] = set()

    def publish(
        self,
        df: DataFrame,
        name: str,
        file_format: str = "parquet",
        by: Sequence[str] = (),
    ) -> int:
        """Write ``df`` to a staging directory, rename it to ``name`` and return the row count.

        If ``name`` is a nested path, its top-level directory must not exist yet; that directory is
        published atomically with all its contents.
        """
        top_dir, separator, subpath = name.partition("/")
        staging_dir = f"_staged-{uuid.uuid4().hex}"
        observation = Observation()
        writer = df.observe(observation, count("*").alias("rows")).write.partitionBy(
            *by
        )
        try:
            with defaults(df.sparkSession, PARQUET_CONF):
                writer.save(
                    f"{self.path}/{staging_dir}{separator}{subpath}", file_format
                )
            self.rename(staging_dir, top_dir)
        finally:
            self.remove(staging_dir)
        self._made_here.add(top_dir)
        return observation.get["rows"]

    def write_text(self, name: str, text: str) -> None:
        super().write_text(name, text)
        self._made_here.add(name)

    def lift(self, parent: str, name: str) -> None:
        """Move ``parent/name`` to the top level, calling :meth:`retire` on the destination first."""
        self.retire(name)
        self.rename(f"{parent}/{name}", name)
        if parent in self._made_here:
            self._made_here.add(name)

    def retire(self, name: str) -> None:
        """Delete or archive an entry, if it exists, so that readers no longer see it.

        Entries created by this instance are deleted. Entries from earlier runs are archived under
        ``_replaced`` for the directory's owner to restore or purge.
        """
        if name in self._made_here:
            self.remove(name)
            self._made_here.remove(name)
        elif self.exists(name):
            self.create(_REPLACED)
            self.rename(name, f"{_REPLACED}/{name}.{uuid.uuid4().hex}")
