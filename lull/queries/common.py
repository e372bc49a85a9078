"""Shared input readers, reference timestamps and output workspace for the predefined jobs."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lull.operators.cleaning import drop_incomplete_rows
from lull.session import scratch_path
from lull.sinks.keyed import KeyedTable
from lull.sinks.table import Table
from lull.sources.tables import read_table

log = logging.getLogger(__name__)

# When the service restored saved state, when it was stopped, and when the training data ends.
RESTART_TIME = datetime(2025, 3, 3, tzinfo=UTC)
STOP_TIME = datetime(2025, 3, 7, 12, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2025, 3, 8, tzinfo=UTC)

MAX_CONFIGS = 1_000


class Workspace:
    """A new scratch directory for one job's output tables."""

    def __init__(self, spark: SparkSession, job_name: str) -> None:
        self._spark = spark
        self._root = scratch_path(spark, job_name)
        log.info("Job %s writes to %s", job_name, self._root)

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self._root}/{name}"

    def table(self, name: str, schema: str | None = None) -> Table:
        """Return the Parquet table ``name`` in this workspace."""
        return Table(self._spark, self.path(name), schema=schema)


def read_pushed_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read ``object_events``, dropping rows with a missing id or timestamp."""
    return drop_incomplete_rows(read_table(spark, sf_dir, "object_events"))


def load_stored_items(
    spark: SparkSession, sf_dir: str, items: KeyedTable, *extra_cols: str
) -> None:
    """Seed ``items`` from ``stored_items``, adding ``extra_cols`` as null bigint columns."""
    null_cols = (lit(None).cast("long").alias(name) for name in extra_cols)
    items.put(read_table(spark, sf_dir, "stored_items").select("*", *null_cols))


def load_logged_envelopes(
    spark: SparkSession, sf_dir: str, output: Table, *extra_cols: str
) -> None:
    """Seed ``output`` from ``put_item_log``, adding ``extra_cols`` as null bigint columns."""
    null_cols = (lit(None).cast("long").alias(name) for name in extra_cols)
    written_at = col("written_local").alias("timestamp")
    log_entries = read_table(spark, sf_dir, "put_item_log")
    envelopes = log_entries.select(
        "operation", "table_name", "item", written_at, *null_cols
    )
    output.append(envelopes, subfolder="run_no=0")
