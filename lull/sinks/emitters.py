"""Emitters: callables that write a batch of records downstream.

An emitter is called with a DataFrame of records and a label that identifies the batch. After a
failure the batch may be redelivered with the same label, so emitters should deduplicate on it.
``Table.append`` is the simplest emitter.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, struct, to_json

from lull.functions.instants import format_iso_timestamp
from lull.operators.items import (
    DEFAULT_TABLE_NAME,
    ENVELOPE_SCHEMA,
    to_compact_items,
    to_envelopes,
)
from lull.operators.latest import get_latest_per_key
from lull.operators.timers import get_emission_order_column
from lull.session import cached
from lull.sinks.journal import CommitLog
from lull.sinks.keyed import KeyedTable
from lull.sinks.table import Table
from lull.sources.envelopes import read_envelope_log

log = logging.getLogger(__name__)

Emitter = Callable[[DataFrame, str], object]


class EnvelopeFolder:
    """Writes put-item envelopes to a directory as JSON Lines, in emission order within each id.

    Every write goes to ``batch=<label>/run_no=<n>``, numbered from 1. JSON array files of envelopes
    at the top level of the directory are treated as the output of run 0.

    Args:
        overwrite: if true, the first batch replaces all existing batches; later ones are appended.
        runs: columns that order the runs when a batch contains records from multiple runs.
        extra: additional record columns to store with each item.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_name: str = DEFAULT_TABLE_NAME,
        overwrite: bool = False,
        runs: Sequence[str] = (),
        extra: Sequence[str] = (),
    ) -> None:
        self.table = Table(spark, path, "json", None if extra else ENVELOPE_SCHEMA)
        self.records_written = 0
        self._numbers = CommitLog(spark, f"{path}/_runs")
        self._table_name = table_name
        self._replace_next = overwrite
        self._runs = runs
        self._extra = extra

    def __call__(self, records: DataFrame, label: str | None = None) -> None:
        sort_columns = ("id", *self._runs, get_emission_order_column(records))
        sorted_df = records.repartition("id").sortWithinPartitions(*sort_columns)
        envelopes_df = to_envelopes(sorted_df, self._table_name, self._extra)
        if not (label and self.table.has(label)):
            self._numbers.commit()
        write = self.table.replace if self._replace_next else self.table.append
        self.records_written += write(
            envelopes_df, label, f"run_no={self._numbers.number}"
        )
        self._replace_next = False

    def read_log(self) -> DataFrame:
        """Read all envelopes with their ``run_no`` and an ``entry_no`` that sorts in write order."""
        return read_envelope_log(self.table.spark, self.table.folder.path)


class ItemTable:
    """Upserts compact items into a table keyed by id, replacing the whole item each time.

    Args:
        runs: columns that order the runs when a batch contains records from multiple runs.
        extra: additional record columns to store with each item.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        runs: Sequence[str] = (),
        extra: Sequence[str] = (),
    ) -> None:
        self.table = KeyedTable(spark, path)
        self.items_written = 0
        self._runs = runs
        self._extra = extra

    def __call__(self, records: DataFrame, label: str | None = None) -> None:
        latest_df = get_latest_per_key(
            records, ["id"], [*self._runs, get_emission_order_column(records)]
        )
        self.items_written += self.table.put(
            to_compact_items(latest_df, self._extra), label
        )

    def finish(self) -> None:
        """Compact the table so that plain Parquet readers see the latest data."""
        self.table.compact()


def finish(emitter: Emitter) -> None:
    """Signal the end of a run by calling the emitter's ``finish`` method, if it has one."""
    if hasattr(emitter, "finish"):
        emitter.finish()


class LogEmitter:
    """Log-only emitter: the executors write one line of text per record to a directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path, "text")

    def __call__(self, records: DataFrame, label: str | None = None) -> None:
        log_fields = struct(
            "id",
            "total_events",
            format_iso_timestamp("last_event_timestamp").alias("last_event"),
        )
        line = concat(
            format_iso_timestamp("conflation_timestamp"),
            lit(" conflated "),
            to_json(log_fields),
        )
        self.table.append(records.select(line.alias("value")), label)


class RetryableError(Exception):
    """Raised by an emitter on a transient failure, when retrying the batch may succeed."""


@dataclass
class RetryingEmitter:
    """Wraps an emitter to retry with exponential backoff and dead-letter rejected records.

    Attributes:
        emitter: may raise :class:`RetryableError`, or return a DataFrame of rejected records.
        refused: the dead-letter table for rejected records.
        attempts: maximum number of attempts before the last error is raised. That stops a stream
            before it commits the batch, so the batch is redelivered after a restart.
        backoff: seconds to wait before the first retry; the delay doubles with each further retry.
    """

    emitter: Emitter
    refused: Table
    attempts: int = 5
    backoff: float = 0.1

    def __call__(self, records: DataFrame, label: str) -> None:
        with cached(records):
            result = self._offer(records, label)
            if isinstance(result, DataFrame):
                self.refused.append(result, label)

    def _offer(self, records: DataFrame, label: str) -> object:
        for attempt in range(self.attempts - 1):
            try:
                return self.emitter(records, label)
            except RetryableError as error:
                log.warning(
                    "Batch %s was not taken and will be offered again: %s", label, error
                )
                time.sleep(self.backoff * 2**attempt)
        return self.emitter(records, label)
