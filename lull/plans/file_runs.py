"""Batch runs over JSON array files: validate, conflate each id's events, emit."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    zeroifnull,
)

from lull.folders import encode_path_segment
from lull.operators.timers import conflate_run
from lull.plans.accounting import check_event_counts
from lull.plans.config import RunConfig
from lull.session import cached, spread
from lull.settings import DEFAULTS, Settings
from lull.sinks.emitters import Emitter, finish
from lull.sinks.quarantine import quarantined
from lull.sinks.table import Table
from lull.sources.files import validate_files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Input and output counts for a run. ``rejected_files`` counts files that are not JSON arrays."""

    files: int
    total_events_processed: int
    malformed_events: int
    unique_ids: int
    records_written: int
    clock_skew_events: int
    rejected_files: int


class QuarantineTables:
    """The tables under ``folder`` that record rejected input.

    Attributes:
        elements: the ``dead_letters`` table, for malformed elements with their raw text and error.
        files: the ``rejected_files`` table, for files that are missing or are not JSON arrays.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.elements = Table(spark, f"{folder}/dead_letters")
        self.files = Table(spark, f"{folder}/rejected_files")


def run(
    config: RunConfig, files: DataFrame, output_dir: str, now: datetime | None = None
) -> RunReport:
    """Conflate ``files`` together, as a single run starting at ``now``.

    Records are written to ``<output_dir>/<sink>/<sink_target>``; see :class:`QuarantineTables` for
    rejected input.
    """
    spark = files.sparkSession
    emitter = config.emitter(spark, output_dir)
    return run_combined_files(
        files, emitter, QuarantineTables(spark, output_dir), config.settings, now
    )


def run_combined_files(
    files: DataFrame,
    emitter: Emitter,
    quarantine: QuarantineTables,
    settings: Settings = DEFAULTS,
    now: datetime | None = None,
) -> RunReport:
    """Like :func:`run`, but for any emitter. ``final_file_id`` identifies the last event's file."""
    started_at = lit(now or datetime.now(UTC))
    return _run(files, ["id"], started_at, settings, emitter, quarantine, label=None)


def run_each_file(
    files: DataFrame,
    emitter: Emitter,
    quarantine: QuarantineTables,
    settings: Settings = DEFAULTS,
    label: str | None = None,
) -> RunReport:
    """Process each file as a separate run starting at the file's landing time.

    Records include ``landed_at``, ``file_id`` and ``final_pos``, their last event's array position.
    """
    keys = ["landed_at", "file_id", "id"]
    return _run(files, keys, col("landed_at"), settings, emitter, quarantine, label)


def run_configs(
    configs: Mapping[str, RunConfig],
    files: DataFrame,
    output_dir: str,
    max_workers: int = 8,
) -> dict[str, RunReport]:
    """Run named configs concurrently, each on its matching ``files`` with its own output folder."""

    def run_config(name: str) -> RunReport:
        input_path = configs[name].input_file
        file_path = col("file_path")
        matching_files = files.filter(
            (file_path == input_path) | file_path.startswith(f"{input_path}/")
        )
        return run(
            configs[name], matching_files, f"{output_dir}/{encode_path_segment(name)}"
        )

    inherit_session = inheritable_thread_target(files.sparkSession)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            name: pool.submit(inherit_session(run_config), name) for name in configs
        }
        return {name: future.result() for name, future in futures.items()}


def _run(
    files: DataFrame,
    keys: Sequence[str],
    started_at: Column,
    settings: Settings,
    emitter: Emitter,
    quarantine: QuarantineTables,
    label: str | None,
) -> RunReport:
    validated = validate_files(spread(files)).withColumn("started_at", started_at)
    with quarantined(validated, quarantine.elements, label, col("started_at")) as batch:
        file_columns = [
            name for name in ("file_id", "file_path") if name in files.columns
        ]
        file_errors = batch.judged.select(
            *file_columns, col("file_error").alias("error")
        )
        quarantine.files.append(file_errors.dropna(subset="error"), label)
        is_first_in_file = zeroifnull("pos") == 0
        count_exprs = (count_if(is_first_in_file), count("file_error"), count("pos"))
        num_valid, num_malformed, num_files, num_rejected, num_elements = batch.counts(
            *count_exprs
        )

        events = batch.events.withColumn("seq", struct("file_id", "pos"))
        lineage_columns = {
            f"final_{name}": col("final_seq")[name] for name in ("file_id", "pos")
        }
        conflated = conflate_run(events, started_at, settings, keys, num_valid)
        with cached(conflated.withColumns(lineage_columns)) as records:
            emitter(records, label)
            sum_exprs = (
                zeroifnull(F.sum(name))
                for name in ("clock_skew_events", "total_events")
            )
            *totals, num_conflated = records.agg(
                count_distinct("id"), count("*"), *sum_exprs
            ).first()
    finish(emitter)
    check_event_counts(num_conflated, num_malformed, num_elements)
    if num_rejected:
        log.error(
            "Rejected %d of %d files; see %s",
            num_rejected,
            num_files,
            quarantine.files.folder.path,
        )
    report = RunReport(num_files, num_valid, num_malformed, *totals, num_rejected)
    log.info("Run finished: %s", report)
    return report
