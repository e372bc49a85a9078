"""Validation jobs and data quality reports for raw messages and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lull.analysis.ingestion import (
    audit_files,
    find_id_variants,
    count_outcomes_per_day,
)
from lull.operators.validation import VALID, validate_text
from lull.plans.ingestion import ingest, rebuild_dead_letters, redrive
from lull.queries.common import Workspace
from lull.session import spread
from lull.sinks.table import Table
from lull.sources.files import judged_elements
from lull.sources.tables import read_table

_EVENT_COLUMNS = ("id", "event_ts", "payload")


def validate_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each message's validation outcome and, if valid, its typed event."""
    return validate_text(_read_feed(spark, sf_dir)).select(
        "msg_no", "outcome", *_EVENT_COLUMNS
    )


def parse_event_timestamps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the parsed timestamp or parse failure reason for each message with a timestamp."""
    status = col("timestamp_status")
    parsed_ts = col("parsed_ts")
    with_timestamp = validate_text(_read_feed(spark, sf_dir)).filter(status.isNotNull())
    return with_timestamp.select(
        "msg_no", status.alias("status"), parsed_ts.alias("event_ts")
    )


def feed_dead_letters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store malformed messages with their raw text, error and an id that is safe to log."""
    dead_letters = _store_dead_letters(
        spark, sf_dir, Workspace(spark, "dead-letters")
    ).read()
    return dead_letters.select(
        "msg_no", "event_data", "error", "detail", "logged_id", "failed_at"
    )


def redrive_dead_letters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair dead letters where possible and return each one's outcome before and after."""
    workspace = Workspace(spark, "redrive")
    dead_letters = _store_dead_letters(spark, sf_dir, workspace)
    recovered = workspace.table("recovered")
    remaining = workspace.table("remaining_dead_letters")
    redrive(dead_letters.read(), recovered, remaining)
    outcomes = _union_with_dead_letters(recovered, remaining).withColumnRenamed(
        "outcome", "outcome_after"
    )
    return outcomes.select("msg_no", "outcome_before", "outcome_after", *_EVENT_COLUMNS)


def ingest_event_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all file elements into event and dead-letter tables and return their union."""
    workspace = Workspace(spark, "ingest")
    events = workspace.table("events")
    dead_letters = workspace.table("dead_letters")
    files = read_table(spark, sf_dir, "input_files").select("file_id", "file_text")
    ingest(judged_elements(spread(files)), events, dead_letters)
    return _union_with_dead_letters(events, dead_letters).select(
        "file_id", "pos", "outcome", *_EVENT_COLUMNS
    )


def ingest_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count messages by day and validation outcome, to track trends in producer errors."""
    return count_outcomes_per_day(validate_text(_read_feed(spark, sf_dir)))


def input_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each file parses, what it contains and whether it is a duplicate upload."""
    return audit_files(spread(read_table(spark, sf_dir, "input_files")))


def id_spelling_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find normalised ids that have multiple raw variants."""
    return find_id_variants(validate_text(_read_feed(spark, sf_dir)))


def _read_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(read_table(spark, sf_dir, "feed_messages"))


def _store_dead_letters(
    spark: SparkSession, sf_dir: str, workspace: Workspace
) -> Table:
    dead_letters = workspace.table("dead_letters")
    rebuild_dead_letters(_read_feed(spark, sf_dir), dead_letters)
    return dead_letters


def _union_with_dead_letters(events: Table, dead_letters: Table) -> DataFrame:
    valid_events = events.read().withColumn("outcome", lit(VALID))
    return valid_events.unionByName(dead_letters.read(), allowMissingColumns=True)
