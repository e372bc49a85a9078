"""Streaming jobs on raw input replayed from ``feed_messages`` or ``input_files``.

Each stream stops after every replayed batch and restarts from its checkpoint.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lull.analysis.ingestion import count_failures_per_hour
from lull.operators.bursts import RECORD_COLUMNS
from lull.operators.items import ATTRIBUTE_TYPES, flatten_envelopes
from lull.queries.common import Workspace, load_stored_items
from lull.settings import Settings
from lull.sinks.emitters import EnvelopeFolder, ItemTable
from lull.sinks.keyed import KeyedTable
from lull.sinks.table import Table
from lull.sources.replay import FileReplay, Replay
from lull.sources.tables import read_table
from lull.streaming.batches import (
    BatchHandler,
    optimize_small_file_reads,
    process_available,
)
from lull.streaming.feed import RedeliveryFilter, make_validating_handler
from lull.streaming.service import ConflationService
from lull.streaming.upserts import absorb_files

log = logging.getLogger(__name__)


def feed_service_to_put_item_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate and conflate the feed as a stream, append envelopes, and read them back."""
    workspace = Workspace(spark, "feed-to-envelopes")
    sink = EnvelopeFolder(spark, workspace.path("envelopes"), extra=["final_seq"])
    service = ConflationService(spark, workspace.path("service"), sink)
    _consume_feed(
        spark, sf_dir, service.checkpoint, service.push, workspace.table("dead_letters")
    )
    service.expire()
    log.info("records_written: %d", sink.records_written)

    key, *attributes = ATTRIBUTE_TYPES
    return flatten_envelopes(sink.table.read()).select(
        col("final_seq").alias("final_msg_no"),
        key,
        "operation",
        "table_name",
        *attributes,
    )


def feed_service_to_keyed_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate and conflate the feed stream into a copy of the keyed table and return its rows."""
    workspace = Workspace(spark, "feed-to-items")
    sink = ItemTable(spark, workspace.path("items"), extra=["final_seq"])
    load_stored_items(spark, sf_dir, sink.table, "final_seq")
    service = ConflationService(spark, workspace.path("service"), sink)
    _consume_feed(
        spark, sf_dir, service.checkpoint, service.push, workspace.table("dead_letters")
    )
    service.expire()
    sink.finish()
    return sink.table.read().withColumnRenamed("final_seq", "final_msg_no")


def stream_drop_redeliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conflate the feed stream, dropping recent duplicates before they affect counts or timers."""
    workspace = Workspace(spark, "redeliveries")
    records = workspace.table("records")
    quarantine = workspace.table("dead_letters")
    settings = Settings(max_events_per_id=None)
    service = ConflationService(
        spark, workspace.path("service"), records.append, settings
    )
    redelivery_filter = RedeliveryFilter(spark, workspace.path("recent_bodies"))
    _consume_feed(
        spark, sf_dir, service.checkpoint, service.push, quarantine, redelivery_filter
    )
    service.expire()
    return records.read().select(
        col("final_seq").alias("final_msg_no"), *RECORD_COLUMNS
    )


def stream_validate_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the feed into events and dead letters and return hourly counts of both."""
    workspace = Workspace(spark, "split")
    events = workspace.table("events")
    quarantine = workspace.table("dead_letters")
    _consume_feed(spark, sf_dir, workspace.path("progress"), events.append, quarantine)
    return count_failures_per_hour(events.read(), quarantine.read())


def stream_file_drops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream files from a landing directory and maintain one running record per id."""
    workspace = Workspace(spark, "file-drops")
    records = KeyedTable(spark, workspace.path("records"))
    quarantine = workspace.table("malformed")
    replay = FileReplay(read_table(spark, sf_dir, "input_files"))
    handler = partial(absorb_files, records, quarantine)
    with optimize_small_file_reads(spark):
        _replay_with_restarts(replay, workspace.path("progress"), handler)
    records.compact()
    return records.read().select(
        *RECORD_COLUMNS[:-1],
        "files",
        col("final_seq.file_id").alias("final_file_id"),
        col("final_seq.pos").alias("final_pos"),
    )


def _consume_feed(
    spark: SparkSession,
    sf_dir: str,
    checkpoint: str,
    consumer: BatchHandler,
    quarantine: Table,
    redelivery_filter: RedeliveryFilter | None = None,
) -> None:
    replay = Replay(read_table(spark, sf_dir, "feed_messages"), "received_at")
    _replay_with_restarts(
        replay,
        checkpoint,
        make_validating_handler(consumer, quarantine, redelivery_filter),
    )


def _replay_with_restarts(
    replay: Replay, checkpoint: str, handler: BatchHandler
) -> None:
    replay.play(lambda: process_available(replay.stream(), checkpoint, handler))
