"""Jobs that write, read and maintain the put-item log and the keyed table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lull.analysis.clocks import compute_write_delays
from lull.operators import put_log
from lull.operators.bursts import ARRIVAL_TIME, RECORD_COLUMNS, conflate
from lull.operators.changes import change_feed
from lull.operators.items import (
    ATTRIBUTE_TYPES,
    COMPACT_COLUMNS,
    decode_envelopes,
    flatten_envelopes,
    get_valid_entries,
)
from lull.operators.latest import get_latest_per_key
from lull.plans.log_upkeep import quarantine_damaged, merge_log_into_items
from lull.queries.common import (
    Workspace,
    load_logged_envelopes,
    load_stored_items,
    read_pushed_events,
)
from lull.sinks.emitters import EnvelopeFolder
from lull.sinks.keyed import KeyedTable
from lull.sources.tables import read_table

log = logging.getLogger(__name__)


def overwrite_put_item_output(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite existing output with the envelopes from one event-time run and read them back."""
    output_dir = Workspace(spark, "overwrite").path("envelopes")
    load_logged_envelopes(spark, sf_dir, EnvelopeFolder(spark, output_dir).table)
    sink = EnvelopeFolder(spark, output_dir, overwrite=True)
    sink(conflate(read_pushed_events(spark, sf_dir)))
    log.info("records_written: %d", sink.records_written)

    key, *attributes = ATTRIBUTE_TYPES
    return flatten_envelopes(sink.table.read()).select(
        key, "operation", "table_name", *attributes
    )


def upsert_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert arrival-time records into a copy of the keyed table and return the change feed."""
    workspace = Workspace(spark, "change-feed")
    items = KeyedTable(spark, workspace.path("items"))
    changes = workspace.table("changes")
    load_stored_items(spark, sf_dir, items)
    records = conflate(read_pushed_events(spark, sf_dir), clock=ARRIVAL_TIME)
    changes.append(change_feed(records, items.read()))
    items.put(
        get_latest_per_key(changes.read(), ["id"], ["put_no"]).select(*COMPACT_COLUMNS)
    )
    items.compact()
    return changes.read()


def decode_put_item_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode every envelope into a typed record and copy malformed ones to a quarantine table."""
    envelopes = read_table(spark, sf_dir, "put_item_log")
    quarantine_damaged(envelopes, Workspace(spark, "decode").table("damaged"))
    return decode_envelopes(envelopes).select("entry_no", *ATTRIBUTE_TYPES, "sound")


def compact_put_item_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the latest valid put per id without modifying the source log."""
    compacted = Workspace(spark, "compact").table("last_puts")
    compacted.replace(
        put_log.last_puts(_entries(spark, sf_dir).select("entry_no", *ATTRIBUTE_TYPES))
    )
    return compacted.read()


def merge_log_into_keyed_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert newer log entries into a copy of the keyed table; return the merge action per id."""
    workspace = Workspace(spark, "merge-log")
    items = KeyedTable(spark, workspace.path("items"))
    load_stored_items(spark, sf_dir, items)
    return merge_log_into_items(
        read_table(spark, sf_dir, "put_item_log"), items, workspace.table("damaged")
    )


def item_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each item's version history with validity periods."""
    return put_log.build_version_history(_entries(spark, sf_dir))


def repeated_emissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate records written by reruns or retries."""
    return put_log.find_duplicate_records(_entries(spark, sf_dir)).select(
        "first_entry_no",
        "last_entry_no",
        "id",
        "first_event_timestamp",
        "last_event_timestamp",
        "event_count",
        "copies",
        "runs",
        "overcounted_events",
    )


def reconflate_logged_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge partial records from separate runs, drains or nodes into one record per burst."""
    return put_log.reconflate_records(_entries(spark, sf_dir)).select(
        *RECORD_COLUMNS, "merged_records"
    )


def emit_write_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the delay between conflation and write, grouped by the writer's time zone."""
    return compute_write_delays(_entries(spark, sf_dir))


def _entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return get_valid_entries(read_table(spark, sf_dir, "put_item_log"))
