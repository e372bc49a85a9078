"""Batch jobs that compute and write event-time records for a full archive."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from lull.operators.bursts import RECORD_COLUMNS, conflate, conflate_as_of
from lull.operators.changes import diff_records
from lull.operators.cleaning import is_late
from lull.operators.validation import validate_text, validate_typed
from lull.plans.accounting import check_record_totals
from lull.session import materialize, spread
from lull.settings import DEFAULT_INTERVAL, DEFAULT_SKEW_TOLERANCE
from lull.sinks.keyed import KeyedTable
from lull.sinks.quarantine import quarantined
from lull.sinks.table import Table
from lull.sources.files import judged_elements

log = logging.getLogger(__name__)

# Event sources, in tie-break order for equal timestamps.
SOURCES = ("file", "feed", "push")


def backfill(
    messages: DataFrame,
    records: Table,
    quarantine: Table,
    interval: float = DEFAULT_INTERVAL,
) -> None:
    """Rebuild ``records`` and ``quarantine`` from archived messages with ``msg_no`` and ``body``.

    Both tables are overwritten, so the job is idempotent. It fails unless every message is
    accounted for in one of them.
    """
    validated = validate_text(spread(messages)).drop("body")
    with quarantined(validated, quarantine, replace=True) as result:
        bursts = conflate(result.events.withColumnRenamed("msg_no", "seq"), interval)
        records.replace(
            bursts.select(*RECORD_COLUMNS, col("final_seq").alias("final_msg_no"))
        )

    check_record_totals(records.read(), quarantine.read().count(), messages.count())


def conflate_sources(
    files: DataFrame,
    messages: DataFrame,
    pushed_events: DataFrame,
    records: Table,
    quarantine: Table,
    interval: float = DEFAULT_INTERVAL,
) -> None:
    """Conflate the union of all three sources, so a burst spanning sources yields one record.

    Records include per-source event counts. Rejected rows are quarantined with their ``source``
    and their position in that source (``seq``).
    """
    combined = (
        _tag_with_source(
            judged_elements(spread(files)), "file", col("file_id"), col("pos")
        )
        .unionByName(
            _tag_with_source(validate_text(spread(messages)), "feed", col("msg_no"))
        )
        .unionByName(
            _tag_with_source(validate_typed(pushed_events), "push", col("seq"))
        )
    )
    counts = {f"{name}_events": (col("source") == name).cast("int") for name in SOURCES}
    final_source = lit(list(SOURCES))[col("final_seq.source_rank")].alias(
        "final_source"
    )
    with quarantined(combined, quarantine, replace=True) as result:
        measures = dict.fromkeys(counts, F.sum)
        bursts = conflate(
            result.events.withColumns(counts), interval, measures=measures
        )
        records.replace(bursts.select(*RECORD_COLUMNS, *counts, final_source))


def _tag_with_source(
    validated: DataFrame, source: str, source_seq: Column, pos: Column | None = None
) -> DataFrame:
    seq = struct(
        lit(SOURCES.index(source)).alias("source_rank"),
        source_seq.alias("number"),
        (lit(0) if pos is None else pos).cast("long").alias("pos"),
    )
    validation_cols = (
        "outcome",
        "id",
        "event_ts",
        "payload",
        "event_data",
        "detail",
        "logged_id",
    )
    return validated.select(
        lit(source).alias("source"), seq.alias("seq"), *validation_cols
    )


def conflate_on_time_events(
    events: DataFrame,
    late_events: Table,
    interval: float = DEFAULT_INTERVAL,
    tolerance: float = DEFAULT_SKEW_TOLERANCE,
) -> tuple[DataFrame, int]:
    """Append late events to a side table; return the conflated on-time records and drop count."""
    events_dropped = late_events.append(events.filter(is_late(tolerance)))
    log.info("events_dropped: %d", events_dropped)
    return conflate(events.filter(~is_late(tolerance)), interval), events_dropped


def get_finalized_records(
    events: DataFrame, cutoff: datetime, interval: float = DEFAULT_INTERVAL
) -> DataFrame:
    """Return the event-time records whose idle timers had fired by ``cutoff``."""
    records = conflate_as_of(events, cutoff, interval)
    return records.filter(col("emit_reason") == "idle").select(*RECORD_COLUMNS)


def apply_corrections(published: KeyedTable, corrected: DataFrame) -> DataFrame:
    """Sync ``published`` with ``corrected`` by writing only the changes, and return the diff."""
    changes = materialize(diff_records(published.read(), corrected))
    published.put(
        changes.select(corrected.columns), deleted=col("total_events").isNull()
    )
    published.compact()
    return changes
