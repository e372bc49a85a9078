"""Jobs that compact the put-item log and reconcile it with the keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from lull.operators.changes import upsert_latest
from lull.operators.items import (
    ATTRIBUTE_TYPES,
    COMPACT_COLUMNS,
    decode_envelopes,
    get_valid_entries,
)
from lull.operators.put_log import with_put_numbers
from lull.session import materialize, scratch_scope
from lull.sinks.keyed import KeyedTable
from lull.sinks.table import Table


def quarantine_damaged(envelopes: DataFrame, quarantine: Table) -> int:
    """Overwrite ``quarantine`` with the raw malformed envelopes and return their count."""
    decoded = decode_envelopes(
        envelopes.withColumn("written", struct(*envelopes.columns))
    )
    return quarantine.replace(decoded.filter(~col("sound")).select("written.*"))


def compact_envelope_log(
    envelopes: DataFrame, snapshot: Table, quarantine: Table
) -> DataFrame:
    """Overwrite ``snapshot`` with the latest valid put per id and return all valid puts, numbered.

    Malformed envelopes are written to ``quarantine``. The source log is not modified.
    """
    with scratch_scope() as retain:
        log_entries = materialize(envelopes)
        quarantine_damaged(log_entries, quarantine)
        puts = retain(with_put_numbers(get_valid_entries(log_entries)))
    snapshot.replace(puts.filter("is_current").select(*ATTRIBUTE_TYPES))
    return puts


def merge_log_into_items(
    envelopes: DataFrame, items: KeyedTable, quarantine: Table
) -> DataFrame:
    """Upsert newer log entries into ``items`` and return every item with its ``merge_action``."""
    quarantine_damaged(envelopes, quarantine)
    merged = materialize(upsert_latest(get_valid_entries(envelopes), items.read()))
    changed = merged.filter(col("merge_action").isin("inserted", "updated"))
    items.put(changed.select(*COMPACT_COLUMNS))
    items.compact()
    return merged
