"""Maintenance of the append-only put log. Inputs are valid, decoded entries with ``entry_no``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, least, lit

from lull.operators.bursts import merge_nearby
from lull.operators.latest import get_latest_per_key
from lull.operators.timeline import Timeline, following, max_before, sum_before
from lull.session import materialize
from lull.settings import DEFAULT_INTERVAL

# Entries that match on these columns are duplicates, regardless of write time.
_DEDUP_KEY = (
    "id",
    "first_event_timestamp",
    "last_event_timestamp",
    "event_count",
    "final_payload",
)


def last_puts(entries: DataFrame) -> DataFrame:
    """Return the keyed table's state after replaying the log, with a ``puts`` count per id."""
    return get_latest_per_key(entries, ["id"], ["entry_no"], count("*").alias("puts"))


def with_put_numbers(entries: DataFrame) -> DataFrame:
    """Add ``put_no`` (1-based per id, in log order) and ``is_current`` (true for the last put)."""
    scanned = Timeline.of(materialize(entries), ["id"], ["entry_no"]).scan(
        put_no=sum_before(lit(1)), is_current=following(col("id"))
    )
    is_last = col("is_current").isNull()
    return scanned.withColumns({"put_no": col("put_no") + 1, "is_current": is_last})


def build_version_history(entries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history in which each entry is valid until the item's next version.

    ``went_back`` flags versions whose last event is older than that of some earlier version.
    """
    value_cols = ("last_event_timestamp", "event_count", "final_payload")
    valid_from = col("conflation_timestamp").alias("valid_from")
    versions = materialize(entries.select("entry_no", "id", valid_from, *value_cols))
    scanned = Timeline.of(versions, ["id"], ["valid_from", "entry_no"]).scan(
        earlier_versions=sum_before(lit(1)),
        valid_to=following(col("valid_from")),
        newest_before=max_before(col("last_event_timestamp")),
    )
    is_out_of_order = (col("last_event_timestamp") < col("newest_before")).eqNullSafe(
        True
    )
    return scanned.select(
        "entry_no",
        "id",
        (col("earlier_versions") + 1).alias("version_no"),
        "valid_from",
        "valid_to",
        *value_cols,
        is_out_of_order.alias("went_back"),
    )


def find_duplicate_records(entries: DataFrame) -> DataFrame:
    """Return records written more than once, with the number of overcounted events."""
    write_count = count("*")
    return (
        entries.groupBy(*_DEDUP_KEY)
        .agg(
            F.min("entry_no").alias("first_entry_no"),
            F.max("entry_no").alias("last_entry_no"),
            write_count.alias("copies"),
            count_distinct("conflation_timestamp").alias("runs"),
            (col("event_count") * (write_count - 1)).alias("overcounted_events"),
        )
        .filter(col("copies") > 1)
    )


def reconflate_records(
    entries: DataFrame, interval: float = DEFAULT_INTERVAL
) -> DataFrame:
    """Deduplicate records, then merge bursts that were split across runs or nodes."""
    start = least("first_event_timestamp", "last_event_timestamp")
    end = greatest("first_event_timestamp", "last_event_timestamp")
    deduplicated = entries.groupBy(*_DEDUP_KEY).agg(F.min("entry_no").alias("entry_no"))
    groups = deduplicated.select(
        "id",
        start.alias("opened_at"),
        col("entry_no").alias("first_seq"),
        start.alias("first_event_timestamp"),
        end.alias("last_at"),
        col("entry_no").alias("final_seq"),
        end.alias("last_event_timestamp"),
        "final_payload",
        col("event_count").alias("total_events"),
        lit(1).alias("merged_records"),
    )
    return merge_nearby(groups, interval, measures={"merged_records": F.sum})
