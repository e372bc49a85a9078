"""Jobs that parse raw input into typed events without conflating it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lull.operators.validation import dead_letters, validate_text
from lull.sinks.quarantine import quarantined
from lull.sinks.table import Table


def ingest(
    validated: DataFrame,
    events: Table,
    quarantine: Table,
    label: str | None = None,
    failed_at: Column | None = None,
) -> tuple[int, int]:
    """Append valid rows to ``events`` and invalid rows to ``quarantine``.

    Returns the valid and invalid row counts. Reruns with the same ``label`` are idempotent.
    """
    with quarantined(validated, quarantine, label, failed_at) as result:
        events.append(result.events, label)
        return result.counts()


def rebuild_dead_letters(messages: DataFrame, quarantine: Table) -> int:
    """Overwrite ``quarantine`` with the malformed messages. Reruns are idempotent."""
    validated = validate_text(messages).drop("body")
    return quarantine.replace(dead_letters(validated, col("received_at")))


def redrive(
    dead_letters_df: DataFrame,
    recovered: Table,
    still_malformed: Table,
    label: str | None = None,
) -> tuple[int, int]:
    """Revalidate dead letters with repairs enabled and return the recovered and failed counts.

    Both tables include ``outcome_before``. Rows that fail again keep their original text and
    failure time.
    """
    originals = dead_letters_df.withColumnsRenamed(
        {"outcome": "outcome_before", "event_data": "original"}
    )
    validated = validate_text(
        originals.drop("error", "detail", "logged_id"), "original", repair=True
    )
    return ingest(
        validated.drop("original"), recovered, still_malformed, label, col("failed_at")
    )
