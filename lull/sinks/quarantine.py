"""Post-validation routing: malformed rows go to a dead-letter table, valid events downstream."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from lull.operators.validation import (
    VALID,
    dead_letters,
    valid_events,
    drop_diagnostic_columns,
)
from lull.session import cached, limit_arrow_batch_size
from lull.sinks.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """Input rows with their validation outcomes (``judged``) and the valid ``events`` among them."""

    judged: DataFrame
    events: DataFrame

    def counts(self, *extra_aggs: Column) -> tuple[int, ...]:
        """Return the valid and invalid row counts, followed by the results of ``extra_aggs``."""
        is_valid = col("outcome") == VALID
        counts = self.judged.agg(
            count_if(is_valid), count_if(~is_valid), *extra_aggs
        ).first()
        log.info("Validated input: %d successful, %d failed", *counts[:2])
        return tuple(counts)


@contextmanager
def quarantined(
    judged: DataFrame,
    quarantine: Table,
    label: str | None = None,
    failed_at: Column | None = None,
    replace: bool = False,
) -> Iterator[ValidationResult]:
    """Write malformed rows to ``quarantine`` and yield a result holding the valid events.

    The table is overwritten if ``replace`` is true, and appended to otherwise. The validated rows
    stay cached within the context to avoid parsing the input twice.
    """
    with limit_arrow_batch_size(judged.sparkSession), cached(
        drop_diagnostic_columns(judged)
    ) as validated_df:
        write = quarantine.replace if replace else quarantine.append
        log.info(
            "Quarantined %d rows", write(dead_letters(validated_df, failed_at), label)
        )
        yield ValidationResult(validated_df, valid_events(validated_df))
