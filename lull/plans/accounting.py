"""End-of-job reconciliation: every input event is counted in a record or as a dead letter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull


class CountMismatchError(RuntimeError):
    """Raised when a job's conflated and malformed event counts do not add up to its input count."""


def check_record_totals(records: DataFrame, malformed: int, expected: int) -> None:
    """Raise unless the ``total_events`` of ``records`` and ``malformed`` add up to ``expected``."""
    check_event_counts(
        records.agg(zeroifnull(F.sum("total_events"))).first()[0], malformed, expected
    )


def check_event_counts(conflated: int, malformed: int, expected: int) -> None:
    """Like :func:`check_record_totals`, but for precomputed event counts."""
    if conflated + malformed != expected:
        raise CountMismatchError(
            f"{conflated} conflated and {malformed} malformed of {expected}"
        )
