"""Reload settings while a stream is running."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, unix_micros

from lull.functions.instants import from_epoch_micros
from lull.operators.latest import get_latest_per_key
from lull.session import collect_bounded
from lull.settings import DEFAULTS, Settings

_MAX_CHANGES_PER_BATCH = 10_000


@dataclass(frozen=True)
class SettingsPeriod:
    """The settings in effect for events arriving from ``first`` to ``last``, both inclusive."""

    first: datetime
    last: datetime
    settings: Settings


@dataclass(frozen=True)
class SettingChanges:
    """A changelog of ``revision``, ``changed_at`` and setting columns that may grow at any time.

    Each event uses the latest row by (``changed_at``, ``revision``) as of its arrival time,
    inclusive, or the defaults if there is none. Changes do not reschedule active timers.

    Attributes:
        read: returns the current contents of the changelog table.
    """

    read: Callable[[], DataFrame]

    def periods(self, start_time: datetime, end_time: datetime) -> list[SettingsPeriod]:
        """Split the time range into periods at each settings change; usually yields one period."""
        effective_from = unix_micros(greatest("changed_at", lit(start_time)))
        changes_df = (
            self.read()
            .filter(col("changed_at") <= end_time)
            .withColumn("start", effective_from)
        )
        effective_df = get_latest_per_key(
            changes_df, ["start"], ["changed_at", "revision"]
        )
        changes = collect_bounded(
            effective_df, _MAX_CHANGES_PER_BATCH, "setting changes in one batch"
        )

        settings_by_start = {start_time: DEFAULTS} | {
            from_epoch_micros(row["start"]): Settings.from_mapping(row.asDict())
            for row in changes
        }
        starts = sorted(settings_by_start)
        ends = [next_start - timedelta(microseconds=1) for next_start in starts[1:]] + [
            end_time
        ]
        return [
            SettingsPeriod(start, end, settings_by_start[start])
            for start, end in zip(starts, ends)
        ]
