"""Processing-time (wall-clock) idle timers."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from lull.streaming.batches import BatchHandler, start_batches
from lull.streaming.service import ConflationService

_POLL_SECONDS = 0.02


class WallClockRunner:
    """Runs a service with timers based on processing time instead of ``arrived_at``.

    A heartbeat source triggers micro-batches at a fixed interval, so timers fire even when no
    events arrive. ``arrived_at`` and ``seq`` are used only to order events.
    """

    def __init__(self, service: ConflationService) -> None:
        self._service = service
        self._query: StreamingQuery | None = None
        self._is_idle = False
        self._batches = 0
        self._last_quiet_batch = 0

    def start(
        self, stream: DataFrame, handler: BatchHandler | None = None, tick: float = 1.0
    ) -> StreamingQuery:
        """Start a query that polls ``stream`` and fires due timers every ``tick`` seconds.

        Batches are passed to :meth:`push`, or to a ``handler`` that preprocesses them and calls it.
        """
        ticks = stream.sparkSession.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        heartbeat = ticks.select(lit(True).alias("is_tick"))
        self._service.flush()
        self._query = start_batches(
            stream.unionByName(heartbeat, allowMissingColumns=True),
            self._service.checkpoint,
            lambda batch, label: self._on_tick(batch, label, handler or self.push),
            processingTime=f"{round(tick * 1000)} milliseconds",
        )
        return self._query

    def push(self, events: DataFrame, label: str) -> None:
        """Push typed events to the service with the current time as their arrival time."""
        self._service.push(events, label, at=datetime.now(UTC))

    def catch_up(self) -> None:
        """Block until all currently available input has been processed."""
        # The in-flight batch may have polled the source before this call, so wait for a later one.
        in_flight_batch = self._batches + 1
        self._wait_until(lambda: self._last_quiet_batch > in_flight_batch)

    def await_idle(self) -> None:
        """Block until the available input has been processed and no timer is active."""
        self.catch_up()
        self._wait_until(lambda: self._is_idle)

    def _wait_until(self, condition: Callable[[], bool]) -> None:
        while not condition():
            if self._query.awaitTermination(_POLL_SECONDS):
                raise RuntimeError(
                    "The stream was stopped while it was being waited for"
                )

    def _on_tick(self, batch: DataFrame, label: str, handler: BatchHandler) -> None:
        input_rows = batch.filter(col("is_tick").isNull()).drop("is_tick")
        is_empty = input_rows.isEmpty()
        now = datetime.now(UTC)
        if not is_empty:
            handler(input_rows, label)
        self._service.expire(now)
        self._is_idle = self._service.is_idle()
        self._batches += 1
        if is_empty:
            self._last_quiet_batch = self._batches
