"""End-to-end streaming service that conflates raw messages using wall-clock idle timers."""

from __future__ import annotations

import logging
import threading
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from lull.plans.config import RunConfig
from lull.sinks.emitters import finish
from lull.sinks.table import Table
from lull.streaming.batches import running
from lull.streaming.feed import make_validating_handler
from lull.streaming.service import ConflationService, ServiceStats
from lull.streaming.wall_clock import WallClockRunner

log = logging.getLogger(__name__)


def serve(
    config: RunConfig,
    messages: DataFrame,
    output_dir: str,
    stop_event: threading.Event,
    tick_seconds: float = 1.0,
) -> ServiceStats:
    """Conflate a stream of messages into the configured sink until ``stop_event`` is set.

    On shutdown, the service finishes the current micro-batch and flushes all pending groups. After
    a crash, restarting with the same ``output_dir`` restores pending groups and timers.
    """
    spark = messages.sparkSession
    emitter = config.emitter(spark, output_dir)
    service = ConflationService(
        spark, f"{output_dir}/service", emitter, config.settings
    )
    runner = WallClockRunner(service)
    handler = make_validating_handler(
        runner.push, Table(spark, f"{output_dir}/dead_messages")
    )
    with running(runner.start(messages, handler, tick_seconds)) as query:
        while not stop_event.is_set() and not query.awaitTermination(tick_seconds):
            continue
    service.drain(datetime.now(UTC))
    finish(emitter)
    stats = service.stats()
    log.info("Service stopped: %s", stats)
    return stats
