"""Jobs that run the streaming service on typed events replayed from ``object_events``."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, when

from lull.analysis.burst_end import BurstEndModel, EarlyEmission, label_arrivals
from lull.functions.instants import SECOND, micros_between, to_micros
from lull.operators.bursts import ARRIVAL_TIME, RECORD_COLUMNS
from lull.operators.timers import WARNING_COUNTS, add_record_numbers
from lull.queries.common import (
    TRAINING_CUTOFF,
    STOP_TIME,
    Workspace,
    read_pushed_events,
)
from lull.settings import DEFAULT_INTERVAL, Settings
from lull.sources.replay import Replay
from lull.sources.tables import read_table
from lull.streaming.batches import process_available, running, start_batches
from lull.streaming.monitors import HourlyMetrics, NeverIdleAlerts
from lull.streaming.reload import SettingChanges
from lull.streaming.service import RECORD_SCHEMA, ConflationService
from lull.streaming.wall_clock import WallClockRunner

log = logging.getLogger(__name__)

_NUMBERED_RECORD_COLUMNS = ("id", "record_no", *RECORD_COLUMNS[1:], "emit_reason")
_NO_LIMIT_SETTINGS = Settings(max_events_per_id=None)


def live_push_conflation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Push all events through the service and return the emitted records."""
    workspace = Workspace(spark, "live-push")
    records_table = workspace.table("records")
    service = ConflationService(spark, workspace.path("service"), records_table.append)
    _run_service(service, _create_replay(spark, sf_dir))
    service.expire()
    log.info("Service finished: %s", service.stats())
    return add_record_numbers(records_table.read()).select(
        *_NUMBERED_RECORD_COLUMNS, *WARNING_COUNTS
    )


def shutdown_and_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shut the service down gracefully at ``STOP_TIME``, then restart it on the remaining events."""
    workspace = Workspace(spark, "shutdown")
    records_table = workspace.table("records")
    replay = _create_replay(spark, sf_dir, STOP_TIME)

    def create_service(run_no: int) -> ConflationService:
        def emit(batch_df: DataFrame, label: str) -> None:
            records_table.append(batch_df.withColumn("run_no", lit(run_no)), label)

        return ConflationService(spark, workspace.path("service"), emit)

    initial_service = create_service(1)
    with running(initial_service.start(replay.stream())) as query:
        replay.play(query.processAllAvailable, until=STOP_TIME)
        initial_service.shutdown(query, STOP_TIME)
    restarted_service = create_service(2)
    _run_service(restarted_service, replay)
    restarted_service.expire()
    return add_record_numbers(records_table.read(), ["run_no", "id"]).select(
        "run_no", *_NUMBERED_RECORD_COLUMNS
    )


def crash_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate a crash at ``STOP_TIME`` with groups pending, then recover in a new service."""
    workspace = Workspace(spark, "recovery")
    records_table = workspace.table("records")
    replay = _create_replay(spark, sf_dir, STOP_TIME)
    _run_service(
        ConflationService(spark, workspace.path("service"), records_table.append),
        replay,
        until=STOP_TIME,
    )

    recovered_service = ConflationService(
        spark, workspace.path("service"), records_table.append
    )
    _run_service(recovered_service, replay)
    recovered_service.expire()
    spans_restart = (col("opened_at") <= STOP_TIME) & (col("last_at") > STOP_TIME)
    return add_record_numbers(records_table.read()).select(
        *_NUMBERED_RECORD_COLUMNS, spans_restart.alias("spans_restart")
    )


def stream_setting_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the service, hot-reloading its interval and event limit from ``setting_changes``."""
    workspace = Workspace(spark, "reload")
    records_table = workspace.table("records")
    setting_changes = SettingChanges(
        lambda: read_table(spark, sf_dir, "setting_changes")
    )
    service = ConflationService(
        spark, workspace.path("service"), records_table.append, setting_changes
    )
    _run_service(service, _create_replay(spark, sf_dir))
    service.expire()
    return add_record_numbers(records_table.read()).select(*_NUMBERED_RECORD_COLUMNS)


def stream_hourly_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the service, restarting it after each replayed batch, and return its hourly metrics."""
    workspace = Workspace(spark, "metrics")
    metrics = HourlyMetrics(workspace.table("metrics"))
    service = ConflationService(
        spark,
        workspace.path("service"),
        metrics.count_records,
        _NO_LIMIT_SETTINGS,
        metrics.count_arrivals,
    )
    replay = _create_replay(spark, sf_dir)
    replay.play(
        lambda: process_available(replay.stream(), service.checkpoint, service.push)
    )
    service.expire()
    return metrics.read()


def stream_never_idle_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the service and return alerts for ids that keep resetting their idle timer."""
    workspace = Workspace(spark, "never-idle")
    records_table = workspace.table("records")
    alerts_table = workspace.table("alerts", NeverIdleAlerts.SCHEMA)
    service = ConflationService(
        spark,
        workspace.path("service"),
        records_table.append,
        _NO_LIMIT_SETTINGS,
        NeverIdleAlerts(alerts_table),
    )
    _run_service(service, _create_replay(spark, sf_dir))
    return alerts_table.read()


def stream_wall_clock_timers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the service with 0.1-second wall-clock timers and aggregate the records by id.

    Record boundaries depend on timing, but the event totals are deterministic.
    """
    workspace = Workspace(spark, "wall-clock")
    records_table = workspace.table("records", RECORD_SCHEMA)
    replay = _create_replay(spark, sf_dir)
    settings = Settings(conflation_interval=0.1)
    service = ConflationService(
        spark, workspace.path("service"), records_table.append, settings
    )
    runner = WallClockRunner(service)
    with running(runner.start(replay.stream(), tick=0.1)):
        replay.play(runner.catch_up)
        runner.await_idle()

    grouped_by_id = records_table.read().groupBy("id")
    return grouped_by_id.agg(
        min_by("first_event_timestamp", "emit_order").alias("first_event_timestamp"),
        max_by("last_event_timestamp", "emit_order").alias("last_event_timestamp"),
        F.sum("total_events").alias("total_events"),
        max_by("final_payload", "emit_order").alias("final_payload"),
        count("*").alias("records"),
    )


def predictive_conflation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the service with a learned policy that emits a record once its burst has probably ended.

    The policy is trained on arrivals before ``TRAINING_CUTOFF`` and applies from then on. Records
    emitted early have ``emit_reason`` set to ``predicted``, and ``seconds_saved`` holds the latency
    reduction. A false positive splits a burst in two but loses no events.
    """
    training_df = read_pushed_events(spark, sf_dir).filter(
        col(ARRIVAL_TIME) < TRAINING_CUTOFF
    )
    model = BurstEndModel.fit(label_arrivals(training_df), TRAINING_CUTOFF)
    policy = EarlyEmission(model, active_from=TRAINING_CUTOFF)

    workspace = Workspace(spark, "predictive")
    records_table = workspace.table("records")
    replay = _create_replay(spark, sf_dir)
    service = ConflationService(spark, workspace.path("service"), records_table.append)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        service.push(policy(batch_df), label)

    with running(
        start_batches(replay.stream(), service.checkpoint, process_batch)
    ) as query:
        replay.play(query.processAllAvailable)
    service.expire()

    micros_saved = to_micros(DEFAULT_INTERVAL) - micros_between(
        "last_at", "conflation_timestamp"
    )
    is_early = (col("emit_reason") == "idle") & (micros_saved > 0)
    return add_record_numbers(records_table.read()).select(
        *_NUMBERED_RECORD_COLUMNS[:-1],
        when(is_early, "predicted").otherwise(col("emit_reason")).alias("emit_reason"),
        when(is_early, micros_saved / SECOND).otherwise(0.0).alias("seconds_saved"),
    )


def _create_replay(spark: SparkSession, sf_dir: str, *stop_times: datetime) -> Replay:
    return Replay(read_table(spark, sf_dir, "object_events"), ARRIVAL_TIME, stop_times)


def _run_service(
    service: ConflationService, replay: Replay, until: datetime | None = None
) -> None:
    with running(service.start(replay.stream())) as query:
        replay.play(query.processAllAvailable, until)
