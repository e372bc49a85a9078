"""Validate and deduplicate message streams (``received_at``, ``body`` and optional ``msg_no``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    sha2,
    timestamp_micros,
    unhex,
    unix_micros,
    zeroifnull,
)

from lull.operators.bursts import ARRIVAL_TIME, to_singleton_groups, merge_nearby
from lull.operators.validation import validate_text
from lull.session import spread
from lull.sinks.journal import CommitLog
from lull.sinks.quarantine import quarantined
from lull.sinks.table import Table
from lull.streaming.batches import BatchHandler

log = logging.getLogger(__name__)

DEFAULT_REDELIVERY_WINDOW = 300.0
_EVENT_COLUMN_MAPPING = {"msg_no": "seq", "received_at": ARRIVAL_TIME}
_BURST_SCHEMA = (
    "digest binary, id string, opened_at timestamp, first_seq bigint, "
    "first_event_timestamp timestamp, last_at timestamp, final_payload string, "
    "seen_before boolean, conflation_timestamp timestamp"
)


class RedeliveryFilter:
    """Drops a message if the same body was received at most ``window`` seconds earlier.

    Dropped duplicates also extend the window, so messages are sessionized into bursts by body, just
    as events are by id. The first message of each burst is kept, and the state for a body expires
    when its window ends.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_path: str,
        window: float = DEFAULT_REDELIVERY_WINDOW,
    ) -> None:
        self._bursts = CommitLog(spark, state_path, _BURST_SCHEMA)
        self._window = window

    @property
    def dropped(self) -> int:
        """The total number of redeliveries dropped, across restarts."""
        return self._bursts.note.get("dropped", 0)

    def __call__(self, events: DataFrame, label: str) -> DataFrame:
        """Deduplicate ``events``, which must include the ``digest`` of each message body."""
        if label != self._bursts.note.get("label"):
            self._record(events, label)
        return (
            self._bursts.read()
            .filter(~col("seen_before"))
            .select(
                col("first_seq").alias("seq"),
                "id",
                col("first_event_timestamp").alias("event_ts"),
                col("opened_at").alias(ARRIVAL_TIME),
                col("final_payload").alias("payload"),
            )
        )

    def _record(self, events: DataFrame, label: str) -> None:
        groups_df = to_singleton_groups(events, ARRIVAL_TIME).withColumn(
            "seen_before", lit(False)
        )
        if self._bursts.tables:
            groups_df = groups_df.unionByName(
                self._remembered(), allowMissingColumns=True
            )
        bursts_df = merge_nearby(
            groups_df, self._window, ["digest", "id"], {"seen_before": F.max}
        )
        observation = Observation()
        dropped_count = zeroifnull(F.sum("total_events")) - count_if(
            ~col("seen_before")
        )
        latest_arrival = F.max(unix_micros("last_at"))
        observed_df = bursts_df.observe(
            observation, dropped_count.alias("dropped"), latest_arrival.alias("clock")
        )
        table, _ = self._bursts.write(observed_df)
        self._bursts.commit(
            [table],
            label=label,
            dropped=self.dropped + observation.get["dropped"],
            clock=observation.get["clock"],
        )
        log.info("Dropped %d redeliveries so far", self.dropped)

    def _remembered(self) -> DataFrame:
        bursts_df = self._bursts.read()
        # If the state was saved without a clock, retain all of its entries for one more batch.
        expiry_cutoff = timestamp_micros(
            lit(self._bursts.note.get("clock", 0)).cast("long")
        )
        return bursts_df.filter(col("conflation_timestamp") >= expiry_cutoff).select(
            "digest",
            "id",
            "opened_at",
            "last_at",
            lit(0).alias("total_events"),
            lit(True).alias("seen_before"),
        )


def make_validating_handler(
    consumer: BatchHandler,
    quarantine: Table,
    redelivery_filter: RedeliveryFilter | None = None,
) -> BatchHandler:
    """Build a batch handler that sends valid events to ``consumer`` and rejects to ``quarantine``.

    The consumer can be a service's ``push`` or a table's ``append``. It receives events with
    ``msg_no`` renamed to ``seq`` and ``received_at`` to ``arrived_at``. If ``msg_no`` is absent,
    messages are numbered in read order within each batch.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if "msg_no" not in batch_df.columns:
            batch_df = batch_df.withColumn("msg_no", monotonically_increasing_id())
        validated_df = validate_text(spread(batch_df))
        if redelivery_filter is not None:
            validated_df = validated_df.withColumn("digest", unhex(sha2("body", 256)))
        with quarantined(
            validated_df.drop("body"), quarantine, label, col("received_at")
        ) as result:
            events = result.events.withColumnsRenamed(_EVENT_COLUMN_MAPPING)
            consumer(
                (
                    events
                    if redelivery_filter is None
                    else redelivery_filter(events, label)
                ),
                label,
            )

    return process_batch
