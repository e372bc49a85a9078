"""Backfill the feed archive in batch, then stream new line-delimited event files."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from lull.operators.changes import RECORD_KEY
from lull.operators.validation import validate_text
from lull.plans.accounting import check_record_totals
from lull.settings import DEFAULT_INTERVAL
from lull.sinks.keyed import KeyedTable
from lull.sinks.quarantine import quarantined
from lull.sinks.table import Table
from lull.sources.files import add_message_numbers, read_event_lines, stream_event_lines
from lull.streaming.batches import start_batches
from lull.streaming.upserts import absorb_events

SIDES = ("archived_events", "streamed_events")


class FeedFollower:
    """Maintains one table of event-time records from archived and streamed event files.

    Late events are never dropped, and a burst can span files and the batch-to-stream cutover.
    Timestamp ties go to the later line, ordered by source (streamed after archived), then file
    name, then position in the file.

    Attributes:
        records: One row per burst, with an event count for each of the two :data:`SIDES`.
        dead_letters: Malformed lines, each with its ``file_path``.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, interval: float = DEFAULT_INTERVAL
    ) -> None:
        self.records = KeyedTable(spark, f"{output_dir}/records", RECORD_KEY)
        self.dead_letters = Table(spark, f"{output_dir}/dead_letters")
        self._spark = spark
        self._checkpoint = f"{output_dir}/progress"
        self._interval = interval

    def catch_up(self, archive_path: str) -> None:
        """Backfill records from the event files at ``archive_path``. Repeated calls are no-ops."""
        self._absorb(read_event_lines(self._spark, archive_path), "archive", side=0)

    def follow(
        self, input_dir: str, max_files: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start or resume streaming upserts from ``input_dir``, a directory outside the archive."""
        return start_batches(
            stream_event_lines(self._spark, input_dir, max_files),
            self._checkpoint,
            lambda batch_df, label: self._absorb(
                add_message_numbers(batch_df), label, side=1
            ),
            **trigger,
        )

    def finish(self, lines: int) -> None:
        """Compact the records and fail unless event and dead-letter counts sum to ``lines``."""
        self.records.compact()
        check_record_totals(
            self.records.read(), self.dead_letters.read().count(), lines
        )

    def _absorb(self, lines: DataFrame, label: str, side: int) -> None:
        seq = struct(lit(side).alias("side"), "msg_no").alias("seq")
        validated = validate_text(lines.select(seq, "msg_no.file_path", "body")).drop(
            "body"
        )
        counts = {
            name: lit(int(i == side)).cast("long") for i, name in enumerate(SIDES)
        }
        with quarantined(validated, self.dead_letters, label) as result:
            events = result.events.withColumns(counts)
            measures = dict.fromkeys(SIDES, F.sum)
            absorb_events(self.records, events, label, self._interval, measures)
