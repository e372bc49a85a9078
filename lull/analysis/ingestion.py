"""Data quality reports on raw input: validation failures, bad files and id normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, sha2, struct, when

from lull.functions.columns import with_columns_once
from lull.functions.instants import HOUR, floor_to, utc_date
from lull.operators.timeline import Timeline, min_before
from lull.operators.validation import VALID, validate_text
from lull.session import materialize, limit_arrow_batch_size
from lull.sources.files import explode_file_elements


def count_outcomes_per_day(validation_results: DataFrame) -> DataFrame:
    """Count messages by UTC receipt date and outcome, with their share of the daily total."""
    day_total = F.sum("messages").over(Window.partitionBy("received_day"))
    return (
        validation_results.groupBy(
            utc_date("received_at").alias("received_day"), "outcome"
        )
        .agg(
            count("*").alias("messages"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .select(
            "received_day",
            "outcome",
            "messages",
            (col("messages") / day_total).alias("share"),
            "first_received_at",
            "last_received_at",
        )
    )


def count_failures_per_hour(
    events: DataFrame, dead_letters: DataFrame, alert_percent: int = 20
) -> DataFrame:
    """Count stored events and dead letters per hour; flag failure rates above ``alert_percent``."""
    outcomes = events.select("arrived_at", lit(VALID).alias("outcome")).union(
        dead_letters.select("failed_at", "outcome")
    )
    is_failure = col("outcome") != VALID
    message_count = col("count")
    failure_count = F.sum(when(is_failure, message_count).otherwise(0))
    return (
        outcomes.groupBy(floor_to("arrived_at", HOUR).alias("hour_start"), "outcome")
        .count()
        .groupBy("hour_start")
        .agg(
            (F.sum(message_count) - failure_count).alias("successful"),
            failure_count.alias("failed"),
            F.min(when(is_failure, struct(-message_count, "outcome")))["outcome"].alias(
                "top_error"
            ),
            (failure_count * 100 > F.sum(message_count) * alert_percent).alias("alert"),
        )
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's status and record counts; ``copy_of`` is a duplicate's earliest upload."""
    hashed_files = with_columns_once(files, digest=sha2("file_text", 256))
    file_stats = (
        validate_text(explode_file_elements(hashed_files), "element")
        .groupBy("file_id", "landed_at", "status", "digest")
        .agg(
            count("id").alias("successful"),
            (count("pos") - count("id")).alias("failed"),
            count_distinct("id").alias("unique_ids"),
            F.min("event_ts").alias("earliest_event"),
            F.max("event_ts").alias("latest_event"),
        )
    )
    with limit_arrow_batch_size(files.sparkSession):
        materialized_stats = materialize(file_stats)
    uploads = Timeline.of(materialized_stats, ["digest"], ["landed_at", "file_id"])
    has_elements = col("successful") + col("failed") > 0
    return (
        uploads.scan(original=min_before(struct("landed_at", "file_id")))
        .withColumn("copy_of", when(has_elements, col("original.file_id")))
        .drop("landed_at", "digest", "original")
    )


def find_id_variants(validation_results: DataFrame) -> DataFrame:
    """Return ids with multiple raw representations in valid messages, such as padded or numeric."""
    is_string = col("id_is_string")
    was_padded = col("raw_id") != col("id")
    message_count = col("count")
    return (
        validation_results.filter(col("outcome") == VALID)
        .groupBy("id", "raw_id", "id_is_string")
        .count()
        .groupBy("id")
        .agg(
            count("*").alias("spellings"),
            F.sum(message_count).alias("messages"),
            F.sum(when(was_padded, message_count).otherwise(0)).alias(
                "padded_messages"
            ),
            F.sum(when(is_string, 0).otherwise(message_count)).alias(
                "non_string_messages"
            ),
        )
        .filter(col("spellings") > 1)
    )
