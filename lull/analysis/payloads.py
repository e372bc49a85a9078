"""Profile schemaless payloads and measure how often conflation drops their fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    map_keys,
    struct,
)

from lull.functions.json_values import with_member_types
from lull.operators.bursts import burst_number, time_cell
from lull.settings import DEFAULT_INTERVAL


def profile_fields(events: DataFrame) -> DataFrame:
    """Return occurrences, distinct ids and first/last seen times per top-level field and type."""
    fields = with_member_types(events, "members", col("payload")).select(
        "id", "arrived_at", explode("members").alias("field_name", "json_type")
    )
    non_null_type_count = count_if(col("json_type") != "null").over(
        Window.partitionBy("field_name")
    )
    return (
        fields.groupBy("field_name", "json_type")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("id").alias("unique_ids"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .withColumn("mixed_types", non_null_type_count > 1)
    )


def count_dropped_fields(
    events: DataFrame, interval: float = DEFAULT_INTERVAL
) -> DataFrame:
    """For each field, count event-time bursts containing it and those whose final payload lacks it.

    Fields are pre-aggregated by id and time bucket before the join to bursts, so a hot key
    contributes only one row per field per interval.
    """
    bucketed = events.withColumn("cell", time_cell("event_ts", interval))
    latest_event = F.max(struct("event_ts", "seq"))
    burst_end = F.max("newest").over(Window.partitionBy("id", "burst"))
    bursts = (
        bucketed.groupBy("id", "cell")
        .agg(F.min("event_ts").alias("opened_at"), latest_event.alias("newest"))
        .withColumn("last_at", col("newest.event_ts"))
        .withColumn("burst", burst_number(interval))
        .select("id", "cell", burst_end.alias("burst_end"))
    )
    field_occurrences = (
        with_member_types(bucketed, "members", col("payload"))
        .withColumn("field_name", explode(map_keys("members")))
        .groupBy("id", "cell", "field_name")
        .agg(latest_event.alias("last_seen"))
    )
    dropped_count = count_if(col("last_seen") < col("burst_end"))
    return (
        field_occurrences.join(bursts, ["id", "cell"])
        .groupBy("id", "burst_end", "field_name")
        .agg(F.max("last_seen").alias("last_seen"))
        .groupBy("field_name")
        .agg(
            count("*").alias("records_with_field"),
            dropped_count.alias("records_lost"),
            (dropped_count / count("*")).alias("lost_share"),
        )
    )
