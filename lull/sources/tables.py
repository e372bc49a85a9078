"""Read a deployment's Parquet tables by name, using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lull.operators.items import ITEM_TYPE

EVENT_SCHEMA = (
    "seq bigint, id string, event_ts timestamp, arrived_at timestamp, payload string"
)
MESSAGE_SCHEMA = "msg_no bigint, received_at timestamp, body string"

SCHEMAS = {
    "object_events": EVENT_SCHEMA,
    "feed_messages": MESSAGE_SCHEMA,
    "input_files": "file_id bigint, file_path string, landed_at timestamp, file_text string",
    "put_item_log": (
        f"entry_no bigint, operation string, table_name string, item {ITEM_TYPE.lower()}, "
        "written_local string"
    ),
    "stored_items": (
        "id string, last_event_timestamp string, total_events string, "
        "conflation_timestamp string, payload string"
    ),
    "pending_state": (
        "state_no bigint, id string, node_name string, saved_at timestamp, "
        "first_event_timestamp timestamp, last_event_timestamp timestamp, event_count bigint, "
        "payload string, timer_due timestamp"
    ),
    "run_configs": (
        "config_name string, input_file string, conflation_interval double, "
        "max_events_per_id bigint, clock_skew_tolerance double, sink_type string, "
        "sink_target string"
    ),
    "setting_changes": (
        "revision bigint, changed_at timestamp, conflation_interval double, "
        "max_events_per_id bigint"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, inferring the schema if none is declared."""
    df = spark.read.load(
        f"{data_dir}/{table_name}.parquet", "parquet", SCHEMAS.get(table_name)
    )
    if table_name != "put_item_log":
        return df
    # Attribute type tags are lowercase in the Parquet table but uppercase in envelopes.
    return df.withColumn("item", df["item"].cast(ITEM_TYPE))
