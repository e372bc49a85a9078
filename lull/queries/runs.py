"""End-to-end batch runs from event files to the downstream sinks."""

from __future__ import annotations

from dataclasses import astuple, fields

from pyspark.sql import DataFrame, SparkSession

from lull.operators.items import ATTRIBUTE_TYPES, flatten_envelopes
from lull.plans.config import RunConfig
from lull.plans.file_runs import QuarantineTables, RunReport, run_configs, run_each_file
from lull.queries.common import (
    MAX_CONFIGS,
    Workspace,
    load_logged_envelopes,
    load_stored_items,
)
from lull.session import collect_bounded, create_small_dataframe
from lull.sinks.emitters import EnvelopeFolder, ItemTable
from lull.sources.tables import read_table

_RUN_ORDER = ("landed_at", "file_id")


def file_run_to_put_item_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process each file, append its envelopes to existing output and return the new envelopes."""
    workspace = Workspace(spark, "files-to-envelopes")
    lineage_cols = ("file_id", "record_no", "final_pos")
    sink = EnvelopeFolder(
        spark, workspace.path("envelopes"), runs=_RUN_ORDER, extra=lineage_cols
    )
    load_logged_envelopes(spark, sf_dir, sink.table, *lineage_cols)
    files = read_table(spark, sf_dir, "input_files")
    run_each_file(
        files, sink, QuarantineTables(spark, workspace.path("rejects")), label="files"
    )

    _, *attributes = ATTRIBUTE_TYPES
    return flatten_envelopes(sink.table.read("files")).select(
        "file_id",
        "id",
        "record_no",
        "operation",
        "table_name",
        *attributes,
        "final_pos",
    )


def file_run_to_keyed_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process files in arrival order, upsert into a copy of the keyed table and return its rows."""
    workspace = Workspace(spark, "files-to-items")
    lineage_cols = ("file_id", "final_pos")
    sink = ItemTable(
        spark, workspace.path("items"), runs=_RUN_ORDER, extra=lineage_cols
    )
    load_stored_items(spark, sf_dir, sink.table, *lineage_cols)
    files = read_table(spark, sf_dir, "input_files")
    run_each_file(files, sink, QuarantineTables(spark, workspace.path("rejects")))
    return sink.table.read()


def configured_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run each named configuration end to end and report its statistics."""
    rows = collect_bounded(
        read_table(spark, sf_dir, "run_configs"), MAX_CONFIGS, "configurations"
    )
    configs = {row["config_name"]: RunConfig.from_mapping(row.asDict()) for row in rows}
    output_dir = Workspace(spark, "configured-runs").path("runs")
    reports = run_configs(configs, read_table(spark, sf_dir, "input_files"), output_dir)

    counters_ddl = ", ".join(f"{field.name} bigint" for field in fields(RunReport))
    results = [
        (name, configs[name].sink, *astuple(report)) for name, report in reports.items()
    ]
    report_df = create_small_dataframe(
        spark, results, f"config_name string, sink string, {counters_ddl}"
    )
    return report_df.drop("rejected_files")
