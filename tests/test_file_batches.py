"""Test that JSON array files are sent to Python in small batches, however many a task reads."""

import json

import pytest
from pyspark.sql.functions import col, format_string, lit, repeat, when

from lull.analysis.ingestion import audit_files
from lull.plans.file_runs import QuarantineTables, run_each_file, run_combined_files
from lull.plans.ingestion import ingest
from lull.sinks.emitters import EnvelopeFolder, ItemTable
from lull.sinks.files import write_files
from lull.sinks.table import Table
from lull.sources.files import judged_elements, read_listed_files
from tests.support import at, collect_tuples

FILE_COUNT = 50
MAX_BATCH_BYTES = 2 << 20


def enforce_max_batch_size(df):
    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > MAX_BATCH_BYTES:
                raise ValueError(f"Python was handed {batch.nbytes} bytes at once")
            yield batch

    return df.mapInArrow(check_batch_sizes, df.schema)


@pytest.fixture
def files(spark, tmp_path):
    """Build one partition of 100 kB files, each with an event and a synthetic malformed element."""
    template = json.dumps(
        [{"id": "k%d", "timestamp": 1, "payload": {"pad": "%s"}}, "made-up"]
    )
    files_df = spark.range(0, FILE_COUNT, 1, 1).select(
        col("id").alias("file_id"),
        format_string("%s/inbox/%d.json", lit(str(tmp_path)), "id").alias("file_path"),
        lit(at(0)).alias("landed_at"),
        format_string(template, "id", repeat(lit("x"), 100_000)).alias("file_text"),
    )
    return enforce_max_batch_size(files_df)


def test_ingestion_uses_small_batches(spark, files, tmp_path):
    events_table, dead_letter_table = (
        Table(spark, f"{tmp_path}/{name}") for name in ("events", "letters")
    )
    assert ingest(judged_elements(files), events_table, dead_letter_table) == (
        FILE_COUNT,
        FILE_COUNT,
    )
    assert collect_tuples(events_table.read(), "file_id", "id") == [
        (i, f"k{i}") for i in range(FILE_COUNT)
    ]


def test_elements_keep_file_id_when_large_batch_is_split(spark):
    file_text = format_string('[%d,"%s"]', "id", repeat(lit("x"), 100_000))
    files_df = spark.range(0, FILE_COUNT, 1, 1).select(
        col("id").alias("file_id"),
        when(col("id") % 7 > 0, file_text).alias("file_text"),
    )
    actual = collect_tuples(
        judged_elements(files_df).filter("pos = 0"), "file_id", "event_data"
    )
    assert actual == [(i, str(i)) for i in range(FILE_COUNT) if i % 7]


def test_files_on_disk_are_written_and_processed_in_small_batches(
    spark, files, tmp_path
):
    reloaded_df = enforce_max_batch_size(read_listed_files(write_files(files)))
    sink = EnvelopeFolder(spark, f"{tmp_path}/envelopes")
    report = run_combined_files(
        reloaded_df, sink, QuarantineTables(spark, f"{tmp_path}/rejects")
    )
    assert (report.records_written, report.malformed_events) == (FILE_COUNT, FILE_COUNT)


def test_run_with_item_table_sink_uses_small_batches(spark, files, tmp_path):
    sink = ItemTable(spark, f"{tmp_path}/items", runs=("landed_at", "file_id"))
    run_each_file(files, sink, QuarantineTables(spark, f"{tmp_path}/rejects"))
    assert collect_tuples(sink.table.read(), "id") == sorted(
        (f"k{i}",) for i in range(FILE_COUNT)
    )


def test_audit_uses_small_batches(files):
    audit_rows = collect_tuples(
        audit_files(files), "file_id", "status", "successful", "failed", "copy_of"
    )
    assert audit_rows == [(i, "ok", 1, 1, None) for i in range(FILE_COUNT)]
