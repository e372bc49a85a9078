import json
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from lull import EnvelopeFolder, ItemTable, Settings, Table, conflate, conflate_capped
from lull.folders import Folder, encode_path_segment
from lull.operators.items import decode_envelopes, flatten_envelopes, to_envelopes
from lull.plans.log_upkeep import compact_envelope_log
from lull.session import create_small_dataframe
from lull.sinks.emitters import LogEmitter, RetryingEmitter, RetryableError
from lull.sinks.keyed import KeyedTable
from lull.sinks.output import OutputFolder
from lull.sources.envelopes import read_envelope_files
from tests.support import at, make_events_df, collect_tuples

PUT_ITEM_REQUEST = {
    "operation": "put_item",
    "table_name": "conflated_events",
    "item": {
        "id": {"S": "a"},
        "first_event_timestamp": {"S": "2025-01-01T14:23:05+00:00"},
        "last_event_timestamp": {"S": "2025-01-01T14:23:15.250000+00:00"},
        "event_count": {"N": "2"},
        "final_payload": {"S": "p1"},
        "conflation_timestamp": {"S": "2025-01-01T14:23:45.250000+00:00"},
    },
    "timestamp": "2025-01-01T14:23:50",
}


def create_id_value_df(spark, **values):
    return create_small_dataframe(spark, list(values.items()), "id string, value int")


def test_append_is_idempotent_per_label(spark, tmp_path):
    assert (
        Table(spark, str(tmp_path)).append(create_id_value_df(spark, a=1), "first") == 1
    )
    reopened = Table(spark, str(tmp_path))
    assert reopened.append(create_id_value_df(spark, a=1), "first") == 0
    assert reopened.append(create_id_value_df(spark, b=2), "second") == 1
    assert collect_tuples(reopened.read()) == [("a", 1), ("b", 2)]


def test_failed_write_is_not_committed_and_can_be_retried(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).filter(assert_true(col("id") < 8).isNull()), "batch"
        )
    assert collect_tuples(table.read()) == [(0,)]
    table.replace(spark.range(5, 7), "batch")
    assert collect_tuples(table.read()) == [(5,), (6,)]


def test_replace_deletes_only_batches_from_current_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    Table(spark, str(tmp_path)).append(spark.range(1), "earlier")
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2), "own")
    table.replace(spark.range(3), "newest")
    assert {path.name for path in tmp_path.iterdir()} == {
        "notes.txt",
        "batch=newest",
        "_replaced",
    }
    assert [path.stem for path in (tmp_path / "_replaced").iterdir()] == [
        "batch=earlier"
    ]
    assert table.read().count() == 3


def test_append_does_not_list_existing_batches(spark, tmp_path, monkeypatch):
    sink = EnvelopeFolder(spark, str(tmp_path))
    monkeypatch.delattr(Folder, "names")
    monkeypatch.delattr(Folder, "matches_anything")
    for label in ("first", "second", "first"):
        sink(conflate(make_events_df(spark, ("a", 0))), label)
    assert sink.records_written == 2


def test_untrusted_names_cannot_cause_path_traversal(spark, tmp_path):
    names = ["", ".", "..", "../x", "_hidden", "%", "%2E", "a/b", "a%2Fb"]
    segments = [encode_path_segment(name) for name in names]
    assert len(set(segments)) == len(names)
    assert not any("/" in segment or segment[0] in "._" for segment in segments)
    with pytest.raises(ValueError):
        Table(spark, str(tmp_path)).append(spark.range(1), "../x")


def test_table_path_is_not_treated_as_glob(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/run[1] {{a,b}}")
    table.append(spark.range(2))
    assert table.read().count() == 2


def test_keyed_table_keeps_latest_upsert_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), compact_after=3)
    table.put(create_id_value_df(spark, a=1, b=1, c=1))
    table.put(create_id_value_df(spark, a=2, b=None), deleted=col("value").isNull())
    table.put(create_id_value_df(spark, c=None))
    assert collect_tuples(KeyedTable(spark, str(tmp_path)).read()) == [
        ("a", 2),
        ("c", None),
    ]

    table.put(create_id_value_df(spark, b=4), "compacts")
    assert table.put(create_id_value_df(spark, b=5), "compacts") == 0
    assert collect_tuples(
        table.read(matching=create_id_value_df(spark, b=0, z=0).select("id"))
    ) == [("b", 4)]
    stored_df = spark.read.parquet(str(tmp_path)).drop("bucket")
    assert collect_tuples(stored_df) == [("a", 2), ("b", 4), ("c", None)]


def test_lookups_and_compaction_prune_partitions(spark, tmp_path, capsys):
    seeded_table = KeyedTable(spark, str(tmp_path), buckets=4)
    seeded_table.put(create_id_value_df(spark, **{f"k{n}": n for n in range(100)}))
    seeded_table.compact()
    files_before = set(tmp_path.glob("bucket=*/part-*"))

    table = KeyedTable(spark, str(tmp_path))
    table.put(create_id_value_df(spark, k7=-1))
    table.compact()
    assert (
        len(files_before) == 4
        and len(files_before - set(tmp_path.glob("bucket=*/part-*"))) == 1
    )
    matched_df = table.read(matching=create_id_value_df(spark, k7=0))
    matched_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        re.search(r"PartitionFilters: \[.*bucket#\d+ = \d", plan)
        and "EqualTo(id,k7)" in plan
    )
    assert collect_tuples(matched_df) == [("k7", -1)]


@pytest.mark.parametrize("moves_before_crash", range(1, 5))
def test_interrupted_compaction_recovers_without_data_loss(
    spark, tmp_path, monkeypatch, moves_before_crash
):
    table = KeyedTable(spark, str(tmp_path), buckets=2)
    table.put(create_id_value_df(spark, a=1, b=1, c=1, d=1))
    table.compact()
    table.put(create_id_value_df(spark, a=2, b=2, c=2, d=2))
    table.put(
        create_id_value_df(spark, a=3, b=None, c=None, d=None),
        "last",
        deleted=col("value").isNull(),
    )
    original_retire = OutputFolder.retire
    retired_names = []

    def retire_then_crash(folder, name):
        retired_names.extend([name] * folder.exists(name))
        original_retire(folder, name)
        if len(retired_names) == moves_before_crash:
            raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(OutputFolder, "retire", retire_then_crash)
        table.compact()
    reopened = KeyedTable(spark, str(tmp_path))
    assert reopened.put(create_id_value_df(spark, a=4), "last") == 0
    reopened.compact()
    assert collect_tuples(spark.read.parquet(str(tmp_path)).drop("bucket")) == [
        ("a", 3)
    ]


def test_envelopes_have_typed_attributes(spark):
    envelopes_df = to_envelopes(
        conflate(make_events_df(spark, ("a", 5), ("a", 15.25))), now=at(50)
    )
    assert [row.asDict(recursive=True) for row in envelopes_df.collect()] == [
        PUT_ITEM_REQUEST
    ]


def test_reads_envelopes_from_json_array_file(spark, tmp_path):
    (tmp_path / "output.json").write_text(json.dumps([PUT_ITEM_REQUEST], indent=2))
    entries_df = decode_envelopes(
        read_envelope_files(spark, str(tmp_path / "output.json"))
    )
    assert collect_tuples(
        entries_df, "id", "last_event_timestamp", "event_count", "sound"
    ) == [("a", at(15.25), 2, True)]


@pytest.mark.parametrize(("overwrite", "kept"), [(False, "abc"), (True, "bc")])
def test_overwrite_applies_once_per_run(spark, tmp_path, overwrite, kept):
    EnvelopeFolder(spark, str(tmp_path))(conflate(make_events_df(spark, ("a", 0))))
    sink = EnvelopeFolder(spark, str(tmp_path), overwrite=overwrite)
    sink(conflate(make_events_df(spark, ("b", 0))))
    sink(conflate(make_events_df(spark, ("c", 0))))
    assert sink.records_written == 2
    reopened = EnvelopeFolder(spark, str(tmp_path)).table
    for envelopes_df in (reopened.read(), spark.read.json(str(tmp_path))):
        assert collect_tuples(flatten_envelopes(envelopes_df), "id") == [
            (key,) for key in kept
        ]


def test_log_compaction_uses_write_order_not_timestamps(spark, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out/earlier.json").write_text(
        json.dumps([PUT_ITEM_REQUEST, {"made-up": "damage"}])
    )
    for label, events in (("z", [("a", 900), ("a", 500)]), ("y", [("a", 100)])):
        EnvelopeFolder(spark, f"{tmp_path}/out")(
            conflate(make_events_df(spark, *events)), label
        )
    snapshot = Table(spark, f"{tmp_path}/current")
    quarantine = Table(spark, f"{tmp_path}/damaged")
    puts_df = compact_envelope_log(
        EnvelopeFolder(spark, f"{tmp_path}/out").read_log(), snapshot, quarantine
    )
    assert collect_tuples(puts_df, "put_no", "run_no", "first_event_timestamp") == [
        *((1, 0, at(5)), (2, 1, at(500)), (3, 1, at(900)), (4, 2, at(100)))
    ]
    assert collect_tuples(
        spark.read.parquet(snapshot.folder.path), "last_event_timestamp"
    ) == [(at(100),)]
    assert quarantine.read().count() == 1


def test_item_table_keeps_last_record_on_timestamp_tie(spark, tmp_path):
    sink = ItemTable(spark, str(tmp_path))
    records_df = conflate_capped(
        make_events_df(spark, *[("a", 0)] * 4), Settings(max_events_per_id=1)
    )
    sink(records_df.filter(col("emit_reason") == "cap"))
    timestamp = "2025-01-01T14:23:00+00:00"
    assert collect_tuples(sink.table.read()) == [("a", timestamp, "1", timestamp, "p2")]


def test_log_emitter_writes_one_line_per_record(spark, tmp_path):
    sink = LogEmitter(spark, str(tmp_path))
    sink(conflate(make_events_df(spark, ("two\nlines", 0), ("b", 0))))
    assert sink.table.read().count() == 2


@pytest.mark.parametrize(("failures", "gives_up"), [(2, False), (3, True)])
def test_transient_failures_are_retried_up_to_max_attempts(
    spark, tmp_path, failures, gives_up
):
    attempted_labels = []

    def flaky_sink(records, label):
        attempted_labels.append(label)
        if len(attempted_labels) <= failures:
            raise RetryableError("busy")
        return records.filter("value IS NULL")

    dead_letters = Table(spark, str(tmp_path))
    emitter = RetryingEmitter(flaky_sink, dead_letters, attempts=3, backoff=0)
    if gives_up:
        with pytest.raises(RetryableError):
            emitter(create_id_value_df(spark, a=1, b=None), "batch")
    else:
        emitter(create_id_value_df(spark, a=1, b=None), "batch")
        assert collect_tuples(dead_letters.read()) == [("b", None)]
    assert attempted_labels == ["batch"] * 3
