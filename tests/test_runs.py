"""Integration tests for batch jobs and the CLI, using files on disk."""

import json
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    format_string,
    spark_partition_id,
    substring_index,
)

from lull import (
    EnvelopeFolder,
    RunConfig,
    Settings,
    Table,
    read_event_files,
    read_event_lines,
    run,
)
from lull.cli import load_config, main
from lull.operators.changes import RECORD_KEY
from lull.operators.items import COMPACT_COLUMNS, flatten_envelopes
from lull.plans import rebuilds
from lull.plans.accounting import CountMismatchError
from lull.plans.daily import DailyConflation
from lull.plans.file_runs import QuarantineTables, RunReport, run_each_file
from lull.plans.follow import SIDES, FeedFollower
from lull.plans.ingestion import rebuild_dead_letters
from lull.plans.log_upkeep import merge_log_into_items
from lull.queries.common import (
    STOP_TIME,
    load_logged_envelopes,
    load_stored_items,
    read_pushed_events,
)
from lull.sinks.emitters import ItemTable
from lull.sinks.keyed import KeyedTable
from lull.sources.files import judged_elements
from lull.sources.tables import read_table
from tests.support import conf, make_events_df, collect_tuples


def make_event(key, second, **payload):
    return {
        "id": key,
        "timestamp": f"2025-01-01T14:23:{second:02d}Z",
        "payload": payload,
    }


def test_cli_runs_config_end_to_end(spark, tmp_path, capsys):
    events = [
        make_event("a", 15, n=3),
        make_event("a", 5, n=1),
        make_event("b", 7),
        make_event("a", 10, n=2),
        {},
    ]
    (tmp_path / "input.json").write_text(json.dumps(events, indent=2))
    config = {
        "conflation_interval": 0.1,
        "input_file": str(tmp_path / "input.json"),
        "downstream": {"type": "dynamodb_simulation", "output_file": "items"},
    }
    (tmp_path / "config.json").write_text(json.dumps(config))

    main(
        [
            "run",
            "--config",
            str(tmp_path / "config.json"),
            "--output",
            str(tmp_path / "out"),
        ]
    )

    assert RunReport(**json.loads(capsys.readouterr().out)) == RunReport(
        1, 4, 1, 2, 2, 0, 0
    )
    output_df = flatten_envelopes(
        spark.read.json(str(tmp_path / "out/envelope_folder/items"))
    )
    assert collect_tuples(
        output_df, "id", "event_count", "first_event_timestamp", "final_payload"
    ) == [
        ("a", "3", "2025-01-01T14:23:05+00:00", '{"n":3}'),
        ("b", "1", "2025-01-01T14:23:07+00:00", "{}"),
    ]
    assert collect_tuples(
        Table(spark, str(tmp_path / "out/dead_letters")).read(), "pos"
    ) == [(4,)]


def test_missing_and_unreadable_files_are_quarantined(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    missing_report = run(
        RunConfig(), read_event_files(spark, str(input_dir)), str(tmp_path / "out")
    )
    assert missing_report == RunReport(1, 0, 0, 0, 0, 0, rejected_files=1)

    input_dir.mkdir()
    # Synthetic malformed files.
    (input_dir / "text.json").write_text("not json")
    (input_dir / "object.json").write_text(json.dumps(make_event("a", 1)))
    (input_dir / "cut.json").write_text(
        json.dumps([make_event("a", 1), make_event("a", 2)])[:-9]
    )
    (input_dir / "latin.json").write_bytes(
        b'[{"id": "\xfc", "timestamp": 1, "payload": {}}]'
    )
    unreadable_report = run(
        RunConfig(), read_event_files(spark, str(input_dir)), str(tmp_path / "out")
    )
    assert unreadable_report == RunReport(4, 0, 0, 0, 0, 0, rejected_files=4)
    rejected_df = QuarantineTables(spark, str(tmp_path / "out")).files.read()
    assert collect_tuples(
        rejected_df, substring_index("file_path", "/", -1), "error"
    ) == [
        ("cut.json", "Invalid JSON in input file"),
        ("inbox", "Input file not found"),
        ("latin.json", "Invalid JSON in input file"),
        ("object.json", "Input file must contain a list of events"),
        ("text.json", "Invalid JSON in input file"),
    ]


@pytest.mark.parametrize(
    "name, text", [("_x.json", "[1]"), (".a b%.json", "[]"), ("x.json", "")]
)
def test_explicit_path_reads_hidden_and_empty_files(spark, tmp_path, name, text):
    (tmp_path / name).write_text(text)
    assert collect_tuples(
        read_event_files(spark, f"{tmp_path}/{name}"), "file_text"
    ) == [(text,)]


def test_cli_requires_output_dir_on_cluster(spark, monkeypatch, capsys):
    monkeypatch.setattr("lull.cli.is_local", lambda _: False)
    with pytest.raises(SystemExit):
        main(["run"])
    assert "--output must name a folder" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("path", "found"), [("drop[1].json", 1), ("drop*.json", 2), ("x*", 0)]
)
def test_input_accepts_literal_path_or_glob(spark, tmp_path, path, found):
    for name in ("drop[1].json", "drop2.json"):
        (tmp_path / name).write_text("[]")
    assert (
        read_event_files(spark, f"{tmp_path}/{path}").dropna(subset="file_text").count()
        == found
    )


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    lines = [str(number) for number in range(5000)]
    (tmp_path / "feed.jsonl").write_text("\n".join(lines))
    with conf(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        messages = read_event_lines(spark, str(tmp_path)).orderBy("msg_no").collect()
    assert [message["body"] for message in messages] == lines


@pytest.mark.parametrize("text", [None, "{", "[]"])
def test_missing_or_invalid_config_falls_back_to_defaults(tmp_path, text):
    if text is not None:
        (tmp_path / "config.json").write_text(text)
    config = RunConfig.from_mapping(load_config(str(tmp_path / "config.json")))
    assert config == RunConfig("input.json", Settings(), "log", "conflated_events")


def test_jsonl_backfill_is_idempotent(spark, tmp_path):
    lines = [json.dumps(make_event("a", 5, n=n)) for n in range(3)]
    (tmp_path / "feed.jsonl").write_text(
        "\n".join([lines[0], "{made-up bad line", *lines[1:]])
    )
    records = Table(spark, f"{tmp_path}/records")
    dead_letters = Table(spark, f"{tmp_path}/letters")
    for _ in range(2):
        rebuilds.backfill(
            read_event_lines(spark, f"{tmp_path}/feed.jsonl"), records, dead_letters
        )
    assert collect_tuples(records.read(), "total_events", "final_payload") == [
        (3, '{"n":2}')
    ]
    assert collect_tuples(dead_letters.read(), "event_data") == [("{made-up bad line",)]


def test_burst_spans_cutover_from_archive_to_stream(spark, tmp_path):
    events_by_file = {
        "archive/1": [make_event("a", 0), make_event("a", 50, n=1)],
        "inbox/1": [
            make_event("a", 50, n=2),
            "made-up bad line",
            make_event("a", 50, n=3),
        ],
        "inbox/2": [make_event("a", 25)],
    }
    for name, events in events_by_file.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(map(json.dumps, events)))
        follower = FeedFollower(spark, f"{tmp_path}/out")
        follower.catch_up(f"{tmp_path}/archive")
        if name.startswith("inbox"):
            follower.follow(f"{tmp_path}/inbox", availableNow=True).awaitTermination()
    follower.finish(lines=6)
    assert collect_tuples(follower.records.read(), *SIDES, "final_payload") == [
        (2, 3, '{"n":3}')
    ]
    assert follower.dead_letters.read().first()["file_path"].endswith("inbox/1")
    with pytest.raises(CountMismatchError):
        follower.finish(lines=7)


def test_large_file_is_fully_validated_across_partitions(spark, tmp_path):
    (tmp_path / "export.json").write_text(
        json.dumps([make_event("a", 1, n=n) for n in range(60_000)])
    )
    validated_df = judged_elements(read_event_files(spark, str(tmp_path)))
    with_partition_df = validated_df.withColumn("task", spark_partition_id())
    match_count_col = count_if(col("payload") == format_string('{"n":%d}', "pos"))
    match_count, task_count = with_partition_df.agg(
        match_count_col, count_distinct("task")
    ).first()
    assert match_count == 60_000 and task_count > 1


def test_rebuild_dead_letters_is_idempotent(spark, tmp_path, odd_tables):
    messages_df = read_table(spark, odd_tables.folder, "feed_messages")
    first_count, second_count = (
        rebuild_dead_letters(messages_df, Table(spark, str(tmp_path))) for _ in range(2)
    )
    assert 0 < first_count == second_count == Table(spark, str(tmp_path)).read().count()


def test_file_run_preserves_existing_envelopes(spark, tmp_path, sample_tables):
    sink = EnvelopeFolder(spark, f"{tmp_path}/out")
    load_logged_envelopes(spark, sample_tables.folder, sink.table)
    existing_df = sink.table.read()
    files_df = read_table(spark, sample_tables.folder, "input_files")
    report = run_each_file(files_df, sink, QuarantineTables(spark, str(tmp_path)))
    assert existing_df.exceptAll(sink.table.read()).isEmpty()
    assert (
        spark.read.json(f"{tmp_path}/out").count()
        == existing_df.count() + report.records_written
    )
    assert sink.records_written == report.records_written


def test_file_run_to_keyed_table_is_idempotent(spark, tmp_path, sample_tables):
    sink = ItemTable(spark, f"{tmp_path}/items", runs=("landed_at", "file_id"))
    files_df = read_table(spark, sample_tables.folder, "input_files")
    snapshots = []
    for _ in range(2):
        run_each_file(files_df, sink, QuarantineTables(spark, str(tmp_path)))
        snapshots.append(collect_tuples(sink.table.read()))
    assert snapshots[0] == snapshots[1]


def test_merge_log_into_items_is_idempotent(spark, tmp_path, odd_tables):
    items = KeyedTable(spark, f"{tmp_path}/items")
    quarantine = Table(spark, f"{tmp_path}/damaged")
    load_stored_items(spark, odd_tables.folder, items)
    log_df = read_table(spark, odd_tables.folder, "put_item_log")
    merged_rows = collect_tuples(
        merge_log_into_items(log_df, items, quarantine), *COMPACT_COLUMNS
    )
    assert collect_tuples(items.read()) == merged_rows
    actions = collect_tuples(
        merge_log_into_items(log_df, items, quarantine), "merge_action"
    )
    assert set(actions) == {("kept",), ("untouched",)}
    assert quarantine.read().count() == log_df.count() - len(odd_tables.entries)


def test_apply_corrections_updates_published_records(spark, tmp_path, odd_tables):
    events_df = read_pushed_events(spark, odd_tables.folder)
    published = KeyedTable(spark, str(tmp_path), RECORD_KEY)
    published.put(
        rebuilds.get_finalized_records(
            events_df.filter(col("arrived_at") <= STOP_TIME), STOP_TIME
        )
    )
    corrected_df = rebuilds.get_finalized_records(events_df, STOP_TIME)
    assert not rebuilds.apply_corrections(published, corrected_df).isEmpty()
    assert collect_tuples(published.read()) == collect_tuples(corrected_df)


def test_late_events_are_quarantined_and_counted(spark, tmp_path):
    events_df = make_events_df(spark, ("a", 0, 300), ("a", 25, 326), ("a", 50, 0))
    late_events = Table(spark, str(tmp_path))
    records_df, dropped_count = rebuilds.conflate_on_time_events(events_df, late_events)
    assert collect_tuples(records_df, "total_events") == [(1,), (1,)]
    assert (dropped_count, collect_tuples(late_events.read(), "seq")) == (1, [(1,)])


def test_daily_run_is_idempotent_and_rejects_out_of_order_days(spark, tmp_path):
    midnight_offset = (9 * 60 + 37) * 60
    day = date(2025, 1, 1)
    events_df = make_events_df(
        spark, ("a", 0), ("b", midnight_offset - 1), ("b", midnight_offset + 29)
    )
    for run_day in (day, day, day + timedelta(1), day, day + timedelta(1)):
        DailyConflation(spark, str(tmp_path)).run_day(events_df, run_day)

    daily_job = DailyConflation(spark, str(tmp_path))
    assert collect_tuples(
        daily_job.records.read(), "id", "total_events", "run_day", "carried_over"
    ) == [
        ("a", 1, day, False),
        ("b", 2, day + timedelta(1), True),
    ]
    with pytest.raises(ValueError):
        daily_job.run_day(events_df, day - timedelta(1))
