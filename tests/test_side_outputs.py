"""Tests for the side outputs of the built-in jobs, read directly from disk without Spark."""

from collections import Counter
from pathlib import Path

import pyarrow.dataset as ds
import pytest

from lull.folders import encode_path_segment
from lull.operators.items import COMPACT_COLUMNS
from lull.session import CHECKPOINT_DIR
from tests.brute_force.timers import TOLERANCE, group_by, arrow_to_rows
from tests.support import all_queries, assert_same_rows, collect_dicts


@pytest.fixture
def job(spark, tmp_path, odd_tables):
    """Provide a function that runs a job on odd_tables and returns its rows and output directory."""

    def run_job(name):
        session = spark.newSession()
        session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
        session.conf.set(CHECKPOINT_DIR, str(tmp_path))
        rows = collect_dicts(all_queries()[name](session, odd_tables.folder))
        scratch_dirs = (tmp_path / "lull").iterdir()
        (job_dir,) = (
            path
            for path in scratch_dirs
            if not path.name.startswith(("stage-", "replay-"))
        )
        return rows, job_dir

    return run_job


def stored(path: Path):
    return arrow_to_rows(ds.dataset(path).to_table())


def test_state_restore_saves_discarded_duplicates(job, odd_tables):
    _, job_dir = job("resume_from_pending_state")
    saved_state = odd_tables["pending_state"]
    restored = stored(job_dir / "restored")
    duplicates = stored(job_dir / "losing_copies")
    assert 0 < len(duplicates) == len(saved_state) - len(group_by(saved_state, "id"))
    assert_same_rows(
        restored + duplicates, saved_state, ["state_no", "id", "event_count"]
    )


def test_sessionization_quarantines_late_and_future_events(job, odd_tables):
    _, job_dir = job("stream_event_time_sessions")
    out_of_tolerance = [
        e for e in odd_tables.pushed if abs(e["arrived_at"] - e["event_ts"]) > TOLERANCE
    ]
    assert out_of_tolerance
    assert_same_rows(
        stored(job_dir / "set_aside"), out_of_tolerance, list(out_of_tolerance[0])
    )


def test_multi_source_dead_letters_are_tagged_with_source(job, odd_tables):
    _, job_dir = job("conflate_all_sources")
    assert Counter(row["source"] for row in stored(job_dir / "dead_letters")) == {
        "file": sum(element["outcome"] != "valid" for element in odd_tables.elements),
        "feed": sum(message["outcome"] != "valid" for message in odd_tables.messages),
        "push": len(odd_tables["object_events"]) - len(odd_tables.pushed),
    }


def test_change_feed_upsert_keeps_latest_item_per_id(job, odd_tables):
    puts, job_dir = job("upsert_change_feed")
    ordered_items = [
        *odd_tables["stored_items"],
        *sorted(puts, key=lambda put: put["put_no"]),
    ]
    latest_by_id = {item["id"]: item for item in ordered_items}
    assert_same_rows(stored(job_dir / "items"), latest_by_id.values(), COMPACT_COLUMNS)


def test_file_run_stores_one_item_per_id(job):
    items, job_dir = job("file_run_to_keyed_table")
    assert_same_rows(stored(job_dir / "items"), items, COMPACT_COLUMNS)


def test_redrive_preserves_original_body_of_remaining_dead_letters(job, odd_tables):
    outcomes, job_dir = job("redrive_dead_letters")
    bodies = {message["msg_no"]: message["body"] for message in odd_tables.messages}
    failed_msg_nos = {
        row["msg_no"] for row in outcomes if row["outcome_after"] != "valid"
    }
    dead_letters = stored(job_dir / "remaining_dead_letters")
    assert 0 < len(failed_msg_nos) == len(dead_letters) < len(outcomes)
    assert {row["msg_no"]: row["event_data"] for row in dead_letters} == {
        n: bodies[n] for n in failed_msg_nos
    }


def test_configured_runs_write_to_separate_directories(job):
    reports, job_dir = job("configured_runs")
    assert sum(report["records_written"] > 0 for report in reports) > 1
    for report in reports:
        run_dir = job_dir / "runs" / encode_path_segment(report["config_name"])
        assert len(stored(run_dir / "dead_letters")) == report["malformed_events"]
        (output_dir,) = (run_dir / report["sink"]).iterdir()
        if report["sink"] == "keyed_table":
            assert len(stored(output_dir)) == report["unique_ids"]
        else:
            line_count = sum(
                path.read_bytes().count(b"\n") for path in output_dir.rglob("part-*")
            )
            assert line_count == report["records_written"]
