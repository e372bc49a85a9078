"""Tests for scratch storage, scoped Spark config and recovery from task failures."""

from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from lull import (
    ARRIVAL_TIME,
    RECORD_COLUMNS,
    ConflationService,
    Settings,
    Table,
    conflate_capped,
)
from lull.folders import Folder
from lull.operators.timeline import MIN_SLICE_ROWS_CONF
from lull.session import (
    CHECKPOINT_DIR,
    collect_bounded,
    defaults,
    materialize,
    scratch_path,
    scratch_scope,
)
from tests.support import conf, make_events_df, collect_tuples


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(10))
    assert materialized_df.count() == 10
    assert all(
        spark.conf.get(CHECKPOINT_DIR) in path for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "stage")


def test_defaults_preserve_user_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionBytes"
    with defaults(spark, {configured_key: "99", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "99",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_default_stays_set_until_last_context_exits(spark):
    key = "spark.sql.files.maxPartitionBytes"
    with ExitStack() as first_scope, ExitStack() as second_scope:
        first_scope.enter_context(defaults(spark, {key: "99"}))
        second_scope.enter_context(defaults(spark, {key: "99"}))
        first_scope.close()
        assert spark.conf.get(key, None) == "99"
    assert spark.conf.get(key, None) is None


def test_scratch_scope_deletes_intermediate_tables_and_keeps_result(spark):
    with scratch_scope() as persist_result:
        scratch_df = materialize(spark.range(10))
        scratch_files = scratch_df.inputFiles()
        result_df = persist_result(scratch_df.filter("id < 3"))
    assert result_df.count() == 3
    assert scratch_files and not any(
        Folder(spark, path).exists() for path in scratch_files
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError):
        collect_bounded(spark.range(4), 3, "rows")


def test_task_retries_do_not_affect_records_or_counts(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    events_df = make_events_df(spark, *(("ab"[n % 9 == 0], n * 7) for n in range(200)))
    flaky_df = events_df.repartition(2, col("seq")).mapInArrow(
        fail_on_first_attempt, events_df.schema
    )
    assert Table(spark, f"{tmp_path}/copy").append(flaky_df) == 200

    records = Table(spark, f"{tmp_path}/records")
    settings = Settings(max_events_per_id=11)
    service = ConflationService(spark, f"{tmp_path}/service", records.append, settings)
    with conf(spark, {MIN_SLICE_ROWS_CONF: "2"}):
        service.push(flaky_df)
    service.expire()
    expected_df = conflate_capped(events_df, settings, ARRIVAL_TIME)
    assert collect_tuples(records.read(), *RECORD_COLUMNS) == collect_tuples(
        expected_df, *RECORD_COLUMNS
    )
    assert service.stats().total_events_processed == 200
