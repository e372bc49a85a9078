"""SparkSession setup and the shared scratch space that jobs use to truncate lineage."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lull.folders import Folder, escape_glob

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Arrow batches default to thousands of rows, which is too many if each row holds a whole file.
BATCH_BYTES = 1 << 20
_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}

# These settings improve performance and output readability without affecting results.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Lets streaming queries share compiled code and Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # Lets JSON with duplicate keys be parsed in the JVM.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Unlike the default INT96, this encoding has column statistics, so timestamp filters can skip data.
PARQUET_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Without this, a cached result keeps every shuffle partition and writes one file per partition.
_CACHE_CONF = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

_scratch_scope: ContextVar[list[Folder] | None] = ContextVar(
    "scratch_scope", default=None
)
_default_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended configuration, overridden by ``conf``."""
    builder = SparkSession.builder.appName("lull").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def defaults(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings in ``conf`` that the user has not set.

    Settings are reference-counted so that threads can share the session: each is unset when the
    last context using it exits.
    """
    with _defaults_lock:
        unset_keys = {key for key in conf if spark.conf.get(key, None) is None}
        managed_keys = [
            key
            for key in conf
            if key in unset_keys or (spark, key) in _default_conf_ref_counts
        ]
        for key in managed_keys:
            spark.conf.set(key, conf[key])
            _default_conf_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for key in managed_keys:
                _default_conf_ref_counts[spark, key] -= 1
                if not _default_conf_ref_counts[spark, key]:
                    del _default_conf_ref_counts[spark, key]
                    spark.conf.unset(key)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily flush each Arrow batch to Python once it reaches :data:`BATCH_BYTES`."""
    return defaults(spark, _BATCH_CONF)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks can access the local file system."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared ``spark.checkpoint.dir`` directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/lull/{prefix}-{uuid.uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lull-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back.

    Later passes then benefit from column pruning and survive executor loss. The table is deleted
    when the enclosing :func:`scratch_scope` exits, or on application exit if there is none.
    """
    return _materialize(rows, _scratch_scope.get())


def _materialize(rows: DataFrame, scope: list[Folder] | None) -> DataFrame:
    spark = rows.sparkSession
    folder = Folder(spark, scratch_path(spark, "stage"))
    with defaults(spark, PARQUET_CONF):
        rows.write.parquet(folder.path)
    if scope is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return spark.read.schema(rows.schema).parquet(escape_glob(folder.path))


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the scratch tables this thread writes within the context and delete them on exit.

    Yields a variant of :func:`materialize` for results that must outlive the context.
    """
    outer_scope = _scratch_scope.get()
    scratch_folders = []
    token = _scratch_scope.set(scratch_folders)
    try:
        yield lambda rows: _materialize(rows, outer_scope)
    finally:
        _scratch_scope.reset(token)
        for folder in scratch_folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context so that multiple actions can reuse them."""
    if rows.is_cached:
        yield rows
        return
    with defaults(rows.sparkSession, _CACHE_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it has at most half that many partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a control table, such as configurations, and raise if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(
            f"More than {limit} {description}; process them in several runs"
        )
    return collected


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame through Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )
