"""Start and stop streaming queries that pass each micro-batch to a Python handler."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lull.session import defaults

BatchHandler = Callable[[DataFrame, str], object]


def start_batches(
    stream_df: DataFrame,
    checkpoint_path: str,
    handler: BatchHandler,
    **trigger_options: Any,
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, label)`` for each micro-batch of ``stream_df``.

    A batch retried after a restart keeps its label. Labels include the checkpoint's query id, so a
    stream with a new checkpoint can write to the same tables without its batches being treated as
    retries. ``trigger_options`` are passed to ``DataStreamWriter.trigger``.
    """
    spark_context = stream_df.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(
            batch_df,
            f"{spark_context.getLocalProperty('sql.streaming.queryId')}.{batch_id}",
        )

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    return (writer.trigger(**trigger_options) if trigger_options else writer).start()


def process_available(
    stream_df: DataFrame, checkpoint_path: str, handler: BatchHandler
) -> None:
    """Resume from ``checkpoint_path``, process all available input, then stop."""
    with running(
        start_batches(stream_df, checkpoint_path, handler, availableNow=True)
    ) as query:
        query.awaitTermination()


def optimize_small_file_reads(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that configures streams to list and read many files per task.

    By default, Spark launches one listing task for every new file in a batch. It also assumes an
    open cost of 4 MB per file, which limits each read task to 32 files.
    """
    num_cores = spark.sparkContext.defaultParallelism
    conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores),
        "spark.sql.files.openCostInBytes": "16k",
    }
    return defaults(spark, conf)


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield ``query`` and stop it on exit, even if the block raises."""
    try:
        yield query
    finally:
        query.stop()
