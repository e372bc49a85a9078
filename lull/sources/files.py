"""Read raw events from JSON array files or line-delimited files.

JSON array files are not splittable, so each is parsed by a single task and parallelism depends on
the number of files. Line-delimited files are splittable and better suited to large volumes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    posexplode_outer,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from lull.folders import Folder, escape_glob, resolve_task_file_system
from lull.functions.columns import map_lookup, with_columns_once
from lull.functions.json_source import split_array
from lull.operators.validation import validate_text
from lull.session import BATCH_BYTES, create_small_dataframe

# Error message for each rejected file status.
FILE_ERRORS = {
    "missing": "Input file not found",
    "invalid_json": "Invalid JSON in input file",
    "not_a_list": "Input file must contain a list of events",
}

_LARGE_FILE_BYTES = 1 << 20
_FILE_READ_OPTIONS = {"recursiveFileLookup": "true", "ignoreMissingFiles": "true"}
_FILE_SCHEMA = "file_id string, file_path string, landed_at timestamp, file_text string"
_LINE_SCHEMA = (
    "msg_no struct<file_path: string, block: bigint, line: bigint>, body string"
)


def read_event_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_id`` (the URI), ``file_path``, ``landed_at`` and ``file_text`` for each file.

    A ``path`` to a single file is read regardless of its name. A path that matches nothing returns
    one row with a null ``file_text``. For a folder or glob, empty files and files whose names start
    with ``.`` or ``_`` are skipped as marker files, following Spark's convention.
    """
    source = Folder(spark, path)
    if (pattern := _resolve_path_pattern(source)) is None:
        uri = source.qualified()
        return create_small_dataframe(spark, [(uri, uri, None, None)], _FILE_SCHEMA)
    file_size = source.file_size()
    if file_size == 0 or file_size and path.rpartition("/")[2].startswith((".", "_")):
        paths_df = create_small_dataframe(
            spark, [(source.qualified(), file_size)], "file_path string, file_size long"
        )
        metadata_columns = {
            "file_id": col("file_path"),
            "landed_at": current_timestamp(),
        }
        return read_listed_files(paths_df.coalesce(1).withColumns(metadata_columns))
    text_df = spark.read.options(**_FILE_READ_OPTIONS).text(pattern, wholetext=True)
    return _select_file_columns(text_df, col("_metadata.file_size"))


def read_listed_files(paths_df: DataFrame) -> DataFrame:
    """Read each row's absolute ``file_path`` into ``file_text``, which is null for missing files.

    Files are opened on the executors, so there is no restriction on file count or file names.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["file_path"].to_pylist(), 1):
                contents.append(_read_file_bytes(path))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= BATCH_BYTES or end == len(batch):
                    column = pa.array(contents, pa.binary())
                    yield batch[end - len(contents) : end].append_column(
                        "file_text", column
                    )
                    contents, buffered_bytes = [], 0

    files_df = paths_df.mapInArrow(
        read_partition, f"{paths_df.schema.toDDL()}, file_text binary"
    )
    return files_df.withColumn("file_text", col("file_text").cast("string"))


def stream_event_files(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream a folder's files as in :func:`read_event_files`, up to ``max_files`` per batch."""
    return _select_file_columns(
        _create_stream_reader(spark, max_files).text(path, wholetext=True)
    )


def read_event_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as a message ``body``, with a ``msg_no`` that sorts by file and line."""
    if (pattern := _resolve_path_pattern(Folder(spark, path))) is None:
        return create_small_dataframe(spark, [], _LINE_SCHEMA)
    lines_df = spark.read.options(**_FILE_READ_OPTIONS).text(pattern)
    return lines_df.select(row_position().alias("msg_no"), col("value").alias("body"))


def stream_event_lines(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream each line as a message ``body``, with the file modification time as ``received_at``.

    Streaming DataFrames cannot generate row ids; call :func:`add_message_numbers` on each batch.
    """
    return (
        _create_stream_reader(spark, max_files)
        .text(path)
        .select(
            col("_metadata.file_modification_time").alias("received_at"),
            struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
            col("value").alias("body"),
        )
    )


def add_message_numbers(batch_df: DataFrame) -> DataFrame:
    """Add ``msg_no`` to a batch from :func:`stream_event_lines`, as in :func:`read_event_lines`."""
    return batch_df.withColumn("msg_no", row_position("split")).drop("split")


def row_position(split_column: str = "_metadata") -> Column:
    """Return a sort key that orders scanned rows by file path, then by position in the file."""
    return struct(
        col(f"{split_column}.file_path").alias("file_path"),
        col(f"{split_column}.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
    )


def judged_elements(files_df: DataFrame) -> DataFrame:
    """Validate each top-level element of the JSON array files, indexed by a zero-based ``pos``.

    Other files produce no rows; use :func:`validate_files` to report them as well.
    """
    return validate_files(files_df).dropna(subset="pos").drop("file_error")


def validate_files(files_df: DataFrame) -> DataFrame:
    """Validate each array element, keeping a null-``outcome`` row for each file without elements.

    ``file_error`` holds the reason such a file was rejected, and is null for an empty array.
    """
    validated_df = validate_text(explode_file_elements(files_df), "element")
    outcome = when(col("pos").isNotNull(), col("outcome"))
    result_columns = {
        "outcome": outcome,
        "file_error": map_lookup(col("status"), FILE_ERRORS),
    }
    return validated_df.withColumns(result_columns).drop("element", "status")


def explode_file_elements(files_df: DataFrame) -> DataFrame:
    """Explode ``file_text`` into one row per raw ``element``, with its ``pos`` and file ``status``.

    The status is ``ok`` or a key of :data:`FILE_ERRORS`. A file without elements keeps one row with
    a null ``pos``. If ``file_size`` is available to filter the scan, elements of large files are
    repartitioned, since validating them is far more expensive than splitting the array.
    """
    if "file_size" not in files_df.columns:
        return _explode_json_arrays(files_df)
    is_large = col("file_size") > _LARGE_FILE_BYTES
    dfs_by_size = (files_df.filter(~is_large), files_df.filter(is_large))
    small_df, large_df = (
        _explode_json_arrays(df.drop("file_size")) for df in dfs_by_size
    )
    return small_df.union(large_df.repartition("file_id", "pos"))


def _explode_json_arrays(files_df: DataFrame) -> DataFrame:
    text = col("file_text")
    other_columns = [name for name in files_df.columns if name != "file_text"]
    status = (
        when(col("_is_missing"), "missing")
        .when(col("_split.type").isNull(), "invalid_json")
        .when(col("_split.type") != "array", "not_a_list")
        .otherwise("ok")
    )
    return (
        with_columns_once(
            files_df.withColumn("_is_missing", text.isNull()), _split=split_array(text)
        )
        .select(*other_columns, status.alias("status"), "_split.elements")
        .select(
            *other_columns,
            "status",
            posexplode_outer("elements").alias("pos", "element"),
        )
        .withColumn("pos", col("pos").cast("long"))
    )


def _read_file_bytes(path: str | None) -> bytes | None:
    if path is None:
        return None
    file_system, resolved_path = resolve_task_file_system(path)
    if not file_system.get_file_info(resolved_path).is_file:
        return None
    with file_system.open_input_stream(resolved_path) as file:
        return file.read()


def _resolve_path_pattern(source: Folder) -> str | None:
    """Resolve a path literally if it exists, else as a glob; return ``None`` if nothing matches."""
    if source.exists():
        return escape_glob(source.path)
    return source.path if source.matches_anything() else None


def _create_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    reader = spark.readStream.options(**_FILE_READ_OPTIONS)
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    )


def _select_file_columns(text_df: DataFrame, *extra_columns: Column) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_modification_time").alias("landed_at"),
        col("value").alias("file_text"),
        *extra_columns,
    )
