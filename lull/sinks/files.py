"""Write one file per row. Spark's built-in writers would need a separate directory for each."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import DataFrame

from lull.folders import resolve_task_file_system
from lull.session import materialize, limit_arrow_batch_size


def write_files(files_df: DataFrame) -> DataFrame:
    """Write each non-null ``file_text`` to its absolute ``file_path``.

    Each file is written atomically, even on task retries. Returns all rows without ``file_text``.
    """

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, text in zip(batch["file_path"].to_pylist(), batch["file_text"]):
                if text.is_valid:
                    write_file(path, text.as_buffer())
            yield batch.drop_columns("file_text")

    with limit_arrow_batch_size(files_df.sparkSession):
        return materialize(
            files_df.mapInArrow(write_partition, files_df.drop("file_text").schema)
        )


def write_file(path: str, content: bytes | bytearray | pa.Buffer) -> None:
    """Write a hidden temporary file from within a task, then rename it to ``path``."""
    file_system, target_path = resolve_task_file_system(path)
    parent_dir = PurePosixPath(target_path).parent
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.open"
    file_system.create_dir(str(parent_dir))
    with file_system.open_output_stream(temp_path) as file:
        file.write(content)
    file_system.move(temp_path, target_path)
