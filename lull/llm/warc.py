"""Archive web pages as seekable Zstandard bundles of WARC records.

An archive is a directory with ``bundles/*.warc.zst`` and ``index``, a Parquet table that maps each
record id to a bundle, a frame and an offset within the frame. Fetching a record reads only the
bundle's seek table and one frame.

Tasks write the bundles directly, so PyArrow must be able to access the directory from every
executor. Bundles are content-addressed and written atomically, and the index is committed by
Spark, so retried or failed tasks cannot corrupt an archive.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from lull.folders import Folder, escape_glob, resolve_task_file_system
from lull.llm.arrays import iter_chunks
from lull.llm.corpus import attach, join_aggregate
from lull.llm.seekable import SeekableReader, SeekableWriter
from lull.llm.warc_records import parse, record_id, serialize
from lull.session import SHUFFLE_PARTITIONS, materialize, scratch_scope
from lull.sinks.files import write_file

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "bundle": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_FRAMES_PER_READ = 32


class WarcArchive:
    """Reader and writer for the WARC archive stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, folder).qualified()

    def write(
        self,
        pages: DataFrame,
        *,
        crawled_at: datetime | None = None,
        min_revisit_bytes: int = 1000,
        frame_bytes: int = 1 << 18,
        bundle_bytes: int = 1 << 26,
        level: int = 3,
    ) -> None:
        """Write one record per ``page_id, url, html`` row; fail if the archive already exists.

        The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
        ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` gets the response record
        and the others get revisit records. URLs are percent-encoded, and a null or empty URL
        becomes ``about:blank``. Duplicate rows are written again under the same record id; rows
        with a null id are skipped.
        """
        date = f"{(crawled_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        bundles_dir = f"{self._folder}/bundles"

        def write_bundles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            writer = SeekableWriter(frame_bytes, level)
            entries = []
            for warc_id, page_id, record in _records(batches, date):
                entries.append((warc_id, page_id, *writer.add(record), len(record)))
                if len(writer) >= bundle_bytes:
                    yield _write_bundle(bundles_dir, writer.finish(), entries)
                    writer = SeekableWriter(frame_bytes, level)
                    entries = []
            if entries:
                yield _write_bundle(bundles_dir, writer.finish(), entries)

        payload = coalesce(col("html").cast("binary"), lit(b""))
        hashed_pages = pages.where(col("page_id").isNotNull()).select(
            col("page_id").cast("long"),
            col("url").cast("string"),
            payload.alias("payload"),
            unhex(sha2(payload, 256)).alias("content_key"),
        )
        with scratch_scope():
            revisits = _find_revisits(
                hashed_pages.where(F.length("payload") >= min_revisit_bytes)
            )
            annotated_pages = attach(hashed_pages, revisits, ["page_id", "content_key"])
            index = annotated_pages.mapInArrow(
                write_bundles, from_arrow_schema(_INDEX_SCHEMA)
            )
            index.write.parquet(f"{self._folder}/index")

    def index(self) -> DataFrame:
        """Return ``record_id, page_id, frame, offset, length, bundle`` for every record."""
        reader = self._spark.read.schema(from_arrow_schema(_INDEX_SCHEMA))
        return reader.parquet(escape_glob(f"{self._folder}/index"))

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the records for the given :meth:`index` entries, or all records by default.

        Returns ``record_id, page_id, url, record_type, refers_to_record, payload_digest`` (SHA-1 in
        hex) and ``payload``, which is null for a revisit. Corrupt data fails the job.
        """
        bundles_dir = f"{self._folder}/bundles"
        locations = (self.index() if entries is None else entries).select(
            "bundle", "frame", "offset", "length"
        )
        # Index entries are far smaller than records, so Spark must not coalesce partitions by size.
        num_partitions = int(self._spark.conf.get(SHUFFLE_PARTITIONS))
        partitioned = locations.repartition(
            num_partitions, "bundle", floor(col("frame") / _FRAMES_PER_READ)
        )
        return partitioned.sortWithinPartitions("bundle", "frame", "offset").mapInArrow(
            lambda batches: _fetch_records(bundles_dir, batches),
            from_arrow_schema(_RECORD_SCHEMA),
        )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Materialize the duplicate pages; ``original`` is the largest id with the same payload."""
    keys = materialize(pages.select("page_id", "content_key"))
    originals = keys.groupBy("content_key").agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    )
    duplicates = join_aggregate(
        keys, originals.where("copies > 1").drop("copies"), "content_key"
    )
    return materialize(duplicates.where("page_id < original").distinct())


def _records(
    batches: Iterable[pa.RecordBatch], date: str
) -> Iterator[tuple[str, int, bytes]]:
    for chunk in iter_chunks(batches, "payload"):
        for page in chunk.to_pylist():
            page_id = page["page_id"]
            key = page["content_key"]
            original = page["original"]
            warc_id = record_id(date, page_id, key)
            original_id = None if original is None else record_id(date, original, key)
            record = serialize(
                warc_id, page_id, page["url"], date, page["payload"], original_id
            )
            yield warc_id, page_id, record


def _write_bundle(
    folder: str, bundle: bytearray, entries: list[tuple]
) -> pa.RecordBatch:
    """Write a bundle and return its index entries."""
    name = f"{xxhash.xxh3_128_hexdigest(bundle)}.warc.zst"
    write_file(f"{folder}/{name}", bundle)
    return pa.record_batch(
        [*zip(*entries), [name] * len(entries)], schema=_INDEX_SCHEMA
    )


def _fetch_records(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fetch records for sorted entries, opening each bundle and decompressing each frame once."""
    fs, path = resolve_task_file_system(folder)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for name, bundle_entries in groupby(entries, itemgetter("bundle")):
        with fs.open_input_file(f"{path}/{name}") as file:
            reader = SeekableReader(file)
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                frame = reader.frame(frame_index)
                spans = map(itemgetter("offset", "length"), frame_entries)
                records = [
                    parse(frame[offset : offset + length]) for offset, length in spans
                ]
                yield pa.record_batch(list(zip(*records)), schema=_RECORD_SCHEMA)
