"""Test lossless round trips, file format and random access for WARC archives of synthetic pages."""

import hashlib
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException

from lull.llm.seekable import SeekableReader
from lull.llm.warc import WarcArchive
from lull.llm.warc_records import parse, serialize
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, frame
from tests.support import collect_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
HTML_SAMPLES = [
    *(random.Random(n).randbytes(700).hex() for n in range(60)),
    *["é" * 500, "é" * 499 + "e"] * 3,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    "long " * 500_000,
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("archives") / "a [1] 100%"


@pytest.fixture(scope="module")
def archive(spark, folder):
    urls = [None, "", "http://example.com/ä b\r\nWARC-Type: x"]
    pages = [
        (page_id, urls[page_id % 3], html) for page_id, html in enumerate(HTML_SAMPLES)
    ]
    warc_archive = WarcArchive(spark, str(folder))
    pages_df = frame(spark, [*pages, pages[60], (None, None, "no id")], PAGE_SCHEMA)
    crawled_at = datetime(2025, 1, 1, tzinfo=UTC)
    warc_archive.write(
        pages_df, crawled_at=crawled_at, frame_bytes=4_000, bundle_bytes=9_000
    )
    return warc_archive


def test_pages_round_trip_and_large_duplicates_refer_to_max_page_id(archive):
    records = archive.read().collect()
    records_by_id = {record.record_id: record for record in records}
    assert sorted(record.page_id for record in records) == sorted(
        [*range(len(HTML_SAMPLES)), 60]
    )
    for record in records:
        payload = (HTML_SAMPLES[record.page_id] or "").encode()
        assert (
            records_by_id[record.refers_to_record or record.record_id].payload
            == payload
        )
        assert record.payload_digest == hashlib.sha1(payload).hexdigest()
    revisits = [record for record in records if record.record_type == "revisit"]
    referenced_page_ids = {
        revisit.page_id: records_by_id[revisit.refers_to_record].page_id
        for revisit in revisits
    }
    assert referenced_page_ids == {60: 64, 62: 64}
    expected_urls = {"about:blank", "http://example.com/%C3%A4%20b%0D%0AWARC-Type:%20x"}
    assert {record.url for record in records} == expected_urls


def test_bundle_is_valid_zstandard_with_seek_table(archive, folder):
    index = archive.index().collect()
    bundles = list((folder / "bundles").iterdir())
    assert {entry.bundle for entry in index} == {path.name for path in bundles}
    assert len(bundles) > 3 and max(entry.frame for entry in index) > 1
    for path in bundles:
        data = path.read_bytes()
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        reader = SeekableReader(pa.BufferReader(data))
        assert decompressed == b"".join(map(reader.frame, range(len(reader))))
        assert decompressed.startswith(b"WARC/1.1\r\n") and data.endswith(
            bytes.fromhex("b1ea928f")
        )
        assert len(decompressed) == sum(
            entry.length for entry in index if entry.bundle == path.name
        )


def test_lookup_decompresses_only_target_frame(archive, folder):
    entry = archive.index().filter("frame = 1 AND offset > 0 AND page_id < 60").first()
    result = archive.read(archive.index().filter(f"record_id = '{entry.record_id}'"))
    assert collect_by_id(result, "payload") == {
        entry.record_id: (HTML_SAMPLES[entry.page_id].encode(),)
    }
    # Deliberately corrupt the first frame.
    data = bytes(20) + (folder / "bundles" / entry.bundle).read_bytes()[20:]
    reader = SeekableReader(pa.BufferReader(data))
    assert (
        parse(reader.frame(1)[entry.offset :][: entry.length]).page_id == entry.page_id
    )
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    for corrupted in (data[:-1], data[1:], b""):
        with pytest.raises(ValueError, match="seek table"):
            SeekableReader(pa.BufferReader(corrupted))


def test_parse_rejects_corrupted_record():
    record = serialize("<urn:x>", 1, None, "2025-01-01T00:00:00Z", b"body", None)
    for corrupted in (record[1:], record[:-1], record.replace(b"body", b"copy")):
        with pytest.raises(ValueError):
            parse(corrupted)


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(frame(spark, [], PAGE_SCHEMA))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        archive.write(frame(spark, [(1, None, "late")], PAGE_SCHEMA))
    assert collect_tuples(archive.read()) == []
