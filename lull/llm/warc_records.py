"""Serialize and parse WARC 1.1 response and revisit records for web pages."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

# Standard WARC profile for revisits whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_HEADER_TERMINATOR = b"\r\n\r\n"
_DEFAULT_URL = "about:blank"


class Record(NamedTuple):
    """A parsed record. Revisits omit the payload but carry its digest and the original's id."""

    record_id: str
    page_id: int
    url: str
    record_type: str
    refers_to_record: str | None
    payload_digest: str
    payload: bytes | None


def record_id(crawl: str, page_id: int, content_key: bytes) -> str:
    """Return a deterministic record id for a page, so any task can compute it independently."""
    name = f"{crawl}/{page_id}/{content_key.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def serialize(
    warc_id: str,
    page_id: int,
    url: str | None,
    date: str,
    payload: bytes,
    original_id: str | None,
) -> bytes:
    """Serialize a response record, or a revisit record if ``original_id`` is given."""
    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _HEADER_TERMINATOR
        + (b"" if original_id else payload)
    )
    digest = base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()
    fields = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": warc_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or _DEFAULT_URL, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        **(
            {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": original_id}
            if original_id
            else {}
        ),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "WARC/1.1" + "".join(
        f"\r\n{name}: {value}" for name, value in fields.items()
    )
    return b"".join([header.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR])


def parse(data: bytes) -> Record:
    """Parse exactly one record; raise ``ValueError`` if its framing or digest is invalid."""
    header, _, body = data.partition(_HEADER_TERMINATOR)
    version, *lines = header.decode().split("\r\n")
    if version != "WARC/1.1":
        raise ValueError("No WARC record begins here")
    fields = dict(line.split(": ", 1) for line in lines)
    warc_id = fields["WARC-Record-ID"]
    length = int(fields["Content-Length"])
    if body[length:] != _HEADER_TERMINATOR:
        raise ValueError(f"Record {warc_id} does not have its declared length")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[:length].partition(_HEADER_TERMINATOR)[2]
        if hashlib.sha1(payload, usedforsecurity=False).digest() != digest:
            raise ValueError(f"Record {warc_id} does not have its declared digest")
    return Record(
        record_id=warc_id,
        page_id=int(fields["Page-ID"]),
        url=fields["WARC-Target-URI"],
        record_type=fields["WARC-Type"],
        refers_to_record=fields.get("WARC-Refers-To"),
        payload_digest=digest.hex(),
        payload=payload,
    )
