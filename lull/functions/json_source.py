"""Lossless top-level parsing of strict JSON of any size and nesting depth.

Spark's parser rejects deep nesting and very long keys, numbers and strings, and it reformats
numbers. These Arrow UDFs have neither limitation. They take their input as UTF-8 bytes.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, struct, transform, when, zip_with
from pyspark.sql.pandas.types import from_arrow_type

# Number of bytes of an array to decode at a time. The window grows to fit larger elements.
_WINDOW_BYTES = 1 << 16

# JSON type by first character; any other character indicates a number.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_WHITESPACE = " \t\r\n"
_SKIP_WHITESPACE = re.compile(f"[{_WHITESPACE}]*")
_NON_WHITESPACE = re.compile(f"[^{_WHITESPACE}]".encode())
_STRING_OR_WHITESPACE = re.compile(rf'("(?:[^"\\]++|\\.)*+")|[{_WHITESPACE}]+')

_VALUE_TYPE = pa.struct({"type": pa.string(), "text": pa.string()})
_OUTLINE_TYPE = pa.struct(
    [*_VALUE_TYPE, ("members", pa.map_(pa.string(), _VALUE_TYPE))]
)
_OFFSETS_TYPE = pa.list_(pa.int32())
_ELEMENT_OFFSETS_TYPE = pa.struct(
    {"type": pa.string(), "starts": _OFFSETS_TYPE, "ends": _OFFSETS_TYPE}
)


def outline(text: Column) -> Column:
    """Parse JSON into ``type``, ``text`` and ``members``, or null if it is not exactly one value.

    ``members`` maps each object key to its value's ``type`` and ``text``, keeping the last value of
    a duplicate key. ``text`` is the decoded content for strings and compact JSON for other members.
    """

    def json_outline(texts: pa.Array) -> pa.Array:
        return pa.array(map(_JsonReader().outline, texts.to_pylist()), _OUTLINE_TYPE)

    return arrow_udf(json_outline, from_arrow_type(_OUTLINE_TYPE))(text.cast("binary"))


def split_array(text: Column) -> Column:
    """Return the JSON ``type`` and any raw array ``elements``, or null if not exactly one value.

    The UDF only computes element offsets and Spark does the slicing, so a Python worker needs
    little memory beyond the input itself.
    """

    def json_elements(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_get_element_offsets, map(_JsonReader().split, _iter_buffers(texts))),
            _ELEMENT_OFFSETS_TYPE,
        )

    data = text.cast("binary")
    offsets = arrow_udf(json_elements, from_arrow_type(_ELEMENT_OFFSETS_TYPE))(data)
    # Bind the bytes to a lambda argument to fetch them once; a column would be copied per element.
    return transform(
        F.array(struct(data.alias("data"), offsets.alias("found"))), _extract_elements
    )[0]


def _iter_buffers(texts: pa.Array) -> Iterator[pa.Buffer | None]:
    """Yield a zero-copy slice per value, or ``None`` if null or empty. Arrow scalars would copy."""
    _, offsets, data = texts.buffers()
    sizes = pc.binary_length(texts)
    starts = pa.Array.from_buffers(
        sizes.type, len(texts), [None, offsets], offset=texts.offset
    )
    for start, size in zip(starts.to_pylist(), sizes.to_pylist()):
        yield data.slice(start, size) if size else None


def _get_element_offsets(split: dict | None) -> tuple[str, array, array] | None:
    return split and (split["type"], split["elements"].starts, split["elements"].ends)


def _extract_elements(text: Column) -> Column:
    def slice_element(start: Column, end: Column) -> Column:
        return text["data"].substr(start + 1, end - start).cast("string")

    offsets = text["found"]
    elements = zip_with(offsets["starts"], offsets["ends"], slice_element).alias(
        "elements"
    )
    return when(offsets.isNotNull(), struct(offsets["type"].alias("type"), elements))


def _validate_utf8(data: memoryview) -> None:
    decoder = codecs.getincrementaldecoder("utf-8")()
    for offset in range(0, len(data), _WINDOW_BYTES):
        decoder.decode(data[offset : offset + _WINDOW_BYTES])
    decoder.decode(b"", final=True)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _escape_lone_surrogates(text: str) -> str:
    """Backslash-escape lone surrogates, which UTF-8 cannot encode, so they remain distinct."""
    return text.encode(errors="backslashreplace").decode()


def _describe_value(source: str) -> dict:
    json_type = _TYPE_BY_FIRST_CHAR.get(source[0], "number")
    text = (
        json.loads(source)
        if json_type == "string"
        else _STRING_OR_WHITESPACE.sub(r"\1", source)
    )
    return {"type": json_type, "text": _escape_lone_surrogates(text)}


@dataclass(frozen=True)
class _ArrayElements:
    """The raw elements of a JSON array, stored as byte offsets into ``data``."""

    data: memoryview
    starts: array
    ends: array

    def __iter__(self) -> Iterator[bytes]:
        return (
            bytes(self.data[start:end]) for start, end in zip(self.starts, self.ends)
        )


class _JsonReader:
    def __init__(self) -> None:
        # Only end offsets are needed, so discard objects and numbers as soon as they are parsed.
        discard_hooks = dict.fromkeys(("object_hook", "parse_int", "parse_float"), len)
        self._decode = json.JSONDecoder(
            **discard_hooks, parse_constant=_reject_constant
        ).raw_decode

    def outline(self, data: bytes | None) -> dict | None:
        if (parsed := self._parse(data)) is None:
            return None
        source, children = parsed
        if source[0] not in _CLOSING_BRACKETS:
            return _describe_value(source)
        members = {
            _escape_lone_surrogates(key): _describe_value(child)
            for key, child in children
            if key is not None
        }
        return {
            "type": _TYPE_BY_FIRST_CHAR[source[0]],
            "members": list(members.items()),
        }

    def split(self, data: bytes | pa.Buffer | None) -> dict | None:
        if data is None:
            return None
        view = memoryview(data)
        starts = array("i")
        ends = array("i")
        try:
            _validate_utf8(view)
            for start, end in self._spans(view):
                starts.append(start)
                ends.append(end)
        except ValueError:
            return None
        first_char = _NON_WHITESPACE.search(view)[0].decode()
        return {
            "type": _TYPE_BY_FIRST_CHAR.get(first_char, "number"),
            "elements": _ArrayElements(view, starts, ends),
        }

    def _spans(self, data: memoryview) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of top-level array elements, one window at a time.

        A window's last element may be truncated, so the next window starts there. Truncation can
        also cause parse errors, so they are raised only once the window reaches the end of input.
        """
        offset, size = 0, _WINDOW_BYTES
        while offset + size < len(data):
            spans = []
            with suppress(ValueError):
                for span in self._spans_in(data, offset, size):
                    spans.append(span)
            offset, size = (
                (spans[-1][0], _WINDOW_BYTES) if len(spans) > 1 else (offset, size * 2)
            )
            yield from spans[:-1]
        yield from self._spans_in(data, offset, size)

    def _spans_in(
        self, data: memoryview, offset: int, size: int
    ) -> Iterator[tuple[int, int]]:
        # Latin-1 preserves byte offsets and is safe because all JSON syntax characters are ASCII.
        window = str(data[offset : offset + size], "latin-1")
        for key, start, end in self._parts(window, in_array=offset > 0):
            if key is None:
                yield offset + start, offset + end

    def _parse(
        self, data: bytes | None
    ) -> tuple[str, list[tuple[str | None, str]]] | None:
        """Return the root value's source and the key (if any) and source of each direct child."""
        if data is None:
            return None
        try:
            source = data.decode().strip(_WHITESPACE)
            return source, [
                (key, source[start:end]) for key, start, end in self._parts(source)
            ]
        except ValueError:
            return None

    def _parts(
        self, source: str, in_array: bool = False
    ) -> Iterator[tuple[str | None, int, int]]:
        """Yield ``(key, start, end)`` for each direct child of the root value.

        Values nested too deeply for the decoder are scanned iteratively. With ``in_array``,
        ``source`` is the remainder of an array, starting at one of its elements.
        """
        bracket_stack = ["]"] if in_array else []
        pos = _SKIP_WHITESPACE.match(source).end()
        key = start = None
        while True:
            inner_key, pos = (
                self._name(source, pos) if bracket_stack[-1:] == ["}"] else (None, pos)
            )
            if len(bracket_stack) == 1:
                key, start = inner_key, pos
            end = self._end_of_value(source, pos, whole=len(bracket_stack) == 1)
            if end is None:
                bracket_stack.append(_CLOSING_BRACKETS[source[pos]])
                pos = _SKIP_WHITESPACE.match(source, pos + 1).end()
                if not source.startswith(bracket_stack[-1], pos):
                    continue
                bracket_stack.pop()
                end = pos + 1
            while bracket_stack:
                if len(bracket_stack) == 1:
                    yield key, start, end
                pos = _SKIP_WHITESPACE.match(source, end).end()
                if source.startswith(",", pos):
                    pos = _SKIP_WHITESPACE.match(source, pos + 1).end()
                    break
                if not source.startswith(bracket_stack.pop(), pos):
                    raise ValueError("Expected a comma or a closing bracket")
                end = pos + 1
            else:
                if _SKIP_WHITESPACE.match(source, end).end() < len(source):
                    raise ValueError("More than one value")
                return

    def _end_of_value(self, source: str, pos: int, whole: bool) -> int | None:
        """Return the end of the value at ``pos``, or ``None`` if the caller must descend into it."""
        if not whole and source[pos : pos + 1] in _CLOSING_BRACKETS:
            return None
        try:
            return self._decode(source, pos)[1]
        except RecursionError:
            return None

    def _name(self, source: str, pos: int) -> tuple[str, int]:
        """Parse an object key and return it with the start offset of its value."""
        if not source.startswith('"', pos):
            raise ValueError("Expected a name")
        key, end = self._decode(source, pos)
        colon_pos = _SKIP_WHITESPACE.match(source, end).end()
        if not source.startswith(":", colon_pos):
            raise ValueError("Expected a colon")
        return key, _SKIP_WHITESPACE.match(source, colon_pos + 1).end()
