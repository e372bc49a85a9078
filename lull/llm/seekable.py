"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table stores the frame sizes in a skippable frame, so any Zstandard tool can read the file
as one stream.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and checksum flag from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_PAIR, _PAIR_BYTES = "<II", 8
_FOOTER, _FOOTER_BYTES = "<IBI", 9


class SeekableWriter:
    """Buffers records into frames of about ``frame_bytes``; no record spans two frames."""

    def __init__(self, frame_bytes: int, level: int) -> None:
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._open_frame = bytearray()
        self._entries: list[bytes] = []
        self._file = bytearray()

    def __len__(self) -> int:
        """Return the number of compressed bytes written so far."""
        return len(self._file)

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; return its frame index and its offset in the decompressed frame."""
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> bytearray:
        """Flush the last frame, append the seek table and return the file contents."""
        if self._open_frame:
            self._end_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._file += struct.pack(_PAIR, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        return self._file

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._open_frame)
        self._entries.append(struct.pack(_PAIR, len(frame), len(self._open_frame)))
        self._file += frame
        self._open_frame.clear()


class SeekableReader:
    """Provides random access to an open file, reading only the seek table and requested frames."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.size() - _FOOTER_BYTES
        if footer_offset < _PAIR_BYTES:
            raise ValueError("The file is too short to have a seek table")
        num_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(_FOOTER_BYTES, footer_offset)
        )
        entry_bytes = _PAIR_BYTES + 4 * bool(flags & _HAS_CHECKSUMS)
        table_offset = footer_offset - num_frames * entry_bytes
        if magic != _SEEKABLE_MAGIC or table_offset < _PAIR_BYTES:
            raise ValueError("The file does not end with a seek table")
        seek_table = file.read_at(footer_offset - table_offset, table_offset)
        entry_offsets = range(0, len(seek_table), entry_bytes)
        frame_sizes = (
            struct.unpack_from(_PAIR, seek_table, offset)[0] for offset in entry_offsets
        )
        self._starts = list(accumulate(frame_sizes, initial=0))
        if self._starts[-1] + _PAIR_BYTES != table_offset:
            raise ValueError("The seek table does not match the file")

    def __len__(self) -> int:
        """Return the number of frames."""
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        """Decompress one frame and verify its checksum."""
        start = self._starts[index]
        end = self._starts[index + 1]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
