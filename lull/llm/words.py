"""Vectorized tokenization, n-gram hashing and winnowing, without a Python object per word."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lull.llm.arrays import to_list_array, concat_ranges


def _build_byte_table(pattern: bytes) -> bytes:
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


# Lookup tables of the bytes allowed in a word. Both include all non-ASCII characters.
NON_SPACE = _build_byte_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_table(rb"[0-9A-Za-z\x80-\xFF]")

# The SplitMix64 finalizer multipliers and the 64-bit golden ratio constant.
_MIX_1, _MIX_2, _GOLDEN = np.array(
    [0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine hashes element-wise; the result depends on argument order."""
    return mix64(first * _GOLDEN + second)


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each n-gram of ``size`` values by repeatedly doubling the covered span."""
    span = 1
    while span < size:
        step = min(span, size - span)
        hashes = combine(hashes[:-step], hashes[step:])
        span += step
    return hashes


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes.

    Ties resolve to the leftmost index. The selection depends only on a window's content, so
    identical windows select the same relative position.
    """
    keys = (hashes & ~_LOW_BYTE_MASKS[4]) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    return (keys & _LOW_BYTE_MASKS[4]).view(np.int64)


class Words:
    """A tokenized batch of non-null texts, with words indexed consecutively across texts.

    Text ``t`` has ``counts[t]`` words, starting at word index ``first[t]``.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes = NON_SPACE) -> None:
        # Pad with spaces to separate the texts and allow 8-byte reads from any offset in a word.
        pads = [pa.scalar(" " * length, pa.large_string()) for length in (1, 8, 0)]
        padded = pc.binary_join_element_wise(
            pads[0], texts.cast(pa.large_string()), *pads[1:]
        )
        self._text_starts = np.frombuffer(
            padded.buffers()[1], np.int64, len(padded) + 1
        )
        self._data = padded.buffers()[2].to_pybytes()[: self._text_starts[-1]]
        is_word_byte = np.frombuffer(self._data.translate(alphabet), bool)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.first = np.searchsorted(self._edges, self._text_starts) // 2
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self._edges) // 2

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across processes."""
        starts, ends = self._edges[::2], self._edges[1::2]
        lengths = ends - starts
        blocks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        prefixes = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = combine(mix64(prefixes), lengths.view(np.uint64))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            block = (
                blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = combine(hashes[pending], block)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(self._data[starts[i] : ends[i]])
        return hashes

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of each window of ``size`` words that fits within one text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - size + 1, 0))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.first, word_indices, "right") - 1

    def strings(self, word_indices: np.ndarray) -> pa.StringArray:
        """Return the words at the given indices as strings."""
        if not len(word_indices):
            return pa.array([], pa.string())
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self._data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(self._edges) - 1, buffers
        )
        return words_and_gaps.take(2 * word_indices).cast(pa.string())

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return each range of consecutive words as a list of strings."""
        return to_list_array(self.strings(concat_ranges(starts, lengths)), lengths)

    def byte_span(self, text_index: int, start: int, end: int) -> tuple[int, int]:
        """Return the byte range of words ``start`` to ``end`` (exclusive) within a text."""
        first_word = self.first[text_index]
        text_offset = self._text_starts[text_index] + 1
        boundaries = self._edges[2 * (first_word + start) : 2 * (first_word + end)]
        return boundaries[0] - text_offset, boundaries[-1] - text_offset
