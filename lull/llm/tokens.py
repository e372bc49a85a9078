"""Encode chunks of text into token ids using a serialized ``tokenizers`` tokenizer.

Encoders return the concatenated ids of all texts, as unsigned 32-bit integers without added special
tokens, and the token count of each text.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lull.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_lengths,
)
from lull.llm.words import Words

# WordEncoder cache limits, about 100 MB in total. The slot count must be a power of two.
WORD_CACHE_SLOTS = 1 << 22
MAX_CACHED_IDS = 1 << 23

_CACHE_ENTRY_DTYPE = np.dtype([("hash", "u8"), ("start", "i4"), ("count", "i4")])
_WORDS_PER_TEXT = 256
# Match only letters that no normalizer changes: a combining mark would merge with the
# punctuation that follows it.
_TRAILING_PUNCTUATION = r"([a-zß-öø-ÿ])([,.;:!?]+)$"

Encoded = tuple[np.ndarray, np.ndarray]


class TextEncoder:
    """Encodes each text as a whole; works with any tokenizer."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the concatenated token ids of ``texts`` and the token count of each text."""
        encodings = self.tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        counts = np.fromiter(map(len, ids), np.int64)
        return np.fromiter(chain.from_iterable(ids), np.uint32), counts


class WordEncoder:
    """Caches token ids by 64-bit word hash, so only cache misses are tokenized.

    Produces the same ids as :class:`TextEncoder`, many times faster, for a BPE tokenizer that uses
    an end-of-word suffix, drops whitespace and splits letters from punctuation.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._plain = TextEncoder(tokenizer_json)
        vocabulary = self._plain.tokenizer.get_vocab()
        suffix = getattr(self._plain.tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            raise ValueError(
                "Only a tokenizer that marks word ends can encode word by word"
            )
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._forget()

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the concatenated token ids of ``texts`` and the token count of each text."""
        if self._used >= MAX_CACHED_IDS:
            self._forget()
        return self._look_up(texts)

    def _forget(self) -> None:
        self._slots = np.zeros(WORD_CACHE_SLOTS, _CACHE_ENTRY_DTYPE)
        self._ids, self._used = np.empty(MAX_CACHED_IDS, np.uint32), 0

    def _look_up(self, texts: pa.Array) -> Encoded:
        words = Words(texts)
        hashes = words.hashes()
        entries = self._slots.take(_get_cache_slots(hashes))
        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        entries[misses] = self._learn(new_hashes, words.strings(misses[first_indices]))[
            inverse
        ]
        counts = entries["count"].astype(np.int64)
        return self._ids[concat_ranges(entries["start"], counts)], np.diff(
            lengths_to_offsets(counts)[words.first]
        )

    def _learn(self, hashes: np.ndarray, words: pa.Array) -> np.ndarray:
        """Encode and cache new words, evicting any colliding entries; return the new entries."""
        entries = np.zeros(len(words), _CACHE_ENTRY_DTYPE)
        entries["hash"] = hashes
        split_words = pc.replace_substring_regex(words, _TRAILING_PUNCTUATION, r"\1 \2")
        is_alpha = np.array(pc.utf8_is_alpha(words))
        has_trailing_punct = np.array(pc.not_equal(split_words, words))
        for mask, encode in (
            (is_alpha, self._encode_together),
            (has_trailing_punct, self._look_up),
            (~is_alpha & ~has_trailing_punct, self._plain.encode),
        ):
            if mask.any():
                ids, counts = encode(split_words.filter(mask))
                entries["start"][mask] = (
                    self._store(ids) + lengths_to_offsets(counts)[:-1]
                )
                entries["count"][mask] = counts
        self._slots[_get_cache_slots(hashes)] = entries
        return entries

    def _encode_together(self, words: pa.Array) -> Encoded:
        """Encode words in space-joined batches, then split the result on end-of-word tokens.

        Tokenizing a few long texts is faster than tokenizing many short ones.
        """
        batch_sizes = run_lengths(np.arange(0, len(words), _WORDS_PER_TEXT), len(words))
        ids, _ = self._plain.encode(
            pc.binary_join(to_list_array(words, batch_sizes), " ")
        )
        word_ends = np.flatnonzero(self._ends_word[ids])
        if len(word_ends) != len(words):
            return self._plain.encode(words)
        return ids, np.diff(word_ends, prepend=-1)

    def _store(self, ids: np.ndarray) -> int:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = ids
        return start


def _get_cache_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (WORD_CACHE_SLOTS - 1)
