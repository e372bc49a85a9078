"""Build shingle sets for a chunk of texts and extract their prefixes for prefix filtering."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lull.llm.arrays import lengths_to_offsets, concat_ranges, run_starts
from lull.llm.words import Words, combine, hash_ngrams

# Number of high-order hash bits used to map a shingle to a shared frequency counter.
SLOT_BITS = 23
_LEVEL_BITS = 6


def get_counter_slots(shingles: np.ndarray) -> np.ndarray:
    """Return the frequency counter index of each shingle."""
    return (shingles >> 64 - SLOT_BITS).view(np.int64)


class ShingleSets:
    """The sorted, distinct shingle hashes of each text, concatenated in ``values``.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``width`` words yields a single shingle, and a text with no words yields none.
    """

    def __init__(self, texts: pa.Array, width: int) -> None:
        words = Words(pc.ascii_lower(texts))
        hashes, counts = words.hashes(), words.counts
        padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
        if padding.any():
            hashes = np.insert(hashes, np.repeat(words.first[1:], padding), 0)
            counts = counts + padding
        sizes = np.maximum(counts - width + 1, 0)
        values = hash_ngrams(hashes, width)[
            concat_ranges(lengths_to_offsets(counts)[:-1], sizes)
        ]
        _sort_segments(values, lengths_to_offsets(sizes))
        distinct_indices = run_starts(
            values, np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        )
        self.values = values[distinct_indices]
        self._offsets = np.searchsorted(distinct_indices, lengths_to_offsets(sizes))
        self.sizes = np.diff(self._offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        bounds = pairwise(self._offsets.tolist())
        return [xxhash.xxh3_128_digest(self.values[start:end]) for start, end in bounds]

    def prefixes(
        self,
        order_seed: int,
        levels: np.ndarray,
        threshold_pct: int,
        extra_tokens: np.ndarray | int = 0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's prefix tokens and length under the global ordering for ``order_seed``.

        Under any ordering, two sets with a Jaccard similarity of at least ``threshold_pct`` percent
        share a prefix token, plus one more for each of the ``extra_tokens`` added to both prefixes.
        Every ordering sorts by frequency level, rarest first, and permutes the tokens within a
        level according to its seed.
        """
        level = levels[get_counter_slots(self.values)].astype(np.uint64)
        tokens = (
            level << 64 - _LEVEL_BITS | combine(self.values, order_seed) >> _LEVEL_BITS
        )
        _sort_segments(tokens, self._offsets)
        min_overlap = -(-self.sizes * threshold_pct // 100)
        lengths = np.minimum(self.sizes, self.sizes - min_overlap + 1 + extra_tokens)
        return (
            tokens[concat_ranges(self._offsets[:-1], lengths)].view(np.int64),
            lengths,
        )


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
