"""Language-agnostic stemming by stripping short suffixes.

Each word has up to four candidate stems. Corpus counts determine which are informative, so no
language-specific rules are needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, left, length

from lull.llm.words import Words, mix64

# Lengths in characters.
SUFFIX_LENGTHS = (1, 2, 3, 4)
_MIN_STEM_LENGTH = 3


def generate_stems(word: Column) -> Column:
    """Return the candidate stems of a word."""
    candidates = array(
        *(left(word, length(word) - suffix_len) for suffix_len in SUFFIX_LENGTHS)
    )
    return F.filter(candidates, lambda stem: length(stem) >= _MIN_STEM_LENGTH)


class Stems:
    """Stems in priority order, with ``keys`` that differ from the hashes of identical words."""

    def __init__(self, stems: pa.StringArray) -> None:
        self._stems = stems
        self.keys = (
            mix64(Words(stems).hashes()) if len(stems) else np.zeros(0, np.uint64)
        )

    def preferred(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Return the key of each word's highest-priority stem, or zero if it has none."""
        if not len(self._stems):
            return np.zeros_like(hashes)
        _, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        unique_words = words.strings(first_indices)
        candidates = (
            pc.utf8_slice_codeunits(unique_words, 0, -suffix_len)
            for suffix_len in SUFFIX_LENGTHS
        )
        stem_indices = pc.min_element_wise(
            *(pc.index_in(stems, self._stems) for stems in candidates)
        )
        return pa.array(self.keys).take(stem_indices).fill_null(0).to_numpy()[inverse]
