"""An in-memory subtree of a word-level suffix tree.

It is stored as suffix ranks and a longest common prefix (LCP) array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lull.llm.arrays import concat_ranges


class SuffixTree:
    """A suffix tree over the given suffixes, each a string of words separated by single spaces.

    The leaves under an internal node are contiguous in sorted order, and the node's depth is the
    minimum LCP length, in words, of adjacent leaves in that range. With ``backwards``, words are
    read in reverse order, which gives the tree of the reversed text.
    """

    def __init__(self, suffixes: pa.Array, backwards: bool = False) -> None:
        words = pc.split_pattern(suffixes, " ")
        lengths = pc.list_value_length(words).to_numpy()
        leaf = np.repeat(np.arange(len(words)), lengths)
        depth = concat_ranges(np.zeros(len(words), np.int64), lengths)
        symbols = np.zeros((len(words), lengths.max() + 1), np.int32)
        codes = words.flatten().dictionary_encode().indices.to_numpy() + 1
        symbols[leaf, lengths[leaf] - 1 - depth if backwards else depth] = codes

        order = np.argsort(symbols.view(f"S{symbols.strides[0]}").ravel())
        sorted_symbols = symbols[order]
        # Zero terminates every suffix and always counts as a mismatch, even against another zero.
        mismatches = (sorted_symbols[1:] != sorted_symbols[:-1]) | (
            sorted_symbols[1:] == 0
        )
        self._shared = np.concatenate([[0], mismatches.argmax(axis=1)])
        self._rank = np.argsort(order)

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of each leaf's highest ancestor that is at least ``depth`` deep.

        Leaves share an id if and only if they begin with the same ``depth`` words.
        """
        return np.cumsum(self._shared < depth)[self._rank]
