"""Two interpolated Kneser-Ney bigram models that back off to shared counts.

For class ``c``, where ``own`` is the discounted count of an in-vocabulary n-gram, or else zero::

    P_c(w | v) = own_c(v w) / N_c(v .) + gamma_c(v) * P_c(w)
    P_c(w)     = own_c(w) / N_c(. .)   + gamma_c    * P_shared(w)

``P_shared`` is proportional to the counts that neither class retains, and each ``gamma`` is its
level's backoff weight. Only the log ratio of the two models is needed. ``P_shared`` cancels out for
out-of-vocabulary (OOV) words, so model size depends only on the in-vocabulary n-grams.

OOV words sharing an in-vocabulary stem count as one vocabulary entry, whose probability both
classes split identically. Each such word, seen in training or not, gets the log ratio of its stem.

Counts are arrays with one column for the non-toxic class and one for the toxic class.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lull.llm.words import combine

DISCOUNT = 0.75


@dataclass(frozen=True)
class WordCounts:
    """In-vocabulary words and stems, their continuation counts and the ``total`` over all words."""

    words: np.ndarray
    counts: np.ndarray
    total: np.ndarray


@dataclass(frozen=True)
class BigramCounts:
    """In-vocabulary bigrams, with their context totals and the counts of their second words."""

    contexts: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    context_totals: np.ndarray
    word_counts: np.ndarray


class _LookupTable:
    """Vectorized lookup of values by 64-bit key."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self._keys = keys[order]
        self._values = values[order]

    def get(self, keys: np.ndarray, default: np.ndarray | float) -> np.ndarray:
        if not len(self._keys):
            return np.broadcast_to(default, keys.shape)
        indices = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[indices] == keys, self._values[indices], default)


class LogRatios:
    """``log P_toxic - log P_nontoxic`` in backoff form. ``neutral`` is the value for OOV words."""

    def __init__(self, words: WordCounts, bigrams: BigramCounts) -> None:
        total = np.maximum(words.total, 1)
        retained = _apply_discount(words.counts).sum(axis=0)
        gamma = 1 - retained / total

        def compute_unigram_probs(
            counts: np.ndarray, in_vocab: np.ndarray
        ) -> np.ndarray:
            discounted = _apply_discount(counts) * in_vocab[:, None]
            shared_probs = (counts - discounted).sum(axis=1, keepdims=True) / (
                total - retained
            ).sum()
            return discounted / total + gamma * shared_probs

        discounted_probs = _apply_discount(bigrams.counts) / np.maximum(
            bigrams.context_totals, 1
        )
        contexts, context_indices = np.unique(bigrams.contexts, return_inverse=True)
        context_gamma = np.ones((len(contexts), 2))
        np.subtract.at(context_gamma, context_indices, discounted_probs)
        backoff_probs = compute_unigram_probs(
            bigrams.word_counts, np.isin(bigrams.words, words.words)
        )

        self.neutral = float(np.log(gamma[1] / gamma[0]))
        vocab_probs = compute_unigram_probs(
            words.counts, np.ones(len(words.words), bool)
        )
        # Words known only as the end of a bigram do not back off to a stem, so they stay neutral.
        bigram_only_words = np.setdiff1d(bigrams.words, words.words)
        word_log_ratios = np.append(
            _log_ratio(vocab_probs), np.full(len(bigram_only_words), self.neutral)
        )
        self._words = _LookupTable(
            np.append(words.words, bigram_only_words), word_log_ratios
        )
        self._contexts = _LookupTable(contexts, _log_ratio(context_gamma))
        self._bigrams = _LookupTable(
            combine(bigrams.contexts, bigrams.words),
            _log_ratio(
                discounted_probs + context_gamma[context_indices] * backoff_probs
            ),
        )

    def of(
        self, contexts: np.ndarray, words: np.ndarray, stems: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each word's log ratio given its context; OOV words back off to ``stems``."""
        oov_log_ratios = (
            self.neutral if stems is None else self._words.get(stems, self.neutral)
        )
        backoff_log_ratios = self._contexts.get(contexts, 0.0) + self._words.get(
            words, oov_log_ratios
        )
        return self._bigrams.get(combine(contexts, words), backoff_log_ratios)


def _apply_discount(counts: np.ndarray) -> np.ndarray:
    return np.maximum(counts - DISCOUNT, 0)


def _log_ratio(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities[:, 1] / probabilities[:, 0])
