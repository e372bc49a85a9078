"""Score toxicity by comparing a toxic and a non-toxic Kneser-Ney language model.

Each document gets a log-likelihood ratio per word, which Platt scaling converts to a probability.
An n-gram has class-specific counts only if its frequency differs significantly between classes.
All other n-grams, including all rare ones, are smoothed with backoff counts shared by both classes,
so they add no noise to the score. As an intermediate step, words too rare to be significant back
off to their stem if it is significantly toxic, which pools counts across inflected forms.

Unigrams and bigrams both use continuation counts, the number of distinct words preceding an n-gram.
Duplicate documents and repeated lines therefore carry no more weight than a single occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from lull.llm.arrays import iter_chunks
from lull.llm.corpus import texts
from lull.llm.kneser_ney import BigramCounts, LogRatios, WordCounts
from lull.llm.stems import SUFFIX_LENGTHS, Stems, generate_stems
from lull.llm.words import ALPHANUMERIC, Words, combine
from lull.session import materialize, scratch_scope

_CLASSES = ("ordinary", "toxic")
# Latin-1, general and CJK punctuation and spaces. ALPHANUMERIC already excludes the ASCII ones.
_WIDE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_MIN_G_STATISTIC = 10.0
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the logistic calibration of their per-word log ratio."""

    ratios: LogRatios
    stems: Stems
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_words, log_ratio, score`` for each full text, without a shuffle.

        ``score`` is between 0 and 1 and depends only on the text. A null or empty text is scored as
        neutral. Duplicate rows are each scored; rows with a null id are skipped.
        """
        logit = col("log_ratio") * self.slope + self.intercept
        scored = _compute_log_ratios(
            texts(docs).select("doc_id", "text"), self.ratios, self.stems
        )
        return scored.withColumn("score", 1 / (1 + exp(-logit)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_docs_per_class: int = 20_000,
    max_ngrams: int = 100_000,
    chance_ngrams: int = 300,
    min_rate_ratio: float = 4.0,
) -> ToxicityModel:
    """Fit a model on the full texts in ``doc_id, text`` labeled 0 or 1 in ``doc_id, toxic``.

    At most ``max_docs_per_class`` documents per class are sampled, by a hash of their ids. An
    n-gram is class-specific if its rate is at least ``min_rate_ratio`` times as high in one class
    and it passes a significance threshold that fewer than ``chance_ngrams`` n-grams would pass by
    chance. The model keeps the ``max_ngrams`` most significant bigrams, and as many words and stems.

    Null labels are ignored, and conflicting labels resolve to toxic. If no n-gram is
    class-specific, every text scores the smoothed fraction of toxic labels. If there are no toxic
    labels, every text scores zero.
    """
    rows = texts(docs).select("doc_id", "text")
    with scratch_scope():
        valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
            "toxic IN (0, 1)"
        )
        matched_labels = valid_labels.join(rows, "doc_id", "left_semi")
        doc_labels = materialize(
            matched_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        class_sizes = np.array(
            doc_labels.agg(count_if(col("toxic") == 0), F.sum("toxic")).first()
        )
        ordinary, toxic = (
            doc_labels.filter(col("toxic") == label)
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(max_docs_per_class)
            for label in (0, 1)
        )
        sample = rows.join(broadcast(ordinary.union(toxic)), "doc_id").select(
            "toxic", "text"
        )
        ratios, stems = _fit_language_models(
            sample, max_ngrams, chance_ngrams, min_rate_ratio
        )
        if not class_sizes[1]:
            return ToxicityModel(ratios, stems, 0.0, -np.inf)
        scored = _compute_log_ratios(sample, ratios, stems).toArrow()
        scored = scored.sort_by([("toxic", "ascending"), ("log_ratio", "ascending")])
    coefs = _fit_platt_scaling(
        scored["log_ratio"].to_numpy(), scored["toxic"].to_numpy(), class_sizes
    )
    return ToxicityModel(ratios, stems, *coefs)


def _tokenize(chunk: pa.RecordBatch) -> Words:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(chunk["text"]), _WIDE_PUNCTUATION, " "
    )
    return Words(normalized, ALPHANUMERIC)


def _lag_values(values: np.ndarray, words: Words) -> np.ndarray:
    """Return the previous word's value for each word, or zero at the start of a text."""
    shifted = np.roll(values, 1)
    shifted[words.first[:-1][words.counts > 0]] = 0
    return shifted


def _compute_log_ratios(rows: DataFrame, ratios: LogRatios, stems: Stems) -> DataFrame:
    """Replace ``text``, the second of two columns, with its word count and mean log ratio."""
    (key_col, key_type), _ = rows.dtypes

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = _tokenize(chunk)
            hashes = words.hashes()
            word_ratios = ratios.of(
                _lag_values(hashes, words), hashes, stems.preferred(words, hashes)
            )
            doc_indices = np.repeat(np.arange(len(chunk)), words.counts)
            centered_sums = np.bincount(
                doc_indices, word_ratios - ratios.neutral, len(chunk)
            )
            mean = centered_sums / np.maximum(words.counts, 1) + ratios.neutral
            columns = [chunk[key_col], words.counts, mean]
            yield pa.record_batch(columns, names=[key_col, "n_words", "log_ratio"])

    return rows.mapInArrow(
        score_batches, f"{key_col} {key_type}, n_words long, log_ratio double"
    )


def _count_bigrams(sample: DataFrame) -> DataFrame:
    """Compute per-class continuation counts and document frequencies by ``context`` and ``word``.

    ``count`` is the continuation count, and ``docs`` counts the documents containing the bigram.
    ``word_docs`` counts the documents where the word first occurs in this bigram, so summing it
    over contexts gives the word's document frequency. Hashes of preceding words are truncated to
    16 bits to bound the size of the collected set.
    """

    def flag_first_occurrences(keys: np.ndarray) -> np.ndarray:
        flags = np.zeros(len(keys), bool)
        flags[np.unique(keys, return_index=True)[1]] = True
        return flags

    def extract_bigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = _tokenize(chunk)
            word = words.hashes()
            context = _lag_values(word, words)
            doc_indices = np.repeat(
                np.arange(len(chunk), dtype=np.uint64), words.counts
            )
            yield pa.record_batch(
                {
                    "toxic": chunk["toxic"].take(doc_indices),
                    "before": _lag_values(context, words).astype(np.int16),
                    "context": context.view(np.int64),
                    "word": word.view(np.int64),
                    "docs": flag_first_occurrences(
                        combine(combine(context, word), doc_indices)
                    ),
                    "word_docs": flag_first_occurrences(combine(word, doc_indices)),
                }
            )

    schema = "toxic int, before short, context long, word long, docs boolean, word_docs boolean"
    measures = {
        "count": "size(collect_set(before) FILTER (WHERE toxic = {}))",
        "docs": "count_if(toxic = {} AND docs)",
        "word_docs": "count_if(toxic = {} AND word_docs)",
    }
    agg_exprs = (
        expr(template.format(label)).alias(f"{name}_{measure}")
        for label, name in enumerate(_CLASSES)
        for measure, template in measures.items()
    )
    bigrams = sample.mapInArrow(extract_bigrams, schema).groupBy("context", "word")
    return materialize(bigrams.agg(*agg_exprs))


def _build_vocabulary(sample: DataFrame) -> DataFrame:
    """Map each ``word`` hash to its ``spelling``."""

    def extract_unique_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = _tokenize(chunk)
            hashes, first_indices = np.unique(
                words.hashes().view(np.int64), return_index=True
            )
            yield pa.record_batch(
                {"word": hashes, "spelling": words.strings(first_indices)}
            )

    chunk_words = sample.select("text").mapInArrow(
        extract_unique_words, "word long, spelling string"
    )
    return chunk_words.groupBy("word").agg(F.min("spelling").alias("spelling"))


def _count_stems(
    words: DataFrame, select_significant: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate ``words`` by stem and return the significant stems, highest-ranked first.

    Stems are derived from ``spelling``, and each word counts only toward its highest-ranked stem.
    At least one word per stem must have multiple independent occurrences, since a single document
    may contain a long word list.
    """

    def aggregate_by_stem(word_stems: DataFrame, *extra_keys: str) -> DataFrame:
        stems = word_stems.groupBy("stem", *extra_keys).agg(
            *(F.sum(f"{c}_count").alias(f"{c}_count") for c in _CLASSES),
            *(
                F.sum(count).alias(f"{c}_docs")
                for c, count in zip(_CLASSES, _independent_counts())
            ),
            bool_or(sum(_independent_counts()) > 1).alias("recurs"),
        )
        return select_significant(stems.filter("recurs"))

    word_counts = materialize(words.drop("word"))
    candidates = word_counts.withColumn(
        "stem", explode(generate_stems(col("spelling")))
    )
    stem_ranks = broadcast(
        aggregate_by_stem(candidates).select("stem", col("evidence").alias("rank"))
    )
    best_stem = F.max(struct("rank", "stem")).alias("best")
    assigned = (
        candidates.join(stem_ranks, "stem")
        .groupBy(word_counts.columns)
        .agg(best_stem)
        .select("*", "best.*")
    )
    return aggregate_by_stem(assigned, "rank").orderBy(desc("rank"), desc("stem"))


def _fit_language_models(
    sample: DataFrame, max_ngrams: int, chance_ngrams: int, min_ratio: float
) -> tuple[LogRatios, Stems]:
    """Fit both models on at most ``max_ngrams`` class-specific bigrams, words and stems each."""
    bigrams = _count_bigrams(sample)
    words = materialize(
        bigrams.groupBy("word").agg(
            *(count_if(col(f"{c}_count") > 0).alias(f"{c}_count") for c in _CLASSES),
            *(F.sum(f"{c}_word_docs").alias(f"{c}_docs") for c in _CLASSES),
        )
    )
    totals = np.array(
        [n or 0 for n in words.agg(*(F.sum(f"{c}_count") for c in _CLASSES)).first()]
    )
    # The p-value of a G statistic of g is below exp(-g / 2).
    g_threshold = max(2 * math.log1p(totals.sum() / chance_ngrams), _MIN_G_STATISTIC)

    def select_significant(
        ngrams: DataFrame, *keys: str, num_tests: int = 1
    ) -> DataFrame:
        priors = (totals + 1) / (totals + 1).sum()
        scored = ngrams.withColumn("evidence", _g_statistic(priors, min_ratio))
        significant = scored.filter(
            col("evidence") >= g_threshold + 2 * math.log(num_tests)
        )
        return significant.orderBy(desc("evidence"), *keys).limit(max_ngrams)

    def select_toxic_stems(stems: DataFrame) -> DataFrame:
        has_higher_toxic_rate = col("toxic_docs") * int(totals[0]) > col(
            "ordinary_docs"
        ) * int(totals[1])
        return select_significant(
            stems.filter(has_higher_toxic_rate), "stem", num_tests=len(SUFFIX_LENGTHS)
        )

    top_bigrams = materialize(select_significant(bigrams, "context", "word"))
    context_bigrams = bigrams.join(
        broadcast(top_bigrams.select("context")), "context", "left_semi"
    )
    context_totals = context_bigrams.groupBy("context").agg(
        *(F.sum(f"{c}_count").alias(f"{c}_context") for c in _CLASSES)
    )
    last_word_counts = words.select(
        "word", *(col(f"{c}_count").alias(f"{c}_last") for c in _CLASSES)
    )
    bigram_table = (
        last_word_counts.join(broadcast(top_bigrams), "word")
        .join(context_totals, "context")
        .toArrow()
    )
    bigram_table = bigram_table.sort_by(
        [("context", "ascending"), ("word", "ascending")]
    )
    unigram_table = select_significant(words, "word").toArrow()
    selected_words = broadcast(
        select_significant(words, "word")
        .select("word")
        .union(top_bigrams.select("word"))
    )
    remaining_words = words.join(selected_words, "word", "left_anti").join(
        _build_vocabulary(sample), "word"
    )
    stem_table = _count_stems(remaining_words, select_toxic_stems).toArrow()
    stems = Stems(stem_table["stem"].combine_chunks())
    counts = np.vstack(
        [_stack_by_class(table, "count") for table in (unigram_table, stem_table)]
    )
    ratios = LogRatios(
        WordCounts(
            np.append(_get_hashes(unigram_table, "word"), stems.keys), counts, totals
        ),
        BigramCounts(
            *(_get_hashes(bigram_table, name) for name in ("context", "word")),
            *(
                _stack_by_class(bigram_table, measure)
                for measure in ("count", "context", "last")
            ),
        ),
    )
    return ratios, stems


def _independent_counts() -> list[Column]:
    """Estimate independent occurrences per class as min(continuation count, document frequency)."""
    return [least(f"{c}_count", f"{c}_docs") for c in _CLASSES]


def _g_statistic(priors: np.ndarray, min_ratio: float) -> Column:
    """Compute the G statistic for the null hypothesis that class counts follow ``priors``.

    Return zero unless the class rates differ by a factor of at least ``min_ratio``, regardless of
    corpus size.
    """
    counts = _independent_counts()
    rates = [n / float(prior) for n, prior in zip(counts, priors)]
    terms = [
        coalesce(n * log(rate / sum(counts)), lit(0)) for n, rate in zip(counts, rates)
    ]
    return when(
        greatest(*rates) >= min_ratio * least(*rates), 2 * sum(terms)
    ).otherwise(0)


def _get_hashes(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy().view(np.uint64)


def _stack_by_class(table: pa.Table, measure: str) -> np.ndarray:
    return np.column_stack([table[f"{name}_{measure}"].to_numpy() for name in _CLASSES])


def _fit_platt_scaling(
    values: np.ndarray, labels: np.ndarray, class_sizes: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by Platt scaling, reweighting each class to its pre-sampling size."""
    weights = (class_sizes / np.maximum(np.bincount(labels, minlength=2), 1))[labels]
    targets = np.array(
        [1 / (class_sizes[0] + 2), (class_sizes[1] + 1) / (class_sizes[1] + 2)]
    )[labels]
    mean = values.mean()
    scale = max(values.std(), 1e-9)
    design = np.column_stack([(values - mean) / scale, np.ones(len(values))])

    def loss(coefs: np.ndarray) -> float:
        logits = design @ coefs
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = np.exp(-np.logaddexp(0, -design @ coefs))
        hessian = (
            design.T * weights * predicted * (1 - predicted)
        ) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (weights * (predicted - targets)))
        coefs = min((coefs - step / 2**halvings for halvings in range(8)), key=loss)
    return float(coefs[0] / scale), float(coefs[1] - coefs[0] * mean / scale)
