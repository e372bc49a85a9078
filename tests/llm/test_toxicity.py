"""Test Kneser-Ney log ratios against their definition, and accuracy on held-out synthetic text."""

import random

import numpy as np
import pytest

from lull.llm.kneser_ney import DISCOUNT, BigramCounts, LogRatios, WordCounts
from lull.llm.toxicity import fit_toxicity
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, frame, generate_words
from tests.support import collect_tuples

LABEL_SCHEMA = "doc_id long, toxic int"


def test_log_ratios_match_normalized_reference_distributions():
    counts = np.random.default_rng(0).integers(0, 4, (5, 5, 2))
    continuations = (counts > 0).sum(axis=0)
    words, contexts, next_words = (
        np.array(v, np.uint64) for v in ([1, 3], [0, 0, 2], [1, 2, 4])
    )
    discounted_unigrams = np.zeros((5, 2))
    discounted_bigrams = np.zeros((5, 5, 2))
    discounted_unigrams[words] = np.maximum(continuations[words] - DISCOUNT, 0)
    discounted_bigrams[contexts, next_words] = np.maximum(
        counts[contexts, next_words] - DISCOUNT, 0
    )
    backoff_counts = (continuations - discounted_unigrams).sum(axis=1, keepdims=True)
    unigram_probs = discounted_unigrams / continuations.sum(axis=0)
    unigram_probs += (
        (1 - unigram_probs.sum(axis=0)) * backoff_counts / backoff_counts.sum()
    )
    bigram_probs = discounted_bigrams / counts.sum(axis=1, keepdims=True)
    bigram_probs += (1 - bigram_probs.sum(axis=1, keepdims=True)) * unigram_probs
    assert np.allclose(bigram_probs.sum(axis=1), 1)

    context_totals = counts.sum(axis=1)[contexts]
    log_ratios = LogRatios(
        WordCounts(words, continuations[words], continuations.sum(axis=0)),
        BigramCounts(
            contexts,
            next_words,
            counts[contexts, next_words],
            context_totals,
            continuations[next_words],
        ),
    )
    all_bigrams = np.indices((5, 5), np.uint64).reshape(2, -1)
    assert np.allclose(
        log_ratios.of(*all_bigrams),
        np.log(bigram_probs[..., 1] / bigram_probs[..., 0]).ravel(),
    )


def make_labelled_text(doc_id):
    """Generate a text that is toxic for every fifth ID.

    Toxic texts contain synthetic insults or a phrase whose words are individually benign.
    """
    rng = random.Random(doc_id)
    words = generate_words(rng, rng.randrange(40, 200), vocabulary=20_000)
    benign_words = (
        ["go", "away"] if doc_id % 2 else generate_words(rng, 9, vocabulary=20_000)
    )
    injected_terms = {0: ["Grobnak!", "“zlurt”"], 5: ["go away"]}.get(
        doc_id % 10, benign_words
    )
    for _ in range(len(words) // 20):
        words.insert(rng.randrange(0, len(words), 3), rng.choice(injected_terms))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    # Duplicate one toxic text often enough that raw counts would mark all of its words as toxic.
    docs = [(doc_id, make_labelled_text(max(doc_id, 0))) for doc_id in range(-39, 600)]
    labels = [(doc_id, int(doc_id < 0 or doc_id % 5 == 0)) for doc_id, _ in docs]
    labels += [(1, None), (None, 1), (9_999, 1), (5, 0)]
    docs_df = frame(spark, [*docs, (3, None), (None, "x")])
    return fit_toxicity(
        docs_df, frame(spark, labels, LABEL_SCHEMA), max_docs_per_class=400
    )


def test_classifies_held_out_texts(spark, model):
    docs = [(doc_id, make_labelled_text(doc_id)) for doc_id in range(1_000, 1_500)]
    scores = collect_by_id(model.score(frame(spark, docs)), "score")
    misclassified_ids = [
        doc_id
        for doc_id, (score,) in scores.items()
        if (score >= 0.3) != (doc_id % 5 == 0)
    ]
    assert len(misclassified_ids) <= 5


def test_scores_edge_cases_low_and_detects_toxicity_at_end_of_long_text(spark, model):
    benign_text = make_labelled_text(0).replace("Grobnak", "").replace("zlurt", "")
    long_text = "fine " * 200_000 + "zlurt " * 20_000
    docs = [*enumerate([*EDGE_CASE_TEXTS, benign_text]), (0, None), (99, long_text)]
    scores_df = model.score(frame(spark, [*docs, (None, "no id")]))
    *benign_rows, (_, toxic_score) = collect_tuples(scores_df, "doc_id", "score")
    assert len(benign_rows) == len(docs) - 1
    assert all(0 <= score < 0.1 for _, score in benign_rows) and 0.9 < toxic_score <= 1


def test_unseen_insult_variants_back_off_to_stem(spark):
    def make_text(doc_id, *extra_words):
        return " ".join(
            [
                *generate_words(random.Random(doc_id), 80, vocabulary=20_000),
                *extra_words,
            ]
        )

    # Each synthetic insult variant appears in two documents, and one document lists part numbers.
    variants = [
        f"grübn{vowel}{consonant}" for vowel in "aeiou" for consonant in "klmnr"
    ] * 2
    part_numbers = [f"part{number:03d}" for number in range(200)]
    toxic_texts = [
        make_text(0, *part_numbers),
        *(make_text(doc_id, variant) for doc_id, variant in enumerate(variants, 1)),
    ]
    docs = list(
        enumerate([*toxic_texts, *map(make_text, range(len(toxic_texts), 300))])
    )
    labels_df = frame(
        spark,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id, _ in docs],
        LABEL_SCHEMA,
    )
    fitted_model = fit_toxicity(frame(spark, docs), labels_df)
    unseen_words = ["Grübnöß", "grübneks", "grün", "grübnerischerweise", "part777"]
    scores_df = fitted_model.score(
        frame(
            spark,
            [
                (doc_id, make_text(900, word))
                for doc_id, word in enumerate(unseen_words)
            ],
        )
    )
    assert [
        doc_id
        for doc_id, score in collect_tuples(scores_df, "doc_id", "score")
        if score >= 0.3
    ] == [0, 1]


def test_insufficient_labels_yield_constant_score(spark):
    docs_df = frame(spark, [(1, "a b"), (2, None), (3, "c")])
    untrained_model = fit_toxicity(docs_df.limit(0), frame(spark, [], LABEL_SCHEMA))
    assert collect_tuples(untrained_model.score(docs_df), "score") == [(0.0,)] * 3
    assert untrained_model.score(docs_df.limit(0)).isEmpty()
    single_class_model = fit_toxicity(docs_df, frame(spark, [(2, 1)], LABEL_SCHEMA))
    assert (
        collect_tuples(single_class_model.score(docs_df), "score")
        == [(pytest.approx(2 / 3),)] * 3
    )
