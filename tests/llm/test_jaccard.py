"""Test that the filtered, pivot-based similarity join matches all-pairs Jaccard clustering."""

import random

from lull.llm import jaccard
from lull.llm.jaccard import SimilarityConfig, cluster_by_jaccard
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    apply_random_edits,
    frame,
    generate_mixed_corpus,
    generate_words,
)
from tests.support import collect_tuples


def spy_on_pair_counts(monkeypatch, step_name):
    """Record the number of candidate pairs passed to a join step in each iteration."""
    original_step = getattr(jaccard, step_name)
    pair_counts = []

    def step_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_step(pairs_df, *args)

    monkeypatch.setattr(jaccard, step_name, step_spy)
    return pair_counts


def test_clusters_match_brute_force(spark):
    docs = generate_mixed_corpus(3)
    result = cluster_by_jaccard(frame(spark, [*docs, docs[40], (None, "one")]))
    assert result.count() == len(docs) + 1
    assert collect_by_id(
        result, "n_shingles", "component_id"
    ) == brute_force.jaccard_groups(docs)


def test_extra_orderings_prune_skewed_buckets_without_losing_matches(
    spark, monkeypatch
):
    rng = random.Random(4)
    docs = [(n, " ".join(generate_words(rng, 10, vocabulary=24))) for n in range(300)]
    candidate_counts = spy_on_pair_counts(monkeypatch, "_filtered")
    filtered_counts = spy_on_pair_counts(monkeypatch, "_verified")
    result = cluster_by_jaccard(
        frame(spark, docs), SimilarityConfig(width=1, percent=70)
    )
    expected = brute_force.jaccard_groups(docs, width=1, percent=70)
    assert collect_by_id(result, "n_shingles", "component_id") == expected
    assert 100 < len({root for _, root in expected.values()}) < 290
    assert len(candidate_counts) > 2 and sum(filtered_counts) < 0.8 * sum(
        candidate_counts
    )


def test_large_clusters_need_near_linear_comparisons(spark, monkeypatch):
    rng = random.Random(5)
    base_words = generate_words(rng, 200)
    texts = [apply_random_edits(rng, base_words, 3) for _ in range(1_000)] + [
        generate_words(rng, 50)
    ] * 1_000
    candidate_counts = spy_on_pair_counts(monkeypatch, "_filtered")
    result = cluster_by_jaccard(frame(spark, list(enumerate(map(" ".join, texts)))))
    assert collect_tuples(result.groupBy("component_id").count()) == [
        (0, 1_000),
        (1_000, 1_000),
    ]
    assert sum(candidate_counts) < 5_000


def test_threshold_is_inclusive_and_duplicate_id_merges_clusters(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    docs = [
        (1, make_text("a", 100)),
        (2, make_text("a", 80)),
        (3, make_text("b", 100)),
        (4, make_text("b", 79)),
    ]
    docs += [(5, "left"), (6, "right"), (7, "LEFT"), (7, "right")]
    actual = collect_by_id(cluster_by_jaccard(frame(spark, docs)), "component_id")
    assert actual == {1: (1,), 2: (1,), 3: (3,), 4: (4,), 5: (5,), 6: (5,), 7: (5,)}


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(frame(spark, [])).isEmpty()
