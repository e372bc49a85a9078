"""Test collision counting against all-pairs comparison for target recall and no false positives."""

import math
from collections import Counter

import numpy as np
import pytest

from lull.llm import embeddings
from lull.llm.collisions import calibrate, count_collisions
from lull.llm.embeddings import near_duplicates
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, frame
from tests.support import collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def make_vector_at_cosine(rng, vector, cosine):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(unit))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def assign_shuffled_ids(rng, vectors):
    return list(
        zip(rng.permutation(len(vectors)).tolist(), (v.tolist() for v in vectors))
    )


def test_collision_counts_match_brute_force():
    queries, points = (
        np.random.default_rng(n).standard_normal((n, 8)) for n in (30, 255)
    )
    expected = (np.abs(queries[:, None] - points) < 0.7).sum(axis=2)
    assert np.array_equal(count_collisions(queries, points, 0.7), expected)


def test_calibration_scales_with_recall_and_vector_count():
    baseline, high_recall = (
        calibrate(10**5, 0.9, recall, 32, 512) for recall in (0.9, 0.999)
    )
    assert (
        high_recall.min_collisions < baseline.min_collisions
        and high_recall.tables > baseline.tables
    )
    assert calibrate(10**8, 0.9, 0.9, 32, 512).bits == baseline.bits + 10


def test_meets_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((1_200, 64))
    neighbours = [
        make_vector_at_cosine(rng, v, 0.9001 if n % 6 else 0.8999)
        for n, v in enumerate(base_vectors)
    ]
    vectors = assign_shuffled_ids(rng, [*base_vectors, *neighbours])
    actual = collect_by_id(
        near_duplicates(frame(spark, vectors, VECTOR_SCHEMA), cell_size=64),
        "component_id",
    )
    edges = {(root, vec_id) for vec_id, (root,) in actual.items() if root != vec_id}
    expected = {tuple(sorted(pair)) for pair in brute_force.find_cosine_pairs(vectors)}
    assert len(expected) == 1_000 and edges <= expected and len(edges) >= 960


@pytest.mark.parametrize(
    "closeness", [0.999, 0.987], ids=["one ball", "partly in a ball"]
)
def test_splits_skewed_group_and_counts_each_edge_once(spark, closeness):
    rng = np.random.default_rng(2)
    centre, *others = rng.standard_normal((200, 32))
    neighbours = [make_vector_at_cosine(rng, centre, closeness) for _ in range(200)]
    vectors = assign_shuffled_ids(
        rng,
        [*neighbours, *others, *[neighbours[0]] * 50, *[others[0]] * 3, others[1] * 2],
    )
    edges = brute_force.find_cosine_pairs(vectors)
    degrees = Counter(vec_id for edge in edges for vec_id in edge)
    roots = brute_force.components(dict(vectors), edges)
    result = near_duplicates(frame(spark, vectors, VECTOR_SCHEMA), cell_size=24)
    actual = collect_by_id(result, "n_links", "component_id", "kept")
    assert actual == {
        vec_id: (degrees[vec_id], root, vec_id == root)
        for vec_id, root in roots.items()
    }


def test_tight_cluster_skips_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    original_tiles = embeddings._tiles
    tile_row_counts = []
    centre = rng.standard_normal(32)
    vectors = assign_shuffled_ids(
        rng, [make_vector_at_cosine(rng, centre, 0.999) for _ in range(3_000)]
    )

    def tiles_spy(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(embeddings, "_tiles", tiles_spy)
    result = near_duplicates(frame(spark, vectors, VECTOR_SCHEMA), cell_size=24)
    assert collect_tuples(result.select("n_links", "component_id").distinct()) == [
        (2_999, 0)
    ]
    assert tile_row_counts == [0]


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    valid_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (22, [1.0, 0.0, 0.0]),
        (23, [0.0, 1.0]),
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        *valid_rows,
        valid_rows[-1],
        (None, [1.0, 0.0]),
    ]
    result = near_duplicates(
        frame(spark, rows, VECTOR_SCHEMA.replace("float", "double"))
    )
    expected = [(20, 1, 20), (21, 1, 20), (22, 0, 22), (23, 1, 23), (23, 1, 23)]
    assert collect_tuples(result.drop("kept")) == [
        *((n, 0, n) for n in range(12)),
        *expected,
    ]


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicates(frame(spark, [], VECTOR_SCHEMA)).isEmpty()
