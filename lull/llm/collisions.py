"""LSH collision counting on sorted 1-D projections (Huang et al., 2015) and parameter tuning."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Window half-width, in standard deviations of the projected difference of a pair at the threshold.
_WINDOW_STDDEVS = 1.5
# Share of the false-negative budget allocated to collision counting; the rest goes to bucketing.
_COUNTING_SHARE = 0.25


@dataclass(frozen=True)
class LshPlan:
    """Parameters for ``tables`` hash tables of ``2 ** bits`` buckets and per-bucket counting."""

    tables: int
    bits: int
    projections: int
    half_window: float
    min_collisions: int


def calibrate(
    num_vectors: int,
    threshold: float,
    recall: float,
    num_projections: int,
    bucket_size: int,
) -> LshPlan:
    """Return the cheapest plan that achieves ``recall`` for pairs at the cosine ``threshold``.

    More similar pairs have higher recall. Under a Gaussian projection, the difference between two
    unit vectors is normally distributed with their distance as its standard deviation, so their
    collision count is binomial. A random hyperplane separates them with probability proportional
    to their angle.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and 0 < num_projections < 256):
        raise ValueError(
            "Needs a threshold and a recall between 0 and 1, and 1 to 255 projections"
        )
    collision_prob = math.erf(_WINDOW_STDDEVS / math.sqrt(2))
    min_collisions = num_projections + 1
    pass_prob = 0.0
    while min_collisions and pass_prob < 1 - (1 - recall) * _COUNTING_SHARE:
        min_collisions -= 1
        misses = num_projections - min_collisions
        pass_prob += (
            math.comb(num_projections, min_collisions)
            * collision_prob**min_collisions
            * (1 - collision_prob) ** misses
        )
    bits = math.ceil(math.log2(max(num_vectors / bucket_size, 1)))
    same_bucket_prob = (1 - math.acos(threshold) / math.pi) ** bits
    tables = (
        math.ceil(math.log(1 - recall / pass_prob) / math.log(1 - same_bucket_prob))
        if bits
        else 1
    )
    half_window = _WINDOW_STDDEVS * math.sqrt(2 - 2 * threshold)
    return LshPlan(tables, bits, num_projections, half_window, min_collisions)


def generate_projection_matrix(
    num_projections: int, dimension: int, seed: int
) -> np.ndarray:
    """Generate a Gaussian matrix with one projection per column, deterministic across tasks."""
    return np.random.default_rng([seed, dimension]).standard_normal(
        (dimension, num_projections)
    )


def count_collisions(
    queries: np.ndarray, points: np.ndarray, half_window: float
) -> np.ndarray:
    """Count, for each query and point, the projections where the point is in the query's window.

    Both arrays have one column per projection. After sorting, each window is a range of ranks.
    """
    rank_dtype = np.min_scalar_type(len(points))
    counts = np.zeros((len(queries), len(points)), np.uint8)
    for centers, values in zip(queries.T, points.T):
        order = np.argsort(values)
        ranks = np.empty(len(points), rank_dtype)
        ranks[order] = np.arange(len(points))
        bounds = np.searchsorted(
            values[order], [centers - half_window, centers + half_window]
        )
        start, end = bounds.astype(rank_dtype)[:, :, None]
        # Unsigned subtraction wraps ranks below the window to values beyond its length.
        counts += (ranks - start < end - start).view(np.uint8)
    return counts
