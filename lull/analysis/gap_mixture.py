"""Separate within-burst and between-burst gaps with a two-component log-normal mixture model."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, log, struct

from lull.analysis.tuning import with_gaps
from lull.functions.instants import SECOND
from lull.session import cached, create_small_dataframe

_SCHEMA = "component string, weight double, typical_gap_seconds double, sd_log_gap double, gaps bigint"
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class _Component:
    weight: float
    mean: float
    variance: float

    def log_density(self, x: Column) -> Column:
        """Return the weighted log density at ``x``, omitting the constant both components share."""
        log_weight = math.log(self.weight) if self.weight > 0 else -math.inf
        log_scale = log_weight - math.log(self.variance) / 2
        return log_scale - (x - self.mean) * (x - self.mean) / (2 * self.variance)

    def refitted(self, moments: Row, n_samples: int) -> _Component:
        """Return the M-step update from responsibility-weighted moments about the current mean."""
        mass, first_moment, second_moment = moments
        if mass == 0:
            return replace(self, weight=0.0)
        mean_delta = first_moment / mass
        variance = max(second_moment / mass - mean_delta**2, _MIN_VARIANCE)
        return _Component(mass / n_samples, self.mean + mean_delta, variance)


_INITIAL_COMPONENTS = {
    "within": _Component(0.5, 0.0, 4.0),
    "between": _Component(0.5, math.log(3600), 4.0),
}


def fit_mixture(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit the mixture to the logarithms of positive inter-arrival gaps by expectation-maximisation.

    Identical gaps are pre-aggregated into a histogram. Each iteration runs one aggregation over
    the histogram and collects six sums.
    """
    histogram = (
        with_gaps(events)
        .filter(col("gap_us") > 0)
        .groupBy("gap_us")
        .count()
        .select(log(col("gap_us") / SECOND).alias("x"), "count")
    )
    with cached(histogram):
        n_samples = histogram.agg(F.sum("count")).first()[0]
        components = _INITIAL_COMPONENTS if n_samples else {}
        for _ in range(iterations if n_samples else 0):
            components = _run_em_step(histogram, components, n_samples)
    rows = [
        (
            name,
            component.weight,
            math.exp(component.mean),
            math.sqrt(component.variance),
            n_samples,
        )
        for name, component in components.items()
    ]
    return create_small_dataframe(events.sparkSession, rows, _SCHEMA)


def _run_em_step(
    histogram: DataFrame, components: dict[str, _Component], n_samples: int
) -> dict[str, _Component]:
    x = col("x")
    log_odds = components["between"].log_density(x) - components["within"].log_density(
        x
    )
    moment_aggs = []
    for name, log_odds_against in (("within", log_odds), ("between", -log_odds)):
        mass = col("count") / (1 + exp(log_odds_against))
        deviation = x - components[name].mean
        moments = (
            F.sum(mass),
            F.sum(mass * deviation),
            F.sum(mass * deviation * deviation),
        )
        moment_aggs.append(struct(*moments).alias(name))
    totals = histogram.agg(*moment_aggs).first()
    return {
        name: component.refitted(totals[name], n_samples)
        for name, component in components.items()
    }
