"""Predict at arrival time whether an event is the last in its burst.

The model is a lookup table of observed burst-end rates, keyed by the payload's ``action`` and by
``pace``, the bucketed time since the id's previous event. Per-pace rates are smoothed towards the
per-action rate to avoid overfitting rare combinations. Training takes one aggregation and scoring
takes two lookup joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lull.functions.instants import micros_between, add_micros, to_micros
from lull.operators.bursts import ARRIVAL_TIME
from lull.operators.payloads import with_string_member
from lull.operators.timeline import Timeline, following, previous
from lull.session import materialize
from lull.settings import DEFAULT_INTERVAL

DEFAULT_GRACE = 1.0

# Pace bucket boundaries within a burst, in seconds since the previous event.
_PACE_BOUNDS = (0.01, 0.3, 3.0)
_PRIOR_WEIGHT = 30

# Larger rate tables are not broadcast; a salted join handles the skew from hot action keys.
_MAX_BROADCAST_RATE_ROWS = 500_000
_NUM_SALT_BUCKETS = 64


def label_arrivals(events: DataFrame, interval: float = DEFAULT_INTERVAL) -> DataFrame:
    """Deduplicate events and add feature and label columns.

    The features ``action_key`` and ``pace`` are available at arrival time. The labels ``is_last``
    and ``next_gap_us`` (the time until the id's next event, if any) are only available later.
    """
    timeline = Timeline.of(events, ["id"], [ARRIVAL_TIME, "seq"]).transform(
        lambda df: _with_action_key(df).drop("payload")
    )
    arrival = col(ARRIVAL_TIME)
    scanned = timeline.without_repeats().scan(
        before=previous(arrival), after=following(arrival)
    )
    prev_gap = micros_between("before", arrival)
    next_gap = micros_between(arrival, "after")
    gap_bucket = sum(
        (prev_gap > to_micros(bound)).cast("int") for bound in _PACE_BOUNDS
    )
    pace = when(prev_gap <= to_micros(interval), gap_bucket).otherwise(-1)
    is_last = next_gap.isNull() | (next_gap > to_micros(interval))
    labelled = scanned.withColumns(
        {"pace": pace, "next_gap_us": next_gap, "is_last": is_last}
    )
    return labelled.drop("before", "after")


@dataclass(frozen=True)
class BurstEndModel:
    """Lookup-table model of the probability that an event ends its burst.

    Attributes:
        rates: ``action_rate`` and ``pace_rate``, keyed by ``action_key`` and ``pace``.
        size: the number of rows in ``rates``.
        overall_rate: the fallback prediction for actions not seen in training.
    """

    rates: DataFrame
    size: int
    overall_rate: float

    @classmethod
    def fit(
        cls, arrivals: DataFrame, cutoff: datetime, interval: float = DEFAULT_INTERVAL
    ) -> BurstEndModel:
        """Fit on the :func:`label_arrivals` rows whose label was final before ``cutoff``."""
        training_df = arrivals.filter(
            add_micros(ARRIVAL_TIME, to_micros(interval)) < cutoff
        )
        n_ends, n_events = col("ends"), col("seen")
        action_window = Window.partitionBy("action_key")
        rates = materialize(
            training_df.groupBy("action_key", "pace")
            .agg(count_if("is_last").alias("ends"), count("*").alias("seen"))
            .withColumn(
                "action_rate",
                F.sum(n_ends).over(action_window) / F.sum(n_events).over(action_window),
            )
            .withColumn(
                "pace_rate",
                (n_ends + _PRIOR_WEIGHT * col("action_rate"))
                / (n_events + _PRIOR_WEIGHT),
            )
        )
        size, overall_rate = rates.agg(
            count("*"), F.sum(n_ends) / F.sum(n_events)
        ).first()
        return cls(rates, size, 0.5 if overall_rate is None else overall_rate)

    def score(self, arrivals: DataFrame) -> DataFrame:
        """Add the probability ``p_last``, based on ``action_key`` and, if present, ``pace``."""
        scored = self._look_up(arrivals, ["action_key"], "action_rate")
        rate = coalesce("action_rate", lit(self.overall_rate))
        if "pace" in arrivals.columns:
            scored = self._look_up(scored, ["action_key", "pace"], "pace_rate")
            rate = coalesce("pace_rate", rate)
        return scored.select(*arrivals.columns, rate.alias("p_last"))

    def _look_up(self, df: DataFrame, join_keys: list[str], rate_col: str) -> DataFrame:
        lookup = self.rates.select(*join_keys, rate_col).distinct()
        if self.size <= _MAX_BROADCAST_RATE_ROWS:
            return df.join(broadcast(lookup), join_keys, "left")
        salted_df = df.withColumn(
            "salt", pmod(xxhash64("id", "seq"), lit(_NUM_SALT_BUCKETS))
        )
        salted_lookup = lookup.withColumn(
            "salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
        )
        return salted_df.join(salted_lookup, [*join_keys, "salt"], "left").drop("salt")


@dataclass(frozen=True)
class EarlyEmission:
    """Policy that shortens the timeout for events that are likely to end their burst.

    Attributes:
        model: scores each event using only its payload, so the policy is stateless.
        active_from: when the policy takes effect. Earlier arrivals are the model's training data
            and keep the normal timeout.
        threshold: the minimum probability at which the timeout is shortened.
        grace: the shortened timeout, in seconds. Lets immediate retries merge into the same record.
    """

    model: BurstEndModel
    active_from: datetime
    threshold: float = 0.75
    grace: float = DEFAULT_GRACE

    def __call__(self, events: DataFrame) -> DataFrame:
        """Add ``interval_us``, which is null for events that keep the normal timeout."""
        is_active = col(ARRIVAL_TIME) >= self.active_from
        scored = self.model.score(
            _with_action_key(events, when(is_active, col("payload")))
        )
        interval = when(
            is_active & (col("p_last") >= self.threshold), to_micros(self.grace)
        )
        return scored.select(*events.columns, interval.alias("interval_us"))


def compare_thresholds(
    model: BurstEndModel,
    arrivals: DataFrame,
    thresholds: Sequence[float],
    interval: float = DEFAULT_INTERVAL,
    grace: float = DEFAULT_GRACE,
) -> DataFrame:
    """Simulate :class:`EarlyEmission` at each threshold on the output of :func:`label_arrivals`.

    ``hastened_records`` counts the bursts emitted early, while ``mean_seconds_saved`` is averaged
    over all ``bursts``. ``extra_records`` counts the false positives that split a burst. The event
    limit is ignored.
    """
    is_last = col("is_last")
    burst_count = count_if("is_last")
    would_split = ~is_last & (col("next_gap_us") > to_micros(grace))

    def build_metrics(threshold: float) -> Column:
        is_shortened = col("p_last") >= threshold
        early_count = count_if(is_shortened & is_last)
        return struct(
            lit(threshold).alias("threshold"),
            burst_count.alias("bursts"),
            early_count.alias("hastened_records"),
            count_if(is_shortened & would_split).alias("extra_records"),
            try_divide(early_count * (interval - grace), burst_count).alias(
                "mean_seconds_saved"
            ),
        )

    scored = model.score(arrivals.drop("pace"))
    metrics = scored.agg(array(*map(build_metrics, thresholds)).alias("outcomes"))
    return metrics.select(inline("outcomes")).filter(col("bursts") > 0)


def _with_action_key(events: DataFrame, payload: Column | None = None) -> DataFrame:
    """Hash the action into ``action_key``, so keys are fixed-size and missing actions share one."""
    with_action = with_string_member(events, "action", payload)
    return with_action.withColumn("action_key", xxhash64("action")).drop("action")
