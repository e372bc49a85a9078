"""Approximate aggregations and model training on the pushed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lull.analysis import sketches, tuning
from lull.analysis.burst_end import BurstEndModel, compare_thresholds, label_arrivals
from lull.analysis.forecast import forecast_last_day
from lull.analysis.gap_mixture import fit_mixture
from lull.queries.common import TRAINING_CUTOFF, Workspace, read_pushed_events
from lull.session import materialize
from lull.sources.tables import read_table


def approx_unique_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write daily id sketches and use them to estimate daily and cumulative distinct ids."""
    daily_sketches = Workspace(spark, "unique-ids").table("daily_sketches")
    daily_sketches.replace(
        sketches.build_daily_id_sketches(read_pushed_events(spark, sf_dir))
    )
    return sketches.estimate_distinct_ids(daily_sketches.read())


def approx_gap_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily quantiles of per-id event gaps, for comparison with the idle interval."""
    return sketches.estimate_gap_quantiles(
        read_pushed_events(spark, sf_dir), (10, 25, 50, 75, 90, 99)
    )


def approx_heavy_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters: ids that account for at least 1% of all events."""
    return sketches.find_heavy_hitters(read_pushed_events(spark, sf_dir))


def fit_gap_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a mixture model of gaps within and between bursts, to help choose the idle interval."""
    return fit_mixture(read_pushed_events(spark, sf_dir))


def learn_interval_per_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn and store an interval per id, and evaluate it against the default on holdout data."""
    events = read_pushed_events(spark, sf_dir)
    intervals = Workspace(spark, "learned-intervals").table("intervals")
    intervals.replace(
        tuning.learn_intervals(events.filter(col("arrived_at") < TRAINING_CUTOFF))
    )
    return tuning.evaluate_intervals(events, intervals.read(), TRAINING_CUTOFF)


def predict_burst_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each holdout event is the last in its burst."""
    model, holdout = _train_burst_end_model(spark, sf_dir)
    return model.score(holdout).select("seq", "id", "is_last", "p_last")


def early_emission_tradeoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare latency saved with extra records on holdout data, to tune early emission."""
    model, holdout = _train_burst_end_model(spark, sf_dir)
    return compare_thresholds(model, holdout, (0.2, 0.3, 0.5, 0.7, 0.75, 0.8, 0.9))


def forecast_hourly_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the forecast and actual hourly load for the last day in the log."""
    return forecast_last_day(read_table(spark, sf_dir, "object_events"))


def _train_burst_end_model(
    spark: SparkSession, sf_dir: str
) -> tuple[BurstEndModel, DataFrame]:
    """Fit the model on the training period and return it with the labelled holdout arrivals."""
    arrivals = materialize(label_arrivals(read_pushed_events(spark, sf_dir)))
    holdout = arrivals.filter(col("arrived_at") >= TRAINING_CUTOFF)
    return BurstEndModel.fit(arrivals, TRAINING_CUTOFF), holdout
