"""Predict the probability that a 15-minute period is part of an incident, from labelled incidents.

Labelled incidents are scarce, so the features are already anomaly scores, derived from z-scores of
a period's counts against the same time of day on recent days. The model only learns how to weight
the anomaly types. No feature uses data from a later period.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidewatch.functions import events, utc
from tidewatch.functions.numeric import sum_columns, zero_if_null
from tidewatch.models import classifier
from tidewatch.operators import filters, intraday

# Platforms with enough traffic for a platform-specific failure to be detectable.
OPERATING_SYSTEMS = ("Android", "iOS")
BASELINE_DAYS = 14
# Trailing window sizes for the z-scores, in 15-minute periods including the current one.
WINDOW_SIZES = (1, 3)
ANOMALY_TYPES = ("surge", "drop", "client_drop", "like_drop")
FEATURES = tuple(
    f"{anomaly_type}_{size}" for anomaly_type in ANOMALY_TYPES for size in WINDOW_SIZES
)
L2_PENALTY = 1e-2


def build_features(actions: DataFrame, grid: utc.TimeGrid) -> DataFrame:
    """Return `service, position, ts, events` and the `FEATURES` for every period of `grid`."""
    user_count_columns = ("users", *OPERATING_SYSTEMS)
    per_day = utc.DAY // grid.step
    service_window = Window.partitionBy("service").orderBy("position")
    trailing_day_window = service_window.rowsBetween(-per_day, -1)
    baseline_window = (
        Window.partitionBy("service", F.col("position") % per_day)
        .orderBy("position")
        .rowsBetween(-BASELINE_DAYS, -1)
    )

    def trailing_ratio(numerator: str, denominator: str) -> Column:
        return F.try_divide(
            F.sum(numerator).over(trailing_day_window),
            F.sum(denominator).over(trailing_day_window),
        )

    # Scale by the trailing day's level to adjust for growth, capped so a spike does not inflate it.
    expected_users = F.col("usual") * trailing_ratio("capped", "usual")
    expected_columns = {
        "expected_users": expected_users,
        "expected_likes": F.col("events") * trailing_ratio("likes", "events"),
        **{
            f"expected_{os}": expected_users * trailing_ratio(os, "users")
            for os in OPERATING_SYSTEMS
        },
    }
    # `nearby` looks two periods ahead, but does not leak: it is only read at least a day later.
    with_expected = (
        _counts_per_period(actions, grid)
        .withColumn("nearby", F.avg("users").over(service_window.rowsBetween(-2, 2)))
        .withColumn(
            "usual",
            F.coalesce(F.percentile("nearby", 0.5).over(baseline_window), "users"),
        )
        .withColumn("capped", F.least("users", 3 * F.col("usual") + 3))
        .withColumns(expected_columns)
    )
    features = {}
    for size in WINDOW_SIZES:
        window = service_window.rowsBetween(1 - size, 0)
        users_z, *os_z_scores, likes_z = (
            _poisson_z_score(name, window) for name in (*user_count_columns, "likes")
        )
        signals = (users_z, -users_z, -F.least(*os_z_scores), -likes_z)
        for anomaly_type, signal in zip(ANOMALY_TYPES, signals):
            features[f"{anomaly_type}_{size}"] = F.log1p(
                F.greatest(signal, F.lit(0.0)) ** 2 / 4
            )
    return with_expected.withColumns(features).select(
        "service", "position", "ts", "events", *FEATURES
    )


def train(labelled_features: DataFrame, test_from: date) -> PipelineModel:
    """Fit a model on the labelled feature rows before `test_from`."""
    training = labelled_features.where(F.col("ts") < utc.timestamp_lit(test_from))
    return classifier.fit(training, FEATURES, "labelled", L2_PENALTY)


def predict(model: PipelineModel, features: DataFrame, test_from: date) -> DataFrame:
    """Score the feature rows from `test_from` onward with an incident `probability`."""
    scored = model.transform(
        features.where(F.col("ts") >= utc.timestamp_lit(test_from))
    )
    return scored.drop("position", "features", *FEATURES)


def _counts_per_period(actions: DataFrame, grid: utc.TimeGrid) -> DataFrame:
    os_flags = (F.bool_or(F.col("os") == os).alias(os) for os in OPERATING_SYSTEMS)
    counts = (
        filters.filter_non_null_user_and_time(
            filters.filter_time_range(actions, grid.start, grid.stop)
        )
        .groupBy("service", grid.position("time").alias("position"), "user_id")
        .agg(F.count("*").alias("events"), events.count_likes(), *os_flags)
        .groupBy("service", "position")
        .agg(
            F.count("*").alias("users"),
            *sum_columns("events", "likes"),
            *(F.count_if(os).alias(os) for os in OPERATING_SYSTEMS),
        )
    )
    return intraday.fill_grid(counts, grid)


def _poisson_z_score(count_column: str, window: WindowSpec) -> Column:
    """Return the z-score of a Poisson count against its expectation, on the square-root scale."""
    observed, expected = (
        F.sum(name).over(window) for name in (count_column, f"expected_{count_column}")
    )
    return zero_if_null(2 * (F.sqrt(observed) - F.sqrt(expected)))
