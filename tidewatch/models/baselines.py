"""Iterative and recursive baselines, computed per series because they depend on prior results.

Spark aggregates the logs to one value per period. Only these short series are passed to Python.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import utc
from tidewatch.operators import filters, intraday
from tidewatch.operators.detector import DEFAULT_DETECTOR, Detector
from tidewatch.operators.per_series import apply_per_series

SERIES_KEYS = ("service", "metric")


def median_polish(
    actions: DataFrame, grid: utc.TimeGrid, sweeps: int = 10
) -> DataFrame:
    """Decompose each service's events and users per period into `expected` and `residual`.

    `grid` must cover whole days. Each sweep subtracts the median per day and then per time of
    day. Medians are robust to outages and spikes, so those end up in the residual.
    """
    polished = apply_per_series(
        _traffic_series(actions, grid),
        SERIES_KEYS,
        "position",
        _median_polish_series,
        "position long, value long, residual double",
        per_day=utc.DAY // grid.step,
        sweeps=sweeps,
    )
    ts = grid.time(F.col("position")).alias("ts")
    expected = (F.col("value") - F.col("residual")).alias("expected")
    return polished.select(*SERIES_KEYS, ts, "value", expected, "residual")


def smoothed_users(
    actions: DataFrame,
    grid: utc.TimeGrid,
    level_weight: float = 0.2,
    cycle_weight: float = 0.3,
) -> DataFrame:
    """Return the actual `users` and the `expected` count per service, OS and period.

    Uses exponential smoothing with additive daily seasonality. The first day of `grid` is only
    used for initialization, and each expected value is a one-step-ahead forecast.
    """
    counts = (
        filters.filter_non_null_user_and_time(
            filters.filter_time_range(actions, grid.start, grid.stop)
        )
        .groupBy("service", "os", grid.position("time").alias("position"))
        .agg(F.count_distinct("user_id").alias("users"))
    )
    smoothed = apply_per_series(
        counts,
        ["service", "os"],
        "position",
        _smooth_series,
        "position long, users long, expected double",
        size=grid.size,
        per_day=utc.DAY // grid.step,
        level_weight=level_weight,
        cycle_weight=cycle_weight,
    )
    ts = grid.time(F.col("position")).alias("ts")
    return smoothed.select("service", "os", ts, "users", "expected")


def masked_alerts(
    actions: DataFrame,
    grid: utc.TimeGrid,
    detector: Detector = DEFAULT_DETECTOR,
    patience: int = 4,
) -> DataFrame:
    """Detect alerts while excluding anomalous values from the rolling baseline.

    This stops a sustained incident from becoming the baseline within minutes. After `patience`
    consecutive alerts, counted by `streak`, further values are accepted as the new level. The IQR
    bounds are not smoothed.
    """
    alerts = apply_per_series(
        _traffic_series(actions, grid),
        SERIES_KEYS,
        "position",
        _detect_with_masking,
        "position long, value long, low double, high double, streak int",
        history=detector.history,
        iqr_factor=detector.iqr_factor,
        patience=patience,
    )
    ts = grid.time(F.col("position")).alias("ts")
    return alerts.select(*SERIES_KEYS, ts, "value", "low", "high", "streak")


def _traffic_series(actions: DataFrame, grid: utc.TimeGrid) -> DataFrame:
    traffic = intraday.service_traffic(actions, grid)
    return intraday.as_series(
        traffic, ["events", "users"], keep=["service", "position"]
    )


def _median_polish_series(
    points: pd.DataFrame, per_day: int, sweeps: int
) -> pd.DataFrame:
    residual = points["value"].to_numpy(float).reshape(-1, per_day)
    for _ in range(sweeps):
        residual -= np.median(residual, axis=1, keepdims=True)
        residual -= np.median(residual, axis=0, keepdims=True)
    return points.assign(residual=residual.ravel())


def _smooth_series(
    points: pd.DataFrame,
    size: int,
    per_day: int,
    level_weight: float,
    cycle_weight: float,
) -> pd.DataFrame:
    users = np.zeros(size, np.int64)
    users[points["position"]] = points["users"]
    level = users[:per_day].mean()
    seasonal = users[:per_day] - level
    expected = np.zeros(size)
    for position in range(per_day, size):
        phase = position % per_day
        expected[position] = level + seasonal[phase]
        level += level_weight * (users[position] - expected[position])
        seasonal[phase] += cycle_weight * (users[position] - level - seasonal[phase])
    return pd.DataFrame(
        {"position": range(size), "users": users, "expected": expected}
    )[per_day:]


def _detect_with_masking(
    points: pd.DataFrame, history: int, iqr_factor: float, patience: int
) -> pd.DataFrame:
    values = points["value"].tolist()
    baseline = deque(values[:history], maxlen=history)
    ranks = np.arange(history)
    quartile_ranks = np.array([0.25, 0.75]) * (history - 1)
    alerts, streak = [], 0
    for position, value in enumerate(values[history:], start=history):
        q25, q75 = np.interp(quartile_ranks, ranks, sorted(baseline))
        low = q25 - iqr_factor * (q75 - q25)
        high = q75 + iqr_factor * (q75 - q25)
        streak = 0 if low <= value <= high else streak + 1
        if streak:
            alerts.append((position, value, low, high, streak))
        if not 0 < streak <= patience:
            baseline.append(value)
    return pd.DataFrame(alerts, columns=["position", "value", "low", "high", "streak"])
