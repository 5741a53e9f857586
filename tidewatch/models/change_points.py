"""Change point detection for level shifts in daily metrics, which a rolling band does not report."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import utc
from tidewatch.operators import accounts, cohorts, filters, intraday
from tidewatch.operators.per_series import apply_per_series

# Segmentations whose costs are within this relative tolerance are treated as tied.
TIE_TOLERANCE = 1e-9


def segment_daily_metrics(
    actions: DataFrame, start: date, end: date, min_days: int = 3
) -> DataFrame:
    """Split each service's daily users, events and new users into segments of constant `level`.

    The segmentation minimizes the within-segment squared error plus a penalty per change point
    that scales with the series' day-to-day noise. Ties favour fewer, then earlier, change points.
    """
    counts = (
        cohorts.with_cohort_age(
            accounts.daily_events(filters.filter_before(actions, end))
        )
        .where(F.col("day") >= start)
        .groupBy("service", F.datediff("day", F.lit(start)).alias("position"))
        .agg(
            F.count("*").alias("dau"),
            F.sum("events").alias("events"),
            F.count_if(F.col("age") == 0).alias("new_users"),
        )
    )
    filled_counts = intraday.fill_grid(counts, utc.TimeGrid(start, end, utc.DAY))
    series = intraday.as_series(
        filled_counts, ["dau", "events", "new_users"], keep=["service", "position"]
    )
    segments = apply_per_series(
        series,
        ["service", "metric"],
        "position",
        _segment_levels,
        "first_day int, last_day int, level double",
        min_length=min_days,
    )
    boundary_dates = {
        name: F.date_add(F.lit(start), name) for name in ("first_day", "last_day")
    }
    return segments.withColumns(boundary_dates)


def find_change_points(values: np.ndarray, min_length: int) -> list[int]:
    """Return the indices at which a new segment starts in the minimum-cost segmentation."""
    size = len(values)
    penalty = np.log(size) * np.sum(np.diff(values) ** 2) / max(size - 1, 1)
    segment_cost = np.full((size + 1, size + 1), np.inf)
    for start in range(size):
        for stop in range(start + min_length, size + 1):
            segment_cost[start, stop] = values[start:stop].var() * (stop - start)

    # min_costs[k][i] is the minimum cost of segmenting values[i:] with k change points.
    min_costs = [segment_cost[:, size]]
    while len(min_costs) < size // min_length:
        min_costs.append((segment_cost + min_costs[-1]).min(axis=1) + penalty)
    budget = min(costs[0] for costs in min_costs) * (1 + TIE_TOLERANCE)
    num_change_points = next(
        count for count, costs in enumerate(min_costs) if costs[0] <= budget
    )

    change_points, position = [], 0
    for suffix_costs in reversed(min_costs[:num_change_points]):
        change_point = int(
            np.argmax(segment_cost[position] + penalty + suffix_costs <= budget)
        )
        budget -= segment_cost[position, change_point] + penalty
        change_points.append(position := change_point)
    return change_points


def _segment_levels(points: pd.DataFrame, min_length: int) -> pd.DataFrame:
    values = points["value"].to_numpy(float)
    boundaries = [
        0,
        *find_change_points(values, min(min_length, len(values))),
        len(values),
    ]
    rows = [
        (start, stop - 1, values[start:stop].mean())
        for start, stop in pairwise(boundaries)
    ]
    return pd.DataFrame(rows, columns=["first_day", "last_day", "level"])
