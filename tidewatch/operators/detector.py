"""Rolling interquartile range (IQR) anomaly detection across multiple time series.

A series is the `value` column partitioned by `keys` and sorted by one column. For each point:

1. Compute the quartiles of the preceding `history` values, provided none is missing.
2. Set the fences `iqr_factor` IQRs below the lower quartile and above the upper quartile.
3. Compute the band by averaging the fences of the point and up to `history // 2` rows per side.

Windows are row-based, not time-based. Charts can use centered smoothing, but alerting must not
look ahead, so that a backtest produces exactly the same alerts as live checks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.numeric import finite_or_null, quantile_of_sorted

# Values within this tolerance of the band count as inside it, so rounding does not decide ties.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class Detector:
    """Rolling IQR anomaly detector. `iqr_factor` may be a column if it varies by series."""

    iqr_factor: float | Column = 2.0
    history: int = 7

    def __post_init__(self) -> None:
        if self.history < 1:
            raise ValueError(f"history must be positive, got {self.history}")
        if (
            not isinstance(self.iqr_factor, Column)
            and not 0 <= self.iqr_factor < math.inf
        ):
            raise ValueError(
                f"iqr_factor must be finite and not negative, got {self.iqr_factor}"
            )

    @property
    def reach(self) -> int:
        """The number of preceding rows in the window that smooths the fences."""
        return self.history // 2

    @property
    def span(self) -> int:
        """The number of points an alert decision depends on, including the current point."""
        return self.history + self.reach + 1

    def fence(self, series: DataFrame, baseline: Column) -> DataFrame:
        """Add the sorted `baseline`, its `q25`, `q75` and `iqr`, and the fences `low` and `high`.

        All are null unless the `baseline` array has exactly `history` values.
        """
        sorted_baseline = F.when(
            F.size(baseline) == self.history, F.sort_array(baseline)
        )
        q25, q75 = (
            quantile_of_sorted(F.col("baseline"), self.history, p) for p in (0.25, 0.75)
        )
        margin = (q75 - q25) * self.iqr_factor
        return series.withColumn("baseline", sorted_baseline).withColumns(
            {
                "q25": q25,
                "q75": q75,
                "iqr": q75 - q25,
                "low": q25 - margin,
                "high": q75 + margin,
            }
        )

    def chart_band(
        self, series: DataFrame, keys: Sequence[str], order: str = "ts"
    ) -> DataFrame:
        """Add `q25, q75, iqr` and the band `low, high`, smoothed over a centered window."""
        return self._band(series, keys, order, ahead=(self.history - 1) // 2)

    def check(
        self, series: DataFrame, keys: Sequence[str], order: str = "ts"
    ) -> DataFrame:
        """Add each point's band `low, high`, the previous value `prev` and the `alert` flag."""
        return with_alert_flag(self._band(series, keys, order, ahead=0), keys, order)

    def _band(
        self, series: DataFrame, keys: Sequence[str], order: str, ahead: int
    ) -> DataFrame:
        series_window = Window.partitionBy(*keys).orderBy(order)
        preceding_values = F.collect_list(_finite_value()).over(
            series_window.rowsBetween(-self.history, -1)
        )
        with_fences = self.fence(
            series.withColumn("baseline", preceding_values), F.col("baseline")
        )
        smoothing_window = series_window.rowsBetween(-self.reach, ahead)
        smoothed_bounds = {
            bound: F.avg(bound).over(smoothing_window) for bound in ("low", "high")
        }
        return with_fences.drop("baseline").withColumns(smoothed_bounds)


DEFAULT_DETECTOR = Detector()


def is_above_band() -> Column:
    """Return whether `value` is above `high`, or null if either is missing."""
    return _finite_value() > F.col("high") + TOLERANCE


def is_below_band() -> Column:
    """Return whether `value` is below `low`, or null if either is missing."""
    return _finite_value() < F.col("low") - TOLERANCE


def is_outside_band() -> Column:
    """Return whether `value` is outside its band, or false if the value or band is missing."""
    return F.coalesce(is_above_band() | is_below_band(), F.lit(False))


def with_alert_flag(
    series: DataFrame, keys: Sequence[str], order: str = "ts"
) -> DataFrame:
    """Add `prev` and `alert` to series that already have `low` and `high` columns."""
    prev_value = F.lag("value").over(Window.partitionBy(*keys).orderBy(order))
    return series.withColumns({"prev": prev_value, "alert": is_outside_band()})


def get_latest_points(
    series: DataFrame, keys: Sequence[str], num_points: int = 1, order: str = "ts"
) -> DataFrame:
    """Return the latest `num_points` rows of each series."""
    recency_rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(order)))
    return (
        series.withColumn("recency", recency_rank)
        .where(F.col("recency") <= num_points)
        .drop("recency")
    )


def _finite_value() -> Column:
    return finite_or_null(F.col("value").cast("double"))
