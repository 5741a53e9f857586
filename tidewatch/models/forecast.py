"""Forecast hourly active users as the product of a damped trend, weekend effect and daily profile.

Historical growth includes campaigns whose users later churn, so the trend is damped. The damping
factor is selected by a rolling-origin backtest: each of the last weeks before the cutoff is
forecast from the history before it, and the factor with the lowest error is used.
"""

from __future__ import annotations

from calendar import SATURDAY
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidewatch.functions import events, utc
from tidewatch.functions.numeric import zero_if_null
from tidewatch.operators import filters

# An hour is treated as an incident if it deviates from its typical value by more than this
# fraction plus this many Poisson standard deviations.
INCIDENT_SHARE = 0.2
INCIDENT_DEVIATIONS = 3

HALF_LIFE_DAYS = 28
DAMPING_FACTORS = [step / 10 for step in range(11)]
BACKTEST_WEEKS = 2
# Damping starts at the midpoint of the last observed week, four days before the forecast origin.
LAST_WEEK_MIDPOINT = -4


def forecast_hourly_users(
    actions: DataFrame,
    start: date,
    days: int = 7,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return each service's hourly `forecast` and `actual` users for `days` days from `start`.

    The model is trained on all rows before `start` and on no later ones. A day's weight halves
    every `half_life_days`.
    """
    origins = [start - weeks * utc.WEEK for weeks in range(BACKTEST_WEEKS + 1)]
    folds = (
        _hourly_user_counts(actions, start, days)
        .repartition("service")
        .withColumn("origin", F.explode(F.lit(origins)))
        .withColumn("elapsed", F.datediff("day", "origin"))
        .where(F.col("elapsed") < days)
    )
    abs_error = F.when(F.col("day") < start, F.abs(F.col("forecast") - F.col("users")))
    backtest_error = F.round(
        F.sum(abs_error).over(Window.partitionBy("service", "damping")), 6
    )
    best_candidate = F.min(F.struct("error", "damping")).over(
        Window.partitionBy("service")
    )
    hour_start = utc.period_from_number(
        F.unix_date("day").cast("long") * 24 + F.col("hour"), utc.HOUR
    )
    return (
        _fit_and_forecast(folds, half_life_days)
        .withColumn("error", backtest_error)
        .withColumn("best", best_candidate["damping"])
        .where((F.col("origin") == start) & (F.col("damping") == F.col("best")))
        .select("service", hour_start.alias("hour_start"), "users", "forecast")
        .withColumnRenamed("users", "actual")
    )


def _hourly_user_counts(actions: DataFrame, start: date, days: int) -> DataFrame:
    """Return zero-filled hourly `users` for the forecast horizon and earlier days with activity.

    Earlier days without users are omitted: they either predate the log or are full-day outages.
    """
    counts = (
        filters.filter_non_null_user_and_time(
            filters.filter_before(actions, start + days * utc.DAY)
        )
        .groupBy("service", "day", utc.period_of_day("time", utc.HOUR).alias("hour"))
        .agg(F.count_distinct("user_id").alias("users"))
        .select("service", "day", F.struct("hour", "users").alias("entry"))
    )
    forecast_days = actions.sparkSession.range(days).select(
        F.explode(F.lit(list(events.SERVICES))).alias("service"),
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"),
    )
    return (
        counts.unionByName(forecast_days, allowMissingColumns=True)
        .groupBy("service", "day")
        .agg(F.map_from_entries(F.collect_list("entry")).alias("users"))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("users", zero_if_null(F.try_element_at("users", "hour")))
    )


def _fit_and_forecast(folds: DataFrame, half_life_days: float) -> DataFrame:
    """Fit on the hours before each `origin` and forecast the rest with each `damping` factor."""
    elapsed = F.col("elapsed")
    observed = F.col("seen")
    weight = F.when(observed.isNotNull(), F.pow(2, elapsed / half_life_days))

    def weighted_mean(value: Column, *keys: Column | str) -> Column:
        window = _series_window(*keys)
        return F.try_divide(
            F.sum(weight * value).over(window), F.sum(weight).over(window)
        )

    def trend(day: Column) -> Column:
        return F.col("level") + F.col("slope") * (day - F.col("centre"))

    offset = elapsed - F.col("centre")
    # With a single observed day the slope is undefined. Round the variance so that floating-point
    # error does not produce an arbitrary slope.
    variance = F.round(weighted_mean(offset * offset), 9)
    slope = zero_if_null(
        F.try_divide(weighted_mean(offset * (observed - F.col("level"))), variance)
    )
    is_weekend = F.weekday("day") >= SATURDAY
    weekend_factor = F.try_divide(
        weighted_mean(observed, is_weekend), weighted_mean(trend(elapsed), is_weekend)
    )
    hourly_factor = F.try_divide(weighted_mean(observed, "hour"), "level")
    damped_elapsed = LAST_WEEK_MIDPOINT + F.col("damping") * (
        elapsed - LAST_WEEK_MIDPOINT
    )
    return (
        _replace_outliers(folds.withColumn("seen", F.when(elapsed < 0, F.col("users"))))
        .withColumns(
            {"level": weighted_mean(observed), "centre": weighted_mean(elapsed)}
        )
        .withColumn("slope", slope)
        .withColumn("season", F.coalesce(weekend_factor, F.lit(1.0)) * hourly_factor)
        .where(elapsed >= 0)
        .withColumn("damping", F.explode(F.lit(DAMPING_FACTORS)))
        .withColumn(
            "forecast", F.greatest(trend(damped_elapsed) * F.col("season"), F.lit(0.0))
        )
    )


def _replace_outliers(hourly_counts: DataFrame) -> DataFrame:
    """Replace outliers in `seen` with a median-based typical value for that hour."""
    observed = F.col("seen")
    typical = F.col("typical")
    margin = INCIDENT_SHARE * typical + INCIDENT_DEVIATIONS * F.sqrt(typical + 1)
    return (
        hourly_counts.withColumn(
            "shape", F.try_divide(observed, F.avg(observed).over(_series_window("day")))
        )
        .withColumn("shape", F.percentile("shape", 0.5).over(_series_window("hour")))
        .withColumn(
            "level",
            F.percentile(F.try_divide(observed, "shape"), 0.5).over(
                _series_window("day")
            ),
        )
        .withColumn("typical", F.col("level") * F.col("shape"))
        .withColumn(
            "seen",
            F.when(F.abs(observed - typical) > margin, typical).otherwise(observed),
        )
    )


def _series_window(*keys: Column | str) -> WindowSpec:
    return Window.partitionBy("service", "origin", *keys)
