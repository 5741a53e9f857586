"""Significance tests for the change in a report metric from an earlier day.

Mostly the same users are active on both days, so the two values are not independent. The delta
method gives each user an *influence term*, their contribution to a metric's error, and the variance
of a change is the sum of the squared differences between each user's two terms.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import events
from tidewatch.functions.numeric import sum_columns
from tidewatch.operators import filters, tasks
from tidewatch.operators.feed import MIN_STD_ERROR
from tidewatch.operators.joins import broadcast_if_small
from tidewatch.workspace import materialize

METRICS = ("dau", "events_per_user", "ctr")
LAG_DAYS = (1, 7)
DAY_KEYS = ["service", "day"]
COMPARISON_KEYS = [*DAY_KEYS, "lag_days"]


def run_change_tests(
    actions: DataFrame, end: date, lags: Sequence[int] = LAG_DAYS
) -> DataFrame:
    """Compare each service's daily `METRICS` before `end` with those `lags` days earlier.

    Returns `value`, `earlier`, the `std_error` of their difference and the z-score `z`, which is
    null when the error is below `MIN_STD_ERROR`. Metrics missing on either day are omitted.
    """
    user_days = materialize(
        filters.filter_non_null_user_and_time(filters.filter_before(actions, end))
        .groupBy(*DAY_KEYS, "user_id")
        .agg(F.count("*").alias("rows"), events.count_views(), events.count_likes())
    )
    daily_metrics = materialize(
        user_days.groupBy(DAY_KEYS)
        .agg(F.count("*").alias("dau"), *sum_columns("rows", "views", "likes"))
        .select(*DAY_KEYS, "dau", F.col("rows") / F.col("dau"), events.ctr(), "views")
        .toDF(*DAY_KEYS, *METRICS, "all_views")
    )
    influence_terms = {
        "dau": F.lit(1.0),
        "events_per_user": (F.col("rows") - F.col("events_per_user")) / F.col("dau"),
        "ctr": F.try_divide(
            F.col("likes") - F.col("ctr") * F.col("views"), "all_views"
        ),
    }
    # Repartition by user before exploding, so each user-day is shuffled once for all comparisons.
    num_partitions = tasks.count_for_dataframe(user_days, copies=2 * len(lags))
    by_user = user_days.join(broadcast_if_small(daily_metrics), DAY_KEYS).repartition(
        num_partitions, "service", "user_id"
    )
    std_errors = (
        _explode_comparisons(by_user, lags)
        .groupBy(*COMPARISON_KEYS, "user_id")
        .agg(
            *(
                F.sum(F.col("side") * term).alias(name)
                for name, term in influence_terms.items()
            )
        )
        .groupBy(COMPARISON_KEYS)
        .agg(
            *(F.sqrt(F.sum(F.col(name) * F.col(name))).alias(name) for name in METRICS)
        )
        .unpivot(COMPARISON_KEYS, METRICS, "metric", "std_error")
    )
    paired_values = (
        _explode_comparisons(
            daily_metrics.unpivot(DAY_KEYS, METRICS, "metric", "value"), lags
        )
        .groupBy("service", "metric", "day", "lag_days")
        .agg(
            _value_for_side(side=1).alias("value"),
            _value_for_side(side=-1).alias("earlier"),
        )
        .dropna()
    )
    change = F.col("value") - F.col("earlier")
    std_error = F.col("std_error")
    z_score = F.when(std_error >= MIN_STD_ERROR, change / std_error).alias("z")
    return paired_values.join(std_errors, [*COMPARISON_KEYS, "metric"]).select(
        *paired_values.columns, std_error, z_score
    )


def _explode_comparisons(df: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Emit each row twice per lag: with `side` 1 on its own `day`, and -1 on `day` plus the lag."""
    stack_values = [
        F.lit(value) for lag in set(lags) for value in (lag, 0, 1, lag, lag, -1)
    ]
    comparisons = F.stack(F.lit(len(stack_values) // 3), *stack_values).alias(
        "lag_days", "ahead", "side"
    )
    return df.select("*", comparisons).withColumn("day", F.date_add("day", "ahead"))


def _value_for_side(side: int) -> Column:
    return F.max(F.when(F.col("side") == side, F.col("value")))
