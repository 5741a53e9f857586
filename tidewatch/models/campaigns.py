"""Estimate the incremental retained users gained from bursts of ad acquisition."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import events
from tidewatch.operators import cohorts, filters

# Each day's baseline window extends this many days before and after it.
NEIGHBOUR_DAYS = 7
# A burst exceeds the expected new users by both this factor and this many Poisson standard
# deviations.
BURST_FACTOR = 1.5
BURST_DEVIATIONS = 3


def estimate_campaign_lift(
    actions: DataFrame, end: date, retention_window: tuple[int, int] = (7, 9)
) -> DataFrame:
    """Find runs of consecutive days before `end` with a burst of new ad users and estimate lift.

    A day's `expected_users` is the median of new ad users on the surrounding days, scaled up when
    organic acquisition is also high, since that suggests a common cause. A user is retained if
    they are active at a cohort age within `retention_window`. The baseline applies the retention
    rate of nearby non-burst days to the expected users. `lift` is the number of retained users
    above that baseline, `std_error` is its standard error, and `extra_lasting_rate` is the
    retention rate of the incremental users. These metrics are null until the retention window
    has elapsed for the whole burst.
    """
    baseline_window = (
        Window.partitionBy("channel")
        .orderBy(F.unix_date("cohort_day"))
        .rangeBetween(-NEIGHBOUR_DAYS, NEIGHBOUR_DAYS)
    )
    users = F.col("new_users")
    expected = F.col("expected_users")
    organic_ratio = F.max(
        F.when(F.col("channel") == events.ORGANIC, users / F.col("usual"))
    )
    baseline_scale = F.greatest(
        organic_ratio.over(Window.partitionBy("cohort_day")), F.lit(1.0)
    )
    is_burst = users > F.greatest(
        BURST_FACTOR * expected,
        expected + BURST_DEVIATIONS * F.sqrt(expected * F.col("rise")),
    )
    is_control = ~F.col("burst") & F.col("lasting_users").isNotNull()
    daily_stats = (
        _daily_cohorts(actions, end, retention_window)
        .withColumn("usual", F.percentile(users, 0.5).over(baseline_window))
        .withColumn("rise", baseline_scale)
        .withColumn("expected_users", F.col("usual") * F.col("rise"))
        .withColumn("burst", is_burst)
        .withColumns(
            {
                "control_users": F.sum(F.when(is_control, users)).over(baseline_window),
                "control_lasting": F.sum(
                    F.when(is_control, F.col("lasting_users"))
                ).over(baseline_window),
            }
        )
    )
    return (
        _aggregate_bursts(daily_stats.where("burst"))
        .where(F.col("channel") == events.ADS)
        .drop("channel")
    )


def _daily_cohorts(
    actions: DataFrame, end: date, retention_window: tuple[int, int]
) -> DataFrame:
    """Return `new_users` per channel and day, plus `lasting_users` (retained) for mature cohorts."""
    is_mature = F.date_add("cohort_day", retention_window[1]) < end
    return (
        cohorts.period_events_with_cohort(
            filters.filter_before(actions, end), ["user_id"], F.col("day")
        )
        .groupBy("user_id", "channel", F.col("cohort").alias("cohort_day"))
        .agg(
            F.bool_or(F.datediff("period", "cohort").between(*retention_window)).alias(
                "lasted"
            )
        )
        .groupBy("channel", "cohort_day")
        .agg(
            F.count("*").alias("new_users"),
            F.when(is_mature, F.count_if("lasted")).alias("lasting_users"),
        )
    )


def _aggregate_bursts(burst_days: DataFrame) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("channel").orderBy("cohort_day")
    )
    is_mature = F.count("lasting_users") == F.count("*")
    expected_retained = F.sum(
        F.col("expected_users") * F.try_divide("control_lasting", "control_users")
    )
    # Both the counterfactual count and the count behind the control rate add Poisson variance.
    variance = expected_retained + F.try_divide(
        expected_retained**2, F.avg("control_lasting")
    )
    bursts = (
        burst_days.withColumn("run", F.unix_date("cohort_day") - row_number)
        .groupBy("channel", "run")
        .agg(
            F.min("cohort_day").alias("first_day"),
            F.max("cohort_day").alias("last_day"),
            F.sum("new_users").alias("new_users"),
            F.sum("expected_users").alias("expected_users"),
            F.when(is_mature, F.sum("lasting_users")).alias("lasting_users"),
            F.when(is_mature, expected_retained).alias("expected_lasting"),
            F.when(is_mature, F.sum("lasting_users") - expected_retained).alias("lift"),
            F.when(is_mature, F.sqrt(variance)).alias("std_error"),
        )
    )
    incremental_users = F.col("new_users") - F.col("expected_users")
    return bursts.drop("run").withColumn(
        "extra_lasting_rate", F.col("lift") / incremental_users
    )
