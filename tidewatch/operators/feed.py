"""Daily feed metrics (active users, views, likes, click-through rate) and their breakdowns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import events, utc
from tidewatch.functions.numeric import sum_columns, zero_if_null
from tidewatch.operators import cohorts, filters, tasks
from tidewatch.operators.sketches import HLL_BITS

# Smaller standard errors are floating-point noise; dividing by them gives spurious significance.
MIN_STD_ERROR = 1e-7


def daily_metrics(feed: DataFrame, approx: bool = False) -> DataFrame:
    """Return `date, dau, views, likes, ctr` for each day with data. Any action counts for `dau`.

    With `approx`, `dau` is a HyperLogLog estimate, which avoids shuffling every user ID.
    """
    approx_dau = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_BITS))
    dau = approx_dau if approx else F.count_distinct("user_id")
    return (
        filters.filter_non_null_time(feed)
        .groupBy(F.col("day").alias("date"))
        .agg(dau.alias("dau"), events.count_views(), events.count_likes())
        .select("*", events.ctr())
    )


def local_day_metrics(feed: DataFrame, time_zones: Sequence[str]) -> DataFrame:
    """Return daily metrics per `zone` and `local_day`, using each time zone's day boundaries.

    Rows are grouped by their local dates in all zones at once and exploded per zone only after
    the shuffle, so extra zones are cheap. The partition count accounts for the exploded rows.
    """
    local_days = {
        zone: utc.day(F.from_utc_timestamp("time", zone)) for zone in time_zones
    }
    user_days = (
        filters.filter_non_null_user_and_time(feed)
        .withColumns(local_days)
        .groupBy("user_id", *local_days)
        .agg(events.count_views(), events.count_likes())
        .repartition(tasks.count_for_dataframe(feed, copies=len(local_days)), "user_id")
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(local_days)), F.array(*local_days))),
        )
        .groupBy(
            "user_id", F.col("key").alias("zone"), F.col("value").alias("local_day")
        )
        .agg(*sum_columns("views", "likes"))
    )
    return _aggregate_user_days(user_days, "zone", "local_day")


def metrics_by_tenure(feed: DataFrame) -> DataFrame:
    """Return the metrics per `day` and `tenure`, the time since a user's first day in the feed."""
    user_days = (
        filters.filter_non_null_user_and_time(feed)
        .groupBy("service", "user_id", "day")
        .agg(events.count_views(), events.count_likes())
    )
    age = F.col("age")
    tenure = (
        F.when(age == 0, "new")
        .when(age < 7, "first_week")
        .when(age < 28, "first_month")
        .otherwise("older")
    )
    return _aggregate_user_days(
        cohorts.with_cohort_age(user_days), "day", tenure.alias("tenure")
    )


def source_ctr_test(feed: DataFrame) -> DataFrame:
    """Run a weekly z-test for the difference in CTR between ads and organic users.

    Views by the same user are not independent, so the user is the unit of analysis and each
    ratio's variance is estimated with the delta method. Returns the user count and CTR of both
    groups, `std_error` and `z`.
    """
    per_user = (
        filters.filter_non_null_user_and_time(feed)
        .where(
            F.col("action").isin(*events.ACTIONS)
            & F.col("source").isin(*events.SOURCES)
        )
        .groupBy(utc.week_start("day").alias("week"), "source", "user_id")
        .agg(events.count_views(), events.count_likes())
    )
    # Users with equal counts have equal residuals, so the variance needs only their histogram.
    histogram = per_user.groupBy("week", "source", "views", "likes").agg(
        F.count("*").alias("users")
    )
    users = F.col("users")
    views = F.col("views")
    likes = F.col("likes")
    group_window = Window.partitionBy("week", "source")
    pooled_ctr = F.try_divide(
        F.sum(users * likes).over(group_window), F.sum(users * views).over(group_window)
    )
    residual_sum_of_squares = F.sum(users * (likes - F.col("ctr") * views) ** 2)
    variance = F.try_divide(F.sum(users), F.sum(users) - 1) * F.try_divide(
        residual_sum_of_squares, F.sum(users * views) ** 2
    )
    group_stats = (
        histogram.withColumn("ctr", pooled_ctr)
        .groupBy("week", "source", "ctr")
        .agg(variance.alias("variance"), F.sum(users).alias("users"))
    )

    def get_source_stat(source: str, column: str) -> Column:
        return F.max(F.when(F.col("source") == source, F.col(column)))

    ads, organic = events.SOURCES
    weekly_stats = group_stats.groupBy("week").agg(
        zero_if_null(get_source_stat(ads, "users")).alias("ads_users"),
        zero_if_null(get_source_stat(organic, "users")).alias("organic_users"),
        get_source_stat(ads, "ctr").alias("ads_ctr"),
        get_source_stat(organic, "ctr").alias("organic_ctr"),
        F.sqrt(
            get_source_stat(ads, "variance") + get_source_stat(organic, "variance")
        ).alias("std_error"),
    )
    std_error = F.when(F.col("std_error") >= MIN_STD_ERROR, F.col("std_error"))
    return weekly_stats.withColumn(
        "z", (F.col("ads_ctr") - F.col("organic_ctr")) / std_error
    )


def _aggregate_user_days(user_days: DataFrame, *keys: Column | str) -> DataFrame:
    counts = user_days.groupBy(*keys).agg(
        F.count("*").alias("dau"), *sum_columns("views", "likes")
    )
    return counts.select("*", events.ctr())
