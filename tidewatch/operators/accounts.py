"""Account-level metrics: user profiles, top users, activity distributions and outliers.

Rows with a null user or time are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import events
from tidewatch.functions.numeric import sum_columns, zero_if_null
from tidewatch.operators import filters
from tidewatch.operators.detector import DEFAULT_DETECTOR, Detector, is_above_band
from tidewatch.operators.per_series import apply_per_series

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def daily_events(actions: DataFrame) -> DataFrame:
    """Return the `events` count per service, day and user."""
    user_days = filters.filter_non_null_user_and_day(actions).groupBy(
        "service", "day", "user_id"
    )
    return user_days.agg(F.count("*").alias("events"))


def activity_histogram(actions: DataFrame) -> DataFrame:
    """Return the number of `users` with each `events` count, per service and day.

    A day with n rows has fewer than sqrt(2n) distinct counts, regardless of the number of users.
    """
    by_event_count = daily_events(actions).groupBy("service", "day", "events")
    return by_event_count.agg(F.count("*").alias("users"))


def activity_distribution(actions: DataFrame) -> DataFrame:
    """Return each day's exact quantiles of events per user and the top 1% of users' event share."""
    day_window = Window.partitionBy("service", "day")
    users = F.col("users")
    bucket_events = F.col("users") * F.col("events")
    top_user_count = F.ceil(F.sum(users).over(day_window) / 100)
    higher_ranked_users = (
        F.sum(users).over(day_window.orderBy(F.desc("events"))) - users
    )
    top_users_in_bucket = F.greatest(
        F.least(users, top_user_count - higher_ranked_users), F.lit(0)
    )
    quantiles = F.percentile("events", list(QUANTILES.values()), users)
    return (
        activity_histogram(actions)
        .withColumn("top_rows", top_users_in_bucket * F.col("events"))
        .groupBy("service", "day")
        .agg(
            F.sum(users).alias("users"),
            (F.sum(bucket_events) / F.sum(users)).alias("mean"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("events").alias("max_events"),
            (F.sum("top_rows") / F.sum(bucket_events)).alias("top_share"),
        )
    )


def trimmed_activity(actions: DataFrame, iqr_factor: float = 2.0) -> DataFrame:
    """Return each day's mean events per user, excluding outliers such as spam or shared accounts.

    Users above the upper IQR fence are removed and the fence is recomputed from the remaining
    users, until no user exceeds it.
    """
    return apply_per_series(
        activity_histogram(actions),
        ["service", "day"],
        "events",
        _trim_outliers,
        "rounds int, fence double, users long, kept_users long, kept_events long",
        iqr_factor=iqr_factor,
    ).withColumn("trimmed_avg", F.col("kept_events") / F.col("kept_users"))


def top_users(actions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most active users per service and day, with their `share` and prior-day events."""
    user_days = daily_events(actions)
    previous_day_window = (
        Window.partitionBy("service", "user_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-1, -1)
    )
    # Spark limits each task's rows to the top N per group before shuffling them for the ranking.
    rank_window = Window.partitionBy("service", "day").orderBy(
        F.desc("events"), "user_id"
    )
    top_ranked = (
        user_days.withColumn(
            "events_day_ago", zero_if_null(F.max("events").over(previous_day_window))
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= top_n)
    )
    day_totals = user_days.groupBy("service", "day").agg(F.sum("events").alias("total"))
    share = (F.col("events") / F.col("total")).alias("share")
    return top_ranked.join(day_totals, ["service", "day"]).select(
        "service", "day", "rank", "user_id", "events", share, "events_day_ago"
    )


def activity_anomalies(
    actions: DataFrame, detector: Detector = DEFAULT_DETECTOR
) -> DataFrame:
    """Return the days when a user's event count is outside the band from their own active days."""
    series = daily_events(actions).withColumnRenamed("events", "value")
    side = F.when(is_above_band(), "above").otherwise("below").alias("side")
    checked = detector.check(series, ["service", "user_id"], order="day")
    return checked.where("alert").select(
        "service", "user_id", "day", "value", "low", "high", side
    )


def daily_actions(actions: DataFrame) -> DataFrame:
    """Return each user's `views, likes, messages` on each day with a row in either log."""
    user_days = filters.filter_non_null_user_and_time(actions).groupBy("user_id", "day")
    return user_days.agg(events.count_views(), events.count_likes(), events.messages())


def build_user_profiles(actions: DataFrame) -> DataFrame:
    """Return one row per user: date range, active days, longest streak, totals, CTR and main OS."""
    sums = sum_columns("views", "likes", "messages")
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    streak_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy("user_id").orderBy("day")
    )
    usage = (
        daily_actions(actions)
        .withColumn("streak", streak_id)
        .groupBy("user_id", "streak")
        .agg(F.min("day").alias("since"), F.max("day").alias("until"), *sums)
        .withColumn("days", F.datediff("until", "since") + 1)
        .groupBy("user_id")
        .agg(
            F.min("since").alias("first_day"),
            F.max("until").alias("last_day"),
            F.sum("days").cast("int").alias("active_days"),
            F.max("days").alias("longest_streak"),
            *sums,
        )
    )
    return usage.select("*", events.ctr()).join(_main_os(actions), "user_id", "left")


def _main_os(actions: DataFrame) -> DataFrame:
    most_used_os = F.min(F.struct((-F.col("count")).alias("rank"), "os"))["os"]
    return (
        filters.filter_non_null_user_and_time(actions)
        .where(F.col("os").isNotNull())
        .groupBy("user_id", "os")
        .count()
        .groupBy("user_id")
        .agg(most_used_os.alias("main_os"))
    )


def _trim_outliers(histogram: pd.DataFrame, iqr_factor: float) -> pd.DataFrame:
    """Trim one day's outliers. The histogram is sorted ascending, so the kept rows are a prefix."""
    event_counts = histogram["events"].to_numpy()
    cumulative_users = histogram["users"].cumsum().to_numpy()
    cumulative_events = (histogram["events"] * histogram["users"]).cumsum().to_numpy()
    last_index, rounds = len(event_counts) - 1, 0
    while True:
        ranks = np.array([0.25, 0.75]) * (cumulative_users[last_index] - 1)
        lower, upper = event_counts[
            cumulative_users.searchsorted([np.floor(ranks), np.ceil(ranks)], "right")
        ]
        q25, q75 = lower + (upper - lower) * (ranks % 1)
        fence = q75 + iqr_factor * (q75 - q25)
        if event_counts[last_index] <= fence:
            break
        last_index = event_counts.searchsorted(fence, "right") - 1
        rounds = rounds + 1
    summary = {
        "rounds": rounds,
        "fence": fence,
        "users": cumulative_users[-1],
        "kept_users": cumulative_users[last_index],
        "kept_events": cumulative_events[last_index],
    }
    return pd.DataFrame([summary])
