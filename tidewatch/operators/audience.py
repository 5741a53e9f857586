"""Daily audience metrics per service: active users, cross-service overlap, activity and new users.

Operators that take `activity` require only `service, user_id, day`. They accept raw actions as well
as rows already aggregated to one per user and day.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import events, utc
from tidewatch.functions.numeric import round_half_even, sum_if, sum_columns
from tidewatch.operators import filters, periods
from tidewatch.operators.joins import find_heavy_users, skew_join_users
from tidewatch.workspace import materialize


def daily_usage(activity: DataFrame, weight: str | None = None) -> DataFrame:
    """Return `day, user_id, feed_rows, msg_rows`. Rows with a null user form one group per day.

    `weight` names a column holding the number of log rows that each input row represents.
    """
    row_weight = F.lit(1) if weight is None else F.col(weight)
    return (
        activity.where(F.col("day").isNotNull())
        .groupBy("day", "user_id")
        .agg(
            sum_if(events.is_feed(), row_weight).alias("feed_rows"),
            sum_if(events.is_messenger(), row_weight).alias("msg_rows"),
        )
    )


def cross_service_usage(activity: DataFrame) -> DataFrame:
    """Return `daily_usage` for users who were active in both services on the same day."""
    usage = daily_usage(filters.filter_non_null_user_and_day(activity))
    return usage.where((F.col("feed_rows") > 0) & (F.col("msg_rows") > 0))


def daily_audience(activity: DataFrame, weight: str | None = None) -> DataFrame:
    """Return exact DAU, total `activity` and rows per user (to two decimals) for each day.

    `both_dau` is the intersection of the two audiences and `app_dau` their union. `both_avg`
    combines both logs, so its denominator is the union. Rows with a null user are included in row
    counts but not in user counts.
    """
    is_feed_user = events.has_user() & (F.col("feed_rows") > 0)
    is_messenger_user = events.has_user() & (F.col("msg_rows") > 0)
    daily_counts = (
        daily_usage(activity, weight)
        .groupBy("day")
        .agg(
            F.count_if(is_feed_user).alias("feed_dau"),
            F.count_if(is_messenger_user).alias("msg_dau"),
            F.count_if(is_feed_user & is_messenger_user).alias("both_dau"),
            F.count("user_id").alias("app_dau"),
            F.sum("feed_rows").alias("feed_rows"),
            F.sum("msg_rows").alias("msg_rows"),
        )
    )
    return with_averages(daily_counts)


def with_averages(daily_counts: DataFrame) -> DataFrame:
    """Add total `activity` and average rows per user to the daily row and user counts."""
    return daily_counts.withColumn(
        "activity", F.col("feed_rows") + F.col("msg_rows")
    ).withColumns(
        {
            "feed_avg": _average_per_user("feed_rows", "feed_dau"),
            "msg_avg": _average_per_user("msg_rows", "msg_dau"),
            "both_avg": _average_per_user("activity", "app_dau"),
        }
    )


def service_dau(activity: DataFrame) -> DataFrame:
    """Return DAU for the feed, the messenger, both and either, omitting days with no users."""
    audience = daily_audience(filters.filter_non_null_user_and_day(activity))
    return audience.select("day", "feed_dau", "msg_dau", "both_dau", "app_dau")


def service_avg_activity(activity: DataFrame) -> DataFrame:
    """Return daily row counts and rows per user for the feed, the messenger and their union."""
    return daily_audience(activity).select(
        "day", "activity", "feed_avg", "msg_avg", "both_avg"
    )


def first_seen_dates(activity: DataFrame) -> DataFrame:
    """Return each user's `feed_first` and `msg_first` dates (null if unused) and `rows` count.

    Requires the full history: a lower date bound would misclassify returning users as new.
    """
    return (
        filters.filter_non_null_user_and_day(activity)
        .groupBy("user_id")
        .agg(
            F.min(F.when(events.is_feed(), F.col("day"))).alias("feed_first"),
            F.min(F.when(events.is_messenger(), F.col("day"))).alias("msg_first"),
            F.count("*").alias("rows"),
        )
    )


def new_users(activity: DataFrame) -> DataFrame:
    """Return daily counts of users who are new to the feed, the messenger or both.

    `app_new` counts users new to at least one service, even if they already used the other.
    `first_ever` counts users who had used neither before.
    """
    start_dates = F.array_compact(F.array_distinct(F.array("feed_first", "msg_first")))
    day = F.col("day")
    is_new_to_feed = day == F.col("feed_first")
    is_new_to_msg = day == F.col("msg_first")
    return (
        first_seen_dates(activity)
        .withColumn("day", F.explode(start_dates))
        .groupBy("day")
        .agg(
            F.count_if(is_new_to_feed).alias("feed_new"),
            F.count_if(is_new_to_msg).alias("msg_new"),
            F.count_if(is_new_to_feed & is_new_to_msg).alias("both_new"),
            F.count("*").alias("app_new"),
            F.count_if(day == F.least("feed_first", "msg_first")).alias("first_ever"),
        )
    )


def daily_history(event_counts: DataFrame) -> DataFrame:
    """Return daily activity, active users and new users from pre-aggregated `events` counts."""
    grouped = event_counts.where(F.isnotnull("day")).groupBy(
        "service", "user_id", "day"
    )
    user_days = materialize(grouped.agg(*sum_columns("events")))
    daily_metrics = daily_audience(user_days, "events")
    new_user_counts = new_users(user_days)
    joined = daily_metrics.drop("feed_rows", "msg_rows").join(
        new_user_counts, "day", "left"
    )
    return joined.fillna(0, new_user_counts.drop("day").columns)


def start_dates_by_source(activity: DataFrame) -> DataFrame:
    """Return the first active day as `start_date` per service, user and `source`."""
    grouped = filters.filter_non_null_user_and_day(activity).groupBy(
        "service", "user_id", "source"
    )
    return grouped.agg(F.min("day").alias("start_date"))


def acquisition_by_source(activity: DataFrame, as_of: datetime) -> DataFrame:
    """Count users acquired through `ads` and `organic`, per service and `start_date`.

    A user seen with two sources is counted once for each. `period` labels the report's comparison
    dates.
    """
    source_aggs = [
        F.count_if(F.col("source") == source).alias(source) for source in events.SOURCES
    ]
    counts = (
        start_dates_by_source(activity)
        .groupBy("service", "start_date")
        .agg(*source_aggs)
    )
    period = periods.period_label("start_date", as_of).alias("period")
    return counts.select("service", "start_date", period, *events.SOURCES)


def hourly_active_by_os(actions: DataFrame) -> DataFrame:
    """Return the exact `active_users` per service, day, hour and operating system."""
    hour = utc.period_of_day("time", utc.HOUR).alias("hour")
    return (
        filters.filter_non_null_time(actions)
        .groupBy("service", "day", hour, "os")
        .agg(F.count_distinct("user_id").alias("active_users"))
    )


def user_day_sets(activity: DataFrame) -> DataFrame:
    """Return each user's active days per service and in both, as arrays sorted ascending."""

    def collect_active_days(count_col: str) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col(count_col) > 0, F.col("day"))))

    day_sets = (
        daily_usage(filters.filter_non_null_user_and_day(activity))
        .groupBy("user_id")
        .agg(
            collect_active_days("feed_rows").alias("feed_days"),
            collect_active_days("msg_rows").alias("msg_days"),
        )
        .withColumn("both_days", F.array_intersect("feed_days", "msg_days"))
    )
    active_day_count = F.size(F.concat("feed_days", "msg_days")) - F.size("both_days")
    return day_sets.withColumn("active_days", active_day_count)


def messages_of_feed_users(actions: DataFrame) -> DataFrame:
    """Filter to messages whose sender also used the feed on the same day."""
    both_days = F.collect_list(F.when(F.col("feed_rows") > 0, F.col("day")))
    senders = materialize(
        daily_usage(filters.filter_non_null_user_and_time(actions))
        .where(F.col("msg_rows") > 0)
        .groupBy("user_id")
        .agg(both_days.alias("both_days"), *sum_columns("msg_rows"))
    )
    return (
        skew_join_users(
            actions.where(events.is_messenger()),
            senders,
            find_heavy_users(senders, "msg_rows"),
        )
        .where(F.array_contains("both_days", F.col("day")))
        .select(actions.columns)
    )


def _average_per_user(row_count_col: str, user_count_col: str) -> Column:
    return round_half_even(F.try_divide(row_count_col, user_count_col), 2)
