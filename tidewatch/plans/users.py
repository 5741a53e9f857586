"""User-level plans: profiles, sessions and share of traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.operators import accounts, audience, sessions
from tidewatch.plans import defaults


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per user across both services."""
    return accounts.build_user_profiles(defaults.actions(spark, data_dir))


def user_day_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's active days per service as arrays, for audience segmentation."""
    return audience.user_day_sets(defaults.actions(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's app sessions, split on inactivity gaps longer than 30 minutes."""
    return sessions.sessionize(defaults.actions(spark, data_dir))


def message_feed_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily message counts, attributed to the sender's last preceding view or like."""
    return sessions.attribute_messages(defaults.actions(spark, data_dir))


def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily quantiles of events per user and the event share of the top 1% of users."""
    return accounts.activity_distribution(defaults.actions(spark, data_dir))


def top_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users by event count for each service and day."""
    return accounts.top_users(defaults.actions(spark, data_dir))


def heavy_user_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily average events per user, excluding outliers such as spam or shared accounts."""
    return accounts.trimmed_activity(defaults.actions(spark, data_dir))
