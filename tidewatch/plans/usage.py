"""Daily and hourly usage metrics for the feed and messenger, overall and by segment."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tidewatch.jobs import dashboards
from tidewatch.operators import (
    audience,
    concurrency,
    feed,
    intraday,
    lifecycle,
    segments,
)
from tidewatch.plans import defaults
from tidewatch.plans.defaults import REPORT_TIME, TEAM_ZONES, TODAY


def service_dau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily active users (DAU) for the feed, the messenger, both and either service."""
    return audience.service_dau(defaults.actions(spark, data_dir))


def service_avg_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily event counts and average events per user, by service and app-wide."""
    return audience.service_avg_activity(defaults.actions(spark, data_dir))


def service_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of users new to each service, to both, to either and to the app."""
    return audience.new_users(defaults.actions(spark, data_dir))


def acquisition_by_source(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return daily new users by service and source (ads, organic), with report period labels."""
    return audience.acquisition_by_source(defaults.actions(spark, data_dir), as_of)


def hourly_active_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly active users by service and operating system."""
    return audience.hourly_active_by_os(defaults.actions(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact rolling 1-, 7- and 28-day active user counts, by service and app-wide."""
    return lifecycle.rolling_active_users(defaults.actions(spark, data_dir))


def intraday_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's cumulative hourly traffic, compared with one day and one week earlier."""
    return intraday.cumulative_hourly_traffic(defaults.actions(spark, data_dir))


def kpi_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the daily KPI cube over service, operating system and source."""
    actions = defaults.actions(spark, data_dir)
    return dashboards.build_kpi_cube(
        actions, defaults.resolve_output_dir(spark, output_dir)
    )


def segment_period_comparison(
    spark: SparkSession, data_dir: str, end: date = TODAY
) -> DataFrame:
    """Return DAU per segment with day-over-day and week-over-week changes."""
    return segments.period_comparison(defaults.actions(spark, data_dir), end)


def feed_metrics_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily feed metrics by user tenure bucket."""
    return feed.metrics_by_tenure(defaults.read_feed_log(spark, data_dir))


def local_day_metrics(
    spark: SparkSession, data_dir: str, zones: Sequence[str] = TEAM_ZONES
) -> DataFrame:
    """Return feed metrics by local calendar day in each team's time zone."""
    return feed.local_day_metrics(defaults.read_feed_log(spark, data_dir), zones)


def source_ctr_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weekly z-test of the CTR difference between ads and organic users."""
    return feed.source_ctr_test(defaults.read_feed_log(spark, data_dir))


def ctr_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the day-over-day CTR change into rate and mix effects per segment."""
    return segments.ctr_change(defaults.read_feed_log(spark, data_dir))


def usage_frequency(spark: SparkSession, data_dir: str, end: date = TODAY) -> DataFrame:
    """Return the distribution of users by number of active days in the last 28 days."""
    return lifecycle.usage_frequency(defaults.actions(spark, data_dir), end)


def peak_concurrent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak and average concurrent users per hour, with the timestamp of the peak."""
    return concurrency.hourly_peaks(defaults.actions(spark, data_dir))
