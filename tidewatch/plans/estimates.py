"""Low-cost approximations of the exact audience, retention and ingestion delay metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidewatch.jobs import dashboards
from tidewatch.operators import sketches
from tidewatch.plans import defaults
from tidewatch.plans.defaults import TODAY


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily active users and events per user for each service and the whole app."""
    return sketches.estimate_daily_users(
        sketches.build_daily_sketches(defaults.actions(spark, data_dir))
    )


def approx_rolling_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch per service and day, then estimate 7-day and 28-day active users from them."""
    output_dir = defaults.resolve_output_dir(spark, output_dir)
    dashboards.store_audience_sketches(defaults.actions(spark, data_dir), output_dir)
    return sketches.estimate_rolling_users(
        dashboards.read_audience_sketches(spark, output_dir)
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many users were active in both services, or in only one, on each day."""
    return sketches.estimate_audience_overlap(defaults.actions(spark, data_dir))


def approx_cohort_retention(
    spark: SparkSession, data_dir: str, end: date = TODAY
) -> DataFrame:
    """Estimate each daily cohort's retention over its first four weeks."""
    return sketches.cohort_retention(defaults.actions(spark, data_dir), end)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion delay quantiles per arrival hour."""
    return sketches.estimate_delay_quantiles(
        defaults.actions(spark, data_dir, arrivals=True)
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts with over 0.5% of a service's daily traffic."""
    return sketches.find_heavy_hitters(defaults.actions(spark, data_dir))
