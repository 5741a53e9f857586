"""Plans for user retention, lifecycle and cross-service adoption."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tidewatch.operators import app_report, cohorts, filters, lifecycle
from tidewatch.plans import defaults
from tidewatch.plans.defaults import REPORT_TIME, TODAY


def cohort_retention(
    spark: SparkSession, data_dir: str, end: date = TODAY
) -> DataFrame:
    """Return first-week retention per service and daily cohort."""
    return cohorts.cohort_retention(
        filters.filter_before(defaults.actions(spark, data_dir), end)
    )


def retention_week_over_week(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return this week's and last week's retention curves per service, aligned on one date axis."""
    activity = app_report.recent_days(defaults.actions(spark, data_dir), as_of)
    return cohorts.week_over_week(cohorts.cohort_retention(activity), as_of)


def weekly_retention_by_source(
    spark: SparkSession, data_dir: str, end: date = TODAY
) -> DataFrame:
    """Return weekly cohort retention and activity per cohort member, by acquisition source."""
    complete_days = filters.filter_before(defaults.actions(spark, data_dir), end)
    return cohorts.weekly_retention_by_source(complete_days)


def user_survival_curve(
    spark: SparkSession, data_dir: str, end: date = TODAY
) -> DataFrame:
    """Return the survival curve per acquisition source, right-censoring still-active users."""
    return cohorts.survival_curve(defaults.actions(spark, data_dir), end)


def retention_curve_fit(
    spark: SparkSession, data_dir: str, end: date = TODAY
) -> DataFrame:
    """Fit a power-law retention curve per service and acquisition source, up to day 90."""
    return cohorts.fit_retention_curve(defaults.actions(spark, data_dir), end)


def weekly_growth_accounting(
    spark: SparkSession, data_dir: str, end: date = TODAY
) -> DataFrame:
    """Return weekly counts of new, retained, reactivated and churned users."""
    return lifecycle.weekly_growth(defaults.actions(spark, data_dir), end)


def audience_transitions(
    spark: SparkSession, data_dir: str, end: date = TODAY
) -> DataFrame:
    """Return daily transition counts between usage states: feed, messenger, both and neither."""
    return lifecycle.count_state_transitions(defaults.actions(spark, data_dir), end)


def cross_service_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return second-service adoption and time to adoption for each weekly cohort."""
    return lifecycle.cross_service_adoption(defaults.actions(spark, data_dir))


def activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many new viewers like a post and then send a message in their first week."""
    return lifecycle.activation_funnel(defaults.actions(spark, data_dir))
