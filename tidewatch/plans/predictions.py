"""Plans for traffic baselines, forecasting, anomaly detection and user scoring."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tidewatch.functions import utc
from tidewatch.jobs import scoring
from tidewatch.models import (
    automation,
    baselines,
    campaigns,
    change_points,
    forecast,
    joint_anomaly,
    projection,
)
from tidewatch.models.propensity import CHURN, MESSENGER_ADOPTION
from tidewatch.plans import defaults
from tidewatch.plans.defaults import (
    ALERT_TIME,
    FORECAST_START,
    HISTORY_START,
    TEST_START,
    TODAY,
)
from tidewatch.sources import settings


def traffic_median_polish(
    spark: SparkSession, data_dir: str, start: date = HISTORY_START, end: date = TODAY
) -> DataFrame:
    """Decompose 15-minute traffic into a day and time-of-day baseline plus a residual."""
    grid = utc.TimeGrid(start, end, utc.QUARTER_HOUR)
    return baselines.median_polish(defaults.actions(spark, data_dir), grid)


def smoothed_traffic_baseline(
    spark: SparkSession, data_dir: str, start: date = HISTORY_START, end: date = TODAY
) -> DataFrame:
    """Return hourly active users per service and OS, with a smoothed adaptive baseline."""
    grid = utc.TimeGrid(start, end, utc.HOUR)
    smoothed = baselines.smoothed_users(defaults.actions(spark, data_dir), grid)
    return smoothed.withColumnRenamed("ts", "hour_start")


def masked_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    as_of: datetime = ALERT_TIME,
) -> DataFrame:
    """Return anomaly alerts, excluding previously flagged intervals from the baseline."""
    grid = utc.TimeGrid(start, as_of, utc.QUARTER_HOUR)
    return baselines.masked_alerts(defaults.actions(spark, data_dir), grid)


def metric_change_points(
    spark: SparkSession, data_dir: str, start: date = HISTORY_START, end: date = TODAY
) -> DataFrame:
    """Split each daily metric at its change points and return the constant-level segments."""
    return change_points.segment_daily_metrics(
        defaults.actions(spark, data_dir), start, end
    )


def joint_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    test_from: date = TEST_START,
    end: date = TODAY,
) -> DataFrame:
    """Return a multivariate anomaly score for each 15-minute interval in the test period."""
    grid = utc.TimeGrid(start, end, utc.QUARTER_HOUR)
    return joint_anomaly.scores(defaults.actions(spark, data_dir), grid, test_from)


def incident_classifier(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    test_from: date = TEST_START,
    end: date = TODAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on `incident_labels` and return the incident probability per 15-minute test window."""
    return scoring.train_incident_risk(
        defaults.actions(spark, data_dir),
        settings.read_incident_labels(
            spark, defaults.table(data_dir, "incident_labels")
        ),
        utc.TimeGrid(start, end, utc.QUARTER_HOUR),
        test_from,
        defaults.resolve_output_dir(spark, output_dir),
    )


def traffic_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return a one-week forecast of hourly active users per service, with the actual values."""
    return forecast.forecast_hourly_users(defaults.actions(spark, data_dir), start)


def audience_projection(
    spark: SparkSession, data_dir: str, start: date = TODAY
) -> DataFrame:
    """Return projected daily user counts per usage state for the next four weeks."""
    return projection.project_audience(defaults.actions(spark, data_dir), start)


def acquisition_campaign_lift(
    spark: SparkSession, data_dir: str, end: date = TODAY
) -> DataFrame:
    """Return each spike in ad acquisition with its estimated lift in retained users."""
    return campaigns.estimate_campaign_lift(defaults.actions(spark, data_dir), end)


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = FORECAST_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each recently active user's churn probability for the week starting at `cutoff`."""
    actions = defaults.actions(spark, data_dir)
    return scoring.train_propensity(
        actions, CHURN, cutoff, defaults.resolve_output_dir(spark, output_dir)
    )


def messenger_adoption_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = FORECAST_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each feed-only user's probability of a first message in the week from `cutoff`."""
    actions = defaults.actions(spark, data_dir)
    output_dir = defaults.resolve_output_dir(spark, output_dir)
    return scoring.train_propensity(actions, MESSENGER_ADOPTION, cutoff, output_dir)


def user_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign users to five clusters, write the cluster means and return usage with assignments."""
    actions = defaults.actions(spark, data_dir)
    return scoring.cluster_users(
        actions, defaults.resolve_output_dir(spark, output_dir)
    )


def automated_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account for signs of automation or account sharing."""
    return automation.score_accounts(defaults.actions(spark, data_dir))
