"""Drill-down plans for debugging a metric: its underlying rows, users and intermediate values."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import utc
from tidewatch.functions.events import MESSENGER
from tidewatch.operators import audience, cohorts, intraday, periods
from tidewatch.operators.alerts import with_deviation
from tidewatch.operators.detector import DEFAULT_DETECTOR
from tidewatch.plans import alerting, defaults, retention
from tidewatch.plans.defaults import ALERT_TIME, REPORT_TIME, TODAY
from tidewatch.sources.logs import LogPaths, query_log, read_log

DAY_TOTALS_QUERY = """
SELECT :service AS service, :period AS period, count(*) AS row_count,
       count(user_id) AS identified_rows, count(DISTINCT user_id) AS users
FROM {log} WHERE time >= :day_start AND time < :day_end
"""


def feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed log as jobs read it: validated, typed and with a `day` column."""
    return defaults.read_feed_log(spark, data_dir)


def message_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message log as jobs read it: validated, typed and with a `day` column."""
    return read_log(spark, LogPaths.under(data_dir).messages, MESSENGER)


def control_totals(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Count rows and users per log and comparison date in plain SQL, to reconcile the report."""
    paths = LogPaths.under(data_dir).by_service()
    logs_by_service = {
        service: read_log(spark, path, service) for service, path in paths.items()
    }
    totals_dfs = (
        query_log(
            log_df,
            DAY_TOTALS_QUERY,
            service=service,
            period=period,
            day_start=utc.to_datetime(day),
            day_end=utc.to_datetime(day + utc.DAY),
        )
        for service, log_df in logs_by_service.items()
        for period, day in periods.comparison_dates(as_of).items()
    )
    return reduce(DataFrame.unionByName, totals_dfs)


def yesterday_newcomers(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the users the app report counts as new, with their first-seen date per service."""
    first_seen_df = audience.first_seen_dates(defaults.actions(spark, data_dir)).drop(
        "rows"
    )
    report_date = periods.yesterday(as_of)
    return first_seen_df.where(
        (F.col("feed_first") == report_date) | (F.col("msg_first") == report_date)
    )


def source_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's acquisition date per service and source."""
    return audience.start_dates_by_source(defaults.actions(spark, data_dir))


def users_of_both_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users active in both services on each day, with their row count in each."""
    return audience.cross_service_usage(defaults.actions(spark, data_dir))


def messages_of_feed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages whose sender also used the feed that day."""
    return audience.messages_of_feed_users(defaults.actions(spark, data_dir))


def cohort_events(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return all events for the two cohorts shown in the app report's retention panel."""
    actions_df = defaults.actions(spark, data_dir)
    return cohorts.filter_cohort_actions(
        actions_df, cohorts.comparison_cohort_dates(as_of)
    )


def retention_shares(
    spark: SparkSession, data_dir: str, end: date = TODAY
) -> DataFrame:
    """Return each daily cohort's first-week retention, normalized by cohort size for comparison."""
    return cohorts.with_cohort_share(retention.cohort_retention(spark, data_dir, end))


def retention_change(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return this week's and last week's retention, and the `change` at each cohort age."""
    return (
        retention.retention_week_over_week(spark, data_dir, as_of)
        .groupBy("service", "age", "short_date")
        .pivot("week", ["current", "previous"])
        .max("norm_retention")
        .withColumn("change", F.col("current") - F.col("previous"))
    )


def alert_run_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = ALERT_TIME
) -> DataFrame:
    """Return the 15-minute metrics used by one alert run, ordered by timestamp."""
    run_actions_df = intraday.filter_alert_run_rows(
        defaults.actions(spark, data_dir), as_of
    )
    return intraday.with_date_and_time_of_day(
        intraday.quarter_hour_metrics(run_actions_df)
    ).orderBy("ts")


def detector_trace(
    spark: SparkSession, data_dir: str, as_of: datetime = ALERT_TIME
) -> DataFrame:
    """Return the quartiles, band and alert flag for every point, to debug missed alerts."""
    series_df = alerting.metric_series(spark, data_dir, as_of)
    return with_deviation(DEFAULT_DETECTOR.check(series_df, ["metric"]))
