"""Build the daily app report from both logs and write it to the outbox and the chart table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import app_report, periods
from tidewatch.sinks import charts, outbox
from tidewatch.sinks.editions import Edition
from tidewatch.sources.logs import LogPaths, read_history
from tidewatch.workspace import cached, materialize

JOB = "app_report"


def run(
    spark: SparkSession,
    as_of: datetime,
    logs: LogPaths,
    output_dir: str,
    channel: str = outbox.DEFAULT_CHANNEL,
    user_days: DataFrame | None = None,
    rolled_up_to: datetime | None = None,
    approx: bool = False,
) -> DataFrame:
    """Publish yesterday's active users, new users and activity, with the four-panel chart.

    Returns the published metrics. History is scanned and partitioned by user once, then reused for
    the text and the chart. Given the `user_days` rollup and its ingestion-time high watermark
    `rolled_up_to`, only the last two weeks and rows ingested after the watermark are read from the
    logs. Catalog tables supply their own rollup for days past retention. `approx` uses approximate
    active user counts in both the text and the chart.
    """
    actions = read_history(
        spark, logs, periods.earliest_comparison_date(as_of), rolled_up_to is not None
    )
    daily_activity = app_report.recent_days(actions, as_of, user_days, rolled_up_to)
    with cached(app_report.aggregate_by_user(daily_activity, as_of)) as activity:
        # Populate the cache so its partitioning is known and later steps avoid reshuffling by user.
        activity.count()
        metrics = materialize(app_report.figures(activity, as_of, "count", approx))
        with Edition.next(spark, output_dir) as edition:
            write_chart(edition, activity, actions, as_of, approx)
            write_text(edition, metrics, as_of, channel)
    return metrics


def write_text(
    edition: Edition,
    metrics: DataFrame,
    as_of: datetime,
    channel: str = outbox.DEFAULT_CHANNEL,
) -> DataFrame:
    """Write `metrics` to `edition` as one plain-text message and return the formatted lines."""
    lines = app_report.format_report_lines(metrics, F.lit(periods.yesterday(as_of)))
    subject = F.lit(periods.yesterday(as_of).isoformat())
    message = app_report.build_message(lines).withColumn("subject", subject)
    outbox.write_run(edition, message, JOB, as_of, channel, outbox.PLAIN)
    return lines


def write_chart(
    edition: Edition,
    activity: DataFrame,
    actions: DataFrame,
    as_of: datetime,
    approx: bool = False,
) -> None:
    """Write the report's four chart panels to `edition`, keyed by yesterday's date."""
    points = app_report.chart_series(activity, actions, as_of, approx)
    charts.write_run(edition, points, JOB, as_of, periods.yesterday(as_of).isoformat())
