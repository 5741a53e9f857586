"""Plans for the daily feed and app reports, their components and their restatements."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import utc
from tidewatch.functions.events import APP
from tidewatch.functions.numeric import sum_if
from tidewatch.jobs import (
    alert_delivery,
    alerts,
    dashboards,
    report_archive,
    report_delivery,
    scheduled,
    upkeep,
)
from tidewatch.jobs import app_report as app_job
from tidewatch.jobs import feed_report as feed_job
from tidewatch.operators import (
    app_report,
    audience,
    feed,
    feed_report,
    filters,
    periods,
)
from tidewatch.operators.significance import run_change_tests
from tidewatch.plans import defaults
from tidewatch.plans.defaults import ALERT_TIME, LOGS_END, REPORT_TIME, TODAY
from tidewatch.sinks import charts, outbox
from tidewatch.sinks.catalog import temporary_database
from tidewatch.sinks.editions import Edition
from tidewatch.sinks.notifiers import Notifier
from tidewatch.sources import settings
from tidewatch.sources.logs import LogPaths, in_catalog, read_daily_counts
from tidewatch.workspace import materialize


def feed_report_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the feed report; return seven days of metrics, with the headline on yesterday's row."""
    feed_path = LogPaths.under(data_dir).feed
    return feed_job.run(
        spark, as_of, feed_path, defaults.resolve_output_dir(spark, output_dir)
    )


def app_report_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the app report and return its metrics with the day-ago and week-ago values."""
    return app_job.run(
        spark,
        as_of,
        LogPaths.under(data_dir),
        defaults.resolve_output_dir(spark, output_dir),
    )


def app_report_after_upkeep(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LOGS_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the app report using only catalog table names, after applying data retention."""
    output_dir = defaults.resolve_output_dir(spark, output_dir)
    with _tables_after_retention(spark, data_dir, as_of, output_dir) as log_tables:
        return app_job.run(spark, as_of, log_tables, output_dir)


def segment_report_after_upkeep(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LOGS_END,
    output_dir: str | None = None,
    where: str = "source = 'ads'",
) -> DataFrame:
    """Publish the app report for one segment (ads by default) after applying data retention."""
    output_dir = defaults.resolve_output_dir(spark, output_dir)
    with _tables_after_retention(spark, data_dir, as_of, output_dir) as log_tables:
        return app_job.run(spark, as_of, log_tables.where(where), output_dir)


def audience_after_upkeep(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LOGS_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Return DAU, activity and new users for every day after applying data retention."""
    with _tables_after_retention(
        spark, data_dir, as_of, defaults.resolve_output_dir(spark, output_dir)
    ) as log_tables:
        return audience.daily_history(read_daily_counts(spark, log_tables))


def scheduled_report_outbox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one digest per report run and destination, using rows ingested before the run."""
    return scheduled.publish_digests(
        defaults.actions(spark, data_dir, arrivals=True),
        *defaults.read_schedule(spark, data_dir),
        defaults.resolve_output_dir(spark, output_dir),
    )


def report_archive_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive each report run's metrics, charts and message, reading logs from the catalog."""
    job_runs = settings.read_job_runs(spark, defaults.table(data_dir, "job_runs"))
    with in_catalog(spark, LogPaths.under(data_dir)) as log_tables:
        return report_archive.run(
            spark, log_tables, job_runs, defaults.resolve_output_dir(spark, output_dir)
        )


def report_delivery_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deliver each run's full report to its channels and return the chart points with y > 0."""
    output_dir = defaults.resolve_output_dir(spark, output_dir)
    messages = _deliver_reports(spark, data_dir, output_dir)
    return report_delivery.read_delivered_points(messages, output_dir).where(
        F.col("y") > 0
    )


def shared_outbox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the digest, archive and delivery jobs into one directory; return message metadata."""
    output_dir = defaults.resolve_output_dir(spark, output_dir)
    for publish_fn in (scheduled_report_outbox, report_archive_job, _deliver_reports):
        publish_fn(spark, data_dir, output_dir)
    messages = outbox.read(spark, output_dir)
    join_keys = ["product", "job", "as_of", "channel"]
    panel_count_col = F.count_distinct(F.when(F.col("y") > 0, F.col("panel"))).alias(
        "panels"
    )
    panel_counts = (
        charts.read_points_for_messages(messages, output_dir)
        .groupBy(join_keys)
        .agg(panel_count_col)
    )
    message_metadata = messages.select(*join_keys, "subject", "text_format")
    return message_metadata.join(panel_counts, join_keys, "left").fillna({"panels": 0})


def notifier_orders(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LOGS_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Return notifier commands for all digests and alerts, then for their late-data corrections."""
    output_dir = defaults.resolve_output_dir(spark, output_dir)
    logs = LogPaths.under(data_dir)
    actions = defaults.actions(spark, data_dir, arrivals=True)
    schedule = defaults.read_schedule(spark, data_dir)
    notifier = Notifier(spark, output_dir, "chat")

    scheduled.publish_digests(actions, *schedule, output_dir)
    alert_delivery.run(spark, logs, *schedule, output_dir)
    first_batch = notifier.take().withColumn("handover", F.lit(1))
    notifier.confirm()

    scheduled.republish_digests(actions, *schedule, output_dir, now=as_of)
    alert_delivery.run(spark, logs, *schedule, output_dir, recheck_at=as_of)
    commands = first_batch.union(notifier.take().withColumn("handover", F.lit(2)))
    return commands.select(
        "handover", "action", "job", "as_of", "channel", "subject", "message"
    )


def report_chart_corrections(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LOGS_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Post all reports, then return the chart points changed by late data, with notifier actions."""
    output_dir = defaults.resolve_output_dir(spark, output_dir)
    notifier = Notifier(spark, output_dir, "chat", shows_charts=True)
    _deliver_reports(spark, data_dir, output_dir)
    first_batch = notifier.take()
    notifier.confirm()
    _deliver_reports(spark, data_dir, output_dir, recheck_at=as_of)
    return report_delivery.get_changed_points(first_batch, notifier.take(), output_dir)


def feed_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill and return the feed's daily DAU, views, likes and CTR over its full history."""
    feed_log = defaults.read_feed_log(spark, data_dir)
    return dashboards.backfill_feed_metrics(
        feed_log, defaults.resolve_output_dir(spark, output_dir)
    )


def feed_yesterday(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return yesterday's feed metrics, or an empty DataFrame if there were no events."""
    return feed_report.recent_metrics(
        defaults.read_feed_log(spark, data_dir), as_of, days=1
    )


def feed_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed report's headline `text` for every day of the history."""
    metrics = feed.daily_metrics(defaults.read_feed_log(spark, data_dir))
    return metrics.select("date", feed_report.format_headline().alias("text"))


def feed_chart_series(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the labelled data points for the feed report's three chart panels."""
    recent_metrics = feed_report.recent_metrics(
        defaults.read_feed_log(spark, data_dir), as_of
    )
    with Edition.next(spark, defaults.resolve_output_dir(spark, output_dir)) as edition:
        feed_job.write_chart(edition, recent_metrics, as_of)
    day_col = utc.day("time").alias("x")
    return charts.read_edition(edition).select(
        "panel", "series", day_col, "y", "label", "y_max"
    )


def app_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return one row with yesterday's total event count across both services."""
    yesterday_actions = filters.filter_days(
        defaults.actions(spark, data_dir), [periods.yesterday(as_of)]
    )
    return yesterday_actions.agg(F.count("*").alias("activity_sum"))


def app_dau(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return one row with yesterday's exact distinct user count across both services."""
    yesterday_actions = filters.filter_days(
        defaults.actions(spark, data_dir), [periods.yesterday(as_of)]
    )
    return yesterday_actions.agg(F.count_distinct("user_id").alias("dau"))


def app_new_users(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return one row with the number of users who were new to at least one service yesterday."""
    daily_new_users = audience.new_users(defaults.actions(spark, data_dir))
    return daily_new_users.agg(
        sum_if(F.col("day") == periods.yesterday(as_of), "app_new").alias("new_users")
    )


def period_comparison(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return per-service DAU, new users and activity with the day-ago and week-ago values."""
    metrics = app_report.figures(defaults.actions(spark, data_dir), as_of)
    return metrics.where(F.col("scope") != APP).withColumnRenamed(
        "yesterday", "current"
    )


def app_report_text(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the app report's message without its chart, and return its numbered lines."""
    metrics = materialize(app_report.figures(defaults.actions(spark, data_dir), as_of))
    with Edition.next(spark, defaults.resolve_output_dir(spark, output_dir)) as edition:
        return app_job.write_text(edition, metrics, as_of)


def app_chart_series(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the app report's chart panels: acquisition, retention and hourly users."""
    actions = defaults.actions(spark, data_dir)
    user_activity = materialize(
        app_report.aggregate_by_user(app_report.recent_days(actions, as_of), as_of)
    )
    with Edition.next(spark, defaults.resolve_output_dir(spark, output_dir)) as edition:
        app_job.write_chart(edition, user_activity, actions, as_of)
    return charts.read_edition(edition).select("panel", "series", "x", "y")


def published_messages(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = ALERT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Run both reports and the alert check, and return the outbox messages a notifier reads."""
    output_dir = _run_all_jobs(spark, data_dir, as_of, output_dir)
    return outbox.read(spark, output_dir).drop("product", "edition", "run", "figures")


def published_charts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = ALERT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Run both reports and the alert check, and return the chart data a dashboard reads."""
    output_dir = _run_all_jobs(spark, data_dir, as_of, output_dir)
    return charts.read(spark, output_dir).select(
        "job", "chart", "panel", "series", "x", "y"
    )


def report_restatements(
    spark: SparkSession, data_dir: str, end: date = TODAY, output_dir: str | None = None
) -> DataFrame:
    """Restate and return the published daily metrics that changed due to late-arriving rows."""
    actions = defaults.actions(spark, data_dir, arrivals=True)
    return dashboards.restate_metrics(
        actions, end, defaults.resolve_output_dir(spark, output_dir)
    )


def report_change_tests(
    spark: SparkSession, data_dir: str, end: date = TODAY
) -> DataFrame:
    """Run user-level z-tests on day-over-day and week-over-week changes in DAU, activity and CTR."""
    return run_change_tests(defaults.actions(spark, data_dir), end)


@contextmanager
def _tables_after_retention(
    spark: SparkSession, data_dir: str, as_of: datetime, output_dir: str
) -> Iterator[LogPaths]:
    """Load the logs into catalog tables, apply data retention and yield the table names."""
    with temporary_database(spark) as database:
        table = upkeep.ActionsTable(spark, database, output_dir)
        table.catch_up(defaults.actions(spark, data_dir, arrivals=True))
        table.upkeep(as_of)
        yield LogPaths.in_database(database)


def _deliver_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    recheck_at: datetime | None = None,
) -> DataFrame:
    return report_delivery.run(
        spark,
        LogPaths.under(data_dir),
        *defaults.read_schedule(spark, data_dir),
        output_dir,
        recheck_at=recheck_at,
    )


def _run_all_jobs(
    spark: SparkSession, data_dir: str, as_of: datetime, output_dir: str | None
) -> str:
    logs = LogPaths.under(data_dir)
    output_dir = defaults.resolve_output_dir(spark, output_dir)
    feed_job.run(spark, as_of, logs.feed, output_dir)
    app_job.run(spark, as_of, logs, output_dir)
    alerts.run(spark, as_of, logs, output_dir)
    return output_dir
