"""Build the daily feed report from the feed log and write it to the outbox and the chart table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import utc
from tidewatch.functions.events import FEED
from tidewatch.operators import feed_report, periods
from tidewatch.sinks import charts, outbox
from tidewatch.sinks.editions import Edition
from tidewatch.sources.logs import Log, read_log
from tidewatch.workspace import materialize

JOB = "feed_report"


def run(
    spark: SparkSession,
    as_of: datetime,
    feed_log: Log,
    output_dir: str,
    channel: str = outbox.DEFAULT_CHANNEL,
    approx: bool = False,
) -> DataFrame:
    """Publish yesterday's feed summary with a chart of the last seven days.

    Returns the metrics for those days, with the published `message` on yesterday's row. If
    yesterday has no rows, nothing is published. With `approx`, user counts are approximate.
    """
    actions = read_log(
        spark, feed_log, FEED, since=utc.days_before(as_of, feed_report.REPORT_DAYS)
    )
    daily_metrics = materialize(
        feed_report.recent_metrics(actions, as_of, approx=approx)
    )
    report = feed_report.with_headline(daily_metrics, as_of)
    headline = report.where(F.col("message").isNotNull()).select(
        F.col("date").cast("string").alias("subject"),
        "message",
        outbox.figures(*feed_report.METRICS),
    )
    if not headline.isEmpty():
        with Edition.next(spark, output_dir) as edition:
            write_chart(edition, daily_metrics, as_of)
            outbox.write_run(edition, headline, JOB, as_of, channel, outbox.MARKDOWN)
    return report.orderBy("date")


def write_chart(edition: Edition, daily_metrics: DataFrame, as_of: datetime) -> None:
    """Write the chart of the week's `daily_metrics` to `edition`, keyed by yesterday's date."""
    points = charts.with_time_axis(feed_report.build_chart_series(daily_metrics))
    charts.write_run(edition, points, JOB, as_of, periods.yesterday(as_of).isoformat())
