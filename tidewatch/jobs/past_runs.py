"""Build point-in-time feed and app reports for a batch of scheduled runs."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import events, utc
from tidewatch.jobs import app_report as app_job
from tidewatch.jobs import feed_report as feed_job
from tidewatch.operators import (
    app_report,
    feed_report,
    periods,
    report_history,
    schedule,
)
from tidewatch.operators.report_history import RUN_KEYS
from tidewatch.sinks import charts, outbox, served
from tidewatch.sinks.editions import Edition
from tidewatch.sources.logs import LogPaths, read_history
from tidewatch.workspace import materialize

JOBS = (feed_job.JOB, app_job.JOB)


class ReportBatch(NamedTuple):
    """A batch of `runs` with their metrics (`figures`), chart `points` and `messages`.

    A feed run with no visible rows for the previous day has no message.
    """

    runs: DataFrame
    figures: DataFrame
    points: DataFrame
    messages: DataFrame

    def publish(self, run_channels: DataFrame, output_dir: str, product: str) -> None:
        """Atomically publish the charts, and the messages to `run_channels(job, as_of, channel)`.

        Overwrites the product's existing output for these runs. Each chart is named after its run.
        Runs are marked as served last, so a retry republishes them without creating duplicates.
        """
        chart_column = {"chart": outbox.run_name_column()}
        with Edition.next(self.runs.sparkSession, output_dir, product) as edition:
            charts.write(
                edition,
                self.points.withColumns(chart_column),
                self.runs.withColumns(chart_column),
            )
            outbox.write(edition, self.messages.join(run_channels, RUN_KEYS), self.runs)
        served.record(self.runs, output_dir, product)


def build_reports(
    spark: SparkSession,
    logs: LogPaths,
    runs: DataFrame,
    approx: bool = False,
    known_at: datetime | None = None,
) -> ReportBatch:
    """Build the reports for `runs(job, as_of)` in one pass. `approx` estimates active users.

    Each run uses the rows ingested before its `as_of`, or before `known_at` if that is given.
    """
    first_run_time = report_history.earliest_run_time(runs)
    first_day = periods.earliest_comparison_date(first_run_time)
    actions = read_history(spark, logs, first_day, seen_at=known_at or first_run_time)
    if known_at is not None:
        actions = schedule.backdate_arrivals(actions, known_at)
    is_feed = F.col("job") == feed_job.JOB
    counts = materialize(report_history.point_in_time_counts(actions, runs, approx))
    feed_metrics = materialize(
        report_history.feed_metrics_by_run(counts.where(is_feed))
    )
    app_metrics = materialize(report_history.app_figures(counts, runs.where(~is_feed)))

    feed_metrics_long = feed_metrics.unpivot(
        [*RUN_KEYS, "date"], list(feed_report.METRICS), "metric", "value"
    )
    feed_metrics_long = feed_metrics_long.select(
        *RUN_KEYS, "date", F.lit(events.FEED), "metric", "value"
    )
    feed_points = charts.with_time_axis(
        feed_report.build_chart_series(feed_metrics, RUN_KEYS)
    )
    app_points = report_history.app_chart_series_by_run(counts.where(~is_feed))

    headlines = feed_metrics.where(F.col("back") == 1).select(
        *RUN_KEYS,
        feed_report.format_headline().alias("message"),
        outbox.figures(*feed_report.METRICS),
    )
    messages = headlines.unionByName(
        _build_app_messages(app_metrics), allowMissingColumns=True
    )
    metadata_columns = {
        "subject": F.date_sub(utc.day("as_of"), 1).cast("string"),
        "text_format": F.when(is_feed, outbox.MARKDOWN).otherwise(outbox.PLAIN),
    }
    return ReportBatch(
        runs,
        app_metrics.drop("back").union(feed_metrics_long),
        feed_points.unionByName(app_points, allowMissingColumns=True),
        messages.withColumns(metadata_columns),
    )


def _build_app_messages(app_metrics: DataFrame) -> DataFrame:
    period_aggs = (
        F.max(F.when(F.col("back") == day_offset, F.col("value"))).alias(period)
        for period, day_offset in zip(
            app_report.PERIODS, periods.COMPARISON_DAY_OFFSETS.values()
        )
    )
    pivoted = app_metrics.groupBy(*RUN_KEYS, "metric", "scope").agg(*period_aggs)
    lines = app_report.format_report_lines(
        pivoted, F.date_sub(utc.day("as_of"), 1), by=RUN_KEYS
    )
    return app_report.build_message(lines, RUN_KEYS)
