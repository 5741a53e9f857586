"""Deliver the alerts and charts of every scheduled run to its destinations.

An ingestion delay looks like a drop in traffic until the late rows arrive, so runs can be
rechecked later: false alerts are retracted and missed alerts are added.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import utc
from tidewatch.jobs.alerts import JOB
from tidewatch.operators import alerts, intraday, periods, schedule
from tidewatch.operators.detector import DEFAULT_DETECTOR, Detector
from tidewatch.operators.report_history import RUN_KEYS, earliest_run_time
from tidewatch.sinks import charts, outbox, served
from tidewatch.sinks.editions import Edition
from tidewatch.sources.logs import LogPaths, read_actions
from tidewatch.workspace import materialize

NAME = "alert_delivery"


def run(
    spark: SparkSession,
    logs: LogPaths,
    job_runs: DataFrame,
    destinations: DataFrame,
    output_dir: str,
    detector: Detector = DEFAULT_DETECTOR,
    recheck_at: datetime | None = None,
) -> DataFrame:
    """Publish one message per breach and channel, along with the charts, and return the messages.

    Each run uses only rows ingested before its run time and is skipped if already delivered. With
    `recheck_at`, all runs up to that time are reprocessed using all rows ingested before it.
    Messages and charts are committed atomically and runs are recorded last, so retries are safe.
    """
    runs = schedule.distinct_runs(job_runs, [JOB])
    if recheck_at is None:
        due_runs = materialize(served.filter_pending_runs(runs, output_dir, NAME))
    else:
        due_runs = materialize(
            runs.where(F.col("as_of") <= utc.timestamp_lit(recheck_at))
        )
    if not due_runs.isEmpty():
        actions = read_actions(
            spark,
            logs,
            arrivals=True,
            since=periods.yesterday(earliest_run_time(due_runs)),
        )
        actions = schedule.filter_run_days(
            actions, due_runs, schedule.ALERT_DAY_OFFSETS
        )
        if recheck_at is not None:
            actions = schedule.backdate_arrivals(actions, recheck_at)
        run_channels = schedule.with_channels(
            due_runs, destinations, outbox.DEFAULT_CHANNEL
        )
        messages, lines = _build_messages_and_charts(
            materialize(schedule.alert_points(actions, due_runs)), detector
        )
        chart_cols = {"job": F.lit(JOB), "chart": outbox.run_name_column()}
        with Edition.next(spark, output_dir, NAME) as edition:
            charts.write(
                edition, lines.withColumns(chart_cols), due_runs.withColumns(chart_cols)
            )
            outbox.write(edition, messages.join(run_channels, "as_of"), due_runs)
        served.record(due_runs, output_dir, NAME)
    return outbox.read(spark, output_dir, product=NAME).join(
        runs, RUN_KEYS, "left_semi"
    )


def with_chart_points(messages: DataFrame, output_dir: str) -> DataFrame:
    """Join each alert in `messages` to its stored chart points (`ts, value, low, high`)."""
    alert_keys = ["product", *RUN_KEYS, "channel", "metric"]
    lines = (
        charts.read_points_for_messages(messages, output_dir)
        .withColumnsRenamed({"panel": "metric", "time": "ts"})
        .groupBy(*alert_keys, "ts")
        .pivot("series", list(alerts.CHART_LINE_COLUMNS))
        .agg(F.max("y"))
    )
    joined = messages.withColumnRenamed("subject", "metric").join(lines, alert_keys)
    return joined.select(
        "as_of", "channel", "metric", "message", "ts", *alerts.CHART_LINE_COLUMNS
    )


def _build_messages_and_charts(
    points: DataFrame, detector: Detector
) -> tuple[DataFrame, DataFrame]:
    """Build the alert messages and chart lines from each run's metric `points`."""
    breaches = materialize(schedule.detect_run_alerts(points, detector))
    alert_keys = ["as_of", "metric"]
    messages = alerts.build_alerts(breaches, keep=["as_of"]).select(
        "as_of",
        F.col("metric").alias("subject"),
        F.lit(outbox.MARKDOWN).alias("text_format"),
        "message",
        outbox.figures(*alerts.MESSAGE_VALUE_COLUMNS),
    )
    series = intraday.as_series(points, keep=["as_of", "ts"]).join(
        breaches, alert_keys, "left_semi"
    )
    lines = alerts.chart_lines(detector.chart_band(series, alert_keys), keep=["as_of"])
    return messages, charts.with_time_axis(lines)
