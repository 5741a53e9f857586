"""Run a single anomaly check on both logs and write to the outbox and the chart table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import utc
from tidewatch.operators import alerts, intraday, periods
from tidewatch.operators.detector import DEFAULT_DETECTOR, Detector
from tidewatch.sinks import charts, outbox
from tidewatch.sinks.editions import Edition
from tidewatch.sources.logs import LogPaths, read_actions
from tidewatch.workspace import materialize

JOB = "alerts"


def run(
    spark: SparkSession,
    as_of: datetime,
    logs: LogPaths,
    output_dir: str,
    channel: str = outbox.DEFAULT_CHANNEL,
    metrics: Sequence[str] = intraday.METRICS,
    iqr_factor: float = DEFAULT_DETECTOR.iqr_factor,
    history: int = DEFAULT_DETECTOR.history,
    fill_gaps: bool = False,
) -> DataFrame:
    """Check each metric's latest closed 15-minute window; publish a message and chart per breach.

    Returns one check result per metric. By default a window without feed rows produces no data
    point, so a total outage goes undetected; with `fill_gaps` the window is zero-filled.
    """
    detector = Detector(iqr_factor, history)
    actions = read_actions(spark, logs, since=periods.yesterday(as_of))
    series = materialize(build_run_series(actions, as_of, metrics, fill_gaps))
    check_results = materialize(alerts.check_latest_points(series, detector))
    messages = alerts.build_alerts(check_results).select(
        F.col("metric").alias("subject"),
        "message",
        outbox.figures(*alerts.MESSAGE_VALUE_COLUMNS),
    )
    with Edition.next(spark, output_dir) as edition:
        write_chart(edition, series, as_of, detector)
        outbox.write_run(edition, messages, JOB, as_of, channel, outbox.MARKDOWN)
    return alerts.with_deviation(check_results)


def build_run_series(
    actions: DataFrame,
    as_of: datetime,
    metrics: Sequence[str] = intraday.METRICS,
    fill_gaps: bool = False,
) -> DataFrame:
    """Return `ts, metric, value` for the closed 15-minute windows since the start of yesterday."""
    if not metrics or not set(metrics) <= set(intraday.METRICS):
        raise ValueError(f"metrics must be some of {intraday.METRICS}, got {metrics}")
    if fill_gaps:
        grid = utc.TimeGrid(periods.yesterday(as_of), as_of, utc.QUARTER_HOUR)
        points = intraday.gap_filled_metrics(actions, grid)
    else:
        points = intraday.quarter_hour_metrics(
            intraday.filter_alert_run_rows(actions, as_of)
        )
    return intraday.as_series(points).where(F.col("metric").isin(*metrics))


def write_chart(
    edition: Edition,
    series: DataFrame,
    as_of: datetime,
    detector: Detector = DEFAULT_DETECTOR,
) -> None:
    """Write each alerting metric's values and threshold band to `edition`, keyed by run name."""
    lines = alerts.chart_series(detector.chart_band(series, ["metric"]))
    charts.write_run(
        edition, charts.with_time_axis(lines), JOB, as_of, outbox.format_run_name(as_of)
    )
