"""Anomaly detection and publishing for the alert streams' newly closed quarter-hour windows.

Closed windows never change, so the output is append-only. Each batch writes its detection results,
messages and charts as one edition. The detector reads its history from the most recent earlier
editions, so that history survives a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import utc
from tidewatch.operators import alerts, intraday
from tidewatch.operators.detector import Detector
from tidewatch.sinks import charts, editions, outbox
from tidewatch.sinks.editions import Edition

TABLE_NAME = "verdicts"
SCHEMA = (
    "metric string, ts timestamp, closed_at timestamp, value double, prev double, low double,"
    " high double, alert boolean"
)
# A chart covers at most two days, and every edition contains at least one quarter hour.
CHART_LOOKBACK_EDITIONS = 2 * utc.DAY // utc.QUARTER_HOUR


def publish(
    metrics_df: DataFrame,
    edition: Edition,
    detector: Detector,
    channel: str,
    with_charts: bool = False,
) -> None:
    """Run anomaly detection on `metrics_df` and publish the results as `edition`.

    `metrics_df` holds the six metrics and `closed_at` for each `ts`.
    """
    lookback = detector.span - 1
    previous_df = edition.read_earlier(TABLE_NAME, SCHEMA, lookback).select(
        "ts", "metric", "value"
    )
    history_df = previous_df.orderBy(F.desc("ts")).limit(
        lookback * len(intraday.METRICS)
    )
    series_df = intraday.as_series(metrics_df, keep=["ts", "closed_at"])
    checked_df = detector.check(
        series_df.unionByName(history_df, allowMissingColumns=True), ["metric"]
    )
    with edition:
        results_df = edition.write(
            TABLE_NAME, SCHEMA, checked_df.where(F.isnotnull("closed_at"))
        )
        messages_df = alerts.build_alerts(results_df).select(
            F.col("ts").alias("as_of"),
            F.col("metric").alias("subject"),
            "message",
            outbox.figures(*alerts.MESSAGE_VALUE_COLUMNS),
        )
        outbox.write_batch(edition, messages_df, channel)
        if with_charts and not messages_df.isEmpty():
            charts.write_batch(edition, _build_chart_points(results_df, edition))


def read(spark: SparkSession, output_dir: str, stream: str) -> DataFrame:
    """Return every finalized data point of `stream`, with its bounds and alert flag."""
    return editions.read_all_editions(
        spark, output_dir, TABLE_NAME, SCHEMA, stream
    ).drop("product", "edition")


def _build_chart_points(results_df: DataFrame, edition: Edition) -> DataFrame:
    """Return chart data for each alert: its metric's values and bounds since yesterday began."""
    previous_df = edition.read_earlier(
        TABLE_NAME, SCHEMA, CHART_LOOKBACK_EDITIONS
    ).select(results_df.columns)
    history_df = results_df.union(previous_df).withColumn("day", utc.day("ts"))
    today = utc.day(utc.shift("ts", utc.QUARTER_HOUR))
    chart_days = F.explode(F.array(F.date_sub(today, 1), today))
    alert_days_df = (
        results_df.where("alert")
        .select("metric", "ts", chart_days)
        .toDF("metric", "as_of", "day")
    )
    points_df = alert_days_df.join(history_df, ["metric", "day"]).where(
        F.col("ts") <= F.col("as_of")
    )
    return charts.with_time_axis(alerts.chart_lines(points_df, keep=["as_of"]))
