"""Streaming alert job that checks each quarter hour for anomalies once, when it closes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions import events, utc
from tidewatch.operators import alerts, intraday
from tidewatch.operators.detector import DEFAULT_DETECTOR, Detector
from tidewatch.operators.intraday import GRACE_PERIOD, window_close_time
from tidewatch.sinks import outbox
from tidewatch.sinks.editions import Edition
from tidewatch.streaming import verdicts
from tidewatch.streaming.arrivals import Arrivals
from tidewatch.streaming.batches import start_query

NAME = "live_alerts"
SERVICES = events.SERVICES


def start(
    arrivals: Arrivals,
    output_dir: str,
    trigger_interval: timedelta | None = None,
    channel: str = outbox.DEFAULT_CHANNEL,
    detector: Detector = DEFAULT_DETECTOR,
    grace: timedelta = GRACE_PERIOD,
    with_charts: bool = False,
) -> StreamingQuery:
    """Write each closed quarter hour's metrics and publish each alert to the outbox exactly once.

    Rows that arrive after their window has closed are dropped. If `arrivals` has clock ticks, they
    also close windows, so an idle log does not delay alerts. `with_charts` attaches a chart of the
    metric to each alert.
    """
    user_counts_df = (
        arrivals.until(window_close_time(grace), intraday.quarter_hour_start())
        .groupBy("ts", "deadline", "user_id")
        .agg(*intraday.row_count_aggregates())
    )

    def compute_metrics(batch: DataFrame) -> DataFrame:
        return intraday.metrics_from_counts(intraday.aggregate_user_counts(batch, "ts"))

    def write_batch(metrics_df: DataFrame, batch_id: int) -> None:
        edition = Edition.of_batch(metrics_df.sparkSession, output_dir, NAME, batch_id)
        if not edition.is_published():
            closed_df = metrics_df.withColumn(
                "closed_at", utc.shift("ts", utc.QUARTER_HOUR + grace)
            )
            verdicts.publish(closed_df, edition, detector, channel, with_charts)

    checkpoint_dir = f"{output_dir}/checkpoints/{NAME}"
    return start_query(
        user_counts_df,
        "append",
        write_batch,
        checkpoint_dir,
        trigger_interval,
        compute_metrics,
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the published alerts as `metric, ts, value, prev, low, high`."""
    return outbox.read(spark, output_dir, product=NAME).select(
        F.col("subject").alias("metric"),
        F.col("as_of").alias("ts"),
        *(F.col("figures")[name].alias(name) for name in alerts.MESSAGE_VALUE_COLUMNS),
    )
