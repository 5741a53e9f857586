"""Streaming alert job driven only by clock ticks, so that missing data also raises alerts.

A quarter-hour window closes at the first tick at or after its end, and counts the rows that arrived
before that tick. Every window produces a data point; empty windows are zero-filled.

Only ticks advance the watermark. They pass through the same aggregation as the rows, so each tick
is emitted in the same batch as the windows it closes, even if those windows are empty.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions import events, utc
from tidewatch.functions.numeric import sum_columns
from tidewatch.operators import filters, intraday
from tidewatch.operators.detector import DEFAULT_DETECTOR, Detector
from tidewatch.operators.joins import broadcast_if_small
from tidewatch.sinks import outbox
from tidewatch.sinks.editions import Edition
from tidewatch.streaming import verdicts
from tidewatch.streaming.arrivals import Arrivals
from tidewatch.streaming.batches import start_query
from tidewatch.workspace import materialize

NAME = "clocked_alerts"
SERVICES = events.SERVICES


def start(
    arrivals: Arrivals,
    output_dir: str,
    trigger_interval: timedelta | None = None,
    channel: str = outbox.DEFAULT_CHANNEL,
    detector: Detector = DEFAULT_DETECTOR,
    since: date | datetime | None = None,
    with_charts: bool = False,
) -> StreamingQuery:
    """Write and evaluate the quarter hours closed by each tick, publishing each alert exactly once.

    Output starts at the window containing `since`, or by default at the last window closed by the
    first tick. Only open windows keep state; rows for closed windows are dropped. `with_charts`
    attaches a chart of the metric to each alert.
    """
    if arrivals.ticks is None:
        raise ValueError(f"{NAME} needs a clock.")
    ticks_df = arrivals.ticks.select(
        utc.floor("tick", utc.QUARTER_HOUR).alias("end"), "tick"
    )
    window_end = intraday.window_close_time(grace=timedelta(0))
    # Rows that arrive before the window ends always count, so only later ones need an arrival time.
    late_arrival_time = F.when(F.col("ingested_at") >= window_end, F.col("ingested_at"))
    events_df = filters.filter_non_null_user_and_time(arrivals.rows).withColumns(
        {"end": window_end, "overdue": late_arrival_time}
    )
    windowed_df = (
        ticks_df.withWatermark("end", "0 seconds")
        .unionByName(events_df, allowMissingColumns=True)
        .groupBy("end", "overdue", "user_id")
        .agg(F.min("tick").alias("tick"), *intraday.row_count_aggregates())
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        edition = Edition.of_batch(batch.sparkSession, output_dir, NAME, batch_id)
        if edition.is_published():
            return
        # Materialize first: a self-join would miss the batch's cache and recompute it.
        close_times_df = materialize(_get_quarter_close_times(batch, edition, since))
        if not close_times_df.isEmpty():
            verdicts.publish(
                _compute_metric_points(batch, close_times_df),
                edition,
                detector,
                channel,
                with_charts,
            )

    return start_query(
        windowed_df,
        "append",
        write_batch,
        f"{output_dir}/checkpoints/{NAME}",
        trigger_interval,
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return `metric, ts, closed_at, value, low, high, alert` for every closed window."""
    return verdicts.read(spark, output_dir, NAME).drop("prev")


def _get_quarter_close_times(
    batch: DataFrame, edition: Edition, since: date | datetime | None
) -> DataFrame:
    """Return `ts, closed_at` for each quarter hour after the last stored one, up to the batch's ticks."""
    tick_period = F.col("reached")
    next_period = utc.period_number(F.max("ts"), utc.QUARTER_HOUR) + 1
    resume_period = (
        edition.read_earlier(verdicts.TABLE_NAME, verdicts.SCHEMA, 1)
        .agg(next_period)
        .scalar()
    )
    # This unpartitioned window is small: one row per quarter hour that has a tick.
    tick_window = Window.orderBy(tick_period)
    initial_period = F.first(tick_period).over(tick_window) - 1
    if since is not None:
        initial_period = utc.period_number(utc.timestamp_lit(since), utc.QUARTER_HOUR)
    return (
        batch.where(F.isnotnull("tick"))
        .select(utc.period_number("end", utc.QUARTER_HOUR), "tick", resume_period)
        .toDF("reached", "closed_at", "stored")
        .withColumn(
            "first",
            F.greatest(
                F.coalesce("stored", initial_period),
                F.lag(tick_period).over(tick_window),
            ),
        )
        .where(F.col("first") < tick_period)
        .select(
            F.explode(F.sequence("first", tick_period - 1)).alias("number"), "closed_at"
        )
        .select(
            utc.period_from_number("number", utc.QUARTER_HOUR).alias("ts"), "closed_at"
        )
    )


def _compute_metric_points(batch: DataFrame, close_times_df: DataFrame) -> DataFrame:
    user_counts_df = (
        batch.withColumn("ts", utc.shift("end", -utc.QUARTER_HOUR))
        .join(broadcast_if_small(close_times_df), "ts")
        .where(F.isnull("overdue") | (F.col("overdue") < F.col("closed_at")))
        .groupBy(*close_times_df.columns, "user_id")
        .agg(*sum_columns(*intraday.ROW_COUNT_COLUMNS))
    )
    counts_df = intraday.fill_missing_with_zeros(
        intraday.aggregate_user_counts(user_counts_df, *close_times_df.columns),
        close_times_df,
    )
    return counts_df.select("*", events.ctr())
