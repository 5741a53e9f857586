"""Incrementally update the six quarter-hour metrics over the alert job's lookback window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions import events, utc
from tidewatch.operators import intraday
from tidewatch.sinks.versioned import VersionedTable
from tidewatch.streaming.arrivals import Arrivals
from tidewatch.streaming.batches import compute_increments, start_query, sum_increments

NAME = "quarter_metrics"
SERVICES = events.SERVICES
KEY_COLUMNS = ("ts",)
SCHEMA = (
    "ts timestamp, feed_users long, messages_users long, feed_rows long, views long, likes long,"
    " messages_sent long"
)


def start(
    arrivals: Arrivals, output_dir: str, interval: timedelta | None = None
) -> StreamingQuery:
    """Start a query that updates quarter-hour metrics, accepting rows until the next day ends."""
    events_df = arrivals.until(
        utc.day_start(F.date_add("day", 2)), intraday.quarter_hour_start()
    )
    increments_df = compute_increments(
        events_df,
        KEY_COLUMNS,
        users={"feed_users": events.is_feed(), "messages_users": events.is_messenger()},
        counts={
            "feed_rows": events.is_feed(),
            "views": events.has_user() & events.is_view(),
            "likes": events.has_user() & events.is_like(),
            "messages_sent": events.has_user() & events.is_messenger(),
        },
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _get_table(batch_df.sparkSession, output_dir).add(
            batch_df, batch_id, KEY_COLUMNS
        )

    checkpoint_dir = f"{output_dir}/checkpoints/{NAME}"
    return start_query(
        increments_df,
        "update",
        write_batch,
        checkpoint_dir,
        interval,
        lambda df: sum_increments(df, KEY_COLUMNS),
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return `ts` and the six metrics per quarter hour with feed rows, including open windows."""
    return intraday.metrics_from_counts(_get_table(spark, output_dir).read())


def _get_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/{NAME}", SCHEMA, utc.day("ts"))
