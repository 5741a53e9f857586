"""Streaming alerts for accounts that send bursts of messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions import events, text, utc
from tidewatch.operators import intraday
from tidewatch.sinks import outbox
from tidewatch.sinks.versioned import VersionedTable
from tidewatch.streaming.arrivals import Arrivals
from tidewatch.streaming.batches import start_query

NAME = "message_bursts"
SERVICES = (events.MESSENGER,)
KEY_COLUMNS = ("user_id", "ts")
SCHEMA = "user_id long, ts timestamp, messages long, first_time timestamp, last_time timestamp"
MESSAGE_TEMPLATE = "*Message flood*\nAccount `{user_id}` sent {messages} messages in 15 minutes from {ts}."


def start(
    arrivals: Arrivals,
    output_dir: str,
    interval: timedelta | None = None,
    channel: str = outbox.DEFAULT_CHANNEL,
    threshold: int = 30,
    max_delay: timedelta = utc.DAY,
) -> StreamingQuery:
    """Start a query that records quarter hours in which a user sent at least `threshold` messages.

    Each burst triggers one alert, on reaching the threshold. Later messages only update the table.
    """
    bursts_df = (
        arrivals.until(
            utc.shift("ts", utc.QUARTER_HOUR + max_delay), intraday.quarter_hour_start()
        )
        .where(events.is_messenger() & events.has_user())
        .where(events.ingestion_delay_micros() <= utc.to_micros(max_delay))
        .groupBy(*KEY_COLUMNS, "deadline")
        .agg(
            events.messages(),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
        .where(F.col("messages") >= threshold)
        .drop("deadline")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = _get_table(batch_df.sparkSession, output_dir)
        if table.has_batch(batch_id):
            return
        message = text.format_template(
            MESSAGE_TEMPLATE,
            user_id=F.col("user_id"),
            messages=F.col("messages"),
            ts=utc.format_timestamp("ts", "yyyy-MM-dd HH:mm"),
        )
        new_alerts_df = batch_df.join(
            table.read_around(batch_df), list(KEY_COLUMNS), "left_anti"
        ).select(
            F.col("ts").alias("as_of"),
            F.col("user_id").cast("string").alias("subject"),
            message.alias("message"),
            outbox.figures("messages"),
        )
        outbox.publish_batch(new_alerts_df, output_dir, NAME, batch_id, channel)
        table.upsert(batch_df, batch_id, KEY_COLUMNS)

    return start_query(
        bursts_df, "update", write_batch, f"{output_dir}/checkpoints/{NAME}", interval
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each burst's user, quarter hour, `messages` count, and first and last event time."""
    return _get_table(spark, output_dir).read()


def _get_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/{NAME}", SCHEMA, utc.day("ts"))
