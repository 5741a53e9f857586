"""Incremental sessionization of feed events that may arrive out of order.

Spark's `session_window` emits a session only once it is final, which here would be a day later. To
expose open sessions too, the output table serves as the state. Each batch adds its own sessions as
a layer, and sessions that span layers are merged when the layers are combined.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions import events, utc
from tidewatch.operators import sessions
from tidewatch.sinks.layered import LayeredTable
from tidewatch.streaming.arrivals import Arrivals
from tidewatch.streaming.batches import start_query

NAME = "feed_sessions"
SERVICES = (events.FEED,)
SCHEMA = (
    "user_id long, session_start timestamp, session_end timestamp, events long, views long,"
    " likes long"
)


def start(
    arrivals: Arrivals,
    output_dir: str,
    trigger_interval: timedelta | None = None,
    gap: timedelta = sessions.SESSION_GAP,
    max_delay: timedelta = utc.DAY,
) -> StreamingQuery:
    """Create, extend and merge sessions from feed rows that arrive at most `max_delay` late."""
    feed_df = arrivals.rows.where(
        events.is_feed() & (events.ingestion_delay_micros() <= utc.to_micros(max_delay))
    )

    def sessionize_batch(batch: DataFrame) -> DataFrame:
        aggregates = [
            F.count("*").alias("events"),
            events.count_views(),
            events.count_likes(),
        ]
        return sessions.build_session_fragments(batch, aggregates, gap)

    def write_batch(fragments_df: DataFrame, batch_id: int) -> None:
        _get_table(fragments_df.sparkSession, output_dir, gap).add(
            fragments_df, batch_id
        )

    checkpoint_dir = f"{output_dir}/checkpoints/{NAME}"
    return start_query(
        feed_df,
        "append",
        write_batch,
        checkpoint_dir,
        trigger_interval,
        sessionize_batch,
    )


def read(
    spark: SparkSession, output_dir: str, gap: timedelta = sessions.SESSION_GAP
) -> DataFrame:
    """Return all open and final sessions with their counts. `gap` must match the stream's."""
    return _get_table(spark, output_dir, gap).read()


def _get_table(spark: SparkSession, output_dir: str, gap: timedelta) -> LayeredTable:
    merge_sessions = partial(sessions.merge_spans, gap=gap)
    return LayeredTable(spark, f"{output_dir}/{NAME}", SCHEMA, merge_sessions)
