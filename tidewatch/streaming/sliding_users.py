"""Distinct user and event counts over one-hour windows that slide every 15 minutes."""

from __future__ import annotations

import operator
from datetime import timedelta
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions import events, utc
from tidewatch.sinks.versioned import VersionedTable
from tidewatch.streaming.arrivals import Arrivals
from tidewatch.streaming.batches import compute_increments, start_query, sum_increments

NAME = "sliding_users"
SERVICES = events.SERVICES
QUARTERS_PER_HOUR = utc.HOUR // utc.QUARTER_HOUR
WINDOW_COLUMNS = ("window_start", "window_end")
SCHEMA = "scope string, window_start timestamp, window_end timestamp, users long, events long"


def start(
    arrivals: Arrivals,
    output_dir: str,
    interval: timedelta | None = None,
    max_delay: timedelta = utc.DAY,
) -> StreamingQuery:
    """Start a query that updates each scope's sliding windows with rows up to `max_delay` late."""
    # The windows containing a row start in that row's hour or the previous one. All windows that
    # start in the same hour share one state entry per user, across all three scopes.
    earliest_start = utc.shift("time", utc.QUARTER_HOUR - utc.HOUR)
    start_hours = F.sequence(
        utc.period_number(earliest_start, utc.HOUR), utc.period_number("time", utc.HOUR)
    )
    deadline = utc.shift(_window_start(QUARTERS_PER_HOUR - 1), utc.HOUR + max_delay)
    quarter_offset = (
        utc.period_number("time", utc.QUARTER_HOUR) - F.col("hour") * QUARTERS_PER_HOUR
    )
    events_df = (
        arrivals.until(deadline, F.explode(start_hours).alias("hour"))
        .where(
            events.has_user()
            & (events.ingestion_delay_micros() <= utc.to_micros(max_delay))
        )
        .withColumn("quarter", quarter_offset)
    )
    scope_conditions = {
        events.FEED: [events.is_feed()],
        events.MESSENGER: [events.is_messenger()],
        events.APP: [events.is_feed(), events.is_messenger()],
    }
    user_conditions = {}
    event_conditions = {}
    window_structs = []
    for offset, (scope, conditions) in product(
        range(QUARTERS_PER_HOUR), scope_conditions.items()
    ):
        in_window, prefix = (
            F.col("quarter").between(offset, offset + QUARTERS_PER_HOUR - 1),
            f"{scope}_{offset}",
        )
        user_conditions[f"{prefix}_users"] = [
            in_window & condition for condition in conditions
        ]
        event_conditions[f"{prefix}_events"] = in_window & reduce(
            operator.or_, conditions
        )
        window_structs.append(
            F.struct(
                F.lit(scope).alias("scope"),
                _window_start(offset).alias("window_start"),
                _window_start(offset + QUARTERS_PER_HOUR).alias("window_end"),
                F.col(f"{prefix}_users").alias("users"),
                F.col(f"{prefix}_events").alias("events"),
            )
        )
    increments_df = compute_increments(
        events_df,
        ["hour"],
        user_conditions,
        event_conditions,
        tally_by=["service", "quarter"],
    )

    def aggregate_by_window(batch_df: DataFrame) -> DataFrame:
        totals_df = sum_increments(batch_df, ["hour"]).select(
            F.inline(F.array(*window_structs))
        )
        return totals_df.where(F.col("events") > 0)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _get_table(batch_df.sparkSession, output_dir).add(
            batch_df, batch_id, ["scope", *WINDOW_COLUMNS]
        )

    checkpoint_dir = f"{output_dir}/checkpoints/{NAME}"
    return start_query(
        increments_df,
        "update",
        write_batch,
        checkpoint_dir,
        interval,
        aggregate_by_window,
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the exact `users` and `events` counts for each scope and non-empty window."""
    return _get_table(spark, output_dir).read()


def _window_start(offset: int) -> Column:
    """Return the timestamp `offset` quarter hours after the start of a row's `hour`."""
    return utc.period_from_number(
        F.col("hour") * QUARTERS_PER_HOUR + offset, utc.QUARTER_HOUR
    )


def _get_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output_dir}/{NAME}", SCHEMA, utc.day("window_start")
    )
