"""Emit each new user once per service, and correct their first day when late data arrives."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions import events
from tidewatch.operators import filters
from tidewatch.sinks import tables
from tidewatch.sinks.layered import LayeredTable
from tidewatch.streaming.arrivals import Arrivals
from tidewatch.streaming.batches import (
    is_first_seen_in_batch,
    start_query,
    with_batch_time,
)

NAME = "new_users"
SERVICES = events.SERVICES
KEY_COLUMNS = ("service", "user_id")
SCHEMA = "service string, user_id long, announced_at timestamp, announced_day date, first_day date"


def start(
    arrivals: Arrivals, output_dir: str, interval: timedelta | None = None
) -> StreamingQuery:
    """Start a query that appends new users to `user_announcements` and tracks each `first_day`.

    State holds one entry per service and user. A returning user causes no write unless their
    first day changes.
    """
    first_arrival = F.min(F.struct("ingested_at", "day"))
    earliest_day = F.min(F.struct("day", "batch_time"))
    changes_df = (
        with_batch_time(filters.filter_non_null_user_and_time(arrivals.rows))
        .groupBy(*KEY_COLUMNS)
        .agg(
            first_arrival["ingested_at"].alias("announced_at"),
            first_arrival["day"].alias("announced_day"),
            earliest_day["day"].alias("first_day"),
            (earliest_day["batch_time"] == F.current_timestamp()).alias("has_changed"),
            is_first_seen_in_batch(F.lit(True)).alias("is_new"),
        )
        .where("has_changed")
        .drop("has_changed")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_users_df = batch_df.where("is_new").drop("is_new", "first_day")
        tables.append_batch(
            new_users_df, f"{output_dir}/user_announcements", "service", batch_id
        )
        _get_table(batch_df.sparkSession, output_dir).add(batch_df, batch_id)

    return start_query(
        changes_df, "update", write_batch, f"{output_dir}/checkpoints/{NAME}", interval
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each user's original `announced_at` and `announced_day`, and corrected `first_day`."""
    return _get_table(spark, output_dir).read()


def _get_table(spark: SparkSession, output_dir: str) -> LayeredTable:
    def merge_versions(versions_df: DataFrame) -> DataFrame:
        first_announcement = F.min(F.struct("announced_at", "announced_day")).alias(
            "announced"
        )
        earliest_df = versions_df.groupBy(*KEY_COLUMNS).agg(
            first_announcement, F.min("first_day").alias("first_day")
        )
        return earliest_df.select(*KEY_COLUMNS, "announced.*", "first_day")

    return LayeredTable(spark, f"{output_dir}/{NAME}", SCHEMA, merge_versions)
