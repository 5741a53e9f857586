"""Approximate hourly distinct users by operating system, using HLL sketches to bound state size."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions import events, utc
from tidewatch.operators import filters
from tidewatch.sinks.versioned import VersionedTable
from tidewatch.streaming.arrivals import Arrivals
from tidewatch.streaming.batches import start_query

NAME = "hourly_users"
SERVICES = events.SERVICES
KEY_COLUMNS = ("service", "hour_start", "os")
SCHEMA = (
    "service string, hour_start timestamp, os string, events long, approx_users long"
)

# At most 16 kB of state per grouping key, for a relative standard error of 0.8%.
SKETCH_BITS = 14


def start(
    arrivals: Arrivals, output_dir: str, interval: timedelta | None = None
) -> StreamingQuery:
    """Start a query that upserts exact event counts and approximate user counts per hour.

    There is no watermark, so late rows are always counted.
    """
    hourly_counts_df = (
        filters.filter_non_null_user_and_time(arrivals.rows)
        .withColumn("hour_start", utc.floor("time", utc.HOUR))
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS)).alias(
                "approx_users"
            ),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _get_table(batch_df.sparkSession, output_dir).upsert(
            batch_df, batch_id, KEY_COLUMNS
        )

    return start_query(
        hourly_counts_df,
        "update",
        write_batch,
        f"{output_dir}/checkpoints/{NAME}",
        interval,
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the `events` and `approx_users` of each service, hour and operating system."""
    return _get_table(spark, output_dir).read()


def _get_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/{NAME}", SCHEMA, utc.day("hour_start"))
