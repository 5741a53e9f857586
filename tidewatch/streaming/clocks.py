"""Clocks: streams of heartbeat *ticks*, each marking that all data up to its time has arrived.

Without a clock, only incoming rows advance a job's watermark, so an idle log stalls the job.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import utc
from tidewatch.jobs import alerts
from tidewatch.sources.schemas import JOB_STARTS_SCHEMA
from tidewatch.streaming.arrivals import follow

TICK_TOLERANCE = 2 * utc.MINUTE


def wall_clock(spark: SparkSession, delay: timedelta = TICK_TOLERANCE) -> DataFrame:
    """Emit one tick per second, `delay` behind wall-clock time to allow for files landing late."""
    rate_df = spark.readStream.format("rate").option("numPartitions", 1).load()
    return rate_df.select(utc.shift("timestamp", -delay).alias("tick"))


def read_scheduler_ticks(
    spark: SparkSession, path: str, job: str = alerts.JOB
) -> DataFrame:
    """Stream the scheduler log files at `path` and emit a tick whenever `job` starts."""
    return get_job_ticks(follow(spark, path, JOB_STARTS_SCHEMA, "scheduler's log"), job)


def get_job_ticks(attempts_df: DataFrame, job: str = alerts.JOB) -> DataFrame:
    """Return the start time of each attempt of `job` as a `tick`."""
    return attempts_df.where(F.col("job") == job).select(
        F.col("started_at").alias("tick")
    )
