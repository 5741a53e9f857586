"""Daily tables for dashboards: feed metrics, the KPI cube, audience sketches and restatements."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.functions import utc
from tidewatch.operators import delivery, feed, segments, sketches
from tidewatch.operators.joins import null_safe_anti_join
from tidewatch.sinks import tables
from tidewatch.sinks.versioned import VersionedTable
from tidewatch.workspace import materialize

METRIC_KEY = ("service", "day", "metric")
SKETCH_SCHEMA = "service string, day date, events long, sketch binary"


def backfill_feed_metrics(feed_log: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the `feed_daily` partitions for the days in `feed_log` and return the table."""
    metrics = feed.daily_metrics(feed_log)
    path = f"{output_dir}/feed_daily"
    tables.replace_partitions(metrics, path, ["date"], tiny=True)
    return tables.read_table(feed_log.sparkSession, path, metrics.schema)


def build_kpi_cube(actions: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the `kpi_cube` partitions for the days in `actions` and return the table."""
    cube = segments.kpi_cube(actions)
    path = f"{output_dir}/kpi_cube"
    tables.replace_partitions(cube, path, ["day"])
    return tables.read_table(actions.sparkSession, path, cube.schema)


def store_audience_sketches(actions: DataFrame, output_dir: str) -> None:
    """Overwrite the `audience_sketches` partitions for the days in `actions`.

    `actions` must include both logs.
    """
    path = f"{output_dir}/audience_sketches"
    tables.replace_partitions(
        sketches.build_daily_sketches(actions), path, ["day"], tiny=True
    )


def read_audience_sketches(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the stored sketches, used to estimate distinct users over any date range."""
    path = f"{output_dir}/audience_sketches"
    return tables.read_table(spark, path, StructType.fromDDL(SKETCH_SCHEMA))


def get_daily_metrics_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table of published metrics, with their originally `reported` and current `value`."""
    schema = "service string, day date, metric string, reported long, value long"
    return VersionedTable(
        spark, f"{output_dir}/daily_figures", schema, utc.month("day")
    )


def restate_metrics(actions: DataFrame, end: date, output_dir: str) -> DataFrame:
    """Insert the originally reported metrics for days before `end`, then upsert corrections.

    Returns every metric changed by late-arriving rows, with its `difference`.
    """
    table = get_daily_metrics_table(actions.sparkSession, output_dir)
    metrics = materialize(delivery.reported_and_corrected(actions, end))
    run_id = uuid.uuid4().hex

    as_reported = metrics.select(
        *METRIC_KEY, "reported", F.col("reported").alias("value")
    )
    table.upsert(
        null_safe_anti_join(as_reported, table.read(), METRIC_KEY),
        f"reported-{run_id}",
        METRIC_KEY,
    )
    current = metrics.withColumnRenamed("corrected", "value")
    updates = null_safe_anti_join(current, table.read(), [*METRIC_KEY, "value"])
    table.upsert(materialize(updates), f"corrected-{run_id}", METRIC_KEY)

    difference = F.col("corrected") - F.col("reported")
    return metrics.withColumn("difference", difference).where(F.col("difference") != 0)
