"""Readers for small operational tables: job runs, destinations, alert rules and incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewatch.sources import schemas


def read_job_runs(spark: SparkSession, path: str) -> DataFrame:
    """Read the scheduler log as `job, as_of`, with one row per attempt."""
    return _read_validated(spark, path, schemas.JOB_RUNS_SCHEMA)


def read_job_starts(spark: SparkSession, path: str) -> DataFrame:
    """Read the scheduler log as `job, started_at`, one row per attempt, for use as a clock."""
    return _read_validated(spark, path, schemas.JOB_STARTS_SCHEMA)


def read_destinations(spark: SparkSession, path: str) -> DataFrame:
    """Read each job's message destinations: `job, channel, enabled`."""
    return _read_validated(spark, path, schemas.DESTINATIONS_SCHEMA)


def read_alert_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read detector settings: `rule_id, metric, iqr_factor, history_points`."""
    return _read_validated(spark, path, schemas.ALERT_RULES_SCHEMA)


def read_incident_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read the on-call incident labels: `incident_id, service, started_at, ended_at, kind`."""
    return _read_validated(spark, path, schemas.INCIDENT_LABELS_SCHEMA)


def _read_validated(
    spark: SparkSession, path: str, expected_schema: StructType
) -> DataFrame:
    df = spark.read.parquet(path)
    schemas.require_schema(df, expected_schema, path)
    return df.select(expected_schema.names)
