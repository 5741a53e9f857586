"""Plans for loading and merging events, maintaining derived tables and auditing data quality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidewatch.jobs import ingest, rollups, source_history, upkeep
from tidewatch.operators import delivery, filters
from tidewatch.plans import defaults
from tidewatch.plans.defaults import LOGS_END
from tidewatch.sinks.catalog import temporary_database
from tidewatch.sources import exports
from tidewatch.sources.logs import LogPaths
from tidewatch.workspace import materialize


def actions_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load both logs into the actions table, quarantining invalid rows; return a daily summary."""
    return ingest.load_actions(
        spark, LogPaths.under(data_dir), defaults.resolve_output_dir(spark, output_dir)
    )


def actions_table_upkeep(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LOGS_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the logs into a catalog table, expire old data and compact; return a daily summary."""
    with temporary_database(spark) as database:
        table = upkeep.ActionsTable(
            spark, database, defaults.resolve_output_dir(spark, output_dir)
        )
        table.catch_up(defaults.actions(spark, data_dir, arrivals=True))
        table.upkeep(as_of)
        return materialize(table.inventory())


def export_files_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest `export_lines` as typed events, quarantining bad lines; return each line's outcome."""
    path = defaults.table(data_dir, "export_lines")
    return ingest.ingest_exports(
        spark, path, defaults.resolve_output_dir(spark, output_dir)
    )


def export_backfill_merge(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LOGS_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the logs, backfill missing events from exports, and return the counts added per day."""
    output_dir = defaults.resolve_output_dir(spark, output_dir)
    actions_df = defaults.actions(spark, data_dir, arrivals=True)
    ingest.store_actions(filters.filter_non_null_user_and_time(actions_df), output_dir)
    export_lines_df = exports.read_line_table(
        spark, defaults.table(data_dir, "export_lines")
    )
    return ingest.merge_exports(export_lines_df, output_dir, as_of)


def user_days_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update and return the table of activity per user and day."""
    actions_df = defaults.actions(spark, data_dir, arrivals=True)
    return rollups.USER_DAYS.catch_up(
        actions_df, defaults.resolve_output_dir(spark, output_dir)
    )


def first_seen_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update and return the table of when each user was first and last seen."""
    actions_df = defaults.actions(spark, data_dir, arrivals=True)
    return rollups.FIRST_SEEN.catch_up(
        actions_df, defaults.resolve_output_dir(spark, output_dir)
    )


def user_source_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update and return the SCD Type 2 history of each user's acquisition source."""
    actions_df = defaults.actions(spark, data_dir, arrivals=True)
    return source_history.catch_up(
        actions_df, defaults.resolve_output_dir(spark, output_dir)
    )


def log_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of invalid and duplicate rows per ingestion day."""
    return delivery.quality_profile(defaults.actions(spark, data_dir, arrivals=True))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ingestion delays and counts of rows too late for their alert check or report."""
    return delivery.delay_profile(defaults.actions(spark, data_dir, arrivals=True))


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completeness of 15-minute windows after different wait times."""
    return delivery.completeness_by_wait(
        defaults.actions(spark, data_dir, arrivals=True)
    )


def repeat_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much duplicate rows inflate each day's views, likes and messages."""
    return delivery.duplicate_inflation(defaults.actions(spark, data_dir))
