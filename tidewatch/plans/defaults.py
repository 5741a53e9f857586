"""Default table names, dates and output directory for plans."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tidewatch.functions.events import FEED
from tidewatch.sources import settings
from tidewatch.sources.logs import LogPaths, read_actions, read_log
from tidewatch.workspace import new_run_dir

# The history covers the six full weeks before `TODAY`. Models train on the first four weeks;
# forecasts cover the last week.
HISTORY_START = date(2025, 3, 3)
TEST_START = date(2025, 3, 31)
FORECAST_START = date(2025, 4, 7)
TODAY = date(2025, 4, 14)

REPORT_TIME = datetime(2025, 4, 14, 11, 0, tzinfo=timezone.utc)
ALERT_TIME = datetime(2025, 4, 14, 11, 15, tzinfo=timezone.utc)
LOGS_END = datetime(2025, 4, 14, 12, 0, tzinfo=timezone.utc)

TEAM_ZONES = ("UTC", "Europe/Berlin", "America/New_York", "Asia/Kolkata")


def actions(spark: SparkSession, data_dir: str, arrivals: bool = False) -> DataFrame:
    """Read the feed and message logs from `data_dir`."""
    return read_actions(spark, LogPaths.under(data_dir), arrivals)


def read_feed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed log from `data_dir`."""
    return read_log(spark, LogPaths.under(data_dir).feed, FEED)


def read_schedule(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the `job_runs` and `destinations` tables from `data_dir`."""
    return (
        settings.read_job_runs(spark, table(data_dir, "job_runs")),
        settings.read_destinations(spark, table(data_dir, "destinations")),
    )


def table(data_dir: str, name: str) -> str:
    """Return the path of a Parquet table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, or a new directory on shared storage if it is not given."""
    return output_dir or new_run_dir(spark, "plan")
