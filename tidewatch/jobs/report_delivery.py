"""Deliver every scheduled feed and app report in full to each of its destinations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import events, utc
from tidewatch.jobs import feed_report, past_runs
from tidewatch.operators import schedule
from tidewatch.operators.report_history import RUN_KEYS
from tidewatch.sinks import charts, outbox, served
from tidewatch.sources.logs import LogPaths
from tidewatch.workspace import materialize

NAME = "report_delivery"
DELIVERY_KEY = [*RUN_KEYS, "channel"]


def run(
    spark: SparkSession,
    logs: LogPaths,
    job_runs: DataFrame,
    destinations: DataFrame,
    output_dir: str,
    approx: bool = False,
    again: bool = False,
    recheck_at: datetime | None = None,
) -> DataFrame:
    """Publish each run's message and charts to its job's channels and return the messages.

    Each run uses the rows ingested before it. A feed run with no visible rows for the previous day
    publishes nothing. Runs already marked as served are skipped unless `again` is set, which also
    retracts their messages from channels that are no longer enabled. `approx` uses approximate
    active user counts in messages and charts.

    With `recheck_at`, all runs up to that time are reprocessed using every row ingested before it.
    Late-arriving rows then update messages and charts, and a previously empty feed run may publish.
    """
    runs = schedule.distinct_runs(job_runs, past_runs.JOBS)
    if recheck_at is None:
        pending_runs = materialize(
            runs if again else served.filter_pending_runs(runs, output_dir, NAME)
        )
    else:
        pending_runs = materialize(
            runs.where(F.col("as_of") <= utc.timestamp_lit(recheck_at))
        )
    if not pending_runs.isEmpty():
        reports = past_runs.build_reports(spark, logs, pending_runs, approx, recheck_at)
        points_with_message = reports.points.join(
            reports.messages, RUN_KEYS, "left_semi"
        )
        run_channels = schedule.with_channels(
            pending_runs, destinations, outbox.DEFAULT_CHANNEL
        )
        reports._replace(points=points_with_message).publish(
            run_channels, output_dir, NAME
        )
    return outbox.read(spark, output_dir, product=NAME).join(
        runs, RUN_KEYS, "left_semi"
    )


def read_delivered_points(messages: DataFrame, output_dir: str) -> DataFrame:
    """Read the chart points of delivered `messages`, by channel, service and measurement time.

    `chart` is `daily`, `acquisition`, `retention` or `hourly`; `x` is the start of a day or hour.
    """
    panel_parts = F.split("panel", "_")
    series_parts = F.split("series", "/", 2)
    is_feed = F.col("job") == feed_report.JOB
    service_chart_series = (
        F.when(is_feed, F.array(F.lit(events.FEED), F.lit("daily"), "series"))
        .when(
            panel_parts[0] == "acquisition",
            F.array(panel_parts[1], panel_parts[0], "series"),
        )
        .otherwise(F.array(series_parts[0], "panel", F.get(series_parts, 1)))
    )
    column_names = "service", "chart", "series"
    return charts.read_points_for_messages(messages, output_dir).select(
        *DELIVERY_KEY,
        *(
            service_chart_series[index].alias(name)
            for index, name in enumerate(column_names)
        ),
        F.col("time").alias("x"),
        "y",
    )


def get_changed_points(
    posted_messages: DataFrame, commands: DataFrame, output_dir: str
) -> DataFrame:
    """Return the chart points that differ between `posted_messages` and a notifier's `commands`.

    Rows have the columns of `read_delivered_points`, plus the command's `action` and the previous
    value in `posted_y`. A missing value counts as 0.
    """
    posted_points = read_delivered_points(
        posted_messages, output_dir
    ).withColumnRenamed("y", "posted_y")
    all_points = posted_points.unionByName(
        read_delivered_points(commands, output_dir), allowMissingColumns=True
    )
    y_aggs = (F.zeroifnull(F.max(name)).alias(name) for name in ("posted_y", "y"))
    changed = (
        all_points.groupBy(posted_points.columns[:-1])
        .agg(*y_aggs)
        .where(F.col("posted_y") != F.col("y"))
    )
    return commands.select(*DELIVERY_KEY, "action").join(changed, DELIVERY_KEY)
