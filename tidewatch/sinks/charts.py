"""Read and write the charts table, which stores data points that any dashboard can render.

All jobs share one schema. A chart is identified by product, job and name, and is published in the
same edition as its messages. `x` is a point's axis label and `time` is the start of the interval
it measures. Each series is stored sorted by `time`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions import utc
from tidewatch.sinks import editions, outbox
from tidewatch.sinks.editions import Edition

TABLE_NAME = "charts"
# A row with a null panel is a marker: its edition supersedes earlier versions of that chart.
SCHEMA = (
    "job string, as_of timestamp, chart string, panel string, series string, x string,"
    " time timestamp, y double, label string, y_max double, y_max_label string"
)
# The join keys between a message and its chart, and the columns displayed for each point.
RUN_GROUP_COLUMNS = ["product", "edition", "job", "as_of"]
DISPLAY_COLUMNS = ("panel", "series", "x", "y", "label", "y_max", "y_max_label")


def with_time_axis(points: DataFrame) -> DataFrame:
    """Derive `time` from the date or timestamp column `x`, and format `x` as a string label."""
    if ("x", "date") in points.dtypes:
        return points.withColumns(
            {"time": utc.day_start("x"), "x": F.col("x").cast("string")}
        )
    return points.withColumns(
        {"time": F.col("x"), "x": utc.format_timestamp("x", "yyyy-MM-dd HH:mm")}
    )


def write(edition: Edition, points: DataFrame, names: DataFrame) -> None:
    """Write `points` to an edition, fully replacing the charts in `names(job, as_of, chart)`."""
    series_keys = "job", "chart", "panel", "series"
    rows = points.unionByName(names, allowMissingColumns=True)
    edition.write(
        TABLE_NAME,
        SCHEMA,
        rows.repartition(*series_keys).sortWithinPartitions(*series_keys, "time"),
    )


def write_run(
    edition: Edition, points: DataFrame, job: str, as_of: datetime, chart_name: str
) -> None:
    """Write `points(panel, series, x, time, y)` as the complete chart `chart_name` for one run."""
    chart_columns = outbox.literal_columns(
        job=job, as_of=utc.to_datetime(as_of), chart=chart_name
    )
    write(
        edition,
        points.withColumns(chart_columns),
        edition.spark.range(0, 1, 1, 1).withColumns(chart_columns),
    )


def write_batch(edition: Edition, points: DataFrame) -> None:
    """Write a micro-batch's `points(as_of, panel, series, x, time, y)`, one chart per `as_of`."""
    chart_points = points.withColumns(
        {"job": F.lit(edition.product), "chart": outbox.run_name_column()}
    )
    write(edition, chart_points, names=chart_points.limit(0))


def read(
    spark: SparkSession,
    output_dir: str,
    job: str | None = None,
    product: str | None = None,
) -> DataFrame:
    """Read the latest edition of each chart, optionally filtered by job or product."""
    rows = editions.read_all_editions(spark, output_dir, TABLE_NAME, SCHEMA, product)
    if job is not None:
        rows = rows.where(F.col("job") == job)
    latest_edition = F.max("edition").over(
        Window.partitionBy("product", "job", "chart")
    )
    latest_rows = rows.withColumn("latest", latest_edition).where(
        F.col("edition") == F.col("latest")
    )
    return _filter_chart_points(latest_rows.drop("latest"))


def read_edition(edition: Edition) -> DataFrame:
    """Read the chart points of one published edition."""
    return _filter_chart_points(edition.read(TABLE_NAME, SCHEMA))


def read_points_for_messages(
    messages: DataFrame, output_dir: str, folders: Sequence[str] | None = None
) -> DataFrame:
    """Return the chart points published with the outbox `messages`, per run and `channel`.

    The points match the message text even if a later run has replaced the chart. Pass the
    `folders` of the messages' editions, if known, to avoid listing all editions.
    """
    spark = messages.sparkSession
    if folders is None:
        rows = editions.read_all_editions(spark, output_dir, TABLE_NAME, SCHEMA)
    else:
        rows = editions.read_folders(spark, output_dir, folders, TABLE_NAME, SCHEMA)
    return (
        messages.select(*RUN_GROUP_COLUMNS, "channel")
        .distinct()
        .join(_filter_chart_points(rows), RUN_GROUP_COLUMNS)
    )


def with_digests(
    messages: DataFrame, output_dir: str, folders: Sequence[str]
) -> DataFrame:
    """Add `chart_digest` to `messages` from the editions in `folders`; null if there is no chart.

    The digest is an order-independent hash of everything the chart displays. If a message's
    subject names a panel, as it does for alerts, the digest covers only that panel. Otherwise it
    covers all panels of the run.
    """
    rows = editions.read_folders(
        messages.sparkSession, output_dir, folders, TABLE_NAME, SCHEMA
    )
    point_hash = F.xxhash64(F.to_json(F.struct(*DISPLAY_COLUMNS)), "time").cast(
        "decimal(19, 0)"
    )
    panel_digests = (
        _filter_chart_points(rows)
        .groupBy(*RUN_GROUP_COLUMNS, "panel")
        .agg(F.sum(point_hash).alias("digest"))
    )
    digest_by_panel = F.map_from_entries(
        F.collect_list(F.struct("panel", "digest"))
    ).alias("by_panel")
    run_digests = panel_digests.groupBy(RUN_GROUP_COLUMNS).agg(
        digest_by_panel, F.sum("digest").alias("of_run")
    )
    digest = F.coalesce(F.try_element_at("by_panel", "subject"), "of_run").cast(
        "string"
    )
    joined = messages.join(run_digests, RUN_GROUP_COLUMNS, "left")
    return joined.select(*messages.columns, digest.alias("chart_digest"))


def _filter_chart_points(rows: DataFrame) -> DataFrame:
    return rows.where(F.isnotnull("panel"))
