"""The content of the daily feed report: a week of metrics, a headline and three chart panels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import text, utc
from tidewatch.operators import feed, filters, periods

METRICS = ("dau", "views", "likes", "ctr")
REPORT_DAYS = 7

HEADLINE_TEMPLATE = (
    "*News feed report for {date}*\n"
    "DAU: `{dau}`\n"
    "Views: `{views}`\n"
    "Likes: `{likes}`\n"
    "CTR: `{ctr}`"
)

# The chart panel for each metric, and each panel's y-axis limit as a multiple of its maximum.
PANEL_BY_METRIC = {
    "dau": "dau",
    "views": "likes_views",
    "likes": "likes_views",
    "ctr": "ctr",
}
Y_AXIS_HEADROOM = {"dau": 1.3, "likes_views": 1.2, "ctr": 1.3}


def recent_metrics(
    feed_log: DataFrame, as_of: datetime, days: int = REPORT_DAYS, approx: bool = False
) -> DataFrame:
    """Return daily metrics for the last `days` complete days, omitting days without data."""
    start = utc.days_before(as_of, days)
    today = utc.days_before(as_of, 0)
    return feed.daily_metrics(filters.filter_time_range(feed_log, start, today), approx)


def format_headline(template: str = HEADLINE_TEMPLATE) -> Column:
    """Format a row of daily metrics as a Markdown headline."""
    unformatted_cols = {name: F.col(name) for name in ("date", "dau", "views", "likes")}
    return text.format_template(
        template, **unformatted_cols, ctr=text.number("ctr", "0.00")
    )


def with_headline(
    metrics: DataFrame, as_of: datetime, template: str = HEADLINE_TEMPLATE
) -> DataFrame:
    """Add `message` to daily metrics: the headline on yesterday's row, and null elsewhere."""
    is_yesterday = F.col("date") == periods.yesterday(as_of)
    return metrics.withColumn(
        "message", F.when(is_yesterday, format_headline(template))
    )


def build_chart_series(
    metrics: DataFrame, report_keys: Sequence[str] = ()
) -> DataFrame:
    """Return `panel, series, x, y, label`, with each panel's y-axis limit `y_max` and its label.

    `report_keys` are the columns that identify a report when `metrics` contains several.
    """
    is_ctr = F.col("series") == "ctr"
    panel_max = F.max("y").over(Window.partitionBy(*report_keys, "panel"))
    points = (
        metrics.unpivot([*report_keys, "date"], list(METRICS), "series", "y")
        .withColumn("panel", text.lookup(PANEL_BY_METRIC, "series"))
        .select(
            *report_keys,
            "panel",
            "series",
            F.col("date").alias("x"),
            "y",
            text.number("y", F.when(is_ctr, "0.0000").otherwise("0")).alias("label"),
            (panel_max * text.lookup(Y_AXIS_HEADROOM, "panel")).alias("y_max"),
        )
    )
    ratio_label, count_label = text.number("y_max", "#,##0.00"), text.format_thousands(
        F.col("y_max")
    )
    return points.withColumn(
        "y_max_label", F.when(is_ctr, ratio_label).otherwise(count_label)
    )
