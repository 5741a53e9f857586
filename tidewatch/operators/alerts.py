"""Alerts on the quarter-hour metrics: message formatting, chart series and episode grouping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import text, utc
from tidewatch.functions.numeric import quantile_of_sorted
from tidewatch.operators.detector import (
    DEFAULT_DETECTOR,
    Detector,
    is_outside_band,
    get_latest_points,
)

# The emoji prefix for each alert direction, and how many times it is repeated.
DIRECTION_MARKERS = {"peak": "🟢", "drop": "🔴", "flat": "🟡"}
MARKER_REPEATS = 5

MESSAGE_VALUE_COLUMNS = ("value", "prev", "low", "high")
CHART_LINE_COLUMNS = ("value", "low", "high")

MESSAGE_TEMPLATE = (
    "{markers} *{direction}*\n"
    "Metric `{metric}` has left its usual range.\n"
    "Value: *{value}*\n"
    "Change from the point before: *{deviation}*"
)


def check_latest_points(
    series: DataFrame, detector: Detector = DEFAULT_DETECTOR
) -> DataFrame:
    """Return `metric, ts, value, prev, low, high, alert` for the latest point of each metric."""
    latest_points = get_latest_points(detector.check(series, ["metric"]), ["metric"])
    return latest_points.select("metric", "ts", *MESSAGE_VALUE_COLUMNS, "alert")


def with_deviation(checked_points: DataFrame) -> DataFrame:
    """Add the relative `deviation` from the previous value and the `direction` of the change.

    Both are relative to `prev`, not to the band, so a value above the band can still be a drop.
    """
    value, prev = F.col("value"), F.col("prev")
    direction = (
        F.when(value > prev, "peak").when(value < prev, "drop").otherwise("flat")
    )
    deviation = F.abs(1 - F.try_divide(value, prev))
    return checked_points.withColumns({"deviation": deviation, "direction": direction})


def build_alerts(
    checked_points: DataFrame,
    template: str = MESSAGE_TEMPLATE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Filter to alerting points and add `deviation`, `direction` and a Markdown `message`."""
    message = text.format_template(
        template,
        markers=F.repeat(text.lookup(DIRECTION_MARKERS, "direction"), MARKER_REPEATS),
        direction=F.col("direction"),
        metric=F.col("metric"),
        value=text.number("value", "0.00"),
        deviation=text.format_percent(F.col("deviation")),
    )
    alerting_points = checked_points.where("alert").select(
        *keep, "metric", "ts", *MESSAGE_VALUE_COLUMNS
    )
    return with_deviation(alerting_points).withColumn("message", message)


def chart_series(banded_points: DataFrame) -> DataFrame:
    """Return `panel, series, x, y` chart lines for each metric whose latest point is out of band."""
    is_latest_outside_band = F.max_by(is_outside_band(), "ts").over(
        Window.partitionBy("metric")
    )
    return chart_lines(
        banded_points.withColumn("charted", is_latest_outside_band).where("charted")
    )


def chart_lines(banded_points: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot `CHART_LINE_COLUMNS` into `panel, series, x, y`, with one panel per metric."""
    unpivoted = banded_points.unpivot(
        [*keep, "metric", "ts"], list(CHART_LINE_COLUMNS), "series", "y"
    )
    renamed = unpivoted.withColumnsRenamed({"metric": "panel", "ts": "x"})
    return renamed.select(*keep, "panel", "series", "x", "y")


def group_alert_episodes(checked_points: DataFrame) -> DataFrame:
    """Aggregate each run of consecutive timestamps with at least one alert into one row."""
    has_no_alerts = ~F.max("alert").over(Window.partitionBy("ts"))
    # All metrics share timestamps, so the running count of alert-free points gives them the same ID.
    episode_id = F.count_if("calm").over(Window.partitionBy("metric").orderBy("ts"))
    return (
        checked_points.withColumn("calm", has_no_alerts)
        .withColumn("episode", episode_id)
        .where("alert")
        .groupBy("episode")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_distinct("ts").alias("points"),
            F.count("*").alias("alerts"),
            F.array_join(F.sort_array(F.collect_set("metric")), ",").alias("metrics"),
        )
        .drop("episode")
    )


def detect_seasonal_anomalies(
    series: DataFrame, detector: Detector = DEFAULT_DETECTOR
) -> DataFrame:
    """Return the points outside the IQR fences computed from the same time on previous days.

    Daily seasonality, such as the morning ramp-up, does not trigger alerts. A point is tested
    only if each of the previous `history` days has a value; `expected` is their median.
    """
    seasonal_window = (
        Window.partitionBy("metric", utc.period_of_day("ts", utc.QUARTER_HOUR))
        .orderBy(utc.period_number("ts", utc.DAY))
        .rangeBetween(-detector.history, -1)
    )
    with_baseline = series.withColumn(
        "baseline", F.collect_list("value").over(seasonal_window)
    )
    expected = quantile_of_sorted(F.col("baseline"), detector.history, 0.5)
    return (
        detector.fence(with_baseline, F.col("baseline"))
        .where(is_outside_band())
        .select("metric", "ts", "value", expected.alias("expected"), "low", "high")
    )
