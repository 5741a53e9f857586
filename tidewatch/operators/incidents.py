"""Match incidents logged by on-call engineers to the time grid, alerts and traffic.

An incident covers the half-open interval `[started_at, ended_at)`.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import events, utc
from tidewatch.functions.events import FEED, MESSENGER, SERVICES
from tidewatch.operators import filters, intraday
from tidewatch.operators.detector import DEFAULT_DETECTOR, Detector
from tidewatch.operators.joins import broadcast_if_small

# The statuses of incidents that can be measured.
VALID_STATUSES = ("closed", "open")
BASELINE_DAYS = 7


def with_status(incidents: DataFrame, now: datetime) -> DataFrame:
    """Add `status` and `until`, which is `ended_at`, or `now` if no end was recorded.

    The status is `unknown_service` for an unrecognized service, `no_duration` if the incident
    does not end after it starts, and otherwise one of `VALID_STATUSES`.
    """
    status = (
        F.when(~F.col("service").isin(*SERVICES).eqNullSafe(True), "unknown_service")
        .when(~(F.col("until") > F.col("started_at")).eqNullSafe(True), "no_duration")
        .otherwise(F.nvl2("ended_at", *map(F.lit, VALID_STATUSES)))
    )
    with_end_time = incidents.withColumn(
        "until", F.coalesce("ended_at", utc.timestamp_lit(now))
    )
    return with_end_time.withColumn("status", status)


def with_labels(
    points: DataFrame, incidents: DataFrame, grid: utc.TimeGrid
) -> DataFrame:
    """Add `labelled`, true for each `service, position` that overlaps a closed incident."""
    closed_incidents = with_status(incidents, grid.stop).where(
        F.col("status") == "closed"
    )
    labels = closed_incidents.select(
        "service", _explode_grid_positions(grid), F.lit(True).alias("labelled")
    )
    labelled_points = points.join(labels.distinct(), ["service", "position"], "left")
    return labelled_points.fillna({"labelled": False})


def evaluate_detection(
    actions: DataFrame,
    incidents: DataFrame,
    grid: utc.TimeGrid,
    detector: Detector = DEFAULT_DETECTOR,
) -> DataFrame:
    """Return each incident's `status`, number of `alerts` on its service and `minutes_to_detect`.

    The detector runs on the gap-filled `grid`, and an alert fires at the end of its period. Open
    incidents last until the end of the grid. Both measures are null for invalid incidents.
    """
    series = intraday.as_series(intraday.gap_filled_metrics(actions, grid))
    alerts = (
        detector.check(series, ["metric"])
        .where("alert")
        .select(
            _service_of_metric().alias("service"),
            grid.position("ts").alias("position"),
            "ts",
        )
    )
    detection_delay_micros = utc.micros_between(
        "started_at", utc.shift(F.min("ts"), grid.step)
    )
    return (
        with_status(incidents, grid.stop)
        .select("*", _explode_grid_positions(grid))
        .join(alerts, ["service", "position"], "left")
        .groupBy("incident_id", "service", "kind", "started_at", "ended_at", "status")
        .agg(
            F.when(F.col("status").isin(*VALID_STATUSES), F.count("ts")).alias(
                "alerts"
            ),
            (detection_delay_micros / utc.to_micros(utc.MINUTE)).alias(
                "minutes_to_detect"
            ),
        )
    )


def estimate_impact(
    actions: DataFrame, incidents: DataFrame, first_day: date
) -> DataFrame:
    """Compare each metric during valid incidents with a baseline from the preceding days.

    `incidents` must come from `with_status`. `expected` is the metric's median over the same time
    window on up to seven previous days, starting no earlier than `first_day`, and `impact` is
    `actual - expected`. Each incident is measured independently.
    """
    offset_micros = F.col("back") * utc.to_micros(utc.DAY)
    start, end = (
        F.timestamp_micros(F.unix_micros(t) - offset_micros)
        for t in ("started_at", "until")
    )
    window_keys = ["incident_id", "service", "back"]
    windows = (
        incidents.where(F.col("status").isin(*VALID_STATUSES))
        .withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_DAYS))))
        .select(*window_keys, start.alias("start"), end.alias("end"))
        .where((F.col("back") == 0) | (F.col("start") >= utc.timestamp_lit(first_day)))
    )
    window_days = windows.withColumn(
        "day", F.explode(F.sequence(utc.day("start"), utc.day("end")))
    )
    counts = (
        filters.filter_non_null_user_and_time(actions)
        .join(broadcast_if_small(window_days), ["service", "day"])
        .where((F.col("time") >= F.col("start")) & (F.col("time") < F.col("end")))
        .groupBy(window_keys)
        .agg(
            F.count_distinct("user_id").alias("feed_users"),
            F.count_distinct("user_id").alias("messages_users"),
            events.count_views(),
            events.count_likes(),
            F.count("*").alias("messages_sent"),
        )
    )
    baseline = F.when(F.col("back") > 0, F.col("value"))
    return (
        intraday.fill_missing_with_zeros(counts, windows.select(window_keys))
        .unpivot(window_keys, None, "metric", "value")
        .where(F.col("service") == _service_of_metric())
        .groupBy("incident_id", "metric")
        .agg(
            F.min_by("value", "back").alias("actual"),
            F.count(baseline).cast("int").alias("baseline_days"),
            F.median(baseline).alias("expected"),
        )
        .withColumn("impact", F.col("actual") - F.col("expected"))
    )


def _service_of_metric() -> Column:
    return F.when(F.col("metric").startswith("messages"), MESSENGER).otherwise(FEED)


def _explode_grid_positions(grid: utc.TimeGrid) -> Column:
    """Explode to one row per grid `position` a valid incident overlaps, or one null if none."""
    first_position = F.greatest(grid.position("started_at"), F.lit(0))
    last_position = F.least(
        grid.position(utc.shift("until", -datetime.resolution)), F.lit(grid.size - 1)
    )
    overlaps_grid = F.col("status").isin(*VALID_STATUSES) & (
        first_position <= last_position
    )
    return F.explode_outer(
        F.when(overlaps_grid, F.sequence(first_position, last_position))
    ).alias("position")
