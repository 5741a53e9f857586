"""Intraday traffic: the six alert metrics, gap-filled series, cumulative totals and outages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import events, utc
from tidewatch.functions.numeric import sum_if, sum_columns
from tidewatch.operators import filters, periods

METRICS = ("feed_users", "views", "likes", "ctr", "messages_users", "messages_sent")
ROW_COUNT_COLUMNS = ("feed_rows", "views", "likes", "messages_sent")

# Allowed lateness: how long a 15-minute window keeps accepting rows after it ends.
GRACE_PERIOD = timedelta(minutes=5)


def quarter_hour_start() -> Column:
    """Return the start of the 15-minute window containing `time`, aliased as `ts`."""
    return utc.floor("time", utc.QUARTER_HOUR).alias("ts")


def window_close_time(grace: timedelta = GRACE_PERIOD) -> Column:
    """Return when a row's 15-minute window closes. Rows arriving at or after that time are late."""
    return utc.shift(utc.floor("time", utc.QUARTER_HOUR), utc.QUARTER_HOUR + grace)


def filter_closed_windows(actions: DataFrame, as_of: datetime) -> DataFrame:
    """Keep rows in 15-minute windows that have ended by `as_of`."""
    return filters.filter_before(actions, utc.period_start(as_of, utc.QUARTER_HOUR))


def filter_alert_run_rows(actions: DataFrame, as_of: datetime) -> DataFrame:
    """Keep the input of one alert run: rows in closed windows since the start of yesterday."""
    end = utc.period_start(as_of, utc.QUARTER_HOUR)
    return filters.filter_time_range(actions, periods.yesterday(as_of), end)


def row_count_aggregates() -> list[Column]:
    """Return the aggregates for `ROW_COUNT_COLUMNS`, which are additive across users and batches."""
    return [
        F.count_if(events.is_feed()).alias("feed_rows"),
        events.count_views(),
        events.count_likes(),
        events.messages().alias("messages_sent"),
    ]


def aggregate_user_counts(per_user: DataFrame, *keys: str) -> DataFrame:
    """Sum `ROW_COUNT_COLUMNS` by `keys` and count each service's users exactly.

    `per_user` must have one row per user in each group.
    """
    return per_user.groupBy(*keys).agg(
        F.count_if(events.has_user() & (F.col("feed_rows") > 0)).alias("feed_users"),
        F.count_if(F.col("messages_sent") > 0).alias("messages_users"),
        *sum_columns(*ROW_COUNT_COLUMNS),
    )


def quarter_hour_counts(actions: DataFrame) -> DataFrame:
    """Return user and row counts for each 15-minute window `ts` with rows in either log."""
    per_user = (
        filters.filter_non_null_time(actions)
        .groupBy(quarter_hour_start(), "user_id")
        .agg(*row_count_aggregates())
    )
    return aggregate_user_counts(per_user, "ts")


def metrics_from_counts(counts: DataFrame, *keys: str) -> DataFrame:
    """Derive the six metrics from `quarter_hour_counts` for each window that has feed rows."""
    counts_with_feed = counts.where(F.col("feed_rows") > 0)
    return counts_with_feed.select("*", events.ctr()).select(*keys, "ts", *METRICS)


def quarter_hour_metrics(actions: DataFrame) -> DataFrame:
    """Return `ts` and the six metrics, omitting windows that contain only messages."""
    return metrics_from_counts(quarter_hour_counts(actions))


def with_date_and_time_of_day(points: DataFrame) -> DataFrame:
    """Add each point's `date` and its time of day `hm`, for chart axes."""
    labels = utc.day("ts").alias("date"), utc.format_timestamp("ts", "HH:mm").alias(
        "hm"
    )
    return points.select("ts", *labels, *METRICS)


def as_series(
    points: DataFrame, metrics: Sequence[str] = METRICS, keep: Sequence[str] = ("ts",)
) -> DataFrame:
    """Unpivot the metric columns into `metric, value` rows, preserving null values."""
    return points.unpivot(list(keep), list(metrics), "metric", "value")


def fill_missing_with_zeros(counts: DataFrame, spine: DataFrame) -> DataFrame:
    """Add a row of zeros for each key combination in `spine` that is missing from `counts`."""
    measures = [name for name in counts.columns if name not in spine.columns]
    zero_rows = spine.withColumns({name: F.lit(0) for name in measures})
    return (
        counts.unionByName(zero_rows)
        .groupBy(*spine.columns)
        .agg(*sum_columns(*measures))
    )


def gap_filled_metrics(actions: DataFrame, grid: utc.TimeGrid) -> DataFrame:
    """Return `ts`, the six metrics and `feed_silent` for every 15-minute window of `grid`."""
    spine = actions.sparkSession.range(grid.size).select(
        grid.time(F.col("id")).alias("ts")
    )
    counts = fill_missing_with_zeros(
        quarter_hour_counts(filters.filter_time_range(actions, grid.start, grid.stop)),
        spine,
    )
    is_feed_empty = (F.col("feed_rows") == 0).alias("feed_silent")
    return counts.select("*", events.ctr()).select("ts", *METRICS, is_feed_empty)


def service_traffic(actions: DataFrame, grid: utc.TimeGrid) -> DataFrame:
    """Return each service's `events`, `users`, `views` and `likes` in every period of `grid`.

    Periods are identified by `position` and start time `ts`. Empty periods are zero-filled.
    """
    counts = (
        filters.filter_non_null_user_and_time(
            filters.filter_time_range(actions, grid.start, grid.stop)
        )
        .groupBy("service", grid.position("time").alias("position"))
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_id").alias("users"),
            events.count_views(),
            events.count_likes(),
        )
    )
    return fill_grid(counts, grid)


def fill_grid(counts: DataFrame, grid: utc.TimeGrid) -> DataFrame:
    """Zero-fill `counts` for every `service, position` pair of `grid` and add `ts`."""
    spine = counts.sparkSession.range(grid.size).select(
        F.explode(F.lit(list(events.SERVICES))).alias("service"),
        F.col("id").alias("position"),
    )
    return fill_missing_with_zeros(counts, spine).withColumn(
        "ts", grid.time(F.col("position"))
    )


def cumulative_hourly_traffic(actions: DataFrame) -> DataFrame:
    """Return cumulative users and events by hour, with the user counts a day and a week earlier.

    Each user is counted in the hour of their first event that day, so the running sum is an exact
    distinct count.
    """
    actions_with_hour = filters.filter_non_null_user_and_time(actions).withColumn(
        "at", utc.period_of_day("time", utc.HOUR)
    )
    first_hours = actions_with_hour.groupBy("service", "day", "user_id").agg(
        F.min("at").alias("at")
    )
    hourly_keys = ["service", "day", "at"]
    increments = (
        first_hours.groupBy(hourly_keys)
        .agg(F.count("*").alias("users"))
        .unionByName(
            actions_with_hour.groupBy(hourly_keys).agg(F.count("*").alias("events")),
            allowMissingColumns=True,
        )
    )
    is_up_to_hour = F.col("at") <= F.col("hour")
    running_totals = (
        increments.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .groupBy("service", "day", "hour")
        .agg(
            sum_if(is_up_to_hour, "users").alias("users_so_far"),
            sum_if(is_up_to_hour, "events").alias("events_so_far"),
        )
    )
    same_hour_window = Window.partitionBy("service", "hour").orderBy(F.unix_date("day"))
    return running_totals.withColumns(
        {
            "users_day_ago": F.max("users_so_far").over(
                same_hour_window.rangeBetween(-1, -1)
            ),
            "users_week_ago": F.max("users_so_far").over(
                same_hour_window.rangeBetween(-7, -7)
            ),
        }
    )


def find_outages(actions: DataFrame) -> DataFrame:
    """Return each gap of consecutive 15-minute windows in which a service logged no rows.

    `rows_before` helps distinguish an outage from low overnight traffic, and `other_rows` shows
    whether the other service kept running. Gaps before a log's first row or after its last row
    are excluded.
    """
    window_counts = (
        filters.filter_non_null_time(actions)
        .groupBy(quarter_hour_start())
        .agg(
            F.count_if(events.is_feed()).alias(events.FEED), F.count("*").alias("total")
        )
        .withColumn(events.MESSENGER, F.col("total") - F.col(events.FEED))
        .unpivot(["ts", "total"], list(events.SERVICES), "service", "own")
    )
    service_window = Window.partitionBy("service")
    is_empty = F.col("own") == 0
    last_active_ts = F.max(F.when(~is_empty, F.col("ts"))).over(
        service_window.orderBy("ts")
    )
    candidate_gaps = (
        window_counts.withColumn("last_heard", last_active_ts)
        .groupBy("service", "last_heard")
        .agg(
            F.sum("own").alias("rows_before"),
            sum_if(is_empty, "total").alias("other_rows"),
        )
        .withColumns(
            {
                "gap_start": utc.shift("last_heard", utc.QUARTER_HOUR),
                "gap_end": F.lead("last_heard").over(
                    service_window.orderBy("last_heard")
                ),
            }
        )
    )
    gap_length = utc.micros_between("gap_start", "gap_end") / utc.to_micros(
        utc.QUARTER_HOUR
    )
    return candidate_gaps.where(F.col("gap_end") > F.col("gap_start")).select(
        "service",
        "gap_start",
        "gap_end",
        gap_length.cast("long").alias("quarters"),
        "rows_before",
        "other_rows",
    )
