"""Metrics and alerts by segment: a service, an operating system and an acquisition source.

Strings are matched exactly and null forms its own group. Rows with a null user or time are ignored.
"""

from __future__ import annotations

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import events
from tidewatch.functions.numeric import sum_if, sum_columns, zero_if_null
from tidewatch.operators import filters, intraday, tasks
from tidewatch.operators.detector import DEFAULT_DETECTOR, Detector
from tidewatch.workspace import materialize

SEGMENT_COLUMNS = ("service", "os", "source")


def kpi_cube(actions: DataFrame) -> DataFrame:
    """Return daily users, activity and CTR for every subset `dims` of the segment dimensions.

    `cube` with a distinct count would duplicate each user-day once per grouping set. Instead, one
    row per user and day is flagged in each cube cell. The flags are additive, so only the daily
    segment totals are duplicated.
    """
    sums = sum_columns("events", "views", "likes")
    grouping_sets = [
        dims
        for size in range(len(SEGMENT_COLUMNS) + 1)
        for dims in combinations(SEGMENT_COLUMNS, size)
    ]
    user_flags = {
        _users_column_name(dims): _is_first_in_cell(dims).cast("long")
        for dims in grouping_sets
    }
    return (
        filters.filter_non_null_user_and_time(actions)
        .groupBy("day", "user_id", *SEGMENT_COLUMNS)
        .agg(F.count("*").alias("events"), events.count_views(), events.count_likes())
        .repartition(tasks.count_for_dataframe(actions), "day", "user_id")
        .withColumns(user_flags)
        .groupBy("day", *SEGMENT_COLUMNS)
        .agg(*sums, *sum_columns(*user_flags))
        .select(
            "day",
            "events",
            "views",
            "likes",
            F.inline(F.array(*map(_cube_cell, grouping_sets))),
        )
        .groupBy("day", "dims", *SEGMENT_COLUMNS)
        .agg(*sum_columns("users"), *sums)
        .select("*", events.ctr())
    )


def period_comparison(actions: DataFrame, end: date) -> DataFrame:
    """Compare each segment's daily users before `end` day over day and week over week.

    Each day's count is shifted forward by every lag, so a segment that is no longer active still
    gets a row, with 0 users.
    """
    lags = {"users": 0, "day_ago": 1, "week_ago": 7}
    lagged_counts = (
        filters.filter_non_null_user_and_time(filters.filter_before(actions, end))
        .groupBy(*SEGMENT_COLUMNS, "day")
        .agg(F.count_distinct("user_id").alias("audience"))
        .withColumn("lag", F.explode(F.lit(list(lags.values()))))
        .withColumn("day", F.date_add("day", "lag"))
        .where(F.col("day") < end)
        .groupBy(*SEGMENT_COLUMNS, "day")
        .agg(
            *(
                sum_if(F.col("lag") == lag, "audience").alias(name)
                for name, lag in lags.items()
            )
        )
    )
    return lagged_counts.withColumns(
        {
            "day_change": F.try_divide("users", "day_ago") - 1,
            "week_change": F.try_divide("users", "week_ago") - 1,
        }
    )


def ctr_change(feed: DataFrame) -> DataFrame:
    """Decompose the day-over-day change in feed CTR by OS and source.

    `rate_effect` comes from a change in the segment's own CTR, and `mix_effect` from a change in
    its share of views while its CTR differs from the overall CTR. A segment without views on one
    of the two days has only a mix effect. A day's effects sum to its `ctr_change`.
    """
    is_current_day = F.col("lag") == 0
    day_pairs = (
        filters.filter_non_null_user_and_time(feed)
        .where(F.col("action").isin(*events.ACTIONS))
        .groupBy("day", "os", "source")
        .agg(events.count_views(), events.count_likes())
        .withColumn("lag", F.explode(F.lit([0, 1])))
        .groupBy(F.date_add("day", "lag").alias("day"), "os", "source")
        .agg(
            *(
                sum_if(is_current_day, name).alias(f"{name}_now")
                for name in ("views", "likes")
            ),
            *(
                sum_if(~is_current_day, name).alias(f"{name}_then")
                for name in ("views", "likes")
            ),
        )
    )
    day_window = Window.partitionBy("day")
    ratios = {}
    for period in ("now", "then"):
        total_views, total_likes = (
            F.sum(f"{name}_{period}").over(day_window) for name in ("views", "likes")
        )
        ratios |= {
            f"total_{period}": F.try_divide(total_likes, total_views),
            f"part_{period}": F.try_divide(f"likes_{period}", total_views),
            f"share_{period}": F.try_divide(f"views_{period}", total_views),
            f"rate_{period}": F.try_divide(f"likes_{period}", f"views_{period}"),
        }

    def change(name: str) -> Column:
        return F.col(f"{name}_now") - F.col(f"{name}_then")

    def mean(name: str) -> Column:
        return (F.col(f"{name}_now") + F.col(f"{name}_then")) / 2

    rate_effect = zero_if_null(mean("share") * change("rate"))
    mix_effect = change("part") - mean("total") * change("share") - rate_effect
    effects = {
        "rate_effect": rate_effect,
        "mix_effect": mix_effect,
        "ctr_change": change("total"),
    }
    decomposed = day_pairs.withColumns(ratios).withColumns(effects)
    return decomposed.where(F.col("ctr_change").isNotNull()).select(
        "day", "os", "source", *effects
    )


def anomaly_alerts(
    actions: DataFrame, detector: Detector = DEFAULT_DETECTOR
) -> DataFrame:
    """Return the quarter hours where a segment's `users` or `events` fall outside its bounds."""
    series = (
        filters.filter_non_null_user_and_time(actions)
        .groupBy(*SEGMENT_COLUMNS, intraday.quarter_hour_start())
        .agg(F.count_distinct("user_id").alias("users"), F.count("*").alias("events"))
        .transform(
            intraday.as_series, ["users", "events"], keep=[*SEGMENT_COLUMNS, "ts"]
        )
    )
    checked = detector.check(series, [*SEGMENT_COLUMNS, "metric"])
    return checked.where("alert").select(
        *SEGMENT_COLUMNS, "metric", "ts", "value", "low", "high"
    )


def top_movers(
    actions: DataFrame, detector: Detector = DEFAULT_DETECTOR, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` segments by absolute change for each alert on a service's row count.

    `change` is a segment's row count at the alerting point minus its count at the previous point,
    and `total_change` is the same difference for the whole service.
    """
    per_segment = filters.filter_non_null_user_and_time(actions).groupBy(
        *SEGMENT_COLUMNS, intraday.quarter_hour_start()
    )
    segment_counts = materialize(per_segment.count())
    series = segment_counts.groupBy("service", "ts").agg(F.sum("count").alias("value"))
    prev_ts = F.lag("ts").over(Window.partitionBy("service").orderBy("ts"))
    comparison_points = (
        detector.check(series, ["service"])
        .withColumn("prev_ts", prev_ts)
        .where("alert")
        .select(
            "service",
            "ts",
            (F.col("value") - F.col("prev")).alias("total_change"),
            F.explode(F.array("ts", "prev_ts")).alias("point"),
        )
    )
    signed_count = F.when(F.col("point") == F.col("ts"), F.col("count")).otherwise(
        -F.col("count")
    )
    rank_window = Window.partitionBy("service", "ts").orderBy(
        F.abs("change").desc(), F.asc_nulls_last("os"), F.asc_nulls_last("source")
    )
    return (
        segment_counts.withColumnRenamed("ts", "point")
        .join(comparison_points, ["service", "point"])
        .groupBy(*SEGMENT_COLUMNS, "ts", "total_change")
        .agg(F.sum(signed_count).alias("change"))
        .where(F.col("change") != 0)
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= top_n)
        .select("service", "ts", "rank", "os", "source", "change", "total_change")
    )


def _users_column_name(kept: tuple[str, ...]) -> str:
    return "_".join(("users", *kept))


def _is_first_in_cell(kept: tuple[str, ...]) -> Column:
    """Flag the first row per user, day and combination of values in the `kept` dimensions.

    Every subset of three dimensions is a prefix of one of their rotations, so three sort orders
    cover all grouping sets.
    """
    rotations = (
        SEGMENT_COLUMNS[offset:] + SEGMENT_COLUMNS[:offset]
        for offset in range(len(SEGMENT_COLUMNS))
    )
    sort_columns = next(
        names for names in rotations if set(names[: len(kept)]) == set(kept)
    )
    user_day_window = Window.partitionBy("user_id", "day").orderBy(*sort_columns)
    is_first = F.row_number().over(user_day_window) == 1
    for name in kept:
        is_first |= ~F.col(name).eqNullSafe(F.lag(name).over(user_day_window))
    return is_first


def _cube_cell(kept: tuple[str, ...]) -> Column:
    null_string = F.lit(None).cast("string")
    dimension_values = (
        (F.col(name) if name in kept else null_string).alias(name)
        for name in SEGMENT_COLUMNS
    )
    users = F.col(_users_column_name(kept)).alias("users")
    return F.struct(
        F.lit(",".join(kept) or "total").alias("dims"), *dimension_values, users
    )
