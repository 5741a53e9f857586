"""Point-in-time metrics for past runs, using only the rows ingested before each scheduled time.

Joining the logs to the runs would duplicate a row for every run that includes it. Instead, arrival
times are rounded down to *ticks*: hour or day boundaries plus the run times themselves. A row
arrived before a run if and only if its tick precedes the run, so the logs can be pre-aggregated to
counts per tick. The number of ticks is independent of data volume, and a run's metrics are running
totals over them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import events, utc
from tidewatch.functions.numeric import zero_if_null
from tidewatch.operators import filters, intraday, tasks
from tidewatch.operators.detector import DEFAULT_DETECTOR, Detector, get_latest_points
from tidewatch.operators.joins import broadcast_if_small
from tidewatch.workspace import materialize

# An alert run reads the current and the previous day.
ALERT_DAY_OFFSETS = (0, 1)


def distinct_runs(job_runs: DataFrame, jobs: Sequence[str]) -> DataFrame:
    """Return one `job, as_of` row per run of `jobs`, deduplicating retries."""
    return job_runs.where(F.col("job").isin(*jobs)).select("job", "as_of").distinct()


def with_channels(
    df: DataFrame, destinations: DataFrame, default_channel: str
) -> DataFrame:
    """Repeat each row for every enabled `channel` of its `job`.

    Unnamed destinations and jobs without an enabled destination fall back to `default_channel`.
    """
    channel = F.coalesce(F.nullif("channel", F.lit("")), F.lit(default_channel)).alias(
        "channel"
    )
    enabled_channels = destinations.where("enabled").select("job", channel).distinct()
    return df.join(enabled_channels, "job", "left").withColumn("channel", channel)


def filter_run_days(
    actions: DataFrame, runs: DataFrame, days_back: Sequence[int]
) -> DataFrame:
    """Filter to the days `days_back` before any run, so that other day partitions are pruned."""
    run_days = runs.select(utc.day("as_of")).distinct().collect()
    days = {day - offset * utc.DAY for (day,) in run_days for offset in days_back}
    return filters.filter_days(actions, days)


def backdate_arrivals(actions: DataFrame, now: datetime) -> DataFrame:
    """Keep the rows ingested before `now` and backdate `ingested_at` to the start of their day.

    Replayed runs then include late-arriving data for the days and quarter hours that they cover.
    """
    ingested = actions.where(F.col("ingested_at") < utc.timestamp_lit(now))
    return ingested.withColumn("ingested_at", utc.day_start("day"))


def with_report_figures(actions: DataFrame, runs: DataFrame) -> DataFrame:
    """Add `report_day, dau, activity` as of each run, for the run's `scope` (feed or app).

    The feed's `views`, `likes` and `ctr` are added too.
    """
    row_counts = F.count_if(events.is_feed()).alias("feed_rows"), F.count("*").alias(
        "app_rows"
    )
    totals = _running_totals(
        filters.filter_non_null_time(actions).withColumnRenamed("day", "report_day"),
        ["report_day"],
        audiences={"feed_dau": events.is_feed(), "app_dau": F.lit(True)},
        counts=[*row_counts, events.count_views(), events.count_likes()],
        runs=runs,
    )

    def metric_for_scope(metric: str) -> Column:
        feed_value = F.when(F.col("scope") == events.FEED, F.col(f"feed_{metric}"))
        return zero_if_null(feed_value.otherwise(F.col(f"app_{metric}")))

    dated_runs = runs.withColumn("report_day", F.date_sub(utc.day("as_of"), 1))
    return _join_totals_as_of(dated_runs, totals, ["report_day"], "left").select(
        *dated_runs.columns,
        metric_for_scope("dau").alias("dau"),
        metric_for_scope("rows").alias("activity"),
        *(zero_if_null(name).alias(name) for name in ("views", "likes")),
        events.ctr(),
    )


def replay_alerts(
    actions: DataFrame, runs: DataFrame, detector: Detector = DEFAULT_DETECTOR
) -> DataFrame:
    """Return the alerts that each of `runs(as_of)` raised for its latest quarter hour."""
    alerts = detect_run_alerts(alert_points(actions, runs), detector)
    return alerts.select("as_of", "metric", "ts", "value", "low", "high")


def alert_points(actions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return `as_of, ts` and the six metrics for each completed quarter hour, as of each run."""
    totals = _running_totals(
        filters.filter_non_null_time(actions).select(
            "*", intraday.quarter_hour_start()
        ),
        ["ts"],
        audiences={
            "feed_users": events.is_feed(),
            "messages_users": events.is_messenger(),
        },
        counts=intraday.row_count_aggregates(),
        runs=runs,
    )
    lookback_start = utc.day_start(F.date_sub(utc.day("as_of"), 1))
    first_period, current_period = (
        utc.period_number(time, utc.QUARTER_HOUR) for time in (lookback_start, "as_of")
    )
    completed_periods = runs.select(
        "as_of", F.explode(F.sequence(first_period, current_period - 1)).alias("n")
    )
    run_periods = completed_periods.select(
        "as_of", utc.period_from_number("n", utc.QUARTER_HOUR).alias("ts")
    )
    return intraday.metrics_from_counts(
        _join_totals_as_of(run_periods, totals, ["ts"], "inner"), "as_of"
    )


def detect_run_alerts(
    points: DataFrame, detector: Detector = DEFAULT_DETECTOR
) -> DataFrame:
    """Check the latest of each run's `alert_points` and return the results that trigger an alert."""
    series = intraday.as_series(
        get_latest_points(points, ["as_of"], detector.span), keep=["as_of", "ts"]
    )
    latest_results = get_latest_points(
        detector.check(series, ["as_of", "metric"]), ["as_of", "metric"]
    )
    return latest_results.where("alert")


def run_ticks(runs: DataFrame, width: timedelta = utc.HOUR) -> DataFrame:
    """Return each run's time, its period of length `width`, and the next run time in that period."""
    run_times = runs.select(
        F.col("as_of").alias("run_time"), utc.floor("as_of", width).alias("run_period")
    )
    next_run_time = F.lead("run_time").over(
        Window.partitionBy("run_period").orderBy("run_time")
    )
    return broadcast_if_small(
        materialize(run_times.withColumn("next_run_time", next_run_time))
    )


def with_tick(
    df: DataFrame, ticks: DataFrame, width: timedelta = utc.HOUR
) -> DataFrame:
    """Add `tick`: the latest period start or run time at or before the row's `ingested_at`.

    `ticks` must come from `run_ticks` with the same `width`.
    """
    ingested_at = F.col("ingested_at")
    period = utc.floor("ingested_at", width)
    is_latest_run = (
        (period == F.col("run_period"))
        & (ingested_at >= F.col("run_time"))
        & (F.col("next_run_time").isNull() | (ingested_at < F.col("next_run_time")))
    )
    joined = df.join(ticks, is_latest_run, "left")
    return joined.withColumn("tick", F.coalesce("run_time", period))


def _running_totals(
    df: DataFrame,
    keys: Sequence[str],
    audiences: dict[str, Column],
    counts: Sequence[Column],
    runs: DataFrame,
) -> DataFrame:
    """Return each group's running totals at every `tick` where they changed, with `next_tick`.

    `audiences` maps the name of each distinct user count to its row filter. A user is counted only
    at their first matching row to arrive, which makes the distinct count additive across ticks.
    """
    ticks = run_ticks(runs)
    first_arrival_aggs = [
        F.min(F.when(condition, F.col("ingested_at"))).alias(name)
        for name, condition in audiences.items()
    ]
    first_arrivals = (
        df.where(events.has_user())
        .groupBy(*keys, "user_id")
        .agg(*first_arrival_aggs)
        .unpivot(list(keys), list(audiences), "audience", "ingested_at")
        .where(F.col("ingested_at").isNotNull())
    )
    user_counts = [
        F.count_if(F.col("audience") == name).alias(name) for name in audiences
    ]
    with tasks.dividing(df):
        new_users = materialize(
            with_tick(first_arrivals, ticks).groupBy(*keys, "tick").agg(*user_counts)
        )
    new_rows = with_tick(df, ticks).groupBy(*keys, "tick").agg(*counts)
    increments = new_users.unionByName(new_rows, allowMissingColumns=True)

    # Two rows with the same tick get equal totals, and the first has an empty validity interval.
    running_window = Window.partitionBy(*keys).orderBy("tick")
    measures = increments.drop(*keys, "tick").columns
    totals = {name: zero_if_null(F.sum(name).over(running_window)) for name in measures}
    return increments.withColumns(
        {**totals, "next_tick": F.lead("tick").over(running_window)}
    )


def _join_totals_as_of(
    runs: DataFrame, totals: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """As-of join each of `runs(as_of, *keys)` to the single `totals` row valid at `as_of`."""
    as_of = F.col("as_of")
    join_conditions = [F.col(f"run.{key}") == F.col(f"total.{key}") for key in keys] + [
        F.col("tick") < as_of,
        F.col("next_tick").isNull() | (F.col("next_tick") >= as_of),
    ]
    measures = totals.drop(*keys, "tick", "next_tick").columns
    return (
        runs.alias("run")
        .join(totals.alias("total"), join_conditions, how)
        .select("run.*", *measures)
    )
