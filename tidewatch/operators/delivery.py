"""Log delivery quality: invalid rows, ingestion delays and the effect of late data on metrics.

These operators require the `ingested_at` column.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import events, utc
from tidewatch.functions.numeric import sum_if, sum_columns
from tidewatch.operators import filters, intraday, periods
from tidewatch.operators.detector import DEFAULT_DETECTOR, Detector
from tidewatch.operators.quantiles import exact_quantiles

DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
WAIT_MINUTES = (0, 1, 2, 5, 10, 15, 30, 60, 180, 720, 1440)

# Most delays are a few seconds, so use buckets of 2^20 microseconds (about one second).
DELAY_BUCKET_BITS = 20


def quality_profile(actions: DataFrame) -> DataFrame:
    """Count nulls, unknown categories, future timestamps and duplicates per service and ingest day."""
    distinct_rows = actions.groupBy(
        "service",
        utc.day("ingested_at").alias("ingest_day"),
        *("user_id", "time", "action", "source", "os"),
    ).agg(
        F.count("*").alias("copies"),
        F.count_if(events.ingestion_delay_micros() < 0).alias("early"),
    )
    has_known_source = F.coalesce(F.col("source").isin(*events.SOURCES), F.lit(False))
    return distinct_rows.groupBy("service", "ingest_day").agg(
        F.sum("copies").alias("row_count"),
        sum_if(F.col("user_id").isNull(), "copies").alias("null_users"),
        sum_if(F.col("time").isNull(), "copies").alias("null_times"),
        sum_if(F.col("os").isNull(), "copies").alias("null_os"),
        F.sum("early").alias("future_times"),
        sum_if(events.has_invalid_action(), "copies").alias("odd_actions"),
        sum_if(~has_known_source, "copies").alias("odd_sources"),
        F.sum(F.col("copies") - 1).alias("repeats"),
    )


def delay_profile(actions: DataFrame) -> DataFrame:
    """Return exact ingestion delay quantiles in seconds and late row counts per service and day.

    `missed_check` counts rows that arrived after their quarter-hour window ended. `missed_report`
    counts rows that arrived after their day's report deadline.
    """
    with_delay = filters.filter_non_null_time(actions).withColumn(
        "delay", events.ingestion_delay_micros()
    )
    group_keys = ["service", "day"]
    window_end = intraday.window_close_time(grace=timedelta(0))
    counts = with_delay.groupBy(group_keys).agg(
        F.count("*").alias("row_count"),
        F.max("delay").alias("max_delay"),
        F.count_if(F.col("ingested_at") >= window_end).alias("missed_check"),
        F.count_if(F.col("ingested_at") >= periods.report_deadline("day")).alias(
            "missed_report"
        ),
    )
    quantiles = exact_quantiles(
        with_delay, group_keys, "delay", DELAY_QUANTILES, DELAY_BUCKET_BITS
    )
    delays_in_seconds = [
        (F.col(name) / 1e6).alias(name) for name in (*DELAY_QUANTILES, "max_delay")
    ]
    return counts.join(quantiles, group_keys).select(
        *group_keys, "row_count", *delays_in_seconds, "missed_check", "missed_report"
    )


def completeness_by_wait(
    actions: DataFrame,
    waits: Sequence[int] = WAIT_MINUTES,
    min_completeness: float = 0.95,
) -> DataFrame:
    """Return data completeness per service at `wait_minutes` after a quarter-hour window ends.

    `row_share` is the fraction of all rows that have arrived by then, and `quarter_share` is the
    fraction of windows that have reached `min_completeness`. Use this to choose a grace period.
    """
    lateness_micros = utc.micros_between(
        intraday.window_close_time(grace=timedelta(0)), "ingested_at"
    )
    arrival_counts = (
        F.struct(
            F.lit(wait).alias("wait_minutes"),
            F.count_if(lateness_micros < utc.to_micros(wait * utc.MINUTE)).alias(
                "arrived"
            ),
        )
        for wait in waits
    )
    is_complete = F.col("arrived") / F.col("rows") >= min_completeness
    return (
        filters.filter_non_null_time(actions)
        .groupBy("service", intraday.quarter_hour_start())
        .agg(F.count("*").alias("rows"), F.array(*arrival_counts).alias("waits"))
        .select("service", "rows", F.inline("waits"))
        .groupBy("service", "wait_minutes")
        .agg(
            (F.sum("arrived") / F.sum("rows")).alias("row_share"),
            F.avg(is_complete.cast("int")).alias("quarter_share"),
        )
    )


def duplicate_inflation(actions: DataFrame) -> DataFrame:
    """Count daily views, likes and messages before (`reported`) and after (`unique`) deduplication."""
    metric = (
        F.when(events.is_messenger(), "messages")
        .when(events.is_view(), "views")
        .when(events.is_like(), "likes")
    )
    return (
        filters.filter_non_null_user_and_time(actions)
        .where(metric.isNotNull())
        .groupBy(metric.alias("metric"), "user_id", "time", "source", "os")
        .count()
        .groupBy(utc.day("time").alias("day"), "metric")
        .agg(F.sum("count").alias("reported"), F.count("*").alias("unique"))
        .withColumn("inflation", F.col("reported") / F.col("unique") - 1)
    )


def alert_revisions(
    actions: DataFrame,
    grace: timedelta = intraday.GRACE_PERIOD,
    detector: Detector = DEFAULT_DETECTOR,
) -> DataFrame:
    """Compare alerts on rows that arrived before their window closed with alerts on all rows.

    `outcome` is `confirmed` if both alert, `withdrawn` for a false positive caused by late data
    (e.g. after stalled ingestion), or `missed` for an anomaly that only the complete data shows.
    """
    is_on_time = F.col("ingested_at") < intraday.window_close_time(grace)
    per_user_counts = (
        filters.filter_non_null_time(actions)
        .groupBy(intraday.quarter_hour_start(), "user_id", is_on_time.alias("on_time"))
        .agg(*intraday.row_count_aggregates())
        .withColumn(
            "live", F.explode(F.array_distinct(F.array("on_time", F.lit(False))))
        )
        .groupBy("live", "ts", "user_id")
        .agg(*sum_columns(*intraday.ROW_COUNT_COLUMNS))
    )
    points = intraday.metrics_from_counts(
        intraday.aggregate_user_counts(per_user_counts, "live", "ts"), "live"
    )
    checked_points = detector.check(
        intraday.as_series(points, keep=["live", "ts"]), ["live", "metric"]
    )
    is_live, is_alert = F.col("live"), F.col("alert")
    has_live_alert = F.bool_or(is_alert & is_live)
    has_final_alert = F.bool_or(is_alert & ~is_live)
    outcome = F.when(has_live_alert & has_final_alert, "confirmed").when(
        has_live_alert, "withdrawn"
    )
    return (
        checked_points.groupBy("metric", "ts")
        .agg(
            F.max(F.when(is_live, F.col("value"))).alias("live_value"),
            F.max(F.when(~is_live, F.col("value"))).alias("final_value"),
            outcome.when(has_final_alert, "missed").alias("outcome"),
        )
        .where(F.col("outcome").isNotNull())
    )


def reported_and_corrected(actions: DataFrame, end: date) -> DataFrame:
    """Return `service, day, metric, reported, corrected` for every day before `end`.

    `reported` uses rows that arrived before the day's report deadline; `corrected` uses all rows.
    A user was reported as new if none of their rows from earlier days had arrived by the deadline.
    """
    deadline = periods.report_deadline("day")
    prior_days_window = (
        Window.partitionBy("service", "user_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    user_days = (
        filters.filter_non_null_user_and_time(filters.filter_before(actions, end))
        .groupBy("service", "user_id", "day")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("ingested_at") < deadline).alias("rows_in_time"),
            F.min("ingested_at").alias("first_arrival"),
        )
        .withColumn("known_since", F.min("first_arrival").over(prior_days_window))
    )
    was_reported_active = F.col("rows_in_time") > 0
    is_new = F.col("known_since").isNull()
    was_reported_new = was_reported_active & (
        is_new | (F.col("known_since") >= deadline)
    )
    metrics = {
        "dau": (F.count_if(was_reported_active), F.count("*")),
        "events": (F.sum("rows_in_time"), F.sum("rows")),
        "new_users": (F.count_if(was_reported_new), F.count_if(is_new)),
    }
    metric_structs = [
        F.struct(
            F.lit(name).alias("metric"),
            reported.alias("reported"),
            corrected.alias("corrected"),
        )
        for name, (reported, corrected) in metrics.items()
    ]
    daily_metrics = user_days.groupBy("service", "day").agg(
        F.array(*metric_structs).alias("figures")
    )
    return daily_metrics.select("service", "day", F.inline("figures"))
