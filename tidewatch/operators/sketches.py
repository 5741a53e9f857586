"""Approximate metrics from mergeable, bounded-size sketches that avoid shuffling every user."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import events, utc
from tidewatch.functions.numeric import sum_if, zero_if_null
from tidewatch.operators import audience, cohorts, filters
from tidewatch.operators.joins import broadcast_if_small
from tidewatch.workspace import materialize

# Log2 of the sketch sizes. Their relative standard errors are about 0.6% and 0.4%.
HLL_BITS = 15
THETA_BITS = 16

# A proportion estimated from a sample of this size has a standard error of at most 1%.
PANEL_SIZE = 2500
# A year of cohort samples for both services is still small enough to broadcast.
MAX_PANEL_BROADCAST_ROWS = 2_000_000

DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_sketches(actions: DataFrame) -> DataFrame:
    """Return the exact `events` count and a HyperLogLog user `sketch` per service and day."""
    return (
        filters.filter_non_null_time(actions)
        .groupBy("service", "day")
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg("user_id", HLL_BITS).alias("sketch"),
        )
    )


def estimate_daily_users(sketches: DataFrame) -> DataFrame:
    """Return daily `events`, `approx_users` and their ratio by scope from `build_daily_sketches`."""
    return (
        sketches.select("*", events.explode_scopes())
        .groupBy("scope", "day")
        .agg(
            F.sum("events").alias("events"),
            _estimate_union_size(F.col("sketch")).alias("approx_users"),
        )
        .withColumn("approx_avg_activity", F.try_divide("events", "approx_users"))
    )


def estimate_rolling_users(sketches: DataFrame) -> DataFrame:
    """Estimate 7-day and 28-day users by scope from `build_daily_sketches`, on days with users."""

    def estimate_trailing_users(days: int) -> Column:
        return _estimate_union_size(F.when(F.col("age") < days, F.col("sketch")))

    return (
        sketches.where(F.hll_sketch_estimate("sketch") > 0)
        .select("*", events.explode_scopes())
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(27))))
        .groupBy("scope", F.date_add("day", "age").alias("day"))
        .agg(
            estimate_trailing_users(7).alias("approx_wau"),
            estimate_trailing_users(28).alias("approx_mau"),
            F.min("age").alias("idle"),
        )
        .where(F.col("idle") == 0)
        .drop("idle")
    )


def estimate_audience_overlap(actions: DataFrame) -> DataFrame:
    """Estimate each day's users of either service, of both, and of just one."""
    feed_sketch, messenger_sketch = _service_theta_sketches()
    audience_sketches = {
        "approx_either": F.theta_union(feed_sketch, messenger_sketch, THETA_BITS),
        "approx_both": F.theta_intersection(feed_sketch, messenger_sketch),
        "approx_feed_only": F.theta_difference(feed_sketch, messenger_sketch),
        "approx_msg_only": F.theta_difference(messenger_sketch, feed_sketch),
    }
    return (
        filters.filter_non_null_user_and_time(actions)
        .groupBy("day")
        .agg(*_sizes(audience_sketches))
    )


def daily_audience(activity: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute `audience.daily_audience` with approximate user counts."""
    feed_sketch, messenger_sketch = _service_theta_sketches()
    audience_sketches = {
        "feed_dau": feed_sketch,
        "msg_dau": messenger_sketch,
        "both_dau": F.theta_intersection(feed_sketch, messenger_sketch),
        "app_dau": F.theta_union(feed_sketch, messenger_sketch, THETA_BITS),
    }
    row_counts = (
        sum_if(F.col("service") == service, weight or F.lit(1)).alias(f"{service}_rows")
        for service in events.SERVICES
    )
    daily = (
        activity.where(F.isnotnull("day"))
        .groupBy("day")
        .agg(*_sizes(audience_sketches), *row_counts)
    )
    return audience.with_averages(daily)


def hourly_active_by_os(actions: DataFrame) -> DataFrame:
    """Compute `audience.hourly_active_by_os` with approximate user counts."""
    hour = utc.period_of_day("time", utc.HOUR).alias("hour")
    user_estimates = _sizes({"active_users": F.theta_sketch_agg("user_id", THETA_BITS)})
    return (
        filters.filter_non_null_time(actions)
        .groupBy("service", "day", hour, "os")
        .agg(*user_estimates)
    )


def first_week_retention(activity: DataFrame) -> DataFrame:
    """Compute `cohorts.cohort_retention` for the first week, with approximate retained users."""
    first_week = cohorts.with_cohort_age(
        filters.filter_non_null_user_and_day(activity)
    ).where(F.col("age") < cohorts.FIRST_WEEK_DAYS)
    user_estimates = _sizes({"retained": F.theta_sketch_agg("user_id", THETA_BITS)})
    return first_week.groupBy("service", "cohort_day", "age", "day").agg(
        *user_estimates
    )


def cohort_retention(
    actions: DataFrame, end: date, max_age: int = 28, sample_size: int = PANEL_SIZE
) -> DataFrame:
    """Estimate each daily cohort's retention before `end` from a sample of its members.

    The sample is roughly the `sample_size` members with the lowest hashes, and only their activity
    is shuffled. The error, as a fraction of the cohort, is independent of cohort and audience size.
    """
    rows = filters.filter_non_null_user_and_time(filters.filter_before(actions, end))
    member_keys = ["service", "user_id"]
    cohort_keys = ["service", "cohort_day"]
    members = materialize(
        rows.groupBy(member_keys).agg(F.min("day").alias("cohort_day"))
    )
    cohort_sizes = materialize(
        members.groupBy(cohort_keys).agg(F.count("*").alias("cohort_size"))
    )
    # Hashes are uniform, so a threshold selects the lowest without sorting a cohort in one task.
    approx_rank = (F.xxhash64("user_id") / 2.0**64 + 0.5) * F.col("cohort_size")
    sampled_members = materialize(
        members.join(broadcast_if_small(cohort_sizes), cohort_keys).where(
            approx_rank <= sample_size
        )
    )

    retained_counts = (
        rows.join(
            broadcast_if_small(sampled_members, MAX_PANEL_BROADCAST_ROWS), member_keys
        )
        .withColumn("age", F.datediff("day", "cohort_day"))
        .where(F.col("age").between(1, max_age))
        .groupBy(*cohort_keys, "age")
        .agg(F.count_distinct("user_id").alias("back"))
    )
    estimate = F.round(
        zero_if_null("back") * F.col("cohort_size") / F.col("count")
    ).cast("long")
    return (
        sampled_members.groupBy(*cohort_keys, "cohort_size")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(1), F.lit(max_age))))
        .where(F.date_add("cohort_day", "age") < end)
        .join(retained_counts, [*cohort_keys, "age"], "left")
        .select(*cohort_keys, "age", "cohort_size", estimate.alias("approx_retained"))
    )


def estimate_delay_quantiles(
    actions: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the quantiles of ingestion delay, in seconds, per service and ingestion hour."""
    quantiles = F.percentile_approx(
        events.ingestion_delay_micros() / 1e6,
        list(DELAY_QUANTILES.values()),
        round(1 / rank_error),
    )
    return (
        filters.filter_non_null_time(actions)
        .groupBy("service", utc.floor("ingested_at", utc.HOUR).alias("ingest_hour"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
        )
    )


def find_heavy_hitters(actions: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the accounts with more than `min_share` of a service's daily rows, in bounded memory.

    There are no false negatives, and no account below half that share is reported. A frequent-items
    sketch with m counters has an error under 4/m of the rows, so it is sized for an error below
    `min_share / 8`.
    """
    threshold = 0.75 * min_share
    num_candidates = math.ceil(2 / min_share)
    num_counters = math.ceil(32 / min_share)
    top_users = F.call_function(
        "approx_top_k", "user_id", F.lit(num_candidates), F.lit(num_counters)
    )
    return (
        filters.filter_non_null_user_and_time(actions)
        .groupBy("service", "day")
        .agg(F.count("*").alias("total_events"), top_users.alias("frequent"))
        .select(
            "service",
            "day",
            F.inline("frequent").alias("user_id", "approx_events"),
            "total_events",
        )
        .where(F.col("approx_events") > threshold * F.col("total_events"))
    )


def _service_theta_sketches() -> list[Column]:
    """Return one aggregate expression per service that builds a theta sketch of its users."""
    return [
        F.theta_sketch_agg(
            F.when(F.col("service") == service, F.col("user_id")), THETA_BITS
        )
        for service in events.SERVICES
    ]


def _sizes(sketches_by_name: dict[str, Column]) -> list[Column]:
    return [
        F.theta_sketch_estimate(sketch).alias(name)
        for name, sketch in sketches_by_name.items()
    ]


def _estimate_union_size(sketch: Column) -> Column:
    # The estimate of a sketch that was never merged depends on row order.
    # Merging it with itself makes the estimate depend only on the set of users.
    union = F.hll_union_agg(sketch)
    return F.hll_sketch_estimate(F.hll_union(union, union))
