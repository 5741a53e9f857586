"""Test that approximate aggregations stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import run_concurrently, rows, run_sql
from tidewatch.functions import utc
from tidewatch.operators import feed, sketches
from tidewatch.plans import defaults, estimates, usage_sql
from tidewatch.plans.shared_sql import ACTIONS_CTES, first_touch_ctes


@pytest.fixture
def inputs(large_dir, odd_dir, empty_dir):
    return large_dir, odd_dir, empty_dir


def pair_by_key(estimated, exact, num_key_columns):
    """Yield the estimated and exact values for each key, asserting that the keys match."""
    for estimated_row, exact_row in zip(rows(estimated), rows(exact), strict=True):
        assert estimated_row[:num_key_columns] == exact_row[:num_key_columns]
        yield estimated_row[num_key_columns:], exact_row[num_key_columns:]


def test_daily_users(spark, inputs):
    sql = f"""
        WITH {ACTIONS_CTES} SELECT scope, day, count(*), count(DISTINCT user_id)
        FROM (SELECT unnest([service, 'app']) AS scope, * FROM timed) GROUP BY ALL"""

    def check(data_dir):
        result_df = estimates.approx_daily_users(spark, data_dir)
        exact_table = run_sql(sql, data_dir)
        for (events, users, events_per_user), (
            exact_events,
            exact_users,
        ) in pair_by_key(result_df, exact_table, 2):
            assert events == exact_events
            assert abs(users - exact_users) <= max(3, 0.03 * exact_users)
            assert events_per_user == (events / users if exact_users else None)

    run_concurrently(check, *inputs)


def test_daily_users_are_invariant_to_duplicates_and_row_order(spark, large_dir):
    actions_df = defaults.actions(spark, large_dir)
    baseline_df, with_duplicates_df = (
        sketches.estimate_daily_users(sketches.build_daily_sketches(df)).select(
            "scope", "day", "approx_users"
        )
        for df in (actions_df, actions_df.union(actions_df).repartition(5))
    )
    assert rows(baseline_df) == rows(with_duplicates_df)


def test_rolling_users(spark, inputs):
    def check(data_dir):
        result_df = estimates.approx_rolling_active_users(spark, data_dir)
        exact_table = run_sql(usage_sql.ROLLING_ACTIVE_USERS, data_dir).drop(
            ["dau", "stickiness"]
        )
        for estimated, exact in pair_by_key(result_df, exact_table, 2):
            assert estimated == pytest.approx(exact, rel=0.05, abs=3)

    run_concurrently(check, *inputs)


def test_audience_overlap(spark, inputs):
    sql = f"""
        SELECT day, app_dau, both_dau, feed_dau - both_dau, msg_dau - both_dau
        FROM ({usage_sql.SERVICE_DAU})"""

    def check(data_dir):
        result_df = estimates.approx_audience_overlap(spark, data_dir)
        for estimated, exact in pair_by_key(result_df, run_sql(sql, data_dir), 1):
            assert estimated == pytest.approx(exact, abs=max(3, 0.05 * exact[0]))
            assert min(estimated) >= 0

    run_concurrently(check, *inputs)


def test_cohort_retention(spark, inputs):
    sql = f"""
        WITH {ACTIONS_CTES}, {first_touch_ctes("service, user_id")},
        trials AS (SELECT *, unnest(range(1, 29))::INT AS age FROM starts)
        SELECT service, first_day, age, count(*), count(back)
        FROM (SELECT *, first_day + age AS day FROM trials)
        LEFT JOIN (SELECT DISTINCT service, user_id, day, 1 AS back FROM past)
            USING (service, user_id, day)
        WHERE day < DATE '2025-04-14' GROUP BY ALL"""

    def check(data_dir):
        result_df = estimates.approx_cohort_retention(spark, data_dir)
        for (size, retained), (exact_size, exact_retained) in pair_by_key(
            result_df, run_sql(sql, data_dir), 3
        ):
            assert 0 <= retained <= size == exact_size
            assert abs(retained - exact_retained) <= max(3, 0.05 * size)

    run_concurrently(check, *inputs)


def visits(spark, start_id, end_id, step=1, day=1, service="feed"):
    event_date = date(2025, 3, day)
    return spark.range(start_id, end_id, step).select(
        F.lit(service).alias("service"),
        F.col("id").alias("user_id"),
        utc.timestamp_lit(event_date).alias("time"),
        F.lit(event_date).alias("day"),
        F.lit("view").alias("action"),
    )


def test_cohort_retention_is_accurate_across_cohort_sizes_at_high_cardinality(spark):
    large_df = visits(spark, 0, 900_000).union(visits(spark, 0, 900_000, 2, day=4))
    medium_df = visits(spark, -50_200, -200, day=2).union(
        visits(spark, -50_200, -200, 2, day=4)
    )
    small_df = visits(spark, -200, 0, day=3).union(visits(spark, -200, 0, 4, day=4))
    result_df = sketches.cohort_retention(
        large_df.union(medium_df).union(small_df), date(2025, 3, 5)
    )
    assert rows(
        result_df.where("approx_retained > 0"), "cohort_size", "age", "approx_retained"
    ) == [
        (200, 1, 50),
        (50_000, 2, pytest.approx(25_000, abs=0.05 * 50_000)),
        (900_000, 3, pytest.approx(450_000, rel=0.03)),
    ]
    assert result_df.count() == 6


def test_audience_estimates_are_accurate_when_cardinality_exceeds_sketch_size(spark):
    feed_df = visits(spark, 0, 600_000)
    actions_df = feed_df.union(visits(spark, 400_000, 700_000, service="msg"))
    [overlap] = rows(sketches.estimate_audience_overlap(actions_df).drop("day"))
    exact = (700_000, 200_000, 400_000, 100_000)
    assert overlap != exact and overlap == pytest.approx(exact, rel=0.03)
    [dau_counts] = rows(
        sketches.daily_audience(actions_df),
        "feed_dau",
        "msg_dau",
        "both_dau",
        "app_dau",
    )
    assert dau_counts == pytest.approx((600_000, 300_000, 200_000, 700_000), rel=0.03)
    assert feed.daily_metrics(feed_df, approx=True).first().dau == pytest.approx(
        600_000, rel=0.03
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_counter_limit(spark):
    event_counts = {-1: 100_000, -2: 2_001, -3: 999}
    actions_df = visits(spark, 0, 400_000 - sum(event_counts.values()))
    for user_id, event_count in event_counts.items():
        actions_df = actions_df.union(
            visits(spark, 0, event_count).withColumn("user_id", F.lit(user_id))
        )
    heavy_hitters_df = sketches.find_heavy_hitters(actions_df.repartition(7))
    assert dict(rows(heavy_hitters_df, "user_id", "approx_events")) == pytest.approx(
        {-1: 100_000, -2: 2_001}, abs=0.0025 * 400_000
    )


def test_delay_quantiles(spark, inputs):
    sql = f"""
        WITH {ACTIONS_CTES}
        SELECT service, date_trunc('hour', ingested_at),
               list_sort(list((epoch_us(ingested_at) - epoch_us(time)) / 1e6))
        FROM timed GROUP BY ALL"""

    def check(data_dir):
        result_df = estimates.approx_delay_quantiles(spark, data_dir)
        for (count, *quantiles), (delays,) in pair_by_key(
            result_df, run_sql(sql, data_dir), 2
        ):
            assert count == len(delays)
            assert quantiles == sorted(quantiles) and set(quantiles) <= set(delays)
            for p, value in zip((0.5, 0.9, 0.99), quantiles):
                assert bisect_left(delays, value) <= (p + 0.002) * count + 1
                assert bisect_right(delays, value) >= (p - 0.002) * count - 1

    run_concurrently(check, *inputs)


def test_heavy_users(spark, inputs):
    sql = f"""
        WITH {ACTIONS_CTES}
        SELECT service, day, user_id, count(*) AS n,
               sum(n) OVER (PARTITION BY service, day)::BIGINT AS total
        FROM known GROUP BY service, day, user_id QUALIFY n >= 0.0025 * total"""

    def check(data_dir):
        estimated = {
            row[:3]: row[3:]
            for row in rows(estimates.approx_heavy_users(spark, data_dir))
        }
        allowed = {row[:3]: row[3:] for row in rows(run_sql(sql, data_dir))}
        required_keys = {
            key for key, (events, total) in allowed.items() if events > 0.005 * total
        }
        assert required_keys <= estimated.keys() <= allowed.keys()
        for key, (events, total) in estimated.items():
            assert allowed[key] == (pytest.approx(events, abs=0.0025 * total), total)

    run_concurrently(check, *inputs)
