"""Test the sequential and linear models against single-machine reference implementations."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import pairwise
from statistics import fmean, median

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_close, at, feed, run_concurrently, rows, run_sql
from tidewatch.models import change_points
from tidewatch.plans import predictions
from tidewatch.plans.retention_sql import DAILY_STATES_CTES
from tidewatch.plans.shared_sql import ACTIONS_CTES

START = at("03-03 00:00")
QUARTER_HOURS = [START + timedelta(minutes=15 * i) for i in range(42 * 96 + 45)]
FULL_DAY_QUARTER_HOURS = QUARTER_HOURS[: 42 * 96]


@pytest.fixture
def inputs(sample_dir, odd_dir, empty_dir):
    return sample_dir, odd_dir, empty_dir


def load_traffic_counts(data_dir):
    """Return a Counter of values by quarter hour for each service and metric."""
    sql = f"""
        WITH {ACTIONS_CTES}
        SELECT service, ts, count(*), count(DISTINCT user_id),
               count(*) FILTER (WHERE action = 'view'), count(*) FILTER (WHERE action = 'like')
        FROM known GROUP BY ALL"""
    series = defaultdict(Counter)
    for service, ts, *values in rows(run_sql(sql, data_dir)):
        for metric, value in zip(("events", "users", "views", "likes"), values):
            series[service, metric][ts] = value
    return series


def iter_traffic_series(data_dir, timestamps):
    series = load_traffic_counts(data_dir)
    for service in ("feed", "msg"):
        for metric in ("events", "users"):
            yield service, metric, [series[service, metric][ts] for ts in timestamps]


def test_median_polish(spark, inputs):
    def check(data_dir):
        expected = []
        for service, metric, values in iter_traffic_series(
            data_dir, FULL_DAY_QUARTER_HOURS
        ):
            residuals = list(values)
            for _ in range(10):
                day_medians = [
                    median(residuals[96 * day : 96 * day + 96]) for day in range(42)
                ]
                residuals = [r - day_medians[i // 96] for i, r in enumerate(residuals)]
                time_of_day_medians = [
                    median(residuals[quarter_hour::96]) for quarter_hour in range(96)
                ]
                residuals = [
                    r - time_of_day_medians[i % 96] for i, r in enumerate(residuals)
                ]
            cells = zip(FULL_DAY_QUARTER_HOURS, values, residuals)
            expected += [
                (service, metric, ts, value, value - r, r) for ts, value, r in cells
            ]
        assert_close(rows(predictions.traffic_median_polish(spark, data_dir)), expected)

    run_concurrently(check, *inputs)


def test_exponential_smoothing(spark, inputs):
    sql = f"""
        WITH {ACTIONS_CTES} SELECT service, os, date_trunc('hour', time), count(DISTINCT user_id)
        FROM known WHERE day BETWEEN DATE '2025-03-03' AND DATE '2025-04-13' GROUP BY ALL"""
    hours = FULL_DAY_QUARTER_HOURS[::4]

    def check(data_dir):
        series, expected = defaultdict(Counter), []
        for service, os, hour, users in rows(run_sql(sql, data_dir)):
            series[service, os][hour] = users
        for key, users in series.items():
            level = fmean(users[hour] for hour in hours[:24])
            seasonal = [users[hour] - level for hour in hours[:24]]
            for ts in hours[24:]:
                expected.append((*key, ts, users[ts], level + seasonal[ts.hour]))
                level = 0.2 * (users[ts] - seasonal[ts.hour]) + 0.8 * level
                seasonal[ts.hour] = 0.3 * (users[ts] - level) + 0.7 * seasonal[ts.hour]
        assert_close(
            rows(predictions.smoothed_traffic_baseline(spark, data_dir)), expected
        )

    run_concurrently(check, *inputs)


def test_masked_alerts(spark, inputs):
    def check(data_dir):
        expected = []
        for service, metric, values in iter_traffic_series(data_dir, QUARTER_HOURS):
            baseline, streak = values[:7], 0
            for ts, value in zip(QUARTER_HOURS[7:], values[7:]):
                window = sorted(baseline[-7:])
                q25, q75 = fmean(window[1:3]), fmean(window[4:6])
                low, high = 3 * q25 - 2 * q75, 3 * q75 - 2 * q25
                streak = streak + 1 if value < low or value > high else 0
                if streak:
                    expected.append((service, metric, ts, value, low, high, streak))
                if streak == 0 or streak > 4:
                    baseline.append(value)
        assert_close(rows(predictions.masked_anomaly_alerts(spark, data_dir)), expected)

    run_concurrently(check, *inputs)


def test_joint_anomaly_scores(spark, inputs):
    features = [("feed", metric) for metric in ("users", "views", "likes")]
    features += [("msg", metric) for metric in ("users", "events")]
    train_size = 28 * 96

    def check(data_dir):
        series = load_traffic_counts(data_dir)
        x = np.log1p(
            [
                [series[feature][ts] for feature in features]
                for ts in FULL_DAY_QUARTER_HOURS
            ]
        )
        centered = x - x[:train_size].mean(axis=0)
        covariance = np.cov(x[:train_size].T) + 0.001 * np.eye(5)
        scores = (centered * np.linalg.solve(covariance, centered.T).T).sum(axis=1)
        alerts = scores > np.quantile(scores[:train_size], 0.99) + 1e-6
        expected = list(zip(FULL_DAY_QUARTER_HOURS, scores.tolist(), alerts.tolist()))[
            train_size:
        ]
        assert_close(rows(predictions.joint_anomaly_scores(spark, data_dir)), expected)

    run_concurrently(check, *inputs)


def test_audience_projection(spark, inputs):
    sql = f"WITH {ACTIONS_CTES}, {DAILY_STATES_CTES} SELECT day, from_state, to_state FROM states"
    states = ["feed_only", "msg_only", "both", "inactive"]

    def check(data_dir):
        transitions, users, daily_new_users = np.zeros((4, 4)), np.zeros(4), np.zeros(4)
        for day, from_state, to_state in rows(run_sql(sql, data_dir)):
            users[states.index(to_state)] += day == date(2025, 4, 13)
            if from_state == "new":
                daily_new_users[states.index(to_state)] += (day >= date(2025, 4, 7)) / 7
            else:
                transitions[states.index(from_state), states.index(to_state)] += 1
        transitions += np.diag(transitions.sum(axis=1) == 0)
        expected = []
        for day_offset in range(28):
            users = daily_new_users + users @ (
                transitions / transitions.sum(axis=1, keepdims=True)
            )
            day = date(2025, 4, 14) + timedelta(days=day_offset)
            expected += [
                (day, state, count) for state, count in zip(states, users.tolist())
            ]
        assert_close(rows(predictions.audience_projection(spark, data_dir)), expected)

    run_concurrently(check, *inputs)


def iter_segmentations(start, end):
    """Yield each tuple of breakpoints that splits [start, end) into segments of at least three days."""
    yield ()
    for split in range(start + 3, end - 2):
        yield from ((split, *rest) for rest in iter_segmentations(split, end))


def segmentation_cost(values, breakpoints):
    mean_squared_diff = fmean((b - a) ** 2 for a, b in pairwise(values))
    segments = [values[a:b] for a, b in pairwise((0, *breakpoints, len(values)))]
    sse = sum(
        sum(v * v for v in segment) - Fraction(sum(segment) ** 2, len(segment))
        for segment in segments
    )
    return float(sse) + len(breakpoints) * math.log(len(values)) * mean_squared_diff


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(1, 4)), min_size=3, max_size=6)
)
def test_change_points_minimize_cost_with_ties_broken_by_fewest_then_earliest(levels):
    values = [10 * level for level, days in levels for _ in range(days)]
    costs = {
        breakpoints: segmentation_cost(values, breakpoints)
        for breakpoints in iter_segmentations(0, len(values))
    }
    cost_threshold = min(costs.values()) * (1 + 1e-9)
    expected = min(
        (len(breakpoints), breakpoints)
        for breakpoints, cost in costs.items()
        if cost <= cost_threshold
    )[1]
    assert (
        tuple(change_points.find_change_points(np.array(values, float), 3)) == expected
    )


def test_change_points_detect_level_shift_and_exclude_existing_users_from_new_users(
    spark, actions_of
):
    days = [START + timedelta(days=day) for day in range(-1, 12)]
    events = [feed(1, day) for day in days] + [feed(1, day) for day in days[7:]] * 9
    segments_df = change_points.segment_daily_metrics(
        actions_of(events), date(2025, 3, 3), date(2025, 3, 15)
    )
    assert rows(segments_df.where("service = 'feed'").drop("service")) == [
        ("dau", date(2025, 3, 3), date(2025, 3, 14), 1.0),
        ("events", date(2025, 3, 3), date(2025, 3, 8), 1.0),
        ("events", date(2025, 3, 9), date(2025, 3, 14), 10.0),
        ("new_users", date(2025, 3, 3), date(2025, 3, 14), 0.0),
    ]


def test_change_point_segments_cover_each_series(spark, inputs):
    def check(data_dir):
        segments_by_series = defaultdict(list)
        segments_df = predictions.metric_change_points(spark, data_dir)
        for service, metric, first_day, last_day, level in rows(segments_df):
            segments_by_series[service, metric].append(
                ((last_day - first_day).days + 1, level)
            )
        assert len(segments_by_series) == 6
        for segments in segments_by_series.values():
            assert sum(days for days, _ in segments) == 42 and min(segments)[0] >= 3
        for service, metric, values in iter_traffic_series(
            data_dir, FULL_DAY_QUARTER_HOURS
        ):
            if metric == "events":
                total = sum(
                    days * level for days, level in segments_by_series[service, metric]
                )
                assert total == pytest.approx(sum(values))

    run_concurrently(check, *inputs)
