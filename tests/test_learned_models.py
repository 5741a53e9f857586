"""Tests for ML models: holdout accuracy, absence of data leakage, and model persistence."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same,
    at,
    feed,
    run_concurrently,
    message,
    rows,
    run_sql,
)
from tidewatch.functions import utc
from tidewatch.jobs import scoring
from tidewatch.models import (
    automation,
    campaigns,
    classifier,
    clusters,
    forecast,
    propensity,
)
from tidewatch.operators import filters
from tidewatch.plans import defaults, predictions
from tidewatch.plans.shared_sql import ACTIONS_CTES
from tidewatch.sources.settings import read_incident_labels

CUTOFF = date(2025, 4, 7)
QUARTER_HOUR_GRID = utc.TimeGrid(
    defaults.HISTORY_START, defaults.TODAY, utc.QUARTER_HOUR
)
NEXT_WEEK_FILTER = "day BETWEEN DATE '2025-04-07' AND DATE '2025-04-13'"


def to_pandas(df):
    return df.toArrow().to_pandas()


def auc(outcome: pd.Series, probability: pd.Series) -> float:
    positives = outcome.sum()
    negatives = (~outcome).sum()
    return (probability.rank()[outcome].mean() - (positives + 1) / 2) / negatives


def relative_squared_error(outcome: pd.Series, probability: pd.Series) -> float:
    return ((probability - outcome) ** 2).mean() / outcome.var(ddof=0)


def test_churn_model_meets_accuracy_thresholds(spark, sample_dir, large_dir):
    def check(data_dir):
        users = to_pandas(predictions.churn_prediction(spark, data_dir))
        assert auc(users.churned, users.probability) >= 0.83
        assert relative_squared_error(users.churned, users.probability) <= 0.75

    run_concurrently(check, sample_dir, large_dir)


def test_messenger_adoption_model_meets_accuracy_thresholds(spark, large_dir):
    users = to_pandas(predictions.messenger_adoption_model(spark, large_dir))
    assert auc(users.adopted, users.probability) >= 0.73
    assert relative_squared_error(users.adopted, users.probability) < 1


@pytest.mark.parametrize(
    ("plan", "outcome", "eligible"),
    [
        (
            predictions.churn_prediction,
            f"NOT bool_or({NEXT_WEEK_FILTER}) AS churned",
            "bool_or(day BETWEEN DATE '2025-03-24' AND DATE '2025-04-06')",
        ),
        (
            predictions.messenger_adoption_model,
            f"bool_or(service = 'msg' AND {NEXT_WEEK_FILTER}) AS adopted",
            "bool_and(service = 'feed') FILTER (WHERE day < DATE '2025-04-07')",
        ),
    ],
    ids=["churn", "adoption"],
)
def test_scores_eligible_users(
    spark, sample_dir, odd_dir, empty_dir, plan, outcome, eligible
):
    sql = f"WITH {ACTIONS_CTES} SELECT user_id, {outcome} FROM known GROUP BY user_id HAVING {eligible}"

    def check(data_dir):
        scored = plan(spark, data_dir).toArrow()
        assert_same(scored.drop_columns("probability"), run_sql(sql, data_dir))
        assert all(
            0 <= probability <= 1 for (probability,) in rows(scored, "probability")
        )

    run_concurrently(check, sample_dir, odd_dir, empty_dir)


def test_propensity_model_has_no_leakage_and_can_be_reloaded(
    spark, sample_dir, output_dir
):
    actions = defaults.actions(spark, sample_dir)
    full_data_scores = scoring.train_propensity(
        actions, propensity.CHURN, CUTOFF, output_dir
    )
    past_actions = filters.filter_before(actions, CUTOFF)
    scoring.train_propensity(past_actions, propensity.CHURN, CUTOFF, output_dir)
    reloaded_scores = scoring.score_propensity(
        past_actions, propensity.CHURN, CUTOFF, output_dir
    )
    assert_same(reloaded_scores.drop("churned"), full_data_scores.drop("churned"))


def test_load_raises_when_model_is_missing(spark, output_dir):
    with pytest.raises(FileNotFoundError, match="No model"):
        classifier.load(spark, output_dir)


def test_incident_classifier_meets_auc_thresholds(
    spark, sample_dir, large_dir, odd_dir, empty_dir
):
    min_auc = {sample_dir: 0.7, large_dir: 0.85}

    def check(data_dir):
        points = to_pandas(predictions.incident_classifier(spark, data_dir))
        assert len(points) == 2 * 14 * 96 and points.probability.between(0, 1).all()
        if data_dir in min_auc:
            assert auc(points.labelled, points.probability) >= min_auc[data_dir]

    run_concurrently(check, sample_dir, large_dir, odd_dir, empty_dir)


def test_incident_risk_ignores_future_rows_and_labels(spark, sample_dir, output_dir):
    actions = defaults.actions(spark, sample_dir)
    split = defaults.TEST_START
    now = at("04-04 09:30")
    labels = read_incident_labels(spark, defaults.table(sample_dir, "incident_labels"))
    full_data_scores = scoring.train_incident_risk(
        actions, labels, QUARTER_HOUR_GRID, split, output_dir
    )

    past_actions = filters.filter_before(actions, now)
    train_labels = labels.where(F.col("started_at") < utc.timestamp_lit(split))
    scoring.train_incident_risk(
        past_actions, train_labels, QUARTER_HOUR_GRID, split, output_dir
    )
    reloaded_scores = scoring.score_incident_risk(
        past_actions, QUARTER_HOUR_GRID, split, output_dir
    )
    is_past = F.col("ts") < now
    assert_same(
        reloaded_scores.where(is_past), full_data_scores.where(is_past).drop("labelled")
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir, large_dir):
    sql = f"""
        WITH {ACTIONS_CTES}
        SELECT service, date_trunc('hour', time), count(DISTINCT user_id) FROM known GROUP BY ALL"""

    def check(data_dir):
        user_counts = {row[:2]: row[2] for row in rows(run_sql(sql, data_dir))}
        forecasts = to_pandas(predictions.traffic_forecast(spark, data_dir))
        for service, hourly in forecasts.groupby("service"):
            assert hourly.actual.tolist() == [
                user_counts.get((service, h), 0) for h in hourly.hour_start
            ]
            baseline = [
                user_counts.get((service, hour - utc.WEEK), 0)
                for hour in hourly.hour_start
            ]
            forecast_mae = (hourly.actual - hourly.forecast).abs().mean()
            baseline_mae = (hourly.actual - baseline).abs().mean()
            assert len(hourly) == 168 and forecast_mae <= 0.95 * baseline_mae

    run_concurrently(check, sample_dir, large_dir)


def test_forecast_has_no_leakage_and_is_finite(spark, sample_dir, odd_dir, empty_dir):
    def check(data_dir):
        actions = defaults.actions(spark, data_dir)
        with_future = (
            forecast.forecast_hourly_users(actions, CUTOFF).drop("actual").toArrow()
        )
        past_only = forecast.forecast_hourly_users(
            filters.filter_before(actions, CUTOFF), CUTOFF
        ).drop("actual")
        assert_same(past_only, with_future)
        assert all(0 <= value < np.inf for (value,) in rows(with_future, "forecast"))

    run_concurrently(check, sample_dir, odd_dir, empty_dir)


def test_clusters_are_compact_and_centroids_are_saved(spark, sample_dir, output_dir):
    users = to_pandas(predictions.user_clusters(spark, sample_dir, output_dir))
    vectors = np.log1p(users[list(clusters.USAGE_FEATURES)].astype(float))
    centroids = vectors.groupby(users.cluster).mean().to_numpy()
    distances = ((vectors.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == users.cluster).mean() >= 0.98
    assert (
        distances[users.index, users.cluster].mean() <= 0.35 * vectors.var(ddof=0).sum()
    )

    stored = rows(spark.read.parquet(f"{output_dir}/user_clusters"))
    assert stored == [
        (k, (users.cluster == k).sum(), pytest.approx(centroids[k])) for k in range(5)
    ]


def test_few_distinct_usage_profiles_each_get_a_cluster(actions_of):
    def check(num_profiles):
        events = [feed(0, "04-01")] * num_profiles
        for user in range(1, 40 * num_profiles):
            events += [feed(user, "04-01")] * (user if user < num_profiles else 1)
        assignments = set(rows(clusters.assign(actions_of(events)), "views", "cluster"))
        assert sorted(cluster for _, cluster in assignments) == list(
            range(num_profiles)
        )

    run_concurrently(check, 0, 1, 3, 5)


def test_campaign_lift_detects_injected_acquisition_spikes(actions_of):
    events, user_ids = [], iter(range(10**6))

    def add_cohort(day, source, size, num_retained):
        start = at("03-03 10:00") + timedelta(days=day)
        for index, user in zip(range(size), user_ids):
            events.append(feed(user, start, source=source))
            if index < num_retained:
                events.append(message(user, start + timedelta(days=8)))

    for day in range(30):
        holiday_factor = 3 if day == 4 else 1
        add_cohort(day, "ads", 20 * holiday_factor, 10 * holiday_factor)
        add_cohort(day, "organic", 30 * holiday_factor, 20 * holiday_factor)
    for day in (12, 13, 27):
        add_cohort(day, "ads", 100, 15)

    lift_df = campaigns.estimate_campaign_lift(actions_of(events), date(2025, 4, 2))
    columns = (
        "first_day",
        "last_day",
        "new_users",
        "expected_users",
        "lift",
        "extra_lasting_rate",
    )
    assert rows(lift_df, *columns) == [
        (date(2025, 3, 15), date(2025, 3, 16), 240, 40.0, 30.0, 0.15),
        (date(2025, 3, 30), date(2025, 3, 30), 120, 20.0, None, None),
    ]


def test_flags_injected_scripted_and_shared_accounts(actions_of):
    rng, events = random.Random(3), []

    def add_session(user, event_time, gaps):
        for gap in gaps:
            event_time += timedelta(seconds=gap)
            events.append(feed(user, event_time))

    for user_id in range(100):
        for day in range(5):
            start = at("04-01") + timedelta(days=day, hours=rng.uniform(7, 22))
            add_session(
                user_id,
                start,
                [rng.expovariate(1 / 40) for _ in range(rng.randrange(3, 12))],
            )
    for hour in range(48):
        add_session(
            1001,
            at("04-01") + hour * utc.HOUR,
            [rng.expovariate(1 / 90) for _ in range(5)],
        )
    add_session(1002, at("04-02 12:00"), [rng.expovariate(1) for _ in range(200)])
    add_session(1003, at("04-02 12:00"), [100] * 30)
    events += [feed(5, "04-01 03:00")] * 500 + [
        feed(None, "04-01"),
        feed(7, None, arrived="04-01"),
    ]

    actions = actions_of(events)
    scores = automation.score_accounts(actions)
    flagged = rows(scores.where("verdict <> 'ordinary'"), "user_id", "verdict")
    assert flagged == [(1001, "shared"), (1002, "scripted"), (1003, "scripted")]
    assert (
        automation.drop_automated_accounts(actions, scores).count()
        == len(events) - 240 - 200 - 30
    )


def test_unsupervised_models_handle_edge_case_and_empty_logs(spark, odd_dir, empty_dir):
    def check(data_dir):
        users = run_sql(
            f"WITH {ACTIONS_CTES} SELECT DISTINCT user_id FROM known", data_dir
        )
        scores = predictions.automated_account_scores(spark, data_dir).toArrow()
        assert rows(scores, "user_id") == rows(users)
        for scripted, shared in rows(scores, "scripted_score", "shared_score"):
            assert 0 <= scripted <= 1 and 0 <= shared <= 1
        assert rows(predictions.user_clusters(spark, data_dir), "user_id") == rows(
            users
        )
        lift_df = predictions.acquisition_campaign_lift(spark, data_dir)
        assert all(
            actual > expected
            for actual, expected in rows(lift_df, "new_users", "expected_users")
        )

    run_concurrently(check, odd_dir, empty_dir)
