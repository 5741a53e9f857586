"""Scalability tests covering physical plans, data skew and shared storage."""

import random
import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_close, assert_same, rows
from tidewatch import workspace
from tidewatch.operators.joins import (
    broadcast_if_small,
    find_heavy_users,
    skew_join_users,
)
from tidewatch.operators.quantiles import exact_quantiles
from tidewatch.plans import alerting, estimates, reports, retention, usage, users

# Plans that build a single lazily evaluated query over the logs.
LAZY_PLANS = [
    alerting.anomaly_alerts,
    alerting.alert_episodes,
    alerting.gap_filled_alerts,
    alerting.segment_anomaly_alerts,
    alerting.user_activity_anomalies,
    alerting.service_outages,
    usage.service_dau,
    usage.service_new_users,
    usage.rolling_active_users,
    usage.intraday_pacing,
    usage.feed_metrics_by_tenure,
    usage.local_day_metrics,
    usage.source_ctr_test,
    usage.peak_concurrent_users,
    retention.cohort_retention,
    retention.weekly_growth_accounting,
    retention.audience_transitions,
    users.user_profiles,
    users.user_sessions,
    users.message_feed_attribution,
    users.activity_distribution,
    users.top_users_daily,
    users.user_day_sets,
    reports.period_comparison,
    estimates.approx_daily_users,
    estimates.approx_heavy_users,
]


def get_physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.mark.parametrize("plan", LAZY_PLANS)
def test_rows_are_aggregated_before_shuffle(spark, sample_dir, capsys, plan):
    physical_plan = get_physical_plan(plan(spark, sample_dir), capsys)
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|SinglePartition", physical_plan
    )
    for stage in physical_plan.split("Exchange"):
        above_scan, has_scan, _ = stage.partition("FileScan")
        assert not has_scan or "Aggregate" in above_scan


def test_daily_run_pushes_down_time_filters_and_prunes_columns(
    spark, sample_dir, capsys
):
    reports.feed_yesterday(spark, sample_dir).explain("formatted")
    physical_plan = capsys.readouterr().out
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(time.*LessThan\(time", physical_plan
    )
    assert (
        "ReadSchema: struct<user_id:bigint,time:timestamp,action:string>"
        in physical_plan
    )


def test_top_users_scans_each_log_once_and_ranks_before_shuffle(
    spark, sample_dir, capsys
):
    top_users_df = users.top_users_daily(spark, sample_dir)
    top_users_df.collect()
    physical_plan = get_physical_plan(top_users_df, capsys)
    assert physical_plan.count("FileScan") == 2 and re.search(
        "WindowGroupLimit.*Partial", physical_plan
    )


@pytest.mark.parametrize(("share", "heavy_count"), [(0.9, 0), (0.3, 1), (0.001, 40)])
def test_skew_join_matches_inner_join(spark, share, heavy_count):
    user_id = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 50 != 1, F.col("id") % 40
    )
    events = spark.range(3000).withColumn("user_id", user_id)
    user_counts = events.dropna().groupBy("user_id").count()
    heavy_users = find_heavy_users(user_counts, "count", share)
    lookup_df = user_counts.where("user_id < 30")
    assert len(heavy_users) == heavy_count
    assert_same(
        skew_join_users(events, lookup_df, heavy_users),
        events.join(lookup_df, "user_id"),
    )


def test_broadcasts_only_within_row_limit(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for size, is_broadcast in ((10, True), (11, False)):
        joined = session.range(99).join(
            broadcast_if_small(session.range(size), max_rows=10), "id"
        )
        assert ("Broadcast" in get_physical_plan(joined, capsys)) == is_broadcast


@pytest.mark.parametrize("bucket_bits", [0, 6, 40])
def test_exact_quantiles_are_independent_of_bucket_size(spark, bucket_bits):
    rng = random.Random(5)
    groups = {
        "single": [7],
        "pair": [-3, 1000],
        "tied": [5] * 300 + [rng.randrange(-99, 99) for _ in range(200)],
        "spread": [int(rng.lognormvariate(8, 3)) for _ in range(777)],
    }
    values = [
        (name, value) for name, group in groups.items() for value in [*group, None]
    ]
    probabilities = {"least": 0.0, "p50": 0.5, "p99": 0.99, "greatest": 1.0}
    result_df = exact_quantiles(
        spark.createDataFrame(values, ["name", "x"]),
        ["name"],
        "x",
        probabilities,
        bucket_bits,
    )
    quantile_levels = list(probabilities.values())
    expected = [
        (name, *np.quantile(group, quantile_levels)) for name, group in groups.items()
    ]
    assert_close(rows(result_df), expected)


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(**conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session(
        **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.new_run_dir(configured_session, "job").startswith(
        "hdfs:///shared/tidewatch/job-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_cluster_session())
