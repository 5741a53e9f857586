"""Tests that partition counts scale with input size, bounding task size without changing results."""

import re
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support import at, list_data_files, feed, message, rows
from tests.test_scaling import get_physical_plan
from tidewatch.jobs import past_runs
from tidewatch.operators import (
    concurrency,
    report_history,
    schedule,
    segments,
    significance,
    tasks,
)
from tidewatch.operators.feed import local_day_metrics
from tidewatch.sinks.files import Folder
from tidewatch.streaming import sliding_users
from tidewatch.streaming.backfill import backfill

ROWS_PER_TASK = 12


@pytest.fixture
def parts(spark, monkeypatch):
    """Lower the rows-per-task target and return a partition count above the default parallelism."""
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", ROWS_PER_TASK)
    return spark.sparkContext.defaultParallelism + 3


@pytest.fixture
def stored_plans(spark, monkeypatch, capsys):
    """Capture the physical plan of each checkpointed DataFrame."""
    dataframe_cls, plans = type(spark.range(0)), []

    def checkpoint_spy(df, original=dataframe_cls.checkpoint):
        plans.append(get_physical_plan(df, capsys))
        return original(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return plans


def generate_user_events(num_users):
    return [feed(user, "03-03 10:00") for user in range(num_users)]


def get_fixed_partition_counts(plan):
    """Return the partition counts of the plan's explicitly sized repartitions."""
    return {int(count) for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)}


def get_user_partition_counts(*plans):
    """Return the partition counts of all shuffles whose key includes `user_id`."""
    counts = re.findall(r"hashpartitioning\([^)]*user_id[^)]*, (\d+)\)", "".join(plans))
    return {int(count) for count in counts}


def test_cube_explodes_segment_totals_instead_of_user_rows(actions_of, capsys, parts):
    num_users = parts * ROWS_PER_TASK - 2
    other_segment_events = [
        feed(0, "03-03 11:00", os=None),
        message(0, "03-03 12:00", None, None),
    ]
    cube = segments.kpi_cube(
        actions_of(generate_user_events(num_users) + other_segment_events)
    )
    plan = get_physical_plan(cube, capsys)
    assert "user_id" not in plan.partition("Generate")[0]
    assert get_fixed_partition_counts(plan) == {parts}

    user_counts = {
        row[:-1]: row[-1]
        for row in rows(cube, "dims", *segments.SEGMENT_COLUMNS, "users")
    }
    assert (
        user_counts["total", None, None, None]
        == user_counts["source", None, None, "ads"]
        == num_users
    )
    assert (
        user_counts["os", None, None, None]
        == user_counts["service,source", "msg", None, None]
        == 1
    )


def test_backfill_sizes_files_and_state_partitions_by_largest_batch(
    spark, logs_of, output_dir, monkeypatch, parts
):
    def move_spy(folder, source, target, original=Folder.move):
        if target.startswith("inbox/"):
            files = list_data_files(f"{urlparse(folder.uri()).path}/{source}")
            rows_per_file.extend(pq.read_metadata(file).num_rows for file in files)
        return original(folder, source, target)

    num_users = parts * 4
    rows_per_file = []
    conf_before = spark.conf.getAll
    monkeypatch.setattr(Folder, "move", move_spy)
    query = backfill(
        spark,
        sliding_users.start,
        logs_of(generate_user_events(num_users)).by_service(),
        output_dir,
    )
    assert query.recentProgress[-1].stateOperators[0].numShufflePartitions == parts
    assert (max(rows_per_file), sum(rows_per_file)) == (4, num_users)
    assert (
        rows(sliding_users.read(spark, output_dir), "users", "events")
        == [(num_users, num_users)] * 8
    )
    assert spark.conf.getAll == conf_before


def test_hourly_peaks_sum_deltas_across_partitions(actions_of, capsys, parts):
    num_users = parts * ROWS_PER_TASK // 4
    later_messages = [
        message(num_users + user, "03-03 10:05") for user in range(num_users)
    ]
    peaks = concurrency.hourly_peaks(
        actions_of(generate_user_events(num_users) + later_messages)
    )
    assert get_fixed_partition_counts(get_physical_plan(peaks, capsys)) == {parts}
    assert rows(peaks, "scope", "peak_users", "peak_at") == [
        ("app", num_users, at("03-03 10:00")),
        ("feed", num_users, at("03-03 10:00")),
        ("msg", num_users, at("03-03 10:05")),
    ]


def test_change_tests_scale_partitions_with_comparisons_per_day(
    actions_of, capsys, parts
):
    num_users = parts * ROWS_PER_TASK // 4 - 1
    actions = actions_of([*generate_user_events(num_users), feed(0, "03-04 10:00")])
    results_df = significance.run_change_tests(actions, at("03-05").date())
    assert get_fixed_partition_counts(get_physical_plan(results_df, capsys)) == {parts}
    dau = rows(results_df.where("metric = 'dau'"), "value", "earlier", "std_error")
    assert dau == [(1, num_users, pytest.approx((num_users - 1) ** 0.5))]


def test_point_in_time_counts_scale_partitions_with_ingested_rows(
    spark, actions_of, capsys, parts
):
    num_users = parts * ROWS_PER_TASK
    runs = spark.createDataFrame(
        [("app_report", at("03-04 11:00"))], report_history.RUN_KEYS
    )
    counts_df = report_history.point_in_time_counts(
        actions_of(generate_user_events(num_users)), runs
    )
    assert get_fixed_partition_counts(get_physical_plan(counts_df, capsys)) == {parts}
    assert rows(counts_df.where("n > 0"), "panel", "series", "n") == [
        ("acquisition_feed", "ads", num_users),
        *(
            ("figures", name, num_users)
            for name in ("feed_dau", "feed_new", "feed_rows", "views")
        ),
        ("hourly", "feed/iOS", num_users),
        ("retention", "feed", num_users),
    ]


@pytest.mark.parametrize("known_at, late_users", [(None, 0), (at("03-05"), 1)])
def test_past_reports_scale_partitions_of_every_user_shuffle(
    spark, logs_of, stored_plans, parts, known_at, late_users
):
    num_users = parts * ROWS_PER_TASK - 1
    conf_before = spark.conf.getAll
    logs = logs_of(
        [
            *generate_user_events(num_users),
            feed(num_users, "03-03 10:30", arrived="03-04 12:00"),
        ]
    )
    runs = spark.createDataFrame(
        [("app_report", at("03-04 11:00"))], report_history.RUN_KEYS
    )
    points = past_runs.build_reports(spark, logs, runs, known_at=known_at).points
    assert get_user_partition_counts(*stored_plans) == {parts}
    assert rows(points.where("panel = 'hourly'"), "x", "y") == [
        ("10", num_users + late_users)
    ]
    assert spark.conf.getAll == conf_before


def test_past_reports_preaggregate_daily_rows_arriving_between_runs(
    spark, actions_of, monkeypatch
):
    def materialize_spy(df, original=report_history.materialize):
        materialized_dfs.append(original(df))
        return materialized_dfs[-1]

    materialized_dfs = []
    run_times = [at("03-03 00:00"), at("03-04 11:00"), at("03-04 15:30")]
    monkeypatch.setattr(report_history, "materialize", materialize_spy)
    late_events = [
        feed(1, "03-03 10:00", arrived=f"03-04 {hour:02}:00") for hour in range(24)
    ]
    runs = spark.createDataFrame(
        [("feed_report", time) for time in run_times], report_history.RUN_KEYS
    )
    metrics = report_history.feed_metrics_by_run(
        report_history.point_in_time_counts(actions_of(late_events), runs)
    )
    assert rows(metrics, "as_of", "dau", "views") == [
        (run_times[1], 1, 11),
        (run_times[2], 1, 16),
    ]
    assert [df.count() for df in materialized_dfs if "user_id" in df.columns] == [3]


def test_digests_scale_partitions_of_user_shuffle(
    spark, actions_of, stored_plans, capsys, parts
):
    num_users = parts * ROWS_PER_TASK - 2
    actions = actions_of(
        [
            *generate_user_events(num_users),
            message(0, "03-03 12:00"),
            message(num_users, "03-03 12:00"),
        ]
    )
    scopes = [(scope, at("03-04 11:00")) for scope in ("app", "feed")]
    metrics = schedule.with_report_figures(
        actions, spark.createDataFrame(scopes, ["scope", "as_of"])
    )
    assert get_user_partition_counts(
        *stored_plans, get_physical_plan(metrics, capsys)
    ) == {parts}
    assert rows(metrics, "scope", "dau") == [
        ("app", num_users + 1),
        ("feed", num_users),
    ]


def test_local_day_metrics_scale_partitions_with_time_zones(actions_of, capsys, parts):
    num_users = parts * ROWS_PER_TASK // 2
    metrics = local_day_metrics(
        actions_of(generate_user_events(num_users)), ["UTC", "Pacific/Kiritimati"]
    )
    assert get_fixed_partition_counts(get_physical_plan(metrics, capsys)) == {parts}
    assert rows(metrics, "zone", "local_day", "dau") == [
        ("Pacific/Kiritimati", at("03-04").date(), num_users),
        ("UTC", at("03-03").date(), num_users),
    ]
