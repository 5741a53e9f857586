"""End-to-end tests for the report and alert jobs, from fixture logs to outbox and chart tables."""

from datetime import date, timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import generate_edge_case_events
from tests.support import assert_same, at, list_data_files, feed, message, rows
from tidewatch.jobs import (
    alerts,
    app_report,
    feed_report,
    report_archive,
    rollups,
    scheduled,
)
from tidewatch.sinks import charts, outbox, served

AS_OF = at("01-16 21:15")
EVENTS = [
    feed(1, "01-02 09:00"),
    feed(2, "01-02 10:00", source="organic", os="Android"),
    feed(1, "01-03 09:00"),
    feed(3, "01-08 12:00", source="organic"),
    feed(4, "01-09 00:00", os="Android"),
    feed(5, "01-09 08:00"),
    feed(4, "01-10 08:00", "like", os="Android"),
    feed(1, "01-15 10:00"),
    feed(1, "01-15 10:14:59", "like"),
    feed(6, "01-15 10:15", os="Android"),
    feed(4, "01-15 23:59:59", source="organic", os="Android", arrived="01-16 11:00"),
    feed(7, "01-16 00:00", source="organic"),
    feed(7, "01-16 21:15", source="organic"),
    message(2, "01-14 09:00", source="organic", os="Android"),
    message(1, "01-15 10:05"),
    message(6, "01-15 10:20", os="Android"),
    message(6, "01-15 10:21", os="Android"),
    message(8, "01-15 12:00", source="organic"),
]


@pytest.fixture(scope="module")
def logs(logs_of):
    return logs_of(EVENTS)


def read_stored_chart(spark, output_dir, job):
    return charts.read(spark, output_dir, job.JOB).drop("product", "edition")


def test_feed_report_publishes_once_per_run(spark, logs, output_dir):
    feed_report.run(spark, at("01-11 11:00"), logs.feed, output_dir)
    for _ in range(2):
        week_df = feed_report.run(spark, AS_OF, logs.feed, output_dir, channel="team")

    assert rows(week_df, "date", "dau", "views", "likes", "ctr") == [
        (date(2025, 1, 9), 2, 2, 0, 0.0),
        (date(2025, 1, 10), 1, 0, 1, None),
        (date(2025, 1, 15), 3, 3, 1, 1 / 3),
    ]
    published_df = outbox.read(spark, output_dir)
    earlier, latest = rows(published_df, "as_of", "channel", "text_format", "message")
    assert (
        earlier[:3] == (at("01-11 11:00"), "default", "markdown")
        and "`n/a`" in earlier[3]
    )
    assert latest[:3] == (AS_OF, "team", "markdown")
    assert latest[3].splitlines()[1:] == [
        "DAU: `3`",
        "Views: `3`",
        "Likes: `1`",
        "CTR: `0.33`",
    ]
    points_df = read_stored_chart(spark, output_dir, feed_report)
    assert rows(points_df.groupBy("chart").count()) == [
        ("2025-01-10", 12),
        ("2025-01-15", 12),
    ]


def test_feed_report_skips_publishing_when_previous_day_is_empty(
    spark, logs, output_dir
):
    week_df = feed_report.run(spark, at("01-12 11:00"), logs.feed, output_dir)
    assert rows(week_df, "message") == [(None,)] * 3
    assert not Path(output_dir).exists()


def test_app_report_retry_completes_failed_publish(
    spark, logs, output_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(outbox, "write", lambda *_: 1 / 0)
        app_report.run(spark, AS_OF, logs, output_dir)
    metrics_df = app_report.run(spark, AS_OF, logs, output_dir, channel="leads")

    # User 1 is an existing feed user but new to the messenger, so the app report counts them as new.
    assert rows(metrics_df) == [
        ("activity", "app", 8.0, None, None),
        ("avg_activity", "both", 2.0, 1.0, 1.0),
        ("avg_activity", "feed", 1.33, None, 1.0),
        ("avg_activity", "msg", 1.33, 1.0, None),
        ("dau", "app", 4.0, None, None),
        ("dau", "both", 2.0, 0.0, 0.0),
        ("dau", "feed", 3.0, 0.0, 1.0),
        ("dau", "msg", 3.0, 1.0, 0.0),
        ("new_users", "app", 3.0, None, None),
        ("new_users", "both", 1.0, 0.0, 0.0),
        ("new_users", "feed", 1.0, 0.0, 1.0),
        ("new_users", "msg", 3.0, 1.0, 0.0),
    ]
    [(*metadata, text)] = rows(
        outbox.read(spark, output_dir), "channel", "text_format", "message"
    )
    lines = text.splitlines()
    assert metadata == ["leads", "plain"] and len(lines) == 13
    assert (
        "15-01-2025" in lines[0]
        and lines[10] == "Events per user, feed: 1.33 (n/a, 1.0)"
    )

    points_df = read_stored_chart(spark, output_dir, app_report)
    retention_curve = rows(points_df.where("series = 'feed/current'"), "x", "y")
    assert [rate for _, rate in retention_curve] == [1.0, 0.5, 0.0, 0.0, 0.0, 0.0, 0.5]
    assert rows(points_df.where("panel = 'acquisition_feed'"), "x", "series", "y") == [
        ("week_ago", "ads", 0.0),
        ("week_ago", "organic", 1.0),
        ("yesterday", "ads", 1.0),
        ("yesterday", "organic", 1.0),
    ]


def test_app_report_reads_history_from_rollup(spark, logs_of, actions_of, output_dir):
    old_events = [message(6, "01-01 23:59:59"), feed(4, "01-01", source="organic")]
    user_days = rollups.USER_DAYS.catch_up(
        actions_of(old_events + EVENTS[:2]), output_dir
    )
    full_dir = f"{output_dir}/whole"
    truncated_dir = f"{output_dir}/short"
    assert_same(
        app_report.run(
            spark, AS_OF, logs_of(EVENTS), truncated_dir, user_days=user_days
        ),
        app_report.run(spark, AS_OF, logs_of(old_events + EVENTS), full_dir),
    )
    assert_same(
        read_stored_chart(spark, truncated_dir, app_report),
        read_stored_chart(spark, full_dir, app_report),
    )


def test_stale_rollup_does_not_change_metrics(spark, logs_of, actions_of, output_dir):
    rolled_up_event = message(6, "01-01 08:00")
    missed_event = message(8, "01-01 09:00")
    user_days = rollups.USER_DAYS.catch_up(actions_of([rolled_up_event]), output_dir)
    watermark = rollups.get_high_watermark(rollups.USER_DAYS.table(spark, output_dir))
    logs = logs_of([rolled_up_event, missed_event, *EVENTS])
    metrics_df = app_report.run(
        spark, AS_OF, logs, output_dir, "team", user_days, watermark
    )
    assert_same(metrics_df, app_report.run(spark, AS_OF, logs, output_dir))
    assert rows(
        metrics_df.where("metric = 'new_users' AND scope = 'msg'"), "yesterday"
    ) == [(1,)]


def test_chart_series_are_stored_in_chronological_order(spark, logs_of, output_dir):
    times = "01-15 10:00", "01-15 02:00", "01-14", "01-08"
    app_report.run(spark, AS_OF, logs_of(map(feed, range(4), times)), output_dir)
    [charts_path] = Path(output_dir).rglob("content=charts")
    x_by_series = pq.read_table(charts_path).to_pandas().groupby("series").x
    assert x_by_series.get_group("feed/iOS").tolist() == ["2", "10"]
    assert x_by_series.get_group("ads").tolist() == [
        "week_ago",
        "day_before",
        "yesterday",
    ]


def test_archive_matches_live_report_output(spark, logs_of, output_dir):
    as_of, events = at("03-29 11:00"), generate_edge_case_events()
    # Users who appear new in either cohort or yesterday, but have an older event that
    # arrives late, either before or after the run.
    cases = product(("03-15", "03-22", "03-28"), ("03-29", "03-30"))
    for user_id, (day, arrival_day) in enumerate(cases, 100):
        late_event = feed(user_id, "03-14", arrived=arrival_day)
        events += [
            late_event,
            feed(user_id, day),
            feed(user_id, "03-28"),
            message(user_id, day),
        ]
    runs = [("feed_report", as_of), ("app_report", as_of), ("feed_report", at("01-01"))]
    job_runs_df = spark.createDataFrame(runs, "job string, as_of timestamp")
    report_archive.run(spark, logs_of(events), job_runs_df, output_dir)
    files = list_data_files(output_dir)
    report_archive.run(spark, logs_of(events), job_runs_df, output_dir)
    assert list_data_files(output_dir) == files

    ingested_logs = logs_of(e for e in events if e.ingested_at < as_of)
    live_dir = f"{output_dir}/live"
    feed_report.run(spark, as_of, ingested_logs.feed, live_dir)
    app_report.run(spark, as_of, ingested_logs, live_dir)
    paths = output_dir, live_dir
    assert_same(
        *(outbox.read(spark, path).drop("product", "edition") for path in paths)
    )
    for job in (feed_report, app_report):
        archived_df, published_df = (
            read_stored_chart(spark, path, job).drop("chart") for path in paths
        )
        assert not archived_df.isEmpty()
        assert_same(archived_df, published_df)


@pytest.fixture(scope="module")
def flooded_logs(logs_of):
    """Return logs with one view per 15-minute bucket from 08:00, nine at 10:00, and none after."""
    baseline_events = [
        feed(1, at("01-16 08:00") + timedelta(minutes=15 * i)) for i in range(8)
    ]
    return logs_of(baseline_events + [feed(1, "01-16 10:14:59.999")] * 9)


def test_alert_is_published_once_for_anomalous_metric_only(
    spark, flooded_logs, output_dir
):
    for _ in range(2):
        results_df = alerts.run(
            spark, at("01-16 10:15"), flooded_logs, output_dir, "on-call"
        )
    assert results_df.count() == 6
    assert rows(results_df.where("alert"), "metric", "value", "direction") == [
        ("views", 9.0, "peak")
    ]
    assert rows(outbox.read(spark, output_dir), "subject", "channel") == [
        ("views", "on-call")
    ]
    point_counts_df = (
        read_stored_chart(spark, output_dir, alerts).groupBy("panel", "series").count()
    )
    assert rows(point_counts_df) == [
        ("views", series, 9) for series in ("high", "low", "value")
    ]


def test_rerun_with_different_settings_overwrites_alert(
    spark, flooded_logs, output_dir
):
    alerts.run(spark, at("01-16 10:15"), flooded_logs, output_dir)
    results_df = alerts.run(
        spark,
        at("01-16 10:15"),
        flooded_logs,
        output_dir,
        metrics=["views"],
        history=12,
    )
    assert rows(results_df, "metric", "high", "alert") == [("views", None, False)]
    assert outbox.read(spark, output_dir).isEmpty()
    assert read_stored_chart(spark, output_dir, alerts).isEmpty()


def test_incomplete_bucket_is_not_evaluated(spark, flooded_logs, output_dir):
    results_df = alerts.run(spark, at("01-16 10:14:59.9999"), flooded_logs, output_dir)
    assert set(rows(results_df, "ts", "alert")) == {(at("01-16 09:45"), False)}


def test_fill_gaps_alerts_on_empty_bucket(spark, flooded_logs, output_dir):
    results_df = alerts.run(
        spark, at("01-16 10:30"), flooded_logs, output_dir, fill_gaps=True
    )
    assert rows(results_df.where("alert"), "metric", "value") == [
        ("feed_users", 0.0),
        ("views", 0.0),
    ]


def test_rejects_unknown_metrics(spark, logs, output_dir):
    with pytest.raises(ValueError, match="shares"):
        alerts.run(spark, AS_OF, logs, output_dir, metrics=["views", "shares"])


def test_scheduled_reports_process_pending_runs_and_overwrite_only_their_own_output(
    spark, actions_of, output_dir
):
    def publish_and_collect(events, *runs, rerun=False):
        job_runs_df = spark.createDataFrame(runs, "job string, as_of timestamp")
        digests_df = scheduled.publish_digests(
            actions_of(events), job_runs_df, channels_df, output_dir, rerun
        )
        return rows(digests_df, "job", "channel", "dau")

    channels_df = spark.createDataFrame(
        [("feed_report", "team", True)], ["job", "channel", "enabled"]
    )
    feed_run = ("feed_report", at("01-16 11:00"))
    app_run = ("app_report", AS_OF)
    assert publish_and_collect(EVENTS, feed_run, feed_run) == [
        ("feed_report", "team", 2)
    ]
    feed_files = list_data_files(output_dir)

    expected = [("app_report", "default", 4), ("feed_report", "team", 2)]
    assert publish_and_collect(EVENTS, feed_run, app_run) == expected
    assert publish_and_collect(EVENTS[:-1], app_run, rerun=True) == [
        ("app_report", "default", 3)
    ]
    assert (
        feed_files < list_data_files(output_dir)
        and outbox.read(spark, output_dir).count() == 2
    )


def test_alert_history_deduplicates_replayed_alerts(spark, actions_of, output_dir):
    baseline_events = [
        feed(1, at("01-16 08:00") + timedelta(minutes=15 * i)) for i in range(9)
    ]
    actions_df = actions_of(
        baseline_events + [feed(1, "01-16 10:01", arrived="01-16 10:20")] * 8
    )
    for times in (["10:20", "10:21", "10:21"], ["10:21", "11:15"]):
        attempts = [("alerts", at(f"01-16 {time}")) for time in times]
        job_runs_df = spark.createDataFrame(attempts, ["job", "as_of"])
        history_df = scheduled.replay_alerts(actions_df, job_runs_df, output_dir)
    assert rows(history_df, "as_of", "ts", "value") == [
        (at("01-16 10:21"), at("01-16 10:00"), 9.0),
        (at("01-16 11:15"), at("01-16 10:00"), 9.0),
    ]
