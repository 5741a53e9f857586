"""Tests that products share the outbox and chart table, and publish to both atomically."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same,
    at,
    list_data_files,
    feed,
    run_concurrently,
    message,
    rows,
)
from tests.test_report_jobs import AS_OF, EVENTS
from tidewatch.jobs import (
    app_report,
    feed_report,
    report_archive,
    report_delivery,
    scheduled,
)
from tidewatch.sinks import charts, outbox, served
from tidewatch.sinks.editions import Edition
from tidewatch.sinks.files import Folder
from tidewatch.sources.logs import LogPaths, read_actions

RUNS = [
    ("feed_report", AS_OF),
    ("app_report", AS_OF),
    ("feed_report", at("01-12 11:00")),
]


@pytest.fixture(scope="module")
def job_runs(spark):
    return spark.createDataFrame(RUNS * 2, "job string, as_of timestamp")


def create_destinations_df(spark, *channels):
    enabled_rows = [("feed_report", channel, True) for channel in channels]
    return spark.createDataFrame(
        enabled_rows, "job string, channel string, enabled boolean"
    )


def write_messages(edition, channel, *texts):
    messages = edition.spark.sql(
        "SELECT explode(:texts) AS message", {"texts": ["", *texts]}
    )
    outbox.write_run(
        edition, messages.where("message != ''"), "job", AS_OF, channel, outbox.PLAIN
    )


def test_edition_overwrites_only_matching_product_and_channel(spark, output_dir):
    for product, channel, *texts in (
        ("digest", "team", "first", "second"),
        ("digest", "leads", "kept"),
        ("digest", "gone", "withdrawn"),
        ("archive", "team", "archived"),
        ("digest", "team", "third"),
        ("digest", "gone"),
    ):
        with Edition.next(spark, output_dir, product) as edition:
            write_messages(edition, channel, *texts)
    assert rows(outbox.read(spark, output_dir), "product", "channel", "message") == [
        ("archive", "team", "archived"),
        ("digest", "leads", "kept"),
        ("digest", "team", "third"),
    ]
    assert outbox.read(spark, output_dir, product="archive").count() == 1
    assert outbox.read(spark, output_dir, product="other").count() == 0


def test_concurrent_editions_both_commit_and_uncommitted_writes_are_hidden(
    spark, output_dir
):
    with Edition.next(spark, output_dir) as first, Edition.next(
        spark, output_dir
    ) as second:
        write_messages(first, "team", "one")
        write_messages(second, "leads", "other")
        assert outbox.read(spark, output_dir).isEmpty()
    assert rows(outbox.read(spark, output_dir), "message") == [("one",), ("other",)]


def test_digest_and_archive_share_output_dir_in_either_order(
    spark, logs_of, job_runs, tmp_path
):
    logs = logs_of(EVENTS)

    def digest(folder):
        actions = read_actions(spark, logs, arrivals=True)
        return scheduled.publish_digests(
            actions, job_runs, create_destinations_df(spark, "team", ""), folder
        )

    def archive(folder):
        report_archive.run(spark, logs, job_runs, folder)

    def check(publishers):
        folder = str(tmp_path / publishers[0].__name__)
        for publish in publishers:
            publish(folder)
        assert rows(outbox.read(spark, folder), "product", "job", "channel") == [
            ("report_archive", "app_report", "default"),
            ("report_archive", "feed_report", "default"),
            ("report_digests", "app_report", "default"),
            ("report_digests", "feed_report", "default"),
            ("report_digests", "feed_report", "team"),
        ]
        assert rows(digest(folder), "dau") == [(3,), (3,), (4,)]
        assert set(rows(charts.read(spark, folder), "job", "as_of")) == set(RUNS)

    run_concurrently(check, (digest, archive), (archive, digest))


def test_message_keeps_chart_from_its_own_edition(spark, logs_of, output_dir):
    feed_report.run(spark, AS_OF, logs_of(EVENTS).feed, output_dir, "team")
    feed_report.run(
        spark, AS_OF, logs_of([*EVENTS, feed(9, "01-15")]).feed, output_dir, "leads"
    )
    yesterday_filter = "series = 'dau' AND x = '2025-01-15'"
    message_points = charts.read_points_for_messages(
        outbox.read(spark, output_dir), output_dir
    )
    assert rows(message_points.where(yesterday_filter), "channel", "y") == [
        ("leads", 4),
        ("team", 3),
    ]
    assert rows(charts.read(spark, output_dir).where(yesterday_filter), "y") == [(4,)]


def test_report_delivery_is_atomic_and_idempotent(
    spark, logs_of, job_runs, output_dir, monkeypatch
):
    def deliver(events, *channels, again=False):
        destinations = create_destinations_df(spark, *channels)
        report_delivery.run(
            spark, logs_of(events), job_runs, destinations, output_dir, again=again
        )

    def deliver_with_failure(target, attr_name, *args, **kwargs):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(target, attr_name, lambda *_: 1 / 0)
            deliver(*args, **kwargs)

    def read_delivered_dau():
        messages = outbox.read(spark, output_dir, "feed_report")
        points = report_delivery.read_delivered_points(messages, output_dir).where(
            "series = 'dau'"
        )
        reported_dau = rows(messages.select("channel", F.col("figures")["dau"]))
        assert reported_dau == rows(
            points.where(F.col("x") == at("01-15")), "channel", "y"
        )
        return reported_dau

    updated_events = [*EVENTS, feed(9, "01-15"), feed(10, "01-15", arrived=AS_OF)]
    deliver_with_failure(served, "record", EVENTS, "team", "leads")
    assert read_delivered_dau() == [("leads", 3), ("team", 3)]
    files = list_data_files(output_dir)
    deliver_with_failure(Folder, "move", updated_events, "team", again=True)
    assert read_delivered_dau() == [("leads", 3), ("team", 3)]
    deliver(updated_events, "team")
    assert read_delivered_dau() == [("team", 4)] and files < list_data_files(output_dir)

    files = list_data_files(output_dir)
    deliver(EVENTS, "team")
    assert list_data_files(output_dir) == files
    stored = charts.read(spark, output_dir)
    assert set(rows(stored, "job", "as_of")) == set(RUNS[:2])
    assert rows(stored.where("series = 'feed/current'").groupBy("y").count())[0] == (
        0,
        4,
    )


def test_approximate_counts_propagate_to_all_messages_and_charts(
    spark, logs_of, output_dir
):
    num_users = 150_000
    times = [at("01-09 10:00"), at("01-15 10:00")]
    feed_df = spark.range(num_users).select(
        F.col("id").alias("user_id"), F.explode(F.lit(times)).alias("time")
    )
    feed_df = feed_df.withColumns(
        outbox.literal_columns(action="view", source="ads", os="iOS")
    )
    feed_df = feed_df.where((F.col("time") == times[0]) | (F.col("user_id") % 10 > 0))
    messages = logs_of([message(1, "01-15 09:00")]).messages
    logs = LogPaths(feed_df.withColumn("ingested_at", F.col("time")), messages)
    runs = spark.createDataFrame(RUNS[:2], "job string, as_of timestamp")

    metrics_df = report_archive.run(spark, logs, runs, output_dir, approx=True)
    app_report.run(spark, AS_OF, logs, output_dir, approx=True)
    yesterday_df = metrics_df.where("scope = 'feed' AND day = '2025-01-15'")
    [(approx_dau,)] = set(rows(yesterday_df.where("metric = 'dau'"), "value"))
    assert 0 < abs(approx_dau / (0.9 * num_users) - 1) < 0.02
    assert rows(yesterday_df.where("metric = 'views'"), "value") == [(0.9 * num_users,)]
    texts = rows(outbox.read(spark, output_dir), "message")
    assert [f"{approx_dau:.0f}" in text for (text,) in texts] == [True] * 3

    archived_points, single_run_points = (
        charts.read(spark, output_dir, "app_report", product).drop(
            "product", "edition", "chart"
        )
        for product in (report_archive.NAME, "single_runs")
    )
    assert_same(archived_points, single_run_points)
    assert rows(archived_points.where("panel = 'hourly'"), "y") == [(1,), (approx_dau,)]
    [(retention_rate,)] = rows(
        archived_points.where("panel = 'retention' AND x = '15-01'"), "y"
    )
    assert 0 < abs(retention_rate - 0.9) < 0.02
