"""Tests that notifiers receive each message once, plus later changes. Message text is synthetic."""

import random
from pathlib import Path

import pytest

from tests.support import at, list_data_files, feed, run_concurrently, rows, write_table
from tests.test_publishing import write_messages
from tidewatch.cli import main
from tidewatch.functions import utc
from tidewatch.jobs import alert_delivery
from tidewatch.sinks import charts, outbox, served
from tidewatch.sinks.editions import Edition
from tidewatch.sinks.notifiers import Notifier
from tidewatch.sinks.versioned import VersionedTable

RUNS = [at("01-16 10:15"), at("01-17 10:15")]


@pytest.fixture
def notifier(spark, output_dir):
    return Notifier(spark, output_dir, "chat")


@pytest.fixture
def publish(spark, output_dir):
    def publish_edition(channel, *texts):
        with Edition.next(spark, output_dir) as edition:
            write_messages(edition, channel, *texts)

    return publish_edition


@pytest.fixture(scope="module")
def stalled_logs(logs_of):
    """Two views per quarter hour. The first run misses a late view, the second a late spike."""
    baseline = [
        feed(1, run - lag * utc.QUARTER_HOUR) for run in RUNS for lag in range(1, 9)
    ] * 2
    late_event = baseline.pop(0)._replace(ingested_at=at("01-16 12:00"))
    return logs_of(
        [*baseline, late_event, *[feed(1, "01-17 10:05", arrived="01-17 12:00")] * 7]
    )


def carry_out(notifier):
    orders = rows(notifier.take(), "action", "channel", "message")
    notifier.confirm()
    return orders


def test_applying_orders_keeps_channels_in_sync_with_outbox(spark, notifier, publish):
    rng = random.Random(4)
    posted = {}
    seen_actions = set()
    for _ in range(5):
        for _ in range(2):
            publish(
                rng.choice(["team", "leads"]), *rng.choices("ab", k=rng.randrange(3))
            )
        orders = rows(notifier.take(), "message_id", "action", "channel", "message")
        for message_id, action, *payload in orders:
            assert (message_id in posted) == (action != "post")
            assert (posted.pop(message_id, None) == payload) == (action == "withdraw")
            posted |= {} if action == "withdraw" else {message_id: payload}
            seen_actions.add(action)
        notifier.confirm()
        expected = rows(outbox.read(spark, notifier.output_dir), "channel", "message")
        assert sorted(map(tuple, posted.values())) == expected
    assert seen_actions == {"post", "edit", "withdraw"}


def test_pending_orders_are_unchanged_until_confirmed(
    spark, notifier, publish, monkeypatch
):
    assert carry_out(notifier) == [] and notifier.charts().isEmpty()
    publish("team", "first")
    pending_orders = rows(notifier.take())
    publish("team", "second")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "merge", lambda *_: 1 / 0)
        notifier.confirm()
    assert rows(notifier.take()) == pending_orders
    notifier.confirm()
    notifier.confirm()
    assert carry_out(notifier) == [("edit", "team", "second")]
    assert carry_out(Notifier(spark, notifier.output_dir, "mail")) == [
        ("post", "team", "second")
    ]


def test_retry_emits_no_orders_and_skips_processed_editions(notifier, publish):
    publish("team", "same")
    carry_out(notifier)
    # Corrupt the processed files so that any attempt to read them fails.
    for file in list_data_files(Path(notifier.output_dir, "published")):
        file.write_text("ruined")
    publish("team", "same")
    publish("leads", "new")
    assert carry_out(notifier) == [("post", "leads", "new")]


def test_late_commit_is_processed_without_overwriting_newer_editions(
    spark, notifier, publish
):
    with Edition.next(spark, notifier.output_dir) as stale_edition:
        with Edition.next(spark, notifier.output_dir) as slow_edition:
            write_messages(stale_edition, "team", "outdated")
            write_messages(slow_edition, "leads", "slow")
            publish("team", "brief")
            publish("team")
            assert carry_out(notifier) == []
    assert carry_out(notifier) == [("post", "leads", "slow")]


def test_notifier_name_rejects_path_traversal(spark, output_dir):
    with pytest.raises(ValueError, match="plain name"):
        Notifier(spark, output_dir, "../chat")


def test_late_data_withdraws_false_alert_and_posts_missed_alert(
    spark, stalled_logs, notifier, tmp_path
):
    job_runs = write_table(
        tmp_path, "job_runs", [("alerts", run, run) for run in RUNS * 2]
    )
    destinations = write_table(tmp_path, "destinations", [("alerts", "on-call", True)])
    output_args = ["--output-dir", notifier.output_dir]
    logs = stalled_logs
    deliver_args = [
        "deliver-alerts",
        "--feed",
        logs.feed,
        "--messages",
        logs.messages,
        *output_args,
    ]
    deliver_args += ["--job-runs", job_runs, "--destinations", destinations]

    for command in (
        deliver_args,
        ["orders", "chat", *output_args, "--save", str(tmp_path / "orders")],
    ):
        assert main(command, spark) == 0
    saved_orders = spark.read.parquet(str(tmp_path / "orders"))
    assert rows(saved_orders, "action", "as_of", "channel") == [
        ("post", RUNS[0], "on-call")
    ]
    for command in (
        ["confirm-orders", "chat", *output_args],
        [*deliver_args, "--recheck-at", "2025-01-18"],
    ):
        assert main(command, spark) == 0

    assert rows(notifier.take(), "action", "as_of") == [
        ("post", RUNS[1]),
        ("withdraw", RUNS[0]),
    ]
    for points in (notifier.charts(), charts.read(spark, notifier.output_dir)):
        value_series = rows(points.where("series = 'value'"), "as_of", "panel", "y")
        assert value_series == [(RUNS[1], "views", y) for y in [2] * 15 + [9]]


def test_redraws_only_messages_whose_panel_changed(spark, output_dir):
    def publish_panels(**panel_values):
        messages = spark.createDataFrame(
            [(name, name) for name in panel_values], ["subject", "message"]
        )
        point_rows = [(name, "value", RUNS[0], y) for name, y in panel_values.items()]
        schema = "panel string, series string, time timestamp, y double"
        points = spark.createDataFrame(point_rows, schema)
        with Edition.next(spark, output_dir) as edition:
            charts.write_run(edition, points, "alerts", RUNS[0], "bands")
            outbox.write_run(edition, messages, "alerts", RUNS[0], "team", outbox.PLAIN)

    chat = Notifier(spark, output_dir, "chat", shows_charts=True)
    mail = Notifier(spark, output_dir, "mail")
    publish_panels(views=1.0, likes=2.0)
    run_concurrently(carry_out, chat, mail)
    publish_panels(likes=None, views=1.0)
    assert rows(chat.take(), "action", "message") == [("redraw", "likes")]
    assert mail.take().isEmpty()


def test_late_data_posts_edits_or_redraws_reports(spark, logs_of, output_dir, tmp_path):
    # Four monthly runs. Late rows affect the day before the run, an earlier day, or no reported day.
    runs = [at(f"0{month}-10 11:00") for month in range(1, 5)]
    on_time_events = [feed(1, day) for day in ("02-09", "03-09", "04-09")]
    late_events = [feed(2, day, arrived="04-20") for day in ("01-09", "02-09", "03-05")]
    logs = logs_of([*on_time_events, *late_events, feed(2, "04-09", arrived="05-01")])
    job_runs = write_table(
        tmp_path, "job_runs", [("feed_report", run, run) for run in runs]
    )
    deliver_args = ["deliver-reports", "--feed", logs.feed, "--messages", logs.messages]
    deliver_args += [
        "--job-runs",
        job_runs,
        "--destinations",
        write_table(tmp_path, "destinations", []),
    ]
    deliver_args += ["--output-dir", output_dir]
    chat = Notifier(spark, output_dir, "chat", shows_charts=True)

    assert main(deliver_args, spark) == 0
    assert [action for action, *_ in carry_out(chat)] == ["post"] * 3
    assert main([*deliver_args, "--recheck-at", "2025-05-01"], spark) == 0
    assert main(["orders", "chat", "--charts", "--output-dir", output_dir], spark) == 0
    assert rows(chat.take(), "as_of", "action") == list(
        zip(runs, ["post", "edit", "redraw"])
    )
    dau_points = rows(chat.charts().where("series = 'dau'"), "x", "y")
    assert dau_points == [
        ("2025-01-09", 1),
        ("2025-02-09", 2),
        ("2025-03-05", 1),
        ("2025-03-09", 1),
    ]


def test_alert_delivery_retry_is_idempotent(
    spark, stalled_logs, output_dir, monkeypatch
):
    def deliver():
        runs = spark.createDataFrame(
            zip(["alerts"], RUNS), "job string, as_of timestamp"
        )
        no_destinations = spark.createDataFrame(
            [], "job string, channel string, enabled boolean"
        )
        return alert_delivery.run(
            spark, stalled_logs, runs, no_destinations, output_dir
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(served, "record", lambda *_: 1 / 0)
        deliver()
    assert rows(deliver(), "channel", "subject") == [("default", "views")]
    files = list_data_files(output_dir)
    assert deliver().count() == 1 and list_data_files(output_dir) == files
