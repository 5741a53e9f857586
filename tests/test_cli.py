"""Test that the CLI dispatches to each job with the correct arguments."""

from pathlib import Path

import pytest

from tests.support import at, feed, message, rows, write_table
from tidewatch.cli import main
from tidewatch.sinks import outbox
from tidewatch.streaming import daily_audience


@pytest.fixture(scope="module")
def both_logs(logs_of):
    logs = logs_of([feed(1, "03-03"), feed(2, "03-03", "like"), message(1, "03-03")])
    return ["--feed", logs.feed, "--messages", logs.messages]


def test_reports_are_sent_to_given_channel(spark, both_logs, output_dir):
    run_args = [
        "--output-dir",
        output_dir,
        "--as-of",
        "2025-03-04T11:00",
        "--channel",
        "team",
    ]
    assert main(["feed-report", *both_logs[:2], *run_args], spark) == 0
    assert main(["app-report", *both_logs, *run_args], spark) == 0
    assert (
        main(
            ["alerts", *both_logs, *run_args, "--metrics", "ctr", "--history", "4"],
            spark,
        )
        == 0
    )
    assert rows(outbox.read(spark, output_dir), "job", "as_of", "channel") == [
        (job, at("03-04 11:00"), "team") for job in ("app_report", "feed_report")
    ]


def test_stream_processes_available_data_and_terminates(spark, both_logs, output_dir):
    stream_args = ["--max-bytes-per-trigger", "1", "--state-partitions", "3"]
    main(
        [
            "stream",
            "daily_audience",
            *both_logs,
            "--output-dir",
            output_dir,
            *stream_args,
        ],
        spark,
    )
    assert rows(daily_audience.read(spark, output_dir), "both_dau", "app_dau") == [
        (1, 2)
    ]
    assert len(list(Path(output_dir).glob("checkpoints/*/state/0/[0-9]*"))) == 3


def test_missing_inputs_fail_with_error_message(spark, both_logs, output_dir, capsys):
    run_args = [*both_logs, "--output-dir", output_dir]
    assert main(["app-report", *run_args, "--use-rollup"], spark) == 1
    assert "no user_days table" in capsys.readouterr().err
    assert main(["alerts", *run_args, "--tuned-for", "feed"], spark) == 1
    assert "detector_settings" in capsys.readouterr().err


def test_sql_binds_named_parameters(spark, both_logs, output_dir):
    query = "SELECT user_id FROM {log} WHERE action = :kind"
    main(
        ["sql", query, *both_logs, "--bind", "kind", "like", "--save", output_dir],
        spark,
    )
    assert rows(spark.read.parquet(output_dir)) == [(2,)]


def test_plans_are_listed_and_reject_unsupported_arguments(spark, sample_dir, capsys):
    assert main(["plans"]) == 0
    assert "cohort_retention" in capsys.readouterr().out
    assert (
        main(["plan", "feed_yesterday", sample_dir, "--as-of", "2025-03-10"], spark)
        == 0
    )
    assert "2025-03-09" in capsys.readouterr().out
    assert main(["plan", "service_dau", sample_dir, "--end", "2025-03-10"], spark) == 1
    assert "service_dau does not take end" in capsys.readouterr().err


def test_scheduled_reports_are_delivered_and_read_back(
    spark, both_logs, tmp_path, capsys
):
    job_runs_path = write_table(
        tmp_path, "job_runs", [("feed_report", at("03-04 11:00"))]
    )
    destinations_path = write_table(
        tmp_path, "destinations", [("feed_report", "editors", True)]
    )
    output_args = ["--output-dir", str(tmp_path / "output")]
    schedule_args = ["--job-runs", job_runs_path, "--destinations", destinations_path]
    assert (
        main(["deliver-reports", *both_logs, *output_args, *schedule_args], spark) == 0
    )
    assert "editors" in capsys.readouterr().out
    assert main(["charts", *output_args, "--product", "report_delivery"], spark) == 0
    assert "likes_views" in capsys.readouterr().out
    assert main(["outbox", *output_args, "--job", "app_report"], spark) == 0
    assert "editors" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["clocked_alerts"], "needs a clock"),
        (["live_alerts", "--wall-clock"], "add --every"),
        (["new_users", "--wall-clock", "--every", "1"], "does not go by a clock"),
    ],
)
def test_stream_rejects_invalid_clock_options(
    spark, both_logs, output_dir, capsys, arguments, complaint
):
    assert (
        main(["stream", *arguments, *both_logs, "--output-dir", output_dir], spark) == 1
    )
    assert complaint in capsys.readouterr().err
