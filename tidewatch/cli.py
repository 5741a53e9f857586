"""Product metrics, daily reports and anomaly alerts over feed and messenger logs."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidewatch.functions.events import SERVICES
from tidewatch.jobs import (
    alert_delivery,
    alerts,
    app_report,
    feed_report,
    ingest,
    report_archive,
    report_delivery,
    rollups,
    source_history,
    tuning,
)
from tidewatch.jobs.upkeep import ActionsTable
from tidewatch.operators.audience import daily_history
from tidewatch.operators.detector import DEFAULT_DETECTOR
from tidewatch.operators.intraday import METRICS
from tidewatch.plans.catalog import all_plans
from tidewatch.session import build_session
from tidewatch.sinks import charts, outbox
from tidewatch.sinks.notifiers import Notifier
from tidewatch.sinks.outbox import DEFAULT_CHANNEL
from tidewatch.sources import exports
from tidewatch.sources.database import DEFAULT_SLICES, Connection
from tidewatch.sources.logs import (
    LogPaths,
    Segment,
    query_log,
    read_actions,
    read_daily_counts,
)
from tidewatch.sources.settings import read_destinations, read_job_runs
from tidewatch.streaming import clocks, closed_quarters
from tidewatch.streaming.arrivals import Arrivals
from tidewatch.streaming.batches import starting_with, get_state_conf
from tidewatch.streaming.catalog import CLOCKED_STREAMS, STREAMS

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

# Plan arguments that can be set on the command line, mapped to their parsers.
PLAN_ARGUMENTS = {
    "as_of": datetime.fromisoformat,
    "start": date.fromisoformat,
    "test_from": date.fromisoformat,
    "cutoff": date.fromisoformat,
    "end": date.fromisoformat,
    "output_dir": str,
    "where": str,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, plan in all_plans().items():
            print(f"{name:29}{inspect.getdoc(plan)}")
        return 0
    try:
        result = options.command(spark or build_session(options.master), options)
    except (ValueError, AnalysisException) as error:
        print(f"tidewatch: {error}", file=sys.stderr)
        return 1
    if result is not None and options.save is not None:
        result.write.parquet(options.save)
    elif result is not None:
        result.show(options.show, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidewatch", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    common_args = {
        "--feed": {"required": True, "help": "the feed log: a path or a catalog table"},
        "--messages": {
            "required": True,
            "help": "the message log: a path or a catalog table",
        },
        "--output-dir": {"required": True, "help": "the folder for the job's tables"},
        "--channel": {
            "default": DEFAULT_CHANNEL,
            "help": "where the messages should go",
        },
        "--approx": {"action": "store_true", "help": "estimate the active users"},
        "--where": {
            "action": "append",
            "default": [],
            "metavar": "CONDITION",
            "help": "count only the actions that meet this SQL condition",
        },
        "--recheck-at": {
            "type": datetime.fromisoformat,
            "help": "redo past runs with the rows until then",
        },
        "--job-runs": {"required": True, "help": "the scheduler's log"},
        "--destinations": {
            "required": True,
            "help": "the table of each job's channels",
        },
        "notifier": {"help": "the name under which a poster's progress is kept"},
        "--as-of": {
            "type": datetime.fromisoformat,
            "default": datetime.now(timezone.utc),
            "help": "the moment that the run stands for, in UTC; a retry must repeat it",
        },
    }

    def add_command(
        name: str, command: Command, *flags: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in flags:
            subparser.add_argument(flag, **common_args[flag])
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        subparser.add_argument(
            "--save", help="write the whole result to this new folder instead"
        )
        return subparser

    log_flags = ("--feed", "--messages")
    publish_flags = ("--output-dir", "--as-of", "--channel", "--where")
    add_command("feed-report", _feed_report, "--feed", *publish_flags, "--approx")
    app_parser = add_command(
        "app-report", _app_report, *log_flags, *publish_flags, "--approx"
    )
    app_parser.add_argument(
        "--use-rollup", action="store_true", help="take old days from user_days"
    )

    report_flags = *log_flags, "--job-runs", "--output-dir", "--approx"
    add_command("archive-reports", _archive_reports, *report_flags, "--channel")
    deliver_parser = add_command(
        "deliver-reports",
        _deliver_reports,
        *report_flags,
        "--destinations",
        "--recheck-at",
    )
    deliver_parser.add_argument(
        "--again", action="store_true", help="also serve runs that were served"
    )
    delivery_flags = "--job-runs", "--destinations", "--output-dir"
    add_command(
        "deliver-alerts", _deliver_alerts, *log_flags, *delivery_flags, "--recheck-at"
    )
    orders_parser = add_command("orders", _orders, "notifier", "--output-dir")
    orders_parser.add_argument(
        "--charts", action="store_true", help="also redraw charts that changed"
    )
    add_command("confirm-orders", _confirm_orders, "notifier", "--output-dir")
    for read_parser in (
        add_command("outbox", _outbox, "--output-dir"),
        add_command("charts", _charts, "--output-dir"),
    ):
        read_parser.add_argument("--job")
        read_parser.add_argument("--product")

    alerts_parser = add_command("alerts", _alerts, *log_flags, *publish_flags)
    alerts_parser.add_argument("--metrics", nargs="+", choices=METRICS, default=METRICS)
    alerts_parser.add_argument(
        "--iqr-factor", type=float, default=DEFAULT_DETECTOR.iqr_factor
    )
    alerts_parser.add_argument("--history", type=int, default=DEFAULT_DETECTOR.history)
    alerts_parser.add_argument(
        "--tuned-for", choices=SERVICES, help="use the stored tuning instead"
    )
    alerts_parser.add_argument(
        "--fill-gaps", action="store_true", help="count silence as zeros"
    )

    stream_parser = add_command(
        "stream", _stream, *log_flags, "--output-dir", "--channel"
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", type=float, help="seconds between batches; else just catch up"
    )
    stream_parser.add_argument(
        "--in-step", action="store_true", help="both logs are delivered together"
    )
    stream_parser.add_argument(
        "--charts", action="store_true", help="publish a chart with each alert"
    )
    stream_parser.add_argument("--max-bytes-per-trigger", type=int)
    stream_parser.add_argument(
        "--state-partitions",
        type=int,
        help="fixed at the first start; by default one per core",
    )
    clock_group = stream_parser.add_mutually_exclusive_group()
    clock_group.add_argument(
        "--job-runs", help="also go by the alert runs in this scheduler's log"
    )
    clock_group.add_argument(
        "--wall-clock",
        type=float,
        nargs="?",
        const=clocks.TICK_TOLERANCE.total_seconds(),
        metavar="SECONDS",
        help="also go by the time of day, this far behind it",
    )
    repair_parser = add_command("repair-quarters", _repair_quarters, "--output-dir")
    repair_parser.add_argument(
        "--since", type=date.fromisoformat, help="leave earlier weeks as they are"
    )

    add_command("load", _load, *log_flags, "--output-dir")
    add_command("roll-up", _roll_up, *log_flags, "--output-dir", "--as-of")
    upkeep_parser = add_command(
        "upkeep", _upkeep, *log_flags, "--output-dir", "--as-of"
    )
    upkeep_parser.add_argument(
        "database", help="the catalog database that names the tables"
    )
    add_command("audience-history", _audience_history, *log_flags, "--where")
    for export_parser in (
        add_command("ingest-exports", _ingest_exports, "--output-dir"),
        add_command("merge-exports", _merge_exports, "--output-dir", "--as-of"),
    ):
        export_parser.add_argument(
            "path", help="a Parquet table of lines, or a folder of text files"
        )
        export_parser.add_argument(
            "--text", action="store_true", help="the path holds text files"
        )

    extract_parser = add_command("extract", _extract, "--output-dir")
    extract_parser.add_argument("service", choices=SERVICES)
    extract_parser.add_argument("database")
    extract_parser.add_argument("table")
    extract_parser.add_argument(
        "--connection",
        type=Path,
        required=True,
        help="a JSON file: `url`, `zone`, JDBC options",
    )
    extract_parser.add_argument("--first-day", type=date.fromisoformat)
    extract_parser.add_argument("--last-day", type=date.fromisoformat)
    extract_parser.add_argument("--slices", type=int, default=DEFAULT_SLICES)

    sql_parser = add_command("sql", _sql, *log_flags)
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--since", type=date.fromisoformat, help="earlier days may have expired"
    )
    sql_parser.add_argument(
        "--bind", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )

    plan_parser = add_command("plan", _plan)
    plan_parser.add_argument("name", choices=all_plans(), metavar="NAME")
    plan_parser.add_argument("data_dir")
    for name, parse in PLAN_ARGUMENTS.items():
        plan_parser.add_argument(
            f"--{name.replace('_', '-')}", type=parse, default=argparse.SUPPRESS
        )
    commands.add_parser("plans", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def _feed_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish the daily feed report."""
    feed = Segment.of(options.feed, *options.where)
    return feed_report.run(
        spark, options.as_of, feed, options.output_dir, options.channel, options.approx
    )


def _app_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish the daily app report."""
    user_days = high_watermark = None
    if options.use_rollup and options.where:
        raise ValueError(
            "user_days is that of the whole logs, so it cannot serve a segment"
        )
    if options.use_rollup:
        rollup = rollups.USER_DAYS.table(spark, options.output_dir)
        if not rollup.locations():
            raise ValueError(f"{options.output_dir} holds no user_days table yet")
        user_days = rollup.read()
        high_watermark = rollups.get_high_watermark(rollup)
    return app_report.run(
        spark,
        options.as_of,
        _get_log_paths(options).where(*options.where),
        options.output_dir,
        options.channel,
        user_days,
        high_watermark,
        options.approx,
    )


def _archive_reports(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Archive the metrics, message and charts of every report run not yet archived."""
    job_runs = read_job_runs(spark, options.job_runs)
    return report_archive.run(
        spark,
        _get_log_paths(options),
        job_runs,
        options.output_dir,
        options.channel,
        options.approx,
    )


def _deliver_reports(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Deliver the report and charts of every pending run to its destinations."""
    return report_delivery.run(
        spark,
        _get_log_paths(options),
        read_job_runs(spark, options.job_runs),
        read_destinations(spark, options.destinations),
        options.output_dir,
        options.approx,
        options.again,
        options.recheck_at,
    )


def _deliver_alerts(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Deliver the alerts and charts of every pending run to its destinations."""
    return alert_delivery.run(
        spark,
        _get_log_paths(options),
        read_job_runs(spark, options.job_runs),
        read_destinations(spark, options.destinations),
        options.output_dir,
        recheck_at=options.recheck_at,
    )


def _orders(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show a notifier's pending operations: messages to post, edit, redraw or withdraw."""
    return Notifier(spark, options.output_dir, options.notifier, options.charts).take()


def _confirm_orders(spark: SparkSession, options: argparse.Namespace) -> None:
    """Acknowledge that a notifier has completed the operations it fetched."""
    Notifier(spark, options.output_dir, options.notifier).confirm()


def _outbox(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the current outbox messages."""
    return outbox.read(spark, options.output_dir, options.job, options.product)


def _charts(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the data points of the current charts."""
    return charts.read(spark, options.output_dir, options.job, options.product)


def _alerts(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Check the latest closed 15-minute window for anomalies and publish alerts."""
    detector_config = options
    if options.tuned_for is not None:
        detector_config = tuning.load_tuned_detector(
            spark, options.output_dir, options.tuned_for
        )
    return alerts.run(
        spark,
        options.as_of,
        _get_log_paths(options).where(*options.where),
        options.output_dir,
        options.channel,
        options.metrics,
        detector_config.iqr_factor,
        detector_config.history,
        options.fill_gaps,
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    job = STREAMS[options.name]
    paths = _get_log_paths(options).by_service(job.SERVICES)
    ticks = _get_clock_stream(spark, options)
    if ticks is not None and job not in CLOCKED_STREAMS:
        raise ValueError(f"{job.NAME} does not go by a clock")
    source = Arrivals(
        spark, paths, options.in_step, options.max_bytes_per_trigger, ticks
    )
    interval = None if options.every is None else timedelta(seconds=options.every)
    kwargs = {"channel": options.channel, "with_charts": options.charts}
    supported_kwargs = {
        key: kwargs[key]
        for key in inspect.signature(job.start).parameters
        if key in kwargs
    }
    if options.charts and "with_charts" not in supported_kwargs:
        raise ValueError(f"{job.NAME} draws no charts")
    with starting_with(spark, get_state_conf(spark, options.state_partitions)):
        query = job.start(source, options.output_dir, interval, **supported_kwargs)
    query.awaitTermination()


def _get_clock_stream(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | None:
    if options.job_runs is not None:
        return clocks.read_scheduler_ticks(spark, options.job_runs)
    if options.wall_clock is None:
        return None
    if options.every is None:
        raise ValueError(
            "the wall clock ticks only in a stream that keeps running; add --every"
        )
    return clocks.wall_clock(spark, timedelta(seconds=options.wall_clock))


def _repair_quarters(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update the closed_quarters metrics with the late rows that the stream stored separately."""
    closed_quarters.repair_quarters(spark, options.output_dir, options.since)


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Validate both logs and write them partitioned by service and day."""
    return ingest.load_actions(spark, _get_log_paths(options), options.output_dir)


def _roll_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge newly ingested rows into the user-day, first-seen and source history tables."""
    actions = read_actions(spark, _get_log_paths(options), arrivals=True)
    for table in (rollups.USER_DAYS, rollups.FIRST_SEEN, source_history):
        table.catch_up(actions, options.output_dir, complete_until=options.as_of)


def _upkeep(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load new rows into the actions table, apply retention, compact, and list unused folders."""
    table = ActionsTable(spark, options.database, options.output_dir)
    table.catch_up(
        read_actions(spark, _get_log_paths(options), arrivals=True), options.as_of
    )
    table.upkeep(options.as_of)
    return spark.createDataFrame(zip(table.retired_folders()), "retired_folder string")


def _audience_history(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show daily active users, activity and new users, including days past retention."""
    logs = _get_log_paths(options).where(*options.where)
    return daily_history(read_daily_counts(spark, logs)).orderBy("day")


def _ingest_exports(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store export lines as typed events, and quarantine the invalid ones."""
    return ingest.ingest_exports(spark, options.path, options.output_dir, options.text)


def _merge_exports(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Insert exported events that are missing from the stored actions."""
    lines = exports.read_lines(spark, options.path, options.text)
    return ingest.merge_exports(lines, options.output_dir, options.as_of)


def _extract(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Extract a log from a SQL database into daily partitions."""
    jdbc_options = json.loads(options.connection.read_text())
    url = jdbc_options.pop("url")
    zone = jdbc_options.pop("zone", Connection.zone)
    return ingest.extract_log(
        spark,
        Connection(url, {key: str(value) for key, value in jdbc_options.items()}, zone),
        options.database,
        options.table,
        options.service,
        options.output_dir,
        options.first_day,
        options.last_day,
        options.slices,
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query, where {log} is the union of both logs and :name is a parameter."""
    actions = read_actions(spark, _get_log_paths(options), since=options.since)
    return query_log(actions, options.query, **dict(options.bind))


def _plan(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a directory of input tables."""
    plan = all_plans()[options.name]
    plan_kwargs = {
        name: value for name, value in vars(options).items() if name in PLAN_ARGUMENTS
    }
    if unknown := plan_kwargs.keys() - inspect.signature(plan).parameters.keys():
        raise ValueError(f"{options.name} does not take {', '.join(sorted(unknown))}")
    return plan(spark, options.data_dir, **plan_kwargs)


def _get_log_paths(options: argparse.Namespace) -> LogPaths:
    return LogPaths(options.feed, options.messages)
