"""Process all runs in the scheduler log in one batch, using point-in-time data for each run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import events, text, utc
from tidewatch.jobs import alerts, app_report, feed_report
from tidewatch.operators import schedule
from tidewatch.operators.detector import DEFAULT_DETECTOR, Detector
from tidewatch.operators.feed_report import format_headline
from tidewatch.sinks import outbox, served, tables
from tidewatch.sinks.editions import Edition
from tidewatch.workspace import materialize

DIGESTS_TABLE = "report_digests"
ALERT_HISTORY_TABLE = "alert_history"
JOB_SCOPES = {feed_report.JOB: events.FEED, app_report.JOB: events.APP}
APP_DIGEST_TEMPLATE = (
    "App report for {report_day}\nActive users: {dau}\nEvents: {activity}"
)


def publish_digests(
    actions: DataFrame,
    job_runs: DataFrame,
    destinations: DataFrame,
    output_dir: str,
    again: bool = False,
) -> DataFrame:
    """Publish a digest of each report run to each of its job's channels and return the messages.

    Runs already marked as served are skipped, so an interrupted call can be resumed. With `again`,
    all `job_runs` are reprocessed and their messages overwritten. A feed run with no visible rows
    has no message, while an app run with none reports zeros.
    """
    spark = actions.sparkSession
    runs = schedule.distinct_runs(job_runs, list(JOB_SCOPES))
    run_keys = ["job", "as_of"]
    pending_runs = materialize(
        runs if again else served.filter_pending_runs(runs, output_dir, DIGESTS_TABLE)
    )

    is_feed = F.col("job") == feed_report.JOB
    metrics = schedule.with_report_figures(
        schedule.filter_run_days(actions, pending_runs, [1]),
        pending_runs.withColumn("scope", text.lookup(JOB_SCOPES, "job")),
    ).where(~is_feed | (F.col("activity") > 0))
    metrics = metrics.withColumn("date", F.col("report_day"))
    fields = {name: F.col(name) for name in ("report_day", "dau", "activity")}
    feed_digest = format_headline()
    app_digest = text.format_template(APP_DIGEST_TEMPLATE, **fields)
    messages = schedule.with_channels(
        metrics, destinations, outbox.DEFAULT_CHANNEL
    ).select(
        *run_keys,
        "channel",
        F.col("report_day").cast("string").alias("subject"),
        F.when(is_feed, outbox.MARKDOWN).otherwise(outbox.PLAIN).alias("text_format"),
        F.when(is_feed, feed_digest).otherwise(app_digest).alias("message"),
        outbox.figures("dau", "activity"),
    )
    if not pending_runs.isEmpty():
        with Edition.next(spark, output_dir, DIGESTS_TABLE) as edition:
            outbox.write(edition, messages, pending_runs)
        served.record(pending_runs, output_dir, DIGESTS_TABLE)

    published = outbox.read(spark, output_dir, product=DIGESTS_TABLE).join(
        runs, run_keys, "left_semi"
    )
    return published.select(
        *run_keys,
        "channel",
        F.col("subject").try_cast("date").alias("report_day"),
        *(
            F.col("figures")[name].cast("long").alias(name)
            for name in ("dau", "activity")
        ),
        "text_format",
        "message",
    )


def republish_digests(
    actions: DataFrame,
    job_runs: DataFrame,
    destinations: DataFrame,
    output_dir: str,
    now: datetime,
) -> DataFrame:
    """Republish the digests of all runs up to `now`, including late-arriving rows."""
    past_runs = job_runs.where(F.col("as_of") <= utc.timestamp_lit(now))
    backdated_actions = schedule.backdate_arrivals(actions, now)
    return publish_digests(
        backdated_actions, past_runs, destinations, output_dir, again=True
    )


def replay_alerts(
    actions: DataFrame,
    job_runs: DataFrame,
    output_dir: str,
    detector: Detector = DEFAULT_DETECTOR,
) -> DataFrame:
    """Idempotently append each alert run's alerts to `alert_history` and return the table."""
    runs = schedule.distinct_runs(job_runs, [alerts.JOB])
    pending_runs = materialize(
        served.filter_pending_runs(runs, output_dir, ALERT_HISTORY_TABLE)
    )
    lookback_actions = schedule.filter_run_days(
        actions, pending_runs, schedule.ALERT_DAY_OFFSETS
    )
    raised_alerts = schedule.replay_alerts(lookback_actions, pending_runs, detector)
    history = materialize(
        raised_alerts.withColumn("month", utc.month(utc.day("as_of")))
    )
    path = f"{output_dir}/{ALERT_HISTORY_TABLE}"
    tables.append_missing(history, path, "month", ["as_of", "metric"])
    served.record(pending_runs, output_dir, ALERT_HISTORY_TABLE)
    return tables.read_table(actions.sparkSession, path, history.schema).drop("month")
