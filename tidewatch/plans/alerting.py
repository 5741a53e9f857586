"""Plans for 15-minute metrics, anomaly detection, and detector evaluation and tuning."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import utc
from tidewatch.jobs import alert_delivery, damage, scheduled, tuning
from tidewatch.jobs import alerts as alert_job
from tidewatch.operators import (
    accounts,
    alerts,
    delivery,
    filters,
    incidents,
    intraday,
    segments,
)
from tidewatch.operators.detector import DEFAULT_DETECTOR
from tidewatch.plans import defaults
from tidewatch.plans.defaults import (
    ALERT_TIME,
    HISTORY_START,
    LOGS_END,
    TEST_START,
    TODAY,
)
from tidewatch.sinks import charts
from tidewatch.sinks.editions import Edition
from tidewatch.sources import settings
from tidewatch.sources.logs import LogPaths


def alerts_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = ALERT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the alert job once and return the result for each metric's latest 15-minute window."""
    return alert_job.run(
        spark,
        as_of,
        LogPaths.under(data_dir),
        defaults.resolve_output_dir(spark, output_dir),
    )


def anomaly_check(
    spark: SparkSession, data_dir: str, as_of: datetime = ALERT_TIME
) -> DataFrame:
    """Return the detection results of an alert run at `as_of`, without publishing them."""
    series_df = alert_job.build_run_series(defaults.actions(spark, data_dir), as_of)
    return alerts.check_latest_points(series_df)


def alert_chart_series(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = ALERT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the value, low and high series of each metric that alerts in one run."""
    series_df = alert_job.build_run_series(defaults.actions(spark, data_dir), as_of)
    with Edition.next(spark, defaults.resolve_output_dir(spark, output_dir)) as edition:
        alert_job.write_chart(edition, series_df, as_of)
    return charts.read_edition(edition).select(
        "panel", "series", F.col("time").alias("x"), "y"
    )


def scheduled_alerts_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay each alert run in `job_runs` on the rows ingested by then; write and return alerts."""
    return scheduled.replay_alerts(
        defaults.actions(spark, data_dir, arrivals=True),
        settings.read_job_runs(spark, defaults.table(data_dir, "job_runs")),
        defaults.resolve_output_dir(spark, output_dir),
    )


def alert_delivery_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deliver each run's alerts to their channels; return every message with its chart points."""
    output_dir = defaults.resolve_output_dir(spark, output_dir)
    schedule = defaults.read_schedule(spark, data_dir)
    messages_df = alert_delivery.run(
        spark, LogPaths.under(data_dir), *schedule, output_dir
    )
    return alert_delivery.with_chart_points(messages_df, output_dir)


def intraday_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = ALERT_TIME
) -> DataFrame:
    """Return the six alert metrics for every closed 15-minute window that has feed rows."""
    return intraday.with_date_and_time_of_day(
        intraday.quarter_hour_metrics(_read_closed_window_rows(spark, data_dir, as_of))
    )


def anomaly_bands(
    spark: SparkSession, data_dir: str, as_of: datetime = ALERT_TIME
) -> DataFrame:
    """Return the quartiles and smoothed band for every point, as displayed in charts."""
    bands_df = DEFAULT_DETECTOR.chart_band(
        metric_series(spark, data_dir, as_of), ["metric"]
    )
    return bands_df.select("metric", "ts", "value", "q25", "q75", "iqr", "low", "high")


def anomaly_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = ALERT_TIME
) -> DataFrame:
    """Check every 15-minute window and return the resulting alerts with their messages."""
    return alerts.build_alerts(
        DEFAULT_DETECTOR.check(metric_series(spark, data_dir, as_of), ["metric"])
    )


def alert_episodes(
    spark: SparkSession, data_dir: str, as_of: datetime = ALERT_TIME
) -> DataFrame:
    """Return one row per episode: a run of consecutive points at which any metric alerts."""
    checked_df = DEFAULT_DETECTOR.check(
        metric_series(spark, data_dir, as_of), ["metric"]
    )
    return alerts.group_alert_episodes(checked_df)


def seasonal_anomaly_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = ALERT_TIME
) -> DataFrame:
    """Return points that are anomalous relative to the same time of day over the previous week."""
    return alerts.detect_seasonal_anomalies(metric_series(spark, data_dir, as_of))


def gap_filled_alerts(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    as_of: datetime = ALERT_TIME,
) -> DataFrame:
    """Return alerts on a gap-filled time series, where windows without feed rows count as zero."""
    grid = utc.TimeGrid(start, as_of, utc.QUARTER_HOUR)
    metrics_df = intraday.gap_filled_metrics(defaults.actions(spark, data_dir), grid)
    series_df = intraday.as_series(metrics_df, keep=["ts", "feed_silent"])
    alerts_df = DEFAULT_DETECTOR.check(series_df, ["metric"]).where("alert")
    return alerts_df.select("metric", "ts", "value", "low", "high", "feed_silent")


def segment_anomaly_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = ALERT_TIME
) -> DataFrame:
    """Return alerts by service, OS and source, to catch anomalies that the totals mask."""
    return segments.anomaly_alerts(_read_closed_window_rows(spark, data_dir, as_of))


def alert_top_movers(
    spark: SparkSession, data_dir: str, as_of: datetime = ALERT_TIME
) -> DataFrame:
    """Return the three segments with the largest absolute change for each service traffic alert."""
    return segments.top_movers(_read_closed_window_rows(spark, data_dir, as_of))


def user_activity_anomalies(
    spark: SparkSession, data_dir: str, end: date = TODAY
) -> DataFrame:
    """Return the days on which an account's activity was far above or below its baseline."""
    return accounts.activity_anomalies(
        filters.filter_before(defaults.actions(spark, data_dir), end)
    )


def service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each log, with the other log's row count during each gap."""
    return intraday.find_outages(defaults.actions(spark, data_dir))


def alert_revisions(
    spark: SparkSession, data_dir: str, as_of: datetime = ALERT_TIME
) -> DataFrame:
    """Classify alerts as confirmed, withdrawn or missed once late-arriving rows are included."""
    actions_df = defaults.actions(spark, data_dir, arrivals=True)
    return delivery.alert_revisions(intraday.filter_closed_windows(actions_df, as_of))


def incident_detection(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    as_of: datetime = ALERT_TIME,
) -> DataFrame:
    """Return whether each incident in `incident_labels` was detected, and the time to detect it."""
    return incidents.evaluate_detection(
        defaults.actions(spark, data_dir),
        settings.read_incident_labels(
            spark, defaults.table(data_dir, "incident_labels")
        ),
        utc.TimeGrid(start, as_of, utc.QUARTER_HOUR),
    )


def incident_impact(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    as_of: datetime = LOGS_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each incident's impact on users, views, likes and messages relative to baseline."""
    labels_df = settings.read_incident_labels(
        spark, defaults.table(data_dir, "incident_labels")
    )
    actions_df = defaults.actions(spark, data_dir)
    return damage.build_impact_report(
        actions_df,
        labels_df,
        start,
        as_of,
        defaults.resolve_output_dir(spark, output_dir),
    )


def alert_rule_sweep(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = ALERT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Return how many alerts each valid rule in `alert_rules` would have raised."""
    rules_df = settings.read_alert_rules(spark, defaults.table(data_dir, "alert_rules"))
    actions_df = defaults.actions(spark, data_dir)
    return tuning.sweep_rules(
        actions_df, rules_df, as_of, defaults.resolve_output_dir(spark, output_dir)
    )


def detector_tuning(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    test_from: date = TEST_START,
    end: date = TODAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Score detector parameters against `incident_labels` and save the best for each service."""
    return tuning.tune_detector(
        defaults.actions(spark, data_dir),
        settings.read_incident_labels(
            spark, defaults.table(data_dir, "incident_labels")
        ),
        utc.TimeGrid(start, end, utc.QUARTER_HOUR),
        test_from,
        defaults.resolve_output_dir(spark, output_dir),
    )


def metric_series(
    spark: SparkSession, data_dir: str, as_of: datetime = ALERT_TIME
) -> DataFrame:
    """Return the detector's input: `ts, metric, value` for every closed 15-minute window."""
    return intraday.as_series(
        intraday.quarter_hour_metrics(_read_closed_window_rows(spark, data_dir, as_of))
    )


def _read_closed_window_rows(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return intraday.filter_closed_windows(defaults.actions(spark, data_dir), as_of)
