"""Backtest detector settings and store the best ones for use by the alert job."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import utc
from tidewatch.operators import backtest, filters, incidents, intraday
from tidewatch.operators.detector import Detector
from tidewatch.sinks import tables
from tidewatch.workspace import materialize

logger = logging.getLogger(__name__)


def sweep_rules(
    actions: DataFrame, rules: DataFrame, as_of: datetime, output_dir: str
) -> DataFrame:
    """Count the alerts that each valid rule would have raised up to `as_of`.

    Invalid rules do not fail the run. They are written to the `invalid_rules` table with their
    validation error.
    """
    invalid_rules = backtest.validate_rules(rules).where(F.col("problem").isNotNull())
    path = f"{output_dir}/invalid_rules"
    tables.replace_table(invalid_rules, path)
    if invalid_count := invalid_rules.count():
        logger.warning(
            "Skipping %d invalid alert rules; they are listed in %s",
            invalid_count,
            path,
        )
    metrics = intraday.quarter_hour_metrics(
        intraday.filter_closed_windows(actions, as_of)
    )
    return backtest.sweep_rules(intraday.as_series(metrics), rules)


def tune_detector(
    actions: DataFrame,
    labels: DataFrame,
    grid: utc.TimeGrid,
    test_from: date,
    output_dir: str,
) -> DataFrame:
    """Evaluate detector settings on each service's traffic and store the best ones per service."""
    valid_actions = filters.filter_non_null_user_and_time(
        filters.filter_time_range(actions, grid.start, grid.stop)
    )
    counts = valid_actions.groupBy(
        "service", grid.position("time").alias("position")
    ).agg(F.count("*").alias("value"))
    labeled_points = incidents.with_labels(
        intraday.fill_grid(counts, grid), labels, grid
    )
    scores = materialize(backtest.tune_detector(labeled_points, test_from))
    best_settings = scores.where("chosen").select(
        "service",
        F.col("a").cast("double").alias("iqr_factor"),
        F.col("n").alias("history"),
    )
    tables.replace_partitions(best_settings, _settings_path(output_dir), ["service"])
    return scores


def load_tuned_detector(spark: SparkSession, output_dir: str, service: str) -> Detector:
    """Return the detector that `tune_detector` selected for a service."""
    settings = spark.read.parquet(
        f"{_settings_path(output_dir)}/service={service}"
    ).first()
    return Detector(settings.iqr_factor, settings.history)


def _settings_path(output_dir: str) -> str:
    return f"{output_dir}/detector_settings"
