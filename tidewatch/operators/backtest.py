"""Backtest detector settings: count historical alerts and score them against labelled incidents."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import utc
from tidewatch.operators import intraday
from tidewatch.operators.detector import (
    DEFAULT_DETECTOR,
    Detector,
    is_above_band,
    is_below_band,
)
from tidewatch.workspace import materialize

IQR_FACTORS = (1, 2, 3, 4)
HISTORY_LENGTHS = (7, 12, 24)


def validate_rules(rules: DataFrame) -> DataFrame:
    """Apply default settings and add each rule's validation error as `problem` (null if valid)."""
    with_defaults = rules.withColumns(
        {
            "iqr_factor": F.coalesce("iqr_factor", F.lit(DEFAULT_DETECTOR.iqr_factor)),
            "history_points": F.coalesce(
                "history_points", F.lit(DEFAULT_DETECTOR.history)
            ),
        }
    )
    metric = F.col("metric")
    iqr_factor = F.col("iqr_factor")
    validation_error = (
        F.when(metric.isNull() | ~metric.isin(*intraday.METRICS), "unknown metric")
        .when(
            ~((iqr_factor >= 0) & (iqr_factor < math.inf)),
            "iqr_factor is negative or not finite",
        )
        .when(F.col("history_points") < 1, "history_points is not positive")
    )
    return with_defaults.withColumn("problem", validation_error)


def sweep_rules(series: DataFrame, rules: DataFrame) -> DataFrame:
    """Count, for each valid rule, the points `tested` and those `above` and `below` its band.

    Window frames are fixed at planning time, so the plan has one union branch per distinct history
    length. Rules with the same length share a branch, regardless of metric and factor.
    """
    valid_rules = validate_rules(rules).where(F.col("problem").isNull())
    history_lengths = [
        row[0] for row in valid_rules.select("history_points").distinct().collect()
    ]
    points = materialize(series)
    breach_flags = is_above_band().alias("above"), is_below_band().alias("below")
    # Seed each rule with a row of null flags so it appears in the output even if it tests no points.
    results = valid_rules.select("rule_id", "metric").withColumns(
        dict.fromkeys(["above", "below"], F.lit(None).cast("boolean"))
    )
    for history_length in history_lengths:
        rule_points = points.join(
            valid_rules.where(F.col("history_points") == history_length), "metric"
        )
        checked_points = Detector(F.col("iqr_factor"), history_length).check(
            rule_points, ["rule_id"]
        )
        results = results.unionByName(
            checked_points.select("rule_id", "metric", *breach_flags)
        )
    return results.groupBy("rule_id", "metric").agg(
        F.count("above").alias("tested"),
        F.count_if("above").alias("above"),
        F.count_if("below").alias("below"),
    )


def tune_detector(
    points: DataFrame,
    test_from: date,
    iqr_factors: Sequence[float] = IQR_FACTORS,
    history_lengths: Sequence[int] = HISTORY_LENGTHS,
) -> DataFrame:
    """Grid search IQR factor `a` and history length `n` on `points(service, ts, value, labelled)`.

    `chosen` marks each service's best F1 on the training data before `test_from`, with ties broken
    by the smallest settings. `test_f1` is the score on the holdout data from that date on.
    """
    points_with_factors = materialize(points).withColumn(
        "a", F.explode(F.lit(list(iqr_factors)))
    )
    predictions = (
        Detector(F.col("a"), history_length)
        .check(points_with_factors, ["service", "a"])
        .withColumn("n", F.lit(history_length))
        for history_length in history_lengths
    )
    is_training = F.col("ts") < utc.timestamp_lit(test_from)
    rank_window = Window.partitionBy("service").orderBy(F.desc("train_f1"), "a", "n")
    return (
        reduce(DataFrame.unionByName, predictions)
        .groupBy("service", "a", "n")
        .agg(
            _f1_score(is_training).alias("train_f1"),
            _f1_score(~is_training).alias("test_f1"),
        )
        .withColumn("chosen", F.row_number().over(rank_window) == 1)
    )


def _f1_score(in_split: Column) -> Column:
    predicted = in_split & F.col("alert")
    actual = in_split & F.col("labelled")
    score = F.try_divide(
        2 * F.count_if(predicted & actual), F.count_if(predicted) + F.count_if(actual)
    )
    return F.coalesce(score, F.lit(0.0))
