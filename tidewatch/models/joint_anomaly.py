"""Multivariate anomaly detection on 15-minute counts, for cases such as views without likes."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import utc
from tidewatch.operators import intraday
from tidewatch.workspace import materialize

COUNT_COLUMNS = ("feed_users", "views", "likes", "messages_users", "messages_sent")

# Added to the covariance diagonal to keep it invertible when counts are constant or collinear.
COVARIANCE_RIDGE = 0.001
TOLERANCE = 1e-6


def scores(
    actions: DataFrame, grid: utc.TimeGrid, test_from: date, quantile: float = 0.99
) -> DataFrame:
    """Return the `score` and `alert` flag for each 15-minute period of `grid` from `test_from` on.

    The score is the squared Mahalanobis distance of the log counts from the training data, the
    periods before `test_from`. A period alerts above the given `quantile` of the training scores.
    """
    is_training = F.col("ts") < utc.timestamp_lit(test_from)
    log_counts = (F.log1p(name).alias(name) for name in COUNT_COLUMNS)
    points = materialize(
        intraday.gap_filled_metrics(actions, grid).select("ts", *log_counts)
    )
    scored = points.select(
        "ts", _mahalanobis_distance(points.where(is_training)).alias("score")
    )
    threshold = (
        scored.where(is_training).agg(F.percentile("score", quantile)).first()[0]
    )
    return scored.where(~is_training).withColumn(
        "alert", F.col("score") > threshold + TOLERANCE
    )


def _mahalanobis_distance(training: DataFrame) -> Column:
    means, covariance = training.agg(
        F.array(*map(F.avg, COUNT_COLUMNS)),
        F.array(
            *(
                F.array(*(F.covar_samp(a, b) for b in COUNT_COLUMNS))
                for a in COUNT_COLUMNS
            )
        ),
    ).first()
    if None in covariance[0]:
        raise ValueError("At least two quarter hours must lie before the test period.")
    precision = np.linalg.inv(
        np.array(covariance) + COVARIANCE_RIDGE * np.eye(len(COUNT_COLUMNS))
    )
    deviations = [F.col(name) - mean for name, mean in zip(COUNT_COLUMNS, means)]
    return sum(
        deviation * sum(other * weight for other, weight in zip(deviations, weights))
        for deviation, weights in zip(deviations, precision.tolist())
    )
