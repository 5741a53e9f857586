"""Fit, save and load logistic regression models for binary classification."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.sinks.files import Folder


def fit(
    examples: DataFrame, features: Sequence[str], label: str, l2_penalty: float
) -> PipelineModel:
    """Fit a model whose `transform` adds the `probability` that the boolean `label` is true.

    Iteratively reweighted least squares (IRLS) needs only a few passes over the data. One all-zero
    example per class is added as a prior, so the model can be fitted even if a class is absent.
    """
    zero_features = (F.lit(0.0).alias(name) for name in features)
    prior = (
        examples.sparkSession.range(2, numPartitions=1)
        .toDF(label)
        .select(label, *zero_features)
    )
    training = examples.select(F.col(label).cast("long"), *features).unionByName(prior)
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol=label,
        predictionCol="probability",
        regParam=l2_penalty,
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return Pipeline(stages=[assembler, regression]).fit(training)


def save(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save `model` as the next version under `path`. It becomes visible only once fully written."""
    folder = Folder(spark, path)
    staging_dir = f"draft-{uuid.uuid4().hex}"
    model.save(f"{path}/{staging_dir}")
    latest_version = folder.last_name("v[0-9]*")
    folder.move(
        staging_dir, f"v{int(latest_version[1:]) + 1 if latest_version else 1:06d}"
    )


def load(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model version saved under `path`."""
    latest_version = Folder(spark, path).last_name("v[0-9]*")
    if latest_version is None:
        raise FileNotFoundError(f"No model has been saved under {path}")
    return PipelineModel.load(f"{path}/{latest_version}")
