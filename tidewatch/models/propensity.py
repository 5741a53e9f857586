"""Propensity models for whether a user will churn or send their first message in the next week.

Features are computed as of a cutoff, using only the days before it. Snapshots at earlier weekly
cutoffs, whose labels are already known, provide the training examples.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import events, utc
from tidewatch.functions.numeric import sum_if
from tidewatch.models import classifier
from tidewatch.operators import filters

HORIZON_DAYS = 7
L2_PENALTY = 1e-3
FEATURES = (
    "log_idle_days",
    "log_tenure",
    "log_days",
    "log_days_last_week",
    "log_days_last_fortnight",
    "log_rows_per_day",
    "log_messages",
    "missed_visits",
    "like_share",
    "ads_share",
)


@dataclass(frozen=True)
class Outcome:
    """A prediction target for the week after a cutoff, with its eligibility and label conditions."""

    name: str
    is_eligible: Callable[[], Column]
    happened: Callable[[], Column]


CHURN = Outcome(
    "churned",
    is_eligible=lambda: F.col("idle_days") <= 14,
    happened=lambda: F.col("coming_rows") == 0,
)
MESSENGER_ADOPTION = Outcome(
    "adopted",
    is_eligible=lambda: F.col("messages") == 0,
    happened=lambda: F.col("coming_messages") > 0,
)


def build_snapshots(
    actions: DataFrame, outcome: Outcome, cutoff: date, past_weeks: int
) -> DataFrame:
    """Build features for eligible users at `cutoff` and at `past_weeks` earlier weekly cutoffs.

    Returns `user_id, cutoff`, the `FEATURES` and the outcome label. Only the label uses data from
    the cutoff onward.
    """
    cutoffs = [cutoff - weeks * utc.WEEK for weeks in range(past_weeks + 1)]
    days_ago = F.datediff("cutoff", "day")
    is_before_cutoff = days_ago > 0
    count_columns = ("rows", "ads_rows", "likes", "messages")
    user_stats = (
        filters.filter_non_null_user_and_time(
            filters.filter_before(actions, cutoff + HORIZON_DAYS * utc.DAY)
        )
        .groupBy("user_id", "day")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("source") == events.ADS).alias("ads_rows"),
            events.count_likes(),
            events.messages(),
        )
        .repartition("user_id")
        .withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .where(days_ago > -HORIZON_DAYS)
        .groupBy("user_id", "cutoff")
        .agg(
            F.min(F.when(is_before_cutoff, days_ago)).alias("idle_days"),
            F.max(days_ago).alias("tenure"),
            F.count_if(is_before_cutoff).alias("days"),
            F.count_if(days_ago.between(1, 7)).alias("days_last_week"),
            F.count_if(days_ago.between(1, 14)).alias("days_last_fortnight"),
            *(sum_if(is_before_cutoff, name).alias(name) for name in count_columns),
            *(
                sum_if(~is_before_cutoff, name).alias(f"coming_{name}")
                for name in ("rows", "messages")
            ),
        )
        .where((F.col("days") > 0) & outcome.is_eligible())
    )
    snapshots = user_stats.withColumns(
        {**_feature_columns(), outcome.name: outcome.happened()}
    )
    return snapshots.select("user_id", "cutoff", *FEATURES, outcome.name)


def train(snapshots: DataFrame, outcome: Outcome, cutoff: date) -> PipelineModel:
    """Fit a model on the `build_snapshots` rows whose label window ended by `cutoff`."""
    return classifier.fit(
        snapshots.where(F.col("cutoff") < cutoff), FEATURES, outcome.name, L2_PENALTY
    )


def predict(
    model: PipelineModel, snapshots: DataFrame, outcome: Outcome, cutoff: date
) -> DataFrame:
    """Return each user's `probability` at `cutoff` and the outcome observed so far."""
    scored = model.transform(snapshots.where(F.col("cutoff") == cutoff))
    return scored.select("user_id", outcome.name, "probability")


def _feature_columns() -> dict[str, Column]:
    count_columns = (
        "idle_days",
        "tenure",
        "days",
        "days_last_week",
        "days_last_fortnight",
        "messages",
    )
    # Inactivity is a stronger signal for a daily user than for an infrequent one.
    visit_rate = F.col("days") / (F.col("tenure") - F.col("idle_days") + 4)
    return {
        **{f"log_{name}": F.log1p(name) for name in count_columns},
        "log_rows_per_day": F.log(F.col("rows") / F.col("days")),
        "missed_visits": F.log1p(visit_rate * (F.col("idle_days") - 1)),
        "like_share": F.col("likes") / (F.col("rows") + 5),
        "ads_share": F.col("ads_rows") / F.col("rows"),
    }
