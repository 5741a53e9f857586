"""Train and save models, and load them for scoring in later runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tidewatch.functions import utc
from tidewatch.models import classifier, clusters, incident_risk, propensity
from tidewatch.operators import incidents
from tidewatch.sinks import tables
from tidewatch.workspace import materialize


def train_propensity(
    actions: DataFrame,
    outcome: propensity.Outcome,
    cutoff: date,
    output_dir: str,
    training_weeks: int = 3,
) -> DataFrame:
    """Train a model for `outcome` on the weeks before `cutoff`, save it, and score the users."""
    snapshots = materialize(
        propensity.build_snapshots(actions, outcome, cutoff, training_weeks)
    )
    model = propensity.train(snapshots, outcome, cutoff)
    classifier.save(actions.sparkSession, model, _model_path(output_dir, outcome.name))
    return propensity.predict(model, snapshots, outcome, cutoff)


def score_propensity(
    actions: DataFrame, outcome: propensity.Outcome, cutoff: date, output_dir: str
) -> DataFrame:
    """Score the users at `cutoff` with the saved model for `outcome`."""
    model = classifier.load(actions.sparkSession, _model_path(output_dir, outcome.name))
    snapshots = propensity.build_snapshots(actions, outcome, cutoff, past_weeks=0)
    return propensity.predict(model, snapshots, outcome, cutoff)


def train_incident_risk(
    actions: DataFrame,
    labels: DataFrame,
    grid: utc.TimeGrid,
    test_from: date,
    output_dir: str,
) -> DataFrame:
    """Train on the incidents before `test_from`, save the model, and score the test period."""
    labeled_points = materialize(
        incidents.with_labels(incident_risk.build_features(actions, grid), labels, grid)
    )
    model = incident_risk.train(labeled_points, test_from)
    classifier.save(
        actions.sparkSession, model, _model_path(output_dir, "incident_risk")
    )
    return incident_risk.predict(model, labeled_points, test_from)


def score_incident_risk(
    actions: DataFrame, grid: utc.TimeGrid, score_from: date, output_dir: str
) -> DataFrame:
    """Score the points from `score_from` with the saved model. Earlier points form the baseline."""
    model = classifier.load(
        actions.sparkSession, _model_path(output_dir, "incident_risk")
    )
    return incident_risk.predict(
        model, incident_risk.build_features(actions, grid), score_from
    )


def cluster_users(actions: DataFrame, output_dir: str) -> DataFrame:
    """Return each user's cluster, and write the cluster means and sizes to `user_clusters`."""
    assignments = clusters.assign(actions)
    tables.replace_table(clusters.summarize(assignments), f"{output_dir}/user_clusters")
    return assignments


def _model_path(output_dir: str, name: str) -> str:
    return f"{output_dir}/models/{name}"
