"""Post-incident impact report."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators import incidents
from tidewatch.sinks import tables

logger = logging.getLogger(__name__)


def build_impact_report(
    actions: DataFrame,
    labels: DataFrame,
    first_day: date,
    as_of: datetime,
    output_dir: str,
) -> DataFrame:
    """Run `incidents.estimate_impact` on each incident, treating open ones as ending at `as_of`.

    Invalid incidents do not fail the run. They are written to `invalid_incidents` with a status.
    """
    incidents_with_status = incidents.with_status(labels, as_of)
    invalid = incidents_with_status.where(
        ~F.col("status").isin(*incidents.VALID_STATUSES)
    )
    path = f"{output_dir}/invalid_incidents"
    tables.replace_table(invalid, path)
    if invalid_count := invalid.count():
        logger.warning(
            "Skipping %d invalid incidents; they are listed in %s", invalid_count, path
        )
    return incidents.estimate_impact(actions, incidents_with_status, first_day)
