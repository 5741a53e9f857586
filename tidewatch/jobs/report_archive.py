"""Archive the full point-in-time feed and app reports for all scheduled runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.jobs import past_runs
from tidewatch.operators import schedule
from tidewatch.sinks import outbox, served, tables
from tidewatch.sources.logs import LogPaths
from tidewatch.workspace import materialize

NAME = "report_archive"
SCHEMA = (
    "job string, as_of timestamp, day date, scope string, metric string, value double"
)


def run(
    spark: SparkSession,
    logs: LogPaths,
    job_runs: DataFrame,
    output_dir: str,
    channel: str = outbox.DEFAULT_CHANNEL,
    approx: bool = False,
) -> DataFrame:
    """Write the metrics, charts and message of each pending run and return all archived metrics.

    Outputs are overwritten per run and runs are marked as served last, so retries are idempotent.
    `approx` uses approximate active user counts in both reports.
    """
    runs = schedule.distinct_runs(job_runs, past_runs.JOBS)
    pending_runs = materialize(served.filter_pending_runs(runs, output_dir, NAME))
    if not pending_runs.isEmpty():
        reports = past_runs.build_reports(spark, logs, pending_runs, approx)
        metrics = reports.figures.withColumn("run", outbox.run_name_column())
        tables.replace_partitions(
            metrics, f"{output_dir}/{NAME}", ["job", "run"], tiny=True
        )
        reports.publish(
            pending_runs.withColumn("channel", F.lit(channel)), output_dir, NAME
        )
    return tables.read_table(spark, f"{output_dir}/{NAME}", StructType.fromDDL(SCHEMA))
