"""Track which scheduled runs have been processed, including runs that produced no messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidewatch.sinks import tables

SCHEMA = "job string, as_of timestamp"


def filter_pending_runs(runs: DataFrame, output_dir: str, product: str) -> DataFrame:
    """Return the `runs(job, as_of)` that are not yet recorded as processed for `product`."""
    path = f"{output_dir}/served_runs/{product}"
    processed_df = tables.read_table(
        runs.sparkSession, path, StructType.fromDDL(SCHEMA)
    )
    return runs.join(processed_df, processed_df.columns, "left_anti")


def record(runs: DataFrame, output_dir: str, product: str) -> None:
    """Idempotently mark `runs` as processed. Call this after all their outputs are written."""
    new_runs_df = filter_pending_runs(runs.select("job", "as_of"), output_dir, product)
    tables.append(new_runs_df, f"{output_dir}/served_runs/{product}", ["job"])
