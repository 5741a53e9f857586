"""Write intermediate tables to shared storage to truncate lineage and survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewatch.sinks.files import Folder
from tidewatch.workspace import configured, new_run_dir

# The JVM and the Python worker each hold several copies of a batch in every Python stage.
ARROW_BATCH_LIMIT_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20)}
# Upstream shuffle files are no longer needed once a table has been written.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
TABLE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 * 2**20)}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Apply `ARROW_BATCH_LIMIT_CONF` unless the session already sets its own limit.

    The setting is not restored afterwards, because results are evaluated lazily.
    """
    for key, value in ARROW_BATCH_LIMIT_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))


def materialize(
    df: DataFrame, scratch_path: str | None = None, group_rows: int | None = None
) -> DataFrame:
    """Write `df` to a new Parquet table and return a DataFrame that reads it back.

    A table under `scratch_path` is deleted with that directory. Without `scratch_path`, the table
    is retained so that lazy results can read it. `group_rows` caps the rows per Parquet row group.
    """
    spark = df.sparkSession
    path = (
        f"{scratch_path}/{uuid.uuid4().hex}"
        if scratch_path
        else new_run_dir(spark, "corpus")
    )
    limit_arrow_batch_size(spark)
    row_group_options = (
        {"parquet.block.row.count.limit": group_rows} if group_rows else {}
    )
    with configured(spark, SHUFFLE_CLEANUP_CONF):
        df.write.options(**TABLE_OPTIONS, **row_group_options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def load_or_compute(
    spark: SparkSession, cache_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return the completed table in `cache_dir`, or call `compute` and store its result there.

    Each attempt writes to its own subdirectory, so incomplete output is never read.
    """
    attempts = Folder(spark, cache_dir)
    for name in attempts.names("*"):
        if attempts.exists(f"{name}/_SUCCESS"):
            return spark.read.parquet(f"{cache_dir}/{name}")
    return materialize(compute(), cache_dir)
