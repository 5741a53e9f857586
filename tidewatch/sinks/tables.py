"""Plain partitioned Parquet tables, for outputs that can be recomputed on retry."""

from __future__ import annotations

import re
import secrets
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.sinks.files import Folder

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(null_cols).limit(0)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with the given schema, or return an empty DataFrame if it does not exist."""
    if not Folder(spark, path).exists():
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def read_around(
    df: DataFrame,
    path: str,
    schema: StructType,
    partition_col: str,
    partitions: Collection[str] | None = None,
) -> DataFrame:
    """Read the table partitions whose values appear in `df`, without listing any others.

    Pass the values of `partition_col` as `partitions`, if known, to avoid scanning `df`.
    """
    spark = df.sparkSession
    table_dir = Folder(df.sparkSession, path)
    if partitions is None and table_dir.exists():
        partitions = [
            value
            for (value,) in df.select(F.col(partition_col).cast("string"))
            .distinct()
            .collect()
        ]
    folders = [
        f"{path}/{partition_col}={value}"
        for value in partitions or ()
        if table_dir.exists(f"{partition_col}={value}")
    ]
    if not folders:
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*folders)
        .select(schema.names)
    )


def replace_table(df: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> None:
    """Overwrite the entire table with `df`."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_cols).parquet(path)


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    scope_df: DataFrame | None = None,
    tiny: bool = False,
    balanced: bool = False,
) -> None:
    """Overwrite the partitions present in `df` and leave the others unchanged.

    The `partition_cols` of `scope_df` identify every partition this write is responsible for. Any
    that receive no rows are truncated, so a rerun does not leave stale rows behind.

    Set `tiny` when each partition has only a few rows. File creation then dominates the cost, so
    the write is spread across cores instead of sized by bytes, which would yield a single task.
    Set `balanced` when `df` is evenly distributed and spans few table partitions, to write it
    without a shuffle.
    """
    spark = df.sparkSession
    table_dir = Folder(spark, path)
    scoped_partitions = (
        []
        if scope_df is None or not table_dir.exists()
        else _partition_names(scope_df, partition_cols)
    )
    old_files = {
        name: table_dir.last_name(f"{name}/part-*") for name in scoped_partitions
    }

    if tiny:
        df = df.repartition(spark.sparkContext.defaultParallelism, *partition_cols)
    elif not balanced:
        df = _rebalance(df, partition_cols)
    writer = df.write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_cols
    ).parquet(path)

    for name, old_file in old_files.items():
        if old_file is not None and table_dir.exists(f"{name}/{old_file}"):
            replace_table(
                empty_table(spark, df.drop(*partition_cols).schema), f"{path}/{name}"
            )


def append(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Append `df` to the table as new files."""
    # Hadoop stages files under the attempt ID (0 by default) and commits everything it finds there.
    # A unique ID prevents this write from committing files left behind by a killed job.
    attempt_id = secrets.randbelow(2**31 - 1) + 1
    writer = _rebalance(df, partition_cols).write.option(
        "mapreduce.job.application.attempt.id", attempt_id
    )
    writer.mode("append").partitionBy(*partition_cols).parquet(path)


def append_batch(
    df: DataFrame, path: str, partition_col: str, batch_id: int, balanced: bool = False
) -> None:
    """Write a micro-batch to its own `batch=` partitions, which are overwritten on replay."""
    batch_df = df.withColumn("batch", F.lit(batch_id))
    replace_partitions(batch_df, path, [partition_col, "batch"], balanced=balanced)


def append_missing(
    df: DataFrame, path: str, partition_col: str, keys: Sequence[str]
) -> None:
    """Append the rows whose `keys`, which must be non-null, are not yet in their partition.

    This is idempotent: a retry after a partial failure appends only the rows still missing.
    """
    existing_df = read_around(df, path, df.schema, partition_col)
    append(
        df.join(existing_df, [partition_col, *keys], "left_anti").select(df.columns),
        path,
        [partition_col],
    )


def _partition_names(df: DataFrame, partition_cols: Sequence[str]) -> list[str]:
    def format_partition_dir(column: str, value: object) -> str:
        name = NULL_PARTITION if value is None else str(value)
        if not re.fullmatch(r"[A-Za-z0-9_-]+", name):
            raise ValueError(
                f"{name!r} is no plain folder name for the partition column {column}"
            )
        return f"{column}={name}"

    return [
        "/".join(map(format_partition_dir, partition_cols, values))
        for values in df.select(*partition_cols).distinct().collect()
    ]


def _rebalance(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Hint AQE to coalesce small partitions and split skewed ones across multiple writers."""
    return df.hint("rebalance", *partition_cols)
