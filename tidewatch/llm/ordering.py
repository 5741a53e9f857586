"""Assign global row numbers in sort order, without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.storage import materialize

# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
LOCAL_BITS = 33


def integer_divide(dividend: Column | str, divisor: int) -> Column:
    """Return the integer quotient, which is exact for any long."""
    return F.call_function("div", dividend, F.lit(divisor))


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort `df` globally, adding each row's `partition` id and `local` index within the partition.

    Ties are split by input partition, so heavily repeated sort keys do not cause skew.
    """
    tagged_df = df.withColumn("partition", F.spark_partition_id())
    sorted_df = tagged_df.repartitionByRange(
        *order_by, "partition"
    ).sortWithinPartitions(*order_by)
    local_index = F.monotonically_increasing_id().bitwiseAND(2**LOCAL_BITS - 1)
    return sorted_df.withColumns(
        {"partition": F.spark_partition_id(), "local": local_index}
    )


def global_position(sorted_df: DataFrame) -> Column:
    """Return consecutive zero-based row numbers for a materialized `range_partition_and_sort` result.

    Only the per-partition row counts are collected to the driver.
    """
    row_counts = dict(sorted_df.groupBy("partition").count().collect())
    prefix_sums = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    # Pass the offsets as one string, so that any number of them reach the JVM in a single call.
    offsets = F.split(F.lit(" ".join(map(str, prefix_sums))), " ").cast("array<long>")
    return offsets[F.col("partition")] + F.col("local")


def with_global_position(
    df: DataFrame, order_by: Sequence[Column | str], scratch: str | None = None
) -> DataFrame:
    """Sort and materialize `df`, then add a global `position` column. Ties are ordered arbitrarily."""
    sorted_df = materialize(range_partition_and_sort(df, order_by), scratch)
    return sorted_df.withColumn("position", global_position(sorted_df)).drop(
        "partition", "local"
    )
