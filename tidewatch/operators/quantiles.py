"""Exact quantiles of groups that are too large for one task."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidewatch.operators.joins import broadcast_if_small
from tidewatch.workspace import materialize


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    bucket_bits: int,
) -> DataFrame:
    """Return the interpolated quantiles of an integer column for each group of non-null `keys`.

    Spark's `percentile` collects all of a group's values in one task. This function uses two
    passes instead. The first counts rows in buckets of width `2 ** bucket_bits` and finds the
    buckets containing a target rank. The second sorts the distinct values of only those buckets.
    Each task needs at most a group's bucket counts or one bucket's distinct values at a time.
    Null values are ignored.

    `probabilities` maps each output column name to its probability.
    """
    bucketed_values = df.where(F.col(value_col).isNotNull()).select(
        *keys,
        F.col(value_col).alias("value"),
        F.shiftright(value_col, bucket_bits).alias("bucket"),
    )
    ranks = {name: (F.col("size") - 1) * p for name, p in probabilities.items()}
    target_ranks = [
        round_fn(rank) for rank in ranks.values() for round_fn in (F.floor, F.ceil)
    ]

    group_window = Window.partitionBy(*keys)
    target_buckets = (
        bucketed_values.groupBy(*keys, "bucket")
        .count()
        .withColumns(
            {
                "size": F.sum("count").over(group_window),
                "start": _rows_before(group_window.orderBy("bucket")),
            }
        )
        .where(reduce(operator.or_, map(_contains_rank, target_ranks)))
        .drop("count")
    )
    bucket_window = Window.partitionBy(*keys, "bucket").orderBy("value")
    ranked_values = (
        bucketed_values.join(
            broadcast_if_small(materialize(target_buckets)), [*keys, "bucket"]
        )
        .groupBy(*keys, "bucket", "size", "start", "value")
        .count()
        .withColumn("start", F.col("start") + _rows_before(bucket_window))
    )
    return ranked_values.groupBy(*keys).agg(
        *(_interpolate_at_rank(rank).alias(name) for name, rank in ranks.items())
    )


def _rows_before(window: WindowSpec) -> Column:
    return F.sum("count").over(window) - F.col("count")


def _contains_rank(rank: Column) -> Column:
    return (rank >= F.col("start")) & (rank < F.col("start") + F.col("count"))


def _interpolate_at_rank(rank: Column) -> Column:
    lower, upper = (
        F.max(F.when(_contains_rank(round_fn(rank)), F.col("value")))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * F.max(rank - F.floor(rank))
