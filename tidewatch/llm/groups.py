"""Add group-level aggregates to each row, using a salted join to handle skewed groups.

Each row is assigned one of a fixed number of salts. A group's aggregates are replicated once per
salt its rows use, so a large group is joined across many tasks, while a small group costs no more
than its own rows. Group sizes need not be computed first, and nothing is broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS_PER_TASK = 8


def with_salt(df: DataFrame, spread_by: Column | str) -> DataFrame:
    """Add a `salt` column by hashing `spread_by`, which should vary within each group."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS_PER_TASK * num_partitions))
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    spread_by: Column | str,
) -> DataFrame:
    """Add `aggregates` to each row, equivalent to a window partitioned by `keys`.

    `df` is read twice, so it should be materialized. Null keys are grouped like any other value.
    """
    salted_df = with_salt(df, spread_by).withColumn("group", F.struct(*keys))
    agg_columns = (agg.alias(name) for name, agg in aggregates.items())
    aggregated_df = salted_df.groupBy("group").agg(
        *agg_columns, F.collect_set("salt").alias("salt")
    )
    replicated_df = aggregated_df.withColumn("salt", F.explode("salt"))
    return (
        salted_df.drop(*aggregates)
        .join(replicated_df, ["group", "salt"])
        .drop("group", "salt")
    )
