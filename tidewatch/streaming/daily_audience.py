"""Streaming daily active users (DAU) for the feed, the messenger, both and either.

Streaming state deduplicates users for the last few days and then expires. Every counted user-day is
also written to a table, which is used to deduplicate the few rows that arrive after that.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidewatch.functions import events, utc
from tidewatch.functions.numeric import sum_columns, zero_if_null
from tidewatch.operators.joins import broadcast_if_small
from tidewatch.sinks import tables
from tidewatch.sinks.versioned import VersionedTable
from tidewatch.streaming.arrivals import Arrivals
from tidewatch.streaming.batches import flag_first_seen_users, start_query
from tidewatch.workspace import materialize

NAME = "daily_audience"
SERVICES = events.SERVICES
KEY_COLUMNS = ("day",)
USER_DAY_COLUMNS = ["day", "user_id"]
DAU_COLUMNS = ("feed_dau", "msg_dau", "app_dau")
COUNT_COLUMNS = (*DAU_COLUMNS, "activity")
SCHEMA = "day date, feed_dau long, msg_dau long, app_dau long, activity long, ingested_at timestamp"
COUNTED_SCHEMA = (
    "user_id long, feed_dau long, msg_dau long, app_dau long, day date, batch long"
)


def start(
    arrivals: Arrivals,
    output_dir: str,
    trigger_interval: timedelta | None = None,
    state_ttl: timedelta = utc.WEEK,
) -> StreamingQuery:
    """Maintain exact DAU counts from rows that may arrive out of order or arbitrarily late.

    A day's state is evicted `state_ttl` after the day ends, which does not affect the results.
    """
    deadline = utc.shift(utc.day_start("day"), utc.DAY + state_ttl)
    dau_conditions = dict(
        zip(DAU_COLUMNS, (events.is_feed(), events.is_messenger(), F.lit(True)))
    )
    first_seen_df = flag_first_seen_users(
        arrivals.until(deadline), KEY_COLUMNS, dau_conditions
    )
    # Every row also takes a stateless path, carrying DAU flags that apply only if it is late.
    count_conditions = dau_conditions | {"activity": F.lit(True)}
    flag_cols = (
        (events.has_user_and_time() & cond).cast("long").alias(name)
        for name, cond in count_conditions.items()
    )
    day = F.coalesce("day", utc.day("ingested_at")).alias("day")
    raw_df = arrivals.rows.select(day, "user_id", *flag_cols, "ingested_at")

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        max_ingested_at = (
            _get_table(batch.sparkSession, output_dir)
            .read()
            .agg(F.max("ingested_at"))
            .scalar()
        )
        is_late = deadline <= F.greatest("ingested_at", max_ingested_at)
        counts_toward_dau = F.isnull("ingested_at") | F.col("late")
        return (
            batch.withColumn("late", is_late)
            .withColumns(
                {
                    name: F.when(counts_toward_dau, F.col(name)).otherwise(0)
                    for name in DAU_COLUMNS
                }
            )
            .groupBy(
                "day", F.when(counts_toward_dau, F.col("user_id")).alias("user_id")
            )
            .agg(
                *_max_aggregates(*DAU_COLUMNS, "late", "ingested_at"),
                *sum_columns("activity"),
            )
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table = _get_table(batch.sparkSession, output_dir)
        path = f"{output_dir}/{NAME}_users"
        if not table.has_batch(batch_id):
            increments_df = materialize(_deduplicate_late_users(batch, path, batch_id))
            counted_users_df = increments_df.where(F.greatest(*DAU_COLUMNS) > 0).select(
                *USER_DAY_COLUMNS, *DAU_COLUMNS
            )
            tables.append_batch(counted_users_df, path, "day", batch_id)
            table.merge(increments_df, batch_id, _aggregate_daily_totals)

    updates_df = first_seen_df.unionByName(raw_df, allowMissingColumns=True)
    checkpoint_dir = f"{output_dir}/checkpoints/{NAME}"
    return start_query(
        updates_df,
        "update",
        write_batch,
        checkpoint_dir,
        trigger_interval,
        aggregate_batch,
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return DAU counts and `activity` for every day, including the current one."""
    both_dau = (F.col("feed_dau") + F.col("msg_dau") - F.col("app_dau")).alias(
        "both_dau"
    )
    daily_df = _get_table(spark, output_dir).read().where(F.col("activity") > 0)
    return daily_df.select(
        "day", "feed_dau", "msg_dau", both_dau, "app_dau", "activity"
    )


def _deduplicate_late_users(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Zero the DAU flags of late rows that an earlier batch already counted for that user-day."""
    late_keys_df = batch.where("late").select(USER_DAY_COLUMNS)
    already_counted_df = (
        tables.read_around(
            late_keys_df, path, StructType.fromDDL(COUNTED_SCHEMA), "day"
        )
        .where(F.col("batch") < batch_id)
        .join(broadcast_if_small(late_keys_df), USER_DAY_COLUMNS, "left_semi")
        .groupBy(USER_DAY_COLUMNS)
        .agg(F.struct(*_max_aggregates(*DAU_COLUMNS)).alias("known"))
    )
    deduplicated_flags = {
        name: F.col(name) * (1 - zero_if_null(f"known.{name}")) for name in DAU_COLUMNS
    }
    return (
        batch.join(already_counted_df, USER_DAY_COLUMNS, "left")
        .withColumns(deduplicated_flags)
        .drop("known")
    )


def _aggregate_daily_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEY_COLUMNS).agg(
        *sum_columns(*COUNT_COLUMNS), *_max_aggregates("ingested_at")
    )


def _max_aggregates(*names: str) -> list[Column]:
    return [F.max(name).alias(name) for name in names]


def _get_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/{NAME}", SCHEMA, utc.month("day"))
