"""Incrementally maintained per-user rollup tables that avoid rescanning the raw history."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import events, utc
from tidewatch.functions.numeric import sum_columns
from tidewatch.operators import filters
from tidewatch.sinks.layered import LayeredTable
from tidewatch.sinks.versioned import VersionedTable

USER_DAY_KEY = ("service", "user_id", "source", "day")
BATCH_PREFIX = "through-"

Table = VersionedTable | LayeredTable


def get_high_watermark(table: Table) -> datetime | None:
    """Return the latest ingestion time loaded into a table from `iter_weekly_batches`."""
    watermark_micros = table.last_batch(BATCH_PREFIX)
    return None if watermark_micros is None else utc.from_micros(int(watermark_micros))


def iter_weekly_batches(
    actions: DataFrame, table: Table, complete_until: datetime | None = None
) -> Iterator[tuple[DataFrame, str, list[str]]]:
    """Yield the rows, batch ID and event days of each ingestion week not yet loaded into `table`.

    The batch ID holds the batch's latest `ingested_at`. The next call resumes from that watermark,
    even mid-week or after an interruption. If the logs are still being written, set
    `complete_until` to the ingestion time before which both logs are complete.
    """
    ingested_at = F.col("ingested_at")
    if (watermark := get_high_watermark(table)) is not None:
        actions = actions.where(ingested_at > utc.timestamp_lit(watermark))
    if complete_until is not None:
        actions = actions.where(ingested_at < utc.timestamp_lit(complete_until))
    weeks = actions.groupBy(utc.week_start(utc.day(ingested_at)).alias("monday")).agg(
        F.unix_micros(F.max(ingested_at)), F.collect_set("day").cast("array<string>")
    )
    for week_start, end_micros, days in weeks.orderBy("monday").collect():
        if week_start is None:
            raise ValueError("Rows without ingested_at belong to no batch.")
        in_week = ingested_at.between(
            utc.timestamp_lit(week_start),
            utc.timestamp_lit(utc.from_micros(end_micros)),
        )
        yield actions.where(in_week), f"{BATCH_PREFIX}{end_micros}", days


@dataclass(frozen=True)
class Rollup:
    """A persisted aggregate of the logs.

    `summarize` maps a batch of actions to the table's schema, and `combine` reduces stored and new
    rows to one per key. The result is independent of batch boundaries and order. If `by_day` is
    set, a batch rewrites only the day partitions it affects; otherwise it is added as a new layer.
    """

    name: str
    schema: str
    by_day: bool
    summarize: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]

    def table(self, spark: SparkSession, output_dir: str) -> Table:
        """Return the table that stores this rollup."""
        path = f"{output_dir}/{self.name}"
        if self.by_day:
            return VersionedTable(spark, path, self.schema, F.col("day"))
        return LayeredTable(spark, path, self.schema, self.combine)

    def apply(
        self,
        actions: DataFrame,
        batch_id: str,
        output_dir: str,
        days: Collection[str] | None = None,
    ) -> None:
        """Merge one batch of actions, skipping it if `batch_id` has already been applied."""
        updates = self.summarize(filters.filter_non_null_user_and_time(actions))
        table = self.table(actions.sparkSession, output_dir)
        if self.by_day:
            table.merge(updates, batch_id, self.combine, days)
        else:
            table.add(updates, batch_id)

    def catch_up(
        self,
        actions: DataFrame,
        output_dir: str,
        complete_until: datetime | None = None,
    ) -> DataFrame:
        """Apply the weekly batches ingested since the last call and return the updated table."""
        table = self.table(actions.sparkSession, output_dir)
        for batch_df, batch_id, days in iter_weekly_batches(
            actions, table, complete_until
        ):
            self.apply(batch_df, batch_id, output_dir, days)
        return table.read()


def _to_user_days(actions: DataFrame) -> DataFrame:
    return actions.select(
        *USER_DAY_KEY,
        F.lit(1).alias("events"),
        F.when(events.is_view(), 1).otherwise(0).alias("views"),
        F.when(events.is_like(), 1).otherwise(0).alias("likes"),
        F.col("time").alias("first_time"),
        F.col("time").alias("last_time"),
    )


def _combine_user_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*USER_DAY_KEY).agg(
        *sum_columns("events", "views", "likes"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def _to_first_seen(actions: DataFrame) -> DataFrame:
    # The later min over a struct needs a sort, so reduce the row count with a hash aggregate first.
    return actions.groupBy(
        "service", "user_id", F.col("source").alias("first_source")
    ).agg(
        F.min("time").alias("first_time"),
        utc.day(F.min("time")).alias("first_day"),
        F.max("time").alias("last_time"),
    )


def _combine_first_seen(rows: DataFrame) -> DataFrame:
    # Structs compare field by field: by time, then by source with nulls last.
    earliest = F.min(
        F.struct(
            "first_time", F.isnull("first_source").alias("unknown"), "first_source"
        )
    )
    return rows.groupBy("service", "user_id").agg(
        earliest["first_time"].alias("first_time"),
        F.min("first_day").alias("first_day"),
        earliest["first_source"].alias("first_source"),
        F.max("last_time").alias("last_time"),
    )


# Each user's activity per source and day. A late-arriving row updates only its own day partition.
USER_DAYS = Rollup(
    name="user_days",
    schema=(
        "service string, user_id long, source string, day date, events long, views long,"
        " likes long, first_time timestamp, last_time timestamp"
    ),
    by_day=True,
    summarize=_to_user_days,
    combine=_combine_user_days,
)

# Each user's first and last event per service. A late-arriving row can replace the first event.
FIRST_SEEN = Rollup(
    name="first_seen",
    schema=(
        "service string, user_id long, first_time timestamp, first_day date, first_source string,"
        " last_time timestamp"
    ),
    by_day=False,
    summarize=_to_first_seen,
    combine=_combine_first_seen,
)
