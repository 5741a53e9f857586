"""Build the history of each user's acquisition source (ads or organic) as validity periods.

Sorting by user would send all rows of a shared account to one task. To avoid that skew, runs of
the same source are built within short time slots, and only each slot's first and last runs are
merged across slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import events, utc
from tidewatch.functions.numeric import sum_columns
from tidewatch.operators import filters

SLOT_WIDTH = 10 * utc.MINUTE
USER_SLOT_KEYS = ["user_id", "day", "slot"]
PERIOD_COLUMNS = ["user_id", "valid_from", "valid_to", "source", "events"]


def claims(actions: DataFrame) -> DataFrame:
    """Aggregate ads and organic events into `by_ads` and `events` per `USER_SLOT_KEYS` and `time`."""
    attributed_df = filters.filter_non_null_user_and_time(actions).where(
        F.col("source").isin(*events.SOURCES)
    )
    by_ads = F.col("source") == events.ADS
    slot = utc.period_of_day("time", SLOT_WIDTH)
    return _resolve_source_per_timestamp(
        attributed_df.withColumns({"slot": slot, "by_ads": by_ads, "events": F.lit(1)})
    )


def build_slot_periods(claims_df: DataFrame) -> DataFrame:
    """Group the output of `claims` into runs of the same source within each slot.

    `opens_slot` flags the first run in a slot. The last run in a slot has a null `valid_to`.
    """
    slot_window = Window.partitionBy(USER_SLOT_KEYS).orderBy("time")
    source = F.when(F.col("by_ads"), events.ADS).otherwise(events.ORGANIC)
    return (
        _resolve_source_per_timestamp(claims_df)
        .withColumn("changes", F.col("by_ads") != F.lag("by_ads").over(slot_window))
        .withColumn("run", F.count_if("changes").over(slot_window))
        .groupBy(*USER_SLOT_KEYS, "run", source.alias("source"))
        .agg(F.min("time").alias("time"), *sum_columns("events"))
        .withColumns(
            {"valid_from": F.col("time"), "valid_to": F.lead("time").over(slot_window)}
        )
        .select(*PERIOD_COLUMNS, "day", "slot", (F.col("run") == 0).alias("opens_slot"))
    )


def merge_slot_periods(runs: DataFrame) -> DataFrame:
    """Merge the runs from `build_slot_periods` across slot boundaries into periods.

    Only a user's latest period has a null `valid_to`.
    """
    is_boundary_run = F.col("opens_slot") | F.isnull("valid_to")
    # A slot's interior runs are already complete periods, so each gets its own window partition.
    user_window = Window.partitionBy("user_id", "apart").orderBy("valid_from")
    cumulative_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_continuation = F.col("opens_slot") & F.col("source").eqNullSafe(
        F.lag("source").over(user_window)
    )
    # Keep each period's first run; derive its end and event count from the next period's first run.
    period_starts_df = (
        runs.withColumn("apart", F.when(~is_boundary_run, F.col("valid_from")))
        .withColumns(
            {
                "continues": is_continuation,
                "last_end": F.coalesce(
                    F.lag("valid_to").over(user_window), "valid_from"
                ),
                "events_before": F.sum("events").over(cumulative_window)
                - F.col("events"),
                "all_events": F.sum("events").over(unbounded_window),
            }
        )
        .where(~F.col("continues"))
    )
    period_end = F.coalesce("valid_to", F.lead("last_end").over(user_window))
    cumulative_events = F.coalesce(
        F.lead("events_before").over(user_window), "all_events"
    )
    periods_df = period_starts_df.withColumns(
        {"valid_to": period_end, "events": cumulative_events - F.col("events_before")}
    )
    return periods_df.select(PERIOD_COLUMNS)


def _resolve_source_per_timestamp(claims_df: DataFrame) -> DataFrame:
    """Aggregate to one row per user and timestamp. Ads take precedence if both sources appear."""
    by_ads = F.max("by_ads").alias("by_ads")
    return claims_df.groupBy(*USER_SLOT_KEYS, "time").agg(
        by_ads, *sum_columns("events")
    )
