"""Sessionization and last-touch attribution of messages to feed actions.

Sorting each user's rows would send all of a shared account's data to one task. To avoid that skew,
both operators first bucket time into slots as long as their gap, since a row depends only on the
rows within that gap.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import events, utc
from tidewatch.functions.numeric import sum_columns
from tidewatch.operators import filters

SESSION_GAP = timedelta(minutes=30)
SPAN_COLUMNS = ("session_start", "session_end")


def build_session_fragments(
    actions: DataFrame, aggregates: Sequence[Column], gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate each user's rows to one span per time slot, computing `aggregates` for each.

    Rows in the same slot are less than `gap` apart, so a fragment never crosses a session boundary.
    """
    return (
        filters.filter_non_null_user_and_time(actions)
        .groupBy("user_id", utc.period_number("time", gap).alias("slot"))
        .agg(
            F.min("time").alias("session_start"),
            F.max("time").alias("session_end"),
            *aggregates,
        )
        .drop("slot")
    )


def merge_spans(
    spans: DataFrame, gap: timedelta = SESSION_GAP, by: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Merge each group's spans that overlap or are at most `gap` apart, summing their counts."""
    span_window = Window.partitionBy(*by).orderBy(*SPAN_COLUMNS)
    max_previous_end = F.max("session_end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.col("session_start") > utc.shift(max_previous_end, gap)
        )
        .withColumn("session", F.count_if("opens").over(span_window))
        .groupBy(*by, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sum_columns(*spans.drop(*by, *SPAN_COLUMNS).columns),
        )
        .drop("session")
    )


def sessionize(actions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Split each user's events from both logs into sessions on inactivity longer than `gap`."""
    counts = [
        F.count_if(events.is_feed()).alias("feed_events"),
        events.messages(),
        events.count_likes(),
    ]
    return merge_spans(build_session_fragments(actions, counts, gap), gap)


def attribute_messages(
    actions: DataFrame, lookback: timedelta = SESSION_GAP
) -> DataFrame:
    """Count each day's messages by their sender's latest view or like within `lookback`.

    Likes take precedence on timestamp ties. `last_action` is `none` for unattributed messages.
    """
    is_trigger = events.is_view() | events.is_like()
    events_by_time = (
        filters.filter_non_null_user_and_time(actions)
        .where(is_trigger | events.is_messenger())
        .groupBy("user_id", "time")
        .agg(F.max(events.is_like()).alias("liked"), events.messages())
        .withColumn("slot", utc.period_number("time", lookback))
    )
    last_like_time = F.max(F.when(events.is_like(), F.col("time")))
    previous_slot_triggers = (
        filters.filter_non_null_user_and_time(actions)
        .where(is_trigger)
        .groupBy("user_id", (utc.period_number("time", lookback) + 1).alias("slot"))
        .agg(
            last_like_time.eqNullSafe(F.max("time")).alias("liked"),
            F.max("time").alias("time"),
        )
    )
    running_window = (
        Window.partitionBy("user_id", "slot")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    trigger_time = F.max(F.when(F.col("liked").isNotNull(), F.col("time"))).over(
        running_window
    )
    sent_messages = (
        events_by_time.unionByName(previous_slot_triggers, allowMissingColumns=True)
        .withColumns(
            {
                "gap": utc.micros_between(trigger_time, "time"),
                "liked": F.last("liked", ignorenulls=True).over(running_window),
            }
        )
        .where(F.col("messages") > 0)
        .withColumn(
            "gap", F.when(F.col("gap") <= utc.to_micros(lookback), F.col("gap") / 1e6)
        )
    )
    last_action = (
        F.when(F.col("gap").isNull(), "none")
        .when(F.col("liked"), events.LIKE)
        .otherwise(events.VIEW)
    )
    return sent_messages.groupBy(
        utc.day("time").alias("day"), last_action.alias("last_action")
    ).agg(
        F.sum("messages").alias("messages"),
        F.count_distinct("user_id").alias("users"),
        (F.sum(F.col("gap") * F.col("messages")) / F.sum("messages")).alias(
            "avg_gap_seconds"
        ),
    )
