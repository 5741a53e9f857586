"""Concurrent users: exact hourly peaks and average concurrency.

A global sweep line over all interval starts and ends would run in a single task. Instead, time is
partitioned into slots as long as the online timeout. Within a slot, a user is online until their
last event from the previous slot expires, and again from their first event in the current slot, so
each slot can be processed independently. The running sum is computed in two stages: within each
second, then across the per-second totals.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import events, utc
from tidewatch.functions.numeric import sum_columns
from tidewatch.operators import filters, tasks

ONLINE_TIMEOUT = 5 * utc.MINUTE


def hourly_peaks(actions: DataFrame, timeout: timedelta = ONLINE_TIMEOUT) -> DataFrame:
    """Return `peak_users`, its earliest timestamp `peak_at` and `avg_users` per scope and hour.

    Each event marks its user as online for the interval `[time, time + timeout)`. Hours with no
    online users are omitted.
    """
    if timeout < utc.SECOND or timeout % utc.SECOND or utc.HOUR % timeout:
        raise ValueError(
            f"linger must be whole seconds that divide an hour, got {timeout}"
        )
    at_micros = F.col("at")
    slot = F.col("slot")
    hour_micros = F.lit(utc.to_micros(utc.HOUR))
    num_partitions = tasks.count_for_dataframe(actions, copies=2)
    second_window = Window.partitionBy("second", "scope").orderBy(at_micros)
    remaining_slot_micros = ((slot + 1) * utc.to_micros(timeout) - at_micros).cast(
        "double"
    )
    # Pack user count and offset in the hour into one sort key, so its max is the earliest peak.
    peak_sort_key = F.sum("step").over(second_window) * hour_micros - F.pmod(
        at_micros, hour_micros
    )
    per_second = (
        _concurrency_deltas(actions, timeout, num_partitions)
        .withColumn("second", F.unix_seconds(F.timestamp_micros(at_micros)))
        .repartition(num_partitions, "second", "scope")
        .withColumn("height", peak_sort_key)
        .groupBy("scope", slot, "second")
        .agg(
            F.max("height").alias("height"),
            F.sum(F.col("step") * remaining_slot_micros).alias("online"),
            *sum_columns("step"),
        )
    )
    slot_window = Window.partitionBy("scope", slot).orderBy("second")
    users_at_second_start = F.sum("step").over(slot_window) - F.col("step")
    peak_offset_micros = F.pmod(-F.col("top"), hour_micros)
    return (
        per_second.withColumn(
            "height", users_at_second_start * hour_micros + F.col("height")
        )
        .groupBy(
            "scope",
            utc.floor(utc.period_from_number(slot, timeout), utc.HOUR).alias(
                "hour_start"
            ),
        )
        .agg(F.max("height").alias("top"), *sum_columns("online"))
        .where(F.col("top") > 0)
        .select(
            "scope",
            "hour_start",
            F.call_function(
                "div", F.col("top") + peak_offset_micros, hour_micros
            ).alias("peak_users"),
            F.timestamp_micros(F.unix_micros("hour_start") + peak_offset_micros).alias(
                "peak_at"
            ),
            (F.col("online") / hour_micros).alias("avg_users"),
        )
    )


def _concurrency_deltas(
    actions: DataFrame, timeout: timedelta, num_partitions: int
) -> DataFrame:
    """Return the change in online users (`step`) per scope and microsecond (`at`).

    The count restarts from 0 in each slot. A slot's users are hashed into `num_partitions` buckets,
    and each bucket emits at most one delta per scope and timestamp.
    """
    slot_micros = utc.to_micros(timeout)
    slot = F.col("slot")
    event_micros = F.unix_micros("time")
    online_at = F.col("comes")
    offline_at = F.col("goes")
    current_and_next_slot = _rows(
        (slot, F.col("first"), None), (slot + 1, None, F.col("last") + slot_micros)
    )
    scope_conditions = {
        events.FEED: events.is_feed(),
        events.MESSENGER: events.is_messenger(),
        events.APP: F.lit(True),
    }
    scope_bounds = (
        F.struct(
            F.lit(scope).alias("scope"),
            F.min(F.when(condition, online_at)).alias("comes"),
            F.max(F.when(condition, offline_at)).alias("goes"),
        )
        for scope, condition in scope_conditions.items()
    )
    presence = (
        filters.filter_non_null_user_and_time(actions)
        .groupBy("service", "user_id", utc.period_number("time", timeout).alias("slot"))
        .agg(F.min(event_micros).alias("first"), F.max(event_micros).alias("last"))
        .select(
            "service", "user_id", current_and_next_slot.alias("slot", "comes", "goes")
        )
        .withColumn("lane", F.pmod(F.xxhash64("user_id"), F.lit(num_partitions)))
        .repartition(num_partitions, slot, "lane")
        .groupBy(slot, "lane", "user_id")
        .agg(F.array(*scope_bounds).alias("spans"))
        .select(slot, "lane", F.inline("spans"))
    )
    has_gap = F.coalesce(offline_at < online_at, F.lit(True))
    carryover_start = F.when(offline_at.isNotNull(), slot * slot_micros)
    deltas = _rows(
        (carryover_start, 1),
        (F.when(has_gap, offline_at), -1),
        (F.when(has_gap, online_at), 1),
    )
    return (
        presence.select("scope", slot, "lane", deltas.alias("at", "step"))
        .where(F.isnotnull("at"))
        .groupBy("scope", slot, "lane", "at")
        .agg(*sum_columns("step"))
        .drop("lane")
    )


def _rows(*rows: tuple) -> Column:
    """Return a `stack` generator expression that emits one row per tuple of columns or literals."""
    return F.stack(F.lit(len(rows)), *(F.lit(value) for row in rows for value in row))
