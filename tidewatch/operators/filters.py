"""Row filters on stored columns, enabling partition pruning and Parquet predicate pushdown."""

from __future__ import annotations

import operator
from collections.abc import Collection
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import events, utc


def filter_non_null_time(actions: DataFrame) -> DataFrame:
    """Keep rows with a non-null `time`."""
    return actions.where(F.col("time").isNotNull())


def filter_non_null_user_and_time(actions: DataFrame) -> DataFrame:
    """Keep rows with a non-null `user_id` and `time`."""
    return actions.where(events.has_user_and_time())


def filter_non_null_user_and_day(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null `user_id` and `day`. No `time` column is required."""
    return df.where(events.has_user() & F.col("day").isNotNull())


def filter_before(actions: DataFrame, end: date | datetime) -> DataFrame:
    """Keep rows whose `time` is before `end`."""
    return actions.where(_is_before(end))


def filter_time_range(
    actions: DataFrame, start: date | datetime, end: date | datetime
) -> DataFrame:
    """Keep rows whose `time` is in the half-open interval `[start, end)`."""
    return actions.where(_is_at_or_after(start) & _is_before(end))


def filter_days(df: DataFrame, days: Collection[date]) -> DataFrame:
    """Keep rows on any of `days`, filtering on `day` alone if there is no `time` column."""
    if "time" not in df.columns:
        return df.where(F.col("day").isin(*days))
    day_set = set(days)
    range_starts = sorted(day for day in day_set if day - utc.DAY not in day_set)
    range_ends = sorted(
        day + utc.DAY for day in day_set if day + utc.DAY not in day_set
    )
    range_predicates = (
        _is_at_or_after(start) & _is_before(end)
        for start, end in zip(range_starts, range_ends)
    )
    return df.where(reduce(operator.or_, range_predicates, F.lit(False)))


def _is_at_or_after(start: date | datetime) -> Column:
    return (F.col("time") >= utc.timestamp_lit(start)) & (
        F.col("day") >= utc.to_datetime(start).date()
    )


def _is_before(end: date | datetime) -> Column:
    last_day = (utc.to_datetime(end) - datetime.resolution).date()
    return (F.col("time") < utc.timestamp_lit(end)) & (F.col("day") <= last_day)
