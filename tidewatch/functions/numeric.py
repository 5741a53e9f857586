"""Rounding, quantiles and conditional sums."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, places: int) -> Column:
    """Round half to even at `places` decimals using double arithmetic, matching NumPy.

    Spark's `round` and `bround` convert to decimal and give different results on some ties.
    """
    return F.rint(value * 10**places) / 10**places


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def quantile_of_sorted(values: Column, size: int, probability: float) -> Column:
    """Return the linearly interpolated quantile of an ascending array of `size` elements."""
    rank = probability * (size - 1)
    lower = F.get(values, math.floor(rank))
    upper = F.get(values, math.ceil(rank))
    return lower + (upper - lower) * (rank % 1)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return zero_if_null(F.sum(F.when(condition, value)))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in columns]
