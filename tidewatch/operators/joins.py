"""Join helpers for data with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 250_000
HEAVY_USER_SHARE = 0.001


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count `df` and add a broadcast hint if it has at most `max_rows` rows.

    Larger inputs are returned unchanged, for a shuffle join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def find_heavy_users(
    per_user: DataFrame, count_col: str, min_share: float = HEAVY_USER_SHARE
) -> list[int]:
    """Return the IDs of users who account for more than `min_share` of the `count_col` total.

    The result has fewer than `1 / min_share` entries.
    """
    total = per_user.agg(F.sum(count_col)).first()[0] or 0
    heavy_users = per_user.where(F.col(count_col) > min_share * total).select("user_id")
    return [user_id for (user_id,) in heavy_users.collect()]


def skew_join_users(
    events: DataFrame, users: DataFrame, heavy_user_ids: Sequence[int]
) -> DataFrame:
    """Inner-join raw `events` to `users` (one row per `user_id`), avoiding skewed partitions.

    The `users` rows for `heavy_user_ids` (see `find_heavy_users`) are broadcast, so their events
    are never shuffled. The remaining events use a broadcast join if `users` is small and a
    shuffle join otherwise.
    """
    is_heavy = F.col("user_id").isin(*heavy_user_ids)
    heavy_joined = events.where(is_heavy).join(
        F.broadcast(users.where(is_heavy)), "user_id"
    )
    remaining_joined = events.where(~is_heavy).join(
        broadcast_if_small(users), "user_id"
    )
    return heavy_joined.unionByName(remaining_joined)


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` with no match in `right` on `keys`, using null-safe equality."""
    join_conditions = [
        F.col(f"own.{key}").eqNullSafe(F.col(f"other.{key}")) for key in keys
    ]
    return left.alias("own").join(right.alias("other"), join_conditions, "left_anti")
