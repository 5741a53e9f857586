"""Find the exact k-th smallest key of a table without a global sort or shuffle.

Each partition reports the median and count of its remaining keys. The count-weighted median of
those medians has at least a quarter of all remaining keys on either side. Each iteration therefore
discards at least a quarter, regardless of partitioning, until the pivot is the k-th key (Saukas and
Song, "A note on parallel selection on coarse-grained multicomputers", 1999).
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.storage import materialize
from tidewatch.workspace import scratch_dir

Key = tuple[int, ...]
PARTITION_STATS_SCHEMA = "side long, size long, at array<long>"

# To bound task memory, each chunk of this many Arrow batches is treated as a separate partition.
BATCHES_PER_CHUNK = 100
# Rematerialize the remaining keys once they shrink by this factor, to keep the total scan cost low.
REDUCTION_FACTOR = 32


class PivotSide(NamedTuple):
    """Count and weighted median of medians of the keys on one side of a pivot."""

    size: int
    median: Key | None


def kth_smallest(keys: DataFrame, k: int) -> Key:
    """Return the `k`-th smallest row (1-based) of `keys`, ordered by all columns.

    Columns must be non-null longs. Duplicate rows are allowed. `keys` is scanned multiple times.
    """
    key = F.array(*keys.columns)
    pivot = (-(2**63),) * len(keys.columns)
    materialized_size = None
    with scratch_dir(keys.sparkSession, "selection") as scratch_path:
        while True:
            below, equal, above = split(keys, pivot)
            if not 0 < k <= below.size + equal.size + above.size:
                raise ValueError("k must be between 1 and the number of keys.")
            if k <= below.size:
                keys, remaining = keys.where(key < key_literal(pivot)), below
            elif k > below.size + equal.size:
                keys, remaining = keys.where(key > key_literal(pivot)), above
                k -= below.size + equal.size
            else:
                return pivot
            pivot, materialized_size = (
                remaining.median,
                materialized_size or remaining.size,
            )
            if remaining.size * REDUCTION_FACTOR <= materialized_size:
                keys, materialized_size = (
                    materialize(keys, scratch_path),
                    remaining.size,
                )


def key_literal(key: Key) -> Column:
    """Return `key` as an array literal, for comparison with an array of key columns."""
    return F.lit(list(key)).cast("array<long>")


def split(keys: DataFrame, pivot: Key) -> tuple[PivotSide, PivotSide, PivotSide]:
    """Summarize keys below, at and above `pivot` in one pass, using three rows per partition."""
    partition_stats = keys.mapInArrow(
        partial(_partition_medians, pivot=pivot), PARTITION_STATS_SCHEMA
    ).collect()
    medians = sorted(
        (tuple(median), side, size) for side, size, median in partition_stats
    )

    def summarize_side(target_side: int) -> PivotSide:
        side_medians = [
            (median, size) for median, side, size in medians if side == target_side
        ]
        cumulative_sizes = list(accumulate(size for _, size in side_medians))
        if not cumulative_sizes:
            return PivotSide(0, None)
        return PivotSide(
            cumulative_sizes[-1],
            side_medians[
                bisect_left(cumulative_sizes, (cumulative_sizes[-1] + 1) // 2)
            ][0],
        )

    return summarize_side(-1), summarize_side(0), summarize_side(1)


def _partition_medians(
    batches: Iterator[pa.RecordBatch], pivot: Key
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        table = pa.Table.from_batches(chunk)
        sorted_table = table.sort_by(
            [(name, "ascending") for name in table.column_names]
        )
        key_at, indices = partial(_key_at, sorted_table), range(len(sorted_table))
        left, right = (
            bisect_fn(indices, pivot, key=key_at)
            for bisect_fn in (bisect_left, bisect_right)
        )
        sides = {-1: indices[:left], 0: indices[left:right], 1: indices[right:]}
        for side, rows in sides.items():
            if rows:
                median = key_at(rows[(len(rows) - 1) // 2])
                yield pa.record_batch(
                    {"side": [side], "size": [len(rows)], "at": [median]}
                )


def _key_at(table: pa.Table, row: int) -> Key:
    return tuple(column[row].as_py() for column in table.columns)
