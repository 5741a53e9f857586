"""Choose task counts so that the rows per task stay bounded as the logs grow.

Adaptive query execution sizes partitions by compressed shuffle size. It cannot account for rows
replicated after the shuffle, and it never splits an aggregation into more partitions than the
session is configured for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tidewatch.workspace import configured

ROWS_PER_TASK = 1_000_000


def count_for_rows(row_count: int) -> int:
    """Return the number of tasks needed to process at most `ROWS_PER_TASK` rows per task."""
    return math.ceil(row_count / ROWS_PER_TASK)


def count_for_dataframe(rows: DataFrame, copies: int = 1) -> int:
    """Count `rows` and return the task count for `copies` of each row, at least one per core."""
    return max(
        count_for_rows(rows.count() * copies),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


@contextmanager
def dividing(rows: DataFrame) -> Iterator[int]:
    """Temporarily size read and shuffle partitions for `rows`, and yield the partition count.

    Unlike a repartition, this preserves partial aggregation before the shuffle. It overrides the
    session configuration, so it applies only to results materialized inside the `with` block.
    """
    num_partitions = count_for_dataframe(rows)
    conf_overrides = {
        "spark.sql.files.minPartitionNum": str(num_partitions),
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(rows.sparkSession, conf_overrides):
        yield num_partitions
