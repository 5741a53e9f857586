"""Shared streaming helpers for starting queries and keeping exact running distinct user counts."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions import events
from tidewatch.functions.numeric import zero_if_null
from tidewatch.workspace import cached, configured

# State grows with the number of users, so keep it in RocksDB rather than on the executor heap.
DEFAULT_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# A stateful query disables adaptive query execution, but the batch queries in its sink rely on it.
SINK_CONF = {"spark.sql.adaptive.enabled": "true"}

# A condition, or a list of OR-ed conditions. List items also used on their own share that state.
AnyOfConditions = Column | list[Column]

_QUERY_START_LOCK = threading.RLock()


def start_query(
    stream_df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_interval: timedelta | None,
    transform_batch: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that transforms and caches each micro-batch, then writes it if non-empty.

    With a `trigger_interval`, the query runs until stopped. Otherwise it processes the available
    data and terminates.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        output_df = (transform_batch or _clear_sort_order)(batch)
        with configured(batch.sparkSession, SINK_CONF), cached(output_df):
            # count() evaluates every partition, which commits the state even if `write_batch`
            # skips a batch that was already written before a restart.
            if output_df.count():
                write_batch(output_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    if trigger_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{trigger_interval.total_seconds():f} seconds"
        )
    spark = stream_df.sparkSession
    settings = get_state_conf(spark)
    # No-data batches emit finalized groups in append mode, but nothing in update mode.
    settings["spark.sql.streaming.noDataMicroBatches.enabled"] = str(
        output_mode == "append"
    )
    with starting_with(spark, settings):
        return writer.foreachBatch(process_batch).start()


def get_state_conf(
    spark: SparkSession, num_partitions: int | None = None
) -> dict[str, str]:
    """Return `DEFAULT_STATE_CONF` with one state partition per core; session settings override both.

    The partition count is fixed when a query first starts, so size `num_partitions` for growth.
    """
    defaults = DEFAULT_STATE_CONF | {
        SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)
    }
    settings = {key: spark.conf.get(key, value) for key, value in defaults.items()}
    return (
        settings
        if num_partitions is None
        else settings | {SHUFFLE_PARTITIONS_KEY: str(num_partitions)}
    )


@contextmanager
def starting_with(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply `settings` to queries started inside the `with` block; each keeps its own copy."""
    with _QUERY_START_LOCK, configured(spark, settings):
        yield


def with_batch_time(df: DataFrame) -> DataFrame:
    """Add `batch_time`, a timestamp that is constant within a micro-batch and unique to it."""
    return df.withColumn("batch_time", F.current_timestamp())


def is_first_seen_in_batch(condition: AnyOfConditions) -> Column:
    """Return an aggregate that is true if a group first matches `condition` in the current batch.

    Use it in update mode on the output of `with_batch_time`. It replaces `dropDuplicates`, which
    would send all duplicates of a key to one task; an aggregate merges them before the shuffle.
    """
    conditions = condition if isinstance(condition, list) else [condition]
    now = F.current_timestamp()
    seen_times = [
        agg_fn(F.when(cond, F.col("batch_time")))
        for cond in conditions
        for agg_fn in (F.min, F.max)
    ]
    return F.least(*seen_times).eqNullSafe(now) & F.greatest(*seen_times).eqNullSafe(
        now
    )


def flag_first_seen_users(
    df: DataFrame,
    keys: Sequence[str],
    users: Mapping[str, AnyOfConditions],
    tally_by: Sequence[str] = (),
) -> DataFrame:
    """Return an update-mode stream of each batch's users per `keys`, with first-seen flags.

    `users` maps flag names to conditions. A flag is 1 if the batch contains the user's first
    matching row, and 0 otherwise. State expires if `df` has a `deadline` column. With `tally_by`,
    extra rows with a null `user_id` hold the batch's row count (`tally`) across all users for each
    combination of those columns.
    """
    expiry_cols = ["deadline"] if "deadline" in df.columns else []
    user_events_df = with_batch_time(df.where(events.has_user()))
    first_seen_flags = [
        is_first_seen_in_batch(cond).cast("long").alias(name)
        for name, cond in users.items()
    ]
    if not tally_by:
        return (
            user_events_df.groupBy(*keys, *expiry_cols, "user_id")
            .agg(*first_seen_flags)
            .drop(*expiry_cols)
        )

    # Duplicate each row: one copy for its user's group, and one for a per-batch row count.
    exploded_df = user_events_df.withColumn(
        "tallied_at", F.explode(F.array(F.lit(None), "batch_time"))
    )
    is_tally = F.isnotnull("tallied_at")
    if expiry_cols:
        # Spark drops groups behind the watermark, but the row count must include out-of-order rows.
        watermark_metadata = df.schema["deadline"].metadata
        deadline = F.greatest("deadline", "tallied_at")
        exploded_df = exploded_df.withColumn("deadline", deadline).withMetadata(
            "deadline", watermark_metadata
        )
    user_key = F.when(~is_tally, F.col("user_id")).alias("user_id")
    tally_keys = (F.when(is_tally, F.col(name)).alias(name) for name in tally_by)
    return (
        exploded_df.groupBy(*keys, *expiry_cols, user_key, "tallied_at", *tally_keys)
        .agg(*first_seen_flags, F.count_if(is_tally).alias("tally"))
        .withColumns({name: F.when(~is_tally, F.col(name)) for name in users})
        .drop(*expiry_cols, "tallied_at")
    )


def compute_increments(
    df: DataFrame,
    keys: Sequence[str],
    users: Mapping[str, AnyOfConditions],
    counts: Mapping[str, Column],
    tally_by: Sequence[str] = (),
) -> DataFrame:
    """Return an update-mode stream of each batch's count increments per `keys`.

    `users` defines distinct user counts and `counts` defines row counts, each mapping a column name
    to a filter condition. Only the user counts are stateful; see `flag_first_seen_users`.

    Row counts require a second scan of each batch. If every row has a user, avoid it by setting
    `tally_by` to the few columns outside `keys` that the conditions in `counts` reference.
    """
    first_seen_df = flag_first_seen_users(df, keys, users, tally_by).drop("user_id")
    if tally_by:
        count_cols = (
            F.when(cond, F.col("tally")).alias(name) for name, cond in counts.items()
        )
        return first_seen_df.select(*keys, *users, *count_cols)
    row_counts_df = df.select(
        *keys, *(cond.cast("long").alias(name) for name, cond in counts.items())
    )
    return first_seen_df.unionByName(row_counts_df, allowMissingColumns=True)


def sum_increments(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum one batch of `compute_increments` output per `keys`."""
    totals = (
        zero_if_null(F.sum(name)).alias(name)
        for name in batch.columns
        if name not in keys
    )
    return batch.groupBy(*keys).agg(*totals)


def _clear_sort_order(batch: DataFrame) -> DataFrame:
    """Clear the output ordering left by a sort-based aggregate, which prevents caching the batch.

    Unordered batches are returned unchanged: a coalesced task prefers only the host that holds its
    state, not the executor, and any other executor must first reload the state from the checkpoint.
    """
    if batch._jdf.queryExecution().analyzed().outputOrdering().isEmpty():
        return batch
    return batch.coalesce(2**31 - 1)
