"""Backfill a streaming job by replaying stored logs in ingestion order."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions import utc
from tidewatch.operators import tasks
from tidewatch.sinks.files import Folder
from tidewatch.sources.logs import Log, read_log
from tidewatch.streaming.arrivals import Arrivals, with_ticks
from tidewatch.streaming.batches import (
    SHUFFLE_PARTITIONS_KEY,
    starting_with,
    get_state_conf,
)
from tidewatch.workspace import configured, scratch_dir

POLL_INTERVAL = timedelta(milliseconds=100)
# Delete consumed files between batches, never while the source directory is being listed.
SYNC_CLEANUP_CONF = {"spark.sql.streaming.fileSource.cleaner.numThreads": "0"}
# Each state partition allocates these buffers off-heap, and an executor may hold many partitions.
SMALL_BUFFER_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "8",
    "spark.sql.streaming.stateStore.rocksdb.blockCacheSizeMB": "2",
}
MIN_READ_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
# A stateful aggregation task holds three copies of each group: input, merged and output.
STATE_COPIES = 3
# Timestamps are staged as delta-encoded microseconds, which are far cheaper than Spark's INT96.
TIMESTAMP_COLUMNS = ("time", "ingested_at")
PARQUET_ENCODING_OPTIONS = {"parquet.writer.version": "v2"} | {
    f"parquet.enable.dictionary#{name}": "false" for name in TIMESTAMP_COLUMNS
}


def backfill(
    spark: SparkSession,
    start_job: Callable[[Arrivals, str, timedelta], StreamingQuery],
    logs: Mapping[str, Log],
    output_dir: str,
    period: timedelta = utc.DAY,
    ticks_df: DataFrame | None = None,
) -> StreamingQuery:
    """Replay `logs` through one run of a job with a new `output_dir`; return the finished query.

    Each `period` of `ingested_at` becomes one micro-batch, so state expires as it would in a live
    run. A batch is read with a pushed-down range filter and contains that period's rows from both
    logs and from `ticks_df`. Its files are moved into the source directory with a single rename
    and deleted once consumed.

    Batch size grows with the number of users, and a stream cannot repartition its state, so the
    read and state partition counts are sized up front from the largest batch.
    """
    log_dfs = (
        read_log(spark, log, service, arrivals=True) for service, log in logs.items()
    )
    actions_df = with_ticks(
        reduce(DataFrame.unionByName, log_dfs).drop("day"), ticks_df
    )
    ingested_at = F.col("ingested_at")
    batch_sizes = dict(
        actions_df.groupBy(utc.period_number(ingested_at, period)).count().collect()
    )
    num_partitions = tasks.count_for_rows(
        max(batch_sizes.values(), default=0) * STATE_COPIES
    )
    read_conf, state_conf = _get_parallelism_conf(spark, num_partitions)
    rows_per_file = tasks.ROWS_PER_TASK // STATE_COPIES
    encoded_cols = {name: F.unix_micros(name) for name in TIMESTAMP_COLUMNS}
    decoded_cols = {name: F.timestamp_micros(name) for name in TIMESTAMP_COLUMNS}

    # A file source reads the live session config on every batch, not the query's copy of it.
    with scratch_dir(spark, "replay") as staging_dir, configured(spark, read_conf):
        reader = spark.readStream.schema(actions_df.withColumns(encoded_cols).schema)
        encoded_df = reader.option("cleanSource", "delete").parquet(
            f"{staging_dir}/inbox/*"
        )
        stream_df = encoded_df.withColumns(decoded_cols).withColumn(
            "day", utc.day("time")
        )
        with starting_with(spark, SYNC_CLEANUP_CONF | state_conf):
            query = start_job(
                Arrivals.of_actions(stream_df, ticks_df is not None),
                output_dir,
                POLL_INTERVAL,
            )
        try:
            for period_num in sorted(batch_sizes):
                start, end = (
                    utc.timestamp_lit(utc.EPOCH + n * period)
                    for n in (period_num, period_num + 1)
                )
                # Stage the next batch while the query processes the previous one.
                batch_df = actions_df.where(
                    (ingested_at >= start) & (ingested_at < end)
                ).withColumns(encoded_cols)
                writer = batch_df.write.options(
                    maxRecordsPerFile=rows_per_file, **PARQUET_ENCODING_OPTIONS
                )
                writer.parquet(f"{staging_dir}/next")
                query.processAllAvailable()
                Folder(spark, staging_dir).move("next", f"inbox/{period_num}")
            query.processAllAvailable()
        finally:
            query.stop()
    return query


def _get_parallelism_conf(
    spark: SparkSession, num_partitions: int
) -> tuple[dict[str, str], dict[str, str]]:
    """Return the read and state config overrides needed for at least `num_partitions` tasks."""
    read_partitions = int(
        spark.conf.get(MIN_READ_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    state_partitions = int(get_state_conf(spark)[SHUFFLE_PARTITIONS_KEY])
    buffer_conf = {
        key: spark.conf.get(key, value) for key, value in SMALL_BUFFER_CONF.items()
    }
    return (
        (
            {MIN_READ_PARTITIONS_KEY: str(num_partitions)}
            if num_partitions > read_partitions
            else {}
        ),
        (
            {SHUFFLE_PARTITIONS_KEY: str(num_partitions), **buffer_conf}
            if num_partitions > state_partitions
            else {}
        ),
    )
