"""Split a corpus into training shards, stratified by source.

The rows of each source are ranked by a seeded shuffle key (`ticket`). Dividing the rank by the
source's row count gives a fractional rank from 0 to 1, and sorting all rows by it interleaves the
sources proportionally. Any contiguous range of that order therefore has the source distribution of
the full corpus, including every shard and every batch within a shard.

Ranks are computed from ids alone and aggregated into a routing table, which maps ranges of a
source's shuffle keys to partitions (`part`) of the final order. The texts are joined to that table,
shuffled once and sorted within partitions. Only built-in DataFrame operations are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.documents import text_or_empty
from tidewatch.llm.groups import with_group_aggregates
from tidewatch.llm.ordering import with_global_position, integer_divide
from tidewatch.llm.storage import SHUFFLE_CLEANUP_CONF, TABLE_OPTIONS, materialize
from tidewatch.operators.joins import broadcast_if_small
from tidewatch.workspace import configured, scratch_dir

SEED = 2024
MAX_PARTITION_ROWS = 20_000
MAX_PARTITION_BYTES = 64 * 2**20
# A route holds about a dozen numbers. Above this limit, the join shuffles the texts an extra time.
MAX_BROADCAST_ROUTES = 1_000_000
# Duplicate ids are hashed into this many slots to bound the size of their broadcast.
COLLISION_SLOTS = 2**18


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = SEED,
    stratify_by: Sequence[str] = ("source",),
    part_rows: int = MAX_PARTITION_ROWS,
    part_bytes: int = MAX_PARTITION_BYTES,
) -> DataFrame:
    """Add each row's `shard` and its consecutive `slot` within that shard, both 0-based.

    Shard row counts differ by at most one. A source is a distinct value of the `stratify_by`
    columns. The result depends on the rows and `seed`, but not on the input partitioning or on
    `part_rows` and `part_bytes`, the approximate limits on the rows and text bytes sorted per task.
    Output partitions are ordered by shard and slot.

    Null is treated as a regular source. Texts are passed through unchanged, so they may be null,
    empty or of any length. Rows with duplicate texts or null or duplicate ids, including fully
    duplicate rows, are shuffled independently; rows that differ only in other columns may swap
    positions. With fewer rows than shards, some shards are empty. Input columns are preserved
    unless an output column has the same name. Empty input gives empty output.
    """
    if min(num_shards, part_rows, part_bytes) < 1:
        raise ValueError("shards, part_rows and part_bytes must be positive.")
    row_count, total_bytes = docs.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length(text_or_empty())))
    ).first()
    spark = docs.sparkSession
    total_rows = max(row_count, 1)
    # Partitions share the same source distribution, so equal row counts give roughly equal bytes.
    min_partitions = min(
        max(total_rows / part_rows, total_bytes / part_bytes), total_rows
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(min_partitions)
    )
    # Bin the shuffle keys for the range join. Each bin overlaps about two routes of its source.
    key_bin = F.floor(_hash_to_uniform(F.col("ticket.draw")) * num_partitions)
    keyed_df = _with_shuffle_keys(docs, stratify_by, seed).withColumn("cell", key_bin)
    with scratch_dir(spark, "sharding") as scratch_path:
        routes = materialize(
            _build_routing_table(
                keyed_df.drop("document"), num_partitions, scratch_path
            )
        )

    route_window = Window.partitionBy("part", "stratum", "cell").orderBy("ticket")
    partition_window = Window.partitionBy("part").orderBy(_fractional_rank(), "stratum")
    shard = integer_divide(F.col("position") * num_shards, total_rows)
    slot = F.col("position") - integer_divide(
        shard * total_rows + num_shards - 1, num_shards
    )
    sharded_document = (
        F.col("document").withField("shard", shard.cast("int")).withField("slot", slot)
    )
    return (
        keyed_df.join(
            broadcast_if_small(routes, MAX_BROADCAST_ROUTES), ["stratum", "cell"]
        )
        .where(F.col("ticket").between(F.col("first_ticket"), F.col("last_ticket")))
        .repartitionById(num_partitions, "part")
        .withColumn("rank", F.col("first_rank") + F.row_number().over(route_window) - 1)
        .withColumn(
            "position", F.col("rows_before") + F.row_number().over(partition_window) - 1
        )
        .select(sharded_document.alias("document"))
        .select("document.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of `assign_shards` to the new directory `path`, and read it back.

    Each shard is a `shard=...` partition directory. Reading its files in numeric order yields rows
    in `slot` order, so a data loader can read them sequentially.
    """
    spark = sharded_df.sparkSession
    writer = sharded_df.sortWithinPartitions("shard", "slot").write.options(
        **TABLE_OPTIONS
    )
    with configured(spark, SHUFFLE_CLEANUP_CONF):
        writer.partitionBy("shard").parquet(path)
    return spark.read.schema(sharded_df.schema).parquet(path)


def _with_shuffle_keys(
    docs: DataFrame, stratify_by: Sequence[str], seed: int
) -> DataFrame:
    """Return each `document` with its `stratum` and a shuffle key (`ticket`) unique within it."""
    stratum = F.xxhash64(F.lit(seed), *stratify_by, *map(F.isnull, stratify_by))
    id_hash = F.xxhash64(stratum, F.col("doc_id").cast("long"))
    hashed_df = docs.select(F.struct("*"), stratum, id_hash).toDF(
        "document", "stratum", "draw"
    )
    hashed_df = hashed_df.withColumn("clash", F.pmod("draw", F.lit(COLLISION_SLOTS)))
    duplicate_hashes = (
        hashed_df.groupBy("clash", "draw").count().where(F.col("count") > 1)
    )
    collision_slots = materialize(duplicate_hashes.select("clash").distinct())

    keyed_df = hashed_df.withColumn("position", F.lit(-1).cast("long"))
    if not collision_slots.isEmpty():
        # Give rows with potentially duplicate ids a stable position, then rehash them with it.
        colliding_df = hashed_df.join(
            F.broadcast(collision_slots), "clash", "left_semi"
        )
        numbered_df = with_global_position(
            colliding_df, ["draw", F.xxhash64("document.text")]
        )
        rehashed_df = numbered_df.withColumn("draw", F.xxhash64("draw", "position"))
        keyed_df = keyed_df.join(
            F.broadcast(collision_slots), "clash", "left_anti"
        ).unionByName(rehashed_df)
    return keyed_df.select(
        "document", "stratum", F.struct("draw", "position").alias("ticket")
    )


def _build_routing_table(
    shuffle_keys: DataFrame, num_partitions: int, scratch_path: str
) -> DataFrame:
    """Rank the shuffle keys and return the key range for each stratum, bin and target partition."""
    stratum_aggs = {"first": F.min("position"), "size": F.count("*")}
    ranked_df = with_global_position(shuffle_keys, ["stratum", "ticket"], scratch_path)
    routes = materialize(
        with_group_aggregates(
            ranked_df, ["stratum"], stratum_aggs, spread_by="position"
        )
        .withColumn("rank", F.col("position") - F.col("first"))
        .withColumn(
            "part",
            F.least(
                F.floor(_fractional_rank() * num_partitions), F.lit(num_partitions - 1)
            ).cast("int"),
        )
        .groupBy("stratum", "size", "cell", "part")
        .agg(
            F.min("ticket").alias("first_ticket"),
            F.max("ticket").alias("last_ticket"),
            F.min("rank").alias("first_rank"),
            F.count("*").alias("rows"),
        ),
        scratch_path,
    )
    # An unpartitioned window is safe here: its input has only one row per target partition.
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partition_sizes = routes.groupBy("part").agg(F.sum("rows").alias("rows"))
    offsets = partition_sizes.select(
        "part", F.zeroifnull(F.sum("rows").over(preceding_window)).alias("rows_before")
    )
    return routes.drop("rows").join(offsets, "part")


def _fractional_rank() -> Column:
    # Add a per-source offset; otherwise all single-row sources would land in the same shard.
    return (F.col("rank") + _hash_to_uniform(F.col("stratum"))) / F.col("size")


def _hash_to_uniform(hash_col: Column) -> Column:
    return hash_col / 2.0**64 + 0.5
