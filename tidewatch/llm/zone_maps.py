"""Top-k vector search within score windows, using zone maps to skip blocks that cannot match.

Vectors are sorted and stored in *blocks*, one per Parquet row group. A block's *zone map* holds the
minimum and maximum of every component and of the label. Interval arithmetic on these bounds the
inner product of any vector with all of the block's members, so a block whose bounds do not overlap
a window is neither read nor scored for it.

An *anchor* is a query vector with score windows that share its bounds and inner products. Adjacent
anchors are grouped into *batches*. A block is replicated to each batch with an overlapping window,
and a task processes one batch and one *stripe* of consecutive blocks. Neither side is broadcast.

When pruning is ineffective, every batch needs a copy of the whole index. Batches therefore run in
rounds (waves), and each round's shuffle is released before the next begins. This limits executor
disk usage to a small multiple of the index size, regardless of the number of anchors.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.arrays import run_bounds
from tidewatch.llm.ordering import (
    LOCAL_BITS,
    range_partition_and_sort,
    with_global_position,
    global_position,
    integer_divide,
)
from tidewatch.llm.storage import materialize
from tidewatch.llm.vectors import (
    GREATEST,
    LEAST,
    BOUND_TOLERANCE,
    pairwise_inner_products,
    as_matrix,
    keep_top_k,
    max_dimension,
)
from tidewatch.operators.joins import broadcast_if_small

# Anchors per batch and zone maps per page, as multiples of `block_rows`.
BLOCKS_PER_BATCH = 8
BLOCKS_PER_PAGE = 4
BLOCKS_PER_STRIPE = 32
SCAN_STEP = 256
# A round shuffles at most this multiple of the index's row count, unless it is a single batch.
MAX_COPIES_PER_ROUND = 3
# Maximum number of block ids pushed down as an IN filter, which lets the scan skip other blocks.
NAMED_BLOCKS = 1024

MEMBER_COLUMNS = ["vec_id", "label", "vector"]
ANCHOR_COLUMNS = [*MEMBER_COLUMNS, "low", "high"]
BLOCK_KEY_COLUMNS = ["stripe", "block"]
ZONE_MAP_SCHEMA = (
    "least_label long, greatest_label long, lows array<long>, highs array<long>"
)


class ZoneMaps(NamedTuple):
    """Zone maps stored as arrays, with one row per block."""

    least_label: np.ndarray
    greatest_label: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class Anchors(NamedTuple):
    """Anchors stored as arrays. Each has a row of score windows, from `low` to `high` inclusive.

    `number` is a window's flat index across all anchors loaded from the same table.
    """

    vec_id: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    low: np.ndarray
    high: np.ndarray
    number: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int) -> Anchors:
        """Build anchors with `width` components from a table. Pad short rows with empty windows."""
        num_windows = max_dimension(table["low"])
        return cls(
            table["vec_id"].to_numpy(),
            table["label"].to_numpy(),
            as_matrix(table["vector"], width),
            as_matrix(table["low"], num_windows, GREATEST),
            as_matrix(table["high"], num_windows, LEAST),
            np.arange(len(table) * num_windows).reshape(-1, num_windows),
        )

    def take(self, indices: np.ndarray | slice) -> Anchors:
        """Return the anchors at `indices`."""
        return self._make(column[indices] for column in self)

    def may_meet(self, zones: ZoneMaps, same_label: bool) -> np.ndarray:
        """Return an anchor-by-zone mask of the zones that may hold a match for any window."""
        vector, lows, highs = (
            m.astype(np.float64) for m in (self.vector, zones.lows, zones.highs)
        )
        margins = (highs - lows) / 2 + BOUND_TOLERANCE * np.maximum(highs, -lows)
        center = vector @ (lows + highs).T / 2
        radius = np.abs(vector) @ margins.T
        lower, upper = (
            np.clip(center + sign * radius, LEAST, GREATEST) for sign in (-1, 1)
        )
        label = self.label[:, None]
        if same_label:
            label_mask = (zones.least_label <= label) & (label <= zones.greatest_label)
        else:
            label_mask = (zones.least_label != label) | (label != zones.greatest_label)
        overlaps_window = np.zeros_like(label_mask)
        for low, high in zip(self.low.T, self.high.T):
            overlaps_window |= (upper >= low[:, None]) & (lower <= high[:, None])
        return label_mask & overlaps_window


@dataclass(frozen=True)
class BlockIndex:
    """An index of vectors (`members`) sorted by the `order` columns, with zone maps (`zones`).

    Index tables and search results are stored in the `scratch` directory.
    """

    members: DataFrame
    zones: DataFrame
    order: Sequence[str]
    block_rows: int
    scratch: str

    @classmethod
    def build(
        cls, vectors: DataFrame, order: Sequence[str], block_rows: int, scratch: str
    ) -> BlockIndex:
        """Index rows that have non-null, long-valued `MEMBER_COLUMNS` and the `order` columns."""
        partition_offset = F.shiftleft(F.col("partition").cast("long"), LOCAL_BITS)
        blocked = range_partition_and_sort(vectors, order).withColumn(
            "block", partition_offset + integer_divide("local", block_rows)
        )
        stored = materialize(blocked.drop("stripe"), scratch, group_rows=block_rows)
        # Assign stripes by row position, so the short blocks of small partitions share a stripe.
        block_start = global_position(stored) - F.col("local") % block_rows
        striped = stored.withColumn(
            "stripe", integer_divide(block_start, BLOCKS_PER_STRIPE * block_rows)
        )
        members = striped.drop("partition", "local")
        zone_schema = f"stripe long, block long, {ZONE_MAP_SCHEMA}"
        zones = materialize(
            members.select(*BLOCK_KEY_COLUMNS, *MEMBER_COLUMNS).mapInArrow(
                _build_zone_maps, zone_schema
            ),
            scratch,
        )
        return cls(members, zones, order, block_rows, scratch)

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the anchors that have a match, with each window's top `k` members in `found`.

        An anchor has the `MEMBER_COLUMNS`, plus its window bounds in the arrays `low` and `high`.
        It matches members with a different label or, with `same_label`, members with the same
        label and a different id. `found` is a sorted array of structs with a 0-based `window`,
        a 1-based `rank`, `found_id` and `score`.
        """
        batch = integer_divide("position", BLOCKS_PER_BATCH * self.block_rows)
        anchors = with_global_position(anchors, self.order, self.scratch).withColumn(
            "batch", batch
        )
        block_reads = materialize(self.reads(anchors, same_label), self.scratch)
        output_dir = f"{self.scratch}/waves-{uuid.uuid4().hex}"
        for first_batch, last_batch in self.waves(block_reads):
            in_round = F.col("batch").between(first_batch, last_batch)
            matches = self._search_wave(
                anchors.where(in_round), block_reads.where(in_round), k, same_label
            )
            materialize(matches, output_dir)
        reader = anchors.sparkSession.read.schema(matches.schema)
        return reader.parquet(output_dir, recursiveFileLookup=True)

    def waves(self, block_reads: DataFrame) -> list[tuple[int, int]]:
        """Return the first and last batch of each round. There is always at least one round."""
        shuffled_blocks = F.count("*") + BLOCKS_PER_BATCH * F.count_distinct("stripe")
        rounds = []
        remaining = 0
        capacity = MAX_COPIES_PER_ROUND * self.zones.count()
        for batch, load in sorted(
            block_reads.groupBy("batch").agg(shuffled_blocks).collect()
        ):
            first_batch, remaining = (
                (rounds.pop()[0], remaining) if load <= remaining else (batch, capacity)
            )
            rounds.append((first_batch, batch))
            remaining -= load
        return rounds or [(0, 0)]

    def reads(self, anchors: DataFrame, same_label: bool) -> DataFrame:
        """Return the `stripe` and `block` of every block that each `batch` must read."""
        num_pages = max(
            math.ceil(self.zones.count() / (BLOCKS_PER_PAGE * self.block_rows)), 1
        )
        num_batches = anchors.agg(F.zeroifnull(F.max("batch")) + 1).first()[0]
        page_ids, batch_ids = (
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1)))
            for n in (num_pages, num_batches)
        )
        replicated_anchors = anchors.select(
            "batch", *ANCHOR_COLUMNS, page_ids.alias("page")
        )
        paged_zones = self.zones.withColumn(
            "page", F.pmod(F.xxhash64("block"), F.lit(num_pages))
        )
        replicated_zones = paged_zones.withColumn("batch", batch_ids)
        group_keys = ["batch", "page"]
        cogrouped = replicated_anchors.groupBy(group_keys).cogroup(
            replicated_zones.groupBy(group_keys)
        )
        return cogrouped.applyInArrow(
            lambda batch, page: _prune_blocks(batch, page, same_label),
            "batch long, stripe long, block long",
        )

    def _search_wave(
        self, anchors: DataFrame, block_reads: DataFrame, k: int, same_label: bool
    ) -> DataFrame:
        tiles = block_reads.select("batch", "stripe").distinct()
        tile_anchors = anchors.select("batch", "position", *ANCHOR_COLUMNS).join(
            tiles, "batch"
        )
        tile_members = self._blocks(block_reads).join(
            broadcast_if_small(block_reads), BLOCK_KEY_COLUMNS
        )
        cogrouped = tile_anchors.groupBy(tiles.columns).cogroup(
            tile_members.groupBy(tiles.columns)
        )
        matches = cogrouped.applyInArrow(
            lambda batch, members: _search_tile(batch, members, k, same_label),
            "position long, window long, found_id long, score long",
        )
        by_score = Window.partitionBy("position", "window").orderBy(
            F.desc("score"), "found_id"
        )
        top_k = matches.withColumn("rank", F.row_number().over(by_score)).where(
            F.col("rank") <= k
        )
        sorted_matches = F.sort_array(
            F.collect_list(F.struct("window", "rank", "found_id", "score"))
        )
        matches_by_anchor = top_k.groupBy("position").agg(sorted_matches.alias("found"))
        return anchors.join(matches_by_anchor, "position").drop("position", "batch")

    def _blocks(self, block_reads: DataFrame) -> DataFrame:
        members = self.members.select(*BLOCK_KEY_COLUMNS, *MEMBER_COLUMNS)
        required_blocks = (
            block_reads.select("block").distinct().limit(NAMED_BLOCKS + 1).collect()
        )
        if len(required_blocks) > NAMED_BLOCKS:
            return members
        return members.where(
            F.col("block").isin([block for (block,) in required_blocks])
        )


def iter_blocks(
    members: pa.Table | pa.RecordBatch,
) -> Iterator[pa.Table | pa.RecordBatch]:
    """Yield one slice per block. `members` must be sorted by `block`."""
    return (
        members[start:end]
        for start, end in pairwise(run_bounds(members["block"].to_numpy()))
    )


def top_k_in_block(
    anchors: Anchors, block: pa.Table, k: int, same_label: bool
) -> np.ndarray:
    """Return each window's top `k` members of one block, as rows of window number, id and score.

    Scores in an anchor's overall window range are sorted once; each window then takes a slice.
    """
    block = block.sort_by("vec_id")
    ids = block["vec_id"].to_numpy()
    labels = block["label"].to_numpy()
    matrix = as_matrix(block["vector"], anchors.vector.shape[1])
    matches = [np.empty((3, 0), np.int64)]
    for start in range(0, len(anchors.low), SCAN_STEP):
        chunk = anchors.take(slice(start, start + SCAN_STEP))
        products = pairwise_inner_products(chunk.vector, matrix)
        min_score = chunk.low.min(axis=1, keepdims=True)
        max_score = chunk.high.max(axis=1, keepdims=True)
        in_range = np.flatnonzero((products >= min_score) & (products <= max_score))
        rows, columns = np.divmod(in_range, len(block))
        is_eligible = (chunk.label[rows] == labels[columns]) == same_label
        if same_label:
            is_eligible &= chunk.vec_id[rows] != ids[columns]
        pairs = np.array([rows, ids[columns], products[rows, columns]])[:, is_eligible]
        rows, match_ids, scores = pairs[:, np.lexsort([~pairs[2], pairs[0]])]

        for low, high, window_numbers in zip(chunk.low.T, chunk.high.T, chunk.number.T):
            in_window = np.flatnonzero((low[rows] <= scores) & (scores <= high[rows]))
            ranks = np.arange(len(in_window)) - np.searchsorted(
                rows[in_window], rows[in_window]
            )
            top_k = in_window[ranks < k]
            matches.append(
                [window_numbers[rows[top_k]], match_ids[top_k], scores[top_k]]
            )
    return np.hstack(matches)


def _block_zone_map(block: pa.Table | pa.RecordBatch, width: int) -> ZoneMaps:
    labels = block["label"].to_numpy()
    matrix = as_matrix(block["vector"], width)
    reducers = np.min, np.max
    return ZoneMaps(
        *(
            reducer(values, axis=0, keepdims=True)
            for values in (labels, matrix)
            for reducer in reducers
        )
    )


def _build_zone_maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a zone map for each block.

    A block that spans two Arrow batches gets two zone maps, and is read if either one matches.
    """
    for batch in batches:
        blocks = list(iter_blocks(batch))
        zones = zip(
            *(
                _block_zone_map(block, max_dimension(block["vector"]))
                for block in blocks
            )
        )
        zone_columns = {
            name: [row for (row,) in rows]
            for name, rows in zip(ZoneMaps._fields, zones)
        }
        key_columns = {
            name: [block[name][0] for block in blocks] for name in BLOCK_KEY_COLUMNS
        }
        yield pa.record_batch(key_columns | zone_columns)


def _prune_blocks(batch: pa.Table, page: pa.Table, same_label: bool) -> pa.Table:
    width = min(max_dimension(batch["vector"]), max_dimension(page["lows"]))
    label_bounds = (page[name].to_numpy() for name in ("least_label", "greatest_label"))
    zones = ZoneMaps(
        *label_bounds, as_matrix(page["lows"], width), as_matrix(page["highs"], width)
    )
    anchors = Anchors.of(batch, width)
    is_required = np.zeros(len(page), bool)
    for start in range(0, len(batch), SCAN_STEP):
        is_required |= (
            anchors.take(slice(start, start + SCAN_STEP))
            .may_meet(zones, same_label)
            .any(axis=0)
        )
    required_blocks = page.filter(is_required).group_by(BLOCK_KEY_COLUMNS).aggregate([])
    return required_blocks.add_column(
        0, "batch", batch["batch"].take(np.zeros(len(required_blocks), np.int64))
    )


def _search_tile(
    batch: pa.Table, members: pa.Table, k: int, same_label: bool
) -> pa.Table:
    """Scan a stripe, raising each window's `low` to its k-th best score to prune later blocks."""
    width = min(max_dimension(batch["vector"]), max_dimension(members["vector"]))
    anchors = Anchors.of(batch, width)
    top_k = np.empty((3, 0), np.int64)
    for block in iter_blocks(members.sort_by("block")):
        active_indices = np.flatnonzero(
            anchors.may_meet(_block_zone_map(block, width), same_label)
        )
        matches = top_k_in_block(anchors.take(active_indices), block, k, same_label)
        top_k = keep_top_k(np.hstack([top_k, matches]), k, anchors.low.ravel())
    anchor_indices, window_indices = np.divmod(top_k[0], anchors.low.shape[1])
    key_columns = {
        "position": batch["position"].to_numpy()[anchor_indices],
        "window": window_indices,
    }
    return pa.table(key_columns | {"found_id": top_k[1], "score": top_k[2]})
