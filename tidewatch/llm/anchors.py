"""Find all pairs of 64-bit fingerprints within a Hamming distance, using an anchor-point join.

The anchors are the codewords of a covering code: every point has a *home* anchor within the
covering radius. If two points differ in at most t bits, each is within radius + t of the other's
home. Replicating every point to all anchors within that distance (the probe side, `visitors`) and
comparing it with the points whose home is that anchor (the build side, `residents`) therefore
misses no pair (Afrati et al., "Fuzzy joins using MapReduce", 2012).

A code over all 64 bits would need over 100,000 copies of each fingerprint for a distance of four.
Since the differing bits are divided between the two halves, the perfect Hamming code of length 31
is applied to each half with a share of the threshold. That gives 172 probes and 2**27 anchors.

A 16 MB bitmap filters out probes to anchors with no build rows before the shuffle. Reaching an
anchor uses part of a probe's distance budget. If s bits remain, a matching build row equals the
probe in at least one of any s + 1 bands of the other half, so those bands serve as lookup keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, pairwise
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tidewatch.llm.arrays import (
    HASH_MULTIPLIER,
    iter_block_slices,
    sizes_to_bounds,
    get_byte_buffers,
    concat_ranges,
)
from tidewatch.llm.components import EDGE_SCHEMA, to_star_edges
from tidewatch.llm.storage import materialize
from tidewatch.operators.joins import broadcast_if_small

# The syndrome of each code bit. The last five are parity bits, so the others identify a codeword.
SYNDROMES = sorted(range(1, 32), key=lambda syndrome: syndrome.bit_count() == 1)
ANCHOR_ID_BITS = 26
COVERING_RADIUS = 1
# At this distance each fingerprint already generates 2,279 probes.
DISTANCE_LIMIT = 7

# Anchors with more probes than this are salted. A bucket is a group of anchors processed together.
TILE_SIZE = 2**15
PROBES_PER_BUCKET = 2**19
# Expected number of probes per full tile in the sample used to estimate skew and bucket counts.
TILE_SAMPLES = 64
# Replication to anchors multiplies the input, so tasks are sized by row count rather than bytes.
FINGERPRINTS_PER_TASK = 100_000
PAIRS_PER_BLOCK = 2**19
# Spark builds bitmaps in pages of 2**15 bits.
PAGE_BITS = 15


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int, scratch_path: str
) -> DataFrame:
    """Return edges between distinct fingerprints with the same connectivity as all close pairs."""
    sc = fingerprints.sparkSession.sparkContext
    # A pair that exceeded both thresholds would differ in more than `max_distance` bits.
    thresholds = [
        limit for limit in (max_distance // 2, (max_distance - 1) // 2) if limit >= 0
    ]
    num_tasks = max(
        sc.defaultParallelism, fingerprints.count() // FINGERPRINTS_PER_TASK
    )
    build_df = materialize(visits(fingerprints, [0] * len(thresholds)), scratch_path)
    occupied = sc.broadcast(build_anchor_bitmap(build_df))
    try:
        sample_interval = max(tile_size // TILE_SAMPLES, 1)
        sample_df = fingerprints.where(
            F.pmod(F.hash("fingerprint"), F.lit(sample_interval)) == 0
        )
        sampled_probes = visits(
            sample_df.repartition(num_tasks // sample_interval + 1),
            thresholds,
            occupied,
        )
        build_count = F.greatest(F.count_if(F.col("used") == 0), F.lit(1)).alias(
            "residents"
        )
        probe_count = F.count("*").alias("visitors")
        anchor_counts = materialize(
            sampled_probes.groupBy("anchor").agg(probe_count, build_count), scratch_path
        )
        estimated_probes = sample_interval * (
            anchor_counts.agg(F.sum("visitors")).first()[0] or 0
        )
        tile_counts = {
            side: F.ceil(F.col(side) * sample_interval / tile_size)
            for side in ("visitors", "residents")
        }
        skewed_anchors = broadcast_if_small(
            anchor_counts.withColumns(tile_counts).where(F.col("visitors") > 1)
        )

        group_by_bucket = partial(
            _group_with_salting,
            crowds=skewed_anchors,
            buckets=max(num_tasks, estimated_probes // PROBES_PER_BUCKET),
        )
        probe_df = visits(fingerprints.repartition(num_tasks), thresholds, occupied)
        cogrouped = group_by_bucket(probe_df, own="visitors").cogroup(
            group_by_bucket(build_df, own="residents")
        )
        edges = cogrouped.applyInArrow(
            lambda probe, build: _link_bucket_pairs(probe, build, max_distance),
            EDGE_SCHEMA,
        )
        return materialize(edges, scratch_path)
    finally:
        occupied.destroy()


def visits(
    fingerprints: DataFrame, thresholds: list[int], occupied: Broadcast | None = None
) -> DataFrame:
    """Replicate each `fingerprint` to every `anchor` within the radius plus its half's threshold.

    `used` is a lower bound on that half's Hamming distance to any build row at the anchor.
    """
    replicate = partial(
        _replicate_to_anchors,
        flips=list(map(_build_flip_masks, thresholds)),
        occupied=occupied,
    )
    return fingerprints.mapInArrow(
        replicate, "anchor long, fingerprint long, used long"
    )


def build_anchor_bitmap(build_df: DataFrame) -> np.ndarray:
    """Return a bitmap with one bit per possible anchor, set if the anchor has build rows."""
    page = F.shiftright("anchor", PAGE_BITS)
    bit = F.col("anchor") % 2**PAGE_BITS
    pages = build_df.groupBy(page).agg(F.bitmap_construct_agg(bit)).toArrow()
    bitmap = np.zeros(
        (2 ** (ANCHOR_ID_BITS + 1 - PAGE_BITS), 2**PAGE_BITS // 8), np.uint8
    )
    for page_ids, page_bitmaps in (batch.columns for batch in pages.to_batches()):
        bitmap[page_ids.to_numpy()] = get_byte_buffers(page_bitmaps)[0].reshape(
            len(page_ids), bitmap.shape[1]
        )
    return bitmap.ravel()


def _build_flip_masks(threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of up to radius + threshold bits, grouped by syndrome, and the group bounds."""
    syndrome_mask_pairs = (
        (
            reduce(xor, (SYNDROMES[bit] for bit in bits), 0),
            sum(1 << bit for bit in bits),
        )
        for count in range(COVERING_RADIUS + threshold + 1)
        for bits in combinations(range(len(SYNDROMES)), count)
    )
    syndromes, masks = np.array(sorted(syndrome_mask_pairs)).T
    return masks, sizes_to_bounds(np.bincount(syndromes))


def _replicate_to_anchors(
    batches: Iterator[pa.RecordBatch],
    flips: list[tuple[np.ndarray, np.ndarray]],
    occupied: Broadcast | None,
) -> Iterator[pa.RecordBatch]:
    """Yield a row per nearby anchor. XOR with a mask of the same syndrome gives a codeword."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for half, (masks, bounds) in enumerate(flips):
            points = fingerprints >> 32 * half
            syndromes = reduce(
                xor,
                ((points >> i & 1) * syndrome for i, syndrome in enumerate(SYNDROMES)),
            )
            starts = bounds[syndromes]
            sizes = np.diff(bounds)[syndromes]
            for block in iter_block_slices(sizes, PAIRS_PER_BLOCK):
                rows = np.repeat(np.arange(len(points))[block], sizes[block])
                row_masks = masks[concat_ranges(starts[block], sizes[block])]
                anchors = ((points[rows] ^ row_masks) & (2**ANCHOR_ID_BITS - 1)) | (
                    half << ANCHOR_ID_BITS
                )
                if occupied is not None:
                    hits = np.flatnonzero(
                        occupied.value[anchors >> 3] >> (anchors & 7) & 1
                    )
                    rows = rows[hits]
                    row_masks = row_masks[hits]
                    anchors = anchors[hits]
                used_bits = np.maximum(
                    np.bitwise_count(row_masks).astype(np.int64) - COVERING_RADIUS, 0
                )
                columns = {
                    "anchor": anchors,
                    "fingerprint": fingerprints[rows],
                    "used": used_bits,
                }
                yield pa.record_batch(columns)


def _group_with_salting(
    side: DataFrame, own: str, crowds: DataFrame, buckets: int
) -> GroupedData:
    """Add the join key `table` and group the rows into hash buckets of that key.

    The key is the anchor. Skewed anchors (`crowds`) are salted over a grid of tiles: each row is
    hashed along its `own` side's axis and replicated along the other.
    """
    joined = side.join(crowds, "anchor", "left").fillna(1, ["visitors", "residents"])
    for name in ("visitors", "residents"):
        hashed_salt = F.pmod(F.xxhash64("fingerprint"), name)
        all_salts = F.explode(F.sequence(F.lit(0), F.col(name) - 1))
        joined = joined.withColumn(
            f"{name}_tile", hashed_salt if name == own else all_salts
        )
    tile_id = F.col("residents_tile") * F.col("visitors") + F.col("visitors_tile")
    join_key = F.shiftleft(tile_id, ANCHOR_ID_BITS + 1) + F.col("anchor")
    bucket = F.pmod(F.xxhash64(join_key), F.lit(buckets)).alias("bucket")
    return joined.select(
        bucket, join_key.alias("table"), "fingerprint", "used"
    ).groupBy("bucket")


def _link_bucket_pairs(
    probe_table: pa.Table, build_table: pa.Table, max_distance: int
) -> pa.Table:
    """Find the near-duplicate pairs in one bucket and return their spanning forest."""
    forest = to_star_edges(*np.empty((2, 0), np.int64))
    for probe_fps, build_fps in _iter_candidate_pairs(
        probe_table, build_table, max_distance
    ):
        distances = np.bitwise_count((probe_fps ^ build_fps).view(np.uint64))
        # Each pair is generated in both directions, so keep only the one with the larger probe.
        is_match = (distances <= max_distance) & (probe_fps > build_fps)
        if is_match.any():
            forest = to_star_edges(
                *map(
                    np.append,
                    forest.columns,
                    (probe_fps[is_match], build_fps[is_match]),
                )
            )
    return pa.Table.from_batches([forest])


def _iter_candidate_pairs(
    probe_table: pa.Table, build_table: pa.Table, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of fingerprint pairs that share a join key and a band of the other half."""
    build_fps = build_table["fingerprint"].to_numpy()
    for used_bits in np.unique(probe_table["used"]):
        probe_group = probe_table.filter(probe_table["used"].to_numpy() == used_bits)
        probe_fps = probe_group["fingerprint"].to_numpy()
        for low_bit, high_bit in pairwise(
            np.linspace(0, 32, max_distance - used_bits + 2).astype(int)
        ):
            build_keys, probe_keys = (
                _hash_band_keys(side, low_bit, high_bit)
                for side in (build_table, probe_group)
            )
            order = np.argsort(build_keys)
            starts, ends = (
                build_keys[order].searchsorted(probe_keys, side)
                for side in ("left", "right")
            )
            for block in iter_block_slices(ends - starts, PAIRS_PER_BLOCK):
                sizes = ends[block] - starts[block]
                yield np.repeat(probe_fps[block], sizes), build_fps[
                    order[concat_ranges(starts[block], sizes)]
                ]


def _hash_band_keys(side: pa.Table, low_bit: int, high_bit: int) -> np.ndarray:
    """Hash each row's join key with a band of its other half. Collisions only add comparisons."""
    join_keys = side["table"].to_numpy()
    fingerprints = side["fingerprint"].to_numpy()
    other_halves = np.where(
        join_keys >> ANCHOR_ID_BITS & 1, fingerprints, fingerprints >> 32
    )
    return join_keys.view(np.uint64) * HASH_MULTIPLIER + (
        other_halves & (2**high_bit - 2**low_bit)
    ).view(np.uint64)
