"""Group near-duplicate documents by SimHash. See `anchors` for the fingerprint similarity join."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.anchors import DISTANCE_LIMIT, TILE_SIZE, find_near_duplicate_edges
from tidewatch.llm.arrays import (
    to_list_array,
    sizes_to_bounds,
    find_item_indices,
    run_bounds,
    split_words,
    concat_ranges,
)
from tidewatch.llm.components import connected_components
from tidewatch.llm.documents import (
    NULL_ID,
    key_columns,
    filter_kept_documents,
    make_blockwise_udf,
    text_or_empty,
)
from tidewatch.llm.groups import with_group_aggregates
from tidewatch.llm.storage import materialize
from tidewatch.workspace import scratch_dir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

BLOCK_BYTES = 2**20
SHINGLES_PER_BLOCK = 2**15


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a long column `fingerprint` containing each text's 64-bit SimHash.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 hash of more than half of the shingles, counting duplicates. A text with fewer than
    `shingle_words` words forms a single shingle, and a null or blank text has fingerprint 0. Memory
    use is up to 15 times the size of the text.
    """
    simhash_udf = make_blockwise_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", BLOCK_BYTES
    )
    return docs.withColumn("fingerprint", simhash_udf(text_or_empty()))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, `key` and `keeper` for each row.

    Two fingerprints share an edge if their Hamming distance is at most `max_distance`.
    `component_id` is the smallest id in the row's connected component, and `keeper` is that
    document's `key`. An anchor with more than about `tile` fingerprints is split, which does not
    affect the result.

    Null texts, blank texts and duplicate rows are matched like any others. Sharing an id does not
    connect two rows. Null ids sort last, so `component_id` is null only if every id in the group is
    null. Other columns are ignored, and empty input produces an empty result.
    """
    if shingle_words < 1 or not 0 <= max_distance <= DISTANCE_LIMIT:
        raise ValueError(
            f"shingle_words must be positive, and max_distance 0 to {DISTANCE_LIMIT}."
        )
    hashed_df = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    doc_key = F.struct(*key_columns()).alias("key")
    row_id = F.monotonically_increasing_id().alias("row")

    with scratch_dir(docs.sparkSession, "simhash") as scratch_path:
        fingerprints_df = materialize(
            hashed_df.select("doc_id", "fingerprint", doc_key, row_id), scratch_path
        )
        distinct_df = materialize(
            fingerprints_df.select("fingerprint").distinct(), scratch_path
        )
        edges_df = find_near_duplicate_edges(
            distinct_df, max_distance, tile, scratch_path
        )
        roots_df = connected_components(edges_df, scratch_path).withColumnRenamed(
            "node", "fingerprint"
        )

        combined_df = fingerprints_df.unionByName(roots_df, allowMissingColumns=True)
        root_agg = {"root": F.min(F.least("root", "fingerprint"))}
        labeled_df = materialize(
            with_group_aggregates(combined_df, ["fingerprint"], root_agg, "row").dropna(
                subset="row"
            )
        )

    groups_df = with_group_aggregates(
        labeled_df, ["root"], {"keeper": F.min("key")}, spread_by="row"
    )
    component_id = F.nullif("keeper.id", F.lit(NULL_ID)).alias("component_id")
    return groups_df.select("doc_id", "fingerprint", component_id, "key", "keeper")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group found by `near_duplicate_groups`, preserving all columns."""
    groups_df = near_duplicate_groups(docs, shingle_words, max_distance)
    return filter_kept_documents(
        docs, groups_df.select("key.*", (F.col("key") == F.col("keeper")).alias("kept"))
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute SimHash fingerprints, hashing shingles in bounded blocks that may span texts."""
    codes, vocabulary, word_bounds = split_words(pc.ascii_lower(texts))
    widths = np.minimum(np.diff(word_bounds), shingle_words)
    shingle_bounds = sizes_to_bounds(np.diff(word_bounds) - widths + (widths > 0))
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for block_start in range(0, shingle_bounds[-1], SHINGLES_PER_BLOCK):
        shingle_ids = np.arange(
            block_start, min(block_start + SHINGLES_PER_BLOCK, shingle_bounds[-1])
        )
        rows = find_item_indices(shingle_bounds, shingle_ids)
        words = vocabulary.take(
            codes[
                concat_ranges(
                    word_bounds[rows] + shingle_ids - shingle_bounds[rows], widths[rows]
                )
            ]
        )
        shingles = pc.binary_join(
            to_list_array(words, sizes_to_bounds(widths[rows])), b" "
        )
        hashes = map(
            xxhash.xxh64_intdigest,
            shingles.to_numpy(zero_copy_only=False),
            repeat(SEED),
        )
        bits = np.unpackbits(np.fromiter(hashes, np.uint64, len(rows)).view(np.uint8))
        # Counts up to 255 fit in a byte, so one uint64 addition updates eight counters.
        run_starts = run_bounds(rows, shingle_ids // 255)[:-1]
        partial_counts = np.add.reduceat(
            bits.view(np.uint64).reshape(-1, 8), run_starts
        )
        np.add.at(
            bit_counts, rows[run_starts], partial_counts.view(np.uint8).astype(np.int64)
        )
    return pa.array(
        np.packbits(2 * bit_counts > np.diff(shingle_bounds)[:, None]).view(np.int64)
    )
