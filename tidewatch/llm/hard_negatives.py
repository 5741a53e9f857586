"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

A negative that scores as high as the positive is often a mislabelled positive, while one that
scores far lower gives no training signal. Each positive therefore defines a score window as
percentages of its own score, and the top-scoring rows in that window are selected (Moreira et al.,
"NV-Retriever", 2024).

Both searches are exact and use `zone_maps` over blocks sorted along a Hilbert curve. The index for
positives is sorted by label first, so an anchor only reads blocks containing its own label.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.hilbert import fit_hilbert_key
from tidewatch.llm.storage import materialize
from tidewatch.llm.vectors import (
    GREATEST,
    LEAST,
    is_valid_vector,
    keep_top_k,
    max_dimension,
)
from tidewatch.llm.zone_maps import (
    MEMBER_COLUMNS,
    BLOCK_KEY_COLUMNS,
    Anchors,
    BlockIndex,
    top_k_in_block,
    iter_blocks,
)
from tidewatch.workspace import scratch_dir

NUM_POSITIVES = 5
NUM_NEGATIVES = 3
WINDOW_PERCENT = (50, 95)

BLOCK_ROWS = 1024
# High-dimensional vectors get fewer rows per block. A task holds at most 40 blocks of components.
BLOCK_COMPONENTS = 2**18


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = NUM_POSITIVES,
    negatives: int = NUM_NEGATIVES,
    window_percent: tuple[int, int] = WINDOW_PERCENT,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `anchor_id, positive_id, rank, negative_id, positive_score, negative_score`.

    `vectors` has integer `vec_id`, `label` and `vector` columns. Rows are scored by inner product
    with the anchor and ranked by descending score, then ascending id. Each anchor is paired with
    the top `positives` other rows with its label. Each positive is paired with the top `negatives`
    rows with other labels that score within `window_percent` of its score, inclusive. A positive
    that scores below zero has an empty window, and positives without negatives are omitted.
    `block_rows` does not affect the result.

    Rows with a null id, label, vector or component are skipped, and a null `is_anchor` is false.
    Shorter vectors are zero-padded, and scores are clamped to the range of a long. Rows sharing the
    anchor's id are excluded from its positives. Otherwise, duplicate rows occupy separate ranks and
    duplicate anchors each produce results. A task holds about ten million components or 40 vectors,
    whichever is larger. Other columns are ignored. The result is empty if there are no rows or no
    anchors.
    """
    lower_percent, upper_percent = window_percent
    if (
        min(positives, negatives, block_rows) < 1
        or not 0 <= lower_percent < upper_percent <= 100
    ):
        raise ValueError(
            "Counts must be positive, and the window must rise within 0 to 100."
        )
    valid_df = vectors.where(is_valid_vector() & F.isnotnull("label")).select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        F.col("vector").cast("array<long>"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    with scratch_dir(vectors.sparkSession, "negatives") as scratch:
        valid_df = materialize(valid_df, scratch)
        dimension = valid_df.agg(F.max(F.size("vector"))).first()[0] or 1
        block_rows = max(min(block_rows, BLOCK_COMPONENTS // dimension), 1)
        keyed_df = valid_df.withColumn("curve", fit_hilbert_key(valid_df))
        label_index = BlockIndex.build(
            keyed_df, ["label", "curve"], block_rows, scratch
        )
        curve_index = BlockIndex.build(
            label_index.members, ["curve"], block_rows, scratch
        )

        positives_df = label_index.search(
            _build_positive_windows(label_index, positives), positives, same_label=True
        )
        valid_positives = F.filter("found", lambda positive: positive["score"] >= 0)
        anchors_df = positives_df.where(F.size(valid_positives) > 0).select(
            *MEMBER_COLUMNS,
            "curve",
            _percent_of_scores(valid_positives, lower_percent, F.ceil).alias("low"),
            _percent_of_scores(valid_positives, upper_percent, F.floor).alias("high"),
            valid_positives.alias("positives"),
        )
        negatives_df = curve_index.search(anchors_df, negatives, same_label=False)
        positive = F.col("positives")[F.col("window").cast("int")]
        return materialize(
            negatives_df.select("vec_id", "positives", F.inline("found")).select(
                F.col("vec_id").alias("anchor_id"),
                positive["found_id"].alias("positive_id"),
                "rank",
                F.col("found_id").alias("negative_id"),
                positive["score"].alias("positive_score"),
                F.col("score").alias("negative_score"),
            )
        )


def _percent_of_scores(
    matches: Column, percent: int, round_func: Callable[[Column], Column]
) -> Column:
    """Compute `percent` of each score in `matches` exactly, then round with `round_func`."""
    scores = matches["score"].cast("array<decimal(19, 0)>")
    return F.transform(
        scores, lambda score: round_func(score / 100 * percent).cast("long")
    )


def _build_positive_windows(index: BlockIndex, positives: int) -> DataFrame:
    """Give each anchor a score window with only a lower bound: the k-th best positive in its block."""
    unbounded_df = index.members.withColumns(
        {"low": F.lit([LEAST]), "high": F.lit([GREATEST])}
    )
    narrow_windows = partial(_narrow_windows_locally, positives=positives)
    return materialize(
        unbounded_df.mapInArrow(narrow_windows, unbounded_df.schema).drop(
            *BLOCK_KEY_COLUMNS
        ),
        index.scratch,
    )


def _narrow_windows_locally(
    batches: Iterator[pa.RecordBatch], positives: int
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in iter_blocks(batch)):
        anchor_rows = block.filter(block["is_anchor"])
        anchors = Anchors.of(anchor_rows, max_dimension(anchor_rows["vector"]))
        local_matches = top_k_in_block(anchors, block, positives, same_label=True)
        keep_top_k(local_matches, positives, anchors.low.ravel())
        low_index = anchor_rows.schema.get_field_index("low")
        low_field = anchor_rows.field("low")
        yield anchor_rows.set_column(
            low_index, low_field, pa.array(anchors.low.tolist(), low_field.type)
        )
