"""Shared helpers for document operators: document keys and blockwise Arrow UDFs over text."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.arrays import iter_block_slices
from tidewatch.llm.storage import limit_arrow_batch_size, materialize
from tidewatch.operators.joins import broadcast_if_small

# Ids may be null or duplicated, so documents are keyed by id and a hash of the text.
# The key also defines the sort order: by id with nulls last, then by hash.
DOC_KEY = ["id", "digest"]
NULL_ID = 2**63 - 1

# Per-row overhead added to the text size, so that blocks of very short texts stay bounded too.
ROW_BYTES = 256


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def key_columns() -> list[Column]:
    """Return the column expressions for `DOC_KEY`."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID))
    return [doc_id.alias("id"), F.xxhash64(text_or_empty()).alias("digest")]


def make_blockwise_udf(
    func: Callable[..., pa.Array], return_type: str, block_bytes: int
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to size-limited blocks of its input columns.

    The first column must be a non-null string or binary, and is limited to `block_bytes` per block.
    Memory use therefore depends on that limit and the longest value, not on the partition size.
    """

    def apply_blockwise(*columns: pa.Array) -> pa.Array:
        blocks = iter_block_slices(
            pc.binary_length(columns[0]).to_numpy() + ROW_BYTES, block_bytes
        )
        return pa.concat_arrays(
            [func(*(column[block] for column in columns)) for block in blocks]
        )

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_blockwise, return_type)


def with_document_results(
    docs: DataFrame,
    results_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add the columns from `build_columns(text)` to `docs`. They may reference `results_df` columns.

    `results_df` must have at most one row per `DOC_KEY`. Its columns are null for unmatched documents.
    """
    new_columns = build_columns(
        F.coalesce(F.col("document.text").cast("string"), F.lit(""))
    )
    keyed_df = docs.drop(*new_columns).select(
        F.struct("*").alias("document"), *key_columns()
    )
    aliased_columns = (column.alias(name) for name, column in new_columns.items())
    return keyed_df.join(results_df, DOC_KEY, "left").select(
        "document.*", *aliased_columns
    )


def filter_kept_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Keep one row of `docs` per `DOC_KEY` marked `kept`. `decisions_df` has one row per input row.

    Only rejected keys are joined, so the join needs no shuffle when there are few of them. If any
    key is duplicated, rows are deduplicated first, mostly on the map side of that shuffle.
    """
    key_stats_df = decisions_df.groupBy(DOC_KEY).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    is_rejected = ~F.col("kept")
    is_duplicate = F.col("rows") > 1
    flagged_df = materialize(key_stats_df.where(is_rejected | is_duplicate))
    keyed_df = docs.select(F.struct("*").alias("document"), *key_columns())
    if not flagged_df.where(is_duplicate).isEmpty():
        row_number = F.row_number().over(Window.partitionBy(DOC_KEY).orderBy(DOC_KEY))
        keyed_df = keyed_df.withColumn("copy", row_number).where(F.col("copy") == 1)
    rejected_df = broadcast_if_small(flagged_df.where(is_rejected).select(DOC_KEY))
    return keyed_df.join(rejected_df, DOC_KEY, "left_anti").select("document.*")
