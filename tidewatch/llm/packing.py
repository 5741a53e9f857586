"""Pack tokenized documents into training sequences by concatenating and chunking them.

No single task processes the whole token stream. The first pass materializes the documents with
their partition-local offsets. A prefix sum over the per-partition token counts converts those to
global offsets, and the second pass splits each document at the sequence boundaries it spans.
The tokens are never shuffled.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.arrays import sizes_to_bounds
from tidewatch.llm.storage import materialize
from tidewatch.operators.joins import broadcast_if_small

ID_BYTES = 4
SEQUENCE_LENGTH = 2048
LOCAL_OFFSETS_SCHEMA = (
    "doc_id long, token_ids binary, doc_tokens long, part int, local long"
)


def pack_documents(
    encoded_df: DataFrame, separator_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Append `separator_id` to each document's `token_ids` and pack them into sequences of `length`.

    Returns one row per document segment: `doc_id`, `doc_tokens`, the segment's `start` in the
    document, its `length` and `token_ids`, and its `sequence_id` and `offset` in that sequence.
    Sequences are numbered from 0 and all but the last are full. Documents follow the input's
    partition order, which the first pass materializes so that it is stable across later actions.

    Null or empty `token_ids` produce a segment containing only the separator, and long documents
    span multiple sequences. Every row is packed, including duplicates and rows with a null id.
    Other columns are ignored, and empty input gives an empty result.
    """
    if length < 1:
        raise ValueError("length must be positive.")
    token_ids = F.concat(
        F.coalesce("token_ids", F.lit(b"")), _token_id_literal(separator_id)
    )
    docs_df = encoded_df.select(
        F.col("doc_id").cast("long"), token_ids.alias("token_ids")
    ).select(
        "*",
        (F.length("token_ids") / ID_BYTES).cast("long").alias("doc_tokens"),
        F.spark_partition_id().alias("part"),
    )
    local_offsets_df = materialize(
        docs_df.mapInArrow(_with_local_offsets, LOCAL_OFFSETS_SCHEMA)
    )

    # An unpartitioned window is safe here because it only sees one row per input partition.
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals_df = local_offsets_df.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    base_offsets_df = totals_df.select(
        "part", F.zeroifnull(F.sum("total").over(preceding_window)).alias("base")
    )

    doc_start = F.col("base") + F.col("local")
    doc_end = doc_start + F.col("doc_tokens")
    sequence_ids = F.sequence(
        *(
            F.call_function("div", pos, F.lit(length))
            for pos in (doc_start, doc_end - 1)
        )
    )
    sequence_start = F.col("sequence_id") * length
    segment_start = F.greatest(sequence_start, doc_start) - doc_start
    segment_length = (
        F.least(sequence_start + length, doc_end) - doc_start - segment_start
    )
    return (
        local_offsets_df.join(broadcast_if_small(materialize(base_offsets_df)), "part")
        .withColumn("sequence_id", F.explode(sequence_ids))
        .select(
            "doc_id",
            "doc_tokens",
            segment_start.alias("start"),
            segment_length.alias("length"),
            F.substring(
                "token_ids", segment_start * ID_BYTES + 1, segment_length * ID_BYTES
            ).alias("token_ids"),
            "sequence_id",
            (doc_start + segment_start - sequence_start).alias("offset"),
        )
    )


def assemble_sequences(
    segments_df: DataFrame, padding_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Combine `pack_documents` segments into rows of `sequence_id, n_tokens, token_ids, boundaries`.

    A sequence is padded to `length` unless its token count is a power of two. `boundaries` gives
    each document's span within the sequence, for building attention masks.
    """
    boundary_fields = "offset", "length", "doc_id", "start"
    sequences_df = segments_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(*boundary_fields, "token_ids"))).alias(
            "pieces"
        ),
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        length - F.col("n_tokens")
    )
    chunks = F.concat(
        "pieces.token_ids",
        F.array_repeat(_token_id_literal(padding_id), pad_length.cast("int")),
    )
    boundaries = F.transform("pieces", lambda segment: segment.dropFields("token_ids"))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.aggregate(chunks, F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)).alias(
            "token_ids"
        ),
        boundaries.alias("boundaries"),
    )


def _token_id_literal(token_id: int) -> Column:
    return F.lit(struct.pack("<I", token_id))


def _with_local_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    running_total = 0
    for batch in batches:
        offsets = running_total + sizes_to_bounds(batch["doc_tokens"].to_numpy())
        running_total = offsets[-1]
        yield batch.append_column("local", pa.array(offsets[:-1]))
