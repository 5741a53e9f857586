"""Remove every long byte string that occurs more than once, using suffix sorting.

A suffix array of the whole corpus would not fit on one machine, and shuffling every suffix would
move many times the input size. The array is therefore partitioned by anchor: suffixes that start
with the same byte window have the same anchor, and consecutive suffixes that share an anchor are
shuffled as one *segment* of text.

1. Count anchors. A suffix whose anchor occurs once has no duplicate and needs no sorting.
2. Extract the remaining segments and deduplicate them, keeping an occurrence count.
3. Split skewed anchors that still have too much text, such as a common footer in many different
   contexts, by re-segmenting with longer anchors.
4. Sort each task's suffixes by bucket-pointer refinement, comparing the actual bytes.

Steps 1 and 4 emit the *unique* windows. Each belongs to exactly one document, so results never fan
out to a group of duplicates. Hashes are only used for partitioning, so collisions cannot affect the
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.arrays import (
    to_binary_array,
    to_struct_array,
    iter_block_slices,
    sizes_to_bounds,
    get_byte_buffers,
    find_item_indices,
    run_bounds,
    concat_ranges,
    merge_into_spans,
)
from tidewatch.llm.documents import (
    DOC_KEY,
    key_columns,
    make_blockwise_udf,
    text_or_empty,
    with_document_results,
)
from tidewatch.llm.ranges import (
    SPANS_TYPE,
    as_spans,
    count_covered,
    merge_ranges,
    uncovered_mask,
    pack_ranges,
    unpack_ranges,
)
from tidewatch.llm.storage import materialize
from tidewatch.llm.suffix_buckets import (
    anchored_segments,
    bucket_pointers,
    chunk_ranges,
)
from tidewatch.operators.joins import broadcast_if_small
from tidewatch.workspace import scratch_dir

BLOCK_BYTES = 2**17
MAX_BYTES_PER_ANCHOR = 2**18
MAX_LENGTH = 2**16

SEGMENTS_SCHEMA = (
    "id long, digest long, copies long, anchor long, start long, range long, recurs boolean,"
    " data binary"
)
RESULT_SCHEMA = f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept binary"


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    whole_characters: bool = False,
    anchor_limit: int = MAX_BYTES_PER_ANCHOR,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `length`-byte substring that occurs more than once.

    Adds `n_bytes`, `n_removed`, the maximal `removed_spans` and the `kept` bytes. All occurrences
    are removed, including overlapping ones within a document. Matches never cross document
    boundaries. With `whole_characters`, partially covered characters are removed entirely, so `kept`
    is valid UTF-8. `anchor_limit` caps the bytes a single anchor sends to a task and does not affect
    the result.

    A null text is treated as empty, and nothing is removed from a text shorter than `length` bytes.
    Ids may be null or duplicated. A duplicate row counts as a second occurrence of its text. Other
    columns are preserved unless a result column has the same name, and empty input produces an empty
    result. Memory use is a few times the size of the text.
    """
    if not 1 <= length <= MAX_LENGTH or anchor_limit > 4 * MAX_BYTES_PER_ANCHOR:
        raise ValueError(
            f"length is 1 to {MAX_LENGTH}, anchor_limit at most {4 * MAX_BYTES_PER_ANCHOR}."
        )
    choices = length - length // 3
    texts = docs.select(
        *key_columns(),
        F.lit(1).cast("long").alias("copies"),
        F.lit(0).cast("long").alias("start"),
        text_or_empty().cast("binary").alias("data"),
    )

    with scratch_dir(docs.sparkSession, "suffixes") as scratch_path:
        unique_by_anchor_df = materialize(
            _unique_anchor_windows(
                _build_segments(texts, length, choices, with_data=False)
            ),
            scratch_path,
        )
        candidates_df = _build_segments(
            texts.join(unique_by_anchor_df, DOC_KEY, "left"), length, choices
        )
        segment_dfs = _split_skewed_anchors(
            candidates_df, length, choices, anchor_limit, scratch_path
        )
        unique_by_sort_df = (
            reduce(DataFrame.unionByName, segment_dfs)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(
                partial(_unique_windows, length=length),
                "id long, digest long, range long",
            )
            .select(*DOC_KEY, F.array("range").alias("unique"))
        )
        ranges_agg = F.flatten(F.collect_list("unique")).alias("unique")
        unique_df = materialize(
            unique_by_anchor_df.unionByName(unique_by_sort_df)
            .groupBy(DOC_KEY)
            .agg(ranges_agg)
        )

    remove_spans = partial(
        _remove_duplicate_spans, length=length, whole_characters=whole_characters
    )

    def build_result_columns(text: Column) -> dict[str, Column]:
        result = make_blockwise_udf(remove_spans, RESULT_SCHEMA, 16 * BLOCK_BYTES)(
            text, "unique"
        )
        return {
            name: result[name]
            for name in ("n_bytes", "n_removed", "removed_spans", "kept")
        }

    return with_document_results(docs, unique_df, build_result_columns)


def _build_segments(
    texts: DataFrame, length: int, choices: int, with_data: bool = True
) -> DataFrame:
    """Split `data` into segments, skipping windows listed in the optional `unique` column."""
    unique_col = (
        F.col("unique")
        if "unique" in texts.columns
        else F.lit(None).cast("array<long>")
    )
    segment_fn = partial(
        _segment_batches, length=length, choices=choices, with_data=with_data
    )
    input_df = texts.select(
        *DOC_KEY, "copies", "start", "data", unique_col.alias("unique")
    )
    return input_df.mapInArrow(segment_fn, SEGMENTS_SCHEMA)


def _unique_anchor_windows(segments_df: DataFrame) -> DataFrame:
    """Return each document's window ranges whose anchor occurs exactly once in the corpus."""
    occurrence_count = F.sum(1 + F.col("recurs").cast("int")).alias("sightings")
    anchors_df = segments_df.groupBy("anchor").agg(
        occurrence_count, *_single_row_aggregates(*DOC_KEY, "range")
    )
    unique_anchors_df = anchors_df.where(F.col("sightings") == 1)
    return unique_anchors_df.groupBy(DOC_KEY).agg(
        F.collect_list("range").alias("unique")
    )


def _split_skewed_anchors(
    segments_df: DataFrame, length: int, choices: int, max_bytes: int, scratch_path: str
) -> Iterator[DataFrame]:
    """Yield DataFrames of deduplicated segments with at most `max_bytes` bytes per anchor.

    When `choices` reaches 1 the anchor covers the whole window, so deduplication alone removes the
    skew.
    """
    while True:
        total_copies = F.sum("copies").alias("copies")
        deduped_df = segments_df.groupBy("anchor", "data").agg(
            total_copies, *_single_row_aggregates(*DOC_KEY, "start")
        )
        if choices == 1:
            break
        deduped_df = materialize(deduped_df, scratch_path)
        anchor_sizes_df = deduped_df.groupBy("anchor").agg(
            F.sum(F.length("data")).alias("size")
        )
        skewed_df = materialize(
            anchor_sizes_df.where(F.col("size") > max_bytes).select("anchor"),
            scratch_path,
        )
        if skewed_df.isEmpty():
            break
        skewed_df = broadcast_if_small(skewed_df)
        yield deduped_df.join(skewed_df, "anchor", "left_anti")
        choices = max(1, choices // 10)
        segments_df = _build_segments(
            deduped_df.join(skewed_df, "anchor", "left_semi"), length, choices
        )
    yield deduped_df


def _single_row_aggregates(*column_names: str) -> list[Column]:
    """Return `min` aggregates whose values are only used for single-row groups."""
    return [F.min(name).alias(name) for name in column_names]


def _unresolved_window_ranges(
    bounds: np.ndarray, unique: pa.ListArray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranges of window starts not listed in `unique`, as flat buffer offsets."""
    rows, starts, ends = unpack_ranges(unique)
    start_limits = np.maximum(bounds[:-1], bounds[1:] - length + 1)
    gap_ends = np.sort(np.concatenate([bounds[rows] + starts, start_limits]))
    gap_starts = np.sort(np.concatenate([bounds[rows] + ends, bounds[:-1]]))
    return gap_starts[gap_starts < gap_ends], gap_ends[gap_starts < gap_ends]


def _segment_batches(
    batches: Iterator[pa.RecordBatch], length: int, choices: int, with_data: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = get_byte_buffers(batch["data"])
        doc_offsets = batch["start"].to_numpy() - bounds[:-1]
        chunk_starts, chunk_ends = chunk_ranges(
            *_unresolved_window_ranges(bounds, batch["unique"], length), BLOCK_BYTES
        )
        chunk_ends = chunk_ends + length - 1
        for block_slice in iter_block_slices(chunk_ends - chunk_starts, BLOCK_BYTES):
            text = b"".join(
                data[start:end]
                for start, end in zip(
                    chunk_starts[block_slice], chunk_ends[block_slice]
                )
            )
            chunk_bounds = sizes_to_bounds(
                chunk_ends[block_slice] - chunk_starts[block_slice]
            )
            segments = anchored_segments(
                np.frombuffer(text, np.uint8), chunk_bounds, length, choices
            )

            positions = (
                segments.starts
                + (chunk_starts[block_slice] - chunk_bounds[:-1])[
                    find_item_indices(chunk_bounds, segments.starts)
                ]
            )
            rows = find_item_indices(bounds, positions)
            starts = doc_offsets[rows] + positions
            byte_ranges = zip(
                segments.starts.tolist(),
                (segments.starts + segments.windows + length - 1).tolist(),
            )
            segment_data = (
                [text[start:end] for start, end in byte_ranges]
                if with_data
                else pa.nulls(len(rows))
            )
            yield pa.record_batch(
                {
                    **{name: batch[name].take(rows) for name in (*DOC_KEY, "copies")},
                    "anchor": segments.anchors,
                    "start": starts,
                    "range": pack_ranges(starts, starts + segments.windows),
                    "recurs": segments.recurs,
                    "data": pa.array(segment_data, pa.binary()),
                }
            )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments sorted by anchor so that no anchor is split across blocks."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        anchor_bounds = run_bounds(combined["anchor"].to_numpy())
        anchor_sizes = np.diff(
            sizes_to_bounds(pc.binary_length(combined["data"]).to_numpy())[
                anchor_bounds
            ]
        )
        blocks = [
            combined[anchor_bounds[s.start] : anchor_bounds[s.stop]]
            for s in iter_block_slices(anchor_sizes, BLOCK_BYTES)
        ]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending


def _unique_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Sort each block's suffixes and yield the ranges of windows that occur exactly once."""
    for block in _rebatch_by_anchor(batches):
        data, bounds = get_byte_buffers(block["data"])
        window_counts = np.diff(bounds) - length + 1
        positions = concat_ranges(bounds[:-1], window_counts)
        buckets = bucket_pointers(data, length)[positions]
        occurrences = np.bincount(
            buckets, np.repeat(block["copies"].to_numpy(), window_counts)
        )
        rows, starts, ends = merge_into_spans(
            positions[occurrences[buckets] == 1], bounds
        )
        doc_offsets = block["start"].to_numpy()[rows]
        ranges = pa.array(pack_ranges(doc_offsets + starts, doc_offsets + ends))
        yield block.select(DOC_KEY).take(rows).append_column("range", ranges)


def _remove_duplicate_spans(
    texts: pa.Array, unique: pa.ListArray, length: int, whole_characters: bool
) -> pa.StructArray:
    data, bounds = get_byte_buffers(texts)
    starts, ends = _unresolved_window_ranges(bounds, unique, length)
    rows = find_item_indices(bounds, starts)
    ends = ends + length - 1
    if whole_characters:
        # A UTF-8 character has up to three continuation bytes, each of the form 10xxxxxx.
        for _ in range(3):
            starts = starts - ((starts > bounds[rows]) & (data[starts] >> 6 == 2))
            ends = ends + (
                (ends < bounds[rows + 1]) & (data.take(ends, mode="clip") >> 6 == 2)
            )
    rows, starts, ends = merge_ranges(rows, starts, ends)

    spans = rows, starts - bounds[rows], ends - bounds[rows]
    byte_counts = np.diff(bounds)
    removed_counts = count_covered(spans, len(texts))
    return to_struct_array(
        n_bytes=byte_counts,
        n_removed=removed_counts,
        removed_spans=as_spans(spans, len(texts)),
        kept=to_binary_array(
            data[uncovered_mask(starts, ends, len(data))],
            sizes_to_bounds(byte_counts - removed_counts),
        ),
    )
