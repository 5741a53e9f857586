"""Half-open ranges of positions in a document, packed into one long each to pass between tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewatch.llm.arrays import to_list_array, to_struct_array, mark_run_starts

SPANS_TYPE = "array<struct<start: long, end: long>>"

Ranges = tuple[np.ndarray, np.ndarray, np.ndarray]


def pack_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Pack each range into a long, with the start in the high 32 bits and the end in the low 32."""
    return starts.astype(np.int64) << 32 | ends


def unpack_ranges(packed_lists: pa.ListArray) -> Ranges:
    """Return the row index, start and end of every range. Null lists are treated as empty."""
    packed = packed_lists.flatten().to_numpy()
    sizes = pc.list_value_length(packed_lists).fill_null(0).to_numpy()
    return (
        np.repeat(np.arange(len(packed_lists)), sizes),
        packed >> 32,
        packed & 0xFFFFFFFF,
    )


def merge_ranges(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Ranges:
    """Merge adjacent or overlapping ranges per row. Each row's starts and ends must be sorted."""
    is_group_start = mark_run_starts(rows)
    is_group_start[1:] |= starts[1:] > ends[:-1]
    return (
        rows[is_group_start],
        starts[is_group_start],
        ends[np.roll(is_group_start, -1)],
    )


def uncovered_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions in [0, size) outside the given sorted, disjoint ranges."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))


def count_covered(ranges: Ranges, num_rows: int) -> np.ndarray:
    """Count the positions covered by each row's ranges, which must be disjoint."""
    rows, starts, ends = ranges
    return np.bincount(rows, ends - starts, num_rows).astype(np.int64)


def as_spans(ranges: Ranges, num_rows: int) -> pa.ListArray:
    """Group the ranges by row into a column of type `SPANS_TYPE`."""
    rows, starts, ends = ranges
    return to_list_array(
        to_struct_array(start=starts, end=ends),
        np.searchsorted(rows, np.arange(num_rows + 1)),
    )
