"""NumPy and Arrow helpers for vectorized processing of blocks of texts.

Ragged data is stored as flat values and `bounds`: item i is `values[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: `codes` index into `distinct`, and `bounds` delimit each text.

    `distinct` may also contain the empty string, which no code references.
    """

    codes: np.ndarray
    distinct: pa.BinaryArray
    bounds: np.ndarray


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive items with the given `sizes`."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_item_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each position."""
    return np.searchsorted(bounds, positions, "right") - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of equal rows."""
    return np.append(np.flatnonzero(mark_run_starts(*columns)), len(columns[0]))


def merge_into_spans(
    positions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted `positions` into contiguous spans: (item index, start in item, end in item)."""
    item_indices = find_item_indices(bounds, positions)
    span_bounds = run_bounds(positions - np.arange(len(positions)), item_indices)
    item_indices = item_indices[span_bounds[:-1]]
    starts = positions[span_bounds[:-1]] - bounds[item_indices]
    return item_indices, starts, starts + np.diff(span_bounds)


def iter_block_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of items totaling at most `max_size`; an oversized item gets its own slice."""
    bounds = sizes_to_bounds(sizes)
    start = 0
    while start < len(sizes):
        stop = max(start + 1, int(find_item_indices(bounds, bounds[start] + max_size)))
        yield slice(start, stop)
        start = stop


def get_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and bounds of a string or binary array without nulls."""
    large_values = values.cast(pa.large_binary())
    _, offsets, data = large_values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        large_values.offset : large_values.offset + len(large_values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of each item."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build a list array from the values of each item."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def split_words(texts: pa.Array) -> EncodedWords:
    """Split strings on runs of ASCII whitespace (bytes 9 to 13 and 32)."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().cast(pa.binary())
    encoded = words.dictionary_encode()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    bounds = sizes_to_bounds(is_nonempty)[word_lists.offsets.to_numpy()]
    return EncodedWords(
        encoded.indices.to_numpy()[is_nonempty], encoded.dictionary, bounds
    )


def widen_hashes(hashes: np.ndarray, width: int, target_width: int) -> np.ndarray:
    """Combine 64-bit hashes of sliding windows of `width` items into windows of `target_width`."""
    while width < target_width:
        step = min(width, target_width - width)
        mixed = hashes[:-step] * HASH_MULTIPLIER
        mixed ^= mixed >> 32
        mixed += hashes[step:]
        hashes, width = mixed, width + step
    return hashes
