"""Suffix sorting by bucket-pointer refinement, with anchors to partition the work across tasks.

The refinement follows Schürmann and Stoye, "An incomplex algorithm for fast suffix array
construction" (2007). Anchors are the minimizers of Roberts et al. (2004).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tidewatch.llm.arrays import (
    find_item_indices,
    mark_run_starts,
    concat_ranges,
    widen_hashes,
)

# A sort key packs a position together with either a q-gram or two bucket pointers.
POSITION_BITS = 21
Q = 5


class Segments(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    `recurs` is true if the anchor occurs again within the segment.
    """

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes of `data` by their first `depth` bytes and return their bucket pointers.

    A pointer is the 1-based index at which the suffix's bucket starts in the suffix array. Two
    suffixes of at least `depth` bytes have equal pointers if and only if their first `depth` bytes
    are equal.
    """
    if len(data) >= 2**POSITION_BITS:
        raise ValueError(f"Cannot sort {len(data)} suffixes at once.")
    pointers = np.zeros(len(data) + depth, np.int64)

    def refine_buckets(
        suffixes: np.ndarray, ranks: np.ndarray, keys: np.ndarray, prefix_length: int
    ) -> None:
        """Split the buckets at `ranks` by `keys`, which encode the first `prefix_length` bytes."""
        sorted_keys = np.sort(keys << POSITION_BITS | suffixes)
        suffixes = sorted_keys & (2**POSITION_BITS - 1)
        is_bucket_start = mark_run_starts(sorted_keys >> POSITION_BITS)
        pointers[suffixes] = np.maximum.accumulate(ranks * is_bucket_start)

        tied = np.flatnonzero(~(is_bucket_start & np.roll(is_bucket_start, -1)))
        if prefix_length < depth and len(tied):
            # Prefix doubling: each updated pointer ranks `prefix_length` bytes, so a pair of them
            # covers twice as many. The last offset is clamped to end exactly at `depth`.
            offset = min(prefix_length, depth - prefix_length)
            suffixes = suffixes[tied]
            keys = pointers[suffixes] << POSITION_BITS | pointers[suffixes + offset]
            refine_buckets(suffixes, ranks[tied], keys, prefix_length + offset)

    all_suffixes = np.arange(len(data))
    q = min(Q, depth)
    refine_buckets(
        all_suffixes, all_suffixes + 1, _encode_qgrams(data, q).view(np.int64), q
    )
    return pointers[: len(data)]


def anchored_segments(
    data: np.ndarray, bounds: np.ndarray, length: int, choices: int
) -> Segments:
    """Group the `length`-byte windows of each item in `data` into segments by anchor.

    A window's anchor is the minimum hash among its `choices` equal-length substrings. It depends
    only on the window's bytes, so equal windows always share an anchor and adjacent ones usually do.
    """
    width = length - choices + 1
    hashes = widen_hashes(_encode_qgrams(data, min(8, width)), min(8, width), width)
    anchors = _sliding_minimum(hashes, choices)[: len(data) - length + 1]

    start_limits = bounds[1:] - length + 1
    split_points = np.unique(
        np.concatenate(
            [np.flatnonzero(mark_run_starts(anchors)), bounds[:-1], start_limits]
        )
    )
    in_bounds = (
        split_points[:-1] < start_limits[find_item_indices(bounds, split_points[:-1])]
    )
    # Only periodic text keeps the same anchor for more than `choices` windows.
    starts, ends = chunk_ranges(
        split_points[:-1][in_bounds], split_points[1:][in_bounds], 4 * choices
    )

    anchor_occurrences = np.flatnonzero(
        hashes[choices - 1 :][: len(anchors)] == anchors
    )
    recurs = np.searchsorted(anchor_occurrences, ends) > np.searchsorted(
        anchor_occurrences, starts, "right"
    )
    return Segments(starts, ends - starts, anchors[starts].view(np.int64), recurs)


def chunk_ranges(
    starts: np.ndarray, ends: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most `max_size` positions, dropping empty ranges."""
    chunk_counts = (ends - starts + max_size - 1) // max_size
    chunk_starts = np.repeat(starts, chunk_counts) + max_size * concat_ranges(
        np.zeros_like(starts), chunk_counts
    )
    return chunk_starts, np.minimum(
        chunk_starts + max_size, np.repeat(ends, chunk_counts)
    )


def _encode_qgrams(data: np.ndarray, q: int) -> np.ndarray:
    """Encode the `q` bytes (at most 8) at each position as an integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64) >> (
        64 - 8 * q
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
