"""Shared helpers for integer vector search: matrices, exact inner products and top-k selection."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.llm.arrays import run_bounds, concat_ranges

LEAST, GREATEST = -(2**63), 2**63 - 1
# Relative tolerance for floating-point score bounds, set well above their rounding error.
BOUND_TOLERANCE = 1e-9


def is_valid_vector() -> Column:
    """Return whether a row has a `vec_id` and a `vector` without null components."""
    return F.isnotnull("vec_id") & F.forall("vector", lambda x: x.isNotNull())


def max_dimension(vectors: pa.ListArray) -> int:
    """Return the largest dimension among `vectors`, with a minimum of 1."""
    return pc.max(pc.list_value_length(vectors)).as_py() or 1


def as_matrix(vectors: pa.ListArray, width: int, fill_value: int = 0) -> np.ndarray:
    """Stack vectors into a matrix, truncating each to `width` or padding it with `fill_value`."""
    if max_dimension(vectors) > width:
        vectors = pc.list_slice(vectors, 0, width)
    matrix = np.full((len(vectors), width), fill_value, np.int64)
    has_value = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def pairwise_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the inner products of all `left` and `right` row pairs, clamped to the long range."""
    left_float = left.astype(np.float64)
    right_float = right.astype(np.float64)
    # Doubles are much faster, and exact as long as no partial sum can exceed 53 bits of precision.
    if np.abs(left_float).max() * np.abs(right_float).max() * left.shape[1] < 2.0**52:
        return (left_float @ right_float.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.T.astype(object), LEAST, GREATEST
    ).astype(np.int64)


def keep_top_k(pairs: np.ndarray, k: int, thresholds: np.ndarray) -> np.ndarray:
    """Keep each query's top `k` pairs, breaking ties by the smaller id.

    `pairs` has three rows: query index, id and score. For queries with at least `k` pairs,
    `thresholds` is updated in place to the k-th best score.
    """
    pairs = pairs[:, np.lexsort([pairs[1], ~pairs[2], pairs[0]])]
    group_sizes = np.diff(run_bounds(pairs[0]))
    ranks = concat_ranges(np.ones_like(group_sizes), group_sizes)
    thresholds[pairs[0, ranks == k]] = pairs[2, ranks == k]
    return pairs[:, ranks <= k]
