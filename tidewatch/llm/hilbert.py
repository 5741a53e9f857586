"""Sort vectors along a Hilbert curve, so that adjacent rows are close in vector space."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.arrays import to_binary_array

# The curve uses the highest-variance components, each quantized to one byte.
NUM_AXES = 16
BITS_PER_AXIS = 8
# The grid spans this many standard deviations on each side of the mean; outliers are clipped.
REACH = 3


def fit_hilbert_key(vectors: DataFrame) -> Column:
    """Fit a grid to the `vector` column and return each row's Hilbert index as a binary column.

    All axes share one cell width, so the curve splits on high-variance components first.
    """
    components_df = vectors.select(F.posexplode("vector").alias("axis", "x"))
    stats_df = components_df.groupBy("axis").agg(
        F.avg("x"), F.stddev_pop("x").alias("spread")
    )
    top_axes = stats_df.orderBy(F.desc("spread"), "axis").limit(NUM_AXES).collect() or [
        (0, 0.0, 0.0)
    ]
    cell_width = 2 * REACH * top_axes[0][2] / 2**BITS_PER_AXIS or 1.0

    def scale_to_grid(axis: int, mean: float, stddev: float) -> Column:
        return (
            F.zeroifnull(F.get("vector", axis)) - (mean - REACH * stddev)
        ) / cell_width

    return F.arrow_udf(_encode_keys, "binary")(
        *(scale_to_grid(*axis_stats) for axis_stats in top_axes)
    )


def compute_hilbert_indices(cells: np.ndarray) -> np.ndarray:
    """Convert rows of byte coordinates to big-endian Hilbert indices.

    This is a vectorized form of the transform in Skilling, "Programming the Hilbert curve", 2004.
    """
    axes = cells.T.copy()
    bit_masks = [np.uint8(1 << bit) for bit in range(BITS_PER_AXIS - 1, 0, -1)]
    for bit_mask in bit_masks:
        for axis in axes:
            # At each bit level, invert or swap the lower bits to orient the curve's sub-cube.
            should_invert = (axis & bit_mask) > 0
            swap_bits = np.where(should_invert, 0, (axes[0] ^ axis) & (bit_mask - 1))
            axes[0] ^= np.where(should_invert, bit_mask - 1, swap_bits)
            axis ^= swap_bits
    # Interleaving the bits of all axes now gives the Gray code of the index.
    gray_bits = np.unpackbits(axes.T[:, None, :], axis=1).reshape(
        len(cells), BITS_PER_AXIS * len(axes)
    )
    return np.packbits(np.bitwise_xor.accumulate(gray_bits, axis=1), axis=1)


def _encode_keys(*coordinates: pa.Array) -> pa.Array:
    cells = np.clip(np.column_stack(coordinates), 0, 2**BITS_PER_AXIS - 1).astype(
        np.uint8
    )
    return to_binary_array(
        compute_hilbert_indices(cells).ravel(),
        np.arange(len(cells) + 1) * len(coordinates),
    )
