"""LSM-style tables for per-user data, where write cost must scale with the batch size.

Merging a batch into such a table would also rewrite the rows of every unaffected user. Instead,
each batch is committed as a separate *layer*, and layers are merged on read. Once a tier has enough
layers, they are compacted into a single layer of the next tier. This keeps write amplification
logarithmic and the number of layers small.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.sinks.versioned import VersionedTable

LAYERS_PER_TIER = 8


class LayeredTable:
    """A merge-on-read table at `path` that applies `combine` to the rows of all batches.

    `combine` must give the same result regardless of how rows were grouped and pre-aggregated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._combine = combine
        self._layers = VersionedTable(
            spark, path, f"{schema}, layer string", F.col("layer")
        )
        self.has_batch, self.last_batch = (
            self._layers.has_batch,
            self._layers.last_batch,
        )
        self.locations = self._layers.locations

    def read(self) -> DataFrame:
        """Read the latest version."""
        return self._combined()

    def add(self, changes_df: DataFrame, batch: str | int) -> None:
        """Commit `changes_df` unless `batch` is already committed, then compact any full tiers."""
        self._commit(self._combine(changes_df), batch, tier=0)
        for tier in count():
            layers = [
                layer for layer in self.locations() if layer.startswith(f"{tier}-")
            ]
            if len(layers) < LAYERS_PER_TIER:
                return
            self._commit(
                self._combined(layers), f"combine-{layers[0]}", tier + 1, layers
            )

    def _combined(self, layers: Collection[str] | None = None) -> DataFrame:
        return self._combine(self._layers.read(layers).drop("layer"))

    def _commit(
        self,
        df: DataFrame,
        batch: str | int,
        tier: int,
        replaced_layers: Collection[str] = (),
    ) -> None:
        layer_id = F.lit(f"{tier}-{uuid.uuid4().hex}")
        self._layers.replace(
            df.withColumn("layer", layer_id), batch, emptying=replaced_layers
        )
