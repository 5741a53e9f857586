"""Compute the connected components of a graph of any size by hooking and pointer jumping."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.storage import materialize
from tidewatch.operators.joins import broadcast_if_small

EDGE_SCHEMA = "node long, root long"


def to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to one per non-root node, pointing to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(left))
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def connected_components(edges: DataFrame, scratch_path: str) -> DataFrame:
    """Given edges from a `node` to a smaller `root`, map each node to its component's minimum.

    The minimum node itself has no row. Each iteration moves both endpoints of every edge to their
    smallest known neighbor, which halves the tree depth, and contracts the components within each
    batch of edges. High-degree nodes do not skew a partition: their edges are partially aggregated
    before a shuffle, and joins can split them.
    """
    while True:
        edges = materialize(
            edges.mapInArrow(_contract_edges, EDGE_SCHEMA), scratch_path
        )
        min_max_aggs = F.min("root").alias("root"), F.max("root").alias("other")
        min_roots = materialize(edges.groupBy("node").agg(*min_max_aggs), scratch_path)
        parents = broadcast_if_small(min_roots).select(
            "node", F.col("root").alias("parent")
        )
        root_parents = parents.toDF("root", "above")

        is_unconverged = (F.col("root") != F.col("other")) | F.isnotnull("above")
        if min_roots.join(root_parents, "root", "left").where(is_unconverged).isEmpty():
            return min_roots.drop("other")

        joined = edges.join(parents, "node").join(root_parents, "root", "left")
        new_node = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        new_root = F.coalesce("above", "root")
        edges = joined.select(new_node.alias("node"), new_root.alias("root"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield to_star_edges(batch["node"].to_numpy(), batch["root"].to_numpy())
