"""Exact top-k inner product search that prunes most pairs before computing their full product.

Candidates are scanned by descending norm. By Cauchy-Schwarz, a query can stop once the product of
the norms falls below its k-th best score. Vectors are first rotated by the candidates' SVD, so that
their leading coordinates hold most of the energy: the inner product over those, plus the product
of the two residual norms, is an upper bound on the score. The exact integer product is computed
only for pairs whose bound reaches the k-th best score (Li et al., "FEXIPRO", 2017).

Neither side is broadcast. Query blocks are cogrouped with candidate shards, both of bounded size.
Shards are norm ranges, searched in rounds (waves) of increasing size. A query's k-th best score
from one round is its pruning threshold in all tiles of the next, and queries that cannot improve
are dropped. Once no query is active, the remaining lower-norm shards are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import StructType

from tidewatch.llm.ordering import with_global_position, integer_divide
from tidewatch.llm.storage import materialize
from tidewatch.llm.vectors import (
    GREATEST,
    LEAST,
    BOUND_TOLERANCE,
    as_matrix,
    is_valid_vector,
    keep_top_k,
    max_dimension,
)
from tidewatch.sinks.tables import empty_table
from tidewatch.workspace import scratch_dir

QUERY_BLOCK_SIZE = 8192
SHARD_SIZE = 16_384
ROUND_GROWTH_FACTOR = 4
SCAN_STEP = 256
# Limit memory for wide vectors by capping the components per task side and per chunk of pairs.
TILE_COMPONENTS = 2**23
MAX_PRODUCT_COMPONENTS = 2**17
# Components beyond this limit are not rotated and count toward the residual.
ROTATED_COMPONENTS = 2048
HEAD_ENERGY_RATIO = 0.8

MATCHES_SCHEMA = "row long, query_id long, vec_id long, score long"


class RotatedVectors(NamedTuple):
    """Integer vectors with their norms, rotated leading coordinates and residual norms."""

    ids: np.ndarray
    exact: np.ndarray
    norms: np.ndarray
    heads: np.ndarray
    residuals: np.ndarray

    def take(self, indices: np.ndarray | slice) -> RotatedVectors:
        """Return the vectors at `indices`."""
        return self._make(column[indices] for column in self)


def quantize(embedding: Column | str, scale: int) -> Column:
    """Map each component x to floor(scale * x); return null if any is null, NaN or infinite."""
    all_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    return F.when(
        all_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    query_block: int = QUERY_BLOCK_SIZE,
    shard: int = SHARD_SIZE,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`. Ties go to the smaller id, and candidates
    with the query's own id are excluded. `query_block` and `shard` set the query and candidate rows
    per task, and are reduced for wide vectors; they do not affect the result.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and
    scores are clamped to the long range. Duplicate candidates are ranked separately, and duplicate
    queries each get their own results. A task needs about 500 MB regardless of vector dimension.
    Other columns are ignored. The result is empty if either input is empty.
    """
    if min(k, query_block, shard) < 1:
        raise ValueError("k, query_block and shard must be positive.")
    spark = queries.sparkSession
    row_id = F.monotonically_increasing_id()
    with scratch_dir(spark, "top-k") as scratch:
        queries = materialize(_with_norm(queries).withColumn("row", row_id), scratch)
        candidates = with_global_position(
            _with_norm(candidates), [F.desc("norm")], scratch
        )
        size_aggs = F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")
        query_stats = queries.agg(*size_aggs).first()
        candidate_stats = candidates.agg(*size_aggs).first()
        # Components beyond the narrower side's width would be multiplied by zero.
        width = min(query_stats.width or 1, candidate_stats.width or 1)
        query_block, shard = (
            min(n, TILE_COMPONENTS // width + 1) for n in (query_block, shard)
        )
        rotation, head_dims = _fit_svd_rotation(
            candidates, min(width, ROTATED_COMPONENTS)
        )

        rank = F.row_number().over(
            Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
        )
        top_k = empty_table(spark, StructType.fromDDL(f"{MATCHES_SCHEMA}, rank int"))
        for wave, shards, max_norm in _candidate_rounds(
            candidates, candidate_stats.rows, shard
        ):
            thresholds = top_k.where(F.col("rank") == k).select(
                "row", F.col("score").alias("floor")
            )
            threshold = F.coalesce(F.col("floor").cast("double"), F.lit(-np.inf))
            active_queries = queries.join(thresholds, "row", "left").withColumn(
                "floor", threshold
            )
            active_queries = active_queries.where(
                F.col("norm") * max_norm * (1 + BOUND_TOLERANCE) >= F.col("floor")
            )
            if not (num_active := active_queries.count()):
                break
            matches = _tiles(
                active_queries, num_active // query_block + 1, wave, shards
            ).applyInArrow(
                lambda query_table, candidate_table: _search_tile(
                    query_table, candidate_table, k, rotation, head_dims
                ),
                MATCHES_SCHEMA,
            )
            ranked = matches.union(top_k.drop("rank")).withColumn("rank", rank)
            top_k = materialize(ranked.where(F.col("rank") <= k), scratch)
        return materialize(top_k.select("query_id", "rank", "vec_id", "score"))


def _with_norm(side: DataFrame) -> DataFrame:
    """Keep the valid vectors and add their L2 `norm`."""
    valid_df = side.where(is_valid_vector()).select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate(
        F.col("vector").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    return valid_df.withColumn("norm", F.sqrt(squared_norm))


def _candidate_rounds(
    candidates: DataFrame, num_rows: int, shard: int
) -> Iterator[tuple[DataFrame, range, float]]:
    """Yield growing ranges of the norm-sorted candidates, with their shard ids and maximum norm."""
    boundaries = [0]
    while boundaries[-1] < num_rows:
        boundaries.append(
            min(max(ROUND_GROWTH_FACTOR * boundaries[-1], shard), num_rows)
        )
    position, norm = F.col("position"), F.col("norm")
    boundary_norms = dict(
        candidates.where(position.isin(boundaries)).select(position, norm).collect()
    )
    for start, end in pairwise(boundaries):
        # Filter on the stored norm so that Parquet predicate pushdown skips the other rounds.
        in_norm_range = candidates.where(
            norm.between(boundary_norms.get(end, 0.0), boundary_norms[start])
        )
        wave = in_norm_range.where(position.between(start, end - 1))
        shards = range(start // shard, (end - 1) // shard + 1)
        yield wave.withColumn(
            "shard", integer_divide(position, shard)
        ), shards, boundary_norms[start]


def _tiles(
    queries: DataFrame, blocks: int, wave: DataFrame, shards: range
) -> PandasCogroupedOps:
    """Cogroup every block of active queries with every candidate shard of one round."""

    def explode_range(ids: range) -> Column:
        return F.explode(F.sequence(F.lit(ids[0]).cast("long"), F.lit(ids[-1])))

    bucketed = queries.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    query_groups = bucketed.withColumn("shard", explode_range(shards)).groupBy(
        "block", "shard"
    )
    return query_groups.cogroup(
        wave.withColumn("block", explode_range(range(blocks))).groupBy("block", "shard")
    )


def _fit_svd_rotation(candidates: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the right singular vectors and how many are needed to reach `HEAD_ENERGY_RATIO`."""
    partial_sums = candidates.select("vector").mapInArrow(
        partial(_partial_gram_matrix, width=width), "i long, x double"
    )
    gram = np.zeros(width * width)
    sums = partial_sums.groupBy("i").agg(F.sum("x").alias("x")).toArrow()
    gram[sums["i"].to_numpy()] = sums["x"].to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(gram.reshape(width, width))
    cumulative_energy = np.cumsum(np.abs(eigenvalues[::-1]))
    return (
        eigenvectors[:, ::-1].copy(),
        int(
            np.searchsorted(
                cumulative_energy, HEAD_ENERGY_RATIO * cumulative_energy[-1]
            )
        )
        + 1,
    )


def _partial_gram_matrix(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((width, width))
    for batch in batches:
        for start in range(0, len(batch), ROTATED_COMPONENTS):
            matrix = as_matrix(
                batch["vector"].slice(start, ROTATED_COMPONENTS), width
            ).astype(float)
            gram += matrix.T @ matrix
    yield pa.record_batch({"i": np.flatnonzero(gram), "x": gram[gram != 0]})


def _rotate_vectors(
    table: pa.Table, width: int, rotation: np.ndarray, head_dims: int
) -> RotatedVectors:
    exact = as_matrix(table["vector"], width)
    leading, unrotated = np.hsplit(exact.astype(np.float64), [len(rotation)])
    heads, tails = np.hsplit(leading @ rotation[:width], [head_dims])
    residuals = np.hypot(
        np.linalg.norm(tails, axis=1), np.linalg.norm(unrotated, axis=1)
    )
    norms = np.hypot(np.linalg.norm(heads, axis=1), residuals)
    return RotatedVectors(table["vec_id"].to_numpy(), exact, norms, heads, residuals)


def _search_tile(
    query_table: pa.Table,
    candidate_table: pa.Table,
    k: int,
    rotation: np.ndarray,
    head_dims: int,
) -> pa.Table:
    width = min(
        max_dimension(query_table["vector"]), max_dimension(candidate_table["vector"])
    )
    queries, candidates = (
        _rotate_vectors(table, width, rotation, head_dims)
        for table in (query_table, candidate_table)
    )
    candidates = candidates.take(np.argsort(-candidates.norms))
    matches = [np.empty((3, 0), np.int64)]
    thresholds = query_table["floor"].to_numpy()
    for start in range(0, len(query_table), SCAN_STEP):
        chunk = slice(start, start + SCAN_STEP)
        matches.append(
            _scan_candidates(
                queries.take(chunk), thresholds[chunk].copy(), candidates, k
            )
        )
        matches[-1][0] += start
    query_indices, ids, scores = np.hstack(matches)
    row_ids = query_table["row"].to_numpy()[query_indices]
    return pa.table(
        {
            "row": row_ids,
            "query_id": queries.ids[query_indices],
            "vec_id": ids,
            "score": scores,
        }
    )


def _scan_candidates(
    queries: RotatedVectors, thresholds: np.ndarray, candidates: RotatedVectors, k: int
) -> np.ndarray:
    """Return the top-k pairs that reach `thresholds`, as rows of query index, id and score."""
    top_k = np.empty((3, 0), np.int64)
    for start in range(0, len(candidates.ids), SCAN_STEP):
        chunk = candidates.take(slice(start, start + SCAN_STEP))
        norm_bounds = queries.norms * chunk.norms[0]
        cutoffs = thresholds - BOUND_TOLERANCE * norm_bounds
        active_indices = np.flatnonzero(norm_bounds >= cutoffs)
        if not len(active_indices):
            break
        active_queries = queries.take(active_indices)
        upper_bounds = active_queries.heads @ chunk.heads.T + np.outer(
            active_queries.residuals, chunk.residuals
        )
        may_qualify = (
            np.maximum(upper_bounds, -(2.0**63)) >= cutoffs[active_indices, None]
        )
        rows, columns = np.nonzero(
            may_qualify & (active_queries.ids[:, None] != chunk.ids)
        )
        scores = _pair_scores(
            active_queries.exact, chunk.exact, rows, columns, norm_bounds.max()
        )

        pairs = np.array([active_indices[rows], chunk.ids[columns], scores])
        top_k = keep_top_k(
            np.hstack([top_k, pairs[:, scores >= thresholds[pairs[0]]]]), k, thresholds
        )
    return top_k


def _pair_scores(
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    reach: float,
) -> np.ndarray:
    """Score `left[rows]` against `right[columns]` in chunks, to limit the vectors copied at once."""
    num_chunks = len(rows) * left.shape[1] // MAX_PRODUCT_COMPONENTS + 1
    chunks = zip(np.array_split(rows, num_chunks), np.array_split(columns, num_chunks))
    return np.concatenate(
        [
            _products(left[left_idx], right[right_idx], reach)
            for left_idx, right_idx in chunks
        ]
    )


def _products(left: np.ndarray, right: np.ndarray, reach: float) -> np.ndarray:
    """Return row-wise inner products, given an upper bound `reach` on their magnitude.

    Intermediate overflow is harmless as long as the final result fits in a long.
    """
    scores = np.einsum("ij,ij->i", left, right)
    if reach >= 2.0**62:
        exact_scores = (left.astype(object) * right).sum(axis=1)
        scores = np.clip(exact_scores, LEAST, GREATEST).astype(np.int64)
    return scores
