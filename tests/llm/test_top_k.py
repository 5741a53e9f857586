"""Tests for top-k inner product search against brute-force scoring of all pairs."""

import tracemalloc

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import count_rows, measure_peak_memory, with_conflicting_columns
from tests.support import assert_same
from tidewatch.llm import plans, plans_sql, top_k


def create_vectors_table(rows, element_type=pa.int64()):
    ids = pa.array([vec_id for vec_id, _ in rows], pa.int64())
    return pa.table(
        {
            "vec_id": ids,
            "vector": pa.array([v for _, v in rows], pa.list_(element_type)),
        }
    )


def to_query_tile(table):
    indexed_table = table.append_column("row", pa.array(range(len(table))))
    return indexed_table.append_column("floor", pa.array([-np.inf] * len(table)))


def brute_force(queries, candidates, k):
    def filter_valid(rows):
        return [
            (i, v) for i, v in rows if i is not None and v is not None and None not in v
        ]

    for query_id, query in filter_valid(queries):
        products = (
            (sum(a * b for a, b in zip(query, v)), i)
            for i, v in filter_valid(candidates)
        )
        scores = (
            (max(min(product, 2**63 - 1), -(2**63)), i) for product, i in products
        )
        ranked = sorted((-score, i) for score, i in scores if i != query_id)
        yield from (
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        )


def generate_varied_norm_vectors(count):
    rng = np.random.default_rng(1)
    values = (
        rng.normal(size=(count, 12)) * 0.6 ** np.arange(12) @ rng.normal(size=(12, 12))
    )
    return list(
        enumerate((values * rng.lognormal(3, 1, (count, 1))).astype(int).tolist())
    )


EDGE_CASE_VECTORS = [
    *[
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [1, 2]),
        (3, [0, 0]),
        (4, []),
        (5, [-3]),
        (6, [1, 2, 9]),
    ],
    *[
        (7, None),
        (8, [1, None]),
        (None, [9, 9]),
        (9, [2**61, 1]),
        (10, [-(2**62), 2**53 + 1]),
    ],
]
DUPLICATE_VECTORS = [(i, [3, 4] if i % 3 else [i % 7, 1]) for i in range(900)]


@pytest.mark.parametrize(
    "rows, stride",
    [
        (generate_varied_norm_vectors(3000), 100),
        (DUPLICATE_VECTORS, 50),
        (EDGE_CASE_VECTORS, 1),
        ([], 1),
    ],
    ids=["uneven", "ties", "odd", "empty"],
)
def test_results_match_brute_force(spark, rows, stride, small_batches):
    input_dfs = (
        spark.createDataFrame(create_vectors_table(vectors))
        for vectors in (rows[::stride], rows)
    )
    input_dfs = (
        with_conflicting_columns(df, "row", "score", "shard") for df in input_dfs
    )
    result_df = top_k.top_inner_products(*input_dfs, query_block=16, shard=1000)
    assert count_rows(result_df) == count_rows(brute_force(rows[::stride], rows, 10))


def test_pruning_skips_most_inner_products(monkeypatch):
    product_counts = []
    original_products = top_k._products
    monkeypatch.setattr(
        top_k,
        "_products",
        lambda *args: product_counts.append(len(args[0])) or original_products(*args),
    )
    tile = to_query_tile(create_vectors_table(generate_varied_norm_vectors(20_000)))
    rotation = np.linalg.svd(tile["vector"].to_pylist(), full_matrices=False).Vh.T
    assert len(top_k._search_tile(tile[:50], tile, 10, rotation, 3)) == 500
    assert sum(product_counts) < 0.05 * 50 * len(tile)


def test_high_dimensional_search_uses_bounded_memory():
    vectors = np.random.default_rng(1).integers(-99, 99, (512, 1536))
    tile = to_query_tile(pa.table({"vec_id": range(512), "vector": list(vectors)}))
    rotation = np.eye(1536)
    tracemalloc.start()
    try:
        result = top_k._search_tile(tile[:256], tile, 10, rotation, 1200)
        assert tracemalloc.get_traced_memory()[1] < 10 * vectors.nbytes
    finally:
        tracemalloc.stop()
    scores = vectors[:256] @ vectors.T
    np.fill_diagonal(scores, scores.min() - 1)
    assert result["score"].to_pylist() == np.sort(scores)[:, :-11:-1].ravel().tolist()


def test_low_norm_shards_and_finished_queries_are_pruned_before_shuffle(
    spark, monkeypatch
):
    def spy_tiles(queries, blocks, candidates, shards):
        pair_counts.append(queries.count() * candidates.count())
        searched_shards.extend(shards)
        return original_tiles(queries, blocks, candidates, shards)

    pair_counts = []
    searched_shards = []
    original_tiles = top_k._tiles
    rows = generate_varied_norm_vectors(6400)
    monkeypatch.setattr(top_k, "_tiles", spy_tiles)
    query_rows = [row for row in rows[::100] if any(row[1])]
    input_dfs = (
        spark.createDataFrame(create_vectors_table(vectors))
        for vectors in (query_rows, rows)
    )
    result_df = top_k.top_inner_products(*input_dfs, query_block=16, shard=25)
    assert count_rows(result_df) == count_rows(brute_force(query_rows, rows, 10))
    assert len(searched_shards) <= 256 / 4 and sum(pair_counts) < 0.05 * len(
        query_rows
    ) * len(rows)


def test_high_dimensional_outlier_uses_bounded_memory(spark, monkeypatch):
    monkeypatch.setattr(top_k, "ROTATED_COMPONENTS", 16)
    rows = [
        (-1, [1, -2, 3] * 10_000),
        (-2, [0] * 29_999 + [10**6]),
        *generate_varied_norm_vectors(278),
    ]
    vectors_df = spark.createDataFrame(create_vectors_table(rows))
    result_df = top_k.top_inner_products(vectors_df.where("vec_id < 9"), vectors_df)
    assert count_rows(result_df) == count_rows(brute_force(rows[:11], rows, 10))
    tile = to_query_tile(create_vectors_table(rows))
    assert (
        measure_peak_memory(
            lambda: top_k._search_tile(tile[:11], tile, 10, np.eye(2048), 9)
        )
        < 500e6
    )


def test_tile_size_limited_by_dimension_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(top_k, "TILE_COMPONENTS", 240)
    rows = generate_varied_norm_vectors(100)
    vectors_df = spark.createDataFrame(create_vectors_table(rows))
    assert count_rows(top_k.top_inner_products(vectors_df, vectors_df)) == count_rows(
        brute_force(rows, rows, 10)
    )


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001], [float("nan")], [1, -float("inf")], [1, None], None]
    df = spark.createDataFrame(
        create_vectors_table(list(enumerate(vectors)), pa.float32())
    ).orderBy("vec_id")
    actual = [
        vector for (vector,) in df.select(top_k.quantize("vector", 1024)).collect()
    ]
    assert actual == [[512, -1], None, None, None, None]


def test_sample_embeddings_match_sql(spark, sample_dir):
    embeddings = duckdb.read_parquet(f"{sample_dir}/embeddings.parquet")
    expected = embeddings.query(
        "embeddings", plans_sql.NEAREST_VECTORS
    ).to_arrow_table()
    assert_same(plans.nearest_vectors(spark, sample_dir), expected)
