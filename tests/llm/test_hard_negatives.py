"""Tests for hard-negative mining against brute-force pairwise scoring. All vectors are synthetic."""

from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import count_rows, run_sql, with_conflicting_columns
from tests.support import assert_same
from tidewatch.llm import hard_negatives, hilbert, plans, plans_sql, zone_maps
from tidewatch.llm.zone_maps import BlockIndex

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "label": pa.int64(), "vector": pa.list_(pa.int64())}
)


def create_vectors_df(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table)


def brute_force(rows, stride):
    valid_rows = [row for row in rows if None not in row and None not in row[2]]
    for anchor_id, anchor_label, anchor_vector in (
        row for row in valid_rows if row[0] % stride == 0
    ):
        dot_products = (
            (sum(a * b for a, b in zip(anchor_vector, v)), i, label)
            for i, label, v in valid_rows
        )
        ranked = sorted(
            (-max(min(p, 2**63 - 1), -(2**63)), i, label)
            for p, i, label in dot_products
        )
        negatives = [(-score, i) for score, i, label in ranked if label != anchor_label]
        positives = [
            (-score, i)
            for score, i, label in ranked
            if label == anchor_label and i != anchor_id
        ]
        for positive_score, positive_id in positives[:5]:
            in_window = [
                (score, i)
                for score, i in negatives
                if 50 * positive_score <= 100 * score <= 95 * positive_score
            ]
            for rank, (score, negative_id) in enumerate(in_window[:3], 1):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


def generate_ring_vectors(count):
    """Generate 12-dimensional vectors near a circle, with random labels independent of position."""
    rng = np.random.default_rng(3)
    angles = rng.uniform(0, 2 * np.pi, count)
    basis = np.linalg.qr(rng.normal(size=(12, 2))).Q.T
    points = 1000 * np.column_stack([np.cos(angles), np.sin(angles)]) @ basis
    vectors = (points + rng.normal(0, 5, points.shape)).astype(int).tolist()
    return [(i, int(rng.integers(4)), vector) for i, vector in enumerate(vectors)]


EDGE_CASE_ROWS = [
    *[
        (1, 0, [10, 0]),
        (1, 0, [10, 0]),
        (2, 0, [10, 1]),
        (3, 0, [0, 0]),
        (4, 0, [-9]),
        (5, 1, []),
    ],
    *[
        (6, 1, [5, 0, 7]),
        (7, 1, [9, 5]),
        (7, 2, [9, 5]),
        (8, -1, [4]),
        (9, 2, [10] + [0] * 30_000),
    ],
    *[(10, None, [9]), (11, 1, None), (12, 1, [9, None]), (None, 1, [9])],
    *[
        (13, 3, [2**61, 1]),
        (14, 3, [2**53 + 1, -(2**62)]),
        (15, 1, [3]),
        (16, 4, [2**60, 7]),
    ],
]
DUPLICATE_ROWS = [(i, i % 4, [3, 4] if i % 3 else [i % 7, 3]) for i in range(900)]


@pytest.mark.parametrize(
    "rows, stride",
    [
        (generate_ring_vectors(2500), 50),
        (DUPLICATE_ROWS, 25),
        (EDGE_CASE_ROWS, 1),
        (DUPLICATE_ROWS[1:9], 99),
        ([], 1),
    ],
    ids=["ring", "ties", "odd", "no anchor", "empty"],
)
def test_results_match_brute_force(spark, rows, stride):
    vectors_df = with_conflicting_columns(
        create_vectors_df(spark, rows), "block", "curve", "is_anchor", "low", "position"
    )
    result_df = hard_negatives.mine_hard_negatives(
        vectors_df, F.col("vec_id") % stride == 0, block_rows=10
    )
    assert count_rows(result_df) == count_rows(brute_force(rows, stride))


@pytest.mark.parametrize("axes, side", [(1, 256), (2, 256), (3, 16), (5, 4)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, side):
    cells = np.array(list(product(range(side), repeat=axes)), np.uint8)
    indices = [
        int.from_bytes(index) for index in hilbert.compute_hilbert_indices(cells)
    ]
    assert sorted(indices) == list(range(len(cells)))
    steps = np.diff(cells[np.argsort(indices)].astype(int), axis=0)
    assert (np.abs(steps).sum(axis=1) == 1).all()


def test_blocks_map_to_row_groups_and_score_windows_prune_most_blocks(
    spark, output_dir
):
    rows = generate_ring_vectors(4000)
    vectors_df = create_vectors_df(spark, rows)
    keyed_df = vectors_df.withColumn("curve", hilbert.fit_hilbert_key(vectors_df))
    index = BlockIndex.build(keyed_df, ["curve"], 40, output_dir)
    block_by_vec_id = dict(index.members.select("vec_id", "block").collect())
    blocks = set(block_by_vec_id.values())
    files = (
        pq.ParquetFile(Path(urlparse(uri).path)) for uri in index.members.inputFiles()
    )
    assert sum(file.num_row_groups for file in files) == len(blocks)

    window_columns = {
        "low": F.lit([900_000]),
        "high": F.lit([950_000]),
        "batch": F.col("vec_id"),
    }
    windows_df = keyed_df.where("vec_id < 20").withColumns(window_columns)
    block_reads = count_rows(
        index.reads(windows_df, same_label=False), "batch", "block"
    )
    for (anchor_id, anchor_label, anchor_vector), (vec_id, label, vector) in product(
        rows[:20], rows
    ):
        if (
            label != anchor_label
            and 900_000 <= np.dot(anchor_vector, vector) <= 950_000
        ):
            assert (anchor_id, block_by_vec_id[vec_id]) in block_reads
    assert len(block_reads) < 20 * len(blocks) / 4


def test_prunes_block_between_score_windows_of_an_anchor():
    window_bounds = {"low": [[10, 80], [45]], "high": [[20, 90], [55]]}
    anchors = pa.table(
        {"vec_id": [1, 2], "label": [0, 0], "vector": [[1], [1]], **window_bounds}
    )
    lower_bounds = np.array([[-5], [15], [40], [90]])
    labels = np.ones(4, int)
    zones = zone_maps.ZoneMaps(labels, labels, lower_bounds, lower_bounds + 10)
    read_mask = zone_maps.Anchors.of(anchors, 1).may_meet(zones, same_label=False)
    assert read_mask.tolist() == [
        [False, True, False, True],
        [False, False, True, False],
    ]


def test_handles_blocks_spanning_arrow_batches_and_exceeding_block_filter_limit(
    spark, small_batches, monkeypatch
):
    monkeypatch.setattr(zone_maps, "NAMED_BLOCKS", 2)
    rows = generate_ring_vectors(300)
    result_df = hard_negatives.mine_hard_negatives(
        create_vectors_df(spark, rows), F.col("vec_id") % 9 == 0, block_rows=7
    )
    assert count_rows(result_df) == count_rows(brute_force(rows, 9))


def test_shuffle_replication_per_round_is_bounded_when_no_blocks_are_pruned(
    spark, monkeypatch
):
    random_vectors = np.random.default_rng(5).integers(-99, 99, (600, 24)).tolist()
    rows = [(i, i % 3, vector) for i, vector in enumerate(random_vectors)]
    replication_factors = []
    original_search_wave = BlockIndex._search_wave

    def spy_search_wave(index, windows, reads, k, same_label):
        if not same_label:
            replication_factors.append(
                index.members.join(reads, zone_maps.BLOCK_KEY_COLUMNS).count()
                / len(rows)
            )
        return original_search_wave(index, windows, reads, k, same_label)

    monkeypatch.setattr(BlockIndex, "_search_wave", spy_search_wave)
    result_df = hard_negatives.mine_hard_negatives(
        create_vectors_df(spark, rows), F.col("vec_id") % 2 == 0, block_rows=5
    )
    assert count_rows(result_df) == count_rows(brute_force(rows, 2))
    assert (
        sum(replication_factors) > 5
        and 1 < max(replication_factors) <= zone_maps.MAX_COPIES_PER_ROUND
    )
    # The 300 anchors form eight batches, regardless of the number of score windows per anchor.
    assert sum(replication_factors) <= 8


def test_matches_reference_sql_on_sample_embeddings(spark, sample_dir):
    expected = run_sql(plans_sql.MINED_NEGATIVES, sample_dir, "embeddings")
    assert expected.num_rows > 100
    assert_same(plans.mined_negatives(spark, sample_dir), expected)
