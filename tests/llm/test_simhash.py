"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    count_rows,
    create_documents_df,
    edge_case_documents,
    measure_peak_memory,
    generate_text,
    with_conflicting_columns,
)
from tidewatch.llm import anchors, plans, simhash
from tidewatch.llm.components import connected_components


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def cluster_fingerprints(fingerprints, max_distance):
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in groups[left]:
            groups[left] |= groups[right]
            groups.update(dict.fromkeys(groups[right], groups[left]))
    return groups


def brute_force(documents):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in documents]
    groups = cluster_fingerprints((value for _, value in fingerprints), 4)
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in groups[value] and other_id is not None
        ]
        yield doc_id, f"{value:016x}", min(ids, default=None)


@pytest.mark.parametrize("max_distance", [0, 4, 5])
def test_edges_connect_all_pairs_within_max_distance(spark, output_dir, max_distance):
    rng, values = random.Random(max_distance), set()
    for _ in range(150):
        value = rng.getrandbits(64)
        bit_positions = rng.choice(
            [range(64), range(32), range(32, 64), [0, 30, 31, 32, 62, 63]]
        )
        for _ in range(rng.randint(2, 6)):
            value ^= sum(
                1 << bit for bit in rng.sample(bit_positions, rng.randint(1, 6))
            )
            values.add(value - 2**63)
    df = spark.createDataFrame(pa.table({"fingerprint": list(values)}))
    roots_df = connected_components(
        anchors.find_near_duplicate_edges(df, max_distance, 2, output_dir), output_dir
    )
    expected_roots = {
        value: min(group)
        for value, group in cluster_fingerprints(values, max_distance).items()
    }
    assert count_rows(roots_df, "node", "root") == count_rows(
        pair for pair in expected_roots.items() if pair[0] != pair[1]
    )


def test_bitmap_prunes_probes_to_empty_anchors(spark):
    values = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 1000)
    df = spark.createDataFrame(pa.table({"fingerprint": values}))
    occupied_df = anchors.visits(df, [0, 0])
    bitmap = spark.sparkContext.broadcast(anchors.build_anchor_bitmap(occupied_df))
    all_probes_df = anchors.visits(df, [2, 1])
    filtered_probes = count_rows(anchors.visits(df, [2, 1], bitmap))
    assert filtered_probes == count_rows(
        all_probes_df.join(occupied_df, "anchor", "left_semi")
    )
    assert filtered_probes.total() < 2100 and all_probes_df.count() > 170_000


def test_hot_anchor_generates_few_candidate_pairs():
    high_bits = np.random.default_rng(2).integers(0, 2**31, (2, 4000))
    high_bits[0, :500] = high_bits[1, :500] ^ (1 << 30 | 1)
    tables = (
        pa.table(
            {"table": [0] * 4000, "fingerprint": high << 32 | low, "used": [2] * 4000}
        )
        for high, low in zip(high_bits, (0b111, 0b1))
    )
    probe_side, build_side = map(
        np.concatenate, zip(*anchors._iter_candidate_pairs(*tables, max_distance=4))
    )
    matches = np.nonzero(np.bitwise_count(high_bits[0][:, None] ^ high_bits[1]) <= 2)
    assert set(zip(probe_side >> 32, build_side >> 32)) >= set(
        zip(high_bits[0][matches[0]], high_bits[1][matches[1]])
    )
    assert len(probe_side) < 4000**2 / 300


@pytest.mark.parametrize("unit", ["Ab cd e ", "abcdefgh"], ids=["prose", "one word"])
def test_32_mb_text_uses_bounded_memory(unit):
    texts, results = pa.array([unit * 2**22]), []
    assert (
        measure_peak_memory(
            lambda: results.extend(simhash._compute_fingerprints(texts, 4))
        )
        < 15 * texts.nbytes
    )
    # The text cycles through three shingles, so the bitwise majority is the same for a shorter text.
    assert results[0].as_py() % 2**64 == fingerprint(
        unit * (2**22 if unit.isalpha() else 9)
    )


def test_connected_components_handles_long_paths_and_hubs_across_partitions(
    spark, output_dir, small_batches
):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(480, 520) if leaf != 500),
    ]
    table = pa.table({"node": list(map(max, edges)), "root": list(map(min, edges))})
    roots_df = connected_components(
        spark.createDataFrame(table).repartition(4), output_dir
    )
    expected = [
        *((node, 0) for node in range(1, 40)),
        *((node, 480) for node in range(481, 520)),
    ]
    assert count_rows(roots_df, "node", "root") == count_rows(expected)


def test_handles_edge_cases_and_conflicting_columns(spark):
    documents = edge_case_documents() + [
        (100 + i, f"{generate_text(1, 900)} {generate_text(i, 3)}") for i in range(20)
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, documents), "fingerprint", "component_id", "keeper"
    )
    groups_df = simhash.near_duplicate_groups(docs)
    result_df = groups_df.selectExpr(
        "doc_id", "format_string('%016x', fingerprint)", "component_id"
    )
    assert count_rows(result_df) == count_rows(brute_force(documents))

    deduplicated_df = simhash.drop_near_duplicates(docs)
    clusters = cluster_fingerprints((fingerprint(text) for _, text in documents), 4)
    assert deduplicated_df.columns == docs.columns
    retained_clusters = sorted(
        min(clusters[fingerprint(row.text)]) for row in deduplicated_df.collect()
    )
    assert retained_clusters == sorted(set(map(min, clusters.values())))


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_documents):
    assert count_rows(plans.simhash_groups(spark, sample_dir)) == count_rows(
        brute_force(sample_documents)
    )
