"""Tests for importance resampling against a pure-Python reference implementation."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    count_rows,
    create_documents_df,
    edge_case_documents,
    measure_peak_memory,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same
from tidewatch.llm import plans, plans_sql, resampling, selection

COLUMNS = "doc_id", "n_features", "weight", "score", "rank"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(documents, target, max_ngram, buckets, percent, min_words=20):
    def hash_ngrams(text):
        words = tokenize(text)
        spans = (
            (i, i + n)
            for n in range(1, max_ngram + 1)
            for i in range(len(words) - n + 1)
        )
        return [
            zlib.crc32(b" ".join(words[start:end])) % buckets for start, end in spans
        ]

    source_counts, target_counts = (
        Counter(f for _, text in corpus for f in hash_ngrams(text))
        for corpus in (documents, target)
    )
    source_total = source_counts.total() + buckets
    target_total = target_counts.total() + buckets
    log_ratios = {
        f: math.floor(
            1000
            * math.log(
                (target_counts[f] + 1)
                * source_total
                / ((source_counts[f] + 1) * target_total)
            )
        )
        for f in source_counts
    }
    rows = []
    for doc_id, text in documents:
        features = hash_ngrams(text)
        weight = sum(log_ratios[f] for f in features) // max(len(features), 1)
        hash_key = f"2024:{'' if doc_id is None else doc_id}".encode()
        uniform = (int(hashlib.sha256(hash_key).hexdigest()[:8], 16) + 0.5) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        sort_key = len(tokenize(text)) < min_words, -score, doc_id is None, doc_id or 0
        rows.append((sort_key, doc_id, len(features), weight, score))
    rows.sort(key=lambda row: row[0])
    sample_size = sum(not sort_key[0] for sort_key, *_ in rows) * percent // 100
    return [
        (*row[1:], rank if rank <= sample_size else None)
        for rank, row in enumerate(rows, 1)
    ]


@pytest.mark.parametrize(
    "longest_run, percent, min_words", [(1, 50, 20), (3, 100, 0), (2, 1, 20)]
)
def test_handles_edge_cases_and_conflicting_columns(
    spark, small_batches, longest_run, percent, min_words
):
    documents = edge_case_documents() + [
        (20, "it's A_b@c[d`e{f/0:9 ÀB"),
        (21, "end"),
        (22, "start"),
    ]
    target = [(1, generate_text(1, 70)), (None, None), (3, "again École")]
    docs = with_conflicting_columns(
        create_documents_df(spark, documents),
        "weight",
        "score",
        "rank",
        "eligible",
        "position",
    )
    model = resampling.fit(
        docs, create_documents_df(spark, target), longest_run, buckets=97
    )
    sampled_df = resampling.gumbel_top_k_sample(
        resampling.with_importance_weights(docs, model), percent, min_words
    )
    expected = brute_force(documents, target, longest_run, 97, percent, min_words)
    assert count_rows(sampled_df, *COLUMNS) == count_rows(expected)
    assert count_rows(sampled_df, "doc_id", "text", "position") == count_rows(
        (*row, "extra") for row in documents
    )


def test_sample_size_is_exact_with_duplicates_at_cutoff(spark):
    docs = create_documents_df(spark, [(7, generate_text(1, 30))] * 50)
    sampled_df = resampling.resample(docs, docs, percent=30)
    assert count_rows(sampled_df, "rank") == count_rows([rank] for rank in range(1, 16))


def test_sample_resembles_target_distribution(spark):
    def generate_numeric_text(seed):
        return " ".join(map(str, random.Random(seed).choices(range(30), k=40)))

    docs = create_documents_df(
        spark,
        [
            (i, generate_numeric_text(i) if i % 5 == 0 else generate_text(i, 40))
            for i in range(500)
        ],
    )
    target_df = create_documents_df(
        spark, [(i, generate_numeric_text(-i)) for i in range(1000, 3000)]
    )
    sampled_rows = resampling.resample(docs, target_df, percent=10).collect()
    assert (
        len(sampled_rows) == 50
        and sum(row.text[0].isdigit() for row in sampled_rows) >= 35
    )


@pytest.mark.parametrize("documents", [[], [(1, generate_text(1, 30)), (2, None)]])
def test_handles_empty_corpus_or_target(spark, documents):
    docs = create_documents_df(spark, documents)
    sampled_df = resampling.gumbel_top_k_sample(
        resampling.with_importance_weights(
            docs, resampling.fit(docs, create_documents_df(spark, []))
        ),
        100,
    )
    assert count_rows(sampled_df, *COLUMNS) == count_rows(
        brute_force(documents, [], 2, 10_000, 100)
    )


@pytest.mark.parametrize("unit, words", [("Ab cde, ", 2**23), ("abcdefgh", 1)])
def test_32_mb_text_uses_bounded_memory(unit, words):
    texts, results = pa.array([unit * 2**22]), []
    peak = measure_peak_memory(
        lambda: results.extend(resampling._compute_weights(texts, np.full(9, -7), 2))
    )
    assert results[0].as_py() == {
        "n_words": words,
        "n_features": 2 * words - 1,
        "weight": -7,
    }
    assert peak < 15 * texts.nbytes


@pytest.mark.parametrize("k", [1, 777, 2000])
def test_each_selection_round_discards_at_least_a_quarter_of_keys(
    spark, monkeypatch, k
):
    rng = random.Random(k)
    keys = sorted(
        (rng.choice([0, rng.randrange(-99, 99)]), i % 400) for i in range(2000)
    )
    # Use sorted, heavily skewed partitions, where unweighted medians would give a poor pivot.
    bounds = pairwise([0, 2, 5, 9, 14, 1900, 2000])
    partitions = (
        spark.createDataFrame(keys[a:b], "a long, b long").coalesce(1)
        for a, b in bounds
    )
    keys_df = next(partitions)
    for partition_df in partitions:
        keys_df = keys_df.union(partition_df)

    rounds, original_split = [], selection.split
    monkeypatch.setattr(
        selection,
        "split",
        lambda *args: rounds.append(original_split(*args)) or rounds[-1],
    )
    assert selection.kth_smallest(selection.materialize(keys_df), k) == keys[k - 1]
    sizes = [sum(side.size for side in sides) for sides in rounds[1:]]
    assert sizes[0] == 2000 and all(
        after <= 0.75 * before for before, after in pairwise(sizes)
    )


def test_kth_smallest_rejects_out_of_range_k(spark):
    with pytest.raises(ValueError, match="number of keys"):
        selection.kth_smallest(spark.range(3), 4)


def test_sample_corpus_matches_brute_force_and_sql(spark, sample_dir, sample_documents):
    result_df = plans.importance_sample(spark, sample_dir)
    target = (
        plans.read(spark, sample_dir, "benchmark").select("item_id", "text").collect()
    )
    assert count_rows(result_df) == count_rows(
        brute_force(sample_documents, target, 1, 10_000, 10)
    )
    assert_same(
        result_df,
        run_sql(plans_sql.IMPORTANCE_SAMPLE, sample_dir, "documents", "benchmark"),
    )
