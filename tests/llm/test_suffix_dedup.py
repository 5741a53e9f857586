"""Tests for byte-level substring deduplication against a reference that counts every window."""

import hashlib
import random
from collections import Counter
from itertools import compress, groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    count_rows,
    create_documents_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tidewatch.llm import plans
from tidewatch.llm.suffix_buckets import bucket_pointers
from tidewatch.llm.suffix_dedup import remove_repeated_bytes


def brute_force(documents, length):
    texts = [(text or "").encode() for _, text in documents]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(documents, texts):
        keep_mask = bytearray([1]) * len(text)
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                keep_mask[i : i + length] = bytes(length)
        num_spans = sum(not is_kept for is_kept, _ in groupby(keep_mask))
        yield doc_id, len(text), keep_mask.count(0), num_spans, bytes(
            compress(text, keep_mask)
        )


def count_result_rows(result_df):
    return count_rows(
        result_df.selectExpr(
            "doc_id", "n_bytes", "n_removed", "size(removed_spans)", "kept"
        )
    )


@given(st.lists(st.sampled_from([0, 1, 255]), max_size=120), st.integers(1, 30))
def test_bucket_pointers_order_suffixes_by_prefix(values, depth):
    pointers = bucket_pointers(np.array(values, np.uint8), depth)
    pairs = {
        (pointers[i], bytes(values[i : i + depth]))
        for i in range(len(values) - depth + 1)
    }
    assert [prefix for _, prefix in sorted(pairs)] == sorted(
        {prefix for _, prefix in pairs}
    )
    assert len({pointer for pointer, _ in pairs}) == len(pairs)


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, edge_case_documents()), "kept", "N_BYTES", "anchor"
    )
    result_df = remove_repeated_bytes(docs)
    assert count_result_rows(result_df) == count_rows(
        brute_force(edge_case_documents(), 200)
    )
    assert set(count_rows(result_df, "anchor", "unique", "`a.b`")) == {("extra",) * 3}


@pytest.mark.parametrize("length", [1, 9, 14])
def test_two_letter_alphabet_matches_brute_force(spark, length):
    rng = random.Random(length)
    documents = [
        (i, "".join(rng.choices("ab", k=rng.randint(0, 90)))) for i in range(60)
    ]
    result_df = remove_repeated_bytes(create_documents_df(spark, documents), length)
    assert count_result_rows(result_df) == count_rows(brute_force(documents, length))


def test_match_requires_full_length_within_one_document(spark):
    documents = [(1, "<abcde>"), (2, "(abcde)"), (3, "[abcd]"), (4, "xab"), (5, "cdey")]
    result_df = remove_repeated_bytes(create_documents_df(spark, documents, 1), 5)
    spans = {
        row.doc_id: [tuple(span) for span in row.removed_spans]
        for row in result_df.collect()
    }
    assert spans == {1: [(1, 6)], 2: [(1, 6)], 3: [], 4: [], 5: []}


def test_splitting_hot_anchors_preserves_results(spark, small_batches):
    footer = generate_text(1, 50)
    line = generate_text(2, 18)
    documents = [
        (i, f"{generate_text(i, 30)} {line} {generate_text(-i - 500, 30)} {footer}")
        for i in range(150)
    ]
    documents += [(200 + i, "ha " * (100 + i)) for i in range(30)]
    result_df = remove_repeated_bytes(
        create_documents_df(spark, documents), anchor_limit=600
    )
    assert count_result_rows(result_df) == count_rows(brute_force(documents, 200))


def test_whole_characters_option_preserves_valid_utf8(spark):
    # In UTF-8, é shares its first byte with è and its last byte with ĩ.
    docs = create_documents_df(spark, [(1, "1é-----é2"), (2, "3ĩ-----è4")])
    assert count_rows(remove_repeated_bytes(docs, 6), "kept") == count_rows(
        [[b"1\xc3\xa92"], [b"3\xc4\xa84"]]
    )
    char_aligned_df = remove_repeated_bytes(docs, 6, whole_characters=True)
    assert count_rows(char_aligned_df, "kept") == count_rows([[b"12"], [b"34"]])


@pytest.mark.parametrize("documents", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, documents):
    result_df = remove_repeated_bytes(
        create_documents_df(spark, documents), whole_characters=True
    )
    assert count_result_rows(result_df) == count_rows(brute_force(documents, 200))


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_documents):
    expected = brute_force(sample_documents, 200)
    digests = (
        (*counts, hashlib.sha256(kept_bytes).hexdigest())
        for *counts, kept_bytes in expected
    )
    assert count_rows(plans.suffix_array_dedup(spark, sample_dir)) == count_rows(
        digests
    )
