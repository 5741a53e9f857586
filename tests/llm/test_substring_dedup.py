"""Tests for word-level substring deduplication against a reference that tracks every window seen."""

import hashlib
import random
from itertools import compress

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    count_rows,
    create_documents_df,
    edge_case_documents,
    generate_text,
    rows_per_task,
    with_conflicting_columns,
)
from tidewatch.llm import plans
from tidewatch.llm.exchange import PACKET_SCHEMA, Exchange, as_letters
from tidewatch.llm.substring_dedup import remove_repeated_words

COLUMNS = "doc_id", "n_words", "n_removed", "kept_text"


def brute_force(documents, window):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(documents), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words = (text or "").encode().split()
        keep_mask = [True] * len(words)
        for i in range(len(words) - window + 1):
            ngram = b" ".join(words[i : i + window])
            if ngram in seen:
                keep_mask[i : i + window] = [False] * window
            seen.add(ngram)
        kept_text = b" ".join(compress(words, keep_mask)).decode()
        results[doc_id, text] = doc_id, len(words), keep_mask.count(False), kept_text
    return [results[document] for document in documents]


@pytest.mark.parametrize("partitions", [1, 7])
def test_handles_edge_cases_and_conflicting_columns(spark, partitions, small_batches):
    docs = with_conflicting_columns(
        create_documents_df(spark, edge_case_documents(), partitions),
        "kept_text",
        "block",
    )
    result_df = remove_repeated_words(docs, bucket_bytes=20_000)
    assert count_rows(result_df, *COLUMNS) == count_rows(
        brute_force(edge_case_documents(), 20)
    )
    assert set(count_rows(result_df, "block", "ranges")) == {("extra", "extra")}


@pytest.mark.parametrize("window, first_length", [(1, 5), (11, 1), (12, 3)])
def test_two_word_vocabulary_matches_brute_force(spark, window, first_length):
    rng = random.Random(window)
    documents = [
        (i, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for i in range(60)
    ]
    result_df = remove_repeated_words(
        create_documents_df(spark, documents), window, first_length, 500
    )
    assert count_rows(result_df, *COLUMNS) == count_rows(brute_force(documents, window))


def test_multi_hop_exchange_matches_brute_force(spark):
    result_df = remove_repeated_words(
        create_documents_df(spark, edge_case_documents()),
        bucket_bytes=12_000,
        fan_out=3,
    )
    assert count_rows(result_df, *COLUMNS) == count_rows(
        brute_force(edge_case_documents(), 20)
    )


@pytest.mark.parametrize("nodes, hops, tasks", [(12, 1, 2), (144, 2, 24)])
def test_exchange_rows_and_tasks_scale_linearly_with_nodes(spark, nodes, hops, tasks):
    exchange = Exchange.between(nodes, fan_out=12)
    payloads = pa.array([b"%d" % address for address in range(nodes)])
    all_to_all_packets = (
        exchange.post(
            as_letters(payloads, address=np.arange(nodes), sender=node, kind=0), node
        )
        for node in range(nodes)
    )
    packets_df = spark.createDataFrame(
        pa.concat_tables(all_to_all_packets).combine_chunks()
    )

    def reply(messages, node):
        assert messages["content"].to_pylist() == [b"%d" % node] * nodes
        assert sorted(messages["sender"].to_pylist()) == list(range(nodes))
        return exchange.post(
            messages.set_column(0, "address", messages["sender"]), node
        )

    replies_per_task = rows_per_task(exchange.deliver(packets_df, reply, PACKET_SCHEMA))
    assert exchange.hops == hops and len(replies_per_task) >= tasks
    assert packets_df.count() == sum(replies_per_task) == 12 * nodes


def test_repetitive_32_mb_text_keeps_only_first_passage(spark):
    passage = generate_text(1, 4000)
    repeats = 2**25 // len(passage.encode())
    result_df = remove_repeated_words(
        create_documents_df(spark, [(1, f"{passage} " * repeats)], 1), first_length=20
    )
    assert count_rows(result_df, *COLUMNS) == count_rows(
        [(1, 4000 * repeats, 4000 * (repeats - 1), passage)]
    )


def test_keeps_first_occurrence(spark):
    documents = [(2, "x a b c y"), (1, "a\tb\nc"), (3, "A b c"), (4, "z z z z z")]
    result_df = remove_repeated_words(create_documents_df(spark, documents), 3, 1)
    expected = [(1, "a b c"), (2, "x y"), (3, "A b c"), (4, "z")]
    assert count_rows(result_df, "doc_id", "kept_text") == count_rows(expected)
    assert [
        tuple(span) for span in result_df.where("doc_id = 2").first().removed_spans
    ] == [(1, 4)]


def test_keeps_shared_passage_once_for_duplicate_doc_ids(spark):
    documents = [
        (1, f"left {generate_text(1, 25)}"),
        (1, f"{generate_text(1, 25)} right"),
    ]
    assert count_rows(
        remove_repeated_words(create_documents_df(spark, documents)), "n_removed"
    ) == count_rows([[0], [25]])


@pytest.mark.parametrize(
    "documents",
    [[], [(1, None)], [(1, generate_text(1, 99)), (2, generate_text(2, 99))]],
)
def test_handles_input_without_duplicates(spark, documents):
    result_df = remove_repeated_words(create_documents_df(spark, documents))
    assert count_rows(result_df, *COLUMNS) == count_rows(brute_force(documents, 20))


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_documents):
    expected = brute_force(sample_documents, 20)
    digests = (
        (*counts, hashlib.sha256(kept_text.encode()).hexdigest())
        for *counts, kept_text in expected
    )
    assert count_rows(plans.substring_dedup(spark, sample_dir)) == count_rows(digests)
