"""Tests for BPE encoding and decoding against the `tokenizers` library and a naive implementation."""

import hashlib
import json
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    count_rows,
    create_documents_df,
    edge_case_documents,
    measure_peak_memory,
    generate_text,
    with_conflicting_columns,
)
from tidewatch.llm import bpe, plans
from tidewatch.llm import merges as merging
from tidewatch.llm.arrays import sizes_to_bounds
from tidewatch.llm.merges import MergeTable
from tidewatch.llm.pretokens import UNCOMMON_CHAR_PATTERN
from tidewatch.llm.vocabulary import resolve_tokenizer_path

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "</w>",
    " ",
    "\n",
    "'S",
    "'ll",
    "aa",
    "!!",
    "Σ",
]


@cache
def tokenizers(name):
    return bpe.BpeTokenizer(resolve_tokenizer_path(name)), Tokenizer.from_file(
        resolve_tokenizer_path(name)
    )


def encode_with_reference(name, text):
    reference_tokenizer = tokenizers(name)[1]
    ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    return (
        len(ids),
        np.array(ids, "<u4").tobytes(),
        reference_tokenizer.decode(ids, skip_special_tokens=False),
    )


def assert_encoding_matches_reference(name, texts):
    ids = tokenizers(name)[0].encode_block(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [encode_with_reference(name, text)[1] for text in texts]


def apply_merges_naively(word, rules):
    tokens = list(word)
    for left, right, merged in rules:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


@settings(deadline=None, max_examples=40)
@given(st.randoms(use_true_random=True))
def test_flags_exactly_the_incorrect_proposals_and_reencodes_them(rng):
    vocab, rules = [(0,), (1,)], []
    for _ in range(14):
        left, right = rng.choices(range(len(vocab)), k=2)
        if vocab[left] + vocab[right] not in vocab:
            rules.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    words = [word for size in range(1, 8) for word in product((0, 1), repeat=size)]
    words.append(rng.choices((0, 1), k=150))
    symbols = np.concatenate(words)
    bounds = sizes_to_bounds([len(word) for word in words])

    def split_tokens_by_word(slots):
        return [part[part >= 0].tolist() for part in np.split(slots, bounds[1:-1])]

    merge_table = MergeTable(np.array(rules), np.arange(2))
    expected = [apply_merges_naively(word, rules) for word in words]
    proposal = merge_table.propose(symbols, bounds)
    mismatched_indices = [
        i
        for i, word in enumerate(split_tokens_by_word(proposal))
        if word != expected[i]
    ]
    assert merge_table.failing(proposal, bounds).tolist() == mismatched_indices
    assert split_tokens_by_word(merge_table.encode(symbols, bounds)) == expected


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None)
@given(
    st.lists(st.lists(st.text() | st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encoding_matches_reference_for_arbitrary_text(name, texts):
    assert_encoding_matches_reference(name, texts)


def test_pretokenization_matches_reference_for_all_common_characters():
    common_chars = regex.sub(
        UNCOMMON_CHAR_PATTERN, "", "".join(map(chr, range(0x3000)))
    )
    assert_encoding_matches_reference(
        TOKENIZER_FILES[0], [f"{c} a{c}{c}e 1{c}2 !{c}? '{c}" for c in common_chars]
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize("documents", [edge_case_documents(), []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_conflicting_columns(spark, name, documents):
    tokenizer = tokenizers(name)[0]
    docs = with_conflicting_columns(
        create_documents_df(spark, documents), "token_ids", "n_tokens", "decoded"
    )
    result_df = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    expected = (
        (doc_id, *encode_with_reference(name, text)) for doc_id, text in documents
    )
    assert count_rows(
        result_df, "doc_id", "n_tokens", "token_ids", "decoded"
    ) == count_rows(expected)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_long_words_match_reference_across_window_boundaries(name, monkeypatch):
    monkeypatch.setattr(merging, "WINDOW_BYTES", 101)
    monkeypatch.setattr(merging, "LOCKSTEP_BYTES", 1)
    for word in (
        generate_text(3, 300).replace(" ", ""),
        "b" + "a" * 999,
        "!" + "-" * 999,
        "hahah" * 199,
    ):
        assert_encoding_matches_reference(name, [word])


@pytest.mark.parametrize(
    "gap, megabytes", [(" ", 32), ("", 16)], ids=["prose", "one word"]
)
def test_encodes_very_long_text_in_bounded_memory(gap, megabytes):
    chunk = generate_text(5, 2000).replace(" ", gap) + gap
    repeats = megabytes * 2**20 // len(chunk.encode())
    texts = pa.array([chunk * repeats])
    actual = []
    tokenizer = tokenizers(TOKENIZER_FILES[0])[0]
    assert (
        measure_peak_memory(lambda: actual.extend(tokenizer.encode_block(texts)))
        < 25 * texts.nbytes
    )
    # Each additional chunk inserts the same token ids in the middle of the encoding.
    two_chunk_ids, three_chunk_ids = (
        encode_with_reference(TOKENIZER_FILES[0], chunk * count)[1] for count in (2, 3)
    )
    midpoint = len(two_chunk_ids) // 8 * 4
    bytes_per_chunk = len(three_chunk_ids) - len(two_chunk_ids)
    expected = (
        two_chunk_ids[:midpoint]
        + three_chunk_ids[midpoint : midpoint + bytes_per_chunk] * (repeats - 2)
        + two_chunk_ids[midpoint:]
    )
    assert (
        hashlib.sha256(actual[0].as_py()).digest() == hashlib.sha256(expected).digest()
    )


def test_decodes_null_unknown_and_partial_token_ids(spark):
    tokenizer, reference_tokenizer = tokenizers(TOKENIZER_FILES[1])
    ids = [99_999, *reference_tokenizer.encode("ok 漢").ids[:-1]]
    df = spark.createDataFrame(
        pa.table({"token_ids": [None, np.array(ids, "<u4").tobytes()]})
    )
    assert count_rows(bpe.decode(df, tokenizer), "decoded") == count_rows(
        [[""], [reference_tokenizer.decode(ids)]]
    )


def test_rejects_unsupported_tokenizer(tmp_path):
    config = json.loads(Path(resolve_tokenizer_path(TOKENIZER_FILES[1])).read_text())
    config["pre_tokenizer"] = {"type": "Whitespace"}
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BpeTokenizer(str(tmp_path / "other.json"))


def test_round_trip_matches_reference_on_sample_corpus(
    spark, sample_dir, sample_documents
):
    reference_rows = (
        (doc_id, *encode_with_reference(plans.BPE_FILE, text))
        for doc_id, text in sample_documents
    )
    assert count_rows(plans.bpe_round_trip(spark, sample_dir)) == count_rows(
        (
            doc_id,
            n_tokens,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, n_tokens, ids, text in reference_rows
    )
