"""Tests for token counting against a reference Viterbi pass over each full text."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    SYLLABLES,
    count_rows,
    create_documents_df,
    edge_case_documents,
    measure_peak_memory,
    with_conflicting_columns,
)
from tidewatch.llm import plans, token_counts
from tidewatch.llm.token_counts import (
    UnigramModel,
    count_block,
    count_tokens,
    build_prefix_trie,
    summarize_token_counts,
)
from tidewatch.llm.vocabulary import resolve_tokenizer_path


def viterbi(text, scores):
    """Return the token count and score of the highest-scoring segmentation."""
    unknown_score = min(scores.values()) - 10
    max_piece_length = max(map(len, scores))
    best = [(0, 0.0)]
    for end in range(1, len(text) + 1):
        candidates = [
            (best[start][0] + 1, best[start][1] + scores[text[start:end]])
            for start in range(max(end - max_piece_length, 0), end)
            if text[start:end] in scores
        ]
        candidates.append(
            (best[-1][0] + len(text[end - 1].encode()), best[-1][1] + unknown_score)
        )
        best.append(max(candidates, key=lambda candidate: candidate[1]))
    return best[-1]


def test_trie_shares_nodes_for_common_prefixes():
    trie = build_prefix_trie(pa.array([b"tend", b"tea", b"to", b"ten"]))
    assert bytes(trie.last_bytes[1:].tolist()) == b"teoand"
    assert trie.parents[1:].tolist() == [0, 1, 1, 2, 2, 5]
    assert trie.terminals.tolist() == [6, 4, 3, 5]


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("abé ", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.lists(st.text("abé 漢", max_size=90), min_size=1),
    st.sampled_from([3, 20, token_counts.TRIE_BYTES]),
)
def test_random_vocabularies_with_tied_scores_match_viterbi(scores, texts, trie_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_counts, "TRIE_BYTES", trie_bytes)
        rows = count_block(
            pa.array(texts, pa.string()), UnigramModel(scores)
        ).to_pylist()
    actual = [(row["n_tokens"], row["token_score"]) for row in rows]
    assert actual == [viterbi(text, scores) for text in texts]


@pytest.mark.parametrize("documents", [edge_case_documents(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_conflicting_columns(spark, documents):
    pieces = [" ", "a", "aaa", *SYLLABLES, *(f" {syllable}" for syllable in SYLLABLES)]
    scores = {piece: -1.0 - index % 5 for index, piece in enumerate(pieces)}
    counts_df = count_tokens(
        with_conflicting_columns(create_documents_df(spark, documents), "n_tokens"),
        UnigramModel(scores),
    )
    expected = [
        (i, *viterbi(f" {text}" if text else "", scores)) for i, text in documents
    ]
    assert count_rows(counts_df, "doc_id", "n_tokens", "token_score") == count_rows(
        expected
    )
    summary = summarize_token_counts(counts_df).first()
    assert (summary.documents, summary.n_tokens or 0) == (
        len(expected),
        sum(n for _, n, _ in expected),
    )


def test_ranked_vocabulary_counts_approximate_sentencepiece(
    spark, sample_dir, sample_documents
):
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(plans.SENTENCEPIECE_FILE)
    )
    expected_total = sum(len(tokenizer.encode(text)) for _, text in sample_documents)
    counts = [row.n_tokens for row in plans.token_counts(spark, sample_dir).collect()]
    assert len(counts) == len(sample_documents)
    assert sum(counts) == pytest.approx(expected_total, rel=0.03)


def test_corpus_token_counts_match_viterbi(spark, data_dir):
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(plans.SENTENCEPIECE_FILE)
    )
    # Skip the first 259 ids: three special tokens and the 256 byte tokens.
    pieces = [
        tokenizer.id_to_piece(i).replace("▁", " ")
        for i in range(259, tokenizer.vocab_size())
    ]
    zipf_weights = 1 / np.arange(1, len(pieces) + 1)
    scores = dict(zip(pieces, np.log(zipf_weights / zipf_weights.sum()).tolist()))
    corpus_dir = f"{data_dir}/sf0.001"
    rows_by_id = {
        row.doc_id: row for row in plans.token_counts(spark, corpus_dir).collect()
    }
    for doc_id, text in (
        plans.read(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    ):
        count, score = viterbi(f" {text}" if text else "", scores)
        assert (rows_by_id[doc_id].n_tokens, rows_by_id[doc_id].token_score) == (
            count,
            pytest.approx(score),
        )


@pytest.mark.parametrize("unit, repeats", [(" abcabca", 2**22), ("abca", 2**22)])
def test_very_long_text_or_word_uses_bounded_memory(unit, repeats):
    scores = {" ": -1, "a": -2, "ab": -2, "ca": -1, "aa": -9, "b": -9, "c": -9}
    texts, results = pa.array([unit * repeats]), []
    peak = measure_peak_memory(
        lambda: results.extend(count_block(texts, UnigramModel(scores)).to_pylist())
    )
    assert peak < 15 * texts.nbytes + 250e6
    count, score = viterbi(unit, scores)
    assert (results[0]["n_tokens"], results[0]["token_score"]) == (
        repeats * count,
        repeats * score,
    )
