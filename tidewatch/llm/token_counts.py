"""Count unigram model tokens without materializing them, using Viterbi on a prefix trie.

The best segmentation of a prefix does not depend on what follows it. The distinct pre-tokens in a
block of texts are therefore inserted into one trie, and each node's forward score and token count
are computed once. A text's count is the sum over its pre-tokens' terminal nodes. No shuffle is
needed.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidewatch.llm.arrays import (
    to_binary_array,
    to_struct_array,
    iter_block_slices,
    sizes_to_bounds,
    get_byte_buffers,
    concat_ranges,
)
from tidewatch.llm.documents import make_blockwise_udf, text_or_empty
from tidewatch.llm.vocabulary import Trie

BLOCK_BYTES = 4 * 2**20
# SentencePiece's space marker, and its unknown-character penalty relative to the lowest piece score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0
# Trie levels up to this depth are vectorized. Deeper levels have too few nodes to benefit.
MAX_VECTORIZED_LEVELS = 48
# Pre-token bytes per trie. A longer pre-token is processed as a single path, one window at a time.
TRIE_BYTES = 2**20

RESULT_SCHEMA = "n_pretokens long, n_tokens long, token_score double"


class UnigramModel:
    """Pieces with additive scores. Out-of-vocabulary characters fall back to one token per byte."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        # Penalize only the first byte of an unknown character; continuation bytes are 10xxxxxx.
        pieces = {
            bytes([byte]): 0.0 if byte >> 6 == 2 else unknown_score
            for byte in range(256)
        }
        pieces |= {
            text.replace(SPACE_MARK, " ").encode(): score
            for text, score in scores.items()
        }
        self.scores = np.array(list(pieces.values()))
        self.longest = max(map(len, pieces))
        self.backwards = Trie(
            (piece[::-1], piece_id) for piece_id, piece in enumerate(pieces)
        )
        self.joined = np.zeros((256, 256), bool)
        for piece in pieces:
            self.joined[list(piece[:-1]), list(piece[1:])] = True

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramModel:
        """Load the non-special pieces of a SentencePiece model, without applying its normalization.

        Unigram models store log probabilities. BPE models only store integer ranks, so their pieces
        are assigned Zipf probabilities, which closely approximates the BPE token counts.
        """
        processor = SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_byte,
            processor.is_unused,
        )
        piece_ids = [
            i
            for i in range(processor.vocab_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([processor.get_score(i) for i in piece_ids])
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(piece_ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        return cls(dict(zip(map(processor.id_to_piece, piece_ids), scores.tolist())))


class PrefixTrie(NamedTuple):
    """A trie with nodes numbered in level order from root 0, and each word's terminal node."""

    parents: np.ndarray
    last_bytes: np.ndarray
    levels: np.ndarray
    terminals: np.ndarray


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add `n_pretokens`, and the `n_tokens` and `token_score` of each text's best segmentation.

    As in SentencePiece, a space is prepended to the text. Ties between segmentations of a prefix are
    broken by the longest last piece. A null or empty text has no tokens and scores 0. Memory use is
    up to 15 times the size of the text plus 250 MB, even if the text is a single word. Rows are
    processed independently, so null ids and duplicate rows are allowed. Other columns are preserved
    unless a result column has the same name, and empty input produces an empty result.
    """
    text = F.replace(text_or_empty(), F.lit(SPACE_MARK), F.lit(" "))
    prefixed_text = F.when(text_or_empty() == "", "").otherwise(
        F.concat(F.lit(" "), text)
    )
    result = make_blockwise_udf(
        partial(count_block, model=model), RESULT_SCHEMA, BLOCK_BYTES
    )(prefixed_text)
    field_names = "n_pretokens", "n_tokens", "token_score"
    return docs.withColumns({name: result[name] for name in field_names})


def summarize_token_counts(counts_df: DataFrame, *by: str) -> DataFrame:
    """Aggregate `count_tokens` output into `documents`, `n_tokens` and `bytes_per_token` per group."""
    return counts_df.groupBy(*by).agg(
        F.count("*").alias("documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.try_divide(F.sum(F.octet_length("text")), F.sum("n_tokens")).alias(
            "bytes_per_token"
        ),
    )


def build_prefix_trie(words: pa.BinaryArray) -> PrefixTrie:
    """Build a trie from distinct, non-empty words.

    Words are inserted in sorted order, so each only adds nodes for the bytes after its common prefix
    with the previous word.
    """
    order = pc.sort_indices(words).to_numpy()
    data, bounds = get_byte_buffers(words.take(order))
    lengths = np.diff(bounds)
    depths = concat_ranges(np.ones_like(lengths), lengths)
    prev_lengths = np.repeat(np.append(0, lengths)[:-1], lengths)
    mismatches = np.flatnonzero(
        (depths > prev_lengths) | (data != data[np.arange(len(data)) - prev_lengths])
    )
    branch_points = mismatches[np.searchsorted(mismatches, bounds[:-1])]
    node_positions = concat_ranges(branch_points, bounds[1:] - branch_points)

    # In insertion order, a node's parent is the most recent node one level above it.
    depths = np.append(0, depths[node_positions])
    n_nodes = len(node_positions) + 1
    keys = np.sort(depths * n_nodes + np.arange(n_nodes))
    node_ids = np.empty(n_nodes, np.int64)
    node_ids[keys % n_nodes] = np.arange(n_nodes)
    terminals = np.empty(len(words), np.int64)
    terminals[order] = node_ids[sizes_to_bounds(bounds[1:] - branch_points)[1:]]
    return PrefixTrie(
        parents=np.searchsorted(keys, keys - n_nodes) - 1,
        last_bytes=np.append(0, data[node_positions])[keys % n_nodes],
        levels=sizes_to_bounds(np.bincount(depths)),
        terminals=terminals,
    )


def count_block(texts: pa.Array, model: UnigramModel) -> pa.StructArray:
    """Return a `RESULT_SCHEMA` struct for each text, without any preprocessing."""
    data, bounds = get_byte_buffers(texts)
    # No token can span a byte pair that appears in no piece, so it is safe to split there.
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.joined[data[:-1], data[1:]]
    is_boundary[bounds] = True
    pretoken_bounds = np.flatnonzero(is_boundary)
    pretokens = to_binary_array(data, pretoken_bounds).dictionary_encode()

    distinct_pretokens = pretokens.dictionary
    codes = pretokens.indices.to_numpy()
    lengths = pc.binary_length(distinct_pretokens).to_numpy()
    scores = np.empty(len(distinct_pretokens))
    counts = np.empty(len(distinct_pretokens), np.int64)
    for block_slice in iter_block_slices(lengths, TRIE_BYTES):
        viterbi_fn = (
            _viterbi_long_word
            if lengths[block_slice.start] > TRIE_BYTES
            else _viterbi_over_trie
        )
        scores[block_slice], counts[block_slice] = viterbi_fn(
            distinct_pretokens[block_slice], model
        )
    pretoken_counts = np.diff(np.searchsorted(pretoken_bounds, bounds))
    rows = np.repeat(np.arange(len(texts)), pretoken_counts)
    return to_struct_array(
        n_pretokens=pretoken_counts,
        n_tokens=np.bincount(rows, counts[codes], len(texts)).astype(np.int64),
        token_score=np.bincount(rows, scores[codes], len(texts)).astype(np.float64),
    )


def _lattice_edges(
    trie: PrefixTrie, model: UnigramModel
) -> list[tuple[np.ndarray, ...]]:
    """Return (end nodes, start nodes, scores) of matching pieces, grouped by increasing length."""
    edges = []
    ends = starts = np.arange(1, len(trie.parents))
    states = np.zeros_like(ends)
    while len(ends):
        states = model.backwards.step(states, trie.last_bytes[starts])
        starts = trie.parents[starts]
        piece_ids = model.backwards.values[states]
        matches = np.flatnonzero(piece_ids >= 0)
        edges.append((ends[matches], starts[matches], model.scores[piece_ids[matches]]))
        active = np.flatnonzero((states >= 0) & (starts > 0))
        ends = ends[active]
        starts = starts[active]
        states = states[active]
    return edges


def _viterbi_over_trie(
    words: pa.BinaryArray, model: UnigramModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and token count of each word's best segmentation."""
    trie = build_prefix_trie(words)
    edges = _lattice_edges(trie, model)
    best_scores = np.full(len(trie.parents), -np.inf)
    counts = np.zeros(len(trie.parents), np.int64)
    best_scores[0] = 0.0

    level_bounds = trie.levels[1 : MAX_VECTORIZED_LEVELS + 2]
    for level_range in zip(level_bounds[:-1], level_bounds[1:]):
        for group in edges:
            level_slice = slice(*np.searchsorted(group[0], level_range))
            ends, starts, scores = (column[level_slice] for column in group)
            scores = best_scores[starts] + scores
            improved = np.flatnonzero(scores >= best_scores[ends])
            best_scores[ends[improved]], counts[ends[improved]] = (
                scores[improved],
                counts[starts[improved]] + 1,
            )

    if level_bounds[-1] < len(best_scores):
        _viterbi_sequential(edges, level_bounds[-1], best_scores, counts)
    return best_scores[trie.terminals], counts[trie.terminals]


def _viterbi_long_word(word: pa.BinaryArray, model: UnigramModel) -> tuple[float, int]:
    """Return the best score and token count for one long word, processed in windows.

    Each window overlaps the previous one by the nodes at which its pieces could start.
    """
    data = get_byte_buffers(word)[0]
    best_scores = np.zeros(1)
    counts = np.zeros(1, np.int64)
    for offset in range(0, len(data), TRIE_BYTES):
        overlap = min(len(best_scores), model.longest)
        window = np.append(0, data[offset + 1 - overlap : offset + TRIE_BYTES])
        nodes = np.arange(len(window) + 1)
        pad_width = (0, len(window) - overlap)
        path_trie = PrefixTrie(
            nodes[:-1] - 1, window, levels=nodes, terminals=nodes[-2:-1]
        )
        best_scores = np.pad(best_scores[-overlap:], pad_width, constant_values=-np.inf)
        counts = np.pad(counts[-overlap:], pad_width)
        _viterbi_sequential(
            _lattice_edges(path_trie, model), overlap, best_scores, counts
        )
    return best_scores[-1], counts[-1]


def _viterbi_sequential(
    edges: list[tuple[np.ndarray, ...]],
    first: int,
    best_scores: np.ndarray,
    counts: np.ndarray,
) -> None:
    """Update `best_scores` and `counts` in place, in node order, starting at node `first`."""
    remaining_edges = [
        [column[group[0] >= first] for column in group] for group in edges
    ]
    columns = list(map(np.concatenate, zip(*remaining_edges)))
    order = np.argsort(columns[0], kind="stable")
    # Indexing a memoryview returns Python scalars and is several times faster than NumPy indexing.
    best_scores = memoryview(best_scores)
    counts = memoryview(counts)
    for end, start, score in zip(*(memoryview(column[order]) for column in columns)):
        if (total := best_scores[start] + score) >= best_scores[end]:
            best_scores[end], counts[end] = total, counts[start] + 1
