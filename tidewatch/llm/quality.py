"""Score document quality with a k-nearest-neighbours classifier.

Each text is a bag of terms: hashed words, word shapes, and gaps between repeats of a word. A
truncated SVD of a labelled sample's TF-IDF matrix defines a latent semantic space. The sample's
vectors are broadcast, each document is compared with all of them in blocks, and the labels of its
nearest neighbours are averaged, weighted by cosine similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    mark_run_starts,
    split_words,
)
from tidewatch.llm.documents import make_blockwise_udf, text_or_empty

MAX_EXAMPLES = 8_000
LATENT_DIMENSIONS = 48
NUM_NEIGHBOURS = 7

BLOCK_BYTES = 2**20
BLOCK_PRODUCTS = 2**19
# Treat similarities this close as ties: a dot product's rounding depends on its block position.
TIE_TOLERANCE = 1e-9

# A word shape combines the classes of its first and last bytes with its log2 length bucket.
BYTE_CLASSES = [
    range(ord("a"), ord("z") + 1),
    range(ord("A"), ord("Z") + 1),
    range(ord("0"), ord("9") + 1),
    range(0x80, 0x100),
    b".,;:",
    b"!?",
    b"\"'()[]-",
]
LENGTH_BUCKETS = 4
NUM_SHAPE_TERMS = (len(BYTE_CLASSES) + 1) ** 2 * LENGTH_BUCKETS
NUM_GAP_TERMS = 8
NUM_WORD_TERMS = 760
NUM_TERMS = NUM_SHAPE_TERMS + NUM_GAP_TERMS + NUM_WORD_TERMS
# Start offsets of the shape, gap and word terms. Each group has equal weight in a document vector.
TERM_GROUP_OFFSETS = [0, NUM_SHAPE_TERMS, NUM_SHAPE_TERMS + NUM_GAP_TERMS]


@dataclass(frozen=True)
class QualityModel:
    """IDF weights, the latent basis, and the training examples' unit vectors and labels."""

    idf: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = LATENT_DIMENSIONS,
) -> QualityModel:
    """Fit a model on `docs` joined by `doc_id` to `labels`, whose `quality` is 0 or 1.

    Uses at most `max_examples` documents, those with the smallest id hashes, which bounds training
    memory and model size. Labels with nulls or no matching document are ignored, and multiple
    labels for an id are averaged. If an id has multiple texts, the one that sorts first is used.
    """
    valid_labels = labels.select("doc_id", "quality").dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(text_or_empty()).alias("text"))
        .withColumn(
            "text",
            make_blockwise_udf(_packed_term_counts, "binary", BLOCK_BYTES)("text"),
        )
        .toDF("doc_id", "label", "terms")
        .toArrow()
        .sort_by("doc_id")
    )
    packed = get_byte_buffers(sample["terms"].combine_chunks())[0]
    term_counts = packed.view(np.float32).reshape(-1, NUM_TERMS)

    idf = 1 + np.log(
        (1 + len(term_counts)) / (1 + np.count_nonzero(term_counts, axis=0))
    )
    blocks = np.array_split(term_counts, term_counts.size // BLOCK_PRODUCTS + 1)
    gram = sum(
        tfidf.T @ tfidf for tfidf in (_tfidf_vectors(block, idf) for block in blocks)
    )
    basis = np.linalg.eigh(gram).eigenvectors[:, -dimensions:].copy()
    examples = np.vstack(
        [_l2_normalize(_tfidf_vectors(block, idf) @ basis) for block in blocks]
    )
    return QualityModel(idf, basis, examples, sample["label"].to_numpy())


def score(
    docs: DataFrame, model: QualityModel, neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Add a `score` in [0, 1]: the cosine-weighted mean label of each text's nearest `neighbours`.

    All examples tied with the k-th neighbour are included. Null or blank texts score 0. Any other
    text with no similar example gets the mean training label, or 0.5 if the model has no examples.
    A score depends only on the full text, so null ids and duplicate rows are allowed. Peak memory
    is up to 25 times a text's size in bytes. An existing `score` column is replaced and other
    columns are preserved. Empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_texts(texts: pa.Array) -> pa.Array:
        term_counts = _count_terms(texts)
        return pa.array(
            _knn_scores(term_counts, neighbours, **broadcast_model.value)
            * term_counts.any(axis=1)
        )

    return docs.withColumn(
        "score", make_blockwise_udf(score_texts, "double", BLOCK_BYTES)(text_or_empty())
    )


def _count_terms(texts: pa.Array) -> np.ndarray:
    """Return the term count matrix, with one row per text."""
    codes, distinct_words, bounds = split_words(texts)
    data, word_bounds = get_byte_buffers(distinct_words)
    class_by_byte = np.full(256, len(BYTE_CLASSES))
    for class_id, members in enumerate(BYTE_CLASSES):
        class_by_byte[list(members)] = class_id
    class_ids = np.append(class_by_byte[data], 0)
    class_pairs = (
        class_ids[word_bounds[:-1]] * (len(BYTE_CLASSES) + 1)
        + class_ids[word_bounds[1:] - 1]
    )
    shape_terms = class_pairs * LENGTH_BUCKETS + _log2_bucket(
        np.diff(word_bounds) // 2, LENGTH_BUCKETS
    )
    word_terms = (
        np.fromiter(map(xxhash.xxh32_intdigest, distinct_words.to_pylist()), np.int64)
        % NUM_WORD_TERMS
    )

    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    word_order = (
        np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes))) & 0xFFFFFFFF
    )
    # A word's first occurrence in a text goes in the largest gap bucket.
    gap_terms = _log2_bucket(np.diff(word_order, prepend=0) - 1, NUM_GAP_TERMS)
    gap_terms[mark_run_starts(codes[word_order], rows[word_order])] = NUM_GAP_TERMS - 1

    term_groups = (
        (rows, shape_terms[codes]),
        (rows[word_order], gap_terms),
        (rows, word_terms[codes]),
    )
    flat_indices = np.concatenate(
        [
            row * NUM_TERMS + offset + term
            for (row, term), offset in zip(term_groups, TERM_GROUP_OFFSETS)
        ]
    )
    return (
        np.bincount(flat_indices, minlength=len(texts) * NUM_TERMS)
        .reshape(-1, NUM_TERMS)
        .astype(np.float32)
    )


def _packed_term_counts(texts: pa.Array) -> pa.Array:
    return to_binary_array(
        _count_terms(texts).ravel(), np.arange(len(texts) + 1) * NUM_TERMS
    )


def _log2_bucket(values: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return the bit length of each value, capped at `num_buckets - 1`."""
    return np.minimum(np.frexp(values)[1], num_buckets - 1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _tfidf_vectors(term_counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return np.hstack(
        [
            _l2_normalize(group)
            for group in np.hsplit(np.sqrt(term_counts) * idf, TERM_GROUP_OFFSETS[1:])
        ]
    )


def _knn_scores(
    term_counts: np.ndarray,
    neighbours: int,
    idf: np.ndarray,
    basis: np.ndarray,
    examples: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    if not len(labels):
        return np.full(len(term_counts), 0.5)
    vectors = _l2_normalize(_tfidf_vectors(term_counts, idf) @ basis)
    scores = np.full(len(vectors), labels.mean())
    kth_index = -min(neighbours, len(labels))
    block_size = BLOCK_PRODUCTS // len(labels) + 1
    for start in range(0, len(vectors), block_size):
        cosines = vectors[start : start + block_size] @ examples.T
        threshold = np.partition(cosines, kth_index)[:, kth_index, None] - TIE_TOLERANCE
        rows, neighbour_indices = np.divmod(
            np.flatnonzero(cosines >= np.maximum(threshold, TIE_TOLERANCE)), len(labels)
        )
        weights = cosines[rows, neighbour_indices]
        total_weight = np.bincount(rows, weights, len(cosines))
        weighted_label_sum = np.bincount(
            rows, weights * labels[neighbour_indices], len(cosines)
        )
        np.divide(
            weighted_label_sum,
            total_weight,
            out=scores[start : start + block_size],
            where=total_weight > 0,
        )
    return scores.round(9)
