"""Select the documents of a corpus that resemble a target dataset, using importance resampling.

The corpus and the target are each modelled as a distribution over hashed word n-grams. A bucket's
*gain* is its log probability ratio of target to corpus, and a document's weight is the mean gain of
its features, looked up in a single array. Adding Gumbel noise and taking the top scores samples by
those weights without replacement (Xie et al., "Data selection for language models via importance
resampling", 2023).

The `selection` module finds the cutoff score, so only the sampled rows are sorted. Gains, weights
and scores are fixed-point integers (thousandths), so results do not depend on summation order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.arrays import (
    to_binary_array,
    to_struct_array,
    sizes_to_bounds,
    get_byte_buffers,
    find_item_indices,
)
from tidewatch.llm.documents import NULL_ID, make_blockwise_udf, text_or_empty
from tidewatch.llm.ordering import with_global_position
from tidewatch.llm.selection import key_literal, kth_smallest
from tidewatch.llm.storage import limit_arrow_batch_size, materialize

NUM_BUCKETS = 10_000
MAX_NGRAM = 2
MIN_WORDS = 20
SEED = 2024
FIXED_POINT_SCALE = 1000

BLOCK_BYTES = 4 * 2**20
FEATURES_PER_BLOCK = 2**19

# Words consist of digits, letters and non-ASCII bytes. Lowercase A-Z and map non-word bytes to 0.
WORD_BYTE_TABLE = np.array(
    [
        byte if byte > 0x7F or chr(byte).isalnum() else 0
        for byte in bytes(range(256)).lower()
    ],
    np.uint8,
)

WEIGHTS_SCHEMA = "n_words long, n_features long, weight long"


@dataclass(frozen=True)
class ImportanceModel:
    """Log probability ratios per hash bucket, for n-grams of 1 to `longest_run` words."""

    gains: np.ndarray
    longest_run: int


def resample(
    docs: DataFrame, target: DataFrame, percent: int, seed: int = SEED
) -> DataFrame:
    """Sample `percent` of `docs`, keeping all columns and adding those of `gumbel_top_k_sample`."""
    ranked_df = gumbel_top_k_sample(
        with_importance_weights(docs, fit(docs, target)), percent, seed=seed
    )
    return ranked_df.where(F.isnotnull("rank"))


def fit(
    docs: DataFrame,
    target: DataFrame,
    longest_run: int = MAX_NGRAM,
    buckets: int = NUM_BUCKETS,
) -> ImportanceModel:
    """Estimate log probability ratios from both tables' n-gram counts, with add-one smoothing.

    An n-gram's words are joined by a single space, and its bucket is its CRC-32 modulo `buckets`.
    An empty table is treated as a uniform distribution. Only the `text` column is read.
    """
    if min(longest_run, buckets) < 1:
        raise ValueError("longest_run and buckets must be positive.")
    corpus_counts, target_counts = (
        _bucket_counts(df, longest_run, buckets) + 1.0 for df in (docs, target)
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return ImportanceModel(
        np.floor(FIXED_POINT_SCALE * np.log(ratios)).astype(np.int64), longest_run
    )


def with_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add `n_words`, `n_features` and `weight`, the mean gain of the features rounded down.

    Texts that are null, empty or have no words get weight 0. Rows are weighted independently, so
    null ids and duplicate rows are allowed. Peak memory is up to 15 times a text's size in bytes.
    Input columns are preserved unless an output column has the same name. Empty input gives empty
    output.
    """
    weights = make_blockwise_udf(
        partial(_compute_weights, **vars(model)), WEIGHTS_SCHEMA, BLOCK_BYTES
    )(text_or_empty())
    return docs.withColumns(
        {name: weights[name] for name in ("n_words", "n_features", "weight")}
    )


def gumbel_top_k_sample(
    weighted_df: DataFrame, percent: int, min_words: int = MIN_WORDS, seed: int = SEED
) -> DataFrame:
    """Add `score` and a 1-based `rank`, which is null for rows that are not sampled.

    Samples the top `percent` (rounded down) of rows with at least `min_words` words, by weight plus
    Gumbel noise. The noise depends only on `seed` and `doc_id`; a null id is hashed as an empty
    string. Ties are broken by ascending id, nulls last, and rows that still tie get consecutive
    ranks until the sample is full. All columns are materialized, so drop unneeded ones first.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be between 0 and 100.")
    scored_df = materialize(
        weighted_df.withColumn("score", F.col("weight") + _gumbel_noise(seed))
        .drop("rank")
        .select(
            F.struct("*").alias("document"),
            F.coalesce(F.col("n_words") >= min_words, F.lit(False)).alias("eligible"),
            (-F.col("score")).alias("shortfall"),
            F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("id"),
        )
    )
    keys = scored_df.where("eligible").select("shortfall", "id")
    sample_size = keys.count() * percent // 100
    is_selected = F.lit(False)
    if sample_size:
        is_selected = F.col("eligible") & (
            F.array(*keys.columns) <= key_literal(kth_smallest(keys, sample_size))
        )
    rank = F.when(F.col("position") < sample_size, F.col("position") + 1).alias("rank")
    selected_df = with_global_position(
        scored_df.where(is_selected), keys.columns
    ).select("document.*", rank)
    return selected_df.union(
        scored_df.where(~is_selected).select("document.*", F.lit(None))
    )


def _gumbel_noise(seed: int) -> Column:
    hash_input = F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string"))
    hash_value = F.conv(F.substring(F.sha2(hash_input, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-FIXED_POINT_SCALE * F.ln(-F.ln((hash_value + 0.5) / 2.0**32)))


def _bucket_counts(docs: DataFrame, longest_run: int, buckets: int) -> np.ndarray:
    """Count n-grams per bucket. Only per-task histograms are shuffled and their sum collected."""

    def build_histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, bucket_ids in _hashed_ngrams(
                *_split_words(batch["text"]), longest_run, buckets
            ):
                counts += np.bincount(bucket_ids, minlength=buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        build_histogram, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _compute_weights(
    texts: pa.Array, gains: np.ndarray, longest_run: int
) -> pa.StructArray:
    words, bounds = _split_words(texts)
    counts, sums = np.zeros((2, len(texts)), np.int64)
    for rows, bucket_ids in _hashed_ngrams(words, bounds, longest_run, len(gains)):
        counts += np.bincount(rows, minlength=len(texts))
        sums += np.bincount(rows, gains[bucket_ids], len(texts)).astype(np.int64)
    weight = sums // np.maximum(counts, 1)
    return to_struct_array(n_words=np.diff(bounds), n_features=counts, weight=weight)


def _split_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return a flat array of lowercased words and each text's offsets into it."""
    data, bounds = get_byte_buffers(texts)
    normalized = WORD_BYTE_TABLE[data]
    in_word = normalized > 0
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word > continues_word[:-1]).astype(np.int32)
    sizes = np.flatnonzero(in_word > continues_word[1:]).astype(np.int32) + 1 - starts
    return to_binary_array(
        normalized[in_word], sizes_to_bounds(sizes)
    ), np.searchsorted(starts, bounds)


def _hashed_ngrams(
    words: pa.BinaryArray, bounds: np.ndarray, longest_run: int, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and hash bucket of every n-gram, in blocks of bounded size."""
    for block_start in range(0, len(words), FEATURES_PER_BLOCK):
        starts = np.arange(
            block_start, min(block_start + FEATURES_PER_BLOCK, len(words))
        )
        rows = find_item_indices(bounds, starts)
        ngrams = words[block_start : block_start + FEATURES_PER_BLOCK]
        for offset in range(longest_run):
            if offset:
                in_bounds = starts + offset < bounds[rows + 1]
                starts, rows, next_words = (
                    starts[in_bounds],
                    rows[in_bounds],
                    words.take(starts[in_bounds] + offset),
                )
                ngrams = pc.binary_join_element_wise(
                    ngrams.filter(in_bounds), next_words, b" "
                )
            encoded = ngrams.dictionary_encode()
            distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
            checksums = np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct))
            yield rows, (checksums % buckets)[encoded.indices.to_numpy()]
