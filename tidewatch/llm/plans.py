"""Predefined corpus queries over a data directory, using production settings.

Each query applies one operator to a full table and returns a compact summary. Texts and token ids
are reported as hashes, so two runs or two versions of a corpus can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import (
    bpe,
    hard_negatives,
    packing,
    quality,
    resampling,
    sharding,
    top_k,
)
from tidewatch.llm.documents import text_or_empty
from tidewatch.llm.exact_dedup import deduplicate_files
from tidewatch.llm.simhash import near_duplicate_groups
from tidewatch.llm.storage import materialize
from tidewatch.llm.substring_dedup import remove_repeated_words
from tidewatch.llm.suffix_dedup import remove_repeated_bytes
from tidewatch.llm.token_counts import UnigramModel, count_tokens
from tidewatch.llm.vocabulary import resolve_tokenizer_path
from tidewatch.workspace import new_run_dir

MIN_DUPLICATE_BYTES = 200
MIN_DUPLICATE_WORDS = 20
QUALITY_THRESHOLD = 0.7
FOLDS, HELD_OUT_FOLD = 4, 2
BPE_FILE = "word_bpe_49k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
SEPARATOR_ID = 1
VECTOR_SCALE = 1024
QUERY_STRIDE = 100
NUM_SHARDS = 8
SAMPLE_PERCENT = 10
MINING_SCALE = 256
ANCHOR_STRIDE = 50
# Simulate label noise by shifting every seventh embedding to the next of the ten labels.
MISLABELLED_STRIDE, LABELS = 7, 10


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit the quality classifier on the labels table, holding out one fold for evaluation."""
    labels = read(spark, data_dir, "labels").where(~_is_held_out())
    return quality.fit(_read_texts(spark, data_dir), labels)


def encode_and_pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and pack documents; return the boundary records with token ids and a checksum."""
    tokenizer = bpe.BpeTokenizer(resolve_tokenizer_path(BPE_FILE, tokenizer_dir))
    return packing.pack_documents(bpe.encode(docs, tokenizer), SEPARATOR_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once, and summarize each document."""
    return remove_repeated_bytes(
        _read_texts(spark, data_dir), MIN_DUPLICATE_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows that occurred earlier, and summarize each document."""
    return remove_repeated_words(
        _read_texts(spark, data_dir), MIN_DUPLICATE_WORDS
    ).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    dedup_df = deduplicate_files(spark, f"{data_dir}/documents.parquet")
    digest = F.col("digest").alias("text_sha256")
    return dedup_df.select("doc_id", "keep_id", "group_size", "kept", digest)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    groups = near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.select("doc_id", fingerprint, "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    return quality.score(
        _read_texts(spark, data_dir), train_quality_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and log probability under a unigram model."""
    model = UnigramModel.from_sentencepiece(
        resolve_tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir)
    )
    return count_tokens(_read_texts(spark, data_dir), model).drop("text")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode, materialize and decode each document; return hashes of its ids and decoded text."""
    tokenizer = bpe.BpeTokenizer(resolve_tokenizer_path(BPE_FILE, tokenizer_dir))
    encoded = materialize(
        bpe.encode(_read_texts(spark, data_dir), tokenizer).drop("text")
    )
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document segment in the 2,048-token training sequences."""
    return encode_and_pack(_read_texts(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th embedding by quantized inner product."""
    vector = top_k.quantize("embedding", VECTOR_SCALE).alias("vector")
    vectors = read(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k.top_inner_products(
        vectors.where(F.col("vec_id") % QUERY_STRIDE == 0), vectors
    )


def training_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write eight shards of equal row count, stratified by source, and summarize each slot."""
    sharded_df = sharding.assign_shards(read(spark, data_dir, "documents"), NUM_SHARDS)
    return sharding.write_shards(
        sharded_df, output_dir or new_run_dir(spark, "shards")
    ).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram importance weight for the benchmark, and rank if sampled."""
    texts = _read_texts(spark, data_dir)
    model = resampling.fit(texts, read(spark, data_dir, "benchmark"), longest_run=1)
    ranked_df = resampling.gumbel_top_k_sample(
        resampling.with_importance_weights(texts, model).drop("text"), SAMPLE_PERCENT
    )
    return ranked_df.select("doc_id", "n_features", "weight", "score", "rank")


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine three hard negatives for each of the five positives of every 50th embedding."""
    vec_id = F.col("vec_id")
    label = F.col("label").cast("long")
    noisy_label = F.when(
        vec_id % MISLABELLED_STRIDE == 0, (label + 1) % LABELS
    ).otherwise(label)
    vector = top_k.quantize("embedding", MINING_SCALE).alias("vector")
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", noisy_label.alias("label"), vector
    )
    return hard_negatives.mine_hard_negatives(vectors, vec_id % ANCHOR_STRIDE == 0)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)
