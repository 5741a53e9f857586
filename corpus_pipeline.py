"""Five-stage pipeline that turns raw documents into packed training sequences.

The stages are quality filtering, exact deduplication, near deduplication, repeated-passage removal
and sequence packing. Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory,
and its output is materialized as Parquet for the next stage. All but the last preserve the schema
of `docs`, including any extra columns. Null texts are treated as empty, ids may be null or
duplicated, and every stage accepts an empty table.

Texts are never truncated to fit in memory. A task needs up to 25 times a text's byte size for
scoring and packing, 15 times for near deduplication, and a few times in the other two stages.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import plans, quality
from tidewatch.llm.exact_dedup import drop_exact_duplicates
from tidewatch.llm.simhash import drop_near_duplicates
from tidewatch.llm.storage import materialize, load_or_compute
from tidewatch.llm.suffix_dedup import remove_repeated_bytes
from tidewatch.workspace import scratch_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier trained on `sf_dir` scores below the threshold.

    This includes documents with null or blank text.
    """
    scored_df = quality.score(
        _wrap_rows_in_struct(docs), plans.train_quality_model(spark, sf_dir)
    )
    return scored_df.where(F.col("score") >= plans.QUALITY_THRESHOLD).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case, and keep the row with the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every repeated passage of at least 200 bytes and update `n_chars`.

    Documents whose entire text is removed are dropped. Those with nothing removed are unchanged.
    """
    deduped_df = remove_repeated_bytes(
        _wrap_rows_in_struct(docs), plans.MIN_DUPLICATE_BYTES, whole_characters=True
    )
    text = F.col("kept").cast("string")
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    output_rows = F.when(F.col("n_removed") == 0, F.array("row")).when(
        text != "", F.array(row)
    )
    # Use inline instead of a filter: predicate pushdown would evaluate the passage removal twice.
    return deduped_df.select(F.inline(output_rows))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning each segment's `token_ids` and sequence position.

    `packing.assemble_sequences` combines these segments into one padded row per training sequence.
    """
    return plans.encode_and_pack(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir` and return the output of the final stage."""
    docs = plans.read(spark, sf_dir, "documents")
    with scratch_dir(spark, "pipeline") as scratch_path:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir), scratch_path)
        return materialize(STAGES[-1][1](spark, docs, sf_dir))


def run_resumably(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run the pipeline like `run`, checkpointing each stage's output under `output_dir`.

    Reruns resume after the last completed stage, so use a separate `output_dir` for each corpus.
    """
    docs = plans.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = load_or_compute(
            spark, f"{output_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Copy each row into a `row` struct so that output columns cannot overwrite input columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
