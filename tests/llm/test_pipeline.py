"""Per-stage and end-to-end tests for the corpus pipeline."""

import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    count_rows,
    create_documents_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tidewatch.llm import packing, plans
from tidewatch.llm.storage import materialize


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_dir, name, stage
):
    docs = with_conflicting_columns(
        create_documents_df(spark, edge_case_documents()),
        "score",
        "kept",
        "row",
        "token_ids",
    )
    docs = docs.withColumn("n_chars", F.lit(None).cast("long"))
    result_df, empty_result_df = (
        stage(spark, df, sample_dir) for df in (docs, docs.limit(0))
    )
    assert result_df.collect() and not empty_result_df.collect()
    assert result_df.dtypes == empty_result_df.dtypes
    if name != "packing":
        assert result_df.dtypes == docs.dtypes


def test_each_stage_removes_expected_documents_or_passages(
    spark, sample_dir, sample_documents
):
    text_by_doc_id = dict(sample_documents)
    high_quality_rows = (
        plans.read(spark, sample_dir, "labels")
        .where("quality = 1")
        .orderBy("doc_id")
        .collect()
    )
    text_a, text_b, text_c = sorted(
        {text_by_doc_id[row.doc_id] for row in high_quality_rows[:30]}, key=len
    )[-3:]
    passage = generate_text(1, 60)
    documents = [
        (1, text_a),
        (2, text_a),
        (3, text_a.replace(" ", "  ", 1)),
        (4, f"{text_b}\n{passage}"),
        (5, f"{passage} {text_c}"),
        # Synthetic low-quality documents.
        (6, text_b.upper().replace(" ", "!! ")),
        (7, " \n"),
        (8, None),
    ]
    docs = create_documents_df(spark, documents).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    expected_ids_per_stage = [{1, 2, 3, 4, 5}, {2, 3, 4, 5}, {2, 4, 5}, {2, 4, 5}]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_per_stage):
        docs = materialize(stage(spark, docs, sample_dir))
        assert count_rows(docs, "doc_id") == count_rows(
            [doc_id] for doc_id in expected_ids
        )
    assert count_rows(docs, "text", "n_chars") == count_rows(
        (t, len(t)) for t in (text_a, f"{text_b}\n", f" {text_c}")
    )


def test_rerun_resumes_after_last_completed_stage(
    spark, sample_dir, output_dir, monkeypatch
):
    def run_with_stages(first_stage, second_stage):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        )
        return corpus_pipeline.run_resumably(spark, sample_dir, output_dir)

    def decrement_n_chars(spark, docs, sf_dir):
        return docs.withColumn("n_chars", F.col("n_chars") - 1)

    def raise_connection_error(spark, docs, sf_dir):
        raise ConnectionError

    with pytest.raises(ConnectionError):
        run_with_stages(decrement_n_chars, raise_connection_error)
    Path(output_dir, "second", "0-broken-off").mkdir(parents=True)
    expected = count_rows(
        plans.read(spark, sample_dir, "documents").selectExpr("doc_id", "n_chars - 2")
    )
    assert (
        count_rows(
            run_with_stages(raise_connection_error, decrement_n_chars),
            "doc_id",
            "n_chars",
        )
        == expected
    )
    assert (
        count_rows(
            run_with_stages(raise_connection_error, raise_connection_error),
            "doc_id",
            "n_chars",
        )
        == expected
    )


def test_packs_sample_corpus_into_full_sequences(spark, sample_dir, sample_documents):
    segments_df = corpus_pipeline.run(spark, sample_dir)
    sequences = (
        packing.assemble_sequences(segments_df, padding_id=0)
        .orderBy("sequence_id")
        .collect()
    )
    assert {(row.n_tokens, len(row.token_ids)) for row in sequences[:-1]} == {
        (2048, 4 * 2048)
    }
    for segment in segments_df.collect():
        token_ids = sequences[segment.sequence_id].token_ids[4 * segment.offset :][
            : 4 * segment.length
        ]
        assert zlib.crc32(token_ids) == segment.ids_crc32
    assert (
        0.5
        < segments_df.select("doc_id").distinct().count() / len(sample_documents)
        < 0.9
    )
