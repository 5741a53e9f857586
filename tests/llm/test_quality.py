"""Tests for the quality classifier, using held-out accuracy and a brute-force k-NN reference."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    count_rows,
    create_documents_df,
    edge_case_documents,
    measure_peak_memory,
    generate_text,
    with_conflicting_columns,
)
from tidewatch.llm import plans, quality


def create_labels_df(spark, pairs):
    ids, labels = (pa.array([pair[i] for pair in pairs], pa.int64()) for i in (0, 1))
    return spark.createDataFrame(pa.table({"doc_id": ids, "quality": labels}))


def generate_junk_text(seed):
    """Generate synthetic low-quality text."""
    return generate_text(seed, 60).upper().replace(" ", "!! ")


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    scores = {
        row.doc_id: row for row in plans.quality_scores(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 4 == 2) for i, row in scores.items()
    )
    labels = plans.read(spark, sample_dir, "labels").collect()
    held_out = [label for label in labels if scores[label.doc_id].held_out]
    assert (
        np.mean([scores[row.doc_id].predicted == row.quality for row in held_out])
        >= 0.97
    )
    assert len(plans.train_quality_model(spark, sample_dir).labels) == len(
        labels
    ) - len(held_out)


def test_blockwise_scores_match_brute_force(
    spark, sample_dir, sample_documents, monkeypatch
):
    monkeypatch.setattr(quality, "BLOCK_BYTES", 50_000)
    monkeypatch.setattr(quality, "BLOCK_PRODUCTS", 2_000)
    model = plans.train_quality_model(spark, sample_dir)
    scored_df = quality.score(create_documents_df(spark, sample_documents), model)
    for text, actual in scored_df.select("text", "score").collect():
        [vector] = (
            quality._tfidf_vectors(quality._count_terms(pa.array([text])), model.idf)
            @ model.basis
        )
        cosines = [
            vector @ example / np.linalg.norm(vector) for example in model.examples
        ]
        threshold = sorted(cosines)[-quality.NUM_NEIGHBOURS] - quality.TIE_TOLERANCE
        weights = [cosine if cosine >= threshold else 0 for cosine in cosines]
        assert actual == pytest.approx(
            np.average(model.labels, weights=weights), abs=1e-8
        )


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flip_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    labels_df = plans.read(spark, sample_dir, "labels").selectExpr("doc_id", flip_expr)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    original, flipped = (
        count_rows(plans.quality_scores(spark, path)) for path in (sample_dir, tmp_path)
    )
    assert original == flipped


def test_neighbour_votes_are_cosine_weighted_and_include_ties(spark):
    docs = create_documents_df(spark, [(1, "some text")])
    model = quality.fit(docs, create_labels_df(spark, [(1, 1)]), dimensions=2)
    doc_vector = model.examples[0]
    orthogonal = model.examples[0][::-1] * [1, -1]
    cosines = np.array([[1.0], [0.6], [0.6], [0.2], [-1.0]])
    examples = cosines * doc_vector + np.sqrt(1 - cosines**2) * orthogonal
    model = replace(model, examples=examples, labels=np.array([1.0, 0, 1, 0, 0]))
    scores = [quality.score(docs, model, k).first().score for k in (1, 2, 9)]
    assert scores == pytest.approx([1, 1.6 / 2.2, 1.6 / 2.4])


def test_handles_edge_cases_and_conflicting_columns(spark):
    examples = [
        (100 + i, generate_text(i, 60) if i % 2 else generate_junk_text(i))
        for i in range(60)
    ]
    unseen = [(200, generate_text(200, 60)), (201, generate_junk_text(201))]
    docs = with_conflicting_columns(
        create_documents_df(spark, edge_case_documents() + examples + unseen),
        "score",
        "label",
    )
    labels = [(doc_id, doc_id % 2) for doc_id, _ in examples] * 2 + [
        (None, 1),
        (4, None),
        (999, 0),
    ]
    model = quality.fit(
        docs,
        with_conflicting_columns(create_labels_df(spark, labels), "text"),
        max_examples=40,
    )
    assert len(model.labels) == 40

    rows = quality.score(docs, model).collect()
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    scores = {row.doc_id: row.score for row in rows}
    assert [scores[blank_id] for blank_id in (1, 2, 3)] == [0] * 3
    assert (scores[200], scores[201]) == (1, 0)


def test_counts_all_terms_of_32_mb_text_in_bounded_memory():
    texts = pa.array(["Some words here " * 2**21])
    term_counts = []
    assert (
        measure_peak_memory(lambda: term_counts.extend(quality._count_terms(texts)))
        < 25 * texts.nbytes
    )
    assert [
        group.sum()
        for group in np.split(term_counts[0], quality.TERM_GROUP_OFFSETS[1:])
    ] == [3 * 2**21] * 3


@pytest.mark.parametrize("documents", [[], [(1, None)], [(1, "unlabelled ")]])
def test_returns_default_scores_without_labels(spark, documents):
    docs = create_documents_df(spark, documents)
    scored_df = quality.score(docs, quality.fit(docs, create_labels_df(spark, [])))
    assert count_rows(scored_df, "score") == count_rows(
        [0.5 if text else 0] for _, text in documents
    )
