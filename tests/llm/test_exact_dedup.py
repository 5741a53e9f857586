"""Tests for streaming exact deduplication against a brute-force grouping by text."""

from collections import defaultdict
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.llm.corpus import (
    count_rows,
    create_documents_df,
    edge_case_documents,
    generate_text,
    rows_per_task,
    with_conflicting_columns,
)
from tests.support import assert_same
from tidewatch.llm import exact_dedup, plans, plans_sql
from tidewatch.llm.exact_dedup import ExactDedup, drop_exact_duplicates
from tidewatch.llm.groups import with_group_aggregates

COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def brute_force(documents):
    groups = defaultdict(list)
    for doc_id, text in documents:
        groups[(text or "").encode().lower()].append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


def deliver(dedup, documents, mode="append"):
    df = with_conflicting_columns(
        create_documents_df(dedup.spark, documents, 2),
        "locator",
        "witness",
        "_metadata",
    )
    df.write.mode(mode).parquet(dedup.source)
    query = dedup.start()
    query.awaitTermination()
    return query


def test_state_survives_restart_and_batch_replay(spark, tmp_path, output_dir):
    dedup = ExactDedup(
        spark, str(tmp_path / "new texts"), output_dir, state_partitions=3
    )
    second_batch = [
        (90, "oNe"),
        (0, "one"),
        (91, "école"),
        (92, "École"),
        (93, "éCOLE"),
        (94, None),
    ]
    deliver(dedup, edge_case_documents())
    state_operator = deliver(dedup, second_batch).lastProgress["stateOperators"][0]
    assert any(name.startswith("rocksdb") for name in state_operator["customMetrics"])
    assert state_operator["numShufflePartitions"] == 3

    ledger_files_before = set(Path(output_dir, "ledger").rglob("*.parquet"))
    for commit_file in Path(output_dir, "checkpoint/commits").glob("*1*"):
        commit_file.unlink()
    third_batch = [(95, "École")]
    assert [
        progress.batchId for progress in deliver(dedup, third_batch).recentProgress
    ] == [1, 2]
    assert ledger_files_before < set(Path(output_dir, "ledger").rglob("*.parquet"))
    assert count_rows(dedup.decisions(), *COLUMNS) == count_rows(
        brute_force(edge_case_documents() + second_batch + third_batch)
    )
    assert dedup.ledger().where("doc_id = 90").first().witness_id in (4, 5)


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path, output_dir):
    def hash_by_length_parity(text):
        return (F.length(text) % 2).cast("string")

    dedup = ExactDedup(
        spark, str(tmp_path / "texts"), output_dir, hash_by_length_parity
    )
    first_batch = [(1, "aa"), (2, "bb"), (3, "AA"), (4, "c")]
    second_batch = [(5, "BB"), (6, "aa"), (7, None)]
    deliver(dedup, first_batch)
    deliver(dedup, second_batch)
    assert count_rows(dedup.decisions(), *COLUMNS) == count_rows(
        brute_force(first_batch + second_batch)
    )

    with pytest.raises(StreamingQueryException, match="have left"):
        deliver(dedup, [(8, "aa")], mode="overwrite")


@pytest.mark.parametrize("documents", [edge_case_documents(), []], ids=["odd", "empty"])
def test_keeps_one_row_per_group_and_preserves_columns(spark, documents):
    docs = with_conflicting_columns(create_documents_df(spark, documents), "kept")
    result_df = drop_exact_duplicates(docs)
    assert result_df.columns == docs.columns
    assert count_rows(result_df, "doc_id") == count_rows(
        row[:1] for row in brute_force(documents) if row[3]
    )


def test_heavily_duplicated_text_does_not_skew_partitions(
    spark, tmp_path, many_tasks, monkeypatch
):
    text = F.when(F.col("id") % 3 == 0, generate_text(1, 50)).otherwise(
        (F.col("id") % 3000).cast("string")
    )
    docs = spark.range(0, 6000, 1, 4).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    docs.write.parquet(str(tmp_path / "texts"))
    next((tmp_path / "texts").glob("part-*")).rename(
        tmp_path / "texts" / "odd [name] 100%.parquet"
    )
    locators_df = spark.read.parquet(str(tmp_path / "texts")).select(
        "text", exact_dedup._build_locator()
    )
    entries_df = with_group_aggregates(
        locators_df, ["text"], {"witness": F.min("locator")}, "locator"
    )
    duplicates_df = entries_df.where("locator != witness").drop("text")

    # The source directory does not exist and cannot be listed, so files must be opened by path.
    monkeypatch.setattr(exact_dedup, "FILES_AT_ONCE", 3)
    dedup = ExactDedup(spark, str(tmp_path / "nowhere"), str(tmp_path / "output"))
    pairs_df = dedup._paired_texts(
        duplicates_df, docs.schema, str(tmp_path / "scratch")
    )
    assert count_rows(pairs_df.selectExpr("variant = original")) == {(True,): 3999}
    for partition_sizes in map(rows_per_task, (entries_df, pairs_df)):
        assert (
            len(partition_sizes) == 16
            and max(partition_sizes) < 2 * sum(partition_sizes) / 16
        )


def test_matches_reference_sql_on_sample_corpus(spark, sample_dir):
    documents = duckdb.read_parquet(f"{sample_dir}/documents.parquet")
    expected = documents.query("documents", plans_sql.EXACT_DEDUP).to_arrow_table()
    assert_same(plans.exact_dedup(spark, sample_dir), expected)
