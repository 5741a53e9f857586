"""Tests that results stay correct when tasks fail midway and are retried with reordered input."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.llm.corpus import count_rows, create_documents_df, edge_case_documents
from tests.llm.test_hard_negatives import DUPLICATE_ROWS, brute_force, create_vectors_df
from tidewatch.llm import hard_negatives, packing, resampling, sharding, warc
from tidewatch.llm.archive_files import read_files
from tidewatch.llm.exact_dedup import drop_exact_duplicates
from tidewatch.llm.simhash import near_duplicate_groups
from tidewatch.llm.storage import materialize
from tidewatch.llm.substring_dedup import remove_repeated_words
from tidewatch.llm.suffix_dedup import remove_repeated_bytes

pytestmark = pytest.mark.usefixtures("small_batches")


def inject_task_failure(df):
    def fail_first_attempt(batches):
        batches = list(batches)
        if TaskContext.get().attemptNumber() == 0:
            yield from batches[:-1]
            raise ConnectionError("Lost on purpose.")
        yield from reversed(batches)

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.fixture(scope="module")
def docs(spark):
    return materialize(create_documents_df(spark, edge_case_documents(), partitions=2))


@pytest.mark.parametrize(
    "operator, columns",
    [
        (remove_repeated_bytes, ["n_removed", "kept"]),
        (remove_repeated_words, ["n_removed", "kept_text"]),
        (near_duplicate_groups, ["fingerprint", "component_id"]),
        (drop_exact_duplicates, ["text"]),
    ],
)
def test_deduplication_is_deterministic_on_retry(docs, operator, columns):
    retried_df, baseline_df = (operator(df) for df in (inject_task_failure(docs), docs))
    assert count_rows(retried_df, "doc_id", *columns) == count_rows(
        baseline_df, "doc_id", *columns
    )


def test_sharding_is_deterministic_on_retry(docs, output_dir):
    input_df = docs.withColumn("source", F.col("doc_id") % 3)
    columns = ["shard", "slot"]
    retried_df = sharding.write_shards(
        sharding.assign_shards(inject_task_failure(input_df), 3), output_dir
    )
    baseline_df = sharding.assign_shards(input_df, 3)
    assert count_rows(retried_df, *docs.columns, *columns) == count_rows(
        baseline_df, *docs.columns, *columns
    )


def test_resampling_is_deterministic_on_retry(docs):
    retried_df, baseline_df = (
        resampling.resample(df, df, 50) for df in (inject_task_failure(docs), docs)
    )
    assert (
        count_rows(retried_df) == count_rows(baseline_df) and not baseline_df.isEmpty()
    )


def test_hard_negative_mining_is_deterministic_on_retry(spark):
    vectors_df = inject_task_failure(
        materialize(create_vectors_df(spark, DUPLICATE_ROWS[:90]).coalesce(2))
    )
    result_df = hard_negatives.mine_hard_negatives(
        vectors_df, F.col("vec_id") % 25 == 0, block_rows=10
    )
    assert count_rows(result_df) == count_rows(brute_force(DUPLICATE_ROWS[:90], 25))


def test_packing_has_no_gaps_or_overlaps_on_retry(spark):
    token_ids = F.repeat(F.lit("abcd"), F.col("id").cast("int")).cast("binary")
    encoded_df = spark.range(0, 40, 1, 2).select(
        F.col("id").alias("doc_id"), token_ids.alias("token_ids")
    )
    segments = packing.pack_documents(
        inject_task_failure(encoded_df), separator_id=1, length=16
    ).collect()
    positions = (
        16 * segment.sequence_id + segment.offset + i
        for segment in segments
        for i in range(segment.length)
    )
    assert sorted(positions) == list(range(sum(range(1, 41))))


def test_warc_records_are_written_exactly_once_on_retry(spark, docs, output_dir):
    fields = {name: F.lit(None).cast("string") for name in warc.FIELDS}
    payload = F.coalesce("text", F.lit("")).cast("binary")
    records_df = docs.withColumns(
        fields | {"http_head": F.lit(b""), "payload": payload}
    )
    warc.write_warc(inject_task_failure(records_df), output_dir)
    assert count_rows(
        warc.read_warc(read_files(spark, output_dir)), "payload"
    ) == count_rows(records_df, "payload")
