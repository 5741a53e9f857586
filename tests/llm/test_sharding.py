"""Tests for sharding against a single-node rank and sort of all rows."""

import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.llm.corpus import (
    count_rows,
    create_documents_df,
    edge_case_documents,
    rows_per_task,
    with_conflicting_columns,
)
from tidewatch.llm import plans, sharding
from tidewatch.llm.ordering import range_partition_and_sort, with_global_position


def create_skewed_corpus(spark, num_rows=3001):
    """Create a corpus with one large source (a third of the rows) plus null, small and single-row sources."""
    row_id = F.col("id")
    source = (
        F.when(row_id % 3 == 0, "web")
        .when(row_id % 10 == 1, F.concat(F.lit("site "), row_id))
        .when(row_id % 7 > 0, F.concat(F.lit("books "), F.floor(F.sqrt(row_id % 29))))
    )
    return (
        spark.range(num_rows)
        .select(row_id, F.lit("same"), source)
        .toDF("doc_id", "text", "source")
    )


def assert_contiguous_and_balanced(assignments, num_shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, n) for shard in range(num_shards) for n in range(sizes[shard])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1


def test_rows_are_ordered_by_fractional_rank(spark):
    docs = create_skewed_corpus(spark)
    keyed_rows = sharding._with_shuffle_keys(docs, ["source"], 5).collect()
    sizes = Counter(row.stratum for row in keyed_rows)
    ranks = Counter()
    keys = []
    for document, stratum, _ in sorted(keyed_rows, key=lambda row: row.ticket):
        fraction = (ranks[stratum] + (stratum / 2**64 + 0.5)) / sizes[stratum]
        keys.append((fraction, stratum, document.doc_id))
        ranks[stratum] += 1

    for part_rows, partitions in ((100, 1), (10_000, 5)):
        sharded_df = sharding.assign_shards(
            docs.repartition(partitions), 7, 5, part_rows=part_rows
        )
        rows = sharded_df.collect()
        assert [row.doc_id for row in rows] == [doc_id for _, _, doc_id in sorted(keys)]
        assert rows == sorted(rows, key=lambda row: (row.shard, row.slot))
        assert_contiguous_and_balanced([(row.shard, row.slot) for row in rows], 7)


def test_shards_are_stratified_by_source_and_depend_on_seed(spark):
    rows, reseeded_rows = (
        sharding.assign_shards(create_skewed_corpus(spark), 8, seed).collect()
        for seed in (1, 2)
    )
    totals = Counter(row.source for row in rows)
    counts = Counter((row.source, row.shard) for row in rows)
    for source, total in totals.items():
        assert all(
            abs(counts[source, shard] - total / 8) <= 1 + total / 200
            for shard in range(8)
        )
    singletons = Counter(row.shard for row in rows if totals[row.source] == 1)
    assert (
        len(singletons) == 8 and max(singletons.values()) < 2 * singletons.total() / 8
    )
    unchanged = {(row.doc_id, row.shard) for row in rows} & {
        (r.doc_id, r.shard) for r in reseeded_rows
    }
    assert len(unchanged) < len(rows) / 5


def test_large_sources_and_duplicate_rows_do_not_skew_tasks(spark, many_tasks):
    skewed_id = F.when(F.col("source") == "web", None).otherwise(F.col("doc_id"))
    docs = (
        create_skewed_corpus(spark, 9000)
        .withColumn("doc_id", skewed_id)
        .repartition(16)
    )
    sharded_df = sharding.assign_shards(docs, 8, part_rows=500)
    for partitioned_df in (sharded_df, range_partition_and_sort(docs, ["source"])):
        sizes = rows_per_task(partitioned_df)
        assert len(sizes) >= 12 and max(sizes) < 2 * sum(sizes) / len(sizes)
    per_shard = count_rows(sharded_df.where("doc_id IS NULL"), "shard").values()
    assert len(per_shard) == 8 and all(abs(count - 375) < 15 for count in per_shard)


def test_long_texts_add_tasks_without_changing_assignments(spark):
    long_text = F.when(F.col("source") == "web", F.repeat("text", 1500)).otherwise(
        F.col("text")
    )
    docs = create_skewed_corpus(spark, 3000).withColumn("text", long_text)
    max_bytes = 150_000
    sharded_df = sharding.assign_shards(docs, 8, part_bytes=max_bytes)
    rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    sizes = Counter()
    for row in rows:
        sizes[row.task] += len(row.text)
    assert len(sizes) > 40 and max(sizes.values()) < 1.1 * max_bytes
    assert [row[:-1] for row in rows] == sharding.assign_shards(docs, 8).collect()


def test_plan_has_one_shuffle_and_no_python_udfs(spark, capsys):
    sharding.assign_shards(create_skewed_corpus(spark), 8).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count(" Exchange ") == 1 and "Python" not in plan and "Arrow" not in plan
    )


def test_global_position_matches_row_number_window(spark, many_tasks):
    df = spark.range(999).select(F.xxhash64("id").alias("key"))
    expected_df = df.select(
        "key", F.row_number().over(Window.orderBy(F.desc("key"))) - 1
    )
    assert count_rows(with_global_position(df, [F.desc("key")])) == count_rows(
        expected_df
    )


@pytest.mark.parametrize("shards", [3, 50])
def test_handles_edge_cases_and_conflicting_columns(spark, shards, output_dir):
    def create_sharded_df(partitions):
        docs = create_documents_df(spark, edge_case_documents(), partitions).withColumn(
            "source", F.col("doc_id") % 3
        )
        docs = with_conflicting_columns(
            docs, "shard", "slot", "part", "rank", "size", "position", "ticket"
        )
        return sharding.assign_shards(
            docs.withColumn("tags", F.create_map("id", "id")), shards
        )

    written_df = sharding.write_shards(create_sharded_df(3), output_dir)
    assert count_rows(written_df, "doc_id", "text") == count_rows(edge_case_documents())
    assert set(count_rows(written_df, "part", "rank", "size", "`a.b`")) == {
        ("extra",) * 4
    }
    assert_contiguous_and_balanced(
        list(count_rows(written_df, "shard", "slot").elements()), shards
    )
    columns = "doc_id", "text", "shard", "slot"
    assert count_rows(create_sharded_df(1), *columns) == count_rows(
        written_df, *columns
    )


def test_32_mb_text_is_not_truncated(spark, output_dir):
    text = F.when(F.col("doc_id") == 3, F.repeat(F.md5("source"), 2**20)).otherwise(
        F.col("text")
    )
    sharded_df = sharding.assign_shards(
        create_skewed_corpus(spark, 9).withColumn("text", text), 2
    )
    lengths_df = sharding.write_shards(sharded_df, output_dir).select(F.length("text"))
    assert count_rows(lengths_df) == {(4,): 8, (2**25,): 1}


def test_handles_empty_input(spark, output_dir):
    sharded_df = sharding.assign_shards(create_skewed_corpus(spark, 0), 8)
    assert (
        sharding.write_shards(sharded_df, output_dir).select("shard", "slot").collect()
        == []
    )


def test_sample_corpus_is_written_in_slot_order(
    spark, sample_dir, sample_documents, output_dir
):
    report_df = plans.training_shards(spark, sample_dir, output_dir)
    encoded = ((doc_id, text.encode()) for doc_id, text in sample_documents)
    expected = (
        (doc_id, len(data) + 1, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded
    )
    assert count_rows(
        report_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == count_rows(expected)
    for shard in range(8):
        files = sorted(Path(output_dir, f"shard={shard}").glob("part-*"))
        table = pa.concat_tables(pq.ParquetFile(file).read() for file in files)
        assert table["slot"].to_pylist() == list(range(len(sample_documents) // 8))
        assert set(Counter(table["source"].to_pylist()).values()) == {6, 7}
