"""Shared fixtures for the sample corpus and Spark configuration overrides."""

import pyarrow.parquet as pq
import pytest

from tidewatch.workspace import configured


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def small_batches(spark):
    """Reduce the Arrow batch size so that small inputs span multiple batches."""
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        yield


@pytest.fixture
def many_tasks(spark):
    """Expose data skew: use 16 shuffle partitions with no broadcast, coalescing or skew joins."""
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.enabled": "false",
    }
    with configured(spark, settings):
        yield
