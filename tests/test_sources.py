"""Tests for log schema validation and reading from paths, catalog tables and DataFrames."""

import json
import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same, feed, message, rows
from tidewatch.cli import main
from tidewatch.sources.logs import LogPaths, in_catalog, read_actions, read_log
from tidewatch.sources.schemas import SchemaMismatchError


def test_ingested_at_is_required_only_when_requested(spark, logs_of, output_dir):
    log_df = spark.read.parquet(logs_of([message(1, "03-03")]).messages)
    log_df.drop("ingested_at").withColumn("city", F.lit("Oslo")).write.parquet(
        output_dir
    )
    assert rows(read_log(spark, output_dir, "msg"), "service", "action") == [
        ("msg", None)
    ]
    with pytest.raises(SchemaMismatchError, match="ingested_at"):
        read_log(spark, output_dir, "msg", arrivals=True)


def test_reads_log_from_path_catalog_table_or_dataframe(spark, logs_of):
    paths = logs_of([feed(1, "03-03"), message(2, "03-04")])
    with in_catalog(spark, paths) as tables:
        actual = read_actions(
            spark, LogPaths(tables.feed, spark.table(tables.messages))
        ).toArrow()
        with pytest.raises(
            SchemaMismatchError, match=f"feed log in {tables.messages}: column action"
        ):
            read_log(spark, tables.messages, "feed")
    assert_same(actual, read_actions(spark, paths))
