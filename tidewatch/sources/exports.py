"""Read and parse collector spool files: one event per line, six unquoted tab-separated fields."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions import events
from tidewatch.sinks.files import Folder
from tidewatch.sources.schemas import EXPORT_LINES_SCHEMA, require_schema

FIELDS = ("service", "user_id", "time", "action", "source", "os")
NULL_FIELD = "\\N"
STATUS_OK = "ok"

USER_PATTERN = r"\A[0-9]{1,18}\z"
TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?\z"


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read `line_id, file_name, line` from a Parquet table of raw lines."""
    lines_df = spark.read.parquet(path)
    require_schema(lines_df, EXPORT_LINES_SCHEMA, f"export lines at {path}")
    return lines_df.select(EXPORT_LINES_SCHEMA.names)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `line_id, file_name, line` from a folder of text files.

    `file_name` is relative to the folder. Lines are numbered sequentially from a 62-bit hash of
    that name, regardless of how Spark splits the file. IDs therefore differ between files and are
    stable when a file is read again, even from a different folder.
    """
    depth = Folder(spark, re.sub(r"[^/]*[*?{[].*", "", path) or ".").depth()
    prefix_pattern = f"^[^/]*(//[^/]*)?/([^/]*/){{0,{depth}}}"
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.regexp_replace("_metadata.file_path", prefix_pattern, "").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )
    block_keys = ["file_name", "block"]
    cumulative_count = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = (
        lines_df.groupBy(block_keys)
        .count()
        .withColumn("offset", cumulative_count - F.col("count"))
    )
    block_row_num = F.row_number().over(
        Window.partitionBy(block_keys).orderBy("position")
    )
    numbered_df = lines_df.withColumn("line_id", block_row_num).join(
        offsets_df, block_keys
    )
    base_id = F.shiftrightunsigned(F.xxhash64("file_name"), 2)
    line_id = (base_id + F.col("offset") + F.col("line_id")).alias("line_id")
    return numbered_df.select(line_id, "file_name", "line")


def read_lines(spark: SparkSession, path: str, as_text: bool = False) -> DataFrame:
    """Read raw lines from a Parquet table or, with `as_text`, from a folder of text files."""
    return read_text_files(spark, path) if as_text else read_line_table(spark, path)


def parse(lines_df: DataFrame) -> DataFrame:
    """Parse each line into a `status` and six typed fields, which are null unless it is `ok`.

    An invalid line's status is its first failed check: `bad_shape`, `bad_service`, `bad_user` or
    `bad_time`. Whitespace is not trimmed. Timestamps are UTC and must be valid and not before 1970.
    """
    raw_fields = {
        name: F.nullif(F.get("fields", index), F.lit(NULL_FIELD))
        for index, name in enumerate(FIELDS)
    }
    user_id = F.when(
        raw_fields["user_id"].rlike(USER_PATTERN), raw_fields["user_id"]
    ).cast("long")
    time_str = F.when(
        raw_fields["time"].rlike(TIME_PATTERN), F.concat(raw_fields["time"], F.lit("Z"))
    )
    typed_df = lines_df.withColumn(
        "fields", F.split("line", "\t", len(FIELDS) + 1)
    ).withColumns(
        {**raw_fields, "user_id": user_id, "time": time_str.try_cast("timestamp")}
    )
    checks = {
        "bad_shape": F.size("fields") == len(FIELDS),
        "bad_service": F.col("service").isin(*events.SERVICES),
        "bad_user": events.has_user(),
        "bad_time": F.unix_micros("time") >= 0,
    }
    error_exprs = (
        F.when(~is_valid.eqNullSafe(True), error_code)
        for error_code, is_valid in checks.items()
    )
    field_cols = (
        F.when(F.col("status") == STATUS_OK, F.col(name)).alias(name) for name in FIELDS
    )
    return typed_df.withColumn(
        "status", F.coalesce(*error_exprs, F.lit(STATUS_OK))
    ).select(*lines_df.columns, "status", *field_cols)
