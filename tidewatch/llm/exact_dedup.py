"""Exact deduplication of a growing corpus, as a stateful streaming query using built-in operators.

For each digest, the RocksDB state permanently stores the *witness*: the id and locator (file and
row) of the first document with that digest. Texts are not stored in the state or shuffled for it.
When a document matches a known digest, both texts are fetched by locator and compared in full, so a
hash collision cannot merge different texts. Each document is then written to a ledger table along
with its witness.

To avoid skew, duplicates of a text are never collected in one task. They are salted, and the
witness is replicated to each salt.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidewatch.llm.documents import NULL_ID, filter_kept_documents, text_or_empty
from tidewatch.llm.groups import with_salt, with_group_aggregates
from tidewatch.llm.storage import TABLE_OPTIONS, materialize
from tidewatch.operators.joins import broadcast_if_small
from tidewatch.sinks.files import Folder
from tidewatch.sinks.tables import read_table
from tidewatch.streaming.batches import (
    SINK_CONF,
    starting_with,
    get_state_conf,
    with_batch_time,
)
from tidewatch.workspace import configured, new_run_dir, scratch_dir

ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

STATE_SETTINGS = {
    # State never expires, so all state stores on an executor share one bounded cache.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# A backfill runs a few large batches, so state stores can free memory and local disk between them.
CATCH_UP_SETTINGS = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}

# Approximate number of file paths to collect on the driver and read at a time.
FILES_AT_ONCE = 20_000

LOCATOR_SCHEMA = "struct<file: string, row: long>"
LEDGER_SCHEMA = (
    f"doc_id long, digest string, raw_hash long, locator {LOCATOR_SCHEMA}, witness_id long,"
    f" witness {LOCATOR_SCHEMA}, variant string"
)


def sha256(text: Column) -> Column:
    """Return the SHA-256 of `text` as lowercase hex. This is the default digest."""
    return F.sha2(text, 256)


@dataclass(frozen=True)
class ExactDedup:
    """Deduplicate Parquet files arriving at `source`, storing results and state in `output_dir`.

    Texts are equal if they are identical after lowercasing A-Z; null text is treated as empty. Each
    input row is a document, so ids may be null and rows may be duplicated. Other columns are
    ignored. Source files must not be moved or deleted, because later duplicates are verified
    against them. Each text needs a few times its size in executor heap.

    `state_partitions` is fixed on the first run and defaults to the session's shuffle partitions,
    or one per core. State takes about 200 bytes per distinct text, so allow one partition for every
    ten million texts the corpus is ever expected to hold.
    """

    spark: SparkSession
    source: str
    output_dir: str
    digest: Callable[[Column], Column] = sha256
    state_partitions: int | None = None

    def start(
        self, files_per_batch: int | None = None, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without an `interval`, process available data and stop."""
        source_df = self.spark.read.option("recursiveFileLookup", True).parquet(
            self.source
        )
        schema = source_df.select("doc_id", "text").schema
        reader = self.spark.readStream.schema(schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a directory or glob, so express a single file as a glob.
        glob_pattern = f"{self.source[:-1]}[{self.source[-1]}]"
        path = (
            glob_pattern if Folder(self.spark, self.source).is_file() else self.source
        )
        stream_df = reader.parquet(path, recursiveFileLookup=True).select(
            F.col("doc_id").cast("long"),
            self.digest(_normalize_text()).alias("digest"),
            F.xxhash64(text_or_empty()).alias("raw_hash"),
            _build_locator(),
        )

        # Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle.
        first_seen = F.min(F.struct("batch_time", "locator", "doc_id"))
        witness_aggs = first_seen["doc_id"].alias("witness_id"), first_seen[
            "locator"
        ].alias("witness")
        state_df = with_batch_time(stream_df).groupBy("digest").agg(*witness_aggs)
        writer = (
            stream_df.unionByName(state_df, allowMissingColumns=True)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .foreachBatch(partial(self._enter, schema=schema))
        )
        conf = get_state_conf(self.spark, self.state_partitions) | STATE_SETTINGS
        if interval is None:
            writer = writer.trigger(availableNow=True)
            conf = conf | CATCH_UP_SETTINGS
        else:
            writer = writer.trigger(
                processingTime=f"{interval.total_seconds():f} seconds"
            )
        with starting_with(self.spark, conf):
            return writer.start()

    def ledger(self) -> DataFrame:
        """Return all documents processed so far, each with its witness.

        `variant` is null except on a hash collision, where it holds the text that differs from the
        witness's. Two documents are duplicates if and only if both `witness` and `variant` match.
        """
        return read_table(
            self.spark, f"{self.output_dir}/ledger", StructType.fromDDL(LEDGER_SCHEMA)
        )

    def decisions(self) -> DataFrame:
        """Return the ledger with `keep_id`, `group_size` and `kept`, keeping each group's largest id.

        Null ids rank lowest and ties go to the largest locator, so exactly one row per group is
        `kept`. An empty ledger gives an empty result.
        """
        aggregates = {
            "keeper": F.max(F.struct("doc_id", "locator")),
            "group_size": F.count("*"),
        }
        return (
            with_group_aggregates(
                self.ledger(), ["witness", "variant"], aggregates, spread_by="locator"
            )
            .withColumn("keep_id", F.col("keeper.doc_id"))
            .withColumn("kept", F.col("locator") == F.col("keeper.locator"))
            .drop("keeper")
        )

    def _enter(self, batch: DataFrame, batch_id: int, schema: StructType) -> None:
        """Write one micro-batch to its ledger partition, atomically and idempotently."""
        spark = batch.sparkSession
        batch_path = f"ledger/batch={batch_id}"
        output = Folder(spark, self.output_dir)
        staging_path = f"drafts/{uuid.uuid4().hex}"
        if output.exists(batch_path):
            # A replayed batch must still run all its partitions for the state to be committed.
            batch.write.format("noop").mode("append").save()
            return
        with configured(spark, SINK_CONF), scratch_dir(spark, "dedup-batch") as scratch:
            # For each digest, only the row from the state has a witness, and it has no locator.
            witness_aggs = {name: F.max(name) for name in ("witness_id", "witness")}
            enriched_df = with_group_aggregates(
                materialize(batch, scratch), ["digest"], witness_aggs, "locator"
            )
            entries_df = materialize(enriched_df.where(F.isnotnull("locator")), scratch)
            matches_df = entries_df.where(F.col("locator") != F.col("witness")).select(
                "locator", "witness"
            )
            pairs_df = self._paired_texts(matches_df, schema, scratch)
            collisions_df = pairs_df.where(F.col("variant") != F.col("original")).drop(
                "original"
            )
            verified_df = entries_df.join(
                broadcast_if_small(materialize(collisions_df, scratch)),
                "locator",
                "left",
            )
            verified_df.write.options(**TABLE_OPTIONS).parquet(
                f"{self.output_dir}/{staging_path}"
            )
        output.move(staging_path, batch_path)

    def _paired_texts(
        self, matches_df: DataFrame, schema: StructType, scratch: str
    ) -> DataFrame:
        """Return each match's `locator`, its text (`variant`) and its witness's text (`original`)."""
        salted_df = with_salt(matches_df, "locator")
        witness_salts_df = salted_df.groupBy("witness").agg(
            F.collect_set("salt").alias("salts")
        )
        witnesses_df = witness_salts_df.withColumn("locator", F.col("witness"))
        locators_df = materialize(
            salted_df.unionByName(witnesses_df, allowMissingColumns=True), scratch
        )
        texts_df = self._fetch(locators_df, schema, scratch)
        replicated_df = texts_df.select("witness", F.explode("salts"), "text")
        pairs_df = texts_df.join(
            replicated_df.toDF("witness", "salt", "original"), ["witness", "salt"]
        )
        return pairs_df.select("locator", F.col("text").alias("variant"), "original")

    def _fetch(
        self, locators_df: DataFrame, schema: StructType, scratch: str
    ) -> DataFrame:
        """Add the normalized `text` for each `locator`, listing and reading only referenced files."""
        num_rows, num_files = locators_df.agg(
            F.count("*"), F.count_distinct("locator.file")
        ).first()
        num_buckets = num_files // FILES_AT_ONCE + 1
        bucket = F.pmod(F.xxhash64("locator.file"), F.lit(num_buckets))
        missing_error = FileNotFoundError(
            f"Documents that arrived earlier have left {self.source}."
        )
        try:
            bucket_dfs = (
                _with_texts(locators_df.where(bucket == i), schema)
                for i in range(num_buckets)
            )
            texts_df = reduce(
                DataFrame.unionByName, (materialize(df, scratch) for df in bucket_dfs)
            )
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise missing_error from error
            raise
        if texts_df.count() != num_rows:
            raise missing_error
        return texts_df


def deduplicate_files(spark: SparkSession, source: str, batches: int = 2) -> DataFrame:
    """Deduplicate the files at `source` in at most `batches` micro-batches and return `decisions`.

    Each batch rereads the earlier files containing its witnesses, so prefer few batches for a backlog.
    """
    dedup = ExactDedup(spark, source, new_run_dir(spark, "exact-dedup"))
    num_files = len(spark.read.parquet(source).inputFiles())
    dedup.start(files_per_batch=-(-num_files // batches)).awaitTermination()
    return dedup.decisions()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the row `ExactDedup.decisions` selects from each duplicate group, with all its columns.

    The texts are first written to scratch files so that each row has a locator.
    """
    spark = docs.sparkSession
    with scratch_dir(spark, "dedup-spool") as scratch:
        docs.select("doc_id", "text").write.options(**TABLE_OPTIONS).parquet(
            f"{scratch}/texts"
        )
        decisions_df = deduplicate_files(spark, f"{scratch}/texts")
    keep_flags_df = decisions_df.select(
        F.coalesce("doc_id", F.lit(NULL_ID)), "raw_hash", "kept"
    )
    return filter_kept_documents(docs, keep_flags_df.toDF("id", "digest", "kept"))


def _with_texts(locators_df: DataFrame, schema: StructType) -> DataFrame:
    # Locators store files as URLs but the reader expects globs, so decode and escape them.
    paths = (
        unquote(file)
        for (file,) in locators_df.select("locator.file").distinct().collect()
    )
    glob_patterns = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    if not glob_patterns:
        return locators_df.withColumn("text", F.lit(""))
    source_df = (
        locators_df.sparkSession.read.schema(schema)
        .parquet(*glob_patterns)
        .select("text", _build_locator())
    )
    return source_df.join(broadcast_if_small(locators_df), "locator").withColumn(
        "text", _normalize_text()
    )


def _normalize_text() -> Column:
    """Lowercase only A-Z in the text. `lower` is much faster, but only equivalent for pure ASCII."""
    text = text_or_empty()
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())
    )


def _build_locator() -> Column:
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return F.struct(file_path.alias("file"), row_index.alias("row")).alias("locator")
