"""Editions: sets of job outputs published atomically, such as a run's messages and charts.

An edition is written to a staging directory and then renamed into the directory of its *product*,
the job or stream that produced it. Readers see either the whole edition or none of it, and a failed
rerun leaves existing data intact. Nothing is overwritten: when editions of a product conflict, the
latest takes precedence. Any number of products can therefore share an output directory, even with
concurrent writes.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.sinks.files import Folder
from tidewatch.sinks.tables import empty_table

# Product name used by the report and alert jobs when they are launched for a single run.
SINGLE_RUNS = "single_runs"


@dataclass(frozen=True)
class Edition:
    """Context manager that stages writes and publishes them if the block exits without error."""

    spark: SparkSession
    output_dir: str
    product: str
    name: str
    draft: str = field(default_factory=lambda: f"_drafts/{uuid.uuid4().hex}")

    @classmethod
    def next(
        cls, spark: SparkSession, output_dir: str, product: str = SINGLE_RUNS
    ) -> Edition:
        """Create the next edition in sequence. Editions created concurrently do not collide."""
        latest = cls.latest(spark, output_dir, product)
        seq_num = int(latest.name.partition("-")[0]) + 1 if latest else 0
        return cls(spark, output_dir, product, f"{seq_num:010}-{uuid.uuid4().hex[:8]}")

    @classmethod
    def latest(
        cls, spark: SparkSession, output_dir: str, product: str
    ) -> Edition | None:
        """Return the latest published edition of a product, or None if there is none."""
        last_dir = get_root_folder(spark, output_dir).last_name(
            f"product={product}/edition=*"
        )
        return (
            cls(spark, output_dir, product, last_dir.removeprefix("edition="))
            if last_dir
            else None
        )

    @classmethod
    def of_batch(
        cls, spark: SparkSession, output_dir: str, stream: str, batch_id: int
    ) -> Edition:
        """Return the edition for a micro-batch. On replay, it may already be published."""
        return cls(spark, output_dir, stream, f"{batch_id:010}")

    def __enter__(self) -> Edition:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            get_root_folder(self.spark, self.output_dir).move(self.draft, self.folder)

    def is_published(self) -> bool:
        """Return whether the edition is visible to readers."""
        return get_root_folder(self.spark, self.output_dir).exists(self.folder)

    def write(self, table_name: str, schema: str, df: DataFrame) -> DataFrame:
        """Stage a table and read it back. The result is only valid inside the `with` block."""
        path = f"{self.output_dir}/published/{self.draft}/content={table_name}"
        df.to(StructType.fromDDL(schema)).write.parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def read(self, table_name: str, schema: str) -> DataFrame:
        """Read a table from this edition, which must already be published."""
        return read_folders(
            self.spark, self.output_dir, [self.folder], table_name, schema
        )

    def read_earlier(self, table_name: str, schema: str, count: int) -> DataFrame:
        """Read a table from the previous `count` editions. Assumes this edition is the latest."""
        product_dir = f"product={self.product}"
        names = get_root_folder(self.spark, self.output_dir).last_names(
            f"{product_dir}/edition=*", count + 1
        )
        folders = [
            f"{product_dir}/{name}"
            for name in names
            if f"{product_dir}/{name}" < self.folder
        ]
        return read_folders(
            self.spark, self.output_dir, folders[-count:], table_name, schema
        )

    @property
    def folder(self) -> str:
        """The edition's path, relative to the root folder."""
        return f"product={self.product}/edition={self.name}"


def read_all_editions(
    spark: SparkSession,
    output_dir: str,
    table_name: str,
    schema: str,
    product: str | None = None,
) -> DataFrame:
    """Read a table from all editions of one or all products, including `product` and `edition`."""
    folder = "." if product is None else f"product={product}"
    folders = [folder] if get_root_folder(spark, output_dir).exists(folder) else []
    return read_folders(spark, output_dir, folders, table_name, schema)


def read_folders(
    spark: SparkSession,
    output_dir: str,
    folders: Sequence[str],
    table_name: str,
    schema: str,
) -> DataFrame:
    """Read a table from the given edition or product folders, without listing any others."""
    full_schema = StructType.fromDDL(
        f"product string, edition string, {schema}, content string"
    )
    base_path = f"{output_dir}/published"
    df = empty_table(spark, full_schema)
    if folders:
        reader = spark.read.schema(full_schema).option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
    return df.where(F.col("content") == table_name).select(full_schema.names[:-1])


def list_edition_folders(root: Folder) -> set[str]:
    """Return the relative path of every edition under `root`, without listing its contents."""
    return {
        f"{product_dir}/{edition_dir}"
        for product_dir in root.names("product=*")
        for edition_dir in root.names(f"{product_dir}/edition=*")
    }


def get_root_folder(spark: SparkSession, output_dir: str) -> Folder:
    """Return the folder that contains all products."""
    return Folder(spark, f"{output_dir}/published")
