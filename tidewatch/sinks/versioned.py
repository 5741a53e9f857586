"""Parquet tables with atomic, exactly-once batch commits.

A merge reads a table and rewrites part of it. Overwriting partitions in place would lose data if
the job failed partway, and a retry could not tell whether the batch had been applied. Instead, each
batch is written to a new folder, and a small commit file records the location of every partition.
Commit versions are consecutive, so the latest is found with a few existence checks and no listing.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.functions.numeric import sum_columns
from tidewatch.sinks.files import Folder
from tidewatch.sinks.tables import append, empty_table


class VersionedTable:
    """A table at `path`, partitioned by the `partition` expression.

    Supports a single writer and any number of concurrent readers. Partition values and batch IDs
    are used in file paths, so they must be dates, numbers or simple identifiers.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition: Column
    ) -> None:
        self._spark = spark
        self._path = path
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._partition = partition.cast("string").alias("part")

    def has_batch(self, batch_id: str | int) -> bool:
        """Return whether the batch has been committed."""
        attempted_versions = map(int, self._folder.names(f"batches/{batch_id}/*"))
        return any(
            self._exists(v) and self._commit(v)["batch"] == str(batch_id)
            for v in attempted_versions
        )

    def last_batch(self, prefix: str) -> str | None:
        """Return the latest batch ID that starts with `prefix`, with the prefix removed."""
        batch_ids = (
            self._commit(version)["batch"]
            for version in reversed(range(self._versions()))
        )
        return next(
            (
                batch_id.removeprefix(prefix)
                for batch_id in batch_ids
                if batch_id.startswith(prefix)
            ),
            None,
        )

    def locations(self) -> dict[str, str]:
        """Return each partition's current folder. All other data folders are obsolete."""
        num_versions = self._versions()
        return self._commit(num_versions - 1)["partitions"] if num_versions else {}

    def uris(self) -> dict[str, str]:
        """Return `locations` as absolute URIs."""
        root = self._folder.uri()
        return {
            partition: f"{root}/{folder}"
            for partition, folder in self.locations().items()
        }

    def unused(self) -> list[str]:
        """Return data folders not referenced by the latest version. Do not call during a write."""
        all_folders = {
            f"data/{write_id}/{name}"
            for write_id in self._folder.names("data/*")
            for name in self._folder.names(f"data/{write_id}/part=*")
        }
        active_folders = set(self.locations().values())
        return [
            f"{self._path}/{folder}" for folder in sorted(all_folders - active_folders)
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest version, optionally restricted to the given partitions."""
        folders = [
            f"{self._path}/{folder}"
            for partition, folder in self.locations().items()
            if partitions is None or partition in partitions
        ]
        if not folders:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*folders)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the partitions whose values appear in `df`."""
        if not self.locations():
            return self.read()
        return self.read(
            {row.part for row in df.select(self._partition).distinct().collect()}
        )

    def replace(
        self, df: DataFrame, batch_id: str | int, emptying: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions in `df` and drop any others in `emptying`, in one commit."""
        if self.has_batch(batch_id):
            return
        data_dir = f"data/{uuid.uuid4().hex}"
        typed_df = df.select(
            [F.col(field.name).cast(field.dataType) for field in self._schema]
        )
        append(
            typed_df.select("*", self._partition), f"{self._path}/{data_dir}", ["part"]
        )

        retained_locations = {
            part: folder
            for part, folder in self.locations().items()
            if part not in emptying
        }
        new_locations = {
            name.removeprefix("part="): f"{data_dir}/{name}"
            for name in self._folder.names(f"{data_dir}/part=*")
        }
        version = self._versions()
        self._folder.create_folder(f"batches/{batch_id}/{version}")
        commit_json = json.dumps(
            {"batch": str(batch_id), "partitions": retained_locations | new_locations}
        )
        self._folder.create_text(f"commits/{version}.json", commit_json)

    def merge(
        self,
        changes_df: DataFrame,
        batch_id: str | int,
        combine: Callable[[DataFrame], DataFrame],
        touched: Collection[str] | None = None,
    ) -> None:
        """Merge `changes_df` into the table; `combine` reduces old and new rows to one per key.

        Pass the affected partitions as `touched`, if known, to avoid an extra scan of `changes_df`.
        """
        if not self.has_batch(batch_id):
            existing_df = (
                self.read_around(changes_df) if touched is None else self.read(touched)
            )
            self.replace(
                combine(existing_df.unionByName(changes_df, allowMissingColumns=True)),
                batch_id,
            )

    def add(
        self, increments_df: DataFrame, batch_id: str | int, keys: Sequence[str]
    ) -> None:
        """Add `increments_df` to the stored counts. Every column not in `keys` is summed."""
        sum_exprs = sum_columns(*self._values(keys))
        self.merge(
            increments_df, batch_id, lambda df: df.groupBy(*keys).agg(*sum_exprs)
        )

    def upsert(
        self, changes_df: DataFrame, batch_id: str | int, keys: Sequence[str]
    ) -> None:
        """Update the rows that match `changes_df` on `keys`, and insert the unmatched changes."""
        latest_values = [
            F.max_by(name, F.isnotnull("changed")).alias(name)
            for name in self._values(keys)
        ]
        flagged_df = changes_df.withColumn("changed", F.lit(True))
        self.merge(
            flagged_df, batch_id, lambda df: df.groupBy(*keys).agg(*latest_values)
        )

    def _values(self, keys: Sequence[str]) -> list[str]:
        return [name for name in self._schema.names if name not in keys]

    def _exists(self, version: int) -> bool:
        return self._folder.exists(f"commits/{version}.json")

    def _commit(self, version: int) -> dict:
        return json.loads(self._folder.read_text(f"commits/{version}.json"))

    def _versions(self) -> int:
        """Count the commits using exponential search followed by binary search."""
        upper_bound = 1
        while self._exists(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2,
            key=lambda v: not self._exists(v),
        )
