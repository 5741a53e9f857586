"""Register external tables in the Spark catalog. Dropping them never deletes their data files."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tidewatch.sinks.files import Folder
from tidewatch.sinks.tables import NULL_PARTITION
from tidewatch.workspace import new_run_dir


@contextmanager
def temporary_database(spark: SparkSession) -> Iterator[str]:
    """Create a temporary database, yield its name and drop it on exit."""
    database = f"tidewatch_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {{home}}",
        home=new_run_dir(spark, "catalog"),
    )
    try:
        yield database
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def define_view(
    spark: SparkSession,
    name: str,
    query: str,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create a view or alter it in place, since replacing it would briefly drop it.

    `properties` are applied before or together with the new `query`.
    """
    if spark.catalog.tableExists(name):
        set_view_properties(spark, name, properties)
        spark.sql(f"ALTER VIEW {name} AS {query}")
    else:
        spark.sql(f"CREATE VIEW {name} {_tblproperties_clause(properties)} AS {query}")


def set_view_properties(
    spark: SparkSession, name: str, properties: Mapping[str, str] | None
) -> None:
    """Atomically set the given properties on a view, if it exists."""
    if properties and spark.catalog.tableExists(name):
        spark.sql(f"ALTER VIEW {name} SET {_tblproperties_clause(properties)}")


def publish_daily_partitions(
    spark: SparkSession,
    name: str,
    schema: str,
    home: str,
    days: Mapping[str, str | None],
    properties: Mapping[str, str] | None = None,
) -> None:
    """Publish the view `name` over exactly the Parquet folders in `days`, a folder-to-day mapping.

    Each folder is registered as a partition of the table `<name>_parts`, and the view selects the
    current partitions. The view is updated atomically, so readers never see a row from both its
    old and new folder, even after an interrupted run. Filters on `day` use partition pruning.
    """
    table = f"{name}_parts"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema}, part string) USING parquet"
        " PARTITIONED BY (day, part) LOCATION {home}",
        home=Folder(spark, home).uri(),
    )
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"{table} exists and is no external table.")

    partition_rows = spark.sql(f"SHOW PARTITIONS {table}").collect()
    existing_specs = {
        _partition_spec(*path.removeprefix("day=").split("/part="))
        for (path,) in partition_rows
    }
    part_ids = {
        folder: hashlib.sha256(folder.encode()).hexdigest()[:16] for folder in days
    }
    folder_by_spec = {
        _partition_spec(day, part_ids[folder]): folder for folder, day in days.items()
    }

    if new_specs := sorted(folder_by_spec.keys() - existing_specs):
        clauses = (f"{spec} LOCATION {{folder{i}}}" for i, spec in enumerate(new_specs))
        location_args = {
            f"folder{i}": folder_by_spec[spec] for i, spec in enumerate(new_specs)
        }
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(clauses)}", **location_args)
    part_filter = (
        f"part IN ({', '.join(map(repr, part_ids.values()))})" if part_ids else "false"
    )
    define_view(
        spark,
        name,
        f"SELECT * EXCEPT (part) FROM {table} WHERE {part_filter}",
        properties,
    )
    if stale_specs := sorted(existing_specs - folder_by_spec.keys()):
        spark.sql(f"ALTER TABLE {table} DROP {', '.join(stale_specs)}")


def _tblproperties_clause(properties: Mapping[str, str] | None) -> str:
    pairs = ", ".join(
        f"{key!r} = {value!r}" for key, value in (properties or {}).items()
    )
    return f"TBLPROPERTIES ({pairs})" if pairs else ""


def _partition_spec(day: str | None, part_id: str) -> str:
    day_literal = "null" if day in (None, NULL_PARTITION) else repr(day)
    return f"PARTITION (day = {day_literal}, part = {part_id!r})"
