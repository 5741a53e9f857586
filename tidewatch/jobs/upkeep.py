"""Retention and compaction for the catalog's actions table: recent days raw, older ones as counts.

Rows are stored in one partition (*part*) per event day and batch, named after that day and the
batch's watermark (its latest ingestion time). Each step is a single commit to a versioned table,
after which the catalog is synced to the committed state. Any call is therefore safe to retry after
an interruption, even if the catalog has lost its metadata.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions import events, utc
from tidewatch.functions.numeric import sum_columns
from tidewatch.jobs.rollups import BATCH_PREFIX, USER_DAY_KEY, iter_weekly_batches
from tidewatch.operators.app_report import LOOKBACK_DAYS
from tidewatch.sinks.catalog import (
    define_view,
    publish_daily_partitions,
    set_view_properties,
)
from tidewatch.sinks.files import Folder
from tidewatch.sinks.versioned import VersionedTable
from tidewatch.sources.expiry import Expiry
from tidewatch.sources.logs import LogPaths

ACTIONS_SCHEMA = (
    "service string, user_id long, time timestamp, action string, source string, os string,"
    " ingested_at timestamp, day date"
)
SUMMARY_SCHEMA = "service string, user_id long, source string, events long, day date"

UNDATED = "undated"
EXPIRY_PREFIX = "expire-"
# Partitions of this size already have large files, so a few late rows do not trigger a rewrite.
SMALL_PART_BYTES = 128 * 2**20


@dataclass(frozen=True)
class ActionsTable:
    """Both logs, stored under `output_dir` and registered in `database`. Single writer only.

    The database contains `actions`, the per-service views `feed_actions` and `message_actions`, and
    the summary `expired_days`. Jobs read the per-service views as their logs. Once days have
    expired, the properties of all four record the expiry and name the summary; see
    `sources.expiry`.
    """

    spark: SparkSession
    database: str
    output_dir: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.database):
            raise ValueError(f"{self.database!r} is no plain database name.")

    def catch_up(
        self, actions: DataFrame, complete_until: datetime | None = None
    ) -> None:
        """Append the weekly batches that have not been loaded yet, one commit per batch."""
        for batch_df, batch_id, _ in iter_weekly_batches(
            actions, self._raw(), complete_until
        ):
            self._raw(batch_id.removeprefix(BATCH_PREFIX)).replace(batch_df, batch_id)
        self._publish()

    def upkeep(
        self, as_of: date | datetime, small_bytes: int = SMALL_PART_BYTES
    ) -> None:
        """Expire the days before the report lookback window for `as_of`, and compact the rest.

        Expired rows are merged into the summary before they are dropped. Rows with a null time
        never expire. Each day's partitions smaller than `small_bytes` are compacted into one.
        Repeating the call is a no-op.
        """
        if (watermark := self._raw().last_batch(BATCH_PREFIX)) is not None:
            self._drop_summarized()
            retention_start = max(
                utc.days_before(as_of, LOOKBACK_DAYS), self._first_raw_day()
            )
            self._summarize(f"{retention_start}_{watermark}")
            self._drop_summarized()
            self._compact(watermark, small_bytes)
        self._publish()

    def inventory(self) -> DataFrame:
        """Return the catalog's `raw_rows, expired_rows, users, new_users` per service and day."""
        keys = ["service", "user_id", "day"]
        zero = F.lit(0)
        raw = self.spark.table(f"{self.database}.actions").select(*keys, F.lit(1), zero)
        expired = self.spark.table(f"{self.database}.expired_days").select(
            *keys, zero, "events"
        )
        sums = sum_columns("raw_rows", "expired_rows")
        user_days = (
            raw.union(expired)
            .toDF(*keys, "raw_rows", "expired_rows")
            .groupBy(keys)
            .agg(*sums)
        )
        first_day = F.min("day").over(Window.partitionBy("service", "user_id"))
        return (
            user_days.withColumn(
                "is_new", events.has_user() & (F.col("day") == first_day)
            )
            .groupBy("service", "day")
            .agg(
                *sums,
                F.count("user_id").alias("users"),
                F.count_if("is_new").alias("new_users"),
            )
        )

    def retired_folders(self) -> list[str]:
        """Return the unreferenced directories that the storage owner can delete after `upkeep`."""
        return self._raw().unused() + self._summary().unused()

    def _summarize(self, cutoff: str) -> None:
        if expiring_parts := self._parts_within(cutoff):
            counts = (
                self._raw()
                .read(expiring_parts)
                .select(*USER_DAY_KEY, F.lit(1).alias("events"))
            )
            self._summary().merge(
                counts,
                EXPIRY_PREFIX + cutoff,
                lambda df: df.groupBy(*USER_DAY_KEY).agg(*sum_columns("events")),
                touched=set(map(_parse_part_day, expiring_parts)),
            )

    def _drop_summarized(self) -> None:
        """Drop the raw partitions covered by the cutoff in the summary's last batch ID."""
        cutoff = self._summary().last_batch(EXPIRY_PREFIX)
        raw_table = self._raw()
        if cutoff is not None and (summarized_parts := self._parts_within(cutoff)):
            raw_table.replace(
                raw_table.read(()), EXPIRY_PREFIX + cutoff, emptying=summarized_parts
            )

    def _compact(self, watermark: str, small_bytes: int) -> None:
        raw_table = self._raw(watermark)
        sizes = {
            part: Folder(self.spark, uri).size()
            for part, uri in raw_table.uris().items()
        }
        small_parts = [part for part, size in sizes.items() if size < small_bytes]
        count_by_day = Counter(map(_parse_part_day, small_parts))
        if parts_to_compact := [
            part for part in small_parts if count_by_day[_parse_part_day(part)] > 1
        ]:
            # The suffix avoids a name collision with a large partition that is not being compacted.
            target_table = self._raw(f"{watermark}_merged")
            target_table.replace(
                raw_table.read(parts_to_compact),
                f"merge-{watermark}",
                emptying=parts_to_compact,
            )

    def _parts_within(self, cutoff: str) -> list[str]:
        """Return the partitions dated before the day in `cutoff` and ingested by its watermark."""
        dated_parts = filter(_parse_part_day, self._raw().locations())
        return [
            p
            for p in dated_parts
            if _parse_part_day(p) < _parse_part_day(cutoff)
            and _parse_part_arrival(p) <= _parse_part_arrival(cutoff)
        ]

    def _publish(self) -> None:
        """Sync the catalog to the latest commits.

        Raw rows are removed last, after the summary includes them and the view properties record
        the expiry, so an existing user is never counted as new.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        service_views = LogPaths.in_database(self.database).by_service()
        properties = self._properties()
        self._publish_table("expired_days", SUMMARY_SCHEMA, self._summary(), properties)
        for name in service_views.values():
            set_view_properties(self.spark, name, properties)
        self._publish_table("actions", ACTIONS_SCHEMA, self._raw(), properties)
        for service, name in service_views.items():
            query = f"SELECT * FROM {self.database}.actions WHERE service = '{service}'"
            define_view(self.spark, name, query, properties)

    def _publish_table(
        self, name: str, schema: str, table: VersionedTable, properties: dict[str, str]
    ) -> None:
        day_by_uri = {uri: _parse_part_day(part) for part, uri in table.uris().items()}
        publish_daily_partitions(
            self.spark,
            f"{self.database}.{name}",
            schema,
            self._home(name),
            day_by_uri,
            properties,
        )

    def _properties(self) -> dict[str, str]:
        if (cutoff := self._summary().last_batch(EXPIRY_PREFIX)) is None:
            return {}
        summary_name = f"{self.database}.expired_days"
        watermark = utc.from_micros(_parse_part_arrival(cutoff))
        return Expiry(summary_name, self._first_raw_day(), watermark).properties()

    def _first_raw_day(self) -> date:
        expired_days = self._summary().locations()
        return (
            date.fromisoformat(max(expired_days)) + utc.DAY
            if expired_days
            else date.min
        )

    def _raw(self, part_suffix: str = "") -> VersionedTable:
        """Return the raw actions table, which names new partitions `<day>_<part_suffix>`."""
        day = F.coalesce(F.col("day").cast("string"), F.lit(UNDATED))
        part = F.concat(day, F.lit(f"_{part_suffix}"))
        return VersionedTable(self.spark, self._home("actions"), ACTIONS_SCHEMA, part)

    def _summary(self) -> VersionedTable:
        return VersionedTable(
            self.spark, self._home("expired_days"), SUMMARY_SCHEMA, F.col("day")
        )

    def _home(self, name: str) -> str:
        return f"{self.output_dir}/catalog/{name}"


def _parse_part_day(part: str) -> str | None:
    day = part.split("_")[0]
    return None if day == UNDATED else day


def _parse_part_arrival(part: str) -> int:
    return int(part.split("_")[1])
