"""Incrementally maintain the history (SCD Type 2) of each user's acquisition channel.

A late-arriving row can split a validity period anywhere, so each user's source observations
(`claims`) are stored partitioned by day. A batch recomputes only the affected (user, time slot)
pairs and appends them to the history as a newer revision.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.functions import utc
from tidewatch.jobs.rollups import BATCH_PREFIX, iter_weekly_batches
from tidewatch.operators import source_history, tasks
from tidewatch.operators.joins import broadcast_if_small
from tidewatch.operators.source_history import SLOT_WIDTH, USER_SLOT_KEYS
from tidewatch.sinks import tables
from tidewatch.sinks.files import Folder
from tidewatch.sinks.layered import LayeredTable
from tidewatch.workspace import materialize

CLAIMS_SCHEMA = "user_id long, slot int, time timestamp, by_ads boolean, events long, day date, batch long"
RUNS_SCHEMA = (
    "user_id long, valid_from timestamp, valid_to timestamp, source string, events long, day date,"
    " slot int, opens_slot boolean, revision long"
)
FIRST_REVISION = -(2**63)


def catch_up(
    actions: DataFrame, output_dir: str, complete_until: datetime | None = None
) -> DataFrame:
    """Merge unprocessed weekly batches into the history and return it as `read` does."""
    spark = actions.sparkSession
    claims_path = f"{output_dir}/source_claims"
    table = _get_history_table(spark, output_dir)
    for batch_df, batch_id, days in iter_weekly_batches(actions, table, complete_until):
        # Use the starting watermark as the revision, so a retry with more rows replaces the batch.
        revision = int(table.last_batch(BATCH_PREFIX) or FIRST_REVISION)
        late_days = _get_late_days(Folder(spark, claims_path), days, batch_id)
        claims = source_history.claims(batch_df)
        tables.append_batch(claims, claims_path, "day", revision, balanced=True)

        stored_claims = tables.read_around(
            claims, claims_path, StructType.fromDDL(CLAIMS_SCHEMA), "day", days
        )
        affected_claims = _get_claims_in_affected_slots(
            stored_claims, revision, late_days
        )
        table.add(
            source_history.build_slot_periods(affected_claims).withColumn(
                "revision", F.lit(revision)
            ),
            batch_id,
        )
    return read(spark, output_dir)


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each user's periods from `valid_from` to `valid_to`, with `source` and `events`."""
    return source_history.merge_slot_periods(
        _get_history_table(spark, output_dir).read()
    )


def _get_late_days(claims_dir: Folder, days: list[str], batch: str) -> list[str]:
    """Return the `days` before the batch's ingestion week that have a partition in `claims_dir`."""
    watermark = utc.from_micros(int(batch.removeprefix(BATCH_PREFIX)))
    week_start = utc.days_before(watermark, watermark.weekday()).isoformat()
    return [day for day in days if day < week_start and claims_dir.exists(f"day={day}")]


def _get_claims_in_affected_slots(
    claims: DataFrame, batch: int, late_days: list[str]
) -> DataFrame:
    """Return a batch's claims plus earlier claims with the same user and slot.

    The result is repartitioned by user and slot. Only the few claims in time slots that overlap
    earlier batches need a lookup.
    """
    new_claims = claims.where(F.col("batch") == batch)
    earlier_claims = claims.where(F.col("batch") != batch)
    candidate_slots = _get_candidate_slots(earlier_claims, late_days)
    overlapping = new_claims.join(
        F.broadcast(candidate_slots), candidate_slots.columns, "left_semi"
    )
    lookup_keys = materialize(overlapping.select(USER_SLOT_KEYS).distinct())
    matched_claims = earlier_claims.join(
        broadcast_if_small(lookup_keys), USER_SLOT_KEYS, "left_semi"
    )
    return new_claims.unionByName(matched_claims).repartition(
        tasks.count_for_dataframe(new_claims), *USER_SLOT_KEYS
    )


def _get_candidate_slots(earlier_claims: DataFrame, late_days: list[str]) -> DataFrame:
    """Return the distinct `day, slot` pairs that may contain `earlier_claims`, across all users.

    `late_days` have claims in nearly every slot, so all their slots are included without a scan.
    """
    late_dates = F.lit(late_days).cast("array<date>")
    all_slots = earlier_claims.sparkSession.range(
        0, utc.DAY // SLOT_WIDTH, numPartitions=1
    )
    recent_slots = (
        earlier_claims.where(~F.array_contains(late_dates, F.col("day")))
        .select("day", "slot")
        .distinct()
    )
    return recent_slots.union(
        all_slots.select(F.explode(late_dates), F.col("id").cast("int"))
    )


def _get_history_table(spark: SparkSession, output_dir: str) -> LayeredTable:
    def keep_latest_revision(periods: DataFrame) -> DataFrame:
        with_latest = periods.withColumn(
            "latest", F.max("revision").over(Window.partitionBy(USER_SLOT_KEYS))
        )
        return with_latest.where(F.col("revision") == F.col("latest")).drop("latest")

    return LayeredTable(
        spark, f"{output_dir}/source_history", RUNS_SCHEMA, keep_latest_revision
    )
