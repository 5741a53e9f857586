"""Publish each quarter-hour window once when it closes, and save late rows for a batch repair."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidewatch.functions import events, utc
from tidewatch.functions.numeric import zero_if_null
from tidewatch.operators import filters, intraday
from tidewatch.operators.intraday import GRACE_PERIOD, window_close_time
from tidewatch.sinks import tables
from tidewatch.sinks.editions import Edition
from tidewatch.streaming.arrivals import CLOCK, Arrivals
from tidewatch.streaming.batches import start_query

NAME = "closed_quarters"
SERVICES = events.SERVICES
QUARTER_KEY_COLUMNS = ("service", "ts")
# Records the latest window deadline that clock ticks had passed after a batch.
PROGRESS_TABLE = "progress", "deadline timestamp"
SCHEMAS = {
    "closed_quarters": "service string, ts timestamp, events long, users long, week date",
    "closed_quarter_users": "service string, ts timestamp, user_id long, week date",
    "late_rows": (
        "service string, ts timestamp, user_id long, time timestamp, action string, source string,"
        " os string, ingested_at timestamp, week date"
    ),
    "repaired_quarters": (
        "service string, ts timestamp, events long, users long, late_events long,"
        " repaired_users long, week date"
    ),
}


def start(
    arrivals: Arrivals,
    output_dir: str,
    trigger_interval: timedelta | None = None,
    grace: timedelta = GRACE_PERIOD,
) -> StreamingQuery:
    """Append each closed quarter hour's on-time counts and users, along with any late rows.

    Only open windows keep state. If `arrivals` has clock ticks, they also close windows. A row with
    an on-time `ingested_at` is then treated as late if its file lands after the closing tick.
    """
    last_passed_deadline = utc.shift(
        utc.floor(utc.shift("ingested_at", -grace), utc.QUARTER_HOUR), grace
    )
    user_counts_df = (
        arrivals.until(
            window_close_time(grace),
            intraday.quarter_hour_start(),
            passed=last_passed_deadline,
        )
        .groupBy(*QUARTER_KEY_COLUMNS, "deadline", "user_id")
        .agg(F.count("*").alias("events"))
    )
    may_be_late = F.col("ingested_at") >= window_close_time(grace)
    if arrivals.ticks is not None:
        may_be_late |= F.current_timestamp() >= window_close_time(grace)
    late_candidates_df = filters.filter_non_null_user_and_time(arrivals.rows).where(
        may_be_late
    )
    output_df = user_counts_df.unionByName(
        late_candidates_df.select("*", intraday.quarter_hour_start()),
        allowMissingColumns=True,
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if arrivals.ticks is not None:
            edition = Edition.of_batch(batch.sparkSession, output_dir, NAME, batch_id)
            batch = _drop_counted_rows(batch, edition, grace)
        with_week_df = batch.where(events.has_user()).withColumn(
            "week", utc.week_start(utc.day("ts"))
        )
        on_time_df = with_week_df.where(F.col("events").isNotNull())
        totals_df = on_time_df.groupBy(*QUARTER_KEY_COLUMNS, "week").agg(
            F.sum("events").alias("events"), F.count("*").alias("users")
        )
        for name, df in (
            ("late_rows", with_week_df.where(F.col("events").isNull())),
            ("closed_quarter_users", on_time_df),
            ("closed_quarters", totals_df),
        ):
            columns = StructType.fromDDL(SCHEMAS[name]).names
            tables.append_batch(
                df.select(columns), f"{output_dir}/{name}", "week", batch_id
            )

    return start_query(
        output_df,
        "append",
        write_batch,
        f"{output_dir}/checkpoints/{NAME}",
        trigger_interval,
    )


def repair_quarters(
    spark: SparkSession, output_dir: str, since: date | None = None
) -> None:
    """Recompute `repaired_quarters` with late rows, for all weeks or from the week of `since`."""

    def read_weeks(name: str) -> DataFrame:
        df = read_table(spark, output_dir, name)
        return (
            df
            if since is None
            else df.where(F.col("week") >= utc.week_start(F.lit(since)))
        )

    all_users_df = read_weeks("closed_quarter_users").unionByName(
        read_weeks("late_rows"), allowMissingColumns=True
    )
    recomputed_df = all_users_df.groupBy(*QUARTER_KEY_COLUMNS, "week").agg(
        F.count("ingested_at").alias("late_events"),
        F.count_distinct("user_id").alias("repaired_users"),
    )
    repaired_df = recomputed_df.join(
        read_weeks("closed_quarters"), [*QUARTER_KEY_COLUMNS, "week"], "left"
    ).withColumns({name: zero_if_null(name) for name in ("events", "users")})
    tables.replace_partitions(repaired_df, f"{output_dir}/repaired_quarters", ["week"])


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each quarter hour's published and corrected counts as of the last `repair_quarters`."""
    return read_table(spark, output_dir, "repaired_quarters").drop("week")


def read_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS`."""
    return tables.read_table(
        spark, f"{output_dir}/{name}", StructType.fromDDL(SCHEMAS[name])
    )


def _drop_counted_rows(
    batch: DataFrame, edition: Edition, grace: timedelta
) -> DataFrame:
    """Drop late-row candidates that turned out to be on time, and record the clock's progress."""
    ticks_df = batch.where(F.col("service") == CLOCK)
    if not edition.is_published() and not ticks_df.isEmpty():
        with edition:
            edition.write(
                *PROGRESS_TABLE, ticks_df.agg(F.max("deadline").alias("deadline"))
            )
    previous_deadline = (
        edition.read_earlier(*PROGRESS_TABLE, count=1).agg(F.max("deadline")).scalar()
    )
    is_late = F.greatest("ingested_at", previous_deadline) >= window_close_time(grace)
    return batch.where(F.isnotnull("events") | is_late)
