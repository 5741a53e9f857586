"""Readers that combine the feed and message logs into one DataFrame of actions."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import utc
from tidewatch.functions.events import FEED, MESSENGER, SERVICES
from tidewatch.sinks.catalog import temporary_database
from tidewatch.sinks.files import Folder
from tidewatch.sources.expiry import Expiry, require_unexpired_sources
from tidewatch.sources.schemas import log_schema, require_schema

DAILY_COUNT_COLUMNS = ("service", "user_id", "source", "day", "events")


@dataclass(frozen=True)
class Segment:
    """A source log (`whole`) filtered to the actions that match all SQL `conditions`.

    Unlike a view, a segment also filters the summary of the log's expired days. Its history is
    therefore complete as long as the conditions use only `service`, `user_id`, `source` and `day`.
    """

    whole: str | DataFrame
    conditions: tuple[str, ...] = ()

    @classmethod
    def of(cls, log: Log, *conditions: str) -> Segment:
        """Wrap any log as a segment, appending `conditions` to its existing filters."""
        segment = log if isinstance(log, cls) else cls(log)
        return cls(segment.whole, segment.conditions + conditions)


# A catalog table name, a Parquet file or directory path, a DataFrame, or a segment of one of these.
Log = str | DataFrame | Segment


@dataclass(frozen=True)
class LogPaths:
    """Locations of the feed and message logs."""

    feed: Log
    messages: Log

    @classmethod
    def under(cls, data_dir: str) -> LogPaths:
        """Return the default log paths under `data_dir`."""
        return cls(
            f"{data_dir}/feed_actions.parquet", f"{data_dir}/message_actions.parquet"
        )

    @classmethod
    def in_database(cls, database: str) -> LogPaths:
        """Return the default log table names in a catalog `database`."""
        return cls(f"{database}.feed_actions", f"{database}.message_actions")

    def where(self, *conditions: str) -> LogPaths:
        """Return each log as a `Segment` filtered by the SQL `conditions`, for batch jobs."""
        return LogPaths(
            Segment.of(self.feed, *conditions), Segment.of(self.messages, *conditions)
        )

    def by_service(self, services: Sequence[str] = SERVICES) -> dict[str, Log]:
        """Map each of `services` to its log."""
        paths = {FEED: self.feed, MESSENGER: self.messages}
        return {service: paths[service] for service in services}


def normalize_log(log: DataFrame, service: str, arrivals: bool = False) -> DataFrame:
    """Bring one service's log into the shape `service, user_id, time, day, action, source, os`.

    A log that lies in `day=` folders keeps that column, so that time ranges skip whole folders.
    """
    has_day_column = ("day", "date") in log.dtypes
    return log.select(
        F.lit(service).alias("service"),
        "user_id",
        "time",
        "day" if has_day_column else utc.day("time").alias("day"),
        "action" if service == FEED else F.lit(None).cast("string").alias("action"),
        "source",
        "os",
        *(["ingested_at"] if arrivals else []),
    )


def read_log(
    spark: SparkSession,
    log: Log,
    service: str,
    arrivals: bool = False,
    since: date | None = None,
) -> DataFrame:
    """Read one log as normalized actions. If `arrivals` is set, require and keep `ingested_at`.

    `since` declares the earliest day the caller needs. Raises `ExpiredDays` if any needed day
    has expired from a catalog table, including when it is read through a view or DataFrame.
    """
    return _read_log_with_expiry(spark, log, service, arrivals, since)[0]


def read_actions(
    spark: SparkSession,
    logs: LogPaths,
    arrivals: bool = False,
    since: date | None = None,
) -> DataFrame:
    """Read and union both logs. Messages have a null `action`."""
    feed_df = read_log(spark, logs.feed, FEED, arrivals, since)
    return feed_df.unionByName(
        read_log(spark, logs.messages, MESSENGER, arrivals, since)
    )


def read_history(
    spark: SparkSession,
    logs: LogPaths,
    since: date,
    arrivals: bool = False,
    seen_at: datetime | None = None,
) -> DataFrame:
    """Read both logs for callers that need only each user's active days and sources before `since`.

    Expired days are read from the summary that the table references. For a point-in-time read,
    pass `seen_at`: the result includes `ingested_at`, and the read fails if the summary is newer.
    """
    dfs = []
    arrivals = arrivals or seen_at is not None
    for service, log in logs.by_service().items():
        segment = Segment.of(log)
        actions_df, expiry = _read_log_with_expiry(
            spark, segment, service, arrivals, since, summarized=True
        )
        dfs.append(actions_df)
        if expiry is not None:
            if seen_at is not None:
                expiry.require_seen(segment.whole, seen_at)
            dfs.append(expiry.visits(spark, service, arrivals, segment.conditions))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def read_daily_counts(spark: SparkSession, logs: LogPaths) -> DataFrame:
    """Read all history, including expired days, as `DAILY_COUNT_COLUMNS`; sum `events` for totals.

    Every log row is counted exactly once, including late rows for expired days. The read fails if
    a maintenance run has updated the summary but not yet the table that references it.
    """
    dfs = []
    for service, log in logs.by_service().items():
        read = partial(
            _read_log_with_expiry, spark, log, service, since=date.max, summarized=True
        )
        actions_df, expiry = read(arrivals=False)
        if expiry is not None:
            actions_df, expiry = read(arrivals=True)
            actions_df = actions_df.where(~expiry.is_counted())
            dfs.append(expiry.counts(spark, service, Segment.of(log).conditions))
        dfs.append(actions_df.withColumn("events", F.lit(1).cast("long")))
    return reduce(DataFrame.union, (df.select(*DAILY_COUNT_COLUMNS) for df in dfs))


@contextmanager
def in_catalog(spark: SparkSession, paths: LogPaths) -> Iterator[LogPaths]:
    """Register both Parquet logs in a temporary database and yield their table names.

    The tables are external, so dropping the database does not delete the log files.
    """
    with temporary_database(spark) as database:
        table_names = LogPaths.in_database(database)
        spark.catalog.createTable(
            table_names.feed, Folder(spark, paths.feed).uri(), "parquet"
        )
        spark.catalog.createTable(
            table_names.messages, Folder(spark, paths.messages).uri(), "parquet"
        )
        yield table_names


def query_log(log: DataFrame, query: str, **parameters: object) -> DataFrame:
    """Run a Spark SQL query in which `{log}` refers to `log` and `:name` to a named parameter.

    Values are bound rather than interpolated, so the same query works for any log and any day.
    """
    return log.sparkSession.sql(query, args=parameters, log=log)


def _read_log_with_expiry(
    spark: SparkSession,
    log: Log,
    service: str,
    arrivals: bool,
    since: date | None,
    summarized: bool = False,
) -> tuple[DataFrame, Expiry | None]:
    """Read and validate a log, and return its actions with its expiry metadata, if any.

    Raw rows must exist from `since` onward. With `summarized`, earlier days must also be
    available, at least as a summary.
    """
    segment = Segment.of(log)
    source, expiry = segment.whole, None
    if isinstance(source, DataFrame):
        raw_df, source_label = source, f"{service} log"
    elif re.fullmatch(r"\w+(\.\w+){0,2}", source) and spark.catalog.tableExists(source):
        # Expiry is recorded before rows are deleted, so reading it after the table never misses one.
        raw_df = spark.table(source)
        source_label = f"{service} log in {source}"
        expiry = Expiry.of_table(spark, source)
    else:
        raw_df = spark.read.parquet(source)
        source_label = f"{service} log at {source}"
    require_schema(raw_df, log_schema(service, arrivals), source_label)
    if expiry is None:
        require_unexpired_sources(raw_df, source_label, None if summarized else since)
    else:
        expiry.require_raw(source, since)
    actions_df = normalize_log(raw_df, service, arrivals)
    for condition in segment.conditions:
        actions_df = actions_df.where(condition)
    return actions_df, expiry
