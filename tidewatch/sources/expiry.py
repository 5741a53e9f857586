"""Retention metadata, stored in table properties, describing a catalog table's expired days.

A table whose old days have expired is indistinguishable from the log of a recently launched app:
every returning user would count as new. The table therefore records its summary table and first
complete day, and readers must either include the summary or fail. A view or DataFrame derived from
the table is missing the same days, but the summary does not apply to it, so a reader that needs
those days must fail.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import utc

PROPERTY_PREFIX = "tidewatch.expiry."
# Matches the name of each catalog table or view referenced in an analyzed plan.
CATALOG_NAME_PATTERN = re.compile(r"SubqueryAlias \w+\.(\w+\.\w+)$", re.MULTILINE)


class ExpiredDays(ValueError):
    """Raised when a job needs raw rows that have expired and been rolled up into a summary."""


class Expiry(NamedTuple):
    """Retention metadata for a table.

    Rows dated before `first_raw_day` and ingested by `last_arrival` are rolled up into counts in
    the `summary` table.
    """

    summary: str
    first_raw_day: date
    last_arrival: datetime

    @classmethod
    def of_table(cls, spark: SparkSession, table_name: str) -> Expiry | None:
        """Read the expiry from a table's or view's properties, or None if nothing has expired."""
        property_rows = spark.sql(
            "SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": table_name}
        ).collect()
        summary, first_raw_day, last_arrival = (
            dict(property_rows).get(PROPERTY_PREFIX + key) for key in cls._fields
        )
        if summary is None:
            return None
        return cls(
            summary,
            date.fromisoformat(first_raw_day),
            datetime.fromisoformat(last_arrival),
        )

    def properties(self) -> dict[str, str]:
        """Serialize this expiry as table properties."""
        return {
            PROPERTY_PREFIX + key: str(value) for key, value in self._asdict().items()
        }

    def require_raw(self, source_name: str, since: date | None) -> None:
        """Raise `ExpiredDays` if any day from `since` on has expired. None means all days."""
        if since is None or since < self.first_raw_day:
            required_range = (
                "all of them" if since is None else f"those from {since} on"
            )
            raise ExpiredDays(
                f"{source_name} has its rows only from {self.first_raw_day} on, but {required_range} are needed."
                f" Earlier days are counts in {self.summary}."
            )

    def require_seen(self, source_name: str, seen_at: datetime) -> None:
        """Raise `ExpiredDays` unless all summarized rows were ingested before `seen_at`."""
        if utc.to_datetime(seen_at) <= self.last_arrival:
            raise ExpiredDays(
                f"{source_name} cannot show what had arrived by {seen_at}, because {self.summary} adds up"
                f" rows that came until {self.last_arrival}. Serve runs before the upkeep."
            )

    def visits(
        self,
        spark: SparkSession,
        service: str,
        with_ingested_at: bool,
        conditions: Sequence[str] = (),
    ) -> DataFrame:
        """Return a synthetic event at midnight for each expired day of each user and source."""
        expired_df = self._rows(spark, conditions).where(
            F.col("day") < self.first_raw_day
        )
        ingestion_cols = (
            [utc.timestamp_lit(self.last_arrival).alias("ingested_at")]
            if with_ingested_at
            else []
        )
        return expired_df.where(F.col("service") == service).select(
            "service",
            "user_id",
            utc.day_start("day").alias("time"),
            "day",
            "source",
            *ingestion_cols,
        )

    def counts(
        self, spark: SparkSession, service: str, conditions: Sequence[str] = ()
    ) -> DataFrame:
        """Return the summary rows for a service, or raise if the summary's expiry differs."""
        # The summary's expiry is updated before its rows are written, so loading the table before
        # checking the expiry cannot miss a concurrent update.
        summary_df = self._rows(spark, conditions)
        if Expiry.of_table(spark, self.summary) != self:
            raise ExpiredDays(
                f"An upkeep of {self.summary} is unfinished. Finish it first."
            )
        return summary_df.where(F.col("service") == service)

    def is_counted(self) -> Column:
        """Return a predicate for raw rows that are already summarized and pending deletion."""
        ingested_by_cutoff = F.col("ingested_at") <= utc.timestamp_lit(
            self.last_arrival
        )
        return F.coalesce(
            (F.col("day") < self.first_raw_day) & ingested_by_cutoff, F.lit(False)
        )

    def _rows(self, spark: SparkSession, conditions: Sequence[str]) -> DataFrame:
        """Filter the summary by `conditions`, or raise if it lacks the required columns."""
        summary_df = spark.table(self.summary)
        for condition in conditions:
            try:
                summary_df = summary_df.where(condition)
            except AnalysisException as error:
                raise ExpiredDays(
                    f"{self.summary} cannot tell which expired rows meet {condition!r}."
                    f" It has only the columns {', '.join(summary_df.columns)}."
                ) from error
        return summary_df


def require_unexpired_sources(
    df: DataFrame, source_name: str, since: date | None
) -> None:
    """Raise `ExpiredDays` if `df` reads from a table with expired days from `since` on.

    The check uses current table properties, so it also covers views created before the expiry.
    Data that was checkpointed or copied elsewhere has lost its lineage and cannot be checked.
    """
    spark = df.sparkSession
    plan = df._jdf.queryExecution().analyzed().toString()
    for table_name in dict.fromkeys(CATALOG_NAME_PATTERN.findall(plan)):
        if spark.catalog.tableExists(table_name) and (
            expiry := Expiry.of_table(spark, table_name)
        ):
            expiry.require_raw(
                f"The {source_name} is made from {table_name}, which", since
            )
