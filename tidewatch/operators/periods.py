"""The reporting calendar: comparison dates and report deadlines."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.functions import text, utc

# The days compared in the app report, as the number of days before the run date.
COMPARISON_DAY_OFFSETS = {"yesterday": 1, "day_before": 2, "week_ago": 8}

REPORT_TIME = timedelta(hours=11)


def yesterday(as_of: date | datetime) -> date:
    """Return the last complete day, which is the reporting date of a run at `as_of`."""
    return utc.days_before(as_of, 1)


def comparison_dates(as_of: date | datetime) -> dict[str, date]:
    """Map each comparison period name to its date."""
    return {
        name: utc.days_before(as_of, offset)
        for name, offset in COMPARISON_DAY_OFFSETS.items()
    }


def earliest_comparison_date(as_of: date | datetime) -> date:
    """Return the earliest date included in a report."""
    return min(comparison_dates(as_of).values())


def period_label(day: Column | str, as_of: date | datetime) -> Column:
    """Return the comparison period name for `day`, or null if it is not a comparison date."""
    return text.lookup(
        {value: name for name, value in comparison_dates(as_of).items()}, day
    )


def report_deadline(day: Column | str, report_time: timedelta = REPORT_TIME) -> Column:
    """Return when the report for `day` is sent: at `report_time` on the following day."""
    return utc.shift(utc.day_start(F.date_add(day, 1)), report_time)
