"""UTC date and time arithmetic that is independent of the system and session time zones.

Spark's `to_date`, `date_trunc` and interval addition all use the session time zone. These helpers
use epoch offsets instead, so results are the same in any session.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_datetime(value: date | datetime) -> datetime:
    """Convert `value` to a UTC datetime. Dates map to midnight; naive datetimes are assumed UTC."""
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def period_start(value: date | datetime, width: timedelta) -> datetime:
    """Return the start of the period of length `width` that contains `value`."""
    return to_datetime(value) - (to_datetime(value) - EPOCH) % width


def days_before(as_of: date | datetime, days: int) -> date:
    """Return the UTC date `days` days before `as_of`."""
    return to_datetime(as_of).date() - days * DAY


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int) -> datetime:
    """Convert microseconds since the epoch to a UTC datetime."""
    return EPOCH + timedelta(microseconds=epoch_micros)


def timestamp_lit(value: date | datetime) -> Column:
    """Return a timestamp literal for `value`."""
    return F.lit(to_datetime(value))


def period_number(time: Column | str, width: timedelta) -> Column:
    """Return the number of whole periods of length `width` between the epoch and `time`."""
    return F.floor(F.unix_seconds(time) / (width // SECOND))


def period_from_number(number: Column | str, width: timedelta) -> Column:
    """Convert a `period_number` back to the start timestamp of its period of length `width`."""
    number = F.col(number) if isinstance(number, str) else number
    return F.timestamp_seconds(number * (width // SECOND))


def floor(time: Column | str, width: timedelta) -> Column:
    """Truncate `time` to the start of its period of length `width`."""
    return period_from_number(period_number(time, width), width)


def shift(time: Column | str, duration: timedelta) -> Column:
    """Add exactly `duration` to `time`."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`; negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def day(time: Column | str) -> Column:
    """Return the UTC date of `time`."""
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def day_start(calendar_day: Column | str) -> Column:
    """Return the timestamp of midnight UTC on a date."""
    return F.timestamp_seconds(F.unix_date(calendar_day).cast("long") * (DAY // SECOND))


def hour_start(calendar_day: Column | str, hour: Column) -> Column:
    """Return the start timestamp of `hour` on a UTC date."""
    return period_from_number(period_number(day_start(calendar_day), HOUR) + hour, HOUR)


def week_start(calendar_day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.date_sub(calendar_day, F.weekday(calendar_day))


def month(calendar_day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(calendar_day, "month")


def period_of_day(time: Column | str, width: timedelta) -> Column:
    """Return the zero-based index of `time` within its UTC day, in periods of length `width`."""
    return F.pmod(period_number(time, width), F.lit(DAY // width)).cast("int")


def format_timestamp(time: Column | str, pattern: str) -> Column:
    """Format `time` in UTC. The Spark datetime `pattern` must not contain commas or quotes."""
    return F.to_csv(F.struct(time), {"timeZone": "UTC", "timestampFormat": pattern})


@dataclass(frozen=True)
class TimeGrid:
    """A contiguous range of complete periods of length `step`, from `start` up to `end`."""

    start: date | datetime
    end: date | datetime
    step: timedelta

    @property
    def size(self) -> int:
        """The number of periods."""
        return max(0, (to_datetime(self.end) - to_datetime(self.start)) // self.step)

    @property
    def stop(self) -> datetime:
        """The end of the last period."""
        return to_datetime(self.start) + self.size * self.step

    def position(self, time: Column | str) -> Column:
        """Return the zero-based index of the period that contains `time`."""
        return period_number(shift(time, EPOCH - to_datetime(self.start)), self.step)

    def time(self, position: Column) -> Column:
        """Return the start timestamp of the period at index `position`."""
        offset = position.cast("long") * to_micros(self.step)
        return F.timestamp_micros(offset + to_micros(to_datetime(self.start) - EPOCH))
