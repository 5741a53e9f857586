"""Test the date and time, rounding and formatting functions."""

from datetime import date, datetime, timedelta, timezone

import numpy as np
from pyspark.sql import functions as F

from tests.support import at, rows
from tidewatch.functions import numeric, text, utc


def evaluate(spark, *expressions):
    return rows(
        spark.range(1).select([e.alias(f"c{i}") for i, e in enumerate(expressions)])
    )[0]


def test_date_functions_use_utc_regardless_of_session_timezone(spark):
    # In the session time zone this is still Saturday, and a DST transition follows within a day.
    time = utc.timestamp_lit(at("03-09 00:14:59.999999"))
    assert evaluate(
        spark,
        utc.day(time),
        utc.floor(time, utc.QUARTER_HOUR),
        utc.period_of_day(time, utc.HOUR),
        utc.shift(time, utc.DAY),
        utc.day_start(utc.week_start(utc.day(time))),
        utc.format_timestamp(time, "dd-MM HH:mm"),
    ) == (
        date(2025, 3, 9),
        at("03-09"),
        0,
        at("03-10 00:14:59.999999"),
        at("03-03"),
        "09-03 00:14",
    )


def test_pre_epoch_timestamps_round_down(spark):
    time = utc.timestamp_lit(utc.EPOCH - datetime.resolution)
    actual = evaluate(spark, utc.day(time), utc.period_of_day(time, utc.HOUR))
    assert actual == (date(1969, 12, 31), 23)


def test_run_times_are_normalized_to_utc():
    tokyo_morning = datetime(2025, 4, 14, 8, 50, tzinfo=timezone(timedelta(hours=9)))
    assert utc.days_before(tokyo_morning, 1) == date(2025, 4, 12)
    assert utc.period_start(tokyo_morning, utc.QUARTER_HOUR) == at("04-13 23:45")
    assert utc.to_datetime(datetime(2025, 4, 14, 11)) == at("04-14 11:00")


def test_time_grid_excludes_incomplete_period():
    grid = utc.TimeGrid(date(2025, 4, 14), at("04-14 01:14"), utc.QUARTER_HOUR)
    assert (grid.size, grid.stop) == (4, at("04-14 01:00"))


def test_rounding_and_formatting_match_numpy_and_python(spark):
    ratio = F.col("id") % 200 / (F.floor(F.col("id") / 200) + 1)
    formatted_df = spark.range(40_000).select(
        ratio,
        numeric.round_half_even(ratio, 2),
        text.number(ratio, "0.00"),
        text.format_percent(ratio),
    )
    for value, *actual in rows(formatted_df):
        assert actual == [np.round(value, 2), f"{value:.2f}", f"{value:.0%}"]


def test_templates_format_nulls_and_large_numbers(spark):
    null_col = F.lit(None).cast("double")
    formatted_col = text.format_template(
        "{{{a}}} {b} {c} 100%",
        a=text.number(null_col),
        b=text.format_percent(null_col),
        c=text.number(F.lit(1.25e12)),
    )
    assert evaluate(spark, formatted_col) == ("{n/a} n/a 1250000000000 100%",)
    assert evaluate(spark, text.format_thousands(F.lit(1_250_400))) == ("1,250K",)
