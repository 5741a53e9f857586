"""Score accounts as scripted or shared, so that reports and alerts can exclude them.

Scripts act faster or more regularly than people. Shared accounts are active for more hours per day.
Each signal is compared with a high quantile over all accounts, so no threshold is tuned by hand.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import utc
from tidewatch.functions.numeric import sum_columns, zero_if_null
from tidewatch.operators import filters, intraday
from tidewatch.operators.joins import broadcast_if_small
from tidewatch.workspace import materialize

SIGNALS = ("peak_events", "steadiness", "hours_per_day")
BASELINE_QUANTILE = 0.95
# A signal at this multiple of its baseline scores 0.5, which flags the account.
SUSPICIOUS_MULTIPLE = 3
# With fewer inter-event intervals than this, regular timing may be due to chance.
MIN_INTERVALS = 20
# Timestamps may have one-second resolution, so a smaller deviation is indistinguishable from zero.
CLOCK_JITTER = timedelta(seconds=0.3)
# Deduplicate an account's rows within each tick, so redelivered rows do not look scripted.
TICK = timedelta(seconds=0.1)


def score_accounts(actions: DataFrame) -> DataFrame:
    """Return each account's signals, `scripted_score`, `shared_score` and `verdict`.

    `peak_events` is the event count in the account's busiest quarter hour, `hours_per_day` is its
    active clock hours per active day, and `steadiness` is the mean of its inter-event intervals
    divided by their standard deviation. Scores range from 0 to 1. The verdict is `shared` or
    `scripted` if that score is at least 0.5, with `shared` taking precedence, and otherwise
    `ordinary`.
    """
    accounts = materialize(_compute_signals(actions))
    baselines = accounts.agg(
        *(F.percentile_approx(name, BASELINE_QUANTILE).alias(name) for name in SIGNALS)
    ).first()

    def score_signal(signal: str) -> Column:
        odds = F.try_divide(signal, F.lit(baselines[signal]) * SUSPICIOUS_MULTIPLE) ** 4
        return zero_if_null(odds / (1 + odds))

    verdict = (
        F.when(F.col("shared_score") >= 0.5, "shared")
        .when(F.col("scripted_score") >= 0.5, "scripted")
        .otherwise("ordinary")
    )
    return accounts.withColumns(
        {
            "scripted_score": F.greatest(
                score_signal("peak_events"), score_signal("steadiness")
            ),
            "shared_score": score_signal("hours_per_day"),
        }
    ).withColumn("verdict", verdict)


def drop_automated_accounts(actions: DataFrame, scores: DataFrame) -> DataFrame:
    """Drop the rows of accounts flagged by `score_accounts`."""
    flagged = scores.where(F.col("verdict") != "ordinary").select("user_id")
    return actions.join(broadcast_if_small(flagged), "user_id", "left_anti").select(
        actions.columns
    )


def _compute_signals(actions: DataFrame) -> DataFrame:
    # A quarter hour has 9,000 ticks, which bounds the array size even for very active accounts.
    ticks = F.sort_array(
        F.collect_set(F.floor(F.unix_micros("time") / utc.to_micros(TICK)))
    )
    num_intervals = F.size("ticks") - 1
    intervals = F.zip_with(
        F.slice("ticks", 1, num_intervals),
        F.slice("ticks", 2, num_intervals),
        lambda a, b: b - a,
    )
    sums = sum_columns("events", "pauses", "paused", "squares")
    mean = F.try_divide("paused", "pauses")
    stddev = F.sqrt(F.greatest(F.try_divide("squares", "pauses") - mean**2, F.lit(0.0)))
    steadiness = F.when(
        F.col("pauses") >= MIN_INTERVALS, mean / (stddev + CLOCK_JITTER / TICK)
    )
    return (
        filters.filter_non_null_user_and_time(actions)
        .groupBy("user_id", intraday.quarter_hour_start())
        .agg(ticks.alias("ticks"))
        .withColumns(
            {
                "events": F.size("ticks"),
                "pauses": num_intervals,
                "paused": F.array_max("ticks") - F.array_min("ticks"),
                "squares": F.aggregate(
                    intervals, F.lit(0.0), lambda acc, x: acc + x * x
                ),
            }
        )
        .groupBy("user_id")
        .agg(
            *sums,
            F.max("events").alias("peak_events"),
            F.size(F.collect_set(utc.day("ts"))).alias("active_days"),
            F.size(F.collect_set(utc.period_number("ts", utc.HOUR))).alias(
                "active_hours"
            ),
        )
        .withColumns(
            {
                "steadiness": steadiness,
                "hours_per_day": F.try_divide("active_hours", "active_days"),
            }
        )
        .select("user_id", "events", "active_days", *SIGNALS)
    )
