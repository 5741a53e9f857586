"""Cohort analysis: daily and weekly retention, survival curves and retention curve fitting.

Users are assigned to cohorts by their first activity, so the input must cover the full history.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import events, text, utc
from tidewatch.functions.numeric import round_half_even, sum_if
from tidewatch.operators import audience, filters
from tidewatch.operators.joins import find_heavy_users, skew_join_users
from tidewatch.workspace import materialize

FIRST_WEEK_DAYS = 7


def user_days(activity: DataFrame) -> DataFrame:
    """Return the distinct, complete `service, user_id, day` of `activity`."""
    return (
        filters.filter_non_null_user_and_day(activity)
        .select("service", "user_id", "day")
        .distinct()
    )


def with_cohort_age(active_days: DataFrame) -> DataFrame:
    """Add `cohort_day` and the `age` in days. Expects one row per service, user and day."""
    cohort_day = F.min("day").over(Window.partitionBy("service", "user_id"))
    return active_days.withColumn("cohort_day", cohort_day).withColumn(
        "age", F.datediff("day", "cohort_day")
    )


def period_events_with_cohort(
    actions: DataFrame, member_keys: Sequence[str], period: Column
) -> DataFrame:
    """Count `events` per member and `period`, and add the member's `cohort` and `channel`.

    `member_keys` lists the columns that identify a member. The cohort is their first period.
    """
    member_window = Window.partitionBy(*member_keys).orderBy("period")
    cohort, channel = (
        F.first(name).over(member_window) for name in ("period", "channel")
    )
    return (
        filters.filter_non_null_user_and_time(actions)
        .groupBy(*member_keys, period.alias("period"))
        .agg(events.first_touch_channel(), F.count("*").alias("events"))
        .withColumns({"cohort": cohort, "channel": channel})
    )


def cohort_retention(activity: DataFrame, ages: int = FIRST_WEEK_DAYS) -> DataFrame:
    """Count the `retained` users of each daily cohort on each of its first `ages` days.

    Ages with no active users are omitted. At age 0, `retained` is the cohort size.
    """
    return (
        with_cohort_age(user_days(activity))
        .where(F.col("age") < ages)
        .groupBy("service", "cohort_day", "age", "day")
        .agg(F.count("*").alias("retained"))
    )


def with_cohort_share(retention: DataFrame) -> DataFrame:
    """Add `share`, the retained fraction of the cohort, to the output of `cohort_retention`."""
    cohort_size = F.first("retained").over(
        Window.partitionBy("service", "cohort_day").orderBy("age")
    )
    return retention.withColumn("share", F.col("retained") / cohort_size)


def filter_cohort_actions(
    actions: DataFrame, cohort_days: Collection[date]
) -> DataFrame:
    """Filter to each user's actions in the services they first used on one of `cohort_days`."""
    valid_actions = filters.filter_non_null_user_and_time(actions)
    first_seen = materialize(audience.first_seen_dates(valid_actions))
    members = first_seen.where(
        F.col("feed_first").isin(*cohort_days) | F.col("msg_first").isin(*cohort_days)
    )
    cohort_day = F.when(events.is_feed(), F.col("feed_first")).otherwise(
        F.col("msg_first")
    )
    return (
        skew_join_users(valid_actions, members, find_heavy_users(first_seen, "rows"))
        .select(*actions.columns, cohort_day.alias("cohort_day"))
        .where(F.col("cohort_day").isin(*cohort_days))
    )


def comparison_cohort_dates(as_of: datetime) -> tuple[date, date]:
    """Return the date of the latest cohort with a full week of data, and the date a week earlier."""
    return utc.days_before(as_of, FIRST_WEEK_DAYS), utc.days_before(
        as_of, 2 * FIRST_WEEK_DAYS
    )


def week_over_week(retention: DataFrame, as_of: datetime) -> DataFrame:
    """Align the `cohort_retention` of the cohorts from one and two weeks ago on one date axis.

    Each non-empty cohort gets all seven ages, with `norm_retention` as a fraction of its size.
    """
    current_cohort, previous_cohort = comparison_cohort_dates(as_of)
    week_label = text.lookup(
        {current_cohort: "current", previous_cohort: "previous"}, "cohort_day"
    )
    curve = F.array(
        *(sum_if(F.col("age") == age, "retained") for age in range(FIRST_WEEK_DAYS))
    )
    curves = (
        retention.where(F.col("cohort_day").isin(current_cohort, previous_cohort))
        .groupBy("service", "cohort_day")
        .agg(curve.alias("curve"))
    )
    return curves.select("*", F.posexplode("curve").alias("age", "retained")).select(
        "service",
        week_label.alias("week"),
        "age",
        F.date_add("cohort_day", "age").alias("day"),
        F.date_format(F.date_add(F.lit(current_cohort), "age"), "dd-MM").alias(
            "short_date"
        ),
        "retained",
        round_half_even(F.col("retained") / F.col("curve")[0], 4).alias(
            "norm_retention"
        ),
    )


def weekly_retention_by_source(actions: DataFrame) -> DataFrame:
    """Return weekly retention and events per member for each weekly cohort and channel.

    `events_per_member` is cumulative over the weeks and indicates the value of an acquired user.
    """
    week_no = (F.datediff("period", "cohort") / 7).cast("int")
    cohort_weeks = (
        period_events_with_cohort(actions, ["user_id"], utc.week_start("day"))
        .groupBy(
            F.col("cohort").alias("cohort_week"), "channel", week_no.alias("week_no")
        )
        .agg(F.count("*").alias("retained"), F.sum("events").alias("events"))
    )
    cumulative_window = Window.partitionBy("cohort_week", "channel").orderBy("week_no")
    cohort_size = F.first("retained").over(cumulative_window)
    return cohort_weeks.select(
        "cohort_week",
        "channel",
        "week_no",
        cohort_size.alias("cohort_size"),
        "retained",
        (F.col("retained") / cohort_size).alias("retention"),
        (F.sum("events").over(cumulative_window) / cohort_size).alias(
            "events_per_member"
        ),
    )


def survival_curve(actions: DataFrame, end: date, idle_days: int = 7) -> DataFrame:
    """Return the Kaplan-Meier curve of user lifetimes per channel, using the days before `end`.

    A user who was inactive for the last `idle_days` days has churned. The rest are right-censored:
    they count as at risk for their observed lifetime, but not as churned.
    """
    users = (
        filters.filter_non_null_user_and_time(filters.filter_before(actions, end))
        .groupBy("user_id")
        .agg(
            events.first_touch_channel(),
            F.datediff(F.max("day"), F.min("day")).alias("lifetime"),
            (F.max("day") < utc.days_before(end, idle_days)).alias("gone"),
        )
    )
    lifetimes = users.groupBy("channel", "lifetime").agg(
        F.count_if("gone").alias("churned"),
        F.count_if(~F.col("gone")).alias("censored"),
    )
    channel_window = Window.partitionBy("channel")
    exit_count = F.col("churned") + F.col("censored")
    at_risk = F.sum(exit_count).over(channel_window.orderBy(F.desc("lifetime")))
    conditional_survival = 1 - F.col("churned") / F.col("at_risk")
    # All at-risk users can churn only at a channel's longest lifetime, so a zero factor is always last.
    cumulative_survival = F.exp(
        F.sum(F.log(conditional_survival)).over(channel_window.orderBy("lifetime"))
    )
    return lifetimes.select(
        "channel", "lifetime", at_risk.alias("at_risk"), "churned", "censored"
    ).withColumn(
        "survival", F.when(conditional_survival > 0, cumulative_survival).otherwise(0.0)
    )


def fit_retention_curve(actions: DataFrame, end: date, max_age: int = 28) -> DataFrame:
    """Fit `retention = day1 * age^-decay` per service and channel, and extrapolate to `day90`.

    Retention at each age is measured among users who reached that age before `end`. The fit is a
    log-log least squares regression over the ages with non-zero retention, and needs at least two.
    """
    activity_counts = (
        period_events_with_cohort(
            filters.filter_before(actions, end), ["service", "user_id"], F.col("day")
        )
        .select(
            "service",
            "channel",
            F.datediff("period", "cohort").alias("seen_at"),
            F.datediff(F.lit(end), "cohort").alias("observed"),
        )
        .where(F.col("seen_at") <= max_age)
        .groupBy("service", "channel", "seen_at", "observed")
        .agg(F.count("*").alias("members"))
    )
    age = F.col("age")
    is_cohort_day = F.col("seen_at") == 0
    retained_users = sum_if(F.col("seen_at") == age, "members")
    eligible_users = sum_if(is_cohort_day & (age < F.col("observed")), "members")
    retention_by_age = (
        activity_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(1), F.lit(max_age)))
        )
        .groupBy("service", "channel", "age")
        .agg(
            sum_if(is_cohort_day, "members").alias("users"),
            F.log(F.try_divide(retained_users, eligible_users)).alias("log_retention"),
        )
    )
    coefficients = retention_by_age.groupBy("service", "channel").agg(
        F.max("users").alias("users"),
        F.count("log_retention").cast("int").alias("ages"),
        F.exp(F.regr_intercept("log_retention", F.log(age))).alias("day1"),
        (-F.regr_slope("log_retention", F.log(age))).alias("decay"),
    )
    return coefficients.withColumn(
        "day90", F.col("day1") * F.pow(90.0, -F.col("decay"))
    )
