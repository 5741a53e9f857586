"""User lifecycle metrics: activation, adoption, state transitions, growth and stickiness.

A *scope* is a service or the whole app. Rows with a null user or time are ignored.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import events, utc
from tidewatch.functions.numeric import sum_if
from tidewatch.operators import audience, filters
from tidewatch.operators.joins import find_heavy_users, skew_join_users
from tidewatch.operators.quantiles import exact_quantiles
from tidewatch.workspace import materialize

ROLLING_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 28}

NEW = "new"
INACTIVE = "inactive"
STATES = ("feed_only", "msg_only", "both", INACTIVE)

# Adoption lags span weeks and are in microseconds, so 28 bits gives buckets of about four minutes.
LAG_BUCKET_BITS = 28


def rolling_active_users(activity: DataFrame) -> DataFrame:
    """Return exact `dau, wau, mau` and `stickiness` for each scope and day with activity.

    Each user is counted at their first visit in a window, meaning any previous visit falls
    outside it. The rolling distinct counts therefore reduce to sums over a small table of visits
    by day and gap since the previous visit.
    """
    age, gap_days = F.col("age"), F.col("pause")

    def count_active_users(days: int) -> Column:
        return sum_if(
            (age < days) & (gap_days.isNull() | (age + gap_days >= days)), "users"
        )

    return (
        _count_users_by_visit_gap(activity)
        .withColumn(
            "age",
            F.explode(
                F.sequence(F.lit(0), F.lit(max(ROLLING_WINDOW_DAYS.values()) - 1))
            ),
        )
        .groupBy("scope", F.date_add("day", age).alias("day"))
        .agg(
            *(
                count_active_users(days).alias(name)
                for name, days in ROLLING_WINDOW_DAYS.items()
            )
        )
        .where(F.col("dau") > 0)
        .withColumn("stickiness", F.col("dau") / F.col("mau"))
    )


def usage_frequency(actions: DataFrame, end: date, days: int = 28) -> DataFrame:
    """Return a histogram of `users` by `active_days` per scope, over the `days` before `end`.

    `share_at_least` is the fraction of the scope's users active on at least that many days.
    """
    recent_actions = filters.filter_non_null_user_and_time(
        filters.filter_time_range(actions, utc.days_before(end, days), end)
    )
    histogram = (
        audience.daily_usage(recent_actions)
        .groupBy("user_id")
        .agg(
            *(
                F.count_if(is_active).cast("int").alias(scope)
                for scope, is_active in _scope_conditions().items()
            )
        )
        .unpivot("user_id", None, "scope", "active_days")
        .where(F.col("active_days") > 0)
        .groupBy("scope", "active_days")
        .agg(F.count("*").alias("users"))
    )
    scope_window = Window.partitionBy("scope")
    cumulative_users = F.sum("users").over(scope_window.orderBy(F.desc("active_days")))
    return histogram.withColumn(
        "share_at_least", cumulative_users / F.sum("users").over(scope_window)
    )


def weekly_growth(actions: DataFrame, end: date) -> DataFrame:
    """Count active, new, retained, returned and churned (`gone`) users per week before `end`."""
    weekly_actions = filters.filter_before(actions, end).withColumn(
        "day", utc.week_start("day")
    )
    is_current_week = F.col("lag") == 0
    gap_days = F.col("pause")
    retained = sum_if(is_current_week & (gap_days == 7), "users")
    return (
        _count_users_by_visit_gap(weekly_actions)
        .withColumn("lag", F.explode(F.lit([0, 7])))
        .groupBy("scope", F.date_add("day", "lag").alias("week"))
        .agg(
            sum_if(is_current_week, "users").alias("active"),
            sum_if(is_current_week & gap_days.isNull(), "users").alias("new_users"),
            retained.alias("retained"),
            sum_if(is_current_week & (gap_days > 7), "users").alias("returned"),
            (sum_if(~is_current_week, "users") - retained).alias("gone"),
        )
        .where(F.col("week") < end)
    )


def count_state_transitions(actions: DataFrame, end: date) -> DataFrame:
    """Count `users` per usage state transition on each day before `end`.

    A user's first transition is from `new`. Inactive-to-inactive transitions are omitted, so the
    cost scales with active user-days rather than with users times days.
    """
    feed_only, msg_only, both, _ = STATES
    state = (
        F.when(F.col("msg_rows") == 0, feed_only)
        .when(F.col("feed_rows") == 0, msg_only)
        .otherwise(both)
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    day, next_day = F.col("day"), F.date_add("day", 1)
    gap_days = F.datediff(day, F.lag(day).over(user_window))
    previous_state = (
        F.when(gap_days.isNull(), NEW)
        .when(gap_days == 1, F.lag(state).over(user_window))
        .otherwise(INACTIVE)
    )
    exit_state = F.when(~F.lead(day).over(user_window).eqNullSafe(next_day), INACTIVE)
    transitions = F.stack(
        F.lit(2), day, "came_from", "state", next_day, "state", "left_for"
    )
    return (
        audience.daily_usage(
            filters.filter_non_null_user_and_time(filters.filter_before(actions, end))
        )
        .withColumns(
            {"state": state, "came_from": previous_state, "left_for": exit_state}
        )
        .select(transitions.alias("day", "from_state", "to_state"))
        .where(F.col("to_state").isNotNull() & (day < end))
        .groupBy("day", "from_state", "to_state")
        .agg(F.count("*").alias("users"))
    )


def cross_service_adoption(actions: DataFrame) -> DataFrame:
    """Return second-service adoption counts and median lag, by cohort week and entry service."""
    first_feed_time = _first_time(events.is_feed())
    first_msg_time = _first_time(events.is_messenger())
    entry_service = F.when(first_feed_time == F.min("time"), events.FEED).otherwise(
        events.MESSENGER
    )
    users = materialize(
        filters.filter_non_null_user_and_time(actions)
        .groupBy("user_id")
        .agg(
            utc.week_start(utc.day(F.min("time"))).alias("cohort_week"),
            entry_service.alias("entry_service"),
            F.abs(utc.micros_between(first_feed_time, first_msg_time)).alias("lag"),
        )
        .drop("user_id")
    )
    cohort_keys = ["cohort_week", "entry_service"]
    counts = users.groupBy(cohort_keys).agg(
        F.count("*").alias("users"),
        F.count("lag").alias("adopters"),
        F.count_if(F.col("lag") <= utc.to_micros(utc.DAY)).alias("within_day"),
        F.count_if(F.col("lag") <= utc.to_micros(utc.WEEK)).alias("within_week"),
    )
    medians = exact_quantiles(
        users, cohort_keys, "lag", {"median": 0.5}, LAG_BUCKET_BITS
    ).select(
        *cohort_keys,
        (F.col("median") / utc.to_micros(utc.HOUR)).alias("median_lag_hours"),
    )
    return counts.join(medians, cohort_keys, "left")


def activation_funnel(
    actions: DataFrame, conversion_window: timedelta = utc.WEEK
) -> DataFrame:
    """Count the users who `viewed`, then `liked`, then `messaged`, by day of first view.

    Each step must occur strictly after the previous one and at most `conversion_window` after the
    first view.
    """
    valid_actions = filters.filter_non_null_user_and_time(actions)
    per_user = materialize(
        valid_actions.groupBy("user_id").agg(
            _first_time(events.is_view()).alias("entered"),
            F.count_if(events.is_like() | events.is_messenger()).alias("step_rows"),
        )
    )
    heavy_user_ids = find_heavy_users(per_user, "step_rows")

    def filter_converted_users(users: DataFrame, step_condition: Column) -> DataFrame:
        """Keep `users` who complete the step in time, setting `reached` to its first occurrence."""
        time = F.col("time")
        return (
            skew_join_users(
                valid_actions.where(step_condition).select("user_id", time),
                users,
                heavy_user_ids,
            )
            .where(
                (time > F.col("reached"))
                & (time <= utc.shift("entered", conversion_window))
            )
            .groupBy("user_id", "entered")
            .agg(F.min(time).alias("reached"))
        )

    viewers = per_user.dropna().select(
        "user_id", "entered", F.col("entered").alias("reached")
    )
    likers = materialize(filter_converted_users(viewers, events.is_like()))
    senders = filter_converted_users(likers, events.is_messenger())

    users_by_step = {"viewed": viewers, "liked": likers, "messaged": senders}
    viewed, liked, messaged = (
        users.select(utc.day("entered").alias("entry_day"), F.lit(name).alias("step"))
        for name, users in users_by_step.items()
    )
    return (
        viewed.union(liked)
        .union(messaged)
        .groupBy("entry_day")
        .agg(*(F.count_if(F.col("step") == name).alias(name) for name in users_by_step))
    )


def _first_time(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("time")))


def _scope_conditions() -> dict[str, Column]:
    """Map each scope to the predicate that selects its rows in `audience.daily_usage`."""
    return {
        events.FEED: F.col("feed_rows") > 0,
        events.MESSENGER: F.col("msg_rows") > 0,
        events.APP: F.lit(True),
    }


def _count_users_by_visit_gap(activity: DataFrame) -> DataFrame:
    """Count `users` by scope, day and `pause` (days since the previous visit, null if none)."""
    user_window = Window.partitionBy("user_id").orderBy("day")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    visits = [
        F.struct(
            F.lit(scope).alias("scope"),
            is_active.alias("used"),
            F.datediff(
                "day", F.max(F.when(is_active, F.col("day"))).over(preceding_window)
            ).alias("pause"),
        )
        for scope, is_active in _scope_conditions().items()
    ]
    return (
        audience.daily_usage(filters.filter_non_null_user_and_day(activity))
        .withColumn("visits", F.array(*visits))
        .select("day", F.inline("visits"))
        .where("used")
        .groupBy("scope", "day", "pause")
        .agg(F.count("*").alias("users"))
    )
