"""Project the daily audience with a Markov chain over user lifecycle states."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.numeric import sum_if
from tidewatch.operators import lifecycle
from tidewatch.operators.lifecycle import NEW, STATES


def project_audience(
    actions: DataFrame, start: date, days: int = 28, acquisition_days: int = 7
) -> DataFrame:
    """Return the expected `users` per `state` and day for `days` days from `start`.

    Transition probabilities are estimated from the data before `start`. New users join at the
    average rate of the last `acquisition_days` days. A state with no observed exits is absorbing.
    """
    model = _fit_markov_chain(
        lifecycle.count_state_transitions(actions, start), start, acquisition_days
    )

    def advance_one_day(users: Column, _: Column) -> Column:
        def next_state_count(probabilities: Column, new_users: Column) -> Column:
            inflows = F.zip_with(
                users, probabilities, lambda count, probability: count * probability
            )
            return F.aggregate(inflows, new_users, lambda acc, x: acc + x)

        return F.zip_with("shares", "intake", next_state_count)

    users = F.aggregate(F.sequence(F.lit(0), "ahead"), "users", advance_one_day)
    return model.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    ).select(
        F.date_add(F.lit(start), "ahead").alias("day"),
        F.explode(F.map_from_arrays(F.lit(list(STATES)), users)).alias(
            "state", "users"
        ),
    )


def _fit_markov_chain(
    transitions: DataFrame, start: date, acquisition_days: int
) -> DataFrame:
    """Return one row with `users` and `intake` per state, and the transition matrix `shares`.

    The matrix is indexed by target state, then source state. `transitions` omits users who stay
    inactive, so self-transitions are inferred rather than counted: a user who enters a state
    remains in it on every following day until they transition out.
    """
    from_state = F.col("from_state")
    to_state = F.col("to_state")
    users = F.col("users")
    days_left = F.datediff(F.lit(start), "day") - 1

    def net_inflow(state: str, weight: Column) -> Column:
        return sum_if(to_state == state, weight) - sum_if(from_state == state, weight)

    def transition_probability(source: str, target: str) -> Column:
        user_days = net_inflow(source, users * days_left)
        if source == target:
            exits = sum_if((from_state == source) & (to_state != source), users)
            return 1 - F.coalesce(F.try_divide(exits, user_days), F.lit(0.0))
        transition_count = sum_if((from_state == source) & (to_state == target), users)
        return F.coalesce(F.try_divide(transition_count, user_days), F.lit(0.0))

    def acquisition_rate(state: str) -> Column:
        is_recent_acquisition = (
            (from_state == NEW) & (to_state == state) & (days_left < acquisition_days)
        )
        return sum_if(is_recent_acquisition, users) / acquisition_days

    return transitions.agg(
        F.array(*(net_inflow(state, users).cast("double") for state in STATES)).alias(
            "users"
        ),
        F.array(*map(acquisition_rate, STATES)).alias("intake"),
        F.array(
            *(F.array(*(transition_probability(s, t) for s in STATES)) for t in STATES)
        ).alias("shares"),
    )
