"""Rebuild the full reports of many past runs at once, each from the rows ingested before it ran.

Every metric is a count of *facts*, such as "this user is new to the feed on that day". A fact is
valid from `since`, the tick at which its first row arrived (see `schedule`), to `until`, when a
later arrival invalidates it (e.g. an older row shows that the user was not new). Aggregating facts
by validity interval gives a table whose size depends on the date range, and each run sums the
facts that were valid at its run time.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import events, text, utc
from tidewatch.functions.numeric import round_half_even, sum_if, sum_columns
from tidewatch.operators import (
    app_report,
    audience,
    feed_report,
    filters,
    periods,
    schedule,
    tasks,
)
from tidewatch.operators.cohorts import FIRST_WEEK_DAYS
from tidewatch.operators.sketches import THETA_BITS
from tidewatch.workspace import materialize

RUN_KEYS = ["job", "as_of"]
# A fact's `panel` is either a chart panel or `FIGURES_PANEL`, which holds the daily metrics.
FIGURES_PANEL = "figures"
FACT_KEYS = ["day", "panel", "series", "position"]
COUNT_SERIES = (
    *("feed_rows", "msg_rows", "views", "likes"),
    *("feed_dau", "msg_dau", "both_dau", "feed_new", "msg_new", "both_new"),
)


def earliest_run_time(runs: DataFrame) -> datetime:
    """Return the earliest `as_of` of `runs`."""
    return utc.from_micros(runs.agg(F.min(F.unix_micros("as_of"))).first()[0] or 0)


def point_in_time_counts(
    actions: DataFrame, runs: DataFrame, approx: bool = False
) -> DataFrame:
    """Return the fact count `n` per `FACT_KEYS` as of each run, for the day `back` days before it.

    With `approx`, daily and hourly active users are aggregated into one sketch per validity
    interval. Each run merges those sketches, which avoids shuffling individual hourly users.
    """
    first_run_time = earliest_run_time(runs)
    # Clamp ticks before the first run and days before its lookback; no run distinguishes them.
    clamped_columns = {
        "tick": F.greatest("tick", utc.timestamp_lit(first_run_time - utc.SECOND)),
        "day": F.greatest(
            "day", F.lit(utc.days_before(first_run_time, app_report.LOOKBACK_DAYS + 1))
        ),
    }
    # Reports run about once a day, so hourly ticks would only multiply each user's rows.
    ticks = schedule.run_ticks(runs.select("as_of").distinct(), utc.DAY)
    rows = schedule.with_tick(
        filters.filter_non_null_time(actions), ticks, utc.DAY
    ).withColumns(clamped_columns)
    recent_rows = rows.where(
        F.col("time") >= utc.timestamp_lit(periods.yesterday(first_run_time))
    )
    per_user = rows.groupBy(
        "service", "user_id", "source", "day", F.col("tick").alias("since")
    )
    interval_aggs, run_total = sum_columns("n"), F.sum("n")
    if approx:
        sketch = F.theta_sketch_agg("active", THETA_BITS).alias("sketch")
        interval_aggs = sum_if(F.isnull("active"), "n").alias("n"), sketch
        run_total += F.theta_sketch_estimate(F.theta_union_agg("sketch", THETA_BITS))

    def aggregate_facts(df: DataFrame) -> DataFrame:
        return df.groupBy(*FACT_KEYS, "since", "until").agg(*interval_aggs)

    with tasks.dividing(actions) as num_partitions:
        row_counts = (
            F.count("*").alias("rows"),
            events.count_views(),
            events.count_likes(),
        )
        arrivals = materialize(per_user.agg(*row_counts))
        hourly_counts = materialize(
            aggregate_facts(_hourly_user_facts(recent_rows, approx))
        )
    # Skew is bounded: even a heavy user has only one row here per service, source, day and tick.
    user_arrivals = arrivals.where(events.has_user()).repartition(
        num_partitions, "user_id"
    )
    fact_dfs = (
        _row_facts(arrivals),
        *_user_facts(user_arrivals),
        _acquisition_facts(user_arrivals),
    )
    # The fact types are disjoint. Aggregating before the union lets each one use all the cores.
    facts = reduce(DataFrame.union, map(aggregate_facts, fact_dfs), hourly_counts)

    days_back = F.explode(F.sequence(F.lit(1), F.lit(app_report.LOOKBACK_DAYS)))
    run_days = runs.withColumn("back", days_back).withColumn(
        "day", F.date_sub(utc.day("as_of"), "back")
    )
    as_of = F.col("as_of")
    is_valid = (F.col("since") < as_of) & (F.coalesce("until", as_of) >= as_of)
    return (
        run_days.join(facts, "day")
        .where(is_valid)
        .groupBy(*RUN_KEYS, "back", *FACT_KEYS)
        .agg(run_total.alias("n"))
    )


def feed_metrics_by_run(fact_counts: DataFrame) -> DataFrame:
    """Return each run's `date, dau, views, likes, ctr` for its days that have feed rows."""
    daily = (
        _daily_figures(fact_counts)
        .where(F.col("back") <= feed_report.REPORT_DAYS)
        .where("feed_rows > 0")
    )
    renamed = daily.withColumnsRenamed({"day": "date", "feed_dau": "dau"})
    return renamed.select(
        *RUN_KEYS, "back", "date", "dau", "views", "likes", events.ctr()
    )


def app_figures(fact_counts: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the app report's 30 `day, scope, metric, value` rows for each run."""
    comparison_days = runs.withColumn(
        "back", F.explode(F.lit(list(periods.COMPARISON_DAY_OFFSETS.values())))
    )
    app_user_counts = {
        f"app_{suffix}": F.col(f"feed_{suffix}")
        + F.col(f"msg_{suffix}")
        - F.col(f"both_{suffix}")
        for suffix in ("dau", "new")
    }
    daily = _daily_figures(
        fact_counts.unionByName(comparison_days, allowMissingColumns=True)
    ).withColumns(app_user_counts)
    metric_columns = [
        F.col(column).alias(name) for name, column, _ in app_report.REPORT_METRICS
    ]
    metric, scope = (F.split("figure", "/")[index] for index in (0, 1))
    return (
        audience.with_averages(daily.join(comparison_days, [*RUN_KEYS, "back"]))
        .unpivot([*RUN_KEYS, "back", "day"], metric_columns, "figure", "value")
        .select(
            *RUN_KEYS,
            "back",
            "day",
            scope.alias("scope"),
            metric.alias("metric"),
            "value",
        )
        .where((F.col("scope") != events.APP) | (F.col("back") == 1))
    )


def app_chart_series_by_run(fact_counts: DataFrame) -> DataFrame:
    """Return each run's chart points, matching `app_report.chart_series` for a single run."""
    days_back, panel = F.col("back"), F.col("panel")
    period = text.lookup(
        {days: name for name, days in periods.COMPARISON_DAY_OFFSETS.items()}, days_back
    )
    acquisition = (
        fact_counts.where(panel.startswith("acquisition") & period.isNotNull())
        .groupBy(*RUN_KEYS, "panel", "back", "day")
        .agg(
            *(
                sum_if(F.col("series") == source, "n").alias(source)
                for source in events.SOURCES
            )
        )
        .unpivot([*RUN_KEYS, "panel", "back", "day"], None, "series", "n")
        .select(*RUN_KEYS, "panel", "series", period, "n", utc.day_start("day"))
    )
    week_label = text.lookup(
        {FIRST_WEEK_DAYS: "current", 2 * FIRST_WEEK_DAYS: "previous"}, days_back
    )
    retention_curve = F.array(
        *(sum_if(F.col("position") == age, "n") for age in range(FIRST_WEEK_DAYS))
    )
    axis_label = F.date_format(
        F.date_add(utc.day("as_of"), F.col("age") - FIRST_WEEK_DAYS), "dd-MM"
    )
    retention_rate = round_half_even(F.col("n") / F.col("curve")[0], 4)
    retention = (
        fact_counts.where((panel == "retention") & week_label.isNotNull())
        .groupBy(
            *RUN_KEYS,
            "panel",
            "day",
            F.concat_ws("/", "series", week_label).alias("series"),
        )
        .agg(retention_curve.alias("curve"))
        .select("*", F.posexplode("curve").alias("age", "n"))
        .select(
            *RUN_KEYS,
            "panel",
            "series",
            axis_label,
            retention_rate,
            utc.day_start(F.date_add("day", "age")),
        )
    )
    hour = F.col("position")
    hourly = fact_counts.where((panel == "hourly") & (days_back == 1)).select(
        *RUN_KEYS,
        "panel",
        "series",
        hour.cast("string"),
        "n",
        utc.hour_start("day", hour),
    )
    points = acquisition.union(retention).union(hourly)
    return points.toDF(*RUN_KEYS, "panel", "series", "x", "y", "time")


def _daily_figures(fact_counts: DataFrame) -> DataFrame:
    is_daily_metric = F.col("panel") == FIGURES_PANEL
    counts = (
        sum_if(is_daily_metric & (F.col("series") == name), "n").alias(name)
        for name in COUNT_SERIES
    )
    daily = fact_counts.groupBy(*RUN_KEYS, "back").agg(*counts)
    return daily.withColumn("day", F.date_sub(utc.day("as_of"), "back"))


def _fact_struct(
    panel: Column | str, series: Column | str, **overrides: Column
) -> Column:
    """Build a struct for `n` facts; by default one, valid indefinitely from the row's `since`.

    Facts that can be approximated with a sketch carry their user ID in `active`.
    """
    defaults = {
        "position": 0,
        "since": F.col("since"),
        "until": F.lit(None).cast("timestamp"),
        "n": 1,
    }
    fields = (
        {"panel": panel, "series": series, "active": F.lit(None).cast("long")}
        | defaults
        | overrides
    )
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _explode_facts(df: DataFrame, *facts: Column) -> DataFrame:
    """Explode `facts` into rows, dropping those with an empty validity interval (the majority)."""
    is_ever_valid = F.coalesce(F.col("since") < F.col("until"), F.isnotnull("since"))
    return df.select("day", F.inline(F.array(*facts))).where(is_ever_valid)


def _earlier_day_arrival_tick(since: str, *partition_keys: str) -> Column:
    """Return the earliest arrival tick over all earlier days with the same `partition_keys`."""
    prior_days_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.min(since).over(prior_days_window)


def _row_facts(arrivals: DataFrame) -> DataFrame:
    row_count_fact = _fact_struct(
        FIGURES_PANEL, F.concat("service", F.lit("_rows")), n=F.col("rows")
    )
    return _explode_facts(
        arrivals,
        row_count_fact,
        *(
            _fact_struct(FIGURES_PANEL, name, n=F.col(name))
            for name in ("views", "likes")
        ),
    )


def _user_facts(arrivals: DataFrame) -> list[DataFrame]:
    """Return the daily active-user and new-user facts, and the first-week retention facts."""
    week_window = (
        Window.partitionBy("user_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(0, FIRST_WEEK_DAYS - 1)
    )
    first_ticks = (
        F.min(F.when(F.col("service") == service, F.col("since"))).alias(service)
        for service in events.SERVICES
    )
    in_both_services = F.isnotnull("feed") & F.isnotnull("msg")
    user_days = (
        arrivals.groupBy("user_id", "day")
        .agg(*first_ticks)
        .withColumns(
            {
                f"{name}_until": _earlier_day_arrival_tick(name, "user_id")
                for name in events.SERVICES
            }
        )
        .withColumn("both", F.when(in_both_services, F.greatest("feed", "msg")))
        .withColumn("both_until", F.least("feed_until", "msg_until"))
    )
    daily_facts, user_id = [], F.col("user_id")
    for scope in (*events.SERVICES, "both"):
        since = F.col(scope)
        until = F.col(f"{scope}_until")
        daily_facts.append(
            _fact_struct(FIGURES_PANEL, f"{scope}_dau", since=since, active=user_id)
        )
        daily_facts.append(
            _fact_struct(FIGURES_PANEL, f"{scope}_new", since=since, until=until)
        )

    visits = user_days.withColumn(
        "week", F.collect_list(F.struct("day", *events.SERVICES)).over(week_window)
    )
    retention_facts = []
    for service in events.SERVICES:
        cohort_tick = F.col(service)
        visit_tick = F.col(f"visit.{service}")
        since = F.when(
            cohort_tick.isNotNull() & visit_tick.isNotNull(),
            F.greatest(cohort_tick, visit_tick),
        )
        age = F.datediff("visit.day", "day")
        until = F.col(f"{service}_until")
        validity = {"since": since, "until": until}
        retention_facts.append(
            _fact_struct("retention", service, position=age, active=user_id, **validity)
        )
    return [
        _explode_facts(user_days, *daily_facts),
        _explode_facts(visits.withColumn("visit", F.explode("week")), *retention_facts),
    ]


def _acquisition_facts(arrivals: DataFrame) -> DataFrame:
    """Return new-user facts by source. Unrecognized sources only mark the day as having new users."""
    user_source_keys = "service", "user_id", "source"
    user_days = arrivals.groupBy(*user_source_keys, "day").agg(
        F.min("since").alias("since")
    )
    source = F.when(F.col("source").isin(*events.SOURCES), F.col("source"))
    acquisition_fact = _fact_struct(
        F.concat(F.lit("acquisition_"), "service"), source, until=F.col("until")
    )
    return _explode_facts(
        user_days.withColumn(
            "until", _earlier_day_arrival_tick("since", *user_source_keys)
        ),
        acquisition_fact,
    )


def _hourly_user_facts(df: DataFrame, approx: bool) -> DataFrame:
    """Return hourly active-user facts. `approx` skips deduplication, as sketches ignore duplicates."""
    keys = (
        "service",
        "os",
        "day",
        utc.period_of_day("time", utc.HOUR).alias("hour"),
        "user_id",
    )
    visits = df.where(events.has_user()).select(*keys, F.col("tick").alias("since"))
    if not approx:
        visits = visits.groupBy(visits.columns[:-1]).agg(F.min("since").alias("since"))
    series = F.concat_ws("/", "service", "os")
    return _explode_facts(
        visits,
        _fact_struct("hourly", series, position=F.col("hour"), active=F.col("user_id")),
    )
