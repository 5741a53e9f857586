"""Daily app report content: period-over-period metrics, message text and four chart panels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions import events, text, utc
from tidewatch.operators import audience, cohorts, filters, periods, sketches

# Days from the run date back to the earliest day in the report, which is last week's cohort.
LOOKBACK_DAYS = 2 * cohorts.FIRST_WEEK_DAYS

# Report metrics in display order, as (`metric/scope`, daily column, caption).
REPORT_METRICS = (
    ("dau/app", "app_dau", "Active users of the app"),
    ("new_users/app", "app_new", "Users new to a service"),
    ("activity/app", "activity", "Events in all"),
    ("dau/feed", "feed_dau", "Active users, feed"),
    ("dau/msg", "msg_dau", "Active users, messenger"),
    ("dau/both", "both_dau", "Active users, both services"),
    ("new_users/feed", "feed_new", "New users, feed"),
    ("new_users/msg", "msg_new", "New users, messenger"),
    ("new_users/both", "both_new", "New users, both services"),
    ("avg_activity/feed", "feed_avg", "Events per user, feed"),
    ("avg_activity/msg", "msg_avg", "Events per user, messenger"),
    ("avg_activity/both", "both_avg", "Events per user, whole app"),
)
REPORT_METRIC_NAMES = [name for name, _, _ in REPORT_METRICS]
PERIODS = ("yesterday", "day_ago", "week_ago")

LINE_TEMPLATES = {
    "title": "App report for {} (in brackets: a day and a week earlier)",
    **{name: f"{caption}: {{}}" for name, _, caption in REPORT_METRICS},
}


def recent_days(
    actions: DataFrame,
    as_of: datetime,
    user_days: DataFrame | None = None,
    rolled_up_to: datetime | None = None,
) -> DataFrame:
    """Return `service, user_id, source, day` of the complete days, with the old days as one.

    Days before the report's earliest only tell that a user is not new. Folding them keeps every
    later aggregation from growing with the length of the history.

    A summary `user_days` adds its old days. If it holds all arrivals up to `rolled_up_to`, only
    later arrivals of those days are read from `actions`; however stale it is, nothing is missed.
    """
    lookback_start = utc.days_before(as_of, LOOKBACK_DAYS)
    today = utc.days_before(as_of, 0)
    clamped_day = F.greatest("day", F.lit(lookback_start - utc.DAY))
    columns = ["service", "user_id", "source", clamped_day.alias("day")]
    past_actions = filters.filter_before(actions, today)
    if user_days is None:
        return past_actions.select(columns)
    if rolled_up_to is not None:
        not_rolled_up = F.isnull("ingested_at") | (
            F.col("ingested_at") > utc.timestamp_lit(rolled_up_to)
        )
        past_actions = past_actions.where(
            not_rolled_up | (F.col("time") >= utc.timestamp_lit(lookback_start))
        )
    return past_actions.select(columns).union(
        user_days.where(F.col("day") < lookback_start).select(columns)
    )


def aggregate_by_user(activity: DataFrame, as_of: datetime) -> DataFrame:
    """Deduplicate the output of `recent_days`, adding a `count` of each distinct row.

    The result is partitioned by user and excludes users with no activity in the lookback window.
    """
    last_day = F.max("day").over(Window.partitionBy("user_id"))
    is_recent = F.col("last_day") >= utc.days_before(as_of, LOOKBACK_DAYS)
    row_counts = activity.groupBy(activity.columns).count()
    return row_counts.withColumn("last_day", last_day).where(is_recent).drop("last_day")


def figures(
    activity: DataFrame,
    as_of: datetime,
    weight: str | None = None,
    approx: bool = False,
) -> DataFrame:
    """Return the twelve report metrics as `metric, scope, yesterday, day_ago, week_ago`.

    Missing counts default to 0, and an average with no users is null. App-scope metrics have no
    comparison values. See `audience.daily_usage` for `weight`. With `approx`, active user counts
    are estimated.
    """
    daily_audience = sketches.daily_audience if approx else audience.daily_audience
    period_dates = dict(zip(PERIODS, periods.comparison_dates(as_of).values()))
    daily_metrics = daily_audience(
        filters.filter_days(activity, period_dates.values()), weight
    ).unionByName(audience.new_users(activity), allowMissingColumns=True)
    metric_columns = [F.col(column).alias(name) for name, column, _ in REPORT_METRICS]
    metric_spine = activity.sparkSession.tvf.explode(F.lit(REPORT_METRIC_NAMES)).toDF(
        "figure"
    )

    def get_period_value(period: str) -> Column:
        value = F.max(F.when(F.col("day") == period_dates[period], F.col("value")))
        filled_value = F.coalesce(value, F.when(F.col("metric") != "avg_activity", 0.0))
        return (
            filled_value
            if period == "yesterday"
            else F.when(F.col("scope") != events.APP, filled_value)
        )

    name_parts = F.split("figure", "/")
    return (
        daily_metrics.unpivot("day", metric_columns, "figure", "value")
        .unionByName(metric_spine, allowMissingColumns=True)
        .withColumns({"metric": name_parts[0], "scope": name_parts[1]})
        .groupBy("metric", "scope")
        .agg(*(get_period_value(period).alias(period) for period in PERIODS))
    )


def format_report_lines(
    metrics: DataFrame,
    day: Column,
    templates: Mapping[str, str] = LINE_TEMPLATES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Format a day's `figures` as `line_no, figures, line`: a title, then one line per metric.

    `by` lists the key columns that identify each report when the input contains several.
    """
    number_format = F.when(F.col("metric") == "avg_activity", "0.0#").otherwise("0")
    formatted_values = {
        period: text.number(period, number_format) for period in PERIODS
    }
    display_value = (
        F.when(F.col("name") == "title", F.date_format(day, "dd-MM-yyyy"))
        .when(F.col("scope") == events.APP, formatted_values["yesterday"])
        .otherwise(
            text.format_template(
                "{yesterday} ({day_ago}, {week_ago})", **formatted_values
            )
        )
    )
    metric_name = F.concat_ws("/", "metric", "scope")
    title = F.when(metric_name == REPORT_METRIC_NAMES[0], "title")
    line_no = F.array_position(F.lit(["title", *REPORT_METRIC_NAMES]), F.col("name"))
    return metrics.withColumn(
        "name", F.explode(F.array_compact(F.array(title, metric_name)))
    ).select(
        *by,
        line_no.cast("int").alias("line_no"),
        display_value.alias("figures"),
        F.replace(text.lookup(templates, "name"), F.lit("{}"), display_value).alias(
            "line"
        ),
    )


def build_message(report_lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Concatenate each report's thirteen lines, in order, into one plain-text `message` row."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    return report_lines.groupBy(*by).agg(
        F.array_join(sorted_lines["line"], "\n").alias("message")
    )


def chart_series(
    activity: DataFrame, actions: DataFrame, as_of: datetime, approx: bool = False
) -> DataFrame:
    """Return `panel, series, x, y` for acquisition per service, retention and hourly users.

    `time` is the start of the day or hour that a point covers. Only the hourly panel reads the raw
    `actions`, and only for one day. With `approx`, retained and hourly user counts are estimated.
    """
    retention_fn = sketches.first_week_retention if approx else cohorts.cohort_retention
    hourly_users_fn = (
        sketches.hourly_active_by_os if approx else audience.hourly_active_by_os
    )
    yesterday_actions = filters.filter_non_null_user_and_time(
        filters.filter_days(actions, [periods.yesterday(as_of)])
    )
    return (
        _acquisition_panels(activity, as_of)
        .unionByName(_retention_panel(retention_fn(activity), as_of))
        .unionByName(_hourly_panel(hourly_users_fn(yesterday_actions)))
    )


def _acquisition_panels(activity: DataFrame, as_of: datetime) -> DataFrame:
    users_by_source = (
        audience.acquisition_by_source(activity, as_of)
        .where(F.col("period").isNotNull())
        .unpivot(
            ["service", "period", "start_date"], list(events.SOURCES), "source", "users"
        )
    )
    panel = F.concat(F.lit("acquisition_"), "service")
    return _select_chart_points(
        users_by_source,
        panel,
        F.col("source"),
        "period",
        "users",
        utc.day_start("start_date"),
    )


def _retention_panel(retention: DataFrame, as_of: datetime) -> DataFrame:
    curves = cohorts.week_over_week(retention, as_of)
    series = F.concat_ws("/", "service", "week")
    time = utc.day_start("day")
    return _select_chart_points(
        curves, F.lit("retention"), series, "short_date", "norm_retention", time
    )


def _hourly_panel(hourly_users: DataFrame) -> DataFrame:
    series = F.concat_ws("/", "service", "os")
    time = utc.hour_start("day", F.col("hour"))
    return _select_chart_points(
        hourly_users, F.lit("hourly"), series, "hour", "active_users", time
    )


def _select_chart_points(
    df: DataFrame, panel: Column, series: Column, x_col: str, y_col: str, time: Column
) -> DataFrame:
    return df.select(
        panel.alias("panel"),
        series.alias("series"),
        F.col(x_col).cast("string").alias("x"),
        F.col(y_col).cast("double").alias("y"),
        time.alias("time"),
    )
