"""DuckDB reference queries for the report plans, using their default arguments."""

from tidewatch.plans.alerting_sql import (
    ALERT_CHART_SERIES,
    ALERT_MESSAGE_EXPR,
    ALERTS_JOB,
    SENT_ALERTS_CTES,
    run_verdict_ctes,
)
from tidewatch.plans.retention_sql import RETENTION_WEEK_OVER_WEEK
from tidewatch.plans.shared_sql import (
    ACTIONS_CTES,
    FEED_METRIC_COLUMNS,
    LIKES_EXPR,
    VIEWS_EXPR,
)
from tidewatch.plans.usage_sql import (
    ACQUISITION_BY_SOURCE,
    HOURLY_ACTIVE_BY_OS,
    SERVICE_AVG_ACTIVITY,
    SERVICE_DAU,
    SERVICE_NEW_USERS,
)

FEED_DAILY_METRICS = f"""
WITH {ACTIONS_CTES}
SELECT day AS date, {FEED_METRIC_COLUMNS} FROM timed WHERE service = 'feed' GROUP BY day
"""

FEED_YESTERDAY = f"SELECT * FROM ({FEED_DAILY_METRICS}) WHERE date = DATE '2025-04-13'"

FEED_REPORT_TEXT = f"""
SELECT date,
       concat_ws(chr(10), '*News feed report for ' || date || '*', printf('DAU: `%d`', dau),
                 printf('Views: `%d`', views), printf('Likes: `%d`', likes),
                 'CTR: `' || coalesce(printf('%.2f', ctr), 'n/a') || '`') AS text
FROM ({FEED_DAILY_METRICS})
"""

FEED_REPORT_JOB = f"""
SELECT metrics.*, CASE date WHEN DATE '2025-04-13' THEN text END AS message
FROM ({FEED_DAILY_METRICS}) metrics JOIN ({FEED_REPORT_TEXT}) USING (date)
WHERE date BETWEEN DATE '2025-04-07' AND DATE '2025-04-13'
"""

FEED_CHART_SERIES = f"""
WITH points AS (
    SELECT unnest(['dau', 'likes_views', 'likes_views', 'ctr']) AS panel,
           unnest(['dau', 'views', 'likes', 'ctr']) AS series, date AS x,
           unnest([dau, views, likes, ctr]::DOUBLE[]) AS y
    FROM ({FEED_REPORT_JOB})
)
SELECT *, coalesce(printf(if(series = 'ctr', '%.4f', '%.0f'), y), 'n/a') AS label,
       max(y) OVER (PARTITION BY panel) * if(panel = 'likes_views', 1.2, 1.3) AS y_max
FROM points
"""

APP_REPORT_JOB = f"""
WITH days AS (SELECT unnest([1, 2, 8]) AS back),
cells AS (
    SELECT back, unnest([
        {{metric: 'dau', scope: 'app', value: coalesce(app_dau, 0)::DOUBLE}},
        ('new_users', 'app', coalesce(app_new, 0)), ('activity', 'app', coalesce(activity, 0)),
        ('dau', 'feed', coalesce(feed_dau, 0)), ('new_users', 'feed', coalesce(feed_new, 0)),
        ('dau', 'msg', coalesce(msg_dau, 0)), ('new_users', 'msg', coalesce(msg_new, 0)),
        ('dau', 'both', coalesce(both_dau, 0)), ('new_users', 'both', coalesce(both_new, 0)),
        ('avg_activity', 'feed', feed_avg), ('avg_activity', 'msg', msg_avg),
        ('avg_activity', 'both', both_avg)], recursive := true)
    FROM (SELECT back, DATE '2025-04-14' - back AS day FROM days)
    LEFT JOIN ({SERVICE_DAU}) USING (day)
    LEFT JOIN ({SERVICE_NEW_USERS}) USING (day)
    LEFT JOIN ({SERVICE_AVG_ACTIVITY}) USING (day)
)
SELECT metric, scope, max(value) FILTER (WHERE back = 1) AS yesterday,
       max(value) FILTER (WHERE back = 2 AND scope <> 'app') AS day_ago,
       max(value) FILTER (WHERE back = 8 AND scope <> 'app') AS week_ago
FROM cells GROUP BY metric, scope
"""

APP_REPORT_AFTER_UPKEEP = APP_REPORT_JOB

SEGMENT_REPORT_AFTER_UPKEEP = f"""
WITH feed_actions AS (FROM main.feed_actions WHERE source = 'ads'),
message_actions AS (FROM main.message_actions WHERE source = 'ads')
FROM ({APP_REPORT_JOB})
"""

APP_FIGURES = f"(SELECT metric, yesterday::BIGINT AS n FROM ({APP_REPORT_JOB}) WHERE scope = 'app')"
APP_ACTIVITY = f"SELECT n AS activity_sum FROM {APP_FIGURES} WHERE metric = 'activity'"
APP_DAU = f"SELECT n AS dau FROM {APP_FIGURES} WHERE metric = 'dau'"
APP_NEW_USERS = f"SELECT n AS new_users FROM {APP_FIGURES} WHERE metric = 'new_users'"

PERIOD_COMPARISON = f"""
SELECT metric, scope, yesterday AS current, day_ago, week_ago
FROM ({APP_REPORT_JOB}) WHERE scope <> 'app'
"""

APP_REPORT_TEXT = f"""
WITH shown AS (
    SELECT metric, scope, list_transform([yesterday, day_ago, week_ago], lambda x: coalesce(
        if(metric = 'avg_activity', x::VARCHAR, x::BIGINT::VARCHAR), 'n/a')) AS v
    FROM ({APP_REPORT_JOB})
),
wording(line_no, metric, scope, caption) AS (VALUES
    (2, 'dau', 'app', 'Active users of the app'), (3, 'new_users', 'app', 'Users new to a service'),
    (4, 'activity', 'app', 'Events in all'), (5, 'dau', 'feed', 'Active users, feed'),
    (6, 'dau', 'msg', 'Active users, messenger'), (7, 'dau', 'both', 'Active users, both services'),
    (8, 'new_users', 'feed', 'New users, feed'), (9, 'new_users', 'msg', 'New users, messenger'),
    (10, 'new_users', 'both', 'New users, both services'),
    (11, 'avg_activity', 'feed', 'Events per user, feed'),
    (12, 'avg_activity', 'msg', 'Events per user, messenger'),
    (13, 'avg_activity', 'both', 'Events per user, whole app')
)
SELECT line_no, if(scope = 'app', v[1], printf('%s (%s, %s)', v[1], v[2], v[3])) AS figures,
       caption || ': ' || figures AS line
FROM shown JOIN wording USING (metric, scope)
UNION ALL
SELECT 1, '13-04-2025', 'App report for 13-04-2025 (in brackets: a day and a week earlier)'
"""

APP_CHART_SERIES = f"""
SELECT 'acquisition_' || service AS panel, unnest(['ads', 'organic']) AS series, period AS x,
       unnest([ads, organic])::DOUBLE AS y
FROM ({ACQUISITION_BY_SOURCE}) WHERE period IS NOT NULL
UNION ALL
SELECT 'retention', service || '/' || week, short_date, norm_retention
FROM ({RETENTION_WEEK_OVER_WEEK})
UNION ALL
SELECT 'hourly', service || coalesce('/' || os, ''), hour::VARCHAR, active_users
FROM ({HOURLY_ACTIVE_BY_OS}) WHERE day = DATE '2025-04-13' AND active_users > 0
"""


def digests_query(ingestion_cutoff: str) -> str:
    """Build SQL for each report run's digest per channel, from rows ingested before the cutoff."""
    return f"""
WITH {ACTIONS_CTES},
runs AS (
    SELECT DISTINCT job, make_timestamp(epoch_us(as_of)) AS as_of
    FROM job_runs WHERE job IN ('feed_report', 'app_report')
),
seen AS (
    SELECT job, as_of, as_of::DATE - 1 AS report_day,
           {FEED_METRIC_COLUMNS}, count(time) AS activity
    FROM runs LEFT JOIN timed
        ON day = as_of::DATE - 1 AND ingested_at < {ingestion_cutoff}
       AND (job = 'app_report' OR service = 'feed')
    GROUP BY ALL
)
SELECT DISTINCT seen.job, as_of, coalesce(nullif(channel, ''), 'default') AS channel,
       report_day, dau, activity, if(seen.job = 'feed_report', 'markdown', 'plain') AS text_format,
       replace(if(seen.job = 'feed_report',
                  printf('*News feed report for %s*|DAU: `%d`|Views: `%d`|Likes: `%d`|CTR: `%s`',
                         report_day::VARCHAR, dau, views, likes,
                         coalesce(printf('%.2f', ctr), 'n/a')),
                  printf('App report for %s|Active users: %d|Events: %d',
                         report_day::VARCHAR, dau, activity)), '|', chr(10)) AS message
FROM seen LEFT JOIN destinations ON destinations.job = seen.job AND enabled
WHERE seen.job = 'app_report' OR activity > 0
"""


def scheduled_messages_query(ingestion_cutoff: str) -> str:
    """Build SQL for the digests and alerts of all runs, from rows ingested before the cutoff."""
    return f"""
SELECT job, as_of, channel, report_day::VARCHAR AS subject, message FROM ({digests_query(ingestion_cutoff)})
UNION ALL (WITH {run_verdict_ctes(ingestion_cutoff)}, {SENT_ALERTS_CTES} SELECT 'alerts', * FROM sent)
"""


SCHEDULED_REPORT_OUTBOX = digests_query("as_of")

# Ingestion cutoff for a run that is reprocessed at the end of the logs.
RECHECK_TIME_EXPR = "greatest(as_of, TIMESTAMP '2025-04-14 12:00:00')"

NOTIFIER_ORDERS = f"""
WITH live AS ({scheduled_messages_query("as_of")}),
corrected AS ({scheduled_messages_query(RECHECK_TIME_EXPR)})
SELECT 1 AS handover, 'post' AS action, * FROM live
UNION ALL
SELECT 2, CASE WHEN live.message IS NULL THEN 'post'
               WHEN corrected.message IS NULL THEN 'withdraw' ELSE 'edit' END,
       job, as_of, channel, subject, coalesce(corrected.message, live.message)
FROM live FULL JOIN corrected USING (job, as_of, channel, subject)
WHERE live.message IS DISTINCT FROM corrected.message
"""

AUDIENCE_AFTER_UPKEEP = f"""
SELECT day, coalesce(COLUMNS('_dau$'), 0), activity, feed_avg, msg_avg, both_avg,
       coalesce(COLUMNS('_new$|first_ever'), 0)
FROM ({SERVICE_AVG_ACTIVITY})
LEFT JOIN ({SERVICE_DAU}) USING (day) LEFT JOIN ({SERVICE_NEW_USERS}) USING (day)
"""

PUBLISHED_MESSAGES = f"""
WITH messages(job, subject, text_format, message) AS (
    SELECT 'feed_report', '2025-04-13', 'markdown', message
    FROM ({FEED_REPORT_JOB}) WHERE message IS NOT NULL
    UNION ALL
    SELECT 'app_report', '2025-04-13', 'plain', string_agg(line, chr(10) ORDER BY line_no)
    FROM ({APP_REPORT_TEXT})
    UNION ALL
    SELECT 'alerts', metric, 'markdown', {ALERT_MESSAGE_EXPR} FROM ({ALERTS_JOB}) WHERE alert
)
SELECT job, TIMESTAMP '2025-04-14 11:15:00' AS as_of, 'default' AS channel,
       subject, text_format, message
FROM messages
"""

PUBLISHED_CHARTS = f"""
SELECT 'feed_report' AS job, '2025-04-13' AS chart, panel, series, x::VARCHAR AS x, y
FROM ({FEED_CHART_SERIES}) WHERE EXISTS ({FEED_YESTERDAY})
UNION ALL
SELECT 'app_report', '2025-04-13', * FROM ({APP_CHART_SERIES})
UNION ALL
SELECT 'alerts', '20250414_111500_000000', panel, series, strftime(x, '%Y-%m-%d %H:%M'), y
FROM ({ALERT_CHART_SERIES})
"""

REPORT_RESTATEMENTS = f"""
WITH {ACTIONS_CTES},
vintages AS (
    SELECT service, day AS report_day, unnest(['reported', 'corrected']) AS vintage,
           unnest([day + INTERVAL 35 HOUR, 'infinity'::TIMESTAMP]) AS due
    FROM (SELECT DISTINCT service, day FROM known WHERE day < DATE '2025-04-14')
),
visible AS (
    SELECT service, report_day, vintage, user_id, min(day) AS first_day,
           count(*) FILTER (WHERE day = report_day) AS events
    FROM vintages JOIN known USING (service)
    WHERE ingested_at < due AND day <= report_day GROUP BY ALL
),
figures AS (
    SELECT service, report_day AS day, vintage, unnest(['dau', 'events', 'new_users']) AS metric,
           unnest([count(*) FILTER (WHERE events > 0), sum(events)::BIGINT,
                   count(*) FILTER (WHERE first_day = report_day)]) AS value
    FROM visible GROUP BY service, report_day, vintage
)
SELECT service, day, metric,
       coalesce(max(value) FILTER (WHERE vintage = 'reported'), 0) AS reported,
       max(value) FILTER (WHERE vintage = 'corrected') AS corrected,
       corrected - reported AS difference
FROM figures GROUP BY service, day, metric HAVING difference <> 0
"""


def run_figures_query(ingestion_cutoff: str) -> str:
    """Build SQL for each report run's metrics, from rows ingested before the cutoff."""
    return f"""
WITH {ACTIONS_CTES},
runs AS (SELECT DISTINCT job, make_timestamp(epoch_us(job_runs.as_of)) AS as_of FROM job_runs),
feed_days AS (
    SELECT job, as_of, day, {FEED_METRIC_COLUMNS}
    FROM runs JOIN timed
        ON ingested_at < {ingestion_cutoff} AND day BETWEEN as_of::DATE - 7 AND as_of::DATE - 1
    WHERE job = 'feed_report' AND service = 'feed' GROUP BY ALL
),
app_days AS (
    SELECT *, as_of::DATE - unnest([1, 2, 8]) AS shown FROM runs WHERE job = 'app_report'
),
firsts AS (SELECT service, user_id, day, min(ingested_at) AS arrived FROM known GROUP BY ALL),
visits AS (
    SELECT as_of, shown, service, user_id, count(*) AS n
    FROM app_days JOIN timed ON ingested_at < {ingestion_cutoff} AND day = shown GROUP BY ALL
),
visitors AS (
    SELECT as_of, shown, user_id, sum(n) AS n, count(*) AS services,
           sum(n) FILTER (WHERE service = 'feed') AS feed_n,
           sum(n) FILTER (WHERE service = 'msg') AS msg_n,
           list(service) FILTER (WHERE is_new) AS new_to
    FROM (SELECT *, NOT EXISTS (FROM firsts f WHERE f.service = v.service AND f.user_id = v.user_id
                                AND day < shown AND arrived < {ingestion_cutoff}) AS is_new FROM visits v)
    GROUP BY ALL
),
app_figures AS (
    SELECT job, as_of, shown, unnest(map_entries(MAP {{
        'feed dau': count(user_id) FILTER (WHERE feed_n > 0),
        'msg dau': count(user_id) FILTER (WHERE msg_n > 0),
        'both dau': count(user_id) FILTER (WHERE services = 2),
        'app dau': count(user_id),
        'feed new_users': count(user_id) FILTER (WHERE 'feed' IN new_to),
        'msg new_users': count(user_id) FILTER (WHERE 'msg' IN new_to),
        'both new_users': count(user_id) FILTER (WHERE len(new_to) = 2),
        'app new_users': count(user_id) FILTER (WHERE len(new_to) > 0),
        'feed avg_activity': sum(feed_n) / nullif(count(user_id) FILTER (WHERE feed_n > 0), 0),
        'msg avg_activity': sum(msg_n) / nullif(count(user_id) FILTER (WHERE msg_n > 0), 0),
        'both avg_activity': sum(n) / nullif(count(user_id), 0),
        'app activity': coalesce(sum(n), 0)
    }})) AS figure
    FROM app_days LEFT JOIN visitors USING (as_of, shown) GROUP BY job, as_of, shown
)
SELECT job, as_of, day, 'feed' AS scope, unnest(['dau', 'views', 'likes', 'ctr']) AS metric,
       unnest([dau, views, likes, ctr]) AS value
FROM feed_days
UNION ALL
SELECT job, as_of, shown, split_part(figure.key, ' ', 1) AS scope, split_part(figure.key, ' ', 2),
       round_even(figure.value * 100, 0) / 100
FROM app_figures WHERE scope <> 'app' OR shown = as_of::DATE - 1
"""


REPORT_ARCHIVE_JOB = run_figures_query("as_of")

# The `addressed` CTE has one row per report run and destination channel.
RUN_CHANNELS_CTES = """
runs AS (
    SELECT DISTINCT job, make_timestamp(epoch_us(job_runs.as_of)) AS as_of
    FROM job_runs WHERE job IN ('feed_report', 'app_report')
),
addressed AS (
    SELECT DISTINCT runs.*, coalesce(nullif(channel, ''), 'default') AS channel
    FROM runs LEFT JOIN destinations ON destinations.job = runs.job AND enabled
)"""


def run_chart_points_query(ingestion_cutoff: str) -> str:
    """Build SQL for chart points per report run and channel, from rows ingested before the cutoff."""
    return f"""
WITH {ACTIONS_CTES}, {RUN_CHANNELS_CTES},
seen AS (
    SELECT *, as_of::DATE - day AS back FROM runs JOIN timed ON ingested_at < {ingestion_cutoff}
    WHERE job = 'app_report' OR (service = 'feed' AND back BETWEEN 1 AND 7)
),
feed_days AS (
    SELECT job, as_of, day, {FEED_METRIC_COLUMNS} FROM seen WHERE job = 'feed_report'
    GROUP BY job, as_of, day QUALIFY max(day) OVER (PARTITION BY as_of) = as_of::DATE - 1
),
app AS (FROM seen WHERE job = 'app_report' AND user_id IS NOT NULL),
starts AS (SELECT job, as_of, service, source, user_id, min(day) AS day FROM app GROUP BY ALL),
returns AS (
    SELECT job, as_of, service, as_of::DATE - first_day AS back, day,
           count(*) / max(count(*)) OVER (PARTITION BY as_of, service, first_day) AS y
    FROM (SELECT *, min(day) OVER (PARTITION BY as_of, service, user_id) AS first_day
          FROM (SELECT DISTINCT job, as_of, service, user_id, day FROM app))
    WHERE back IN (7, 14) AND day < first_day + 7 GROUP BY job, as_of, service, first_day, day
),
points(job, as_of, service, chart, series, x, y) AS (
    SELECT job, as_of, 'feed', 'daily', unnest(['dau', 'views', 'likes', 'ctr']), day::TIMESTAMP,
           unnest([dau, views, likes, ctr]::DOUBLE[])
    FROM feed_days
    UNION ALL
    SELECT job, as_of, service, 'acquisition', source, day, count(*) FROM starts
    WHERE source IN ('ads', 'organic') AND as_of::DATE - day IN (1, 2, 8) GROUP BY ALL
    UNION ALL
    SELECT job, as_of, service, 'retention', if(back = 7, 'current', 'previous'), day,
           round_even(y * 10000, 0) / 10000
    FROM returns
    UNION ALL
    SELECT job, as_of, service, 'hourly', os, date_trunc('hour', time), count(DISTINCT user_id)
    FROM app WHERE back = 1 GROUP BY ALL
)
SELECT * FROM addressed JOIN points USING (job, as_of) WHERE y > 0
"""


REPORT_DELIVERY_JOB = run_chart_points_query("as_of")

REPORT_CHART_CORRECTIONS = f"""
WITH said AS (FROM ({run_figures_query("as_of")}) WHERE job = 'app_report' OR day = as_of::DATE - 1),
says AS (FROM ({run_figures_query(RECHECK_TIME_EXPR)}) WHERE job = 'app_report' OR day = as_of::DATE - 1),
orders AS (
    SELECT job, as_of, CASE WHEN count(said.job) = 0 THEN 'post'
                            WHEN bool_or(said.value IS DISTINCT FROM says.value) THEN 'edit'
                            ELSE 'redraw' END AS action
    FROM says LEFT JOIN said USING (job, as_of, day, scope, metric) GROUP BY job, as_of
),
heights AS (
    SELECT * RENAME (y AS was) FROM ({REPORT_DELIVERY_JOB})
    UNION ALL BY NAME
    SELECT * RENAME (y AS amended) FROM ({run_chart_points_query(RECHECK_TIME_EXPR)})
)
SELECT job, as_of, channel, action, service, chart, series, x,
       coalesce(max(was), 0) AS posted_y, coalesce(max(amended), 0) AS y
FROM heights JOIN orders USING (job, as_of) GROUP BY ALL HAVING posted_y <> y
"""

SHARED_OUTBOX = f"""
WITH sent AS (
    SELECT job, as_of, channel, report_day::VARCHAR AS subject, text_format
    FROM ({SCHEDULED_REPORT_OUTBOX})
),
drawn AS (
    SELECT job, as_of, count(DISTINCT CASE chart WHEN 'daily' THEN replace(series, 'likes', 'views')
                                      WHEN 'acquisition' THEN service ELSE chart END) AS panels
    FROM ({REPORT_DELIVERY_JOB}) GROUP BY ALL
),
whole AS (SELECT sent.*, coalesce(panels, 0) AS panels FROM sent LEFT JOIN drawn USING (job, as_of))
SELECT 'report_delivery' AS product, * FROM whole
UNION ALL
SELECT DISTINCT 'report_archive', * REPLACE ('default' AS channel) FROM whole
UNION ALL
SELECT 'report_digests', *, 0 FROM sent
"""

REPORT_CHANGE_TESTS = f"""
WITH {ACTIONS_CTES},
user_days AS (
    SELECT service, day, user_id, count(*) AS n, {VIEWS_EXPR} AS views, {LIKES_EXPR} AS likes
    FROM known WHERE day < DATE '2025-04-14' GROUP BY ALL
),
days AS (
    SELECT service, day, count(*) AS dau, sum(n) / count(*) AS mean,
           nullif(sum(views), 0) AS all_views, sum(likes) / all_views AS ctr
    FROM user_days GROUP BY service, day
),
terms AS (
    SELECT service, day, user_id, unnest(['dau', 'events_per_user', 'ctr']) AS metric,
           unnest([dau, mean, ctr]) AS figure,
           unnest([1, (n - mean) / dau, (likes - ctr * views) / all_views]) AS term
    FROM user_days JOIN days USING (service, day)
),
lagged AS (SELECT *, unnest([1, 7]) AS lag_days FROM terms)
SELECT service, metric, day, lag_days, max(own.figure) AS value, max(past.figure) AS earlier,
       sqrt(sum((coalesce(own.term, 0) - coalesce(past.term, 0)) ** 2)) AS std_error,
       if(std_error < 1e-7, NULL, (value - earlier) / std_error) AS z
FROM lagged own FULL JOIN (SELECT * REPLACE (day + lag_days AS day) FROM lagged) past
    USING (service, metric, day, lag_days, user_id)
GROUP BY service, metric, day, lag_days HAVING value IS NOT NULL AND earlier IS NOT NULL
"""
