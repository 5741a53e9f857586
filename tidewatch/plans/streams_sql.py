"""DuckDB reference queries for the streaming plans' output after all input is processed."""

from tidewatch.plans.alerting_sql import ALERT_MESSAGE_EXPR
from tidewatch.plans.shared_sql import (
    ACTIONS_CTES,
    CHANGE_COLUMNS,
    LIKES_EXPR,
    SCOPED_CTE,
    SERIES_CTE,
    ALERT_METRIC_COLUMNS,
    VIEWS_EXPR,
    verdict_ctes,
    points,
)
from tidewatch.plans.usage_sql import SERVICE_DAU
from tidewatch.plans.users_sql import SESSION_CTES

ON_TIME_FILTER = "ingested_at < ts + INTERVAL 20 MINUTE"
WINDOW_CLOSED_FILTER = (
    "ts + INTERVAL 20 MINUTE <= (SELECT max(ingested_at) FROM actions)"
)
ARRIVED_WITHIN_DAY_FILTER = "ingested_at <= time + INTERVAL 24 HOUR"

STREAM_TUMBLING_METRICS = f"""
WITH {ACTIONS_CTES}, {points("ingested_at::DATE <= day + 1")}
SELECT * FROM points
"""

STREAM_LATE_DATA = f"""
WITH {ACTIONS_CTES}
SELECT service, ts, count(*) FILTER (WHERE {ON_TIME_FILTER}) AS events,
       count(DISTINCT user_id) FILTER (WHERE {ON_TIME_FILTER}) AS users,
       count(*) FILTER (WHERE NOT {ON_TIME_FILTER}) AS late_events,
       count(DISTINCT user_id) AS repaired_users
FROM known WHERE {WINDOW_CLOSED_FILTER} GROUP BY service, ts
"""

STREAM_ANOMALY_ALERTS = f"""
WITH {ACTIONS_CTES}, {points(f"{ON_TIME_FILTER} AND {WINDOW_CLOSED_FILTER}")}, {SERIES_CTE}, {verdict_ctes("metric")}
SELECT metric, ts, value, prev, low, high FROM checked WHERE alert
"""

STREAM_ALERT_CHARTS = f"""
WITH {ACTIONS_CTES}, {points(f"{ON_TIME_FILTER} AND {WINDOW_CLOSED_FILTER}")}, {SERIES_CTE}, {verdict_ctes("metric")},
raised AS (
    SELECT ts AS as_of, metric, {ALERT_MESSAGE_EXPR} AS message
    FROM (SELECT *, {CHANGE_COLUMNS} FROM checked WHERE alert)
)
SELECT as_of, 'default' AS channel, metric, message, ts, value, low, high
FROM raised JOIN checked USING (metric)
WHERE ts BETWEEN (as_of + INTERVAL 15 MINUTE)::DATE - 1 AND as_of
"""

STREAM_CLOCKED_ALERTS = f"""
WITH {ACTIONS_CTES},
ticks AS (SELECT make_timestamp(epoch_us(started_at)) AS tick FROM job_runs WHERE job = 'alerts'),
quarters AS (
    SELECT unnest(range(TIMESTAMP '2025-03-03', max(tick), INTERVAL 15 MINUTE)) AS ts FROM ticks
),
closings AS (
    SELECT ts, min(tick) AS closed_at
    FROM quarters JOIN ticks ON tick >= ts + INTERVAL 15 MINUTE GROUP BY ts
),
points AS (
    SELECT closings.ts, closed_at, {ALERT_METRIC_COLUMNS}
    FROM closings LEFT JOIN timed ON timed.ts = closings.ts AND ingested_at < closed_at GROUP BY ALL
), {SERIES_CTE}, {verdict_ctes("metric")}
SELECT metric, ts, closed_at, value, low, high, alert FROM checked
"""

STREAM_ACTIONS_DEDUP = f"""
WITH {ACTIONS_CTES}
SELECT service, user_id, time, action, source, os, min(ingested_at) AS ingested_at
FROM known GROUP BY ALL
"""

STREAM_DAILY_AUDIENCE = f"""
SELECT * FROM ({SERVICE_DAU})
JOIN (WITH {ACTIONS_CTES} SELECT day, count(*) AS activity FROM known GROUP BY day) USING (day)
"""

STREAM_NEW_USERS = f"""
WITH {ACTIONS_CTES}
SELECT service, user_id, min(ingested_at) AS announced_at,
       first(day ORDER BY ingested_at, time) AS announced_day, min(day) AS first_day
FROM known GROUP BY service, user_id
"""

STREAM_SLIDING_ACTIVE_USERS = f"""
WITH {ACTIONS_CTES}, {SCOPED_CTE},
windowed AS (
    SELECT *, ts - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM scoped WHERE {ARRIVED_WITHIN_DAY_FILTER}
)
SELECT scope, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT user_id) AS users, count(*) AS events
FROM windowed GROUP BY scope, window_start
"""

STREAM_FEED_SESSIONS = f"""
WITH {ACTIONS_CTES}, visits AS (FROM known WHERE service = 'feed' AND {ARRIVED_WITHIN_DAY_FILTER}), {SESSION_CTES}
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(*) AS events,
       {VIEWS_EXPR} AS views, {LIKES_EXPR} AS likes
FROM sessioned GROUP BY user_id, session
"""

STREAM_MESSAGE_BURSTS = f"""
WITH {ACTIONS_CTES}
SELECT user_id, ts, count(*) AS messages, min(time) AS first_time, max(time) AS last_time
FROM known WHERE service = 'msg' AND {ARRIVED_WITHIN_DAY_FILTER} GROUP BY user_id, ts HAVING count(*) >= 30
"""

STREAM_FRESHNESS_ALERTS = f"""
WITH {ACTIONS_CTES},
aging AS (SELECT *, time + INTERVAL 15 MINUTE AS old_at FROM timed WHERE time <= ingested_at),
arrivals AS (
    SELECT service, max(max(old_at)) OVER so_far AS stale_from,
           lead(ingested_at) OVER so_far AS fresh_at
    FROM aging WHERE ingested_at < old_at GROUP BY service, ingested_at
    WINDOW so_far AS (PARTITION BY service ORDER BY ingested_at)
)
SELECT *, (
    SELECT count(*) FROM aging held
    WHERE held.service = arrivals.service AND ingested_at >= old_at
      AND time >= stale_from AND time < coalesce(fresh_at, 'infinity')
) AS held_rows
FROM arrivals
WHERE stale_from < coalesce(fresh_at, 'infinity')
  AND stale_from <= (SELECT max(ingested_at) FROM actions)
"""
