"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The SQL favors readability over performance. It references the input tables by name and returns
timestamps in UTC without a time zone.
"""

from __future__ import annotations

# `actions` unions both logs, `timed` drops null times, and `known` also drops null user IDs.
ACTIONS_CTES = """
actions AS (
    SELECT service, user_id, action, source, os,
           make_timestamp(epoch_us(logs.time)) AS time,
           make_timestamp(epoch_us(logs.ingested_at)) AS ingested_at
    FROM (SELECT 'feed' AS service, * FROM feed_actions
          UNION ALL BY NAME
          SELECT 'msg' AS service, * FROM message_actions) logs
),
timed AS (
    SELECT *, time::DATE AS day, time_bucket(INTERVAL 15 MINUTE, time) AS ts
    FROM actions WHERE time IS NOT NULL
),
known AS (SELECT * FROM timed WHERE user_id IS NOT NULL)"""

SCOPED_CTE = """
scoped AS (SELECT unnest([service, 'app']) AS scope, * FROM known)"""

VIEWS_EXPR = "count(user_id) FILTER (WHERE action = 'view')"
LIKES_EXPR = "count(user_id) FILTER (WHERE action = 'like')"
ENGAGEMENT_COLUMNS = f"{VIEWS_EXPR} AS views, {LIKES_EXPR} AS likes, {LIKES_EXPR} / nullif({VIEWS_EXPR}, 0) AS ctr"
FEED_METRIC_COLUMNS = f"count(DISTINCT user_id) AS dau, {ENGAGEMENT_COLUMNS}"

ALERT_METRIC_COLUMNS = f"""
    count(DISTINCT user_id) FILTER (WHERE service = 'feed') AS feed_users, {ENGAGEMENT_COLUMNS},
    count(DISTINCT user_id) FILTER (WHERE service = 'msg') AS messages_users,
    count(user_id) FILTER (WHERE service = 'msg') AS messages_sent"""

# `series` unpivots the six metric columns of `points` into long format.
SERIES_CTE = """
series AS (
    SELECT *,
           unnest(['feed_users', 'views', 'likes', 'ctr', 'messages_users', 'messages_sent'])
               AS metric,
           unnest([feed_users, views, likes, ctr, messages_users, messages_sent]::DOUBLE[]) AS value
    FROM points
)"""

CHANGE_COLUMNS = """
    abs(1 - value / nullif(prev, 0)) AS deviation,
    CASE WHEN value > prev THEN 'peak' WHEN value < prev THEN 'drop' ELSE 'flat' END AS direction"""


def points(condition: str) -> str:
    """Return the `points` CTE: the six alert metrics per 15-minute bucket.

    Only rows matching `condition` are aggregated, and buckets with no feed rows are dropped.
    """
    return f"""
points AS (
    SELECT ts, {ALERT_METRIC_COLUMNS}
    FROM timed WHERE {condition} GROUP BY ts HAVING bool_or(service = 'feed')
)"""


def verdict_ctes(partition_keys: str, ahead: int = 0) -> str:
    """Return CTEs that apply the default anomaly detector to `series` per `partition_keys`.

    The final CTE, `checked`, includes the lower and upper bounds and the alert flag.
    """
    return f"""
quartiles AS (
    SELECT *,
           if(count(value) OVER past = 7, quantile_cont(value, 0.25) OVER past, NULL) AS q25,
           if(count(value) OVER past = 7, quantile_cont(value, 0.75) OVER past, NULL) AS q75
    FROM series
    WINDOW past AS (PARTITION BY {partition_keys} ORDER BY ts ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
),
banded AS (
    SELECT *,
           avg(q25 - 2 * (q75 - q25)) OVER near AS low,
           avg(q75 + 2 * (q75 - q25)) OVER near AS high,
           lag(value) OVER (PARTITION BY {partition_keys} ORDER BY ts) AS prev,
           ts = max(ts) OVER (PARTITION BY {partition_keys}) AS newest
    FROM quartiles
    WINDOW near AS (PARTITION BY {partition_keys} ORDER BY ts ROWS BETWEEN 3 PRECEDING AND {ahead} FOLLOWING)
),
checked AS (
    SELECT *, coalesce(value < low - 1e-9 OR value > high + 1e-9, false) AS alert FROM banded
)"""


def first_touch_ctes(group_keys: str) -> str:
    """Return the CTEs for first-touch attribution.

    `past` filters `known` to complete days. `starts` holds the first active day and acquisition
    channel per `group_keys`.
    """
    return f"""
past AS (SELECT * FROM known WHERE day < DATE '2025-04-14'),
starts AS (
    SELECT {group_keys}, min(day) AS first_day,
           CASE WHEN bool_or(source = 'ads') THEN 'ads'
                WHEN bool_or(source = 'organic') THEN 'organic' ELSE 'other' END AS channel
    FROM (SELECT * FROM past QUALIFY time = min(time) OVER (PARTITION BY {group_keys}))
    GROUP BY {group_keys}
)"""
