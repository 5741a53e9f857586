"""DuckDB reference queries for the ingestion plans."""

from tidewatch.plans.shared_sql import ACTIONS_CTES, LIKES_EXPR, VIEWS_EXPR

ACTIONS_LOAD = f"""
WITH {ACTIONS_CTES}
SELECT service, time::DATE AS day,
       CASE WHEN time IS NULL THEN 'no_time' WHEN user_id IS NULL THEN 'no_user'
            WHEN service = 'msg' OR action IN ('view', 'like') THEN 'ok' ELSE 'bad_action'
       END AS status,
       count(*) AS row_count, count(DISTINCT user_id) AS users
FROM actions GROUP BY ALL
"""

ACTIONS_TABLE_UPKEEP = f"""
WITH {ACTIONS_CTES},
dated AS (
    SELECT service, user_id, time::DATE AS day, time < TIMESTAMP '2025-03-31' AS is_old,
           min(time::DATE) OVER (PARTITION BY service, user_id) AS first_day
    FROM actions
)
SELECT service, day, count(*) FILTER (WHERE is_old IS NOT TRUE) AS raw_rows,
       count(*) FILTER (WHERE is_old) AS expired_rows, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE day = first_day) AS new_users
FROM dated GROUP BY ALL
"""

EXPORT_FILES_INGEST = r"""
WITH fields AS (
    SELECT line_id, list_transform(string_split(line, chr(9)), lambda x: nullif(x, '\N')) AS f
    FROM export_lines
),
judged AS (
    SELECT line_id, f, CASE
        WHEN len(f) IS DISTINCT FROM 6 THEN 'bad_shape'
        WHEN (f[1] IN ('feed', 'msg')) IS NOT TRUE THEN 'bad_service'
        WHEN regexp_full_match(f[2], '\d{1,18}') IS NOT TRUE THEN 'bad_user'
        WHEN (regexp_full_match(f[3], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?')
              AND try_cast(f[3] AS TIMESTAMP) >= TIMESTAMP '1970-01-01') IS NOT TRUE THEN 'bad_time'
        ELSE 'ok' END AS status
    FROM fields
)
SELECT line_id, status, v[1] AS service, v[2]::BIGINT AS user_id, v[3]::TIMESTAMP AS time,
       v[4] AS action, v[5] AS source, v[6] AS os
FROM (SELECT *, CASE status WHEN 'ok' THEN f END AS v FROM judged)
"""

EXPORT_BACKFILL_MERGE = f"""
WITH {ACTIONS_CTES},
copies AS (
    SELECT service, user_id, time, action, source, os, count(ingested_at) AS a, count(line_id) AS b
    FROM (FROM known UNION ALL BY NAME FROM ({EXPORT_FILES_INGEST}) WHERE status = 'ok')
    GROUP BY ALL
)
SELECT service, time::DATE AS day, sum(a)::BIGINT AS rows_before,
       sum(greatest(b - a, 0))::BIGINT AS rows_added, sum(greatest(a, b))::BIGINT AS rows_after,
       count(DISTINCT user_id) AS users_after
FROM copies GROUP BY ALL
"""

USER_DAYS_UPSERT = f"""
WITH {ACTIONS_CTES}
SELECT service, user_id, source, day, count(*) AS events, {VIEWS_EXPR} AS views, {LIKES_EXPR} AS likes,
       min(time) AS first_time, max(time) AS last_time
FROM known GROUP BY service, user_id, source, day
"""

FIRST_SEEN_MERGE = f"""
WITH {ACTIONS_CTES}
SELECT service, user_id, min(time) AS first_time, min(day) AS first_day,
       first(source ORDER BY time, source NULLS LAST) AS first_source, max(time) AS last_time
FROM known GROUP BY service, user_id
"""

LOG_QUALITY_PROFILE = f"""
WITH {ACTIONS_CTES}
SELECT service, ingested_at::DATE AS ingest_day, count(*) AS row_count,
       count(*) - count(user_id) AS null_users, count(*) - count(time) AS null_times,
       count(*) - count(os) AS null_os, count(*) FILTER (WHERE time > ingested_at) AS future_times,
       count(*) FILTER (WHERE service = 'feed' AND (action IN ('view', 'like')) IS NOT TRUE)
           AS odd_actions,
       count(*) FILTER (WHERE (source IN ('ads', 'organic')) IS NOT TRUE) AS odd_sources,
       count(*) - count(DISTINCT (user_id, time, action, source, os)) AS repeats
FROM actions GROUP BY 1, 2
"""

ARRIVAL_DELAY_PROFILE = f"""
WITH {ACTIONS_CTES},
delays AS (SELECT *, (epoch_us(ingested_at) - epoch_us(time)) / 1e6 AS delay FROM timed)
SELECT service, day, count(*) AS row_count, quantile_cont(delay, 0.5) AS p50,
       quantile_cont(delay, 0.95) AS p95, quantile_cont(delay, 0.99) AS p99,
       max(delay) AS max_delay,
       count(*) FILTER (WHERE ingested_at >= ts + INTERVAL 15 MINUTE) AS missed_check,
       count(*) FILTER (WHERE ingested_at >= day + INTERVAL 35 HOUR) AS missed_report
FROM delays GROUP BY service, day
"""

DELIVERY_COMPLETENESS = f"""
WITH {ACTIONS_CTES},
quarters AS (
    SELECT service, ts, wait_minutes, count(*) AS n,
           count(*) FILTER (WHERE ingested_at < ts + to_minutes(15 + wait_minutes)) AS arrived
    FROM (SELECT *, unnest([0, 1, 2, 5, 10, 15, 30, 60, 180, 720, 1440]) AS wait_minutes FROM timed)
    GROUP BY ALL
)
SELECT service, wait_minutes, sum(arrived) / sum(n) AS row_share,
       count(*) FILTER (WHERE arrived * 20 >= n * 19) / count(*) AS quarter_share
FROM quarters GROUP BY ALL
"""

REPEAT_INFLATION = f"""
WITH {ACTIONS_CTES}
SELECT day, coalesce(action, 'message') || 's' AS metric, count(*) AS reported,
       count(DISTINCT (user_id, time, source, os)) AS "unique", reported / "unique" - 1 AS inflation
FROM known WHERE service = 'msg' OR action IN ('view', 'like') GROUP BY 1, 2
"""

USER_SOURCE_HISTORY = f"""
WITH {ACTIONS_CTES},
moments AS (
    SELECT user_id, time, min(source) AS source, count(*) AS events
    FROM known WHERE source IN ('ads', 'organic') GROUP BY ALL
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY time)
              - row_number() OVER (PARTITION BY user_id, source ORDER BY time) AS island
    FROM moments
)
SELECT user_id, min(time) AS valid_from,
       lead(min(time)) OVER (PARTITION BY user_id ORDER BY min(time)) AS valid_to,
       source, sum(events)::BIGINT AS events
FROM islands GROUP BY user_id, source, island
"""
