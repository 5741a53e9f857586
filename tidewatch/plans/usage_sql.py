"""DuckDB reference queries for the usage plans with their default arguments."""

from tidewatch.plans.shared_sql import (
    ACTIONS_CTES,
    ENGAGEMENT_COLUMNS,
    FEED_METRIC_COLUMNS,
    LIKES_EXPR,
    SCOPED_CTE,
    VIEWS_EXPR,
)

SERVICE_DAU = f"""
WITH {ACTIONS_CTES},
counted AS (
    SELECT day,
           count(DISTINCT user_id) FILTER (WHERE service = 'feed') AS feed_dau,
           count(DISTINCT user_id) FILTER (WHERE service = 'msg') AS msg_dau,
           count(DISTINCT user_id) AS app_dau
    FROM known GROUP BY day
)
SELECT day, feed_dau, msg_dau, feed_dau + msg_dau - app_dau AS both_dau, app_dau FROM counted
"""

SERVICE_AVG_ACTIVITY = f"""
WITH {ACTIONS_CTES},
ratios AS (
    SELECT day, service, count(*) AS events,
           round_even(count(*) / nullif(count(DISTINCT user_id), 0) * 100, 0) / 100 AS per_user
    FROM timed GROUP BY day, ROLLUP (service)
)
SELECT day, max(events) AS activity,
       max(per_user) FILTER (WHERE service = 'feed') AS feed_avg,
       max(per_user) FILTER (WHERE service = 'msg') AS msg_avg,
       max(per_user) FILTER (WHERE service IS NULL) AS both_avg
FROM ratios GROUP BY day
"""

SERVICE_NEW_USERS = f"""
WITH {ACTIONS_CTES},
firsts AS (SELECT service, user_id, min(day) AS day FROM known GROUP BY ALL),
marked AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS very_first FROM firsts)
SELECT day,
       count(*) FILTER (WHERE service = 'feed') AS feed_new,
       count(*) FILTER (WHERE service = 'msg') AS msg_new,
       count(*) - count(DISTINCT user_id) AS both_new,
       count(DISTINCT user_id) AS app_new,
       count(DISTINCT user_id) FILTER (WHERE day = very_first) AS first_ever
FROM marked GROUP BY day
"""

ACQUISITION_BY_SOURCE = f"""
WITH {ACTIONS_CTES},
pairs AS (SELECT service, user_id, source, min(day) AS start_date FROM known GROUP BY ALL)
SELECT service, start_date,
       CASE DATE '2025-04-14' - start_date
           WHEN 1 THEN 'yesterday' WHEN 2 THEN 'day_before' WHEN 8 THEN 'week_ago' END AS period,
       count(*) FILTER (WHERE source = 'ads') AS ads,
       count(*) FILTER (WHERE source = 'organic') AS organic
FROM pairs GROUP BY service, start_date
"""

HOURLY_ACTIVE_BY_OS = f"""
WITH {ACTIONS_CTES}
SELECT service, day, hour(time)::INT AS hour, os, count(DISTINCT user_id) AS active_users
FROM timed GROUP BY ALL
"""

ROLLING_ACTIVE_USERS = f"""
WITH {ACTIONS_CTES}, {SCOPED_CTE},
visits AS (SELECT DISTINCT scope, user_id, day AS seen FROM scoped),
days AS (SELECT DISTINCT scope, day FROM scoped)
SELECT scope, day,
       count(DISTINCT user_id) FILTER (WHERE seen = day) AS dau,
       count(DISTINCT user_id) FILTER (WHERE day - seen < 7) AS wau,
       count(DISTINCT user_id) AS mau,
       dau / mau AS stickiness
FROM days JOIN visits USING (scope)
WHERE day - seen BETWEEN 0 AND 27
GROUP BY scope, day
"""

INTRADAY_PACING = f"""
WITH {ACTIONS_CTES},
hourly AS (SELECT service, day, user_id, hour(time) AS seen, count(*) AS n FROM known GROUP BY ALL),
so_far AS (
    SELECT service, day, hour::INT AS hour,
           count(DISTINCT user_id) FILTER (WHERE seen <= hour) AS users_so_far,
           coalesce(sum(n) FILTER (WHERE seen <= hour), 0)::BIGINT AS events_so_far
    FROM (SELECT *, unnest(range(24)) AS hour FROM hourly) GROUP BY ALL
)
SELECT t.*, d.users_so_far AS users_day_ago, w.users_so_far AS users_week_ago
FROM so_far t
LEFT JOIN so_far d ON d.service = t.service AND d.hour = t.hour AND d.day = t.day - 1
LEFT JOIN so_far w ON w.service = t.service AND w.hour = t.hour AND w.day = t.day - 7
"""

KPI_CUBE = f"""
WITH {ACTIONS_CTES}
SELECT day,
       coalesce(nullif(concat_ws(',', CASE grouping(service) WHEN 0 THEN 'service' END,
                                      CASE grouping(os) WHEN 0 THEN 'os' END,
                                      CASE grouping(source) WHEN 0 THEN 'source' END), ''),
                'total') AS dims,
       service, os, source, count(DISTINCT user_id) AS users, count(*) AS events, {ENGAGEMENT_COLUMNS}
FROM known GROUP BY day, CUBE (service, os, source)
"""

SEGMENT_PERIOD_COMPARISON = f"""
WITH {ACTIONS_CTES},
shifted AS (SELECT *, unnest([0, 1, 7]) AS back FROM known)
SELECT service, os, source, shifted.day + back AS day,
       count(DISTINCT user_id) FILTER (WHERE back = 0) AS users,
       count(DISTINCT user_id) FILTER (WHERE back = 1) AS day_ago,
       count(DISTINCT user_id) FILTER (WHERE back = 7) AS week_ago,
       users / nullif(day_ago, 0) - 1 AS day_change,
       users / nullif(week_ago, 0) - 1 AS week_change
FROM shifted WHERE shifted.day + back < DATE '2025-04-14'
GROUP BY 1, 2, 3, 4
"""

FEED_METRICS_BY_TENURE = f"""
WITH {ACTIONS_CTES},
aged AS (
    SELECT *, day - min(day) OVER (PARTITION BY user_id) AS age FROM known WHERE service = 'feed'
)
SELECT day,
       CASE WHEN age = 0 THEN 'new' WHEN age <= 6 THEN 'first_week'
            WHEN age <= 27 THEN 'first_month' ELSE 'older' END AS tenure,
       {FEED_METRIC_COLUMNS}
FROM aged GROUP BY 1, 2
"""

LOCAL_DAY_METRICS = f"""
WITH {ACTIONS_CTES},
zoned AS (
    SELECT *, unnest(['UTC', 'Europe/Berlin', 'America/New_York', 'Asia/Kolkata']) AS zone
    FROM known WHERE service = 'feed'
)
SELECT zone, timezone(zone, timezone('UTC', time))::DATE AS local_day, {FEED_METRIC_COLUMNS}
FROM zoned GROUP BY 1, 2
"""

SOURCE_CTR_TEST = f"""
WITH {ACTIONS_CTES},
per_user AS (
    SELECT date_trunc('week', day)::DATE AS week, source, user_id, {LIKES_EXPR} AS l, {VIEWS_EXPR} AS v
    FROM known WHERE action IN ('view', 'like') AND source IN ('ads', 'organic') GROUP BY ALL
),
pooled AS (
    SELECT *, sum(l) OVER arm / nullif(sum(v) OVER arm, 0) AS ctr
    FROM per_user WINDOW arm AS (PARTITION BY week, source)
),
arms AS (
    SELECT week, source, ctr, count(*) AS n,
           n / nullif(n - 1, 0) * sum((l - ctr * v) ^ 2) / nullif(sum(v), 0) ^ 2 AS variance
    FROM pooled GROUP BY week, source, ctr
)
SELECT week, coalesce(a.n, 0) AS ads_users, coalesce(o.n, 0) AS organic_users,
       a.ctr AS ads_ctr, o.ctr AS organic_ctr, sqrt(a.variance + o.variance) AS std_error,
       CASE WHEN std_error >= 1e-7 THEN (a.ctr - o.ctr) / std_error END AS z
FROM (FROM arms WHERE source = 'ads') a
FULL JOIN (FROM arms WHERE source = 'organic') o USING (week)
"""

CTR_CHANGE_BREAKDOWN = f"""
WITH {ACTIONS_CTES},
counts AS (
    SELECT day + back AS day, os, source,
           count(*) FILTER (WHERE back = 0 AND action = 'view') AS v1,
           count(*) FILTER (WHERE back = 0 AND action = 'like') AS l1,
           count(*) FILTER (WHERE back = 1 AND action = 'view') AS v0,
           count(*) FILTER (WHERE back = 1 AND action = 'like') AS l0
    FROM (SELECT *, unnest([0, 1]) AS back FROM known WHERE action IN ('view', 'like'))
    GROUP BY 1, 2, 3
),
days AS (
    SELECT day, sum(v1) AS n1, sum(v0) AS n0, sum(l1) / n1 AS c1, sum(l0) / n0 AS c0
    FROM counts GROUP BY day HAVING n1 > 0 AND n0 > 0
)
SELECT day, os, source,
       if(v1 * v0 > 0, (v1 / n1 + v0 / n0) / 2 * (l1 / v1 - l0 / v0), 0) AS rate_effect,
       if(v1 * v0 > 0, (l1 / v1 + l0 / v0) / 2 * (v1 / n1 - v0 / n0), l1 / n1 - l0 / n0)
           - (c1 + c0) / 2 * (v1 / n1 - v0 / n0) AS mix_effect,
       c1 - c0 AS ctr_change
FROM counts JOIN days USING (day)
"""

USAGE_FREQUENCY = f"""
WITH {ACTIONS_CTES}, {SCOPED_CTE},
habits AS (
    SELECT scope, count(DISTINCT day)::INT AS active_days,
           cume_dist() OVER (PARTITION BY scope ORDER BY active_days DESC) AS share_at_least
    FROM scoped WHERE DATE '2025-04-14' - day BETWEEN 1 AND 28 GROUP BY scope, user_id
)
SELECT scope, active_days, count(*) AS users, share_at_least FROM habits GROUP BY ALL
"""

PEAK_CONCURRENT_USERS = f"""
WITH {ACTIONS_CTES}, {SCOPED_CTE},
stays AS (
    SELECT scope, time, least(time + INTERVAL 5 MINUTE,
                              lead(time) OVER (PARTITION BY scope, user_id ORDER BY time)) AS ends
    FROM scoped
),
in_hours AS (
    SELECT scope, hour_start, greatest(time, hour_start) AS comes,
           least(ends, hour_start + INTERVAL 1 HOUR) AS goes
    FROM (SELECT *, date_trunc('hour', time) + to_hours(unnest([0, 1])) AS hour_start FROM stays)
    WHERE comes < goes
),
levels AS (
    SELECT scope, hour_start, moment, sum(-step * epoch_us(moment)) AS online,
           sum(sum(step)) OVER (PARTITION BY scope, hour_start ORDER BY moment) AS users
    FROM (SELECT *, unnest([comes, goes]) AS moment, unnest([1, -1]) AS step FROM in_hours)
    GROUP BY scope, hour_start, moment
)
SELECT scope, hour_start, max(users)::BIGINT AS peak_users,
       first(moment ORDER BY users DESC, moment) AS peak_at, sum(online) / 3600e6 AS avg_users
FROM levels GROUP BY scope, hour_start
"""
