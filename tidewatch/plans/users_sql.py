"""DuckDB reference queries for the user-level plans."""

from tidewatch.plans.shared_sql import ACTIONS_CTES, LIKES_EXPR, VIEWS_EXPR

DAILY_EVENTS_CTE = """
daily AS (SELECT service, day, user_id, count(*) AS events FROM known GROUP BY ALL)"""

# `sessioned` adds a per-user session number to each action in `visits`, which the caller defines.
SESSION_CTES = """
paused AS (
    SELECT *,
           time > lag(time) OVER (PARTITION BY user_id ORDER BY time) + INTERVAL 30 MINUTE AS opens
    FROM visits
),
sessioned AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY time) AS session
    FROM paused
)"""

USER_PROFILES = f"""
WITH {ACTIONS_CTES},
runs AS (
    SELECT DISTINCT user_id, day,
           day - dense_rank() OVER (PARTITION BY user_id ORDER BY day)::INT AS run
    FROM known
),
streaks AS (
    SELECT user_id, max(n)::INT AS longest_streak
    FROM (SELECT user_id, count(*) AS n FROM runs GROUP BY user_id, run) GROUP BY user_id
),
devices AS (
    SELECT user_id, first(os ORDER BY n DESC, os) AS main_os
    FROM (SELECT user_id, os, count(*) AS n FROM known WHERE os IS NOT NULL GROUP BY ALL)
    GROUP BY user_id
)
SELECT user_id, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT day)::INT AS active_days,
       longest_streak, {VIEWS_EXPR} AS views, {LIKES_EXPR} AS likes,
       count(*) FILTER (WHERE service = 'msg') AS messages, likes / nullif(views, 0) AS ctr, main_os
FROM known JOIN streaks USING (user_id) LEFT JOIN devices USING (user_id)
GROUP BY user_id, longest_streak, main_os
"""

USER_DAY_SETS = f"""
WITH {ACTIONS_CTES}
SELECT user_id,
       coalesce(list(DISTINCT day ORDER BY day) FILTER (WHERE service = 'feed'), []) AS feed_days,
       coalesce(list(DISTINCT day ORDER BY day) FILTER (WHERE service = 'msg'), []) AS msg_days,
       list_sort(list_intersect(feed_days, msg_days)) AS both_days,
       count(DISTINCT day)::INT AS active_days
FROM known GROUP BY user_id
"""

USER_SESSIONS = f"""
WITH {ACTIONS_CTES}, visits AS (FROM known), {SESSION_CTES}
SELECT user_id, min(time) AS session_start, max(time) AS session_end,
       count(*) FILTER (WHERE service = 'feed') AS feed_events,
       count(*) FILTER (WHERE service = 'msg') AS messages, {LIKES_EXPR} AS likes
FROM sessioned GROUP BY user_id, session
"""

MESSAGE_FEED_ATTRIBUTION = f"""
WITH {ACTIONS_CTES},
triggers AS (
    SELECT user_id, time, if(bool_or(action = 'like'), 'like', 'view') AS kind
    FROM known WHERE action IN ('view', 'like') GROUP BY user_id, time
),
tied AS (
    SELECT m.day, m.user_id, kind, (epoch_us(m.time) - epoch_us(t.time)) / 1e6 AS gap
    FROM (FROM known WHERE service = 'msg') m
    ASOF LEFT JOIN triggers t ON t.user_id = m.user_id AND t.time <= m.time
)
SELECT day, if(gap <= 1800, kind, 'none') AS last_action, count(*) AS messages,
       count(DISTINCT user_id) AS users, avg(gap) FILTER (WHERE gap <= 1800) AS avg_gap_seconds
FROM tied GROUP BY ALL
"""

ACTIVITY_DISTRIBUTION = f"""
WITH {ACTIONS_CTES}, {DAILY_EVENTS_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY service, day ORDER BY events DESC)
              <= ceil(count(*) OVER (PARTITION BY service, day) / 100) AS is_top
    FROM daily
)
SELECT service, day, count(*) AS users, avg(events) AS mean,
       quantile_cont(events, 0.25) AS p25, quantile_cont(events, 0.5) AS p50,
       quantile_cont(events, 0.75) AS p75, quantile_cont(events, 0.99) AS p99,
       max(events) AS max_events, sum(events) FILTER (WHERE is_top) / sum(events) AS top_share
FROM ranked GROUP BY service, day
"""

TOP_USERS_DAILY = f"""
WITH {ACTIONS_CTES}, {DAILY_EVENTS_CTE}
SELECT t.service, t.day,
       row_number() OVER (PARTITION BY t.service, t.day ORDER BY t.events DESC, t.user_id)::INT
           AS rank,
       t.user_id, t.events, t.events / sum(t.events) OVER (PARTITION BY t.service, t.day) AS share,
       coalesce(y.events, 0) AS events_day_ago
FROM daily t
LEFT JOIN daily y ON y.service = t.service AND y.user_id = t.user_id AND y.day = t.day - 1
QUALIFY rank <= 10
"""

HEAVY_USER_TRIMMING = f"""
WITH RECURSIVE {ACTIONS_CTES}, {DAILY_EVENTS_CTE},
passes(service, day, pass, fence, kept_users, kept_events, greatest) AS (
    SELECT DISTINCT service, day, -1, 1e18::DOUBLE, 0::BIGINT, 0::BIGINT, 2e18::BIGINT FROM daily
    UNION ALL
    SELECT service, day, pass + 1,
           3 * quantile_cont(events, 0.75) - 2 * quantile_cont(events, 0.25),
           count(*), sum(events), max(events)
    FROM passes JOIN daily USING (service, day)
    WHERE greatest > fence AND events <= fence GROUP BY service, day, pass
)
SELECT service, day, pass AS rounds, fence,
       max(kept_users) OVER (PARTITION BY service, day) AS users,
       kept_users, kept_events, kept_events / kept_users AS trimmed_avg
FROM passes QUALIFY greatest <= fence
"""
