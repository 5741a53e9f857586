"""DuckDB reference queries for the retention plans with their default arguments."""

from tidewatch.plans.shared_sql import ACTIONS_CTES, SCOPED_CTE, first_touch_ctes

COHORT_RETENTION = f"""
WITH {ACTIONS_CTES}, {first_touch_ctes("service, user_id")}
SELECT service, first_day AS cohort_day, (day - first_day)::INT AS age, day,
       count(DISTINCT user_id) AS retained
FROM past JOIN starts USING (service, user_id)
WHERE day - first_day <= 6 GROUP BY ALL
"""

RETENTION_WEEK_OVER_WEEK = f"""
WITH retention AS ({COHORT_RETENTION}),
axis AS (
    SELECT service, cohort_day, retained AS size, unnest(range(7))::INT AS age
    FROM retention WHERE day = cohort_day AND day IN (DATE '2025-04-07', DATE '2025-03-31')
)
SELECT service, if(cohort_day = DATE '2025-04-07', 'current', 'previous') AS week, age,
       cohort_day + age AS day, strftime(DATE '2025-04-07' + age, '%d-%m') AS short_date,
       coalesce(retention.retained, 0) AS retained,
       round_even(coalesce(retention.retained, 0) / size * 10000, 0) / 10000 AS norm_retention
FROM axis LEFT JOIN retention USING (service, cohort_day, age)
"""

WEEKLY_RETENTION_BY_SOURCE = f"""
WITH {ACTIONS_CTES}, {first_touch_ctes("user_id")},
members AS (SELECT *, date_trunc('week', first_day)::DATE AS cohort_week FROM starts),
sizes AS (SELECT cohort_week, channel, count(*) AS cohort_size FROM members GROUP BY ALL),
weeks AS (
    SELECT cohort_week, channel, ((day - cohort_week) // 7)::INT AS week_no,
           count(DISTINCT user_id) AS retained, count(*) AS events
    FROM past JOIN members USING (user_id) GROUP BY ALL
)
SELECT cohort_week, channel, week_no, cohort_size, retained, retained / cohort_size AS retention,
       sum(events) OVER (PARTITION BY cohort_week, channel ORDER BY week_no) / cohort_size
           AS events_per_member
FROM weeks JOIN sizes USING (cohort_week, channel)
"""

USER_SURVIVAL_CURVE = f"""
WITH {ACTIONS_CTES}, {first_touch_ctes("user_id")},
lives AS (
    SELECT channel, (max(day) - min(day))::INT AS lifetime, max(day) < DATE '2025-04-07' AS gone
    FROM past JOIN starts USING (user_id) GROUP BY user_id, channel
),
steps AS (
    SELECT channel, lifetime,
           sum(count(*)) OVER (PARTITION BY channel ORDER BY lifetime DESC)::BIGINT AS at_risk,
           count(*) FILTER (WHERE gone) AS churned, count(*) FILTER (WHERE NOT gone) AS censored
    FROM lives GROUP BY channel, lifetime
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY channel ORDER BY lifetime) AS survival
FROM steps
"""

RETENTION_CURVE_FIT = f"""
WITH {ACTIONS_CTES}, {first_touch_ctes("service, user_id")},
aged AS (SELECT *, unnest(range(1, 29))::INT AS age FROM starts),
trials AS (SELECT *, first_day + age AS day FROM aged),
shares AS (
    SELECT service, channel, age,
           count(back) / nullif(count(*) FILTER (WHERE day < DATE '2025-04-14'), 0) AS share,
           count(*) AS members
    FROM trials
    LEFT JOIN (SELECT DISTINCT service, user_id, day, true AS back FROM past)
        USING (service, user_id, day)
    GROUP BY ALL
),
logs AS (SELECT *, ln(nullif(share, 0)) AS y, ln(age) AS x FROM shares)
SELECT service, channel, max(members) AS users, count(y)::INT AS ages,
       CASE WHEN ages > 1 THEN exp(regr_intercept(y, x)) END AS day1,
       CASE WHEN ages > 1 THEN -regr_slope(y, x) END AS decay,
       day1 * pow(90, -decay) AS day90
FROM logs GROUP BY service, channel
"""

WEEKLY_GROWTH_ACCOUNTING = f"""
WITH {ACTIONS_CTES}, {SCOPED_CTE},
weeks AS (
    SELECT DISTINCT scope, user_id, date_trunc('week', day)::DATE AS week
    FROM scoped WHERE day < DATE '2025-04-14'
),
this_week AS (SELECT *, week = min(week) OVER (PARTITION BY scope, user_id) AS is_new FROM weeks),
last_week AS (SELECT scope, user_id, week + 7 AS week, true AS was_active FROM weeks)
SELECT scope, week, count(is_new) AS active,
       count(*) FILTER (WHERE is_new) AS new_users,
       count(is_new) FILTER (WHERE was_active) AS retained,
       count(*) FILTER (WHERE NOT is_new AND was_active IS NULL) AS returned,
       count(*) FILTER (WHERE is_new IS NULL) AS gone
FROM this_week FULL JOIN last_week USING (scope, user_id, week)
WHERE week < DATE '2025-04-14' GROUP BY scope, week
"""

# Each user's daily state since their first active day, paired with the previous day's state.
DAILY_STATES_CTES = f"""
{first_touch_ctes("user_id")},
active AS (
    SELECT user_id, day, if(count(DISTINCT service) = 2, 'both', min(service) || '_only') AS state
    FROM past GROUP BY user_id, day
),
calendar AS (
    SELECT user_id, first_day + unnest(range(DATE '2025-04-14' - first_day))::INT AS day FROM starts
),
states AS (
    SELECT day, coalesce(state, 'inactive') AS to_state,
           lag(to_state, 1, 'new') OVER (PARTITION BY user_id ORDER BY day) AS from_state
    FROM calendar LEFT JOIN active USING (user_id, day)
)"""

AUDIENCE_TRANSITIONS = f"""
WITH {ACTIONS_CTES}, {DAILY_STATES_CTES}
SELECT day, from_state, to_state, count(*) AS users
FROM states WHERE from_state <> 'inactive' OR to_state <> 'inactive' GROUP BY ALL
"""

CROSS_SERVICE_ADOPTION = f"""
WITH {ACTIONS_CTES},
firsts AS (SELECT user_id, service, min(time) AS time FROM known GROUP BY ALL),
entries AS (
    SELECT date_trunc('week', min(time))::DATE AS cohort_week,
           first(service ORDER BY time, service) AS entry_service,
           if(count(*) = 2, (epoch_us(max(time)) - epoch_us(min(time))) / 3600e6, NULL) AS hours
    FROM firsts GROUP BY user_id
)
SELECT cohort_week, entry_service, count(*) AS users, count(hours) AS adopters,
       count(*) FILTER (WHERE hours <= 24) AS within_day,
       count(*) FILTER (WHERE hours <= 168) AS within_week,
       median(hours) AS median_lag_hours
FROM entries GROUP BY ALL
"""

ACTIVATION_FUNNEL = f"""
WITH {ACTIONS_CTES},
entered AS (SELECT user_id, min(time) AS viewed_at FROM known WHERE action = 'view' GROUP BY ALL),
likers AS (
    SELECT user_id, viewed_at, min(time) AS liked_at FROM entered JOIN known USING (user_id)
    WHERE action = 'like' AND time > viewed_at AND time <= viewed_at + INTERVAL 168 HOUR
    GROUP BY ALL
),
senders AS (
    SELECT user_id, min(time) AS sent_at FROM likers JOIN known USING (user_id)
    WHERE service = 'msg' AND time > liked_at AND time <= viewed_at + INTERVAL 168 HOUR GROUP BY ALL
)
SELECT entered.viewed_at::DATE AS entry_day,
       count(*) AS viewed, count(liked_at) AS liked, count(sent_at) AS messaged
FROM entered LEFT JOIN likers USING (user_id) LEFT JOIN senders USING (user_id) GROUP BY ALL
"""
