"""DuckDB reference queries for the drill-down plans with their default arguments."""

from tidewatch.plans.alerting_sql import ALL_POINTS_CTES, INTRADAY_METRICS
from tidewatch.plans.retention_sql import COHORT_RETENTION, RETENTION_WEEK_OVER_WEEK
from tidewatch.plans.shared_sql import ACTIONS_CTES, CHANGE_COLUMNS, verdict_ctes

EVENT_COLUMNS = "service, user_id, time, time::DATE AS day, action, source, os"

FEED_EVENTS = (
    f"WITH {ACTIONS_CTES} SELECT {EVENT_COLUMNS} FROM actions WHERE service = 'feed'"
)

MESSAGE_EVENTS = (
    f"WITH {ACTIONS_CTES} SELECT {EVENT_COLUMNS} FROM actions WHERE service = 'msg'"
)

CONTROL_TOTALS = f"""
WITH {ACTIONS_CTES},
periods(period, back) AS (VALUES ('yesterday', 1), ('day_before', 2), ('week_ago', 8)),
cells AS (
    SELECT unnest(['feed', 'msg']) AS service, period, DATE '2025-04-14' - back AS day FROM periods
)
SELECT service, period, count(time) AS row_count, count(user_id) AS identified_rows,
       count(DISTINCT user_id) AS users
FROM cells LEFT JOIN timed USING (service, day) GROUP BY ALL
"""

YESTERDAY_NEWCOMERS = f"""
WITH {ACTIONS_CTES}
SELECT user_id, min(day) FILTER (WHERE service = 'feed') AS feed_first,
       min(day) FILTER (WHERE service = 'msg') AS msg_first
FROM known GROUP BY user_id HAVING DATE '2025-04-13' IN (feed_first, msg_first)
"""

SOURCE_STARTS = f"""
WITH {ACTIONS_CTES}
SELECT service, user_id, source, min(day) AS start_date FROM known GROUP BY ALL
"""

USERS_OF_BOTH_SERVICES = f"""
WITH {ACTIONS_CTES}
SELECT *
FROM (SELECT day, user_id, count(*) AS feed_rows FROM known WHERE service = 'feed' GROUP BY ALL)
JOIN (SELECT day, user_id, count(*) AS msg_rows FROM known WHERE service = 'msg' GROUP BY ALL)
    USING (day, user_id)
"""

MESSAGES_OF_FEED_USERS = f"""
WITH {ACTIONS_CTES}
SELECT {EVENT_COLUMNS} FROM known SEMI JOIN (FROM known WHERE service = 'feed') USING (user_id, day)
WHERE service = 'msg'
"""

COHORT_EVENTS = f"""
WITH {ACTIONS_CTES}
SELECT {EVENT_COLUMNS}, min(known.day) OVER (PARTITION BY service, user_id) AS cohort_day
FROM known QUALIFY cohort_day IN (DATE '2025-04-07', DATE '2025-03-31')
"""

RETENTION_SHARES = f"""
SELECT *, retained / max(retained) OVER (PARTITION BY service, cohort_day) AS share
FROM ({COHORT_RETENTION})
"""

RETENTION_CHANGE = f"""
WITH curves AS ({RETENTION_WEEK_OVER_WEEK})
SELECT service, age, short_date, c.norm_retention AS current, p.norm_retention AS previous,
       c.norm_retention - p.norm_retention AS change
FROM (FROM curves WHERE week = 'current') c
FULL JOIN (FROM curves WHERE week = 'previous') p USING (service, age, short_date)
"""

ALERT_RUN_METRICS = (
    f"SELECT * FROM ({INTRADAY_METRICS}) WHERE date >= DATE '2025-04-13'"
)

DETECTOR_TRACE = f"""
WITH {ALL_POINTS_CTES}, {verdict_ctes("metric")}
SELECT ts, metric, value, q25, q75, q75 - q25 AS iqr, low, high, prev, alert, {CHANGE_COLUMNS} FROM checked
"""
