"""DuckDB reference queries for the alerting plans with their default arguments."""

from tidewatch.plans.shared_sql import (
    ACTIONS_CTES,
    CHANGE_COLUMNS,
    SERIES_CTE,
    ALERT_METRIC_COLUMNS,
    verdict_ctes,
    points,
)

CLOSED_WINDOW_FILTER = "time < TIMESTAMP '2025-04-14 11:15:00'"
ALERT_RUN_FILTER = f"{CLOSED_WINDOW_FILTER} AND day >= DATE '2025-04-13'"
ALL_POINTS_CTES = f"{ACTIONS_CTES}, {points(CLOSED_WINDOW_FILTER)}, {SERIES_CTE}"
RUN_POINTS_CTES = f"{ACTIONS_CTES}, {points(ALERT_RUN_FILTER)}, {SERIES_CTE}"

# `ruled` checks each row of `trials(trial, a, n, ts, value)` against the band for its IQR factor
# `a` and lookback `n`.
RULE_EVALUATION_CTES = """
numbered AS (SELECT *, row_number() OVER (PARTITION BY trial ORDER BY ts) AS i FROM trials),
fences AS (
    SELECT *,
           if(count(value) OVER past = n, quantile_cont(value, 0.25) OVER past, NULL) AS q25,
           if(count(value) OVER past = n, quantile_cont(value, 0.75) OVER past, NULL) AS q75
    FROM numbered
    WINDOW past AS (PARTITION BY trial ORDER BY i ROWS BETWEEN n PRECEDING AND 1 PRECEDING)
),
ruled AS (
    SELECT *,
           value < avg(q25 - a * (q75 - q25)) OVER near - 1e-9 AS is_below,
           value > avg(q75 + a * (q75 - q25)) OVER near + 1e-9 AS is_above
    FROM fences
    WINDOW near AS (PARTITION BY trial ORDER BY i ROWS BETWEEN n // 2 PRECEDING AND CURRENT ROW)
)"""


def run_verdict_ctes(arrival_cutoff: str) -> str:
    """Return CTEs ending in `checked`: each run's results on rows ingested before the cutoff."""
    return f"""{ACTIONS_CTES},
runs AS (
    SELECT DISTINCT make_timestamp(epoch_us(as_of)) AS as_of FROM job_runs WHERE job = 'alerts'
),
points AS (
    SELECT as_of, ts, {ALERT_METRIC_COLUMNS}
    FROM (SELECT as_of, as_of::DATE - unnest([0, 1]) AS day FROM runs) JOIN timed USING (day)
    WHERE ingested_at < {arrival_cutoff} AND ts + INTERVAL 15 MINUTE <= as_of
    GROUP BY as_of, ts HAVING bool_or(service = 'feed')
), {SERIES_CTE}, {verdict_ctes("as_of, metric")}"""


ALERTS_JOB = f"""
WITH {RUN_POINTS_CTES}, {verdict_ctes("metric")}
SELECT metric, ts, value, prev, low, high, alert, {CHANGE_COLUMNS} FROM checked WHERE newest
"""

ANOMALY_CHECK = f"SELECT * EXCLUDE (deviation, direction) FROM ({ALERTS_JOB})"

ALERT_CHART_SERIES = f"""
WITH {RUN_POINTS_CTES}, {verdict_ctes("metric", ahead=3)}
SELECT metric AS panel, unnest(['value', 'low', 'high']) AS series, ts AS x,
       unnest([value, low, high]) AS y
FROM checked WHERE metric IN (SELECT metric FROM checked WHERE newest AND alert)
"""

SCHEDULED_ALERTS_REPLAY = f"""
WITH {run_verdict_ctes("as_of")}
SELECT as_of, metric, ts, value, low, high FROM checked WHERE newest AND alert
"""

INTRADAY_METRICS = f"""
WITH {ALL_POINTS_CTES}
SELECT ts, ts::DATE AS date, strftime(ts, '%H:%M') AS hm, * EXCLUDE (ts) FROM points
"""

METRIC_SERIES = f"WITH {ALL_POINTS_CTES} SELECT ts, metric, value FROM series"

ANOMALY_BANDS = f"""
WITH {ALL_POINTS_CTES}, {verdict_ctes("metric", ahead=3)}
SELECT metric, ts, value, q25, q75, q75 - q25 AS iqr, low, high FROM checked
"""

ALERT_MESSAGE_EXPR = """concat_ws(chr(10),
    repeat(MAP {'peak': '🟢', 'drop': '🔴', 'flat': '🟡'}[direction], 5) || printf(' *%s*', direction),
    printf('Metric `%s` has left its usual range.', metric),
    printf('Value: *%.2f*', value),
    printf('Change from the point before: *%s*', coalesce(printf('%.0f%%', deviation * 100), 'n/a'))
)"""

ANOMALY_ALERTS = f"""
WITH {ALL_POINTS_CTES}, {verdict_ctes("metric")}
SELECT metric, ts, value, prev, low, high, {CHANGE_COLUMNS}, {ALERT_MESSAGE_EXPR} AS message
FROM checked WHERE alert
"""

# `sent` has one message per channel for each alert that a run raises in `checked`.
SENT_ALERTS_CTES = f"""
rooms AS (
    SELECT DISTINCT coalesce(nullif(channel, ''), 'default') AS channel
    FROM (SELECT 'alerts' AS job) LEFT JOIN (FROM destinations WHERE enabled) USING (job)
),
sent AS (
    SELECT as_of, channel, metric, {ALERT_MESSAGE_EXPR} AS message
    FROM (SELECT *, {CHANGE_COLUMNS} FROM checked WHERE newest AND alert), rooms
)"""

ALERT_DELIVERY_JOB = f"""
WITH {run_verdict_ctes("as_of")}, {SENT_ALERTS_CTES}
SELECT sent.*, ts, value, low, high
FROM sent JOIN (WITH {verdict_ctes("as_of, metric", ahead=3)} FROM checked) USING (as_of, metric)
"""

ALERT_EPISODES = f"""
WITH {ALL_POINTS_CTES}, {verdict_ctes("metric")},
numbered AS (SELECT *, dense_rank() OVER (ORDER BY ts) AS point FROM checked),
runs AS (SELECT *, point - dense_rank() OVER (ORDER BY ts) AS run FROM numbered WHERE alert)
SELECT min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts) AS points, count(*) AS alerts,
       string_agg(DISTINCT metric, ',' ORDER BY metric) AS metrics
FROM runs GROUP BY run
"""

SEASONAL_ANOMALY_ALERTS = f"""
WITH {ALL_POINTS_CTES},
earlier AS (
    SELECT metric, ts + to_days(unnest([1, 2, 3, 4, 5, 6, 7])) AS ts, value AS past FROM series
),
baselines AS (
    SELECT metric, ts, median(past) AS expected,
           quantile_cont(past, 0.25) AS q25, quantile_cont(past, 0.75) AS q75
    FROM earlier GROUP BY metric, ts HAVING count(past) = 7
)
SELECT metric, ts, value, expected, q25 - 2 * (q75 - q25) AS low, q75 + 2 * (q75 - q25) AS high
FROM series JOIN baselines USING (metric, ts) WHERE value < low - 1e-9 OR value > high + 1e-9
"""

GAP_FILLED_ALERTS = f"""
WITH {ACTIONS_CTES},
points AS (
    SELECT ts, {ALERT_METRIC_COLUMNS}, count(*) FILTER (WHERE service = 'feed') = 0 AS feed_silent
    FROM range(TIMESTAMP '2025-03-03', TIMESTAMP '2025-04-14 11:15:00', INTERVAL 15 MINUTE) axis(ts)
    LEFT JOIN timed USING (ts) GROUP BY ts
), {SERIES_CTE}, {verdict_ctes("metric")}
SELECT metric, ts, value, low, high, feed_silent FROM checked WHERE alert
"""

SEGMENT_ANOMALY_ALERTS = f"""
WITH {ACTIONS_CTES},
series AS (
    SELECT service, os, source, ts, unnest(['users', 'events']) AS metric,
           unnest([count(DISTINCT user_id), count(*)]) AS value
    FROM known WHERE {CLOSED_WINDOW_FILTER} GROUP BY service, os, source, ts
), {verdict_ctes("service, os, source, metric")}
SELECT service, os, source, metric, ts, value, low, high FROM checked WHERE alert
"""

ALERT_TOP_MOVERS = f"""
WITH {ACTIONS_CTES},
series AS (
    SELECT service, ts, count(*) AS value,
           lag(ts) OVER (PARTITION BY service ORDER BY ts) AS prev_ts
    FROM known WHERE {CLOSED_WINDOW_FILTER} GROUP BY service, ts
), {verdict_ctes("service")},
changes AS (
    SELECT a.service, a.ts, os, source, sum(if(k.ts = a.ts, 1, -1))::BIGINT AS change
    FROM (SELECT *, unnest([ts, prev_ts]) AS point FROM checked WHERE alert) a
    JOIN known k ON k.service = a.service AND k.ts = a.point GROUP BY ALL
)
SELECT service, ts,
       row_number() OVER (PARTITION BY service, ts
                          ORDER BY abs(change) DESC, os NULLS LAST, source NULLS LAST)::INT AS rank,
       os, source, change, sum(change) OVER (PARTITION BY service, ts)::BIGINT AS total_change
FROM changes WHERE change <> 0 QUALIFY rank <= 3
"""

USER_ACTIVITY_ANOMALIES = f"""
WITH {ACTIONS_CTES},
series AS (
    SELECT service, user_id, day AS ts, count(*) AS value
    FROM known WHERE day < DATE '2025-04-14' GROUP BY service, user_id, day
), {verdict_ctes("service, user_id")}
SELECT service, user_id, ts AS day, value, low, high, if(value > high, 'above', 'below') AS side
FROM checked WHERE alert
"""

SERVICE_OUTAGES = f"""
WITH {ACTIONS_CTES},
quarters AS (SELECT service, ts, count(*) AS n FROM timed GROUP BY ALL),
gaps AS (
    SELECT service, ts + INTERVAL 15 MINUTE AS gap_start,
           lead(ts) OVER (PARTITION BY service ORDER BY ts) AS gap_end, n AS rows_before
    FROM quarters QUALIFY gap_end > gap_start
)
SELECT service, gap_start, gap_end, date_diff('minute', gap_start, gap_end) // 15 AS quarters,
       rows_before,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM quarters q
        WHERE q.service <> gaps.service AND ts >= gap_start AND ts < gap_end) AS other_rows
FROM gaps
"""

LIVE_POINTS_CTE = points(
    f"{CLOSED_WINDOW_FILTER} AND ingested_at < ts + INTERVAL 20 MINUTE"
)

ALERT_REVISIONS = f"""
SELECT metric, ts, live.value AS live_value, final.value AS final_value,
       CASE WHEN live.alert AND final.alert THEN 'confirmed'
            WHEN live.alert THEN 'withdrawn' ELSE 'missed' END AS outcome
FROM (WITH {ALL_POINTS_CTES}, {verdict_ctes("metric")} FROM checked) final
LEFT JOIN (WITH {ACTIONS_CTES}, {LIVE_POINTS_CTE}, {SERIES_CTE}, {verdict_ctes("metric")} FROM checked) live
    USING (metric, ts)
WHERE live.alert OR final.alert
"""


def _incidents_cte(as_of: str) -> str:
    """Return the `incidents` CTE: labels with a `status`, and `until` set to `as_of` if open."""
    return f"""
noted AS (
    SELECT * REPLACE (make_timestamp(epoch_us(started_at)) AS started_at,
                      make_timestamp(epoch_us(ended_at)) AS ended_at)
    FROM incident_labels
),
incidents AS (
    SELECT *, coalesce(ended_at, TIMESTAMP '{as_of}') AS until,
           CASE WHEN coalesce(service, '') NOT IN ('feed', 'msg') THEN 'unknown_service'
                WHEN until <= started_at THEN 'no_duration'
                WHEN ended_at IS NULL THEN 'open' ELSE 'closed' END AS status,
           status IN ('open', 'closed') AS valid
    FROM noted
)"""


INCIDENT_DETECTION = f"""
WITH {_incidents_cte("2025-04-14 11:15:00")}
SELECT incident_id, service, kind, started_at, ended_at, status,
       if(valid, count(ts), NULL) AS alerts,
       (epoch_us(min(ts)) - epoch_us(started_at)) / 60e6 + 15 AS minutes_to_detect
FROM incidents LEFT JOIN ({GAP_FILLED_ALERTS})
    ON valid AND service = if(metric IN ('messages_users', 'messages_sent'), 'msg', 'feed')
   AND ts < until AND ts + INTERVAL 15 MINUTE > started_at
GROUP BY incident_id, service, kind, started_at, ended_at, status, valid
"""

INCIDENT_IMPACT = f"""
WITH {ACTIONS_CTES}, {_incidents_cte("2025-04-14 12:00:00")},
windows AS (
    SELECT incident_id, service AS hit, back,
           started_at - to_days(back) AS since, until - to_days(back) AS till
    FROM incidents, range(8) AS days(back)
    WHERE valid AND (back = 0 OR since >= '2025-03-03')
),
points AS (
    SELECT incident_id, hit, back, {ALERT_METRIC_COLUMNS}
    FROM windows LEFT JOIN known ON time >= since AND time < till GROUP BY ALL
), {SERIES_CTE}
SELECT incident_id, metric, any_value(value) FILTER (WHERE back = 0)::BIGINT AS actual,
       count(*)::INT - 1 AS baseline_days, median(value) FILTER (WHERE back > 0) AS expected,
       actual - expected AS impact
FROM series WHERE metric <> 'ctr' AND (hit = 'msg') = (metric LIKE 'messages%')
GROUP BY incident_id, metric
"""

ALERT_RULE_SWEEP = f"""
WITH {ALL_POINTS_CTES},
rules AS (
    SELECT rule_id, metric, coalesce(iqr_factor, 2) AS a, coalesce(history_points, 7) AS n
    FROM alert_rules
    WHERE metric IN ('feed_users', 'views', 'likes', 'ctr', 'messages_users', 'messages_sent')
      AND isfinite(a) AND a >= 0 AND n > 0
),
trials AS (SELECT rule_id AS trial, a, n, ts, value FROM rules JOIN series USING (metric)), {RULE_EVALUATION_CTES}
SELECT rule_id, metric, count(is_above) AS tested,
       count(*) FILTER (WHERE is_above) AS above, count(*) FILTER (WHERE is_below) AS below
FROM rules LEFT JOIN ruled ON trial = rule_id GROUP BY ALL
"""

DETECTOR_TUNING = f"""
WITH {ACTIONS_CTES},
axis AS (
    SELECT unnest(['feed', 'msg']) AS service, ts
    FROM range(TIMESTAMP '2025-03-03', TIMESTAMP '2025-04-14', INTERVAL 15 MINUTE) quarters(ts)
),
points AS (
    SELECT service, ts, count(user_id) AS value,
           EXISTS (FROM incident_labels i
                   WHERE i.service = axis.service AND ended_at > started_at
                     AND epoch_us(started_at) < epoch_us(axis.ts + INTERVAL 15 MINUTE)
                     AND epoch_us(ended_at) > epoch_us(axis.ts)) AS labelled
    FROM axis LEFT JOIN known USING (service, ts) GROUP BY axis.service, axis.ts
),
factors AS (SELECT *, unnest([1, 2, 3, 4]) AS a FROM points),
settings AS (SELECT *, unnest([7, 12, 24]) AS n FROM factors),
trials AS (SELECT *, (service, a, n) AS trial FROM settings), {RULE_EVALUATION_CTES},
scores AS (
    SELECT service, a, n, ts < TIMESTAMP '2025-03-31' AS training,
           coalesce(2 * count(*) FILTER (WHERE labelled AND (is_above OR is_below)) / nullif(
               count(*) FILTER (WHERE is_above OR is_below) + count(*) FILTER (WHERE labelled), 0
           ), 0) AS f1
    FROM ruled GROUP BY ALL
)
SELECT service, a, n,
       max(f1) FILTER (WHERE training) AS train_f1, max(f1) FILTER (WHERE NOT training) AS test_f1,
       row_number() OVER (PARTITION BY service ORDER BY train_f1 DESC, a, n) = 1 AS chosen
FROM scores GROUP BY service, a, n
"""
