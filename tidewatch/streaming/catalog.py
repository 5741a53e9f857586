"""Registry of streaming jobs by name, used by the CLI."""

from tidewatch.streaming import (
    alerts,
    clocked_alerts,
    closed_quarters,
    daily_audience,
    feed_sessions,
    freshness,
    hourly_users,
    message_bursts,
    new_users,
    quarter_metrics,
    sliding_users,
    unique_actions,
)

STREAMS = {
    job.NAME: job
    for job in (
        alerts,
        clocked_alerts,
        closed_quarters,
        daily_audience,
        feed_sessions,
        freshness,
        hourly_users,
        message_bursts,
        new_users,
        quarter_metrics,
        sliding_users,
        unique_actions,
    )
}

# Time-driven jobs, which accept a tick stream from `clocks`.
CLOCKED_STREAMS = (alerts, clocked_alerts, closed_quarters, freshness)
