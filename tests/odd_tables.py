"""Small synthetic input tables that cover edge cases and malformed data."""

import math
import random
from datetime import datetime, timedelta, timezone
from itertools import cycle
from pathlib import Path

from tests.support import Event, at, feed, message, write_logs, write_table

GUEST_USER_ID = 0
MICROSECOND = timedelta(microseconds=1)
ACTIONS = ["view"] * 12 + ["like"] * 5 + ["Like", " view", "", None]
SOURCES = ["ads"] * 8 + ["organic"] * 8 + ["Ads", "", None, "orgánico", "x" * 5000]
OPERATING_SYSTEMS = ["Android"] * 9 + ["iOS"] * 7 + ["", None, "ｉＯＳ", "📱", "a/b=c"]

# Delays at, just below and just above each time threshold used by the jobs.
DELAYS = [
    threshold + offset
    for threshold in (
        timedelta(hours=hours) for hours in (0, 1 / 4, 1 / 3, 1 / 2, 24, 35, 48, 168)
    )
    for offset in (-MICROSECOND, timedelta(0), MICROSECOND)
] + [timedelta(hours=-3), timedelta(days=-9), timedelta(days=20)]


def generate_edge_case_events(seed: int = 7) -> list[Event]:
    """Return events with a skewed user ID, heavy duplication, ties, nulls and boundary timestamps."""
    rng = random.Random(seed)
    events = []
    for _ in range(1500):
        user_id = rng.choice(
            [
                GUEST_USER_ID,
                GUEST_USER_ID,
                None,
                -5,
                2**63 - 1,
                *rng.sample(range(1, 60), 4),
            ]
        )
        quarter_hour = rng.choice(
            [rng.randrange(-96, 43 * 96), rng.randrange(41 * 96, 42 * 96 + 48)]
        )
        if user_id is not None and quarter_hour < user_id % 60 * 67 - 96:
            user_id = GUEST_USER_ID
        time = at("03-03 00:00") + quarter_hour * timedelta(minutes=15)
        for _ in range(rng.choice([1, 1, 2, 3, 9])):
            use_edge_case_delay = rng.random() < 0.3
            delay = (
                rng.choice(DELAYS)
                if use_edge_case_delay
                else timedelta(seconds=rng.randrange(9))
            )
            event = feed(
                user_id,
                time,
                *map(rng.choice, (ACTIONS, SOURCES, OPERATING_SYSTEMS)),
                time + delay,
            )
            if rng.random() < 0.35:
                event = event._replace(service="msg", action=None)
            events.append(event._replace(time=None) if rng.random() < 0.02 else event)
            if rng.random() < 0.1:
                events.append(
                    event._replace(
                        ingested_at=event.ingested_at + abs(rng.choice(DELAYS))
                    )
                )
            time += rng.choice(
                DELAYS[:12] + [timedelta(seconds=rng.uniform(0, 300))] * 12
            )

    for day in range(12):
        noon = at("03-20 12:00") + timedelta(days=day)
        events += [feed(GUEST_USER_ID, noon)] * (40 if day == 9 else 3 + day % 2)
    events += [message(3, "04-13 12:07")] * 2500
    for year in (1969, 2031):
        outlier_time = datetime(year, 12, 31, 23, 59, 59, 999_999, timezone.utc)
        events += [
            feed(61, outlier_time, arrived="03-10 00:00"),
            message(61, outlier_time, arrived="03-11"),
        ]
    rng.shuffle(events)
    return events


def generate_export_lines(events: list[Event]) -> list[str | None]:
    """Return export lines for a subset of `events`, followed by edge-case and malformed lines."""

    def format_line(event: Event) -> str:
        time = event.time and f"{event.time:%Y-%m-%d %H:%M:%S.%f}"[:-3]
        fields = event._replace(time=time)[:6]
        return "\t".join("\\N" if field is None else str(field) for field in fields)

    valid_line = "feed\t007\t2025-03-09 02:30:00\t\t\\N\t iOS\r"
    timestamps = [
        "2025-02-29 00:00:00",
        "2024-02-29 00:00:00",
        "2025-03-09 24:00:00",
        "2025-03-09 23:59:60",
        "1969-12-31 23:59:59.999",
        "1970-01-01 00:00:00",
        "9999-12-31 23:59:59.999",
        "2025-03-09 02:30:00.1",
        "2025-03-09 02:30:00\n",
        "2025-03-09T02:30:00",
        "\\N",
    ]
    user_ids = ["", "-1", "+1", "4２", "1\n", "9" * 18, "9" * 19, "\\N"]
    return [
        *map(format_line, events[:300] + events[:40] * 3),
        *(
            valid_line.replace("2025-03-09 02:30:00", timestamp)
            for timestamp in timestamps
        ),
        *(valid_line.replace("007", user_id) for user_id in user_ids),
        *(
            valid_line,
            valid_line,
            valid_line + "\t",
            valid_line.replace("feed", "Feed"),
            valid_line.replace("feed", "msg"),
        ),
        *(None, "", "\t" * 5, "service\tuser_id\ttime\taction\tsource\tos"),
    ]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write all input tables to `data_dir` and return its path."""
    events = generate_edge_case_events(seed)
    write_logs(data_dir, events)
    lines = generate_export_lines(events)
    write_table(
        data_dir,
        "export_lines",
        [(i, f"{i % 3}.tsv", line) for i, line in enumerate(lines)],
    )

    hourly_times = [at("04-12 00:15") + timedelta(hours=hours) for hours in range(62)]
    manual_times = map(
        at, ["04-13 00:00", "04-13 12:15:00.000001", "04-13 12:20", "04-13 12:59:59"]
    )
    daily_times = [at("03-01 11:00") + timedelta(days=days) for days in range(0, 52, 4)]
    runs = [
        ("alerts", as_of)
        for as_of in (*hourly_times, *hourly_times[:9], *manual_times, *daily_times)
    ]
    for job in ("feed_report", "app_report", "Feed_Report"):
        runs += [
            (job, as_of)
            for as_of in (
                *daily_times,
                daily_times[5],
                daily_times[5] + MICROSECOND,
                at("04-14 00:00"),
            )
        ]
    start_delays = cycle(
        [
            timedelta(0),
            MICROSECOND,
            timedelta(minutes=5),
            timedelta(minutes=15) - MICROSECOND,
        ]
    )
    write_table(
        data_dir,
        "job_runs",
        [(job, as_of, as_of + next(start_delays)) for job, as_of in runs],
    )

    channels = [
        ("team", True),
        ("team", True),
        ("", True),
        (None, True),
        ("old", False),
    ]
    destinations = [("feed_report", *channel) for channel in channels]
    destinations += [("app_report", "x", None), (None, "y", True)]
    write_table(data_dir, "destinations", destinations)

    rules = [
        *(("views", None, None), ("views", 2.0, 7), ("ctr", 0.0, 1), ("likes", 1.5, 4)),
        *(
            ("feed_users", 1.0, 2**31 - 1),
            ("views", math.nan, 7),
            ("views", math.inf, 7),
        ),
        *(("views", -1.0, 7), ("views", 2.0, 0), ("Views", 2.0, 7), (None, 2.0, 7)),
    ]
    write_table(data_dir, "alert_rules", [(i, *rule) for i, rule in enumerate(rules)])

    incidents = [
        ("feed", "01-01 00:00", "03-03 01:00"),
        ("feed", "03-20 12:00", "03-23 12:15"),
        ("feed", "03-21 12:14", "03-21 12:16"),
        ("msg", "03-29 12:07", "03-29 12:07"),
        ("msg", "03-30 23:00", "04-02 00:00:00.000001"),
        ("msg", "04-05 10:00", "04-05 09:00"),
        ("msg", "04-06 10:00", None),
        ("msg", "04-13 12:00", "12-31 00:00"),
        ("Feed", "04-07 10:00", "04-08 10:00"),
        (None, "04-07 10:00", "04-08 10:00"),
    ]
    indexed_incidents = enumerate(incidents + incidents[1:2])
    labels = [
        (i, service, at(start), at(end), "outage")
        for i, (service, start, end) in indexed_incidents
    ]
    write_table(data_dir, "incident_labels", labels)
    return str(data_dir)
