"""Tests for peak concurrency and daily change significance, using hand-computed examples."""

import math
from datetime import date, timedelta

import pytest

from tests.support import assert_close, at, feed, message, rows
from tidewatch.operators.concurrency import hourly_peaks
from tidewatch.operators.significance import run_change_tests


def test_hourly_peaks_deduplicate_users_and_span_hour_boundaries(actions_of):
    events = [
        *(feed(1, f"03-03 23:{minute}") for minute in (50, 50, 52)),
        # User 2 comes online in the feed exactly when user 1 times out.
        feed(2, "03-03 23:57"),
        message(1, "03-03 23:55"),
        feed(None, "03-03 23:58"),
    ]
    last_hour = at("03-03 23:00")
    midnight = at("03-04")
    expected = [
        ("feed", last_hour, 1, at("03-03 23:50"), 10 / 60),
        ("msg", last_hour, 1, at("03-03 23:55"), 5 / 60),
        ("app", last_hour, 2, at("03-03 23:57"), 13 / 60),
        *((scope, midnight, 1, midnight, 2 / 60) for scope in ("feed", "app")),
    ]
    assert_close(rows(hourly_peaks(actions_of(events))), expected)
    with pytest.raises(ValueError, match="divide an hour"):
        hourly_peaks(actions_of(events), timedelta(minutes=7))


def test_standard_error_comes_only_from_users_whose_activity_changed(actions_of):
    monday = [feed(1, "03-03"), feed(1, "03-03", "like"), feed(2, "03-03")]
    tuesday = [event._replace(time=at("03-04")) for event in monday]
    wednesday = [feed(user, "03-05", "like") for user in (1, 3, 4)]
    result_df = run_change_tests(
        actions_of(monday + tuesday + wednesday), date(2025, 3, 6)
    )
    expected = [
        ("dau", date(2025, 3, 4), 2, 2, 0, None),
        ("events_per_user", date(2025, 3, 4), 1.5, 1.5, 0, None),
        ("ctr", date(2025, 3, 4), 0.5, 0.5, 0, None),
        ("dau", date(2025, 3, 5), 3, 2, math.sqrt(3), 1 / math.sqrt(3)),
        ("events_per_user", date(2025, 3, 5), 1, 1.5, math.sqrt(1 / 8), -math.sqrt(2)),
    ]
    assert_close(rows(result_df.drop("service", "lag_days")), expected)
