"""Tests of the analyses on small event logs with hand-computed expected values."""

from datetime import date

from tests.support import assert_close, at, feed, message, rows, write_logs, write_table
from tidewatch.functions import utc
from tidewatch.operators import delivery
from tidewatch.plans import alerting, ingestion, retention, usage, users

MARCH_3 = date(2025, 3, 3)
MARCH_4 = date(2025, 3, 4)


def quarter_hour_at(index):
    return at("03-03 08:00") + index * utc.QUARTER_HOUR


def test_funnel_steps_are_strictly_ordered_and_within_168_hours(spark, tmp_path):
    start = "03-03 10:00"
    deadline = "03-10 10:00"
    past_deadline = "03-10 10:00:00.000001"
    step_times = [
        ("03-04", deadline),
        ("03-04", past_deadline),
        ("03-04", "03-04"),
        (deadline, deadline),
    ]
    step_times += [(past_deadline, "03-04"), (start, "03-04")]
    events = [
        event
        for user, (liked_at, sent_at) in enumerate(step_times)
        for event in (
            feed(user, start),
            feed(user, liked_at, "like"),
            message(user, sent_at),
        )
    ]
    funnel = retention.activation_funnel(spark, write_logs(tmp_path, events))
    assert rows(funnel) == [(MARCH_3, 6, 4, 1)]


def test_attribution_window_includes_30_minutes_and_ties_prefer_likes(spark, tmp_path):
    events = [
        *(
            feed(1, "03-03 23:45"),
            message(1, "03-04 00:15"),
            message(1, "03-04 00:15:00.001"),
        ),
        *(
            feed(2, "03-04 10:00"),
            feed(2, "03-04 10:00", "like"),
            feed(2, "03-04 10:01", "share"),
        ),
        *(
            message(2, "03-04 10:00"),
            message(2, "03-04 10:03"),
            message(2, "03-04 10:03"),
        ),
    ]
    assert rows(
        users.message_feed_attribution(spark, write_logs(tmp_path, events))
    ) == [
        (MARCH_4, "like", 3, 1, 120.0),
        (MARCH_4, "none", 1, 1, None),
        (MARCH_4, "view", 1, 1, 1800.0),
    ]


def test_gap_of_exactly_30_minutes_does_not_split_session(spark, tmp_path):
    events = [
        feed(1, "03-03 10:00"),
        message(1, "03-03 10:30"),
        feed(1, "03-03 11:00:00.001"),
    ]
    sessions = users.user_sessions(spark, write_logs(tmp_path, events))
    assert rows(sessions, "session_end") == [
        (at("03-03 10:30"),),
        (at("03-03 11:00:00.001"),),
    ]


def test_growth_accounting_classifies_users_by_calendar_week(spark, tmp_path):
    events = [
        feed(1, "03-09 23:59:59"),
        message(1, "03-10"),
        feed(2, "03-03"),
        feed(2, "03-17"),
    ]
    weekly_df = retention.weekly_growth_accounting(spark, write_logs(tmp_path, events))
    assert rows(weekly_df.where("scope = 'app'").drop("scope")) == [
        (MARCH_3, 2, 2, 0, 0, 0),
        (date(2025, 3, 10), 1, 0, 1, 0, 1),
        (date(2025, 3, 17), 1, 0, 0, 1, 1),
        (date(2025, 3, 24), 0, 0, 0, 0, 1),
    ]


def test_survival_curve_accounts_for_censored_users(spark, tmp_path):
    activity_spans = [
        ("03-03", "03-03"),
        ("04-07", "04-07"),
        ("04-04", "04-06 23:59"),
        ("04-05", "04-10"),
    ]
    events = [
        feed(user, day) for user, days in enumerate(activity_spans) for day in days
    ]
    events += [message(0, "03-03", source="organic"), feed(9, "03-03", source=None)]
    assert rows(retention.user_survival_curve(spark, write_logs(tmp_path, events))) == [
        ("ads", 0, 4, 1, 1, 0.75),
        ("ads", 2, 2, 1, 0, 0.375),
        ("ads", 5, 1, 0, 1, 0.375),
        ("other", 0, 1, 1, 0, 0.0),
    ]


def test_ctr_significance_uses_user_level_variance(spark, tmp_path):
    events = []
    for user, (source, likes) in enumerate(
        [("ads", 2), ("ads", 0), *[("organic", 0)] * 2]
    ):
        events += [feed(user, "03-03", "view", source)] * 2
        events += [feed(user, "03-03", "like", source)] * likes
    # The CTR variance is 2/1 * (1 + 1) / 4**2 for ads and 0 for organic.
    weekly_df = usage.source_ctr_test(
        spark, write_logs(tmp_path, [*events, feed(1, "03-10")])
    )
    single_user_week = date(2025, 3, 10), 1, 0, 0.0, None, None, None
    assert_close(
        rows(weekly_df), [(MARCH_3, 2, 2, 0.5, 0.0, 0.5, 1.0), single_user_week]
    )


def test_outlier_trimming_iterates_and_keeps_user_at_threshold(spark, tmp_path):
    # The upper IQR fence per iteration is 3 + 2 * 2 = 7, then 2 + 2 * 1 = 4, then 4 again.
    event_counts = [1, 1, 1, 1, 2, 2, 2, 2, 2, 2, 2, 4, 6, 90, 90]
    events = [
        feed(user, "03-03")
        for user, count in enumerate(event_counts)
        for _ in range(count)
    ]
    trimmed_df = users.heavy_user_trimming(spark, write_logs(tmp_path, events))
    assert rows(trimmed_df) == [("feed", MARCH_3, 2, 4.0, 15, 12, 22, 22 / 12)]


def test_alert_episode_spans_metrics_and_missing_quarter_hours(spark, tmp_path):
    events = [feed(1, quarter_hour_at(index)) for index in (*range(9), 8, 8, 12, 13)]
    events.append(message(1, quarter_hour_at(12)))
    episodes = alerting.alert_episodes(spark, write_logs(tmp_path, events))
    assert rows(episodes) == [
        (
            quarter_hour_at(8),
            quarter_hour_at(12),
            2,
            3,
            "messages_sent,messages_users,views",
        )
    ]


def test_top_movers_break_ties_by_name_with_nulls_last(spark, tmp_path):
    events = [feed(1, quarter_hour_at(index)) for index in range(9)]
    events += [
        feed(1, quarter_hour_at(8), os=os) for os in (None, "Web", "Android", "Zune")
    ] * 2
    events += [feed(1, quarter_hour_at(8), source=None, os=None)] * 3
    movers = alerting.alert_top_movers(spark, write_logs(tmp_path, events))
    assert rows(movers, "rank", "os", "source", "change", "total_change") == [
        (1, None, None, 3, 11),
        (2, "Android", "ads", 2, 11),
        (3, "Web", "ads", 2, 11),
    ]


def test_late_rows_withdraw_confirm_and_add_alerts(spark, tmp_path):
    # Each quarter hour has two on-time views unless overridden here with (on-time, late) counts.
    view_overrides = {8: (1, 1), 18: (5, 1), 28: (2, 4)}
    events = []
    for index in range(29):
        on_time_views, late_views = view_overrides.get(index, (2, 0))
        events += [feed(1, quarter_hour_at(index))] * on_time_views
        events += [
            feed(
                1,
                quarter_hour_at(index),
                arrived=quarter_hour_at(index) + 20 * utc.MINUTE,
            )
        ] * late_views
    assert rows(alerting.alert_revisions(spark, write_logs(tmp_path, events))) == [
        ("views", quarter_hour_at(8), 1, 2, "withdrawn"),
        ("views", quarter_hour_at(18), 5, 6, "confirmed"),
        ("views", quarter_hour_at(28), 2, 6, "missed"),
    ]


def test_incident_is_detected_at_end_of_first_alerting_quarter_hour(spark, tmp_path):
    incidents = [
        ("feed", at("03-05 10:05"), at("03-05 10:15")),
        ("msg", at("03-05"), None),
    ]
    write_table(
        tmp_path,
        "incident_labels",
        [(i, *row, "surge") for i, row in enumerate(incidents)],
    )
    detections = alerting.incident_detection(
        spark, write_logs(tmp_path, [feed(1, "03-05 10:06")])
    )
    assert rows(detections, "incident_id", "alerts", "minutes_to_detect") == [
        (0, 2, 10),
        (1, 0, None),
    ]


def test_incident_impact_uses_median_of_prior_days_as_baseline(spark, tmp_path):
    incidents = [
        (day, "msg", at(f"03-0{day} 10:00"), at(f"03-0{day} 11:00"), None)
        for day in (3, 5)
    ]
    write_table(tmp_path, "incident_labels", incidents)
    events = [
        message(1, time)
        for time in ["03-04 10:30"] * 5 + ["03-05 10:00", "03-05 11:00"]
    ]
    impact = alerting.incident_impact(spark, write_logs(tmp_path, events))
    assert rows(impact.where("metric = 'messages_sent'").drop("metric")) == [
        (3, 0, 0, None, None),
        (5, 1, 2, 2.5, -1.5),
    ]


def test_completeness_counts_rows_and_complete_quarter_hours(actions_of):
    events = [feed(1, "03-03 10:00"), feed(1, "03-03 10:00", arrived="03-03 10:20")]
    events += [feed(1, "03-03 11:00")] * 2
    assert rows(delivery.completeness_by_wait(actions_of(events), waits=[5, 6])) == [
        ("feed", 5, 0.75, 0.5),
        ("feed", 6, 1.0, 1.0),
    ]


def test_duplicate_inflation_counts_only_identical_events(spark, tmp_path):
    events = [feed(1, "03-03", os=None, arrived=day) for day in ("03-03", "03-09")]
    events += [feed(1, "03-03"), feed(1, "03-03", "like")]
    assert rows(ingestion.repeat_inflation(spark, write_logs(tmp_path, events))) == [
        (MARCH_3, "likes", 1, 1, 0.0),
        (MARCH_3, "views", 3, 2, 0.5),
    ]


def test_share_shift_with_constant_segment_ctr_is_pure_mix_effect(spark, tmp_path):
    # CTR is 1 for iOS and 0 for the null OS; the iOS share of views drops from 1/2 to 1/4.
    events = [
        feed(1, day, action)
        for day in ("03-03", "03-04")
        for action in ("view", "like")
    ]
    events += [feed(2, day, os=None) for day in ("03-03", "03-04", "03-04", "03-04")]
    effects = usage.ctr_change_breakdown(spark, write_logs(tmp_path, events))
    assert rows(effects, "os", "rate_effect", "mix_effect", "ctr_change") == [
        ("iOS", 0.0, -0.25 * (1 - 0.375), -0.25),
        (None, 0.0, 0.25 * (0 - 0.375), -0.25),
    ]


def test_usage_frequency_covers_last_28_complete_days(spark, tmp_path):
    events = [
        feed(1, "03-17"),
        message(1, "04-13 23:59"),
        feed(2, "03-16 23:59"),
        feed(2, "04-01"),
    ]
    events += [message(2, "04-01"), feed(3, "04-14")]
    frequency = usage.usage_frequency(spark, write_logs(tmp_path, events))
    assert rows(frequency.where("scope = 'app'")) == [
        ("app", 1, 1, 1.0),
        ("app", 2, 1, 0.5),
    ]
