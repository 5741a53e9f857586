"""Test the rolling IQR anomaly detector against known values and a pandas reference."""

import math
import random

import pandas as pd
import pytest

from tests.support import assert_close, rows
from tidewatch.operators import alerts
from tidewatch.operators.detector import DEFAULT_DETECTOR, Detector

HISTORY = [10, 12, 11, 13, 12, 14, 11, 13, 12, 15, 12]


def create_series_df(spark, **values_by_metric):
    points = [
        (metric, ts, None if value is None else float(value))
        for metric, values in values_by_metric.items()
        for ts, value in enumerate(values)
    ]
    return spark.createDataFrame(points, "metric string, ts int, value double")


def test_chart_band_matches_known_values(spark):
    band_df = DEFAULT_DETECTOR.chart_band(
        create_series_df(spark, m=[*HISTORY, 30]), ["metric"]
    )
    assert_close(
        rows(band_df.where("ts IN (3, 4, 7, 11)"), "ts", "q25", "q75", "low", "high"),
        [
            (3, None, None, None, None),
            (4, None, None, 8.0, 15.5),
            (7, 11.0, 12.5, 8.5, 16.0),
            (11, 12.0, 13.5, 8.75, 16.25),
        ],
    )


def test_latest_point_outliers_alert_with_direction_and_deviation(spark):
    series_df = create_series_df(
        spark,
        surge=[*HISTORY, 30],
        slump=[*HISTORY, 3],
        on_the_fence=[*HISTORY, 16.25],
        missing=[*HISTORY, None],
        not_a_number=[*HISTORY, math.nan],
        too_short=[5] * 6 + [500],
        just_long_enough=[5] * 7 + [6],
        from_zero=[0] * 7 + [3],
        still_high=[5] * 7 + [50, 50],
        falling_but_high=[5] * 7 + [50, 40],
    )
    alerts_df = alerts.build_alerts(alerts.check_latest_points(series_df))
    assert_close(
        rows(alerts_df, "metric", "direction", "deviation"),
        [
            ("surge", "peak", 1.5),
            ("slump", "drop", 0.75),
            ("just_long_enough", "peak", 0.2),
            ("from_zero", "peak", None),
            ("still_high", "flat", 0.0),
            ("falling_but_high", "drop", 0.2),
        ],
    )
    messages = dict(rows(alerts_df, "metric", "message"))
    assert all(
        substring in messages["surge"]
        for substring in ("🟢" * 5, "peak", "surge", "30.00", "150%")
    )
    assert "🔴" * 5 in messages["slump"] and "🟡" * 5 in messages["still_high"]
    assert "n/a" in messages["from_zero"]


def generate_noisy_values(seed):
    rng = random.Random(seed)
    return [
        None if rng.random() < 0.04 else round(rng.lognormvariate(2, 0.6))
        for _ in range(80)
    ]


@pytest.mark.parametrize(
    "detector", [Detector(0.0, 1), Detector(1.5, 4), Detector(2.0, 7)]
)
def test_chart_band_is_centered_mean_of_rolling_iqr_bounds(spark, detector):
    values = generate_noisy_values(detector.history)
    window = pd.Series(values, dtype=float).rolling(detector.history, closed="left")
    upper_bound = window.quantile(0.75) + detector.iqr_factor * (
        window.quantile(0.75) - window.quantile(0.25)
    )
    high = upper_bound.rolling(detector.history, min_periods=1, center=True).mean()
    expected = [
        (ts, None if math.isnan(value) else value) for ts, value in high.items()
    ]
    band_df = detector.chart_band(create_series_df(spark, m=values), ["metric"])
    assert_close(rows(band_df, "ts", "high"), expected)


@pytest.mark.parametrize("detector", [Detector(1.0, 4), Detector(2.0, 7)])
def test_full_history_check_matches_live_checks_on_trailing_windows(spark, detector):
    values = generate_noisy_values(11)
    trailing_windows = {
        f"{end:02d}": values[: end + 1][-detector.span :] for end in range(len(values))
    }
    live_df = alerts.check_latest_points(
        create_series_df(spark, **trailing_windows), detector
    )
    replayed_df = detector.check(create_series_df(spark, m=values), ["metric"])
    expected = [
        (int(end), *check_result)
        for end, *check_result in rows(live_df, "metric", "low", "high", "alert")
    ]
    assert any(alert for *_, alert in expected)
    assert_close(rows(replayed_df, "ts", "low", "high", "alert"), expected)


@pytest.mark.parametrize(
    "settings", [(-1.0, 7), (math.nan, 7), (math.inf, 7), (2.0, 0)]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Detector(*settings)
