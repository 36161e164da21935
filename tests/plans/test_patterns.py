"""Known-answer tests for period detection, imputation, error slices and time to first purchase."""

from collections import defaultdict
from datetime import timedelta
from math import sin, sqrt, tau
from random import Random
from statistics import fmean

import pytest

from tallymill.plans.series.cycles import detect_series_periods
from tallymill.plans.series.imputation import impute_missing_flows
from tallymill.plans.usage.faults import explain_error_slices
from tallymill.plans.usage.first_purchase import time_to_first_purchase
from tests.support.compare import assert_same_rows
from tests.support.tables import FAULTS, HEAT, ORDERS, at, on, reading, usage_event


def test_detects_known_period_in_irregularly_sampled_series(spark, tables):
    rng = Random(1)
    times = sorted(rng.uniform(0, 60) for _ in range(200))

    def make_series(site, metric, value_fn, days=times):
        return [
            reading(site, metric, at("01-01") + timedelta(t), round(value_fn(t), 3))
            for t in days
        ]

    readings = [
        *make_series(1, HEAT, lambda t: 50 + 9 * sin(tau * t / 11.25)),
        *make_series(1, ORDERS, lambda t: 10**14 + round(9 * sin(tau * t / 7))),
        *make_series(1, HEAT, lambda t: 5000, days=[0.5]),
        *make_series(2, HEAT, lambda t: 4),
        *make_series(3, HEAT, sin, days=times[::8]),
        *make_series(4, HEAT, sin, days=[t for t in times if t < 13]),
    ]
    result = detect_series_periods(spark, tables(readings=readings))
    weekly, non_weekly = sorted(result.collect())
    assert (weekly[:4], non_weekly[:4]) == ((1, ORDERS, 200, 7), (1, HEAT, 200, 11.25))
    assert weekly.weekly_power == weekly.period_power == pytest.approx(1, abs=0.15)
    assert non_weekly.weekly_power < 0.1


def make_flow_readings(site, metric, value_fn, days):
    return [
        reading(site, metric, at("01-01") + timedelta(day), value_fn(day))
        for day in days
    ]


def test_imputation_beats_weekday_mean_baseline_on_held_out_days(spark, sample_dir):
    rows = impute_missing_flows(spark, sample_dir).collect()
    known_values = defaultdict(list)
    for row in rows:
        assert 0 <= row.filled_value < float("inf")
        if row.day_kind == "known":
            assert row.filled_value == float(row.actual_value)
            known_values[row[:2]].append(row.filled_value)
            known_values[*row[:2], row.metric_day.weekday()].append(row.filled_value)

    def sum_scaled_errors(predict):
        return sum(
            abs(predict(row) - float(row.actual_value)) / fmean(known_values[row[:2]])
            for row in held_out
        )

    def predict_weekday_mean(row):
        return fmean(
            known_values[*row[:2], row.metric_day.weekday()] or known_values[row[:2]]
        )

    held_out = [
        row for row in rows if row.day_kind == "held_out" and any(known_values[row[:2]])
    ]
    assert len(held_out) > 1000 and sum_scaled_errors(
        lambda row: row.filled_value
    ) < 0.85 * sum_scaled_errors(predict_weekday_mean)


def test_imputation_uses_weekday_and_site_effects_without_leaking_held_out_days(
    spark, tables
):
    def run_imputation(held_out_value):
        def get_order_count(day):
            is_held_out = (1 + ORDERS + (on("01-01") + timedelta(day)).day) % 10 == 0
            return held_out_value if is_held_out else 0 if day % 7 == 6 else 100

        readings = [
            *make_flow_readings(
                1, ORDERS, get_order_count, [*range(21), *range(22, 50), 400]
            ),
            *make_flow_readings(
                1, FAULTS, lambda day: 12 if day == 21 else 10, range(27)
            ),
            *make_flow_readings(
                2, ORDERS, lambda day: 50 * (day < 40), [*range(45), *range(47, 50)]
            ),
        ]
        result = impute_missing_flows(spark, tables(readings=readings)).collect()
        return {
            (*row[:2], (row[2] - on("01-01")).days): (row[3], row[5]) for row in result
        }

    imputed = run_imputation(held_out_value=100)
    assert imputed == run_imputation(held_out_value=9000)
    assert imputed.keys() == {(1, ORDERS, n) for n in range(401)} | {
        (2, ORDERS, n) for n in range(50)
    }
    assert imputed[1, ORDERS, 16] == ("held_out", pytest.approx(100, abs=1))
    assert imputed[1, ORDERS, 21] == ("missing", pytest.approx(110, abs=1))
    assert imputed[1, ORDERS, 200] == ("missing", pytest.approx(100, abs=1))
    assert imputed[1, ORDERS, 202] == imputed[2, ORDERS, 45] == ("missing", 0)


def test_error_slices_explained_by_a_broader_slice_are_pruned(spark, tables):
    def make_events(count, slow_count, platform, page):
        dimensions = {
            "device": {"platform": platform, "app_version": None},
            "page_path": page,
        }
        latencies = [1001] * slow_count + [1000] * (count - slow_count)
        return [
            usage_event(1, "view", "01-01", latency_ms=latency, **dimensions)
            for latency in latencies
        ]

    events = [
        *make_events(10, 10, "phone", "/pay"),
        *make_events(10, 0, "phone", "/"),
        *make_events(10, 5, "tablet", "/pay"),
        *make_events(10, 5, "tablet", None),
        *make_events(4, 4, "watch", "/"),
        *make_events(28, 0, "desktop", "/"),
    ]
    assert_same_rows(
        explain_error_slices(spark, tables(usage_events=events + events[:3])),
        [
            (None, "phone", None, None, None, 20, 10, 0.5, 1.5),
            (None, "tablet", None, None, None, 20, 10, 0.5, 1.5),
            (None, None, None, "/pay", None, 20, 15, 0.75, 2.25),
            (None, "phone", None, "/pay", None, 10, 10, 1.0, 3.0),
        ],
    )


def test_time_to_first_purchase_matches_hand_computed_values(spark, tables):
    def make_user_events(user_id, platform, first_seen_at, purchased_at=None):
        first_event = usage_event(
            user_id, "view", first_seen_at, device={"platform": platform}
        )
        return [
            first_event,
            *(
                [usage_event(user_id, " Purchase", purchased_at)]
                if purchased_at
                else []
            ),
        ]

    events = [
        *make_user_events(1, "phone", "01-01", purchased_at="01-01"),
        *make_user_events(2, "phone", "01-01 23:59", purchased_at="01-03"),
        *make_user_events(3, None, "01-04"),
        *make_user_events(4, None, "01-01", purchased_at="01-05"),
    ]
    # Log-rank z: one purchase on day 0 (4 at risk, 2 on phones) and one on day 2 (2 at risk, 1 on a phone).
    z = (2 - 1 / 2 - 1 / 2) / sqrt(1 / 4 + 1 / 4)
    assert_same_rows(
        time_to_first_purchase(spark, tables(usage_events=events)),
        [
            ("phone", 0, 2, 1, 0, 0.5, z),
            ("phone", 2, 1, 1, 0, 0.0, z),
            (None, 1, 2, 0, 1, 1.0, -z),
            (None, 4, 1, 1, 0, 0.0, -z),
        ],
    )
    single_platform_df = time_to_first_purchase(spark, tables(usage_events=events[:4]))
    assert {row.log_rank_z for row in single_platform_df.collect()} == {None}
