"""Small test cases with hand-computed expected results."""

from datetime import date, datetime, timedelta
from math import nan, sqrt

import pytest

from tallymill.jobs.downsampling import downsample_gauges
from tallymill.plans.metrics.allocation import allocate_site_targets
from tallymill.plans.metrics.breakdowns import metrics_by_tag
from tallymill.plans.metrics.quality import audit_reading_quality
from tallymill.plans.metrics.rates import ratio_metrics
from tallymill.plans.metrics.standings import composite_site_index
from tallymill.plans.sales.backlog import order_backlog
from tallymill.plans.sales.orders import order_moving_metrics, order_period_change
from tallymill.plans.sales.revenue import revenue_cube
from tallymill.plans.series.anomalies import detect_stuck_series
from tallymill.plans.series.indicators import find_leading_indicators
from tallymill.plans.usage.attribution import attribute_purchases
from tallymill.plans.usage.audience import cohort_retention, user_growth_accounting
from tallymill.plans.usage.events import event_sessions, event_window_metrics
from tallymill.plans.usage.releases import compare_app_releases
from tallymill.plans.usage.service import error_budget_burn
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    FAULTS,
    HEAT,
    ORDERS,
    VISITS,
    at,
    on,
    reading,
    target,
    usage_event,
)


def make_order(key, day, price=None, customer=1):
    return {
        "o_orderkey": key,
        "o_custkey": customer,
        "o_orderdate": at(day),
        "o_totalprice": price,
    }


def test_revenue_cube_distinguishes_null_values_from_subtotals(spark, tables):
    input_dir = tables(
        lineitem=[
            {"l_orderkey": key, "l_extendedprice": price, "l_discount": 0.5}
            for key, price in [(1, 10.0), (2, 20.0), (3, 40.0)]
        ],
        orders=[
            make_order(1, "01-01"),
            make_order(2, datetime(2023, 1, 1)),
            make_order(3, "01-01", customer=2),
        ],
        customer=[
            {"c_custkey": 1, "c_nationkey": 0, "c_mktsegment": None},
            {"c_custkey": 2, "c_nationkey": 0, "c_mktsegment": "TOOLS"},
        ],
        nation=[{"n_nationkey": 0, "n_regionkey": 0}],
        region=[{"r_regionkey": 0, "r_name": "EAST"}],
    )
    assert_same_rows(
        revenue_cube(spark, input_dir).filter("segment IS NULL AND order_year IS NULL"),
        [
            (1, "EAST", None, None, 2, 1, 15.0),
            (3, "EAST", None, None, 3, 2, 35.0),
            (5, None, None, None, 2, 1, 15.0),
            (7, None, None, None, 3, 2, 35.0),
        ],
    )


def test_period_change_handles_missing_month_and_negative_base(spark, tables):
    prices = {datetime(2023, 2, 28): 20.0, "01-31": -10.0, "02-01": 5.0, "04-01": 7.0}
    orders = [
        make_order(key, day, price) for key, (day, price) in enumerate(prices.items())
    ]
    assert_same_rows(
        order_period_change(spark, tables(orders=orders)),
        [
            (None, date(2023, 2, 1), 20.0, None, None, None, None),
            (None, on("01-01"), -10.0, None, None, None, None),
            (None, on("02-01"), 5.0, -10.0, 20.0, 1.5, -0.75),
            (None, on("04-01"), 7.0, None, None, None, None),
        ],
    )


def test_moving_metrics_use_calendar_day_windows_and_reset_year_to_date(spark, tables):
    prices = {
        datetime(2023, 12, 31): 28.0,
        "01-06": 56.0,
        "01-07": 84.0,
        "02-03": 112.0,
    }
    orders = [
        make_order(key, day, price) for key, (day, price) in enumerate(prices.items())
    ]
    assert_same_rows(
        order_moving_metrics(
            spark, tables(orders=[*orders, make_order(9, "01-06", nan)])
        ),
        [
            (None, date(2023, 12, 31), 28.0, 28.0, 1.0, 28.0, 28.0),
            (None, on("01-06"), 56.0, 84.0, 3.0, 56.0, 56.0),
            (None, on("01-07"), 84.0, 140.0, 6.0, 140.0, 140.0),
            (None, on("02-03"), 112.0, 112.0, 7.0, 112.0, 252.0),
        ],
    )


def test_ratio_metrics_ignore_unpaired_days_and_weight_sites_by_denominator(
    spark, tables
):
    pairs = [(1, "01-01", 1, 10), (2, "01-01", 45, 90)]
    readings = [reading(site, ORDERS, day, orders) for site, day, orders, _ in pairs]
    readings += [reading(site, VISITS, day, visits) for site, day, _, visits in pairs]
    assert_same_rows(
        ratio_metrics(
            spark, tables(readings=[*readings, reading(1, VISITS, "01-02", 500)])
        ),
        [
            (ORDERS, on("01-01"), 1, 1, 1, 10, 0.1),
            (ORDERS, on("01-01"), 2, 1, 45, 90, 0.5),
            (ORDERS, on("01-01"), None, 2, 46, 100, 0.46),
        ],
    )


def test_quality_audit_counts_each_issue_once_despite_duplicates(spark, tables):
    readings = [
        *[reading(9, VISITS, "01-01 08:00", 1001)] * 3,
        reading(1, VISITS, "01-01 08:00", 1000, received="01-01 09:00"),
        reading(1, VISITS, "01-01 08:00", None, received="01-01 09:00:01"),
        reading(None, VISITS, "01-02", 0, received="01-01 23:00"),
    ]
    input_dir = tables(readings=readings, sites=[{"site_id": 1}])
    (row,) = audit_reading_quality(spark, input_dir).collect()
    assert tuple(row) == (VISITS, on("01-01"), 6, 2, 1, 1, 1, 1, 1, 1)


def test_hourly_metrics_count_duplicates_and_ignore_null_users_and_nan_values(
    spark, tables
):
    entries = [
        ("10:00", 1, 2.0),
        ("10:00", 1, 2.0),
        ("10:59:59", None, nan),
        ("11:00", 2, None),
    ]
    events = [
        {"ts": at(f"01-01 {time}"), "user_id": user, "value": value}
        for time, user, value in entries
    ]
    assert_same_rows(
        event_window_metrics(spark, tables(events=events)),
        [
            (at("01-01 10:00"), None, 3, 1, 4.0, 2.0),
            (at("01-01 11:00"), None, 1, 1, None, None),
        ],
    )


def test_cohort_retention_and_growth_accounting_use_weeks_starting_monday(
    spark, tables
):
    visits = {
        1: ["01-01", "01-07", "01-08"],
        2: ["01-07 23:59", "01-15"],
        3: ["01-08", "01-21"],
    }
    events = [
        usage_event(user, "view", day) for user, days in visits.items() for day in days
    ]
    input_dir = tables(usage_events=[*events, usage_event(None, "view", "01-01")])
    assert_same_rows(
        cohort_retention(spark, input_dir),
        [
            (on("01-01"), 0, 2, 2, 1.0),
            *[(on("01-01"), 1, 2, 1, 0.5), (on("01-01"), 2, 2, 1, 0.5)],
            *[(on("01-08"), 0, 1, 1, 1.0), (on("01-08"), 1, 1, 1, 1.0)],
        ],
    )
    assert_same_rows(
        user_growth_accounting(spark, input_dir),
        [
            (on("01-01"), 2, 2, 0, 0, 0),
            (on("01-08"), 2, 1, 1, 0, 1),
            (on("01-15"), 2, 0, 1, 1, 1),
        ],
    )


def test_burn_rate_uses_seven_day_rolling_window(spark, tables):
    entries = [
        ("01-01", " Error", None),
        ("01-07", "view", 1000),
        ("01-07", "view", 1001),
    ]
    events = [
        usage_event(1, name, day, site_id=1, latency_ms=latency)
        for day, name, latency in [*entries, ("01-08", None, None)]
    ]
    assert_same_rows(
        error_budget_burn(spark, tables(usage_events=events * 2), objective=0.9),
        [
            (1, on("01-01"), 1, 1, 10.0, 10.0),
            (1, on("01-07"), 2, 1, 5.0, 20 / 3),
            (1, on("01-08"), 1, 0, 0.0, 10 / 3),
        ],
    )


def test_downsampled_gauges_use_first_and_last_points_as_open_and_close(spark, tables):
    values = {"01-01 08:00": 5, "01-01 08:59": 9, "01-01 09:00": 1, "01-07 23:00": 4}
    readings = [reading(1, HEAT, time, value) for time, value in values.items()]
    assert_same_rows(
        downsample_gauges(spark, tables(readings=readings)).filter("point_count > 1"),
        [
            ("hour", 1, HEAT, at("01-01 08:00"), 2, 14, 5, 9, 5, 9),
            ("day", 1, HEAT, at("01-01"), 3, 15, 1, 9, 5, 1),
            ("week", 1, HEAT, at("01-01"), 4, 19, 1, 9, 5, 4),
        ],
    )


def test_target_is_allocated_to_descendants_at_any_depth_or_left_unallocated(
    spark, tables
):
    input_dir = tables(
        sites=[
            {"site_id": site, "parent_site_id": parent}
            for site, parent in enumerate([3, 1, 2, 3], 1)
        ],
        readings=[
            reading(site, VISITS, "01-31", value)
            for site, value in enumerate([50, 1, -9, 3], 1)
        ],
        metric_targets=[
            target(1, VISITS, "01-01", 7),
            target(1, VISITS, "02-01", 100, weight=0),
            target(4, VISITS, "02-01", 5),
        ],
    )
    assert_same_rows(
        allocate_site_targets(spark, input_dir),
        [
            (1, VISITS, on("01-01"), None, None, 1.0, 7.0),
            (1, VISITS, on("02-01"), 2, 1, 0.25, 25.0),
            (1, VISITS, on("02-01"), 4, 3, 0.75, 75.0),
        ],
    )


def test_order_stays_open_until_last_line_item_ships(spark, tables):
    shipments = [
        (1, "01-01"),
        (1, "01-02"),
        (1, "01-05"),
        (2, None),
        (2, "01-01"),
        (7, "01-09"),
    ]
    input_dir = tables(
        lineitem=[{"l_orderkey": key, "l_shipdate": at(day)} for key, day in shipments],
        orders=[make_order(1, "01-01 12:00"), make_order(2, "01-02")],
    )
    assert_same_rows(
        order_backlog(spark, input_dir, overdue_days=2),
        [
            (None, on("01-01"), 3, 1, 2, 1, 0, 0.0),
            (None, on("01-02"), 1, 1, 2, 2, 0, 0.5),
            (None, on("01-03"), 0, 0, 2, 2, 0, 1.5),
            (None, on("01-04"), 0, 0, 2, 2, 1, 2.5),
            (None, on("01-05"), 0, 1, 1, 1, 1, 3.0),
        ],
    )


def test_purchase_is_attributed_to_views_in_seven_day_lookback_window(spark, tables):
    views = {
        "01-24 23:59": "/old",
        "01-25": "/a",
        "01-26": "/a",
        "01-31": "/b",
        "02-01": "/now",
    }
    events = [
        usage_event(1, "view", time, page_path=page) for time, page in views.items()
    ]
    events += [usage_event(user, "purchase", "02-01", amount=9) for user in (1, None)]
    assert_same_rows(
        attribute_purchases(spark, tables(usage_events=events * 2)),
        [
            (on("02-01"), "/a", 1, 9, 0, 6.0),
            (on("02-01"), "/b", 1, 0, 9, 3.0),
            (on("02-01"), None, 1, 9, 9, 9.0),
        ],
    )


def test_release_comparison_uses_paired_differences_for_shared_users(spark, tables):
    def make_event(user, version, latency):
        device = {"platform": "phone", "app_version": version}
        return usage_event(user, "view", "01-01", latency_ms=latency, device=device)

    # Latency varies by hundreds of milliseconds between users, but rises by 4 or 6 ms for each one.
    events = [make_event(user, "1.9", 100 * user) for user in range(30)]
    events += [
        make_event(user, "1.10", 100 * user + 4 + 2 * (user % 2)) for user in range(30)
    ]
    result_df = compare_app_releases(
        spark, tables(usage_events=[*events, make_event(1, "2.0", 7)])
    )
    assert_same_rows(
        result_df.filter("measure = 'latency'").drop("platform", "measure"),
        [
            ("1.9", 30, 1450.0, None, None, None),
            ("1.10", 30, 1455.0, "1.9", 1 / sqrt(30), True),
            ("2.0", 1, 7.0, "1.10", None, None),
        ],
    )


def test_finds_leading_indicator_with_two_day_lag(spark, tables):
    def make_series(metric_id, value_fn):
        return [
            reading(1, metric_id, at("01-01") + timedelta(n), value_fn(n))
            for n in range(40)
        ]

    readings = make_series(VISITS, lambda day: (day + 2) ** 2 % 11 + 50 * (day % 7))
    readings += make_series(ORDERS, lambda day: 3 * (day**2 % 11)) + make_series(
        FAULTS, lambda day: day
    )
    rows = find_leading_indicators(spark, tables(readings=readings)).collect()
    assert len(rows) == 2 * 6
    best = max(rows, key=lambda row: row.mean_correlation)
    assert tuple(best) == (VISITS, ORDERS, 2, 1, 31, pytest.approx(1))


def test_metrics_by_tag_normalizes_tags_and_uses_latest_reading(spark, tables):
    def make_tagged_reading(site, day, value, *tags):
        entries = [{"tag_key": key, "tag_value": text} for key, text in tags]
        return reading(site, VISITS, day, value, tags=entries)

    readings = [
        make_tagged_reading(1, "01-01", 99, ("old", "x")),
        make_tagged_reading(1, "01-01", 2, ("crew", "b"), (" Crew", "a")),
        make_tagged_reading(1, "01-02", 4, ("CREW", "a"), ("shift", None)),
        make_tagged_reading(2, "01-01", 9, ("crew", "a")),
        make_tagged_reading(2, "01-02", 7, (" ", "blank")),
    ]
    assert_same_rows(
        metrics_by_tag(spark, tables(readings=readings)).drop("metric_id"),
        [("crew", "a", 3, 2, 5.0), ("shift", None, 1, 1, 4.0), (None, None, 1, 1, 7.0)],
    )


def test_gap_of_exactly_thirty_minutes_starts_new_session(spark, tables):
    entries = [
        ("10:00", "view", 1.0),
        *[("10:29", "purchase", 2.0)] * 2,
        ("10:59", "Purchase", nan),
    ]
    events = [
        {
            "event_id": 1,
            "user_id": 7,
            "ts": at(f"01-01 {time}"),
            "event_type": event_type,
            "value": value,
        }
        for time, event_type, value in entries
    ]
    assert_same_rows(
        event_sessions(spark, tables(events=events)),
        [
            (7, at("01-01 10:00"), at("01-01 10:29"), 3, 2, 5.0),
            (7, at("01-01 10:59"), at("01-01 10:59"), 1, 0, None),
        ],
    )


def test_stuck_series_requires_five_consecutive_equal_values(spark, tables):
    values = [1] * 4 + [0] * 5 + [1] * 6
    readings = [
        reading(1, HEAT, f"01-{day:02d}", value) for day, value in enumerate(values, 1)
    ]
    assert_same_rows(
        detect_stuck_series(spark, tables(readings=readings)),
        [(1, HEAT, at("01-05"), at("01-10"), 5, 0), (1, HEAT, at("01-10"), None, 6, 1)],
    )


def test_site_index_ranks_ties_equally_and_fewer_faults_higher(spark, tables):
    totals = {ORDERS: [30, 30, 10, 5], FAULTS: [8, 2]}
    readings = [
        reading(site, metric, "01-01", value)
        for metric, values in totals.items()
        for site, value in enumerate(values, 1)
    ]
    assert_same_rows(
        composite_site_index(spark, tables(readings=readings)).drop("metric_month"),
        [
            (1, 2, ORDERS, FAULTS, 75.0),
            (2, 2, ORDERS, ORDERS, 100.0),
            (3, 1, ORDERS, ORDERS, 50.0),
            (4, 1, ORDERS, ORDERS, 25.0),
        ],
    )
