"""Small hand-computed examples that specify the expected behavior of each report."""

from datetime import timedelta

from tallymill.plans.metrics import (
    breakdowns,
    changes,
    pacing,
    quality,
    rates,
    standings,
)
from tallymill.plans.series import alerts, anomalies, counters, gauges
from tallymill.plans.usage import audience, conversion
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    FAULTS,
    HEAT,
    METER,
    ORDERS,
    VISITS,
    at,
    on,
    reading,
    make_rule,
    site_change,
    target,
    usage_event,
)

JANUARY, FEBRUARY = on("01-01"), on("02-01")


def make_series_readings(metric_id, values, site_id=1):
    return [reading(site_id, metric_id, time, value) for time, value in values.items()]


def make_per_site_readings(metric_id, day, values):
    return [
        reading(site, metric_id, day, value)
        for site, value in enumerate(values, start=1)
    ]


def test_counter_reset_adds_post_reset_value(spark, tables):
    values = {
        "01-01": 100,
        "01-03 08:00": 130,
        "01-03 08:10": 5,
        "01-03 09:00": -999,
        "01-04": 6,
    }
    assert_same_rows(
        counters.counter_increase(
            spark, tables(readings=make_series_readings(METER, values))
        ),
        [(1, METER, on("01-03"), 2, 1, 35), (1, METER, on("01-04"), 1, 0, 1)],
    )


def test_gauge_value_is_carried_forward_for_at_most_one_day(spark, tables):
    readings = make_series_readings(HEAT, {"01-01 12:00": 10, "01-01 18:00": 40})
    assert_same_rows(
        gauges.gauge_time_weighted_mean(spark, tables(readings=readings)),
        [(1, HEAT, on("01-01"), 12 * 3600, 25), (1, HEAT, on("01-02"), 18 * 3600, 40)],
    )


def test_only_short_gaps_are_filled(spark, tables):
    readings = make_series_readings(HEAT, {"01-01": 10, "01-03": 20, "01-11": 30})
    assert_same_rows(
        gauges.fill_series_gaps(spark, tables(readings=readings)).drop(
            "site_id", "metric_id"
        ),
        [
            (on("01-01"), False, 10, 10),
            (on("01-02"), True, 10, 15),
            (on("01-03"), False, 20, 20),
            (on("01-11"), False, 30, 30),
        ],
    )


def test_alert_fires_on_second_breach_and_clears_at_threshold(spark, tables):
    values = {"01-01": 51, "01-02": 70, "01-03": 60, "01-04": 50, "01-05": 99}
    rules = [make_rule(8, HEAT, "above", 50, min_points=2)]
    assert_same_rows(
        alerts.alert_episodes(
            spark,
            tables(readings=make_series_readings(HEAT, values), alert_rules=rules),
        ),
        [(8, 1, at("01-01"), at("01-02"), at("01-04"), 3, 70)],
    )


def test_value_exactly_at_threshold_is_not_an_anomaly(spark, tables):
    baseline = {at("01-01") + timedelta(weeks=week): 100 for week in range(4)}
    readings = make_series_readings(
        VISITS, baseline | {"01-29": 150}
    ) + make_series_readings(VISITS, baseline | {"01-29": 150.5}, 2)
    assert_same_rows(
        anomalies.detect_metric_anomalies(spark, tables(readings=readings)),
        [(2, VISITS, on("01-29"), 150.5, 4, 100, 0)],
    )


def test_level_shift_detects_sustained_change_but_not_spikes_or_weekends(spark, tables):
    baseline = {
        at("01-01") + timedelta(days=day): 70 if day % 7 < 5 else 7 for day in range(70)
    }
    doubled = {
        time: value * 2 for time, value in baseline.items() if time >= at("02-01")
    }
    readings = make_series_readings(VISITS, baseline | doubled) + make_series_readings(
        VISITS, baseline | {at("02-01"): 900}, 2
    )
    assert_same_rows(
        anomalies.detect_level_shifts(spark, tables(readings=readings)),
        [(1, VISITS, FEBRUARY, "up", 1, 52, 104)],
    )


def test_readings_use_territory_as_of_observation_time(spark, tables):
    input_dir = tables(
        readings=make_series_readings(
            VISITS, {"01-01": 1, "01-09": 2, "01-10": 4, "01-20": 8}
        ),
        site_changes=[
            site_change(1, "insert", "01-05", "north"),
            site_change(1, "update", "01-10", "south", received="06-01"),
            site_change(1, "delete", "01-20"),
        ],
    )
    assert_same_rows(
        breakdowns.metrics_by_territory_as_of(spark, input_dir).select(
            "territory", "total_value"
        ),
        [(None, 9), ("north", 2), ("south", 4)],
    )


def test_top_sites_include_ties_and_previous_rank(spark, tables):
    readings = make_per_site_readings(
        FAULTS, "01-01", [9, None, 1]
    ) + make_per_site_readings(FAULTS, "02-01", [1, 1, 2])
    ranks_df = standings.rank_sites(spark, tables(readings=readings), top=1)
    assert_same_rows(
        ranks_df.drop("metric_id", "total_value"),
        [
            (JANUARY, 3, 1, 0.1, None),
            (FEBRUARY, 1, 1, 0.25, 2),
            (FEBRUARY, 2, 1, 0.25, None),
        ],
    )


def test_concentration_of_equal_and_unequal_sites(spark, tables):
    readings = make_per_site_readings(VISITS, "01-01", [5, 5]) + make_per_site_readings(
        VISITS, "02-01", [1, 3, 0]
    )
    assert_same_rows(
        standings.metric_concentration(spark, tables(readings=readings)),
        [
            (VISITS, JANUARY, 2, 10, 0.5, 0, 0.5),
            (VISITS, FEBRUARY, 2, 4, 0.75, 0.25, 0.625),
        ],
    )


def test_change_is_decomposed_by_site_movement(spark, tables):
    readings = make_per_site_readings(
        VISITS, "01-01", [10, 5, None]
    ) + make_per_site_readings(VISITS, "02-01", [12, None, 7])
    input_dir = tables(readings=readings)
    assert_same_rows(
        changes.change_contribution(spark, input_dir).drop("metric_id", "metric_month"),
        [
            ("up", 1, 2, 0.5, 1),
            ("stopped", 1, -5, -1.25, 2),
            ("started", 1, 7, 1.75, 3),
        ],
    )
    assert_same_rows(
        changes.like_for_like_growth(spark, input_dir),
        [(VISITS, FEBRUARY, 1, 12, 10, 4 / 15, 0.2)],
    )


def test_rate_decomposition_handles_simpsons_paradox(spark, tables):
    readings = make_per_site_readings(
        VISITS, "01-01", [900, 100]
    ) + make_per_site_readings(ORDERS, "01-01", [450, 10])
    readings += make_per_site_readings(
        VISITS, "02-01", [100, 900]
    ) + make_per_site_readings(ORDERS, "02-01", [60, 180])
    assert_same_rows(
        rates.rate_change_decomposition(spark, tables(readings=readings)),
        [(ORDERS, FEBRUARY, 2, 0.46, 0.24, 0.1, -0.32, 0)],
    )


def test_pacing_projects_monthly_total_from_elapsed_days(spark, tables):
    input_dir = tables(
        readings=make_series_readings(VISITS, {"02-01": 10, "02-04": 10}),
        metric_targets=[target(1, VISITS, "02-01", 290)],
    )
    assert_same_rows(
        pacing.target_pacing(spark, input_dir).drop(
            "site_id", "metric_id", "target_value"
        ),
        [(on("02-01"), 10, 290, True), (on("02-04"), 20, 145, False)],
    )


def test_retracted_reading_counts_as_gap_and_late_arrival(spark, tables):
    readings = make_series_readings(
        VISITS, {"01-01": 1, "01-02": 1, "01-04": 1, "01-05": 1}
    )
    input_dir = tables(
        readings=[*readings, reading(1, VISITS, "01-02", None, received="01-09")]
    )
    assert_same_rows(
        quality.reporting_coverage(spark, input_dir),
        [(1, VISITS, on("01-01"), on("01-05"), 3, 1, 2, 0.6)],
    )
    assert_same_rows(
        quality.arrival_delay_profile(spark, input_dir),
        [(VISITS, 0, 3, 0.75), (VISITS, 7, 1, 1)],
    )


def test_active_users_use_7_and_28_day_trailing_windows(spark, tables):
    user_by_day = {"01-01": 1, "01-07": 2, "01-08": 2, "01-29": 3}
    events = [usage_event(user, "view", day) for day, user in user_by_day.items()]
    assert_same_rows(
        audience.active_users(spark, tables(usage_events=events)),
        [
            (on("01-01"), 1, 1, 1, 1, 1),
            (on("01-07"), 1, 2, 2, 1, 0.5),
            (on("01-08"), 1, 1, 2, 0, 0.5),
            (on("01-29"), 1, 1, 2, 1, 0.5),
        ],
    )


def test_funnel_steps_must_be_strictly_ordered_and_within_one_day(spark, tables):
    step_times_by_user = {
        1: ["01-01 10:00", "01-01 11:00", "01-02 10:00"],
        2: ["01-01 10:00", "01-01 10:00", "01-01 12:00"],
        3: ["01-01 10:00", "01-01 11:00", "01-02 10:00:01"],
        4: ["01-01 10:00", "01-01 12:00", "01-01 11:00"],
    }
    events = [
        usage_event(user, name, time)
        for user, times in step_times_by_user.items()
        for name, time in zip(conversion.FUNNEL_STEPS, times)
    ]
    assert_same_rows(
        conversion.conversion_funnel(spark, tables(usage_events=events)),
        [(JANUARY, 4, 3, 1, 0.25, 86400)],
    )
