"""Tests for nowcasting daily totals that are incomplete due to late-arriving data."""

from datetime import timedelta
from random import Random

import pytest

from tallymill.plans.series.nowcast import nowcast_daily_totals
from tests.support.compare import assert_same_rows
from tests.support.tables import HEAT, VISITS, at, on, reading


def test_incomplete_total_is_scaled_by_historical_growth_factors(spark, tables):
    readings = [
        reading(1, VISITS, "01-01", 100),
        reading(2, VISITS, "01-01", 50, "01-02"),
        reading(1, VISITS, "01-01", 130, "01-03"),
        reading(3, VISITS, "01-01", 999, "01-04"),
        *[reading(1, VISITS, "01-03", 200, "01-02")] * 3,
        reading(2, VISITS, "01-03", 20),
        reading(2, VISITS, "01-03", None, "01-04"),
        reading(1, VISITS, "01-04", 64),
        reading(2, VISITS, "01-04", -999),
        reading(None, VISITS, "01-04", 7),
        reading(1, HEAT, "01-04", 7),
    ]
    result = nowcast_daily_totals(spark, tables(readings=readings), settle_days=2)
    assert_same_rows(
        result.drop("metric_id"),
        [
            (on("01-01"), on("01-01"), 100, 100, 180),
            (on("01-01"), on("01-02"), 150, 150, 180),
            (on("01-01"), on("01-03"), 180, 180, 180),
            (on("01-03"), on("01-03"), 220, 220 * 150 / 100 * 180 / 150, None),
            (on("01-03"), on("01-04"), 200, 200 * 180 / 150, None),
            (on("01-04"), on("01-04"), 64, 64 * 350 / 320 * 180 / 150, None),
        ],
    )


def make_late_readings():
    """Generate 40 days of readings for 40 sites, about a third arriving up to four days late."""
    rng = Random(1)
    days = [at("01-01") + timedelta(offset) for offset in range(40)]
    delays = [timedelta(delay_days) for delay_days in (*[0] * 8, 1, 2, 3, 4)]
    return [
        reading(site, VISITS, day, rng.randint(80, 120), day + rng.choice(delays))
        for day in days
        for site in range(40)
    ]


def test_estimates_have_less_than_half_the_error_of_known_totals(spark, tables):
    result = nowcast_daily_totals(
        spark, tables(readings=make_late_readings()), settle_days=4
    )
    error_exprs = (
        f"double(sum(abs({prefix}_value - settled_value)))"
        for prefix in ("estimated", "known")
    )
    estimated_error, known_error = (
        result.filter("metric_day > '2024-01-07'").selectExpr(*error_exprs).first()
    )
    assert estimated_error < known_error / 2


def test_later_arrivals_do_not_change_past_estimates(spark, tables):
    readings = make_late_readings()
    readings_before_cutoff = [
        row for row in readings if row["received_at"] < at("01-21")
    ]
    partial_df, full_df = (
        nowcast_daily_totals(spark, tables(readings=rows), history_days=5).drop(
            "settled_value"
        )
        for rows in (readings_before_cutoff, readings)
    )
    assert_same_rows(partial_df, full_df.filter("as_of_day < '2024-01-21'"))


def test_rejects_zero_history_days(spark, tables):
    with pytest.raises(ValueError, match="history_days"):
        nowcast_daily_totals(spark, tables(), history_days=0)
