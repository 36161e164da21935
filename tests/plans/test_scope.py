"""Tests for reports scoped to a date range."""

import re
from datetime import date, datetime, timedelta

import pytest

from tallymill.catalog import QUERIES
from tallymill.cli import main
from tallymill.plans.metrics.quality import reporting_coverage
from tallymill.plans.scope import Scope
from tallymill.plans.series.anomalies import detect_metric_anomalies
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.tables import VISITS, on, reading

SCOPE = Scope(on("02-01"), on("03-09"))

# Each report's period column, and the start dates of the first and last periods overlapping the scope.
DAY_RANGE = on("02-01"), on("03-09")
WEEK_RANGE = on("01-29"), on("03-04")
MONTH_RANGE = on("02-01"), on("03-01")
PERIOD_BOUNDS_BY_QUERY = {
    "audit_reading_quality": ("received_day", DAY_RANGE),
    "target_pacing": ("metric_day", DAY_RANGE),
    "counter_increase": ("metric_day", DAY_RANGE),
    "gauge_time_weighted_mean": ("metric_day", DAY_RANGE),
    "fill_series_gaps": ("metric_day", DAY_RANGE),
    "detect_metric_anomalies": ("metric_day", DAY_RANGE),
    "nowcast_daily_totals": ("as_of_day", DAY_RANGE),
    "event_window_metrics": ("window_start", DAY_RANGE),
    "active_users": ("activity_day", DAY_RANGE),
    "conversion_funnel": ("start_day", DAY_RANGE),
    "error_budget_burn": ("service_day", DAY_RANGE),
    "order_moving_metrics": ("order_day", DAY_RANGE),
    "user_growth_accounting": ("week_start", WEEK_RANGE),
    "cohort_retention": ("cohort_week", WEEK_RANGE),
    "order_period_change": ("order_month", MONTH_RANGE),
    "attribute_purchases": ("purchase_month", MONTH_RANGE),
    "metrics_by_territory_as_of": ("metric_month", MONTH_RANGE),
    "ratio_metrics": ("metric_month", MONTH_RANGE),
    "rate_change_decomposition": ("metric_month", MONTH_RANGE),
    "rank_sites": ("metric_month", MONTH_RANGE),
    "change_contribution": ("metric_month", MONTH_RANGE),
    "like_for_like_growth": ("metric_month", MONTH_RANGE),
}


@pytest.mark.parametrize("name", PERIOD_BOUNDS_BY_QUERY)
def test_scoped_result_matches_filtered_full_result(spark, awkward_dir, name):
    result = QUERIES[name](spark, awkward_dir, scope=SCOPE)
    period_col, (first, last) = PERIOD_BOUNDS_BY_QUERY[name]

    def get_period_start(values):
        row = dict(zip(result.columns, values))
        start = (
            row[period_col].date()
            if isinstance(row[period_col], datetime)
            else row[period_col]
        )
        return start + timedelta(weeks=row.get("week_no", 0))

    expected = [
        row
        for row in run_reference_sql(name, awkward_dir)
        if first <= get_period_start(row) <= last
    ]
    assert expected
    assert_same_rows(result, expected)


def test_report_without_periods_reads_only_rows_in_scope(spark, tables):
    days = ("01-31 23:59", "02-01", "03-09 23:59", "03-10")
    input_dir = tables(readings=[reading(1, VISITS, day, 1) for day in days])
    coverage_df = reporting_coverage(spark, input_dir, scope=SCOPE)
    assert_same_rows(coverage_df["first_day", "last_day"], [DAY_RANGE])


def test_date_range_and_lookback_are_pushed_down_to_scan(spark, tables, capsys):
    detect_metric_anomalies(spark, tables(), history_weeks=4, scope=SCOPE).explain(
        "formatted"
    )
    pushed_filters = re.findall(r"(\w+)\(observed_at,([\d-]+)", capsys.readouterr().out)
    assert pushed_filters == [
        ("GreaterThanOrEqual", "2024-01-04"),
        ("LessThan", "2024-03-10"),
    ]


def test_scope_expands_to_period_boundaries():
    scope = Scope(on("01-10"), on("02-10"))
    assert scope.months(before=1) == Scope(date(2023, 12, 1), on("02-29"))
    assert scope.weeks() == Scope(on("01-08"), on("02-11"))
    assert Scope(to_day=on("12-05")).months().widened(3, 1) == Scope(
        None, date(2025, 1, 1)
    )
    with pytest.raises(ValueError):
        Scope(on("01-02"), on("01-01"))


def test_cli_accepts_date_range(spark, tables, capsys):
    input_dir = tables(
        readings=[reading(1, VISITS, day, 1) for day in ("01-05", "01-06")]
    )
    main(
        [
            "run",
            "audit_reading_quality",
            "--input",
            input_dir,
            "--from-day",
            "2024-01-06",
        ],
        spark,
    )
    assert re.findall(r"2024-01-\d+", capsys.readouterr().out) == ["2024-01-06"]
