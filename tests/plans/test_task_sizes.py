"""Tests that task count scales with row count, so that task size stays bounded."""

from datetime import timedelta

import pytest

from tallymill.operators.skew import TASK_ROWS_SETTING
from tallymill.plans.series.alerts import alert_episodes
from tallymill.plans.series.anomalies import detect_stuck_series
from tallymill.plans.series.imputation import impute_missing_flows
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import VISITS, at, to_decimal, reading
from tests.support.work import work_done


def test_imputation_task_count_accounts_for_missing_days(spark, tables, use_settings):
    readings = [
        reading(site, VISITS, at("01-01") + timedelta(day), site + day)
        for site in range(60)
        for day in (0, 1, 2, 99)
    ]
    input_dir = tables(readings=readings)
    expected = impute_missing_flows(spark, input_dir, min_known_days=2).collect()
    use_settings({TASK_ROWS_SETTING: "300"})
    with work_done(spark) as stats:
        assert_same_rows(
            impute_missing_flows(spark, input_dir, min_known_days=2), expected
        )
    assert (len(expected), stats.most_tasks) == (6000, 20)


@pytest.mark.parametrize("report", [detect_stuck_series, alert_episodes])
def test_run_detection_task_count_scales_with_row_count(
    spark, tables, use_settings, report
):
    readings = [
        reading(site, VISITS, at("01-01") + timedelta(day), value)
        for site in range(60)
        for day, value in enumerate([1, 2, *[7] * 5, 3, *[7] * 4, 4, 9, 5])
    ]
    rule_fields = {"comparator": "above", "threshold": to_decimal(6), "min_points": 1}
    input_dir = tables(
        readings=readings, alert_rules=[dict(rule_fields, rule_id=1, metric_id=VISITS)]
    )
    use_settings({TASK_ROWS_SETTING: "45"})
    with work_done(spark) as stats:
        assert_matches_sql(report(spark, input_dir), report, input_dir)
    assert stats.most_tasks == 20
