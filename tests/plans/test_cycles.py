"""Tests for how period detection partitions its work, which must not affect the results."""

from datetime import timedelta

import pytest

from tallymill.operators.skew import HOT_KEY_ROWS_SETTING, TASK_ROWS_SETTING
from tallymill.plans.series import cycles
from tallymill.plans.series.cycles import detect_series_periods
from tests.support.compare import assert_matches_sql
from tests.support.tables import HEAT, at, reading
from tests.support.work import work_done

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"


def make_sawtooth_readings(site, days, period):
    return [
        reading(site, HEAT, at("01-01") + timedelta(day), day % period)
        for day in range(days)
    ]


@pytest.fixture
def readings():
    return [
        row
        for site in range(20)
        for row in make_sawtooth_readings(site, days=70, period=site + 3)
    ]


# With broadcast joins disabled, each of the two catalogue lookups adds a shuffle.
@pytest.mark.parametrize(("threshold", "shuffles"), [("10m", 2), ("-1", 4)])
def test_points_are_grouped_once_and_candidate_periods_are_not_shuffled(
    spark, tables, use_settings, readings, threshold, shuffles
):
    input_dir = tables(readings=readings)
    use_settings({BROADCAST_SETTING: threshold})
    with work_done(spark) as job_metrics:
        result_df = detect_series_periods(spark, input_dir)
        assert_matches_sql(result_df, detect_series_periods, input_dir)
    assert job_metrics.shuffled_rows < (shuffles + 0.5) * len(readings)


def test_task_count_scales_with_series_count(spark, tables, use_settings, readings):
    use_settings({TASK_ROWS_SETTING: "800"})
    with work_done(spark) as job_metrics:
        assert (
            len(detect_series_periods(spark, tables(readings=readings)).collect()) == 20
        )
    assert job_metrics.most_tasks >= 10


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_edge_case_rows_are_handled_consistently_in_split_and_unsplit_series(
    spark, tables, use_settings, monkeypatch, threshold
):
    rows = [
        *make_sawtooth_readings(1, days=40, period=5) * 2,
        *make_sawtooth_readings(2, days=150, period=9) * 2,
        *make_sawtooth_readings(3, days=160, period=1),
        *make_sawtooth_readings(4, days=60, period=4),
        *make_sawtooth_readings(5, days=10, period=3),
        *make_sawtooth_readings(None, days=70, period=7),
        *(reading(site, HEAT, "01-05", None, received="09-01") for site in (1, 2)),
        *(reading(site, HEAT, "01-06", 5000, received="09-01") for site in (1, 2)),
        *(reading(site, HEAT, None, 1, received="09-01") for site in (1, 2)),
        reading(1, None, "01-07", 1),
    ]
    input_dir = tables(readings=rows)
    use_settings({BROADCAST_SETTING: threshold, HOT_KEY_ROWS_SETTING: "50"})
    # Site 4 is also a hot key, but this limit excludes it from the hot key list.
    monkeypatch.setattr(cycles, "MAX_HEAVY_KEYS", 2)
    assert_matches_sql(
        detect_series_periods(spark, input_dir), detect_series_periods, input_dir
    )
