"""Tests for physical plan properties that determine whether a report scales to large inputs."""

import re

import pytest

from tallymill.catalog import REPORTS
from tallymill.plans.metrics.breakdowns import (
    metrics_by_territory_as_of,
    site_tree_rollup,
)
from tallymill.plans.metrics.distributions import gauge_percentiles
from tallymill.plans.metrics.tier_moves import estimate_tier_move_effects
from tallymill.plans.series.counters import counter_increase
from tallymill.plans.series.forecast import forecast_daily_flows
from tests.support.settings import LARGE_SCALE_SETTINGS
from tests.support.work import work_done

UNSCALABLE_OPERATOR_PATTERN = (
    "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython|InPandas"
)


@pytest.fixture
def plan_of(capsys, use_settings):
    use_settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def find_readings_scans(plan):
    return re.findall(r"FileScan.*/readings\.parquet.*", plan)


@pytest.mark.parametrize("report", REPORTS)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(
    spark, tables, plan_of, report
):
    with work_done(spark) as stats:
        result = report(spark, tables())
    write_plans = [plan for plan in stats.plans if "InsertIntoHadoopFsRelation" in plan]
    assert not re.findall(
        UNSCALABLE_OPERATOR_PATTERN, "".join([*write_plans, plan_of(result)])
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tables, plan_of):
    (scan,) = find_readings_scans(plan_of(forecast_daily_flows(spark, tables())))
    assert "LessThan(observed_at,2024-03-01" in scan and "IsNotNull(site_id)" in scan
    assert "remark" not in scan and "tags" not in scan


def test_aggregations_reuse_window_partitioning(spark, tables, plan_of):
    assert (
        plan_of(counter_increase(spark, tables())).count("Exchange hashpartitioning")
        == 3
    )


@pytest.mark.parametrize("report", [metrics_by_territory_as_of, gauge_percentiles])
def test_hot_key_detection_does_not_rescan_readings(
    spark, awkward_dir, plan_of, use_settings, report
):
    use_settings({"spark.tallymill.heavyKeyRows": "10"})
    result = report(spark, awkward_dir)
    result.collect()
    assert len(find_readings_scans(plan_of(result))) == 1


@pytest.mark.parametrize("report", [site_tree_rollup, estimate_tier_move_effects])
def test_multi_step_report_scans_readings_once(spark, awkward_dir, report):
    with work_done(spark) as stats:
        report(spark, awkward_dir).collect()
    assert stats.scans_of("readings") == 1


def test_salting_does_not_read_unused_string_or_array_columns(
    spark, awkward_dir, plan_of, use_settings
):
    use_settings(LARGE_SCALE_SETTINGS)
    scans = find_readings_scans(plan_of(counter_increase(spark, awkward_dir)))
    assert scans and not re.findall("remark|tags", "".join(scans))
