"""Hierarchical forecast reconciliation across all levels of the site hierarchy."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    datediff,
    isnotnull,
    lit,
    pmod,
)

from tallymill.functions.numeric import array_median
from tallymill.functions.times import timestamp_literal
from tallymill.operators.hierarchy import aggregate_forest
from tallymill.operators.points import compute_daily_totals
from tallymill.operators.reconciliation import reconcile
from tallymill.plans.inputs import read_flows
from tallymill.plans.scope import ALL_DAYS, Scope
from tallymill.sources.inputs import read_table
from tallymill.sources.workspace import materialize, materialize_with_cleanup


def reconcile_site_forecasts(
    spark: SparkSession,
    input_dir: str,
    *,
    first_day: date = date(2024, 3, 1),
    scope: Scope = ALL_DAYS,
) -> DataFrame:
    """Forecast a week of flows per site, reconciled so each subtree equals the sum of its sites.

    `own_base` is the site's median daily total for that weekday before `first_day`, and `tree_base`
    is the same statistic for the site plus its descendants. Medians are not additive, so both are
    adjusted by weighted least squares with weights 1 / (base + 1). This can produce negative
    forecasts. Sites with no points of their own have null `own_*` values, sites on a parent cycle
    are treated as roots, and sites missing from the `sites` table are excluded.
    """
    is_past = col("observed_at") < timestamp_literal(first_day)
    points = read_flows(spark, input_dir, scope).filter(is_past)
    sites = read_table(spark, input_dir, "sites", "site_id", "parent_site_id")
    base_forecasts = materialize_with_cleanup(
        spark, lambda: _compute_base_forecasts(points, sites, first_day)
    )
    variances = {
        f"{col_name}_variance": col(col_name) + 1 for col_name in ("own", "total")
    }
    return reconcile(
        base_forecasts.withColumns(variances), ["metric_id", "forecast_day"]
    ).selectExpr(
        "metric_id",
        "forecast_day",
        "node AS site_id",
        "own AS own_base",
        "total AS tree_base",
        "own_fit AS own_forecast",
        "total_fit AS tree_forecast",
    )


def _compute_base_forecasts(
    points: DataFrame, sites: DataFrame, first_day: date
) -> DataFrame:
    def median(col_name: str) -> Column:
        return array_median(collect_list(col_name)).cast("double").alias(col_name)

    daily_totals = compute_daily_totals(points).withColumnsRenamed(
        {"site_id": "node", "day_value": "total"}
    )
    daily_totals = materialize(daily_totals)
    nodes = sites.toDF("node", "parent")
    subtree_totals = aggregate_forest(
        nodes, daily_totals, ["metric_id", "metric_day"], {"total": F.sum}
    )
    days_ahead = pmod(datediff("metric_day", lit(first_day)), lit(7))
    return (
        subtree_totals.unionByName(
            daily_totals.withColumnRenamed("total", "own"), allowMissingColumns=True
        )
        .groupBy(
            "metric_id",
            date_add(lit(first_day), days_ahead).alias("forecast_day"),
            "node",
        )
        .agg(F.max("parent").alias("parent"), median("own"), median("total"))
        .filter(isnotnull("total"))
    )
