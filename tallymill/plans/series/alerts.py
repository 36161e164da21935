"""Backtesting of alert rules against historical data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from tallymill.operators.points import SERIES_KEY
from tallymill.operators.rules import apply_alert_rules
from tallymill.operators.runs import find_runs
from tallymill.plans.inputs import (
    find_hot_series,
    estimate_max_points,
    read_points_for_metrics,
)
from tallymill.plans.scope import ALL_DAYS, Scope
from tallymill.sources.inputs import read_table


def alert_episodes(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Return when each alert would have started, fired and resolved, with its worst value.

    An episode is a run of consecutive points that breach one rule at one site. It fires once it
    reaches the rule's `min_points`; shorter runs are omitted. `resolved_at` is null while the
    episode is ongoing.
    """
    rules = read_table(spark, input_dir, "alert_rules")
    evaluated_points = apply_alert_rules(
        read_points_for_metrics(spark, input_dir, rules, scope), rules
    ).withColumns(
        {
            "in_breach": when(col("breaches"), True),
            "is_upper_limit": col("comparator") == "above",
        }
    )
    runs = find_runs(
        evaluated_points.withColumn("worst", _orient_by_severity("metric_value")),
        keys=[*SERIES_KEY, "rule_id", "is_upper_limit"],
        time="observed_at",
        state="in_breach",
        measures={"worst": F.max},
        min_points=greatest("min_points", lit(1)),
        heavy=find_hot_series(spark, input_dir, rules, scope),
        expected_points=estimate_max_points(spark, input_dir, rules, scope),
    )
    return runs.select(
        "rule_id",
        "site_id",
        "started_at",
        col("confirmed_at").alias("fired_at"),
        col("ended_at").alias("resolved_at"),
        "point_count",
        _orient_by_severity("worst").alias("worst_value"),
    )


def _orient_by_severity(col_name: str) -> Column:
    """Negate values of lower-limit rules so larger is worse. Applying it twice restores the sign."""
    return when(col("is_upper_limit"), col(col_name)).otherwise(-col(col_name))
