"""Resolve monthly targets to their latest revisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tallymill.functions import all_not_null
from tallymill.functions.times import month_of
from tallymill.operators.latest import get_latest_per_key
from tallymill.operators.points import SERIES_KEY
from tallymill.operators.skew import lookup_join

TARGET_KEY = (*SERIES_KEY, "metric_month")


def get_current_targets(metric_targets: DataFrame, metric_defs: DataFrame) -> DataFrame:
    """Return the latest target revisions that count towards a score (`weight` of at least 1)."""
    targets = get_latest_target_revisions(metric_targets, metric_defs)
    return targets.fillna({"weight": 1}).filter(col("weight") >= 1)


def get_latest_target_revisions(
    metric_targets: DataFrame, metric_defs: DataFrame
) -> DataFrame:
    """Return the latest revision of each flow target, joined with `higher_is_better`.

    Targets whose latest revision has a null value are dropped.
    """
    revisions = metric_targets.filter(
        all_not_null("site_id", "target_month")
    ).withColumn("metric_month", month_of("target_month"))
    order_by = ["set_at", "target_id"]
    latest = get_latest_per_key(
        revisions, TARGET_KEY, order_by, carry=["target_value", "weight"]
    )
    active_targets = latest.filter(all_not_null("target_value"))
    flow_metrics = metric_defs.filter(col("metric_kind") == "flow")
    return lookup_join(
        active_targets,
        flow_metrics.select("metric_id", "higher_is_better"),
        ["metric_id"],
    )


def meets_target(actual: Column, target: Column) -> Column:
    """Return whether `actual` meets `target`. A null `higher_is_better` is treated as true."""
    return when(~col("higher_is_better"), actual <= target).otherwise(actual >= target)
