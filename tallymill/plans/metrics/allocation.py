"""Allocate a site's targets to its descendant sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallymill.functions.numeric import safe_divide
from tallymill.operators.hierarchy import find_descendants
from tallymill.operators.points import SERIES_KEY, compute_monthly_totals
from tallymill.operators.skew import lookup_join
from tallymill.operators.targets import get_latest_target_revisions
from tallymill.plans.inputs import read_points
from tallymill.plans.scope import ALL_DAYS, Scope
from tallymill.sources.inputs import read_table
from tallymill.sources.workspace import materialize

_TARGET_KEY = ["target_site_id", "metric_id", "metric_month"]


def allocate_site_targets(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Allocate each monthly flow target to descendant sites in proportion to historical totals.

    Negative values indicate failed measurements and are excluded. If a site has descendants but
    none has a positive total, the full target is returned in one row with a null `site_id`.
    """
    targets = get_latest_target_revisions(
        read_table(spark, input_dir, "metric_targets"),
        read_table(spark, input_dir, "metric_defs"),
    )
    targets = materialize(
        targets.filter(scope.months().covers("metric_month"))
        .withColumnRenamed("site_id", "target_site_id")
        .select(*_TARGET_KEY, "target_value")
    )
    sites = read_table(spark, input_dir, "sites", "site_id", "parent_site_id")
    hierarchy = sites.toDF("node", "parent")
    descendants = find_descendants(
        hierarchy, targets.select(col("target_site_id").alias("node"))
    )
    descendants = descendants.toDF("target_site_id", "site_id")

    points = read_points(spark, input_dir, "flow", scope.with_history())
    monthly_totals = compute_monthly_totals(points.filter(col("metric_value") > 0))
    site_history = materialize(
        lookup_join(descendants, targets, ["target_site_id"])
        .join(
            monthly_totals.withColumnRenamed("metric_month", "past_month"),
            list(SERIES_KEY),
        )
        .filter(col("past_month") < col("metric_month"))
        .groupBy(*_TARGET_KEY, "target_value", "site_id")
        .agg(F.sum("total_value").cast("decimal(28,3)").alias("past_total"))
    )
    history_totals = materialize(
        site_history.groupBy(*_TARGET_KEY).agg(F.sum("past_total").alias("all_past"))
    )
    share = safe_divide("past_total", "all_past")
    allocated = lookup_join(site_history, history_totals, _TARGET_KEY).withColumn(
        "site_share", share
    )
    unallocated = (
        targets.join(descendants.select("target_site_id").distinct(), "target_site_id")
        .join(history_totals, _TARGET_KEY, "left_anti")
        .withColumn("site_share", lit(1.0))
    )
    allocated_value = (col("site_share") * col("target_value")).alias("allocated_value")
    return allocated.unionByName(unallocated, allowMissingColumns=True).select(
        *_TARGET_KEY, "site_id", "past_total", "site_share", allocated_value
    )
