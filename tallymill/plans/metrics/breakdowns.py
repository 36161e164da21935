"""Metric breakdowns by territory, tag and site hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, inline_outer, lit

from tallymill.functions.numeric import mean
from tallymill.functions.tags import normalise_tags
from tallymill.functions.times import month_of
from tallymill.operators.hierarchy import aggregate_subtrees
from tallymill.operators.points import (
    SERIES_KEY,
    get_current_points,
    compute_monthly_totals,
)
from tallymill.operators.sites import with_site_attributes
from tallymill.plans.inputs import read_points, read_readings
from tallymill.plans.scope import ALL_DAYS, Scope
from tallymill.sources.inputs import read_table
from tallymill.sources.workspace import materialize


def metrics_by_territory_as_of(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Return monthly flow totals by each site's territory as of the observation time.

    When a site changes territory, its earlier points stay in the old one. Points before a site's
    first change record or after its deletion are grouped under a null territory.
    """
    points = read_points(spark, input_dir, "flow", scope.months())
    return (
        with_site_attributes(
            points, read_table(spark, input_dir, "site_changes"), ["territory"]
        )
        .groupBy(
            "territory", "metric_id", month_of("observed_at").alias("metric_month")
        )
        .agg(
            count("*").alias("point_count"),
            count_distinct("site_id").alias("site_count"),
            F.sum("metric_value").alias("total_value"),
        )
    )


def metrics_by_tag(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Return the point count, site count and mean value per metric, tag key and tag value.

    Keys are trimmed and compared case-insensitively; values are compared exactly. Untagged points
    are grouped under a null key.
    """
    return (
        get_current_points(read_readings(spark, input_dir, scope), carry=["tags"])
        .select(*SERIES_KEY, "metric_value", inline_outer(normalise_tags("tags")))
        .groupBy("metric_id", "tag_key", "tag_value")
        .agg(
            count("*").alias("point_count"),
            count_distinct("site_id").alias("site_count"),
            mean("metric_value").alias("mean_value"),
        )
    )


def site_tree_rollup(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Roll up monthly flow totals over each site and all of its descendants, at any depth.

    Sites that form a cycle in the hierarchy share one total, in which each is counted once.
    """
    group_keys = ["metric_id", "metric_month"]
    totals = compute_monthly_totals(
        read_points(spark, input_dir, "flow", scope.months())
    )
    site_totals = materialize(
        totals.withColumnsRenamed({"site_id": "node", "total_value": "own_value"})
    )
    subtree_totals = aggregate_subtrees(
        read_table(spark, input_dir, "sites", "site_id", "parent_site_id").toDF(
            "node", "parent"
        ),
        site_totals.withColumnRenamed("own_value", "tree_value").withColumn(
            "reporting_sites", lit(1)
        ),
        group_keys,
        measures={"tree_value": F.sum, "reporting_sites": F.sum},
    )
    return subtree_totals.join(site_totals, ["node", *group_keys], "left").select(
        col("node").alias("site_id"),
        *group_keys,
        "own_value",
        col("tree_value").cast("decimal(28,3)"),
        col("reporting_sites").cast("bigint"),
    )
