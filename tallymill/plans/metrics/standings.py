"""Site rankings and concentration measures for flow metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, min_by, struct, when

from tallymill.functions.numeric import safe_divide
from tallymill.functions.times import month_index
from tallymill.operators.points import SERIES_KEY, compute_monthly_totals
from tallymill.operators.ranking import with_rank
from tallymill.operators.skew import lookup_join
from tallymill.plans.inputs import read_points
from tallymill.plans.scope import ALL_DAYS, Scope
from tallymill.sources.inputs import read_table

_MONTH_KEY = ["metric_id", "metric_month"]


def rank_sites(
    spark: SparkSession, input_dir: str, *, top: int = 10, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Return the `top` sites per flow and month, with their share and previous month's rank.

    The catalogue's `higher_is_better` sets the sort order. Tied sites share a rank and are all kept.
    All sites are ranked before filtering, because a top site may have had any rank last month.
    """
    month_window = Window.partitionBy(*SERIES_KEY).orderBy(month_index("metric_month"))
    return (
        _rank_monthly_totals(spark, input_dir, scope.months(before=1))
        .withColumn(
            "previous_rank", F.min("rank").over(month_window.rangeBetween(-1, -1))
        )
        .filter((col("rank") <= top) & scope.months().covers("metric_month"))
        .select(
            *_MONTH_KEY,
            "site_id",
            "total_value",
            col("rank").alias("site_rank"),
            safe_divide("total_value", "group_sum").alias("site_share"),
            "previous_rank",
        )
    )


def composite_site_index(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Combine each site's flows into a unit-independent monthly score of up to 100.

    A site's percentile rank in a flow is the share of reporting sites that did no better, and the
    index is the mean of its percentile ranks. Unlike the scorecard, it does not require targets.
    """
    percentile_rank = col("standing")
    return (
        _rank_monthly_totals(spark, input_dir, scope.months())
        .withColumn(
            "standing", safe_divide(col("group_size") - col("rank") + 1, "group_size")
        )
        .groupBy("site_id", "metric_month")
        .agg(
            count("*").alias("metric_count"),
            min_by("metric_id", struct(-percentile_rank, "metric_id")).alias(
                "best_metric_id"
            ),
            min_by("metric_id", struct(percentile_rank, "metric_id")).alias(
                "worst_metric_id"
            ),
            (100 * avg(percentile_rank)).alias("site_index"),
        )
    )


def metric_concentration(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Measure the concentration of each flow's monthly total across sites with a positive total.

    Returns the share of the top decile of sites, the Gini coefficient (0 if all are equal) and the
    Herfindahl index, the sum of squared shares (1 if a single site accounts for the whole total).
    """
    points = read_points(spark, input_dir, "flow", scope.months())
    totals = compute_monthly_totals(points).filter(col("total_value") > 0)
    # Break ties by site_id, since the formulas require a unique rank per site.
    totals_with_sort_key = totals.withColumn(
        "size", struct((-col("total_value")).alias("order"), "site_id")
    )
    rank = col("rank")
    site_count = col("group_size")
    share = safe_divide("total_value", "group_sum")
    return (
        with_rank(
            totals_with_sort_key,
            _MONTH_KEY,
            "size",
            member="site_id",
            summed="total_value",
        )
        .groupBy(*_MONTH_KEY)
        .agg(
            count("*").alias("site_count"),
            F.sum("total_value").cast("decimal(28,3)").alias("total_value"),
            F.sum(when((rank - 1) * 10 < site_count, share)).alias("top_tenth_share"),
            F.sum(share * (site_count + 1 - 2 * rank) / site_count).alias("gini"),
            F.sum(share * share).alias("herfindahl"),
        )
    )


def _rank_monthly_totals(
    spark: SparkSession, input_dir: str, scope: Scope
) -> DataFrame:
    directions = read_table(
        spark, input_dir, "metric_defs", "metric_id", "higher_is_better"
    )
    total = col("total_value")
    totals = compute_monthly_totals(read_points(spark, input_dir, "flow", scope))
    scored = lookup_join(totals, directions, ["metric_id"]).select(
        *totals.columns,
        when(~col("higher_is_better"), total).otherwise(-total).alias("score"),
    )
    return with_rank(
        scored, _MONTH_KEY, "score", member="site_id", summed="total_value"
    )
