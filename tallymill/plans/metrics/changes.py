"""Month-over-month change analysis for flow totals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tallymill.functions import all_not_null
from tallymill.functions.numeric import relative_change, safe_divide
from tallymill.functions.times import month_of
from tallymill.operators.periods import sum_with_previous_month
from tallymill.operators.points import SERIES_KEY
from tallymill.plans.inputs import read_points
from tallymill.plans.scope import ALL_DAYS, Scope

_MONTH_KEY = ["metric_id", "metric_month"]


def change_contribution(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Break down each flow's monthly change by site movement: started, stopped, up, down or flat.

    `top_site_id` is the site with the largest absolute change. A month is included only if the
    metric has points in both that month and the previous one.
    """
    current = col("metric_value")
    previous = col("previous_metric_value")
    change = col("change")
    movement = (
        when(previous.isNull(), "started")
        .when(current.isNull(), "stopped")
        .when(change > 0, "up")
        .when(change < 0, "down")
        .otherwise("flat")
    )
    movements = (
        _get_site_monthly_totals(spark, input_dir, scope)
        .withColumn("change", zeroifnull(current) - zeroifnull(previous))
        .groupBy(*_MONTH_KEY, movement.alias("movement"))
        .agg(
            count("*").alias("site_count"),
            F.sum(change).cast("decimal(28,3)").alias("change_value"),
            min_by("site_id", struct(-F.abs(change), "site_id")).alias("top_site_id"),
        )
    )
    month_window = Window.partitionBy(*_MONTH_KEY)
    has_current = bool_or(col("movement") != "stopped").over(month_window)
    has_previous = bool_or(col("movement") != "started").over(month_window)
    return (
        movements.withColumn("comparable", has_current & has_previous)
        .withColumn(
            "change_share",
            safe_divide("change_value", F.sum("change_value").over(month_window)),
        )
        .filter("comparable")
        .select(
            *_MONTH_KEY,
            "movement",
            "site_count",
            "change_value",
            "change_share",
            "top_site_id"
        )
    )


def like_for_like_growth(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Return each flow's monthly growth for sites reporting in both months, alongside total growth.

    Site openings and closures affect the total without reflecting how existing sites perform.
    """
    current = col("metric_value")
    previous = col("previous_metric_value")
    in_both_months = all_not_null("metric_value", "previous_metric_value")
    return (
        _get_site_monthly_totals(spark, input_dir, scope)
        .groupBy(*_MONTH_KEY)
        .agg(
            count_if(in_both_months).alias("site_count"),
            F.sum(when(in_both_months, current))
            .cast("decimal(28,3)")
            .alias("like_value"),
            F.sum(when(in_both_months, previous))
            .cast("decimal(28,3)")
            .alias("previous_like_value"),
            relative_change(F.sum(current), F.sum(previous)).alias("total_growth"),
        )
        .filter(col("site_count") > 0)
        .withColumn("like_growth", relative_change("like_value", "previous_like_value"))
    )


def _get_site_monthly_totals(
    spark: SparkSession, input_dir: str, scope: Scope
) -> DataFrame:
    points = read_points(spark, input_dir, "flow", scope.months(before=1))
    points_with_month = points.withColumn("metric_month", month_of("observed_at"))
    monthly_totals = sum_with_previous_month(
        points_with_month, SERIES_KEY, "metric_month", ["metric_value"]
    )
    return monthly_totals.filter(scope.months().covers("metric_month"))
