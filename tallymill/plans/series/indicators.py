"""Lagged cross-correlation between metrics at the same site."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_if,
    covar_pop,
    explode,
    greatest,
    lit,
    stddev_pop,
    struct,
    unix_date,
)

from tallymill.functions import all_not_null
from tallymill.functions.numeric import safe_divide
from tallymill.functions.times import day_of
from tallymill.operators.points import SERIES_KEY, is_out_of_range
from tallymill.operators.skew import lookup_join
from tallymill.plans.inputs import read_points_for_metrics
from tallymill.plans.scope import ALL_DAYS, Scope
from tallymill.sources.inputs import read_table

_LAGGED_PAIR_KEY = ["lead_metric_id", "follow_metric_id", "lag_days"]


def find_leading_indicators(
    spark: SparkSession,
    input_dir: str,
    *,
    max_lag_days: int = 6,
    min_pairs: int = 28,
    scope: Scope = ALL_DAYS,
) -> DataFrame:
    """Correlate changes between pairs of flow or gauge metrics at lags of up to `max_lag_days`.

    Changes are week-over-week differences of daily values, which removes the weekly seasonality
    shared by all metrics. Correlations are computed for each site with at least `min_pairs` pairs
    of changes and then averaged, so that large sites do not dominate.

    Pairs are generated and aggregated within each site's partition, from one row per metric and day.
    """
    changes = _compute_weekly_changes(spark, input_dir, scope)
    lookahead_window = (
        Window.partitionBy("site_id").orderBy("day").rangeBetween(0, max_lag_days)
    )
    lead_change = col("change")
    follow_change = col("other.change")
    stddev_product = stddev_pop(lead_change) * stddev_pop(follow_change)
    return (
        changes.withColumn(
            "others",
            collect_list(struct("metric_id", "day", lead_change)).over(
                lookahead_window
            ),
        )
        .select(*changes.columns, explode("others").alias("other"))
        .filter(col("metric_id") != col("other.metric_id"))
        .groupBy(
            "site_id",
            col("metric_id").alias("lead_metric_id"),
            col("other.metric_id").alias("follow_metric_id"),
            (col("other.day") - col("day")).alias("lag_days"),
        )
        .agg(
            F.count("*").alias("pairs"),
            (
                (F.min(lead_change) < F.max(lead_change))
                & (F.min(follow_change) < F.max(follow_change))
            ).alias("both_vary"),
            safe_divide(covar_pop(lead_change, follow_change), stddev_product).alias(
                "correlation"
            ),
        )
        .filter((col("pairs") >= min_pairs) & col("both_vary"))
        .groupBy(*_LAGGED_PAIR_KEY)
        .agg(
            F.count("*").alias("site_count"),
            F.sum("pairs").alias("pair_count"),
            avg("correlation").alias("mean_correlation"),
        )
    )


def _compute_weekly_changes(
    spark: SparkSession, input_dir: str, scope: Scope
) -> DataFrame:
    metrics = read_table(spark, input_dir, "metric_defs")
    metrics = metrics.filter(col("metric_kind").isin("flow", "gauge"))
    points = lookup_join(
        read_points_for_metrics(spark, input_dir, metrics, scope),
        metrics,
        ["metric_id"],
    )
    divisor = greatest(count_if(col("metric_kind") == "gauge"), lit(1))
    total = col("thousandths")
    count = col("divisor")
    prev_week_window = (
        Window.partitionBy(*SERIES_KEY).orderBy("day").rangeBetween(-7, -7)
    )
    prev_total, prev_count = (
        F.max(column).over(prev_week_window) for column in (total, count)
    )
    return (
        points.filter(~is_out_of_range())
        .groupBy(*SERIES_KEY, unix_date(day_of("observed_at")).alias("day"))
        .agg(
            (1000 * F.sum("metric_value")).cast("double").alias("thousandths"),
            divisor.alias("divisor"),
        )
        .repartition("site_id")
        # Use integer-valued operands and a single division so equal changes compare exactly equal.
        .withColumn(
            "change", (total * prev_count - prev_total * count) / (count * prev_count)
        )
        .filter(all_not_null("change"))
        .select(*SERIES_KEY, "day", "change")
    )
