"""Rates defined in the catalogue as the ratio of two metrics, such as orders per visit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, posexplode, when

from tallymill.functions import all_not_null
from tallymill.functions.numeric import safe_divide
from tallymill.functions.times import day_of, month_of
from tallymill.operators.periods import sum_with_previous_month
from tallymill.operators.skew import lookup_join
from tallymill.plans.inputs import read_points_for_metrics
from tallymill.plans.scope import ALL_DAYS, Scope
from tallymill.sources.inputs import read_table

_RATE_COMPONENTS = ("numerator", "denominator")


def ratio_metrics(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Compute each monthly rate, per site and overall (null `site_id`).

    Only days on which a site reported both metrics are included, so a missing report does not
    distort the rate. The overall rate is a ratio of sums, which weights sites by volume.
    """
    month_keys = ["metric_id", "metric_month"]
    return (
        _get_daily_rate_components(spark, input_dir, scope.months())
        .groupingSets([[*month_keys, "site_id"], month_keys], *month_keys, "site_id")
        .agg(
            count("*").alias("paired_days"),
            *(
                F.sum(component).cast("decimal(28,3)").alias(component)
                for component in _RATE_COMPONENTS
            ),
        )
        .withColumn("ratio", safe_divide(*_RATE_COMPONENTS))
    )


def rate_change_decomposition(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Decompose the month-over-month change in each overall rate.

    The overall rate can fall while every site improves, if volume shifts to sites with lower rates.
    The change is split into three additive components: `rate_effect` from changes in site rates,
    `mix_effect` from volume shifts between sites, and `turnover_effect` from sites that had
    volume in only one of the two months.
    """
    volume = col("denominator")
    prev_volume = col("previous_denominator")
    rate = safe_divide("numerator", volume)
    prev_rate = safe_divide("previous_numerator", prev_volume)
    in_both_months = (volume > 0) & (prev_volume > 0)

    def weighted_mean(site_value: Column, site_volume: Column) -> Column:
        weight = when(in_both_months, site_volume)
        return safe_divide(F.sum(weight * site_value), F.sum(weight))

    site_change = rate - prev_rate
    rate_effect = (
        weighted_mean(site_change, volume) + weighted_mean(site_change, prev_volume)
    ) / 2
    same_site_change = weighted_mean(rate, volume) - weighted_mean(
        prev_rate, prev_volume
    )
    daily = _get_daily_rate_components(spark, input_dir, scope.months(before=1))
    site_months = sum_with_previous_month(
        daily, ["metric_id", "site_id"], "metric_month", _RATE_COMPONENTS
    )
    explained_change = col("rate_effect") + col("mix_effect")
    return (
        site_months.groupBy("metric_id", "metric_month")
        .agg(
            count_if(in_both_months).alias("site_count"),
            safe_divide(F.sum("previous_numerator"), F.sum(prev_volume)).alias(
                "previous_ratio"
            ),
            safe_divide(F.sum("numerator"), F.sum(volume)).alias("ratio"),
            rate_effect.alias("rate_effect"),
            (same_site_change - rate_effect).alias("mix_effect"),
        )
        .filter((col("site_count") > 0) & scope.months().covers("metric_month"))
        .withColumn(
            "turnover_effect", col("ratio") - col("previous_ratio") - explained_change
        )
    )


def _get_daily_rate_components(
    spark: SparkSession, input_dir: str, scope: Scope
) -> DataFrame:
    """Return each rate's numerator and denominator per site and day.

    Uses conditional aggregation to avoid a self-join.
    """
    rate_defs = read_table(spark, input_dir, "metric_defs").filter(
        all_not_null("per_metric_id")
    )
    rate_inputs = rate_defs.select(
        col("metric_id").alias("rate_id"),
        posexplode(array("metric_id", "per_metric_id")).alias("part", "metric_id"),
    )
    component_sums = [
        F.sum(when(col("part") == index, col("metric_value"))).alias(component)
        for index, component in enumerate(_RATE_COMPONENTS)
    ]
    return (
        lookup_join(
            read_points_for_metrics(spark, input_dir, rate_inputs, scope),
            rate_inputs,
            ["metric_id"],
        )
        .groupBy(
            col("rate_id").alias("metric_id"),
            "site_id",
            day_of("observed_at").alias("day"),
        )
        .agg(*component_sums)
        .filter(all_not_null(*_RATE_COMPONENTS))
        .withColumn("metric_month", month_of("day"))
    )
