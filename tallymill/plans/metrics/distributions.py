"""Value distributions of gauge metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit

from tallymill.functions.times import month_of
from tallymill.operators.percentiles import exact_percentiles
from tallymill.plans.inputs import read_points
from tallymill.plans.scope import ALL_DAYS, Scope


def gauge_percentiles(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Compute exact monthly percentiles of each gauge, per site and overall (null `site_id`).

    Each percentile is an observed value; no interpolation is applied.
    """
    points = (
        read_points(spark, input_dir, "gauge", scope.months())
        .withColumn("metric_month", month_of("observed_at"))
        .withColumn("site_id", explode(array("site_id", lit(None))))
    )
    keys = ["metric_id", "metric_month", "site_id"]
    percentiles = exact_percentiles(points, keys, "metric_value", percents=[50, 90, 99])
    return percentiles.withColumnRenamed("value_count", "point_count")
