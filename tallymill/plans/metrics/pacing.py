"""Month-to-date pacing of sites against their monthly targets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, day, last_day

from tallymill.functions.numeric import safe_divide
from tallymill.functions.times import month_of
from tallymill.operators.points import SERIES_KEY, compute_daily_totals
from tallymill.operators.targets import TARGET_KEY, get_current_targets, meets_target
from tallymill.plans.inputs import read_points
from tallymill.plans.scope import ALL_DAYS, Scope
from tallymill.sources.inputs import read_table


def target_pacing(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Compute the month-to-date total and month-end projection for each target and day with points.

    `projected_value` extrapolates the average per calendar day to the end of the month, and
    `on_track` indicates whether that projection meets the target.
    """
    targets = get_current_targets(
        read_table(spark, input_dir, "metric_targets"),
        read_table(spark, input_dir, "metric_defs"),
    )
    running_total = F.sum("day_value").over(
        Window.partitionBy(*TARGET_KEY).orderBy("metric_day")
    )
    days_elapsed = day("metric_day")
    scaled_total = col("month_to_date") * day(last_day("metric_day"))
    return (
        compute_daily_totals(read_points(spark, input_dir, "flow", scope.months()))
        .withColumn("metric_month", month_of("metric_day"))
        .join(targets, list(TARGET_KEY))
        .withColumn("month_to_date", running_total.cast("decimal(28,3)"))
        .filter(scope.covers("metric_day"))
        .select(
            *SERIES_KEY,
            "metric_day",
            "target_value",
            "month_to_date",
            safe_divide(scaled_total, days_elapsed).alias("projected_value"),
            meets_target(scaled_total, col("target_value") * days_elapsed).alias(
                "on_track"
            ),
        )
    )
