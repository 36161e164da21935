"""Data quality reports on the completeness, validity and timeliness of incoming readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    lag,
    lit,
    zeroifnull,
)

from tallymill.functions.numeric import safe_divide
from tallymill.functions.times import HOUR, day_of
from tallymill.operators.points import (
    ARRIVAL_ORDER,
    POINT_KEY,
    SERIES_KEY,
    get_latest_readings,
    missing_key_reason,
    is_out_of_range,
)
from tallymill.operators.sites import with_site_known
from tallymill.operators.skew import lookup_join
from tallymill.plans.inputs import read_points_for_metrics, read_readings
from tallymill.plans.scope import ALL_DAYS, Scope
from tallymill.sources.inputs import read_table

LATE_ARRIVAL_THRESHOLD = HOUR


def audit_reading_quality(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Count duplicate, incomplete, unknown-site, out-of-range, late and early readings.

    Results are grouped by metric and arrival day, so that a faulty sender is visible immediately.
    All counts except `row_count` and `copy_count` are computed on deduplicated readings.
    """
    readings = (
        read_table(spark, input_dir, "readings")
        .filter(scope.covers("received_at"))
        .groupBy(*POINT_KEY, *ARRIVAL_ORDER, "metric_value")
        .agg(count("*").alias("deliveries"))
    )
    ranges = read_table(
        spark, input_dir, "metric_defs", "metric_id", "min_value", "max_value"
    )
    flagged_readings = with_site_known(readings, read_table(spark, input_dir, "sites"))
    failure_conditions = {
        "no_key_count": missing_key_reason().isNotNull(),
        "no_value_count": col("metric_value").isNull(),
        "unknown_site_count": col("site_id").isNotNull() & ~col("site_known"),
        "out_of_range_count": is_out_of_range(),
        "late_count": col("received_at") > col("observed_at") + LATE_ARRIVAL_THRESHOLD,
        "early_count": col("received_at") < col("observed_at"),
    }
    return (
        lookup_join(flagged_readings, ranges, ["metric_id"], "left")
        .groupBy("metric_id", day_of("received_at").alias("received_day"))
        .agg(
            F.sum("deliveries").alias("row_count"),
            F.sum(col("deliveries") - 1).alias("copy_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
        )
    )


def reporting_coverage(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Compute each series' daily coverage and gaps between its first and last reported day.

    Totals for a series with low `coverage` understate the site's actual activity.
    """
    previous_day = lag("day").over(Window.partitionBy(*SERIES_KEY).orderBy("day"))
    return (
        read_points_for_metrics(spark, input_dir, metrics=None, scope=scope)
        .select(*SERIES_KEY, day_of("observed_at").alias("day"))
        .distinct()
        .withColumn("gap", zeroifnull(datediff("day", previous_day) - 1))
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("reported_days"),
            count_if(col("gap") > 0).alias("gap_count"),
            F.max("gap").alias("longest_gap_days"),
        )
        .withColumn(
            "coverage",
            safe_divide("reported_days", datediff("last_day", "first_day") + 1),
        )
    )


def arrival_delay_profile(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Compute the cumulative share of each metric's measurements that are final, by delay in days.

    The delay runs from the observation day to the arrival of the last correction or retraction.
    The distribution shows how long to wait before publishing a day to keep restatements rare.
    """
    delay_days = greatest(
        datediff(day_of("received_at"), day_of("observed_at")), lit(0)
    )
    metric_window = Window.partitionBy("metric_id")
    final_count = F.sum("settled_count")
    return (
        get_latest_readings(read_readings(spark, input_dir, scope))
        .groupBy("metric_id", delay_days.alias("delay_days"))
        .agg(count("*").alias("settled_count"))
        .withColumn(
            "final_share",
            safe_divide(
                final_count.over(metric_window.orderBy("delay_days")),
                final_count.over(metric_window),
            ),
        )
    )
