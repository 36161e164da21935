"""Reports on counters: cumulative metrics that may reset to zero."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, max_by, min_by, when

from tallymill.functions.times import day_of, floor_time
from tallymill.operators.points import SERIES_KEY
from tallymill.operators.skew import get_slice_width
from tallymill.plans.inputs import read_points
from tallymill.plans.scope import ALL_DAYS, Scope


def counter_increase(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Compute the daily increase of each counter, accounting for resets.

    The increment between two points is attributed to the day of the later one. Negative values
    indicate failed measurements and are skipped.

    Increments are first summed within time slices. Those across slice boundaries are then added
    from the slice summaries, so no single task has to sort all points of a hot series.
    """
    value = col("metric_value")
    within_slice_window = Window.partitionBy(*SERIES_KEY, "slice").orderBy(
        "observed_at"
    )
    within_slice_increments = _compute_increments(col("previous"), value)
    slices = (
        read_points(spark, input_dir, "counter", scope.with_history())
        .filter(value >= 0)
        .withColumn("slice", floor_time("observed_at", get_slice_width(spark)))
        .withColumn("previous", lag(value).over(within_slice_window))
        .groupBy(*SERIES_KEY, "slice")
        .agg(
            min_by(value, "observed_at").alias("opening"),
            max_by(value, "observed_at").alias("closing"),
            *(
                F.sum(increment).alias(name)
                for name, increment in within_slice_increments.items()
            ),
        )
    )

    series_window = Window.partitionBy(*SERIES_KEY).orderBy("slice")
    boundary_increments = _compute_increments(col("previous"), col("opening"))
    return (
        slices.withColumn("previous", lag("closing").over(series_window))
        .groupBy(*SERIES_KEY, day_of("slice").alias("metric_day"))
        .agg(
            *(
                F.sum(col(name) + increment).alias(name)
                for name, increment in boundary_increments.items()
            )
        )
        .filter((col("step_count") > 0) & scope.covers("metric_day"))
        .withColumn("increase", col("increase").cast("decimal(28,3)"))
    )


def _compute_increments(previous: Column, value: Column) -> dict[str, Column]:
    """Return each measure's increment from `previous` to `value`, or zero if `previous` is null."""
    is_reset = value < previous
    return {
        "step_count": previous.isNotNull().cast("int"),
        "reset_count": when(is_reset, 1).otherwise(0),
        "increase": when(is_reset, value).otherwise(value - coalesce(previous, value)),
    }
