"""Reports on gauges: point-in-time values sampled at irregular intervals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
)

from tallymill.functions.numeric import mean, safe_divide
from tallymill.functions.times import DAY, SECOND, day_of, epoch_micros, to_micros
from tallymill.operators.points import SERIES_KEY
from tallymill.operators.skew import get_slice_width
from tallymill.plans.inputs import read_points
from tallymill.plans.scope import ALL_DAYS, Scope


def gauge_time_weighted_mean(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Compute the daily time-weighted mean of each gauge.

    Each value is carried forward until the next point, for at most 24 hours, so an outage reduces
    `covered_seconds` instead of appearing as a constant value. Time past midnight is attributed to
    the next day.
    """
    slices = _summarize_slices(
        read_points(spark, input_dir, "gauge", scope.widened(before=1))
    )

    last_at = col("last_at")
    valid_until = col("until")
    next_at = lead("first_at").over(Window.partitionBy(*SERIES_KEY).orderBy("first_at"))
    midnight = (unix_date("day") + 1) * to_micros(DAY)
    same_day_micros = least(valid_until, midnight) - last_at
    next_day_micros = greatest(valid_until, midnight) - midnight
    same_day_contribution = _build_day_contribution(
        col("day"),
        col("held") + same_day_micros,
        col("area") + same_day_micros * col("last_value"),
    )
    next_day_contribution = _build_day_contribution(
        date_add("day", 1), next_day_micros, next_day_micros * col("last_value")
    )
    return (
        slices.withColumn("until", least(next_at, last_at + to_micros(DAY)))
        .select(
            *SERIES_KEY, inline(array(same_day_contribution, next_day_contribution))
        )
        .filter((col("held") > 0) & scope.covers("metric_day"))
        .groupBy(*SERIES_KEY, "metric_day")
        .agg(
            (F.sum("held") / to_micros(SECOND)).alias("covered_seconds"),
            safe_divide(F.sum("area"), F.sum("held")).alias("weighted_mean"),
        )
    )


def fill_series_gaps(
    spark: SparkSession,
    input_dir: str,
    *,
    max_gap_days: int = 7,
    scope: Scope = ALL_DAYS
) -> DataFrame:
    """Resample gauges to daily means, filling short gaps by forward fill and linear interpolation.

    Gaps between observed days more than `max_gap_days` apart are treated as unknown and not filled.
    """
    day_window = Window.partitionBy(*SERIES_KEY).orderBy("day")
    days_to_next = datediff(lead("day").over(day_window), "day")
    offset = col("offset")
    day_mean = col("day_mean")
    interpolated = day_mean + (col("next_mean") - day_mean) * offset / col("span")
    return (
        read_points(
            spark, input_dir, "gauge", scope.widened(max_gap_days, max_gap_days)
        )
        .groupBy(*SERIES_KEY, day_of("observed_at").alias("day"))
        .agg(mean("metric_value").alias("day_mean"))
        .withColumns(
            {
                "span": when(days_to_next <= max_gap_days, days_to_next).otherwise(1),
                "next_mean": lead(day_mean).over(day_window),
            }
        )
        .withColumn("offset", explode(sequence(lit(0), col("span") - 1)))
        .select(
            *SERIES_KEY,
            date_add("day", offset).alias("metric_day"),
            (offset > 0).alias("is_filled"),
            day_mean.alias("carried_value"),
            when(offset > 0, interpolated).otherwise(day_mean).alias("linear_value"),
        )
        .filter(scope.covers("metric_day"))
    )


def _summarize_slices(points: DataFrame) -> DataFrame:
    """Aggregate points per series and time slice.

    `held` is the duration from the slice's first point to its last, and `area` is the sum of value
    times duration. Slices are aggregated in parallel, so no single task has to sort all points of
    a hot series.
    """
    time_micros = col("at")
    value = col("metric_value").cast("double")
    within_slice_window = Window.partitionBy(*SERIES_KEY, "slice").orderBy(time_micros)
    return (
        points.withColumn("at", epoch_micros("observed_at"))
        .withColumn(
            "slice",
            time_micros
            - pmod(time_micros, lit(to_micros(get_slice_width(points.sparkSession)))),
        )
        .withColumn(
            "held",
            coalesce(lead(time_micros).over(within_slice_window), time_micros)
            - time_micros,
        )
        .groupBy(*SERIES_KEY, "slice")
        .agg(
            day_of(F.min("observed_at")).alias("day"),
            F.min(time_micros).alias("first_at"),
            F.max(time_micros).alias("last_at"),
            max_by(value, time_micros).alias("last_value"),
            F.sum("held").alias("held"),
            F.sum(col("held") * value).alias("area"),
        )
    )


def _build_day_contribution(day: Column, duration: Column, area: Column) -> Column:
    return struct(day.alias("metric_day"), duration.alias("held"), area.alias("area"))
