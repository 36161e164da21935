"""Gauge rollups at progressively coarser resolutions, for charting long ranges from few rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by

from tallymill.functions.times import HOUR, day_of, floor_time, month_of, week_of
from tallymill.operators import build_aggregates
from tallymill.operators.points import SERIES_KEY, filter_valid_points
from tallymill.plans.inputs import read_points
from tallymill.sources.inputs import read_table
from tallymill.sources.stored import TableSpec
from tallymill.sources.workspace import resolve_output_dir

# Ordered finest to coarsest. Each period must consist of whole periods of the previous resolution.
RESOLUTIONS = {
    "hour": lambda time: floor_time(time, HOUR),
    "day": day_of,
    "week": week_of,
}

_AGGREGATIONS = {
    "point_count": F.sum,
    "value_sum": F.sum,
    "low_value": F.min,
    "high_value": F.max,
}
_VALUE_COLUMNS = (
    "value_sum",
    "low_value",
    "high_value",
    "opening_value",
    "closing_value",
)


def get_gauge_table_spec(resolution: str) -> TableSpec:
    """Return the spec of the rollup table for `resolution`."""
    return TableSpec(
        f"gauges_by_{resolution}",
        "site_id bigint, metric_id bigint, period_start timestamp_ntz, point_count bigint, "
        "value_sum decimal(28,3), low_value decimal(18,3), high_value decimal(18,3), "
        "opening_value decimal(18,3), closing_value decimal(18,3), period_month date",
        partition_by="period_month",
    )


def downsample_gauges(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each gauge's count, sum, min, max, first and last value per hour, day and week.

    Only the hourly rollup reads the raw points. Each coarser rollup is built from the previous one,
    so the tables store sums and counts rather than means. Out-of-range values are excluded.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    points = read_points(spark, input_dir, "gauge")
    source = filter_valid_points(
        points, read_table(spark, input_dir, "metric_defs")
    ).withColumns(
        {"period_start": col("observed_at"), "point_count": lit(1)}
        | dict.fromkeys(_VALUE_COLUMNS, col("metric_value"))
    )
    rollups = []
    for resolution, truncate in RESOLUTIONS.items():
        table = get_gauge_table_spec(resolution).at(spark, output_dir)
        table.replace(_downsample(source, truncate("period_start")))
        source = table.read().drop("period_month")
        rollups.append(source.select(lit(resolution).alias("resolution"), "*"))
    return reduce(DataFrame.unionByName, rollups)


def _downsample(source: DataFrame, bucket_start: Column) -> DataFrame:
    return (
        source.groupBy(*SERIES_KEY, bucket_start.cast("timestamp_ntz").alias("start"))
        .agg(
            *build_aggregates(_AGGREGATIONS),
            min_by("opening_value", "period_start").alias("opening_value"),
            max_by("closing_value", "period_start").alias("closing_value"),
        )
        .withColumns({"period_start": col("start"), "period_month": month_of("start")})
    )
