"""The main fact table: one validated value per site, metric and day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, when

from tallymill.functions import all_not_null, first_matching_condition
from tallymill.functions.numeric import mean
from tallymill.functions.times import day_of, in_month, month_of
from tallymill.operators.points import (
    SERIES_KEY,
    get_current_points,
    missing_key_reason,
    is_out_of_range,
)
from tallymill.operators.sites import with_site_known
from tallymill.operators.skew import lookup_join
from tallymill.sources.inputs import read_table
from tallymill.sources.stored import TableSpec
from tallymill.sources.workspace import materialize, resolve_output_dir, scratch_scope

DAILY_METRICS = TableSpec(
    "daily_metrics",
    "site_id bigint, metric_id bigint, metric_day date, point_count bigint, "
    "low_value decimal(18,3), high_value decimal(18,3), day_value double, metric_month date",
    partition_by="metric_month",
)
QUARANTINE = TableSpec(
    "daily_metrics_quarantine",
    "reading_id bigint, site_id bigint, metric_id bigint, observed_at timestamp_ntz, "
    "metric_value decimal(18,3), reason string, metric_month date",
    partition_by="metric_month",
)


def build_daily_metrics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    month: date | None = None,
) -> DataFrame:
    """Validate the readings and publish one value per site, metric and day.

    The value is the sum for a flow, the mean for a gauge and the last value for a counter.
    Readings with an incomplete key, and points with an unknown site or metric or an out-of-range
    value, are quarantined with a reason. Corrections are applied before validation, so rejecting
    one does not restore the previous value. If `month` is set to a date, only that month is read
    and overwritten; otherwise the whole table is rebuilt.
    """
    readings = read_table(spark, input_dir, "readings")
    if month:
        readings = readings.filter(in_month("observed_at", month))
    validated = validate_points(
        get_current_points(readings, carry=["reading_id"], keep_keyless=True),
        read_table(spark, input_dir, "sites"),
        read_table(spark, input_dir, "metric_defs"),
    )

    output_dir = resolve_output_dir(spark, output_dir)
    daily_table = DAILY_METRICS.at(spark, output_dir)
    months = [month.replace(day=1)] if month else None
    with scratch_scope():
        flagged = validated.withColumn("rejected", all_not_null("reason"))
        points = materialize(flagged, partition_by="rejected")
        rejected = points.filter("rejected").withColumn(
            "metric_month", month_of("observed_at")
        )
        QUARANTINE.at(spark, output_dir).replace(rejected, months)
        daily_table.replace(
            aggregate_daily_metrics(points.filter(~col("rejected"))), months
        )
    return daily_table.read().drop("metric_month")


def validate_points(
    points: DataFrame, sites: DataFrame, metric_defs: DataFrame
) -> DataFrame:
    """Add `metric_kind` and a rejection `reason`, which is null for valid points."""
    base_metrics = metric_defs.filter(
        col("metric_kind").isin("flow", "gauge", "counter")
    ).select("metric_id", "metric_kind", "min_value", "max_value")
    failed_check = first_matching_condition(
        {
            "unknown_site": ~col("site_known"),
            "unknown_metric": col("metric_kind").isNull(),
            "out_of_range": is_out_of_range(),
        }
    )
    reason = coalesce(missing_key_reason(), failed_check)
    enriched = lookup_join(
        with_site_known(points, sites), base_metrics, ["metric_id"], "left"
    )
    return enriched.select(*points.columns, "metric_kind", reason.alias("reason"))


def aggregate_daily_metrics(points: DataFrame) -> DataFrame:
    """Aggregate points per series and day, choosing the aggregation by `metric_kind`."""
    kind = col("metric_kind")
    day_value = (
        when(kind == "flow", F.sum("metric_value").cast("double"))
        .when(kind == "gauge", mean("metric_value"))
        .when(kind == "counter", max_by("metric_value", "observed_at").cast("double"))
    )
    return (
        points.groupBy(*SERIES_KEY, kind, day_of("observed_at").alias("metric_day"))
        .agg(
            count("*").alias("point_count"),
            F.min("metric_value").alias("low_value"),
            F.max("metric_value").alias("high_value"),
            day_value.alias("day_value"),
        )
        .withColumn("metric_month", month_of("metric_day"))
    )
