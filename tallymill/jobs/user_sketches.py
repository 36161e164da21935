"""Approximate distinct user counts for any date range, from daily HyperLogLog sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
)

from tallymill.functions.times import day_of, in_month, month_of, week_of
from tallymill.plans.inputs import read_user_events
from tallymill.sources.stored import TableSpec
from tallymill.sources.workspace import resolve_output_dir

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

USER_SKETCHES = TableSpec(
    "user_sketches",
    "platform string, activity_day date, users binary, activity_month date",
    partition_by="activity_month",
)


def approx_distinct_users(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    month: date | None = None,
) -> DataFrame:
    """Estimate distinct users per platform by day, week and month.

    Daily distinct counts are not additive, because users can be active on several days. Sketches
    are mergeable, so one is stored per platform and day, and every period is computed from them
    without rescanning the events. If `month` is given, only the partition for the month containing
    that date is overwritten.
    """
    events = read_user_events(spark, input_dir)
    if month:
        events = events.filter(in_month("occurred_at", month))
    sketches = USER_SKETCHES.at(spark, resolve_output_dir(spark, output_dir))
    sketches.replace(
        build_daily_sketches(events), [month.replace(day=1)] if month else None
    )
    return estimate_users(sketches.read())


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Build one `users` sketch per platform and day. Duplicate events do not affect the result."""
    return (
        events.groupBy("device.platform", day_of("occurred_at").alias("activity_day"))
        .agg(hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("users"))
        .withColumn("activity_month", month_of("activity_day"))
    )


def estimate_users(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into per-platform estimates at day, week and month grain."""
    grains = {"day": day_of, "week": week_of, "month": month_of}
    periods = [
        struct(
            lit(grain).alias("grain"), truncate("activity_day").alias("period_start")
        )
        for grain, truncate in grains.items()
    ]
    return (
        sketches.select("platform", "users", inline(array(*periods)))
        .groupBy("platform", "grain", "period_start")
        .agg(
            count("*").cast("int").alias("active_days"),
            hll_sketch_estimate(hll_union_agg("users")).alias("user_estimate"),
        )
    )
