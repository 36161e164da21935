"""Service-level metrics: latency percentiles and error budget burn rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, percentile_approx, unix_date

from tallymill.functions import all_not_null
from tallymill.functions.numeric import safe_divide
from tallymill.functions.text import normalise_text
from tallymill.functions.times import day_of, week_of
from tallymill.plans.scope import ALL_DAYS, Scope
from tallymill.sources.inputs import read_table

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
SKETCH_ACCURACY = 2000


def approx_latency_percentiles(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Estimate weekly median and tail latency per platform and app version with quantile sketches.

    Each estimate is an observed latency, with a relative rank error of at most 0.05%.
    Negative latencies indicate failed measurements and are excluded.
    """
    latencies = (
        read_table(spark, input_dir, "usage_events")
        .filter(all_not_null("occurred_at") & (col("latency_ms") >= 0))
        .filter(scope.weeks().covers("occurred_at"))
        .select(
            "event_id",
            "device.*",
            week_of("occurred_at").alias("week_start"),
            "latency_ms",
        )
        .distinct()
    )
    percentiles = percentile_approx(
        "latency_ms", list(LATENCY_QUANTILES.values()), SKETCH_ACCURACY
    )
    return latencies.groupBy("platform", "app_version", "week_start").agg(
        count("*").alias("event_count"),
        *(
            percentiles[index].alias(name)
            for index, name in enumerate(LATENCY_QUANTILES)
        ),
    )


def error_budget_burn(
    spark: SparkSession,
    input_dir: str,
    *,
    objective: float = 0.95,
    slow_ms: int = 1000,
    scope: Scope = ALL_DAYS,
) -> DataFrame:
    """Compute each site's daily error budget burn rate against its service-level objective (SLO).

    An event is bad if it is an error or its latency exceeds `slow_ms`; `objective` is the required
    share of good events. A burn rate above 1 violates the SLO. The 7-day rate distinguishes a
    sustained problem from a one-day spike.
    """
    if not 0 < objective < 1:
        raise ValueError(f"objective must lie between 0 and 1, not {objective}")
    is_bad = (normalise_text("event_name") == "error") | (col("latency_ms") > slow_ms)
    window_7d = (
        Window.partitionBy("site_id")
        .orderBy(unix_date("service_day"))
        .rangeBetween(-6, 0)
    )
    bad_rate_7d = safe_divide(
        F.sum("bad_count").over(window_7d), F.sum("event_count").over(window_7d)
    )
    return (
        read_table(spark, input_dir, "usage_events")
        .filter(
            all_not_null("site_id", "occurred_at")
            & scope.widened(before=6).covers("occurred_at")
        )
        .withColumns({"service_day": day_of("occurred_at"), "is_bad": is_bad})
        .select("event_id", "site_id", "service_day", "is_bad")
        .distinct()
        .groupBy("site_id", "service_day")
        .agg(count("*").alias("event_count"), count_if("is_bad").alias("bad_count"))
        .withColumn(
            "burn_rate", safe_divide("bad_count", "event_count") / (1 - objective)
        )
        .withColumn("burn_rate_7d", bad_rate_7d / (1 - objective))
        .filter(scope.covers("service_day"))
    )
