"""Slice analysis of errors and slow events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tallymill.functions import all_not_null
from tallymill.functions.text import normalise_text
from tallymill.functions.times import day_of
from tallymill.operators.slices import find_high_lift_slices
from tallymill.plans.scope import ALL_DAYS, Scope
from tallymill.sources.inputs import read_table
from tallymill.sources.workspace import materialize

SLICE_ATTRIBUTES = ("site_id", "platform", "app_version", "page_path", "event_day")


def explain_error_slices(
    spark: SparkSession,
    input_dir: str,
    *,
    slow_ms: int = 1000,
    min_bad: int = 5,
    min_share: float = 0.001,
    min_lift: float = 1.5,
    scope: Scope = ALL_DAYS,
) -> DataFrame:
    """Find combinations of site, platform, version, page and day with an elevated bad-event rate.

    An event is bad if it is an error or its latency exceeds `slow_ms`. A slice constrains one to
    five of these attributes and has null for the rest. It is reported if it has at least `min_bad`
    bad events, `min_share` of all bad events, and `min_lift` times the overall bad rate. Its rate
    must also exceed that of every more general slice, which would otherwise explain it better.
    """
    is_bad = (normalise_text("event_name") == "error") | (col("latency_ms") > slow_ms)
    event_counts = materialize(
        read_table(spark, input_dir, "usage_events")
        .filter(all_not_null("occurred_at") & scope.covers("occurred_at"))
        .select(
            "*",
            "device.*",
            day_of("occurred_at").alias("event_day"),
            is_bad.alias("is_bad"),
        )
        .select("event_id", *SLICE_ATTRIBUTES, "is_bad")
        .distinct()
        .groupBy(*SLICE_ATTRIBUTES)
        .agg(count("*").alias("rows"), count_if("is_bad").alias("hits"))
    )
    return find_high_lift_slices(
        event_counts, SLICE_ATTRIBUTES, min_bad, min_share, min_lift
    ).withColumnsRenamed(
        {"rows": "event_count", "hits": "bad_count", "rate": "bad_rate"}
    )
