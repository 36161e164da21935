"""Hourly metrics and sessions from the `events` table, without deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tallymill.functions import all_not_null
from tallymill.functions.numeric import finite_or_null
from tallymill.functions.times import HOUR, floor_time
from tallymill.operators.sessions import sessionize
from tallymill.plans.scope import ALL_DAYS, Scope
from tallymill.sources.inputs import read_table


def event_window_metrics(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Compute event count, distinct users, and value sum and maximum per event type and hour."""
    return (
        read_table(spark, input_dir, "events")
        .filter(all_not_null("ts") & scope.covers("ts"))
        .groupBy(floor_time("ts", HOUR).alias("window_start"), "event_type")
        .agg(
            count("*").alias("event_count"),
            count_distinct("user_id").alias("user_count"),
            F.sum(finite_or_null("value")).alias("value_sum"),
            F.max(finite_or_null("value")).alias("value_max"),
        )
    )


def event_sessions(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Sessionize each user's events with a 30-minute gap, totalling events, purchases and value."""
    metrics = {
        "event_count": lit(1),
        "purchase_count": col("event_type").eqNullSafe("purchase").cast("int"),
        "value_sum": finite_or_null("value"),
    }
    events = read_table(spark, input_dir, "events")
    events = events.filter(all_not_null("user_id", "ts") & scope.covers("ts"))
    return sessionize(
        events.withColumns(metrics), ["user_id"], "ts", dict.fromkeys(metrics, F.sum)
    )
