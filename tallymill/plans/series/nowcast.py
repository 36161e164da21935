"""Nowcast daily totals while late readings and corrections are still arriving.

Readings are aggregated into a run-off triangle: each day's total as known 0, 1, 2, ... days later.
The chain-ladder method then projects recent totals using the age-to-age development factors of
older ones. The triangle has one row per metric, day and age, regardless of the number of sites.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    lit,
    product,
    sequence,
    when,
    zeroifnull,
)

from tallymill.functions import all_not_null
from tallymill.functions.numeric import safe_divide
from tallymill.functions.times import day_of
from tallymill.operators.latest import get_latest_per_key
from tallymill.operators.points import ARRIVAL_ORDER, POINT_KEY, filter_by_metrics
from tallymill.plans.inputs import read_readings
from tallymill.plans.scope import ALL_DAYS, Scope
from tallymill.sources.inputs import read_table


def nowcast_daily_totals(
    spark: SparkSession,
    input_dir: str,
    *,
    settle_days: int = 14,
    history_days: int = 28,
    scope: Scope = ALL_DAYS,
) -> DataFrame:
    """Estimate each flow metric's final daily total, allowing for late-arriving readings.

    Each day has one row per `as_of_day`, from its first reading until it is `settle_days` old or
    the data ends. `known_value` is the total at the end of `as_of_day`, with corrections and
    retractions applied and negative values excluded. `estimated_value` adds the expected remaining
    change, based on how totals developed over the trailing `history_days`; it uses no data that
    arrived later. `settled_value` is the final total, or null if the day has not settled yet.
    """
    if settle_days < 0 or history_days < 1:
        raise ValueError(
            "settle_days must not be negative, and history_days must be at least 1"
        )
    latest_day = (
        read_table(spark, input_dir, "readings")
        .agg(day_of(F.max("received_at")))
        .first()[0]
    )
    flow_metrics = read_table(spark, input_dir, "metric_defs").filter(
        "metric_kind = 'flow'"
    )
    readings = read_readings(
        spark, input_dir, scope.widened(settle_days + history_days)
    )
    triangle = _build_reporting_triangle(
        _changes(filter_by_metrics(readings, flow_metrics), settle_days),
        settle_days,
        latest_day,
    )
    return (
        _with_estimates(triangle, history_days)
        .filter(scope.covers("as_of_day"))
        .select(
            "metric_id",
            date_sub("as_of_day", "age").alias("metric_day"),
            "as_of_day",
            col("known").cast("decimal(28,3)").alias("known_value"),
            col("estimate").alias("estimated_value"),
            col("settled").cast("decimal(28,3)").alias("settled_value"),
        )
    )


def _changes(readings: DataFrame, settle_days: int) -> DataFrame:
    """Compute the `change` in each day's total from the readings that arrived at each `age`."""
    age = greatest(datediff(day_of("received_at"), day_of("observed_at")), lit(0))
    eligible_readings = readings.filter(
        all_not_null(*POINT_KEY) & (age <= settle_days)
    ).withColumn("age", age)
    # Deduplicate to one row per point and age, so resends and corrections cannot skew the window.
    latest_readings = get_latest_per_key(
        eligible_readings, [*POINT_KEY, "age"], ARRIVAL_ORDER, ["metric_value"]
    )
    value = greatest("metric_value", lit(0))
    previous_value = zeroifnull(
        lag(value).over(Window.partitionBy(*POINT_KEY).orderBy("age"))
    )
    return (
        latest_readings.withColumn("change", value - previous_value)
        .groupBy("metric_id", day_of("observed_at").alias("metric_day"), "age")
        .agg(F.sum("change").alias("change"))
    )


def _build_reporting_triangle(
    changes: DataFrame, settle_days: int, latest_day: date | None
) -> DataFrame:
    """Compute each day's current (`known`), prior (`before`) and `settled` total per `age`."""
    age, change = col("age"), col("change")
    settled_total = F.max(when(age == settle_days, col("known")))
    return (
        changes.withColumnRenamed("age", "since")
        .withColumn("age", explode(sequence("since", lit(settle_days))))
        .groupBy("metric_id", "metric_day", "age")
        .agg(
            F.sum(change).alias("known"),
            F.sum(when(col("since") < age, change)).alias("before"),
        )
        .filter(date_add("metric_day", age) <= lit(latest_day))
        .withColumn(
            "settled", settled_total.over(Window.partitionBy("metric_id", "metric_day"))
        )
    )


def _with_estimates(triangle: DataFrame, history_days: int) -> DataFrame:
    """Key the triangle's cells by `as_of_day` and `age`, and add the chain-ladder `estimate`."""
    cell_totals = (
        F.max(when(col("later") == 0, col(name))).alias(name)
        for name in ("known", "settled")
    )
    age_desc_window = Window.partitionBy("metric_id", "as_of_day").orderBy(desc("age"))
    cumulative_factor = product("factor").over(
        age_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        # Each cell contributes to its age's development factor on its own and later as-of days.
        triangle.withColumn("later", explode(sequence(lit(0), lit(history_days - 1))))
        .withColumn("as_of_day", date_add("metric_day", col("age") + col("later")))
        .groupBy("metric_id", "as_of_day", "age")
        .agg(safe_divide(F.sum("known"), F.sum("before")).alias("factor"), *cell_totals)
        .withColumn(
            "estimate",
            col("known").cast("double") * coalesce(cumulative_factor, lit(1.0)),
        )
        .filter(all_not_null("known"))
    )
