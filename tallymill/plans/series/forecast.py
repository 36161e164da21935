"""Daily flow forecasts from each series' weekly seasonal profile, scaled to its recent level."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    date_add,
    explode,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tallymill.functions.numeric import array_median
from tallymill.functions.times import timestamp_literal
from tallymill.operators.points import SERIES_KEY, compute_daily_totals
from tallymill.plans.inputs import read_points
from tallymill.plans.scope import ALL_DAYS, Scope

DEFAULT_FIRST_DAY = date(2024, 2, 16)
MIN_TRAINING_DAYS = 28
RECENT_DAYS = 21


def forecast_daily_flows(
    spark: SparkSession,
    input_dir: str,
    *,
    first_day: date = DEFAULT_FIRST_DAY,
    horizon_days: int = 14,
    scope: Scope = ALL_DAYS,
) -> DataFrame:
    """Forecast each flow series for `horizon_days` from `first_day`, alongside the actual values.

    The model is trained only on days before `first_day`. It scales each weekday's median by the
    median ratio of the last 21 reported days to their weekday medians. Using medians makes both
    terms robust to spikes. If either is undefined, the forecast falls back to the median of those
    recent days. `scope` limits both the training data and the actuals.
    """
    horizon_end = timestamp_literal(first_day + timedelta(days=horizon_days))
    points = read_points(spark, input_dir, "flow", scope).filter(
        (col("metric_value") >= 0) & (col("observed_at") < horizon_end)
    )
    forecast_day = col("forecast_day")
    forecast = coalesce(
        col("usual")[F.weekday(forecast_day)] * col("level"), "recent_median"
    )
    return (
        _fit_seasonal_model(_collect_histories(compute_daily_totals(points), first_day))
        .withColumn("days_ahead", explode(lit(list(range(horizon_days)))))
        .withColumn("forecast_day", date_add(lit(first_day), col("days_ahead")))
        .select(
            *SERIES_KEY,
            forecast_day,
            "training_days",
            col("actuals")[forecast_day].alias("actual_value"),
            forecast.alias("forecast_value"),
        )
    )


def _collect_histories(daily_totals: DataFrame, first_day: date) -> DataFrame:
    """Return one row per series, with days split at `first_day` into `history` and `actuals`."""
    is_past = col("metric_day") < first_day
    history_entry = struct("metric_day", col("day_value").cast("double").alias("value"))
    actual_entry = struct("metric_day", "day_value")
    return (
        daily_totals.groupBy(*SERIES_KEY)
        .agg(
            sort_array(collect_list(when(is_past, history_entry))).alias("history"),
            map_from_entries(collect_list(when(~is_past, actual_entry))).alias(
                "actuals"
            ),
        )
        .withColumn("training_days", size("history"))
        .filter(col("training_days") >= MIN_TRAINING_DAYS)
    )


def _fit_seasonal_model(histories: DataFrame) -> DataFrame:
    def weekday_median(weekday: Column) -> Column:
        weekday_entries = F.filter(
            "history", lambda entry: F.weekday(entry["metric_day"]) == weekday
        )
        return array_median(weekday_entries["value"])

    def ratio_to_baseline(entry: Column) -> Column:
        return try_divide(entry["value"], col("usual")[F.weekday(entry["metric_day"])])

    recent_history = F.slice("history", -RECENT_DAYS, RECENT_DAYS)
    return (
        histories.withColumn("usual", transform(lit(list(range(7))), weekday_median))
        .withColumn(
            "level",
            array_median(array_compact(transform(recent_history, ratio_to_baseline))),
        )
        .withColumn("recent_median", array_median(recent_history["value"]))
    )
