"""Resolve raw readings into points, the current value of each measurement.

A reading may be duplicated, superseded by a later reading for the same site, metric and time, or
deleted by a later reading with a null value (a tombstone). All figures in the store are computed
from points.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tallymill.functions import all_not_null, first_matching_condition
from tallymill.functions.times import day_of, month_of
from tallymill.operators.latest import get_latest_per_key
from tallymill.operators.skew import lookup_join

SERIES_KEY = ("site_id", "metric_id")
POINT_KEY = (*SERIES_KEY, "observed_at")
ARRIVAL_ORDER = ("received_at", "reading_id")


def missing_key_reason() -> Column:
    """Return a label for the first null key column, e.g. 'null_site_id', or null if none is."""
    return first_matching_condition(
        {f"null_{name}": col(name).isNull() for name in POINT_KEY}
    )


def is_out_of_range() -> Column:
    """Check whether `metric_value` is outside [`min_value`, `max_value`], ignoring null bounds."""
    value = col("metric_value")
    return ((value < col("min_value")) | (value > col("max_value"))).eqNullSafe(True)


def filter_valid_points(points: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the in-range points of `metrics`. Failed measurements fall outside the range."""
    ranges = metrics.select("metric_id", "min_value", "max_value")
    return (
        lookup_join(points, ranges, ["metric_id"])
        .filter(~is_out_of_range())
        .select(points.columns)
    )


def filter_by_metrics(df: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the rows whose `metric_id` is in `metrics`."""
    return lookup_join(df, metrics.select("metric_id"), ["metric_id"], "left_semi")


def get_latest_readings(
    readings: DataFrame, carry: Sequence[str] = (), *, keep_keyless: bool = False
) -> DataFrame:
    """Return the ID, arrival time, value and `carry` columns of the latest reading per point key.

    With `keep_keyless`, readings with an incomplete key are also kept, and are deduplicated only
    against their own copies.
    """
    if keep_keyless:
        fallback_key = when(
            ~all_not_null(*POINT_KEY), struct("reading_id", "metric_value")
        )
        keyed = readings.withColumn("_keyless", fallback_key)
        keys = [*POINT_KEY, "_keyless"]
        return get_latest_per_key(
            keyed, keys, ARRIVAL_ORDER, ["metric_value", *carry]
        ).drop("_keyless")
    complete = readings.filter(all_not_null(*POINT_KEY))
    return get_latest_per_key(
        complete, POINT_KEY, ARRIVAL_ORDER, ["metric_value", *carry]
    )


def get_current_points(
    readings: DataFrame, carry: Sequence[str] = (), *, keep_keyless: bool = False
) -> DataFrame:
    """Return the point key, `metric_value` and `carry` of each latest reading, except tombstones.

    With `keep_keyless`, each reading with an incomplete key is included once, even without a value.
    """
    should_keep = all_not_null("metric_value")
    if keep_keyless:
        should_keep |= ~all_not_null(*POINT_KEY)
    current = get_latest_readings(readings, carry, keep_keyless=keep_keyless).filter(
        should_keep
    )
    return current.select(*POINT_KEY, "metric_value", *carry)


def compute_daily_totals(points: DataFrame) -> DataFrame:
    """Sum the values per series and `metric_day` as `day_value`."""
    return points.groupBy(*SERIES_KEY, day_of("observed_at").alias("metric_day")).agg(
        F.sum("metric_value").alias("day_value")
    )


def compute_monthly_totals(points: DataFrame) -> DataFrame:
    """Sum the values per series and `metric_month` as `total_value`."""
    return points.groupBy(
        *SERIES_KEY, month_of("observed_at").alias("metric_month")
    ).agg(F.sum("metric_value").alias("total_value"))
