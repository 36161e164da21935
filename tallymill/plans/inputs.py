"""Input readers shared across reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.functions import all_not_null
from tallymill.operators.points import (
    POINT_KEY,
    SERIES_KEY,
    get_current_points,
    filter_by_metrics,
)
from tallymill.operators.skew import find_hot_keys
from tallymill.plans.scope import ALL_DAYS, Scope
from tallymill.sources.inputs import read_table
from tallymill.sources.stored import StoredTable


def read_points(
    spark: SparkSession, input_dir: str, metric_kind: str, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Read the current points for all metrics of one kind: 'flow', 'gauge' or 'counter'."""
    metrics = read_table(spark, input_dir, "metric_defs").filter(
        col("metric_kind") == metric_kind
    )
    return read_points_for_metrics(spark, input_dir, metrics, scope)


def read_flows(
    spark: SparkSession, input_dir: str, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Read the current points for all flows, excluding negative values (failed measurements)."""
    return read_points(spark, input_dir, "flow", scope).filter(col("metric_value") >= 0)


def read_points_for_metrics(
    spark: SparkSession,
    input_dir: str,
    metrics: DataFrame | None,
    scope: Scope = ALL_DAYS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Read the current points whose `metric_id` is in `metrics`, or all of them if it is None."""
    source_df = _read_point_source(spark, input_dir, metrics, scope)
    if scope.points_table:
        return source_df.filter(all_not_null("metric_value")).select(
            *POINT_KEY, "metric_value", *carry
        )
    return get_current_points(source_df, carry)


def find_hot_series(
    spark: SparkSession, input_dir: str, metrics: DataFrame | None, scope: Scope
) -> DataFrame:
    """Return the hot series keys for `read_points_for_metrics`, scanning only the key columns."""
    return find_hot_keys(
        _read_point_source(spark, input_dir, metrics, scope), SERIES_KEY
    )


def estimate_max_points(
    spark: SparkSession, input_dir: str, metrics: DataFrame | None, scope: Scope
) -> int:
    """Return an upper bound on `read_points_for_metrics` rows, without applying corrections."""
    return _read_point_source(spark, input_dir, metrics, scope).count()


def read_readings(spark: SparkSession, input_dir: str, scope: Scope) -> DataFrame:
    """Read the raw readings observed within `scope`."""
    return read_table(spark, input_dir, "readings").filter(scope.covers("observed_at"))


def read_user_events(
    spark: SparkSession, input_dir: str, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Read the usage events within `scope` that have a `user_id`, without deduplicating."""
    events = read_table(spark, input_dir, "usage_events")
    return events.filter(
        all_not_null("user_id", "occurred_at") & scope.covers("occurred_at")
    )


def _read_point_source(
    spark: SparkSession, input_dir: str, metrics: DataFrame | None, scope: Scope
) -> DataFrame:
    if scope.points_table:
        source_df = (
            StoredTable.open(spark, scope.points_table)
            .read()
            .filter(scope.covers("observed_at"))
        )
    else:
        source_df = read_readings(spark, input_dir, scope)
    return source_df if metrics is None else filter_by_metrics(source_df, metrics)
