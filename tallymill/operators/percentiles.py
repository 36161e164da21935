"""Compute exact percentiles for groups that are too large to sort in one task."""

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, when

from tallymill.functions import all_not_null
from tallymill.operators.skew import find_hot_keys, broadcast_join_hot_keys

SKETCH_ACCURACY = 10_000


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return, per key, the number of values n as `value_count` and a column `pP` per percent P.

    `pP` is the value at position ceil(P * n / 100) in ascending order. Nulls are ignored.

    For hot keys, a quantile sketch first finds lower and upper bounds for each percentile. Values
    outside the bounds are only counted, leaving a small multiple of n / `accuracy` distinct values
    to sort. The sketch's error guarantee puts each percentile within its bounds, so the result is
    exact.
    """
    if not all(0 < percent <= 100 for percent in percents):
        raise ValueError(f"percents must lie between 1 and 100: {percents}")
    df = df.filter(all_not_null(value_col)).select(*keys, value_col)
    counts = _count_values(df, keys, value_col, percents, accuracy)

    value_window = Window.partitionBy(*keys).orderBy(value_col)
    running_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_counts = counts.withColumns(
        {
            "_up_to": F.sum("_count").over(running_window),
            "_all": F.sum("_count").over(group_window),
        }
    )
    percentile_exprs = [
        F.min(when(col("_up_to") * 100 >= col("_all") * percent, col(value_col)))
        for percent in percents
    ]
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("_count").alias("value_count"),
        *(
            expr.alias(f"p{percent}")
            for expr, percent in zip(percentile_exprs, percents)
        ),
    )


def _count_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    accuracy: int,
) -> DataFrame:
    """Count rows per value, collapsing each range outside the percentile bounds to its minimum."""
    margin = 3 / accuracy
    quantiles = [
        min(max(percent / 100 + offset, 0.0), 1.0)
        for percent in percents
        for offset in (-margin, margin)
    ]
    # The sketch operates on doubles. The cast preserves order, which is all the bounds require.
    double_value = col(value_col).cast("double")
    hot_key_bounds = (
        broadcast_join_hot_keys(df, find_hot_keys(df, keys), keys, "left_semi")
        .groupBy(*keys)
        .agg(percentile_approx(double_value, quantiles, accuracy).alias("_edges"))
    )
    bounds = [col("_edges")[index] for index in range(len(quantiles))]
    lower_bounds = bounds[::2]
    upper_bounds = bounds[1::2]
    is_candidate = reduce(
        or_,
        map(double_value.between, lower_bounds, upper_bounds),
        col("_edges").isNull(),
    )
    range_index = reduce(
        add, ((double_value > upper).cast("int") for upper in upper_bounds)
    )
    return (
        broadcast_join_hot_keys(df, hot_key_bounds, keys)
        .groupBy(*keys, range_index, when(is_candidate, col(value_col)))
        .agg(F.min(value_col).alias(value_col), count("*").alias("_count"))
        .select(*keys, value_col, "_count")
    )
