"""Compute running totals and lagged rows over sequences that may be too long for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lit, spark_partition_id, struct, zeroifnull

from tallymill.functions import all_not_null
from tallymill.operators.skew import find_hot_keys, with_time_slice
from tallymill.sources.workspace import materialize


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum per key for each named expression in `amounts`.

    `order` is a non-null time column followed by tie-breakers. Hot keys are split into time slices
    that are sorted by separate tasks, and each slice is offset by the total of the earlier slices.
    """
    materialized = materialize(df.withColumns(dict(amounts)))
    sliced = with_time_slice(materialized, find_hot_keys(materialized, keys), order[0])
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.filter(all_not_null("_slice"))
        .groupBy(*keys, "_slice")
        .agg(
            *(F.sum(F.sum(name)).over(preceding_window).alias(name) for name in amounts)
        )
    )
    # Offset rows have a null time, so they sort first in their slice.
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        sliced.unionByName(offsets, allowMissingColumns=True)
        .withColumns(
            {name: zeroifnull(F.sum(name).over(running_window)) for name in amounts}
        )
        .filter(all_not_null(order[0]))
        .drop("_slice")
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Add `previous`, a struct of the `order` and `carry` columns of the key's prior row, or null.

    `order` and hot keys are handled as in `with_running_totals`. Each slice is seeded with the last
    row of the preceding slice.
    """
    materialized = materialize(df)
    sliced = with_time_slice(materialized, find_hot_keys(materialized, keys), order[0])
    sliced = sliced.withColumn("previous", struct(*order, *carry))
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    seed_rows = (
        sliced.filter(all_not_null("_slice"))
        .groupBy(*keys, "_slice")
        .agg(lag(F.max("previous")).over(key_window).alias("previous"))
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    return (
        sliced.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn("previous", lag("previous").over(slice_window))
        .filter(all_not_null(order[0]))
        .drop("_slice")
    )


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add cumulative sums like `with_running_totals`, for any tie-free `order` and few or no keys.

    Rows are split into similarly sized range partitions (bands). Each is summed by one task and
    offset by the total of the preceding partitions. Null is treated as a regular key value.
    """
    repartitioned = df.withColumns(dict(amounts)).repartitionByRange(*keys, *order)
    # Range boundaries are sampled, so materialize to keep partition IDs stable across both uses.
    partitioned = materialize(repartitioned.withColumn("_band", spark_partition_id()))
    key_window = Window.partitionBy(*keys or [lit(0)]).orderBy("_band")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = partitioned.groupBy(*keys, "_band").agg(
        *(F.sum(F.sum(name)).over(preceding_window).alias(name) for name in amounts)
    )
    partition_window = Window.partitionBy(*keys, "_band").orderBy("_is_row", *order)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        partitioned.withColumn("_is_row", lit(True))
        .unionByName(offsets, allowMissingColumns=True)
        .withColumns(
            {name: zeroifnull(F.sum(name).over(running_window)) for name in amounts}
        )
        .filter("_is_row")
        .drop("_band", "_is_row")
    )
