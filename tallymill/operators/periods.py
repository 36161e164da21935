"""Compute totals for month-over-month comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode, lit, when


def sum_with_previous_month(
    df: DataFrame, keys: Sequence[str], month_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Sum `value_cols` per key and month, adding the prior month's sums as `previous_<column>`.

    Returns a row wherever either month has data, with nulls for the missing month. Each input row
    is exploded into its own month and the next, which needs one shuffle and no outer self-join.
    """
    is_previous = col("_months_on") == 1
    return (
        df.withColumn("_months_on", explode(lit([0, 1])))
        .groupBy(*keys, add_months(month_col, col("_months_on")).alias(month_col))
        .agg(
            *(F.sum(when(~is_previous, col(name))).alias(name) for name in value_cols),
            *(
                F.sum(when(is_previous, col(name))).alias(f"previous_{name}")
                for name in value_cols
            ),
        )
    )
