"""Arithmetic helpers that return null instead of an error or NaN when a result is undefined."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, shiftright, sort_array, try_divide, when

from tallymill.functions import ColumnOrName, as_column, bind


def finite_or_null(value: ColumnOrName) -> Column:
    """Return `value`, or null if it is NaN or infinite. Spark orders NaN above infinity."""
    return when(F.abs(value) < float("inf"), as_column(value))


def to_wide_decimal(count: ColumnOrName) -> Column:
    """Cast an integer to a decimal so that multiplying two of them cannot overflow."""
    return as_column(count).cast("decimal(19,0)")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is zero.

    Dividing decimals directly would reduce the result to as few as six decimal places.
    """
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def mean(value: ColumnOrName) -> Column:
    """Aggregate a decimal column to its mean as a double, computed from the exact sum."""
    return safe_divide(F.sum(value), F.count(value))


def relative_change(value: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Return the change relative to `abs(baseline)`, so an increase is positive even below zero."""
    return safe_divide(as_column(value) - as_column(baseline), F.abs(baseline))


def array_median(values: ColumnOrName) -> Column:
    """Return the median of a null-free array, or null if it is empty. Exact for decimals."""

    def median_of_sorted(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        lower = get(sorted_values, shiftright(size - 1, 1))
        upper = get(sorted_values, shiftright(size, 1))
        return (lower + upper) * lit(Decimal("0.5"))

    return bind(sort_array(values), median_of_sorted)
