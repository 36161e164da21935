"""Reusable DataFrame transformations that stay parallel under heavy key skew."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column

# Column name -> aggregate function. The function is applied to rows and again to its own partial
# results, so it must be re-aggregable, like `sum`, `min` or `max`. To count, sum a column of ones.
Measures = Mapping[str, Callable[[str], Column]]


def build_aggregates(measures: Measures) -> list[Column]:
    """Build an aggregate expression for each measure, aliased to its column name."""
    return [agg_fn(name).alias(name) for name, agg_fn in measures.items()]
