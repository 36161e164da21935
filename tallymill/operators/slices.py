"""Find combinations of attribute values with an unusually high hit rate.

A slice fixes the values of a subset of attributes. Fixing another attribute never increases the hit
count, so the slice lattice is searched level by level over rows with hits, expanding only frequent
slices. Rows without hits, usually the vast majority, are scanned once at the end to compute the
sizes of the remaining slices.
"""

from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from tallymill.functions import all_not_null
from tallymill.functions.numeric import safe_divide, to_wide_decimal
from tallymill.operators.skew import lookup_join
from tallymill.sources.workspace import materialize


def find_high_lift_slices(
    cells: DataFrame,
    attributes: Sequence[str],
    min_hits: int,
    min_share: float,
    min_lift: float,
) -> DataFrame:
    """Return high-lift slices with their `rows`, `hits`, `rate` and `lift` over the overall rate.

    `cells` is a materialized table of `attributes` with `rows` and `hits` counts. A slice never
    fixes an attribute to null; in the result, null marks an unconstrained attribute. A slice
    qualifies if it has at least `min_hits` hits, `min_share` of all hits and a lift of `min_lift`,
    and its rate exceeds that of every ancestor (a slice that fixes only some of its values). All
    comparisons are exact.
    """
    total_rows, total_hits = (
        total or 0 for total in cells.agg(F.sum("rows"), F.sum("hits")).first()
    )
    min_support = max(1, min_hits, ceil(Fraction(str(min_share)) * total_hits))
    slices = materialize(
        _aggregate_slice_counts(
            _find_frequent_slices(cells, attributes, min_support), cells, attributes
        )
    )

    threshold = Fraction(str(min_lift))
    hits = to_wide_decimal("hits")
    rows = to_wide_decimal("rows")
    high_lift = slices.filter(
        hits * total_rows * threshold.denominator
        >= rows * total_hits * threshold.numerator
    )
    ancestors = slices.selectExpr(
        "slice AS wider", "rows AS wider_rows", "hits AS wider_hits"
    )
    redundant = (
        high_lift.select("*", "slice.*")
        .withColumn("wider", _explode_slices(attributes))
        .filter(col("wider") != col("slice"))
        .join(ancestors, "wider")
        .filter(
            hits * to_wide_decimal("wider_rows") <= to_wide_decimal("wider_hits") * rows
        )
    )
    rate = safe_divide("hits", "rows")
    lift = safe_divide(rate, safe_divide(lit(total_hits), lit(total_rows)))
    return high_lift.join(redundant.select("slice"), "slice", "left_anti").select(
        "slice.*", "rows", "hits", rate.alias("rate"), lift.alias("lift")
    )


def _find_frequent_slices(
    cells: DataFrame, attributes: Sequence[str], min_support: int
) -> DataFrame:
    """Return each `slice` with at least `min_support` hits.

    Slices on the same attributes are disjoint, which keeps the result small.
    """
    levels, hit_cells = [], cells.filter("hits > 0")
    for size in range(1, len(attributes) + 1):
        subsets = list(combinations(attributes, size))
        parents = array(
            *(_build_slice_struct(attributes, subset[:-1]) for subset in subsets)
        ).alias("slice")
        pairs = arrays_zip(
            parents, _build_slice_array(attributes, subsets).alias("narrower")
        )
        candidates = hit_cells.select(inline(pairs), "hits", _cell_salt(attributes))
        candidates = candidates.filter(all_not_null("narrower"))
        if levels:
            candidates = lookup_join(candidates, levels[-1], ["slice"], "left_semi")
        hit_counts = candidates.groupBy(col("narrower").alias("slice")).agg(
            F.sum("hits").alias("hits")
        )
        levels.append(
            materialize(hit_counts.filter(col("hits") >= min_support).select("slice"))
        )
        if levels[-1].isEmpty():
            break
    return reduce(DataFrame.union, levels)


def _aggregate_slice_counts(
    slices: DataFrame, cells: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    slice_col = _explode_slices(attributes).alias("slice")
    exploded = cells.select(slice_col, "rows", "hits", _cell_salt(attributes))
    return (
        lookup_join(
            exploded.filter(all_not_null("slice")), slices, ["slice"], "left_semi"
        )
        .groupBy("slice")
        .agg(F.sum("rows").alias("rows"), F.sum("hits").alias("hits"))
    )


def _cell_salt(attributes: Sequence[str]) -> Column:
    """Return a numeric hash used to salt the cells of a large slice."""
    return xxhash64(*attributes).alias("spread")


def _explode_slices(attributes: Sequence[str]) -> Column:
    sizes = range(1, len(attributes) + 1)
    return explode(
        _build_slice_array(
            attributes,
            (subset for n in sizes for subset in combinations(attributes, n)),
        )
    )


def _build_slice_array(
    attributes: Sequence[str], subsets: Iterable[Sequence[str]]
) -> Column:
    """Return an array with the row's slice for each subset, null where any fixed value is null."""
    return array(
        *(
            when(all_not_null(*subset), _build_slice_struct(attributes, subset))
            for subset in subsets
        )
    )


def _build_slice_struct(attributes: Sequence[str], subset: Sequence[str]) -> Column:
    return struct(
        *(when(lit(name in subset), col(name)).alias(name) for name in attributes)
    )
