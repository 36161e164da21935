"""Input rows for metric requests: one row per site and base period, with a column per metric."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    lit,
    map_from_entries,
    max_by,
    min_by,
    when,
)

from tallymill.functions.numeric import mean
from tallymill.functions.tags import normalise_tags
from tallymill.operators.formulas import expand_formulas
from tallymill.operators.points import (
    get_current_points,
    filter_by_metrics,
    is_out_of_range,
)
from tallymill.operators.sites import SITE_ATTRIBUTES, with_site_attributes
from tallymill.operators.skew import lookup_join
from tallymill.plans.inputs import read_points_for_metrics, read_readings
from tallymill.plans.scope import Scope
from tallymill.sources.inputs import read_table

REGISTER_COLUMNS = ("site_name", "parent_site_id", "opened_on")
DIMENSION_COLUMNS = (*REGISTER_COLUMNS, *SITE_ATTRIBUTES)
_RESERVED_COLUMNS = (
    "site_id",
    "observed_at",
    "period_start",
    "base_start",
    "tags",
    *DIMENSION_COLUMNS,
)


@dataclass(frozen=True)
class Metric:
    """A catalogue entry. `weights` maps input metric IDs to weights, and is empty if unresolved."""

    kind: str
    weights: Mapping[int, float]

    @property
    def adds_up(self) -> bool:
        """Whether values are additive, unlike gauge levels or cumulative counters."""
        return self.kind in ("flow", "derived")

    def value(self) -> Column:
        """Return the aggregate expression for this metric over one site's points.

        The result is null if none of the points is an input of this metric.
        """
        input_value = when(is_metric_input([self]), col("metric_value"))
        if self.kind == "derived":
            weights = create_map(
                *(lit(item) for entry in self.weights.items() for item in entry)
            )
            return F.sum(
                input_value * weights.cast("map<bigint, double>")[col("metric_id")]
            )
        if self.kind == "counter":
            return max_by(
                input_value, when(is_metric_input([self]), col("observed_at"))
            ).cast("double")
        return F.sum(input_value).cast("double") if self.adds_up else mean(input_value)


def is_metric_input(metrics: Iterable[Metric]) -> Column:
    """Return whether a row's `metric_id` is an input of any of `metrics`."""
    return col("metric_id").isin(
        sorted({input_id for metric in metrics for input_id in metric.weights})
    )


def find_metrics(
    spark: SparkSession, input_dir: str, names: set[str]
) -> dict[str, Metric]:
    """Collect the small set of catalogue entries whose codes are in `names`, keyed by code."""
    metric_defs = read_table(spark, input_dir, "metric_defs")
    matched_defs = (
        metric_defs.filter(
            col("metric_code").isin(list(names.difference(_RESERVED_COLUMNS)))
        )
        .groupBy("metric_code")
        .agg(F.min("metric_id"), min_by("metric_kind", "metric_id"))
        .collect()
    )
    derived_weights = {
        metric_id: {} for _, metric_id, kind in matched_defs if kind == "derived"
    }
    if derived_weights:
        weights = expand_formulas(
            metric_defs, read_table(spark, input_dir, "metric_terms")
        ).weights
        for term in weights.filter(
            col("metric_id").isin(list(derived_weights))
        ).collect():
            derived_weights[term.metric_id][term.flow_id] = term.weight
    return {
        code: Metric(kind, derived_weights.get(metric_id, {metric_id: 1.0}))
        for code, metric_id, kind in matched_defs
    }


def read_enriched_points(
    spark: SparkSession,
    input_dir: str,
    metrics: Iterable[Metric],
    names: set[str],
    scope: Scope,
) -> DataFrame:
    """Read the input points of `metrics`, with `is_valid` and any dimensions or tags in `names`."""
    input_defs = read_table(
        spark, input_dir, "metric_defs", "metric_id", "min_value", "max_value"
    )
    input_defs = input_defs.filter(is_metric_input(metrics))
    if "tags" in names:
        readings = filter_by_metrics(read_readings(spark, input_dir, scope), input_defs)
        points = get_current_points(readings, carry=["tags"])
        points = points.withColumn("tags", normalise_tags("tags"))
    else:
        points = read_points_for_metrics(spark, input_dir, input_defs, scope)
    if attributes := [name for name in SITE_ATTRIBUTES if name in names]:
        changes = read_table(spark, input_dir, "site_changes")
        points = with_site_attributes(points, changes, attributes)
    if site_cols := [name for name in REGISTER_COLUMNS if name in names]:
        sites = read_table(spark, input_dir, "sites", "site_id", *site_cols)
        points = lookup_join(points, sites, ["site_id"], "left")
    points_with_ranges = lookup_join(points, input_defs, ["metric_id"])
    return points_with_ranges.select(
        *points.columns, (~is_out_of_range()).alias("is_valid")
    )


def pivot_metrics(
    points: DataFrame,
    metrics: Mapping[str, Metric],
    keys: Sequence[str],
    tag_keys: Sequence[str] | None,
) -> DataFrame:
    """Pivot points to one row per site and `keys`, with a column per metric and a `_points` count.

    If `keys` includes `tags`, group only by the tags in `tag_keys`, or by all tags if it is None.
    """
    if "tags" in keys:
        tags = coalesce("tags", array())
        selected_tags = F.filter(tags, lambda tag: tag["tag_key"].isin(tag_keys or []))
        points = points.withColumn("tags", tags if tag_keys is None else selected_tags)
    metric_aggs = (metric.value().alias(code) for code, metric in metrics.items())
    pivoted = points.groupBy("site_id", *keys).agg(
        count("*").alias("_points"), *metric_aggs
    )
    return (
        pivoted.withColumn("tags", map_from_entries("tags"))
        if "tags" in keys
        else pivoted
    )
