"""Expansion of nested metric definitions into weighted sums of flow metrics."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tallymill.functions import all_not_null, first_matching_condition
from tallymill.sources.workspace import materialize

# Flags a term whose input is a derived metric. Substitution clears the flag, unless the input is
# part of a dependency cycle or depends on one.
_CYCLE_PROBLEM = "loop"


class ExpandedFormulas(NamedTuple):
    """The result of `expand_formulas`. Each derived metric appears in exactly one of the tables."""

    weights: DataFrame
    """`metric_id`, `formula_depth`, and the `weight` of each `flow_id` that it depends on."""

    unresolved: DataFrame
    """`metric_id` and `problem`: 'no_terms', 'null_factor', 'unusable_input' or 'loop'."""


def expand_formulas(
    metric_defs: DataFrame, metric_terms: DataFrame
) -> ExpandedFormulas:
    """Expand each derived metric into flow metrics, so its values can be computed with one join.

    Each iteration substitutes the definitions into themselves, halving the remaining depth. Once an
    iteration resolves no new metrics, the remaining ones must be in a cycle or depend on one.
    """
    terms = materialize(_get_direct_terms(metric_defs, metric_terms))
    unresolved_count = _count_unresolved_metrics(terms)
    previous_count = None
    while unresolved_count not in (0, previous_count):
        terms = materialize(_substitute_terms(terms))
        unresolved_count, previous_count = (
            _count_unresolved_metrics(terms),
            unresolved_count,
        )

    resolved = (
        terms.groupBy("metric_id")
        .agg(F.max("depth").alias("formula_depth"), count("problem").alias("problems"))
        .filter(col("problems") == 0)
    )
    weights = terms.join(resolved, "metric_id").select(
        "metric_id", "formula_depth", col("input_id").alias("flow_id"), "weight"
    )
    unresolved = (
        terms.filter(all_not_null("problem")).select("metric_id", "problem").distinct()
    )
    return ExpandedFormulas(materialize(weights), unresolved)


def _get_direct_terms(metric_defs: DataFrame, metric_terms: DataFrame) -> DataFrame:
    derived_metrics = metric_defs.filter(col("metric_kind") == "derived").select(
        "metric_id"
    )
    input_metrics = metric_defs.select(
        col("metric_id").alias("input_metric_id"), "metric_kind"
    )
    problem = first_matching_condition(
        {
            "no_terms": col("term_id").isNull(),
            "null_factor": col("factor").isNull(),
            _CYCLE_PROBLEM: col("metric_kind") == "derived",
            "unusable_input": ~col("metric_kind").eqNullSafe("flow"),
        }
    )
    return (
        derived_metrics.join(metric_terms, "metric_id", "left")
        .join(input_metrics, "input_metric_id", "left")
        .select(
            "metric_id",
            col("input_metric_id").alias("input_id"),
            problem.alias("problem"),
            col("factor").cast("double").alias("weight"),
            lit(1).alias("depth"),
        )
    )


def _substitute_terms(terms: DataFrame) -> DataFrame:
    is_nested = col("problem").eqNullSafe(_CYCLE_PROBLEM)
    definitions = terms.select(
        struct("input_id", "problem", "weight", "depth").alias("inner"),
        col("metric_id").alias("input_id"),
    )
    substituted = (
        terms.filter(is_nested)
        .join(definitions, "input_id")
        .select(
            "metric_id",
            "inner.input_id",
            "inner.problem",
            (col("weight") * col("inner.weight")).alias("weight"),
            (col("depth") + col("inner.depth")).alias("depth"),
        )
    )
    return (
        terms.filter(~is_nested)
        .unionByName(substituted)
        .groupBy("metric_id", "input_id", "problem")
        .agg(F.sum("weight").alias("weight"), F.max("depth").alias("depth"))
    )


def _count_unresolved_metrics(terms: DataFrame) -> int:
    return (
        terms.filter(col("problem") == _CYCLE_PROBLEM)
        .select("metric_id")
        .distinct()
        .count()
    )
