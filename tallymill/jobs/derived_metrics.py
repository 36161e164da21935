"""Derived metrics, defined in the metric catalogue as weighted sums of other metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymill.operators.formulas import expand_formulas
from tallymill.operators.points import compute_monthly_totals
from tallymill.operators.skew import lookup_join
from tallymill.plans.inputs import read_points
from tallymill.sources.inputs import read_table
from tallymill.sources.stored import TableSpec
from tallymill.sources.workspace import resolve_output_dir

logger = logging.getLogger(__name__)

DERIVED_VALUES = TableSpec(
    "derived_values",
    "metric_id bigint, site_id bigint, metric_month date, formula_depth int, derived_value double",
    partition_by="metric_month",
)
UNRESOLVED_METRICS = TableSpec("unresolved_metrics", "metric_id bigint, problem string")


def derived_metric_values(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate derived metrics, nested to any depth, per site and month.

    Incomplete or circular definitions do not block the others. They are written to the
    `unresolved_metrics` table along with the failure reason.
    """
    formulas = expand_formulas(
        read_table(spark, input_dir, "metric_defs"),
        read_table(spark, input_dir, "metric_terms"),
    )
    flow_totals = compute_monthly_totals(read_points(spark, input_dir, "flow"))
    derived_values = (
        lookup_join(
            flow_totals.withColumnRenamed("metric_id", "flow_id"),
            formulas.weights,
            ["flow_id"],
        )
        .groupBy("metric_id", "site_id", "metric_month", "formula_depth")
        .agg(F.sum(col("weight") * col("total_value")).alias("derived_value"))
    )

    output_dir = resolve_output_dir(spark, output_dir)
    unresolved_table = UNRESOLVED_METRICS.at(spark, output_dir)
    unresolved_table.replace(formulas.unresolved)
    if problem_count := unresolved_table.read().count():
        logger.warning(
            "%d problems in metric definitions; see %s",
            problem_count,
            unresolved_table.path,
        )

    table = DERIVED_VALUES.at(spark, output_dir)
    table.replace(derived_values)
    return table.read()
