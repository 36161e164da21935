"""Treatment effect estimation by exact matching of treated and control units within strata."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, isnull, sqrt, when

from tallymill.functions import all_not_null
from tallymill.operators.skew import lookup_join
from tallymill.sources.workspace import materialize


def estimate_matched_effects(
    units: DataFrame,
    study_cols: Sequence[str],
    stratum_cols: Sequence[str],
    cluster_col: str,
) -> DataFrame:
    """Estimate the average `effect` on the treated and its `standard_error` per study and treatment.

    `units` must be materialized, with an `outcome` and a `treatment` that is null for controls.
    Each treated unit is compared with the control mean of its study and stratum, and is excluded if
    there are no controls or any of those keys is null. The result also counts the
    `treated_clusters` and `control_clusters` contributing to each effect.

    The standard error is cluster-robust: units with the same `cluster_col` may be arbitrarily
    correlated. It is the root sum of squares of each cluster's influence on the effect, so it
    includes the variance of the controls. It is null if there is only one treated cluster.

    Units are never joined pairwise. They are aggregated per stratum and joined to the stratum means.
    """
    join_keys = [*study_cols, *stratum_cols]
    is_control = isnull("treatment")
    arms = materialize(_build_treatment_arms(units, study_cols, stratum_cols))
    outcome_diff = col("outcome") - col("control_mean")
    unit_influence = when(is_control, -outcome_diff * col("weight")).otherwise(
        outcome_diff - col("effect")
    )
    treated_clusters = count_if("is_treated")
    standard_error = when(treated_clusters > 1, sqrt(F.sum(col("influence") ** 2)))
    return (
        lookup_join(units, arms, join_keys)
        .filter(is_control | (col("treatment") == col("arm")))
        .groupBy(*study_cols, "arm", "effect", cluster_col)
        .agg(
            F.sum(unit_influence / col("all_treated")).alias("influence"),
            bool_or(~is_control).alias("is_treated"),
            bool_or(is_control).alias("is_control"),
        )
        .groupBy(*study_cols, col("arm").alias("treatment"), "effect")
        .agg(
            standard_error.alias("standard_error"),
            treated_clusters.alias("treated_clusters"),
            count_if("is_control").alias("control_clusters"),
        )
    )


def _build_treatment_arms(
    units: DataFrame, study_cols: Sequence[str], stratum_cols: Sequence[str]
) -> DataFrame:
    """Return one row per stratum and treatment `arm`, with the mean and `weight` of its controls.

    `effect` and the treated unit count `all_treated` are computed per arm over the whole study.
    """
    size, mean = col("size"), col("mean")
    stratum_window = Window.partitionBy(*study_cols, *stratum_cols)
    arm_window = Window.partitionBy(*study_cols, "arm")
    control_stats = {
        f"control_{name}": F.max(when(isnull("arm"), col(name))).over(stratum_window)
        for name in ("size", "mean")
    }
    total_effect = F.sum(size * (mean - col("control_mean"))).over(arm_window)
    return (
        units.filter(all_not_null(*study_cols, *stratum_cols))
        .groupBy(*study_cols, *stratum_cols, col("treatment").alias("arm"))
        .agg(count("*").alias("size"), avg("outcome").alias("mean"))
        .withColumns(control_stats)
        .filter(all_not_null("arm", "control_mean"))
        .withColumn("weight", size / col("control_size"))
        .withColumn("all_treated", F.sum(size).over(arm_window))
        .withColumn("effect", total_effect / col("all_treated"))
        .drop("size", "mean", "control_size")
    )
