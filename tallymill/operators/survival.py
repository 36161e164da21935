"""Survival analysis for right-censored time-to-event data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    exp,
    explode,
    lag,
    log1p,
    sequence,
    sqrt,
    when,
)

from tallymill.functions.numeric import safe_divide
from tallymill.operators.skew import lookup_join
from tallymill.sources.workspace import materialize


def compute_survival_curves(subjects: DataFrame, group_column: str) -> DataFrame:
    """Compute each group's Kaplan-Meier curve and a log-rank test against all other groups.

    Null counts as a group. Each subject has a non-negative integer `duration`, after which it has
    either `ended` or is censored. The result has one row per group and observed duration, with the
    number of subjects `at_risk`, `ended` and `censored` at that duration, the estimated `survival`
    probability beyond it, and the group's `log_rank_z`. The z-score is positive if the group's
    subjects end sooner, and null if the variance is zero.

    Subjects are aggregated to counts first, so later steps start from one row per group and duration.
    """
    group_window = Window.partitionBy(group_column)
    asc_window, desc_window = (
        group_window.orderBy(order("duration")) for order in (asc, desc)
    )
    ended, at_risk = col("ended"), col("at_risk")
    log_survival = F.sum(log1p(-ended / at_risk)).over(asc_window)
    curves = materialize(
        subjects.groupBy(group_column, "duration")
        .agg(count_if("ended").alias("ended"), count_if(~ended).alias("censored"))
        .withColumn("at_risk", F.sum(ended + col("censored")).over(desc_window))
        .withColumn("survival", when(ended < at_risk, exp(log_survival)).otherwise(0.0))
        .withColumn("since", lag(col("duration") + 1, default=0).over(asc_window))
    )

    # Backfill each group's at-risk count to its previous row, as other groups have events in between.
    timeline = curves.withColumn("time", explode(sequence("since", "duration")))
    is_original_row = col("time") == col("duration")
    observed = when(is_original_row, ended).otherwise(0)
    pooled_counts = timeline.groupBy("time").agg(
        F.sum(at_risk).alias("n"), F.sum(observed).alias("d")
    )

    n = col("n").cast("double")
    d = col("d").cast("double")
    excess_events = F.sum(observed - d * at_risk / n).over(group_window)
    variance = F.sum(
        safe_divide(d * (n - d) * at_risk * (n - at_risk), n * n * (n - 1))
    ).over(group_window)
    return (
        lookup_join(timeline, materialize(pooled_counts), ["time"])
        .withColumn("log_rank_z", safe_divide(excess_events, sqrt(variance)))
        .filter(is_original_row)
        .select(
            group_column,
            "duration",
            "at_risk",
            "ended",
            "censored",
            "survival",
            "log_rank_z",
        )
    )
