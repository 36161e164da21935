"""Monthly scorecard comparing each site's actuals with its targets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tallymill.functions.numeric import safe_divide
from tallymill.functions.times import in_month, month_of
from tallymill.operators.points import compute_monthly_totals
from tallymill.operators.targets import TARGET_KEY, get_current_targets, meets_target
from tallymill.plans.inputs import read_points
from tallymill.sources.inputs import read_table
from tallymill.sources.stored import TableSpec
from tallymill.sources.workspace import materialize, resolve_output_dir, scratch_scope

SCORECARD = TableSpec(
    "scorecard",
    "site_id bigint, metric_month date, target_count bigint, met_count bigint, "
    "unreported_count bigint, score double",
    partition_by="metric_month",
)
SCORECARD_DETAIL = TableSpec(
    "scorecard_detail",
    "site_id bigint, metric_id bigint, metric_month date, target_id bigint, "
    "target_value decimal(18,3), weight int, actual_value decimal(28,3), outcome string",
    partition_by="metric_month",
)


def publish_monthly_scorecard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    month: date | None = None,
) -> DataFrame:
    """Publish each site's monthly score, the weighted share of its targets that it met.

    Overwrites the partition containing `month`, or by default every month that ever had a target,
    so a month whose targets are all cancelled is removed. Other partitions are left unchanged.
    A detail table lists each target with its actual value and outcome.
    """
    points = read_points(spark, input_dir, "flow")
    revisions = read_table(spark, input_dir, "metric_targets")
    targets = get_current_targets(
        revisions, read_table(spark, input_dir, "metric_defs")
    )
    if month:
        points = points.filter(in_month("observed_at", month))
        targets = targets.filter(col("metric_month") == month.replace(day=1))

    output_dir = resolve_output_dir(spark, output_dir)
    scorecard_table = SCORECARD.at(spark, output_dir)
    all_target_months = revisions.select(month_of("target_month").alias("metric_month"))
    months = (
        [month.replace(day=1)]
        if month
        else scorecard_table.partitions_of(all_target_months)
    )
    with scratch_scope():
        outcomes = materialize(evaluate_targets(targets, points))
        SCORECARD_DETAIL.at(spark, output_dir).replace(outcomes, months)
        scorecard_table.replace(compute_site_scores(outcomes), months)
    return scorecard_table.read()


def evaluate_targets(targets: DataFrame, points: DataFrame) -> DataFrame:
    """Add `actual_value` and `outcome` ('met', 'missed' or 'unreported') to each target."""
    actuals = compute_monthly_totals(points).withColumnRenamed(
        "total_value", "actual_value"
    )
    outcome = (
        when(col("actual_value").isNull(), "unreported")
        .when(meets_target(col("actual_value"), col("target_value")), "met")
        .otherwise("missed")
    )
    return targets.join(actuals, list(TARGET_KEY), "left").withColumn(
        "outcome", outcome
    )


def compute_site_scores(outcomes: DataFrame) -> DataFrame:
    """Compute outcome counts and the weighted score per site and month."""
    is_met = col("outcome") == "met"
    return outcomes.groupBy("site_id", "metric_month").agg(
        count("*").alias("target_count"),
        count_if(is_met).alias("met_count"),
        count_if(col("outcome") == "unreported").alias("unreported_count"),
        safe_divide(
            F.sum(when(is_met, col("weight")).otherwise(0)), F.sum("weight")
        ).alias("score"),
    )
