"""Daily digest of each flow metric, with backfill support for any date range."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from tallymill.functions import all_not_null
from tallymill.functions.times import day_of
from tallymill.operators.points import SERIES_KEY, compute_daily_totals
from tallymill.plans.inputs import read_points
from tallymill.plans.scope import Scope
from tallymill.sources.inputs import read_table
from tallymill.sources.stored import StoredTable, TableSpec
from tallymill.sources.workspace import resolve_output_dir

DAYS_PER_WEEK = 7

DAILY_DIGEST = TableSpec(
    "daily_digest",
    "metric_id bigint, metric_day date, day_total decimal(28,3), reporting_sites bigint, "
    "week_before_total decimal(28,3), missing_sites bigint",
)


def backfill_daily_digest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    ranges: int = 2,
) -> DataFrame:
    """Publish each flow's daily total, and how many of the past week's sites failed to report.

    Overwrites `first_day` through `last_day` (all days by default) and leaves other days unchanged.
    The backfill is split into `ranges` date ranges, each of which reads only its own readings plus
    a one-week lookback. If interrupted, the same call resumes with the remaining ranges.
    """
    if ranges < 1:
        raise ValueError(f"ranges must be at least 1, not {ranges}")
    digest = DAILY_DIGEST.at(spark, resolve_output_dir(spark, output_dir))
    days = _get_publish_day_range(spark, input_dir, digest, Scope(first_day, last_day))
    backfill_range = {"start": days.start, "stop": days.stop}
    progress = digest.receipts()
    if digest.holds(backfill_range) and progress["reached"] < days.stop:
        days = range(progress["reached"], days.stop)

    boundaries = {days.start + len(days) * i // ranges for i in range(ranges + 1)}
    for start, stop in pairwise(sorted(boundaries)):
        scope = Scope(date.fromordinal(start), date.fromordinal(stop - 1))
        points = read_points(
            spark, input_dir, "flow", scope.widened(before=DAYS_PER_WEEK)
        )
        recomputed = compute_daily_digest(points).filter(scope.covers("metric_day"))
        # The digest has only one row per flow and day, so a full rewrite is cheap.
        merged = (
            digest.read().filter(~scope.covers("metric_day")).unionByName(recomputed)
        )
        digest.replace(
            merged,
            receipt=backfill_range | {"reached": stop, "version": digest.version() + 1},
        )
    return digest.read()


def compute_daily_digest(points: DataFrame) -> DataFrame:
    """Compute the digest from flow points, excluding negative values (failed measurements).

    A site counts as missing from the day after a report until its next report, for at most a week.
    Reports are pre-aggregated by day and gap length, so only the aggregates are exploded over days.
    """
    next_day = lead("metric_day").over(
        Window.partitionBy(*SERIES_KEY).orderBy("metric_day")
    )
    days_to_next = datediff(next_day, "metric_day")
    metric_window = Window.partitionBy("metric_id").orderBy(unix_date("metric_day"))
    week_ago_window = metric_window.rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
    is_report_day = col("days_on") == 0
    return (
        compute_daily_totals(points.filter(col("metric_value") >= 0))
        .withColumn("missed_days", least(days_to_next - 1, lit(DAYS_PER_WEEK)))
        .groupBy("metric_id", "metric_day", "missed_days")
        .agg(F.sum("day_value").alias("total"), count("*").alias("sites"))
        .withColumn("days_on", explode(sequence(lit(0), "missed_days")))
        .groupBy(
            "metric_id", date_add("metric_day", col("days_on")).alias("metric_day")
        )
        .agg(
            F.sum(when(is_report_day, col("total"))).alias("day_total"),
            F.sum(when(is_report_day, col("sites"))).alias("reporting_sites"),
            F.sum(when(is_report_day, 0).otherwise(col("sites"))).alias(
                "missing_sites"
            ),
        )
        .filter(all_not_null("reporting_sites"))
        .withColumn("week_before_total", F.max("day_total").over(week_ago_window))
    )


def _get_publish_day_range(
    spark: SparkSession, input_dir: str, digest: StoredTable, scope: Scope
) -> range:
    """Return the date ordinals to publish; unset bounds span all readings and published days."""
    first, last = scope.from_day, scope.to_day
    if not (first and last):
        observed_days = read_table(spark, input_dir, "readings").select(
            day_of("observed_at")
        )
        all_days = digest.read().select("metric_day").union(observed_days)
        earliest, latest = all_days.agg(
            F.min("metric_day"), F.max("metric_day")
        ).first()
        first, last = first or earliest, last or latest
    return (
        range(first.toordinal(), last.toordinal() + 1) if first and last else range(0)
    )
