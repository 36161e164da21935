"""Publish daily totals and restate them for late-arriving readings and corrections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, zeroifnull

from tallymill.functions.times import day_of, month_of, timestamp_literal, in_date_range
from tallymill.operators.points import SERIES_KEY, get_latest_readings
from tallymill.operators.skew import lookup_join
from tallymill.sources.inputs import read_table
from tallymill.sources.stored import TableSpec
from tallymill.sources.workspace import materialize, resolve_output_dir, scratch_scope

DEFAULT_CUTOFF = date(2024, 2, 1)
_DAILY_TOTAL_KEY = [*SERIES_KEY, "metric_day"]

DAILY_TOTALS = TableSpec(
    "daily_totals",
    "site_id bigint, metric_id bigint, metric_day date, point_count bigint, "
    "value_sum decimal(28,3), metric_month date",
    partition_by="metric_month",
)
RESTATEMENT_LOG = TableSpec(
    "restatement_log",
    "site_id bigint, metric_id bigint, metric_day date, old_count bigint, new_count bigint, "
    "old_sum decimal(28,3), new_sum decimal(28,3), change_kind string, cutoff date",
    partition_by="cutoff",
)


def restate_daily_metrics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Update daily totals with the readings received since `cutoff` and return the change log.

    If no totals are stored yet, the totals as of the cutoff are published first. The log lists
    each total for a day before the cutoff that was added, changed or removed.
    """
    readings = read_table(spark, input_dir, "readings")
    totals = DailyTotals(spark, resolve_output_dir(spark, output_dir))
    if totals.table.version() == 0:
        totals.publish(readings.filter(col("received_at") < timestamp_literal(cutoff)))
    totals.restate(readings, cutoff)
    return totals.log.read([cutoff]).drop("cutoff")


class DailyTotals:
    """The count and sum of points per site, metric and day, with one restatement log per cutoff."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self.table = DAILY_TOTALS.at(spark, output_dir)
        self.log = RESTATEMENT_LOG.at(spark, output_dir)

    def publish(self, readings: DataFrame) -> None:
        """Rebuild the full table from `readings`."""
        self.table.replace(
            _aggregate_daily_totals(readings).filter(col("point_count") > 0)
        )

    def restate(self, readings: DataFrame, cutoff: date) -> None:
        """Recompute the totals affected by readings received on or after `cutoff`. Idempotent.

        The table must already reflect all readings received before the cutoff.
        """
        dated_readings = readings.withColumn("metric_day", day_of("observed_at"))
        late_readings = dated_readings.filter(
            col("received_at") >= timestamp_literal(cutoff)
        )
        with scratch_scope():
            affected_keys = materialize(
                late_readings.select(_DAILY_TOTAL_KEY).dropna().distinct()
            )
            days = [
                day
                for (day,) in affected_keys.select("metric_day").distinct().collect()
            ]
            if not days:
                return
            months = {day.replace(day=1) for day in days}
            published_totals = self.table.read(months)
            readings_in_range = dated_readings.filter(
                in_date_range("observed_at", min(days), max(days))
            )
            candidate_readings = readings_in_range.filter(col("metric_day").isin(days))
            new_totals = materialize(
                _aggregate_daily_totals(
                    lookup_join(
                        candidate_readings, affected_keys, _DAILY_TOTAL_KEY, "left_semi"
                    )
                )
            )

            # Write the log first: until it is committed, the old totals exist only in the table.
            pre_cutoff_totals = new_totals.filter(col("metric_day") < cutoff)
            stale_totals = published_totals.join(
                affected_keys, _DAILY_TOTAL_KEY, "left_semi"
            )
            changes = _changes(
                pre_cutoff_totals, stale_totals, logged=self.log.read([cutoff])
            )
            self.log.replace(changes.withColumn("cutoff", lit(cutoff)), [cutoff])

            unchanged_totals = published_totals.join(
                affected_keys, _DAILY_TOTAL_KEY, "left_anti"
            )
            updated_totals = new_totals.filter(col("point_count") > 0).select(
                unchanged_totals.columns
            )
            self.table.replace(unchanged_totals.unionByName(updated_totals), months)


def _aggregate_daily_totals(readings: DataFrame) -> DataFrame:
    """Aggregate the latest readings by series and day; a fully retracted day has a count of 0."""
    return (
        get_latest_readings(readings)
        .groupBy(*SERIES_KEY, day_of("observed_at").alias("metric_day"))
        .agg(
            count("metric_value").alias("point_count"),
            F.sum("metric_value").alias("value_sum"),
        )
        .withColumn("metric_month", month_of("metric_day"))
    )


def _changes(
    new_totals: DataFrame, published_totals: DataFrame, logged: DataFrame
) -> DataFrame:
    """Diff new totals against their values at the cutoff, taken from the log if already restated."""

    def select_total_struct(
        df: DataFrame, count_col: str, sum_col: str, alias: str
    ) -> DataFrame:
        total_struct = struct(col(count_col).alias("count"), col(sum_col).alias("sum"))
        return df.select(*_DAILY_TOTAL_KEY, total_struct.alias(alias))

    old_total = coalesce("logged", "published")
    old_count = col("old_count")
    new_count = col("new_count")
    change_kind = (
        when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("changed")
    )
    return (
        new_totals.join(
            select_total_struct(
                published_totals, "point_count", "value_sum", "published"
            ),
            _DAILY_TOTAL_KEY,
            "left",
        )
        .join(
            select_total_struct(logged, "old_count", "old_sum", "logged"),
            _DAILY_TOTAL_KEY,
            "left",
        )
        .select(
            *_DAILY_TOTAL_KEY,
            zeroifnull(old_total["count"]).alias("old_count"),
            col("point_count").alias("new_count"),
            old_total["sum"].alias("old_sum"),
            col("value_sum").alias("new_sum"),
        )
        .filter((old_count != new_count) | (col("old_sum") != col("new_sum")))
        .withColumn("change_kind", change_kind)
    )
