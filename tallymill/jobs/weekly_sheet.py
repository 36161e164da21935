"""Weekly CSV exports for consumers outside the cluster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, weekday, when
from pyspark.sql.types import StructType

from tallymill.functions.times import week_of
from tallymill.operators.points import SERIES_KEY
from tallymill.plans.inputs import read_points
from tallymill.sources.exports import replace_export
from tallymill.sources.inputs import read_table
from tallymill.sources.workspace import resolve_output_dir

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")

# Escape quotes by doubling them, as spreadsheets expect. Spark's defaults would use backslashes,
# trim surrounding whitespace and split a multiline name into several rows.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}
_SUM_COLUMNS = ", ".join(f"{name} decimal(28,3)" for name in (*WEEKDAYS, "week_total"))
_SHEET_COLUMNS = f"site_id bigint, metric_id bigint, week_start date, site_name string, {_SUM_COLUMNS}"


def export_weekly_sheet(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export flow metrics as CSV, pivoted by weekday and partitioned by week.

    The `weekly_sheets` directory holds only the current export; previous exports are archived in
    `weekly_sheets_earlier`. A weekday with no data points is an empty cell, not a zero.
    """
    weekday_sums = [
        F.sum(when(weekday("observed_at") == index, col("metric_value"))).alias(name)
        for index, name in enumerate(WEEKDAYS)
    ]
    weekly_totals = (
        read_points(spark, input_dir, "flow")
        .groupBy(*SERIES_KEY, week_of("observed_at").alias("week_start"))
        .agg(*weekday_sums, F.sum("metric_value").alias("week_total"))
    )
    site_names = read_table(spark, input_dir, "sites", "site_id", "site_name")
    report = weekly_totals.join(
        site_names.filter(col("site_name") != ""), "site_id", "left"
    )

    def write_csv(path: str) -> None:
        # Partition by a copy of `week_start` so that the original column stays in the files.
        sheets = report.to(StructType.fromDDL(_SHEET_COLUMNS)).withColumn(
            "week", col("week_start")
        )
        # Rebalance so a small week gets one file and a large week gets reasonably sized files.
        writer = sheets.hint("rebalance", "week").write.partitionBy("week")
        writer.options(**_CSV_OPTIONS).csv(path)

    path = replace_export(
        spark, resolve_output_dir(spark, output_dir), "weekly_sheets", write_csv
    )
    return (
        spark.read.schema(_SHEET_COLUMNS).options(**_CSV_OPTIONS).csv(path).drop("week")
    )
