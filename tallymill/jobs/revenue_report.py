"""Publish the revenue report."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.sales.revenue import revenue_by_region_and_year
from tallymill.sources.stored import TableSpec
from tallymill.sources.workspace import resolve_output_dir

REVENUE_REPORT = TableSpec(
    "revenue_report",
    "region_name string, order_year int, line_count bigint, order_count bigint, revenue double",
    partition_by="order_year",
)


def publish_revenue_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish revenue by region and order year, overwriting the previous report.

    The job fails before writing anything if an input column is missing or has the wrong type.
    """
    revenue = revenue_by_region_and_year(spark, input_dir)
    report_table = REVENUE_REPORT.at(spark, resolve_output_dir(spark, output_dir))
    report_table.replace(revenue)
    return report_table.read()
