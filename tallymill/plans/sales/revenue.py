"""Order line revenue by customer region, market segment and order year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, lit, year

from tallymill.functions.numeric import finite_or_null
from tallymill.operators import build_aggregates
from tallymill.operators.skew import lookup_join
from tallymill.sources.inputs import read_table

_REVENUE_MEASURES = {"line_count": F.sum, "order_count": F.sum, "revenue": F.sum}


def revenue_by_region_and_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return line count, order count and discounted revenue per region and order year.

    Lines with no matching order, customer, nation or region are kept, with null dimension values.
    """
    return (
        _aggregate_by_customer_year(spark, input_dir)
        .join(_read_customers_with_region(spark, input_dir), "customer_id", "left")
        .groupBy("region_name", "order_year")
        .agg(*build_aggregates(_REVENUE_MEASURES))
    )


def revenue_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return revenue and distinct customers for every combination of region, segment and year.

    `grain` is a grouping bitmask that distinguishes subtotals from actual nulls: 4, 2 and 1 are set
    when region, segment and year, respectively, are rolled up.

    Each customer has one region and one segment, so distinct customer counts are additive across
    those dimensions. Only the year needs a per-customer subtotal, and the cube itself runs on a
    small pre-aggregated input.
    """
    per_customer = (
        _aggregate_by_customer_year(spark, input_dir)
        .groupingSets(
            [["customer_id", "order_year"], ["customer_id"]],
            "customer_id",
            "order_year",
        )
        .agg(
            grouping("order_year").alias("all_years"),
            *build_aggregates(_REVENUE_MEASURES)
        )
    )
    customers = _read_customers_with_region(
        spark, input_dir, "c_mktsegment"
    ).withColumn("known", lit(True))
    base_aggregates = (
        per_customer.join(customers, "customer_id", "left")
        .groupBy(
            "region_name",
            col("c_mktsegment").alias("segment"),
            "order_year",
            "all_years",
        )
        .agg(
            count("known").alias("customer_count"), *build_aggregates(_REVENUE_MEASURES)
        )
    )
    year_cols = ["order_year", "all_years"]
    grouping_sets = [["region_name", "segment"], ["region_name"], ["segment"], []]
    grain = grouping("region_name") * 4 + grouping("segment") * 2 + col("all_years")
    return (
        base_aggregates.groupingSets(
            [[*columns, *year_cols] for columns in grouping_sets],
            *grouping_sets[0],
            *year_cols
        )
        .agg(
            grain.alias("grain"),
            *build_aggregates(_REVENUE_MEASURES | {"customer_count": F.sum})
        )
        .select(
            "grain",
            "region_name",
            "segment",
            "order_year",
            "line_count",
            "customer_count",
            "revenue",
        )
    )


def _aggregate_by_customer_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return totals per customer and year, pre-aggregating before each join to limit skew."""
    line_items = read_table(
        spark, input_dir, "lineitem", "l_orderkey", "l_extendedprice", "l_discount"
    )
    orders = read_table(
        spark, input_dir, "orders", "o_orderkey", "o_custkey", "o_orderdate"
    )
    revenue = finite_or_null("l_extendedprice") * (1 - finite_or_null("l_discount"))
    return (
        line_items.groupBy(col("l_orderkey").alias("o_orderkey"))
        .agg(count("*").alias("line_count"), F.sum(revenue).alias("revenue"))
        .withColumn("order_count", lit(1))
        .join(orders, "o_orderkey", "left")
        .groupBy(
            col("o_custkey").alias("customer_id"),
            year("o_orderdate").alias("order_year"),
        )
        .agg(*build_aggregates(_REVENUE_MEASURES))
    )


def _read_customers_with_region(
    spark: SparkSession, input_dir: str, *columns: str
) -> DataFrame:
    customers = read_table(
        spark, input_dir, "customer", "c_custkey", "c_nationkey", *columns
    )
    nations = read_table(spark, input_dir, "nation").withColumnsRenamed(
        {"n_nationkey": "c_nationkey", "n_regionkey": "r_regionkey"}
    )
    regions = read_table(spark, input_dir, "region")
    with_nation = lookup_join(customers, nations, ["c_nationkey"], "left")
    return lookup_join(with_nation, regions, ["r_regionkey"], "left").select(
        col("c_custkey").alias("customer_id"),
        col("r_name").alias("region_name"),
        *columns
    )
