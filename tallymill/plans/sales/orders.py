"""Order value over time. Window functions run on daily or monthly aggregates, never raw orders."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date, year

from tallymill.functions import all_not_null
from tallymill.functions.numeric import finite_or_null, relative_change
from tallymill.functions.times import day_of, month_index, month_of
from tallymill.operators.skew import lookup_join
from tallymill.plans.scope import ALL_DAYS, Scope
from tallymill.sources.inputs import read_table


def order_period_change(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Compute month-over-month and year-over-year growth in each nation's monthly order value.

    Comparisons use calendar months, so growth is null if the earlier month had no orders.
    """
    monthly = _aggregate_order_value(
        spark,
        input_dir,
        scope.months(before=12),
        "c_nationkey",
        month_of("o_orderdate"),
    ).toDF("nation_key", "order_month", "order_value")
    month_window = Window.partitionBy("nation_key").orderBy(month_index("order_month"))
    monthly_with_lags = monthly.withColumns(
        {
            "prev_month_value": F.sum("order_value").over(
                month_window.rangeBetween(-1, -1)
            ),
            "prev_year_value": F.sum("order_value").over(
                month_window.rangeBetween(-12, -12)
            ),
        }
    )
    return monthly_with_lags.filter(scope.months().covers("order_month")).withColumns(
        {
            "month_growth": relative_change("order_value", "prev_month_value"),
            "year_growth": relative_change("order_value", "prev_year_value"),
        }
    )


def order_moving_metrics(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Compute trailing, month-to-date and year-to-date order value per market segment and day.

    Trailing windows span calendar days, so a day without orders counts as zero.
    """
    daily = _aggregate_order_value(
        spark,
        input_dir,
        scope.widened(before=365),
        "c_mktsegment",
        day_of("o_orderdate"),
    ).toDF("segment", "order_day", "day_value")
    total = F.sum("day_value")
    day_window = Window.partitionBy("segment").orderBy(unix_date("order_day"))
    mtd_window = Window.partitionBy("segment", month_of("order_day")).orderBy(
        "order_day"
    )
    ytd_window = Window.partitionBy("segment", year("order_day")).orderBy("order_day")
    return daily.withColumns(
        {
            "sum_7d": total.over(day_window.rangeBetween(-6, 0)),
            "mean_28d": total.over(day_window.rangeBetween(-27, 0)) / 28,
            "month_to_date": total.over(mtd_window),
            "year_to_date": total.over(ytd_window),
        }
    ).filter(scope.covers("order_day"))


def _aggregate_order_value(
    spark: SparkSession, input_dir: str, scope: Scope, attribute: str, period: Column
) -> DataFrame:
    """Sum order value by customer attribute (null for unknown customers) and period."""
    orders = (
        read_table(
            spark, input_dir, "orders", "o_custkey", "o_orderdate", "o_totalprice"
        )
        .withColumn("o_totalprice", finite_or_null("o_totalprice"))
        .filter(
            all_not_null("o_orderdate", "o_totalprice") & scope.covers("o_orderdate")
        )
        .withColumnRenamed("o_custkey", "c_custkey")
    )
    customers = read_table(spark, input_dir, "customer", "c_custkey", attribute)
    return (
        lookup_join(orders, customers, ["c_custkey"], "left")
        .groupBy(attribute, period)
        .agg(F.sum("o_totalprice"))
    )
