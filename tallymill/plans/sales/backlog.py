"""Daily backlog of unshipped orders and line items."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc_nulls_first,
    explode,
    inline,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from tallymill.functions import all_not_null
from tallymill.functions.numeric import safe_divide
from tallymill.functions.times import day_of
from tallymill.sources.inputs import read_table

_DELTA_COLUMNS = ("opened_lines", "shipped_lines", "orders", "overdue", "opening_days")


def order_backlog(
    spark: SparkSession, input_dir: str, *, overdue_days: int = 30
) -> DataFrame:
    """Count the unshipped lines and orders at the end of each day, by order priority.

    A line is overdue when older than `overdue_days`. Lines without a ship date stay open, and lines
    shipped before their order date are ignored. Days without activity are included.

    To avoid exploding each line into one row per open day, lines are aggregated by open and ship
    day, and the backlog is the running total of the resulting deltas.
    """
    line_count, order_count, open_day, ship_day = map(
        col, ("lines", "orders", "opens", "ships")
    )
    overdue_from = open_day + overdue_days + 1
    overdue_count = when(
        ship_day.isNull() | (ship_day > overdue_from), line_count
    ).otherwise(0)

    def build_delta(day: Column, *amounts: Column | int) -> Column:
        return struct(
            day.alias("day"),
            *(lit(amount).alias(name) for name, amount in zip(_DELTA_COLUMNS, amounts))
        )

    deltas = array(
        build_delta(open_day, line_count, 0, order_count, 0, line_count * open_day),
        build_delta(overdue_from, 0, 0, 0, overdue_count, 0),
        build_delta(
            ship_day,
            0,
            line_count,
            -order_count,
            -overdue_count,
            -line_count * open_day,
        ),
    )
    daily_deltas = (
        _count_by_open_and_ship_day(spark, input_dir)
        .select("priority", inline(deltas))
        .filter(all_not_null("day"))
        .groupBy("priority", "day")
        .agg(*(F.sum(name).alias(name) for name in _DELTA_COLUMNS))
    )
    return _compute_daily_backlog(daily_deltas)


def _count_by_open_and_ship_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count `lines` and whole `orders` by priority, open day and ship day (as epoch days)."""
    orders = read_table(
        spark, input_dir, "orders", "o_orderkey", "o_orderdate", "o_orderpriority"
    )
    orders = orders.filter(all_not_null("o_orderdate")).select(
        col("o_orderkey").alias("l_orderkey"),
        col("o_orderpriority").alias("priority"),
        unix_date(day_of("o_orderdate")).alias("opens"),
    )
    latest_shipment_window = Window.partitionBy("l_orderkey").orderBy(
        desc_nulls_first("ships")
    )
    return (
        read_table(spark, input_dir, "lineitem", "l_orderkey", "l_shipdate")
        .groupBy("l_orderkey", unix_date(day_of("l_shipdate")).alias("ships"))
        .agg(count("*").alias("lines"))
        .join(orders, "l_orderkey")
        .filter("ships IS NULL OR ships >= opens")
        .withColumn("completes_order", row_number().over(latest_shipment_window) == 1)
        .groupBy("priority", "opens", "ships")
        .agg(F.sum("lines").alias("lines"), count_if("completes_order").alias("orders"))
    )


def _compute_daily_backlog(daily_deltas: DataFrame) -> DataFrame:
    """Compute running totals of the deltas and forward-fill them over days without activity."""
    day, opened, shipped = map(col, ("day", "opened_lines", "shipped_lines"))
    priority_window = Window.partitionBy("priority")
    running_window = priority_window.orderBy(day)
    totals = {
        "open_lines": F.sum(opened - shipped).over(running_window),
        "open_orders": F.sum("orders").over(running_window),
        "overdue_lines": F.sum("overdue").over(running_window),
        "opening_days": F.sum("opening_days").over(running_window),
        "holds_until": coalesce(lead(day).over(running_window) - 1, day),
        "last_day": F.max(when(opened + shipped > 0, day)).over(priority_window),
    }
    backlog_day = col("today")
    total_age_days = backlog_day * col("open_lines") - col("opening_days")
    return (
        daily_deltas.withColumns(totals)
        .withColumn("today", explode(sequence(day, "holds_until")))
        .filter(backlog_day <= col("last_day"))
        .select(
            "priority",
            date_from_unix_date(backlog_day).alias("backlog_day"),
            when(backlog_day == day, opened).otherwise(0).alias("opened_lines"),
            when(backlog_day == day, shipped).otherwise(0).alias("shipped_lines"),
            "open_lines",
            "open_orders",
            "overdue_lines",
            safe_divide(total_age_days, "open_lines").alias("mean_age_days"),
        )
    )
