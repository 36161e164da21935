"""Attribute purchases to the page views that preceded them.

Joining purchases to views would produce far too many rows for bot users. Instead, a sweep line is
used: each view adds a start and an end marker for its attribution window to the user's timeline.
Running totals then give the open views for each purchase, and the purchases in each view's window.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallymill.functions import all_not_null
from tallymill.functions.text import normalise_text
from tallymill.functions.times import month_of
from tallymill.operators.running import with_running_totals
from tallymill.operators.sessions import sessionize
from tallymill.plans.scope import ALL_DAYS, Scope
from tallymill.sources.inputs import read_table
from tallymill.sources.workspace import materialize

LOOKBACK_WINDOW = timedelta(days=7)

# Timelines are partitioned by user and purchase month. On ties, purchases sort before markers.
_TIMELINE_KEY = ["user_id", "purchase_month"]
_TIMELINE_ORDER = ["at", "kind", "event_id"]
_PURCHASE, _VIEW, _PAGE = range(3)


def attribute_purchases(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Attribute each month's purchase amounts to the pages the buyer viewed in the previous 7 days.

    `first_amount` and `last_amount` use first-touch and last-touch attribution; `linear_amount`
    splits a purchase evenly across its views. Purchases with no views go to a null page, so each
    of the three sums to the monthly total. `purchase_count` counts a purchase once per page.
    """
    event_name = normalise_text("event_name")
    month_scope = scope.months()
    is_purchase = (
        (event_name == "purchase")
        & all_not_null("amount")
        & month_scope.covers("occurred_at")
    )
    is_view = (event_name == "view") & all_not_null("user_id", "page_path")
    events = materialize(
        read_table(spark, input_dir, "usage_events")
        .filter(
            all_not_null("occurred_at")
            & month_scope.widened(LOOKBACK_WINDOW.days).covers("occurred_at")
        )
        .filter(is_purchase | is_view)
        .select(
            "event_id",
            "user_id",
            col("occurred_at").alias("at"),
            when(is_view, col("page_path")).alias("page_path"),
            when(is_purchase, col("amount")).alias("amount"),
        )
        .distinct()
    )
    credits = _compute_attribution_credits(
        _with_cumulative_totals(_build_timeline(events))
    )
    return (
        credits.groupBy("purchase_month", "page_path")
        .agg(
            F.sum("purchase_count").alias("purchase_count"),
            *(
                _sum_or_zero(name).cast("decimal(22,2)").alias(name)
                for name in ("first_amount", "last_amount")
            ),
            _sum_or_zero("linear_amount").cast("double").alias("linear_amount"),
        )
        .filter(col("purchase_count") > 0)
    )


def _build_timeline(events: DataFrame) -> DataFrame:
    """Union purchases with start (`step` +1) and end (-1) markers per view and page session."""

    def build_markers(
        df: DataFrame, kind: int, start_col: str, end_col: str
    ) -> DataFrame:
        start = col(start_col)
        end = col(end_col) + LOOKBACK_WINDOW
        months = sequence(month_of(start), month_of(end), expr("INTERVAL 1 MONTH"))
        return (
            df.withColumn("purchase_month", explode(months))
            .withColumn("step", explode(lit([1, -1])))
            .withColumn("at", when(col("step") > 0, start).otherwise(end))
            .withColumn("kind", lit(kind))
        )

    views = events.filter(all_not_null("page_path"))
    page_sessions = sessionize(
        views, ["user_id", "page_path"], "at", {}, LOOKBACK_WINDOW
    )
    return (
        events.filter(all_not_null("amount"))
        .withColumns({"purchase_month": month_of("at"), "kind": lit(_PURCHASE)})
        .unionByName(build_markers(views, _VIEW, "at", "at"), allowMissingColumns=True)
        .unionByName(
            build_markers(page_sessions, _PAGE, "session_start", "session_end"), True
        )
        .drop("session_start", "session_end")
    )


def _with_cumulative_totals(timeline: DataFrame) -> DataFrame:
    """Add running totals of views `opened`/`closed`, purchases (`bought`) and credit `per_view`."""
    view_step = when(col("kind") == _VIEW, col("step"))
    counters = {
        "opened": (view_step > 0).cast("int"),
        "closed": (view_step < 0).cast("int"),
        "bought": (col("kind") == _PURCHASE).cast("int"),
    }
    with_counts = with_running_totals(
        timeline, _TIMELINE_KEY, _TIMELINE_ORDER, counters
    )
    # Use decimals to avoid precision loss: a view's credit is the difference of two large totals.
    amount_per_view = try_divide("amount", col("opened") - col("closed")).cast(
        "decimal(25,15)"
    )
    return with_running_totals(
        with_counts, _TIMELINE_KEY, _TIMELINE_ORDER, {"per_view": amount_per_view}
    )


def _compute_attribution_credits(timeline: DataFrame) -> DataFrame:
    """Compute credits that sum to each page's metrics, matching purchases to views by `view`."""
    kind = col("kind")
    step = col("step")
    amount = col("amount")
    opened, closed = col("opened"), col("closed")

    def build_credit(view_no: Column, **metrics: Column) -> Column:
        metric_names = (
            "purchase_count",
            "first_amount",
            "last_amount",
            "linear_amount",
        )
        return struct(
            view_no.alias("view"),
            *(lit(metrics.get(name)).alias(name) for name in metric_names),
        )

    no_view = lit(None)
    marker_view_no = when(step > 0, opened).otherwise(closed)
    full_amounts = dict.fromkeys(
        ("first_amount", "last_amount", "linear_amount"), amount
    )
    credit_entries = (
        when(
            kind == _VIEW,
            array(
                build_credit(marker_view_no, linear_amount=_signed_total("per_view"))
            ),
        )
        .when(
            kind == _PAGE,
            array(build_credit(no_view, purchase_count=_signed_total("bought"))),
        )
        .when(
            opened == closed,
            array(build_credit(no_view, purchase_count=lit(1), **full_amounts)),
        )
        .otherwise(
            array(
                build_credit(closed + 1, first_amount=amount),
                build_credit(opened, last_amount=amount),
            )
        )
    )
    credits = timeline.select(*_TIMELINE_KEY, "page_path", inline(credit_entries))
    view_key = when(all_not_null("view"), struct("user_id", "view"))
    page_key = when(~all_not_null("view"), col("page_path"))
    return credits.groupBy("purchase_month", view_key, page_key).agg(
        F.max("page_path").alias("page_path"),
        *(F.sum(name).alias(name) for name in ("purchase_count", *full_amounts)),
    )


def _signed_total(total_col: str) -> Column:
    """Negate the running total at start markers, so a marker pair sums to the total's increase."""
    return when(col("step") > 0, -col(total_col)).otherwise(col(total_col))


def _sum_or_zero(name: str) -> Column:
    return zeroifnull(F.sum(name))
