"""The view-to-purchase conversion funnel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, avg, col, count, get, lit

from tallymill.functions.numeric import safe_divide
from tallymill.functions.text import normalise_text
from tallymill.functions.times import DAY, SECOND, to_micros
from tallymill.operators.funnel import compute_daily_funnel_attempts
from tallymill.plans.inputs import read_user_events
from tallymill.plans.scope import ALL_DAYS, Scope

FUNNEL_STEPS = ["view", "cart", "purchase"]


def conversion_funnel(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Count each day's viewers and how many add to cart and then purchase within 24 hours.

    The window starts at a user's first view of the day; `mean_seconds` is the mean time to purchase.
    """
    step = array_position(lit(FUNNEL_STEPS), normalise_text("event_name")) - 1
    funnel_events = (
        read_user_events(spark, input_dir, scope.widened(after=1))
        .select("user_id", step.alias("step"), "occurred_at")
        .filter(col("step") >= 0)
    )
    micros_to_cart = get("elapsed_micros", 1)
    micros_to_purchase = get("elapsed_micros", 2)
    return (
        compute_daily_funnel_attempts(funnel_events, len(FUNNEL_STEPS), within=DAY)
        .filter(scope.covers("start_day"))
        .groupBy("start_day")
        .agg(
            count("*").alias("viewers"),
            count(micros_to_cart).alias("cart_users"),
            count(micros_to_purchase).alias("buyers"),
            safe_divide(count(micros_to_purchase), count("*")).alias("conversion_rate"),
            (avg(micros_to_purchase) / to_micros(SECOND)).alias("mean_seconds"),
        )
    )
