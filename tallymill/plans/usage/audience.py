"""Active user counts, cohort retention and growth accounting.

Events are deduplicated to one row per user and day or week before the shuffle, so a bot causes no
more skew than any other regular visitor.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tallymill.functions import all_not_null
from tallymill.functions.numeric import safe_divide
from tallymill.functions.times import day_of, week_of
from tallymill.plans.inputs import read_user_events
from tallymill.plans.scope import ALL_DAYS, Scope

WEEK_DAYS = 7
MONTH_DAYS = 28


def active_users(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Count exact daily, trailing 7-day, trailing 28-day and new users for each day with activity.

    A user is counted in a trailing window by their last visit in it, so each visit covers the days
    until the next one (its `reach`). Visits are pre-aggregated by day and reach, and only those
    counts are exploded over the days they cover, never the user-level rows.
    """
    visits = (
        read_user_events(spark, input_dir, scope.with_history())
        .select("user_id", day_of("occurred_at").alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_to_next = datediff(lead("day").over(user_window), "day")
    visit_counts = (
        visits.select(
            "day",
            least(days_to_next, lit(MONTH_DAYS)).alias("reach"),
            lag("day").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("day", "reach", "is_first")
        .agg(count("*").alias("users"))
    )
    age = col("age")
    return (
        visit_counts.withColumn("age", explode(sequence(lit(0), col("reach") - 1)))
        .groupBy(date_add("day", age).alias("activity_day"))
        .agg(
            _sum_users_if(age == 0).alias("daily_users"),
            _sum_users_if(age < WEEK_DAYS).alias("weekly_users"),
            _sum_users_if(age < MONTH_DAYS).alias("monthly_users"),
            _sum_users_if((age == 0) & col("is_first")).alias("new_users"),
        )
        .filter((col("daily_users") > 0) & scope.covers("activity_day"))
        .withColumn("stickiness", safe_divide("daily_users", "monthly_users"))
    )


def cohort_retention(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Compute the share of each weekly cohort of new users that is active in each later week."""
    week_no = (datediff("week", "cohort_week") / WEEK_DAYS).cast("int")
    # Every user in a cohort is active in its first week, so the maximum is the cohort size.
    cohort_users = F.max("retained_users").over(Window.partitionBy("cohort_week"))
    return (
        _get_active_user_weeks(spark, input_dir, scope)
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", week_no.alias("week_no"))
        .agg(count("*").alias("retained_users"))
        .select(
            "cohort_week",
            "week_no",
            cohort_users.alias("cohort_users"),
            "retained_users",
        )
        .withColumn("retention", safe_divide("retained_users", "cohort_users"))
        .filter(
            scope.weeks().covers(date_add("cohort_week", col("week_no") * WEEK_DAYS))
        )
    )


def user_growth_accounting(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Split each week's active users into new, retained and returning, and count lost users.

    Retained users were also active in the previous week, returning users only before that. The
    change in active users always equals new + returning - lost. Weeks without activity are omitted.
    """
    user_window = Window.partitionBy("user_id").orderBy("week")
    days_since_previous = datediff("week", lag("week").over(user_window))
    weekly_counts = (
        _get_active_user_weeks(spark, input_dir, scope)
        .withColumn("days_away", days_since_previous)
        .groupBy(col("week").alias("week_start"))
        .agg(
            count("*").alias("active_users"),
            count_if(col("days_away").isNull()).alias("new_users"),
            count_if(col("days_away") == WEEK_DAYS).alias("retained_users"),
            count_if(col("days_away") > WEEK_DAYS).alias("returning_users"),
        )
    )
    count_cols = weekly_counts.columns[1:]
    is_current_week = col("days_on") == 0
    previous_active_users = zeroifnull(
        F.max(when(~is_current_week, col("active_users")))
    )
    # Duplicate each week's row into the next week, which needs the previous active user count.
    return (
        weekly_counts.withColumn("days_on", explode(lit([0, WEEK_DAYS])))
        .groupBy(date_add("week_start", col("days_on")).alias("week_start"))
        .agg(
            *(
                F.max(when(is_current_week, col(name))).alias(name)
                for name in count_cols
            ),
            previous_active_users.alias("active_before"),
        )
        .filter(all_not_null("active_users") & scope.weeks().covers("week_start"))
        .withColumn("lost_users", col("active_before") - col("retained_users"))
        .drop("active_before")
    )


def _get_active_user_weeks(
    spark: SparkSession, input_dir: str, scope: Scope
) -> DataFrame:
    events = read_user_events(spark, input_dir, scope.weeks().with_history())
    return events.select("user_id", week_of("occurred_at").alias("week")).distinct()


def _sum_users_if(condition: Column) -> Column:
    return F.sum(when(condition, col("users")).otherwise(0))
