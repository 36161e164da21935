"""Survival analysis of the time to a user's first purchase."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from tallymill.functions.text import normalise_text
from tallymill.functions.times import day_of
from tallymill.operators.survival import compute_survival_curves
from tallymill.plans.inputs import read_user_events
from tallymill.plans.scope import ALL_DAYS, Scope
from tallymill.sources.workspace import materialize


def time_to_first_purchase(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Estimate the days to first purchase per platform, and test whether platforms differ.

    A user's first event sets their platform and day 0. Users with no purchase by the last day of
    the data are right-censored there and counted in `censored_users`. `survival` is the estimated
    share with no purchase by the end of `day_no`. A `log_rank_z` above 2 means that a platform's
    users purchase significantly sooner than all other users, and below -2 significantly later.
    """
    epoch_day = unix_date(day_of("occurred_at"))
    users = materialize(
        read_user_events(spark, input_dir, scope)
        .groupBy("user_id")
        .agg(
            min_by("device.platform", struct("occurred_at", "event_id")).alias(
                "platform"
            ),
            F.min(epoch_day).alias("first_day"),
            F.min(when(normalise_text("event_name") == "purchase", epoch_day)).alias(
                "purchase_day"
            ),
            F.max(epoch_day).alias("last_day"),
        )
    )
    censoring_day = lit(users.agg(F.max("last_day")).first()[0])
    subjects = users.select(
        "platform",
        (coalesce("purchase_day", censoring_day) - col("first_day")).alias("duration"),
        isnotnull("purchase_day").alias("ended"),
    )
    return compute_survival_curves(subjects, "platform").withColumnsRenamed(
        {"duration": "day_no", "ended": "buyers", "censored": "censored_users"}
    )
