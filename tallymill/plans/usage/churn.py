"""User churn prediction.

Training examples come from a snapshot one horizon earlier, so their labels are already known.
Features derive from a few small integers, so users aggregate into a bounded table of distinct
feature vectors. Logistic regression on that table is equivalent to fitting on all users.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    least,
    lit,
    log1p,
    struct,
    when,
)

from tallymill.functions import all_not_null
from tallymill.functions.times import day_of
from tallymill.plans.inputs import read_user_events
from tallymill.plans.scope import Scope
from tallymill.sources.workspace import materialize

DEFAULT_FIRST_DAY = date(2024, 2, 16)
# Long and short lookback windows for counting active days.
MEMORY_DAYS, RECENT_DAYS = 56, 14

_RIDGE, _NEWTON_STEPS = 0.3, 25


def predict_user_churn(
    spark: SparkSession,
    input_dir: str,
    *,
    first_day: date = DEFAULT_FIRST_DAY,
    horizon_days: int = 14,
) -> DataFrame:
    """Estimate each user's probability of being inactive for `horizon_days` from `first_day`.

    The model uses only events that occurred and arrived before that day. Its features are active
    days in the long and short lookback windows, and recency. `churned` is the actual outcome.
    """
    horizon = timedelta(horizon_days)
    visits = (
        read_user_events(spark, input_dir, Scope(to_day=first_day + horizon))
        .groupBy("user_id", day_of("occurred_at").alias("day"))
        .agg(day_of(F.min("received_at")).alias("known_on"))
    )
    snapshots = (
        _user_state_as_of(day, horizon) for day in (first_day - horizon, first_day)
    )
    users = materialize(
        visits.groupBy("user_id").agg(*snapshots).toDF("user_id", "past", "now")
    )

    churn_label = col("now.last_day") < first_day - horizon
    examples = users.filter(all_not_null("past.last_day")).select(
        "past.*", churn_label.alias("label")
    )
    log_odds = sum(
        weight * feature
        for weight, feature in zip(
            _fit_logistic_regression(examples), _build_features()
        )
    )
    return (
        users.select("user_id", "now.*")
        .filter(all_not_null("last_day"))
        .withColumn("churn_probability", 1 / (1 + exp(-log_odds)))
        .select("user_id", "active_days", "last_day", "churned", "churn_probability")
    )


def _user_state_as_of(first_day: date, horizon: timedelta) -> Column:
    """Aggregate a user's activity as known before `first_day`, and whether they then `churned`."""
    day = col("day")
    is_known = (day < first_day) & (col("known_on") < first_day)
    age = when(is_known, datediff(lit(first_day), day))
    return struct(
        count_if(is_known).cast("int").alias("active_days"),
        F.max(when(is_known, day)).alias("last_day"),
        count_if(age <= MEMORY_DAYS).alias("remembered_days"),
        count_if(age <= RECENT_DAYS).alias("recent_days"),
        least(F.min(age), lit(MEMORY_DAYS)).alias("days_away"),
        (~bool_or((day >= first_day) & (day < first_day + horizon))).alias("churned"),
    )


def _build_features() -> list[Column]:
    log_features = map(log1p, ("remembered_days", "recent_days", "days_away"))
    return [lit(1.0), *log_features, col("days_away") / RECENT_DAYS]


def _fit_logistic_regression(examples: DataFrame) -> list[float]:
    """Fit L2-regularised weights by Newton's method, on under 50,000 distinct feature vectors."""
    grouped = examples.groupBy(*_build_features()).agg(count("*"), count_if("label"))
    table = np.array(sorted(grouped.collect()), float).reshape(-1, len(grouped.columns))
    features = table[:, :-2]
    user_counts = table[:, -2]
    churn_counts = table[:, -1]
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probability = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = (
            features.T @ (user_counts * probability - churn_counts) + _RIDGE * weights
        )
        hessian = (
            features.T * (user_counts * probability * (1 - probability)) @ features
        )
        weights -= np.linalg.solve(hessian + _RIDGE * np.eye(len(weights)), gradient)
    return weights.tolist()
