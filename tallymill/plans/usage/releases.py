"""Significance tests between consecutive app versions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    lag,
    lead,
    lit,
    split,
    sqrt,
    stack,
    struct,
    when,
)

from tallymill.functions import all_not_null
from tallymill.functions.numeric import safe_divide
from tallymill.functions.text import normalise_text
from tallymill.operators.skew import lookup_join
from tallymill.plans.scope import ALL_DAYS, Scope
from tallymill.sources.inputs import read_table
from tallymill.sources.workspace import materialize

MIN_USERS = 30
# Critical z-value for a two-sided test at the 5% significance level.
CRITICAL_VALUE = 1.96

_RELEASE_KEY = ["platform", "measure", "app_version"]


def compare_app_releases(
    spark: SparkSession, input_dir: str, *, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Test each app version's error rate and mean latency against the previous version.

    A user's events are correlated, so standard errors are clustered by user: a single bot cannot
    make a difference significant, and users of both versions are treated as paired. Versions are
    ordered by major and minor number, and a test requires at least 30 users on each version.
    """
    user_totals = materialize(_aggregate_user_totals(spark, input_dir, scope))
    version_parts = split("app_version", r"\.").cast("array<int>")
    version_window = Window.partitionBy("platform", "measure").orderBy(
        version_parts, "app_version"
    )
    releases = materialize(
        user_totals.groupBy(*_RELEASE_KEY)
        .agg(
            count("*").alias("user_count"),
            F.sum("events").alias("all_events"),
            safe_divide(F.sum("total"), F.sum("events")).alias("mean_value"),
        )
        .withColumns(
            {
                "previous": lag(struct(*_RELEASE_KEY, "user_count", "mean_value")).over(
                    version_window
                ),
                "next_version": lead("app_version").over(version_window),
            }
        )
    )
    has_enough_users = (col("user_count") >= MIN_USERS) & (
        col("previous.user_count") >= MIN_USERS
    )
    std_error = when(has_enough_users, sqrt("variance"))
    abs_change = F.abs(col("mean_value") - col("previous.mean_value"))
    return releases.join(
        _compute_change_variances(user_totals, releases), _RELEASE_KEY
    ).select(
        *_RELEASE_KEY,
        "user_count",
        "mean_value",
        col("previous.app_version").alias("previous_version"),
        std_error.alias("std_error"),
        (abs_change > CRITICAL_VALUE * std_error).alias("is_significant"),
    )


def _aggregate_user_totals(
    spark: SparkSession, input_dir: str, scope: Scope
) -> DataFrame:
    """Compute the number of `events` and their `total` value per release, measure and user."""
    measure_values = create_map(
        lit("error_rate"),
        normalise_text("event_name").eqNullSafe("error").cast("int"),
        lit("latency"),
        col("latency_ms"),
    )
    return (
        read_table(spark, input_dir, "usage_events")
        .filter(
            all_not_null("user_id", "device.platform") & scope.covers("occurred_at")
        )
        .filter(col("device.app_version").rlike(r"\A[0-9]{1,9}\.[0-9]{1,9}\z"))
        .select("event_id", "user_id", "device.*", "event_name", "latency_ms")
        .distinct()
        .select("*", explode(measure_values).alias("measure", "value"))
        .filter(col("value") >= 0)
        .groupBy(*_RELEASE_KEY, "user_id")
        .agg(count("*").alias("events"), F.sum("value").alias("total"))
    )


def _compute_change_variances(user_totals: DataFrame, releases: DataFrame) -> DataFrame:
    """Compute each change's `variance`; a residual is added to its release, negated in the next."""
    residual = (col("total") - col("events") * col("mean_value")) / col("all_events")
    signed_residuals = stack(lit(2), "app_version", residual, "next_version", -residual)
    return (
        lookup_join(user_totals, releases, _RELEASE_KEY)
        .select(
            "platform",
            "measure",
            "user_id",
            signed_residuals.alias("app_version", "residual"),
        )
        .filter(all_not_null("app_version"))
        .groupBy(*_RELEASE_KEY, "user_id")
        .agg(F.sum("residual").alias("difference"))
        .groupBy(*_RELEASE_KEY)
        .agg(F.sum(col("difference") ** 2).alias("variance"))
    )
