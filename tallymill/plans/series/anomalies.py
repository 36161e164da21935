"""Detection of daily outliers, level shifts and stuck series."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lag,
    signum,
    size,
    struct,
    transform,
    unix_date,
    weekday,
    when,
)

from tallymill.functions import bind, all_not_null
from tallymill.functions.numeric import array_median, safe_divide
from tallymill.operators.points import SERIES_KEY, compute_daily_totals
from tallymill.operators.runs import find_runs
from tallymill.plans.inputs import (
    find_hot_series,
    estimate_max_points,
    read_points,
    read_points_for_metrics,
)
from tallymill.plans.scope import ALL_DAYS, Scope


def detect_metric_anomalies(
    spark: SparkSession,
    input_dir: str,
    *,
    history_weeks: int = 8,
    min_history_days: int = 4,
    deviations: int = 6,
    scope: Scope = ALL_DAYS,
) -> DataFrame:
    """Find days on which a flow is an outlier relative to the site's baseline for that weekday.

    The baseline is the median and median absolute deviation (MAD) of the same weekday over the
    previous `history_weeks`, and requires at least `min_history_days` reported days. Both
    statistics are robust to earlier spikes. A day is flagged if it deviates by more than
    `deviations` MADs and by more than half the median; the second condition prevents false
    positives on low-variance series.
    """

    # Use decimal arithmetic throughout so rounding never pushes a boundary value over a threshold.
    def median_abs_deviation(expected: Column) -> Column:
        return array_median(transform("history", lambda x: F.abs(x - expected)))

    def is_outlier(expected: Column) -> Column:
        abs_deviation = F.abs(col("day_value") - expected)
        return (abs_deviation * 2 > F.abs(expected)) & (
            abs_deviation > median_abs_deviation(expected) * deviations
        )

    weekday_history_window = (
        Window.partitionBy(*SERIES_KEY, weekday("metric_day"))
        .orderBy(unix_date("metric_day"))
        .rangeBetween(-7 * history_weeks, -7)
    )
    return (
        compute_daily_totals(
            read_points(
                spark, input_dir, "flow", scope.widened(before=7 * history_weeks)
            )
        )
        .withColumn("history", collect_list("day_value").over(weekday_history_window))
        .filter(scope.covers("metric_day") & (size("history") >= min_history_days))
        .filter(bind(array_median("history"), is_outlier))
        .select(
            *SERIES_KEY,
            "metric_day",
            "day_value",
            size("history").alias("history_days"),
            array_median("history").cast("double").alias("expected_value"),
            bind(array_median("history"), median_abs_deviation)
            .cast("double")
            .alias("typical_deviation"),
        )
    )


def detect_level_shifts(
    spark: SparkSession,
    input_dir: str,
    *,
    weeks: int = 2,
    min_change: float = 0.25,
    scope: Scope = ALL_DAYS,
) -> DataFrame:
    """Find days on which a flow shifts to a sustained new level, as opposed to a one-day spike.

    Each day in the next `weeks` weeks is paired with the same weekday that many weeks earlier,
    which cancels weekly seasonality. A pair votes up or down if its values differ by at least
    `min_change` times the larger one. A shift requires five pairs per week and a net vote of at
    least 80% of the pairs. Among consecutive qualifying days with the same direction, the one with
    the highest `agreement` is returned, with ties going to the earliest.
    """
    span_days = 7 * weeks
    day_window = Window.partitionBy(*SERIES_KEY).orderBy(unix_date("metric_day"))
    lookahead_window = day_window.rangeBetween(0, span_days - 1)
    value = col("value")
    lagged_value = col("earlier")
    votes = col("votes")
    has_changed = F.abs(value - lagged_value) >= min_change * greatest(
        value, lagged_value
    )
    daily_stats = (
        compute_daily_totals(
            read_points(spark, input_dir, "flow", scope).filter(
                col("metric_value") >= 0
            )
        )
        .withColumn("value", col("day_value").cast("double"))
        .withColumn(
            "earlier",
            F.sum(value).over(day_window.rangeBetween(-span_days, -span_days)),
        )
        .withColumns(
            {
                "pairs": count(lagged_value).over(lookahead_window),
                "votes": F.sum(when(has_changed, signum(value - lagged_value))).over(
                    lookahead_window
                ),
                "old_level": avg(lagged_value).over(lookahead_window),
                "new_level": avg(when(all_not_null("earlier"), value)).over(
                    lookahead_window
                ),
            }
        )
    )
    is_shift = (col("pairs") >= 5 * weeks) & (F.abs(votes) * 5 >= col("pairs") * 4)
    negated_agreement = (-safe_divide(F.abs(votes), "pairs")).alias("doubt")
    candidates = daily_stats.withColumns(
        {
            "direction": when(is_shift, when(votes > 0, "up").otherwise("down")),
            "candidate": struct(
                negated_agreement, "metric_day", "old_level", "new_level"
            ),
        }
    )
    direction_changed = ~col("direction").eqNullSafe(lag("direction").over(day_window))
    return (
        candidates.withColumn("turns", direction_changed)
        .withColumn("stretch", count_if("turns").over(day_window))
        .filter(all_not_null("direction"))
        .groupBy(*SERIES_KEY, "stretch", "direction")
        .agg(F.min("candidate").alias("best"))
        .select(
            *SERIES_KEY,
            col("best.metric_day").alias("shift_day"),
            "direction",
            (-col("best.doubt")).alias("agreement"),
            "best.old_level",
            "best.new_level",
        )
    )


def detect_stuck_series(
    spark: SparkSession, input_dir: str, *, min_points: int = 5, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Find runs of at least `min_points` consecutive identical values in a series.

    This catches frozen sensors and zero-filled exports, which range checks miss.
    `resolved_at` is the time of the first different value, or null if the series is still stuck.
    """
    runs = find_runs(
        read_points_for_metrics(spark, input_dir, metrics=None, scope=scope),
        keys=SERIES_KEY,
        time="observed_at",
        state="metric_value",
        min_points=min_points,
        heavy=find_hot_series(spark, input_dir, metrics=None, scope=scope),
        expected_points=estimate_max_points(
            spark, input_dir, metrics=None, scope=scope
        ),
    )
    return runs.select(
        *SERIES_KEY,
        "started_at",
        col("ended_at").alias("resolved_at"),
        "point_count",
        col("metric_value").alias("stuck_value"),
    )
