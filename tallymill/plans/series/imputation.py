"""Imputation of missing daily flows.

A day's value is modelled as the series' weekday baseline times a factor with three components: the
series' level in the surrounding weeks, a same-day effect shared by the site's flows, and a weekday
correction. Each component is fitted to the residuals of the previous ones.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    dayofmonth,
    desc,
    explode,
    expr,
    greatest,
    last,
    lead,
    least,
    lit,
    median,
    pmod,
    sequence,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from tallymill.operators.points import SERIES_KEY, compute_daily_totals
from tallymill.operators.skew import estimate_task_count
from tallymill.plans.inputs import read_flows
from tallymill.plans.scope import ALL_DAYS, Scope
from tallymill.sources.workspace import materialize

# Relative deviations from the baseline are clipped to this value to limit the influence of spikes.
MAX_DEVIATION = 0.3
# Half-width, in days, of the centred window used to estimate the level.
LEVEL_DAYS = 14
# Pseudo-counts that shrink each component towards zero, equivalent to this many extra days with no
# deviation. In the middle of a long gap, the estimate therefore falls back to the baseline.
LEVEL_CAUTION = 5
SITE_DAY_CAUTION = 1
WEEKDAY_CAUTION = 1


def impute_missing_flows(
    spark: SparkSession,
    input_dir: str,
    *,
    min_known_days: int = 28,
    hold_out_every: int = 10,
    scope: Scope = ALL_DAYS,
) -> DataFrame:
    """Impute gaps of any length in daily flows, and estimate held-out days for validation.

    A day is 'missing' if it has no points. It is 'held_out' if the sum of site ID, metric ID and
    day of month is a multiple of `hold_out_every` (0 disables this). Held-out days are excluded
    from fitting, so they can be used to measure accuracy. All other days are 'known' and keep their
    value as `filled_value`. Each series with at least `min_known_days` known days gets one row per
    day from its first observation to its last.
    """
    day = col("metric_day")
    actual = col("actual_value")
    bucket_keys = (col("site_id"), col("metric_id"), dayofmonth(day))
    bucket = sum(pmod(key, lit(hold_out_every or 1)) for key in bucket_keys) % (
        hold_out_every or 1
    )
    is_held_out = (bucket == 0) & lit(hold_out_every > 0)
    day_kind = (
        when(actual.isNull(), "missing")
        .when(is_held_out, "held_out")
        .otherwise("known")
    )

    next_day = lead(day).over(Window.partitionBy(*SERIES_KEY).orderBy(day))
    daily_totals = materialize(
        compute_daily_totals(read_flows(spark, input_dir, scope))
    )
    daily_grid = (
        # Each site now has only one row per flow and day, so all windows below can share one shuffle.
        daily_totals.repartition(
            estimate_task_count(spark, _count_gap_filled_rows(daily_totals)), "site_id"
        )
        .withColumn("gap", zeroifnull(datediff(next_day, day) - 1))
        .withColumn("days_later", explode(sequence(lit(0), "gap")))
        .withColumn("metric_day", date_add(day, "days_later"))
        .withColumn("actual_value", when(col("days_later") == 0, col("day_value")))
        .withColumn("day_kind", day_kind)
        .withColumn("known", when(col("day_kind") == "known", actual.cast("double")))
    )
    return (
        _with_estimates(daily_grid)
        .withColumn("known_days", count("known").over(Window.partitionBy(*SERIES_KEY)))
        .filter(col("known_days") >= min_known_days)
        .withColumn("filled_value", coalesce("known", "estimate"))
        .select(*SERIES_KEY, day, "day_kind", actual, "filled_value")
    )


def _count_gap_filled_rows(daily_totals: DataFrame) -> int:
    """Return the total row count across all series after gap filling."""
    span_days = datediff(F.max("metric_day"), F.min("metric_day")) + 1
    return (
        daily_totals.groupBy(*SERIES_KEY)
        .agg(span_days.alias("days"))
        .agg(F.sum("days"))
        .first()[0]
        or 0
    )


def _with_estimates(daily_grid: DataFrame) -> DataFrame:
    """Add an `estimate` for each day, fitted to the `known` values."""
    series_window = Window.partitionBy(*SERIES_KEY)
    day_window = series_window.orderBy(unix_date("metric_day"))
    weekday_window = Window.partitionBy(*SERIES_KEY, weekday("metric_day"))
    components = [
        (day_window.rangeBetween(-LEVEL_DAYS, LEVEL_DAYS), LEVEL_CAUTION),
        (Window.partitionBy("site_id", "metric_day"), SITE_DAY_CAUTION),
        (weekday_window, WEEKDAY_CAUTION),
    ]
    baseline, known = col("usual"), col("known")
    deviation = least(
        greatest(known / baseline - 1, lit(-MAX_DEVIATION)), lit(MAX_DEVIATION)
    )
    daily_grid = daily_grid.withColumn(
        "usual",
        coalesce(median(known).over(weekday_window), median(known).over(series_window)),
    ).withColumns(
        {
            "unexplained": when((baseline > 0) & known.isNotNull(), deviation),
            "factor": lit(1.0),
        }
    )
    for window, pseudo_count in components:
        daily_grid = daily_grid.withColumn(
            "part", _shrunk_mean("unexplained", window, pseudo_count)
        ).withColumns(
            {"unexplained": expr("unexplained - part"), "factor": expr("factor + part")}
        )

    # Treat the series as idle between two known days that have a positive baseline but zero flow.
    informative_value = when(baseline > 0, known)
    fill_windows = (
        series_window.orderBy(sort_order("metric_day")) for sort_order in (asc, desc)
    )
    previous_value, next_value = (
        last(informative_value, ignorenulls=True).over(w) for w in fill_windows
    )
    estimate = greatest(baseline * col("factor"), lit(0.0))
    is_idle = greatest(previous_value, next_value) == 0
    return daily_grid.withColumn("estimate", when(is_idle, 0.0).otherwise(estimate))


def _shrunk_mean(col_name: str, window: WindowSpec, pseudo_count: int) -> Column:
    """Return the window mean shrunk towards zero, summing decimals so row order has no effect."""
    total = F.sum(col(col_name).cast("decimal(8,6)")).over(window).cast("double")
    return zeroifnull(total) / (count(col_name).over(window) + pseudo_count)
