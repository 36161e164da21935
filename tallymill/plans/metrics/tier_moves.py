"""Estimated effects of tier moves on a site's flows.

Sites move in different weeks and may move again, so a simple before/after comparison would be
confounded by seasonality and earlier moves. Each move is instead compared with sites that stayed
in the old tier over the same weeks: difference-in-differences with clean controls (following Dube
et al., "A Local Projections Approach to Difference-in-Differences Event Studies", 2023).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    collect_list,
    date_add,
    datediff,
    inline,
    isnull,
    lit,
    log,
    struct,
    transform,
    unix_date,
    weekday,
    when,
)

from tallymill.functions import all_not_null
from tallymill.functions.numeric import safe_divide
from tallymill.functions.times import day_of, week_of
from tallymill.operators.asof import as_of_join
from tallymill.operators.effects import estimate_matched_effects
from tallymill.operators.points import SERIES_KEY
from tallymill.operators.runs import find_runs
from tallymill.operators.sites import get_effective_changes
from tallymill.plans.inputs import read_flows
from tallymill.plans.scope import ALL_DAYS, Scope
from tallymill.sources.inputs import read_table
from tallymill.sources.workspace import materialize


def estimate_tier_move_effects(
    spark: SparkSession, input_dir: str, *, weeks: int = 2, scope: Scope = ALL_DAYS
) -> DataFrame:
    """Estimate how flows change when a site moves between two tiers, relative to control sites.

    A series' weekly level is the log of its mean total per reported day, if positive. For each
    `week_no` up to `weeks` before and after the week of a move, `effect` is the mean change in
    level from the week before the move, minus that of the same flow at sites that stayed in the old
    tier; 0.05 is about a 5% increase. Sites with any other tier change in those weeks are excluded.

    An effect at a negative `week_no` indicates a pre-trend: treated sites were already diverging.
    `standard_error` is clustered by site and needs a few dozen sites to be reliable.
    """
    if weeks < 1:
        raise ValueError(f"weeks must be at least 1, not {weeks}")
    trends = materialize(
        _build_weekly_trends(read_flows(spark, input_dir, scope), weeks)
    )
    tier_periods = _build_tier_periods(read_table(spark, input_dir, "site_changes"))

    def lasts_through_window(end_col: str) -> Column:
        return isnull(end_col) | (col(end_col) >= _start_of_week(weeks + 1))

    is_treated = (
        (week_of("ended_at") == col("week"))
        & all_not_null("next_tier")
        & lasts_through_window("next_ended_at")
    )
    event_windows = trends.withColumn("opened_at", _start_of_week(-weeks))
    units = materialize(
        as_of_join(event_windows, tier_periods, ["site_id"], "opened_at", "started_at")
        .filter(
            all_not_null("from_tier") & (is_treated | lasts_through_window("ended_at"))
        )
        .withColumn("treatment", when(is_treated, col("next_tier")))
        .select(*SERIES_KEY, "week", "from_tier", "treatment", inline("trend"))
    )
    effects = estimate_matched_effects(
        units, ["from_tier", "week_no"], ["metric_id", "week"], "site_id"
    )
    return effects.selectExpr(
        "from_tier",
        "treatment AS to_tier",
        "week_no",
        "treated_clusters AS moved_sites",
        "control_clusters AS control_sites",
        "effect",
        "standard_error",
    )


def _build_weekly_trends(flows: DataFrame, weeks: int) -> DataFrame:
    """Build a `trend` array of (`week_no`, `outcome`) for each series and candidate move `week`."""
    weekday_bit = call_function("shiftleft", lit(1), weekday(day_of("observed_at")))
    level = log(safe_divide(F.sum("metric_value"), bit_count(bit_or(weekday_bit))))
    # The current row is the baseline: the week before the move.
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(unix_date("monday"))
    event_window = series_window.rangeBetween(-7 * (weeks - 1), 7 * (weeks + 1))

    def compare_to_baseline(entry: Column) -> Column:
        week_no = (datediff(entry.monday, "week") / 7).cast("int")
        return struct(
            week_no.alias("week_no"), (entry.level - col("level")).alias("outcome")
        )

    other_weeks = F.filter("levels", lambda entry: entry.monday != col("monday"))
    return (
        flows.groupBy(*SERIES_KEY, week_of("observed_at").alias("monday"))
        .agg(level.alias("level"))
        .filter(all_not_null("level"))
        .withColumn(
            "levels", collect_list(struct("monday", "level")).over(event_window)
        )
        .withColumn("week", date_add("monday", 7))
        .select(
            *SERIES_KEY,
            "week",
            transform(other_weeks, compare_to_baseline).alias("trend"),
        )
    )


def _build_tier_periods(site_changes: DataFrame) -> DataFrame:
    """Return each contiguous period a site spent in a tier, joined to the next period, if any."""
    tier = when(col("op") != "delete", col("tier"))
    states = get_effective_changes(site_changes).withColumn("from_tier", tier)
    periods = find_runs(states, ["site_id"], "changed_at", "from_tier")
    periods = materialize(
        periods.select("site_id", "from_tier", "started_at", "ended_at")
    )
    next_periods = periods.toDF("site_id", "next_tier", "ended_at", "next_ended_at")
    return periods.join(next_periods, ["site_id", "ended_at"], "left")


def _start_of_week(week_offset: int) -> Column:
    return date_add("week", 7 * week_offset).cast("timestamp_ntz")
