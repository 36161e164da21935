"""Funnel analysis: each user's progress through an ordered sequence of steps."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, lit, transform, when

from tallymill.functions.times import day_of, epoch_micros, floor_time, to_micros
from tallymill.operators.skew import get_slice_width


def compute_daily_funnel_attempts(
    events: DataFrame, step_count: int, within: timedelta
) -> DataFrame:
    """Return one row per `user_id` and `start_day` on which the user completed step 0.

    `events` has `user_id`, a zero-based `step` and `occurred_at`. An attempt starts at the day's
    first step 0 and advances to the earliest strictly later event of each following step.
    `elapsed_micros` lists the time from the start to each step reached `within` the time limit.
    """
    step, event_time = col("step"), col("at")
    later_window = Window.partitionBy("user_id").orderBy(event_time.desc())
    later_window = later_window.rangeBetween(Window.unboundedPreceding, -1)

    paths = _prune_funnel_hits(events, step_count).withColumn("path", array(event_time))
    for step_index in reversed(range(1, step_count)):
        next_path = F.min(when(step == step_index, col("path"))).over(later_window)
        extended_path = when(step == step_index - 1, concat("path", next_path))
        paths = paths.withColumn("path", coalesce(extended_path, "path"))

    elapsed = transform("path", lambda reached_at: reached_at - col("path")[0])
    elapsed_within_limit = F.filter(
        elapsed, lambda duration: duration <= to_micros(within)
    )
    return (
        paths.filter(step == 0)
        .groupBy("user_id", day_of("slice").alias("start_day"))
        .agg(F.min("path").alias("path"))
        .select("user_id", "start_day", elapsed_within_limit.alias("elapsed_micros"))
    )


def _prune_funnel_hits(events: DataFrame, step_count: int) -> DataFrame:
    """Keep only the events that can be part of an attempt, a few per user and time slice.

    An event is kept if it is the first of its step in the slice, or the first after a kept event of
    the previous step. Slices are pruned in parallel, so no single task has to sort the full history
    of a high-volume user such as a bot.
    """
    step, event_time = col("step"), col("at")
    earlier_window = Window.partitionBy("user_id", "slice").orderBy(event_time)
    earlier_window = earlier_window.rangeBetween(Window.unboundedPreceding, -1)

    flagged = events.distinct().select(
        "user_id",
        "step",
        floor_time("occurred_at", get_slice_width(events.sparkSession)).alias("slice"),
        epoch_micros("occurred_at").alias("at"),
        lit(False).alias("usable"),
    )
    for step_index in range(step_count):
        last_same_step_at = F.max(when(step == step_index, event_time)).over(
            earlier_window
        )
        last_prev_step_at = F.max(
            when((step == step_index - 1) & col("usable"), event_time)
        ).over(earlier_window)
        is_first = (step == step_index) & (
            last_same_step_at.isNull() | (last_prev_step_at >= last_same_step_at)
        )
        flagged = flagged.withColumn("usable", col("usable") | is_first)
    return flagged.filter("usable").drop("usable")
