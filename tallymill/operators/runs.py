"""Find runs of consecutive points with the same state (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    when,
)

from tallymill.functions import all_not_null
from tallymill.operators import Measures, build_aggregates
from tallymill.operators.skew import find_hot_keys, estimate_task_count, with_time_slice


def find_runs(
    points: DataFrame,
    keys: Sequence[str],
    time: str,
    state: str,
    measures: Measures | None = None,
    min_points: Column | int = 1,
    heavy: DataFrame | None = None,
    expected_points: int | None = None,
) -> DataFrame:
    """Return one row per run of at least `min_points` consecutive points with equal key and state.

    A point with a null `state` ends the current run and belongs to no run. Each key must have at
    most one point per `time` and a single value of `min_points`. The result contains the keys, the
    state, `started_at`, `confirmed_at` (when the run reached `min_points`), `ended_at` (the time of
    the first point after the run, if any), `point_count` and the `measures`.

    To avoid sorting a hot key's whole series in one task, runs are found within time slices and
    only the partial runs at slice boundaries are then merged. Pass the hot keys as `heavy` if they
    can be found more cheaply than by counting `points`; they may use a subset of `keys`. Pass an
    approximate row count as `expected_points` to scale the number of tasks rather than their size.
    """
    measures = measures or {}
    heavy = find_hot_keys(points, keys) if heavy is None else heavy
    sliced = with_time_slice(points, heavy, time).withColumn("_needed", lit(min_points))
    if expected_points is not None:
        num_partitions = estimate_task_count(points.sparkSession, expected_points)
        sliced = sliced.repartition(num_partitions, *keys, "_slice")
    keys = [*keys, "_needed"]
    partial_runs = _find_partial_runs(sliced, keys, time, state, measures)

    is_confirmed_run = all_not_null(state, "confirmed_at")
    is_boundary = all_not_null("_slice") & (
        (col("_piece") == 1) | ~all_not_null("ended_at")
    )
    # A key's boundary runs share one window partition (a null `_lane`) so that they can be merged.
    # All other runs are already complete and stay partitioned by slice.
    candidate_runs = partial_runs.filter(is_boundary | is_confirmed_run).withColumn(
        "_lane", when(~is_boundary, col("_slice"))
    )
    return (
        _merge_partial_runs(candidate_runs, keys, state, measures)
        .filter(is_confirmed_run)
        .drop("_needed")
    )


def _find_partial_runs(
    sliced: DataFrame, keys: Sequence[str], time: str, state: str, measures: Measures
) -> DataFrame:
    """Find the runs within each slice; `_piece` is the position of a run's first point in it."""
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time)
    position = col("_position")
    run_start = col("_piece")
    min_points = col("_needed")
    numbered = sliced.withColumns(
        {
            "_position": row_number().over(slice_window),
            "_continues": _equals_previous_state(state, slice_window),
            "_goes_on": col(state) == lead(state).over(slice_window),
            "_next_at": lead(time).over(slice_window),
        }
    )
    # Points that cannot belong to a run are no longer needed, except at slice boundaries.
    is_candidate = all_not_null(state) & (
        col("_continues") | col("_goes_on") | (min_points <= 1)
    )
    candidates = numbered.filter(
        is_candidate | (position == 1) | ~all_not_null("_next_at")
    )
    with_run_start = candidates.withColumn("_piece", _run_start_position(slice_window))

    # Keep a slice's leading points as separate rows: any may confirm a run from an earlier slice.
    leading_position = when(
        all_not_null("_slice") & (run_start == 1) & (position < min_points), position
    )
    return with_run_start.groupBy(
        *keys, "_slice", run_start, state, leading_position.alias("_early")
    ).agg(
        F.min(time).alias("started_at"),
        F.min(when(position - run_start + 1 == min_points, col(time))).alias(
            "confirmed_at"
        ),
        max_by("_next_at", time).alias("ended_at"),
        count("*").alias("point_count"),
        *build_aggregates(measures),
    )


def _merge_partial_runs(
    partial_runs: DataFrame, keys: Sequence[str], state: str, measures: Measures
) -> DataFrame:
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("started_at")
    with_run_id = partial_runs.withColumns(
        {
            "_position": F.sum("point_count").over(merge_window) - col("point_count"),
            "_continues": (col("_piece") == 1)
            & _equals_previous_state(state, merge_window),
            "ended_at": coalesce("ended_at", lead("started_at").over(merge_window)),
        }
    ).withColumn("_run", _run_start_position(merge_window))

    offset_in_run = col("_position") - col("_run")
    confirmed_at = when(offset_in_run == 0, col("confirmed_at")).when(
        offset_in_run + 1 == col("_needed"), col("started_at")
    )
    runs = with_run_id.groupBy(*keys, "_lane", "_run", state).agg(
        F.min("started_at").alias("started_at"),
        F.min(confirmed_at).alias("confirmed_at"),
        max_by("ended_at", "started_at").alias("ended_at"),
        F.sum("point_count").alias("point_count"),
        *build_aggregates(measures),
    )
    return runs.drop("_lane", "_run")


def _equals_previous_state(state: str, window: WindowSpec) -> Column:
    return (col(state) == lag(state).over(window)).eqNullSafe(True)


def _run_start_position(window: WindowSpec) -> Column:
    """Return the `_position` of the most recent row, up to the current one, that starts a run."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.max(when(~col("_continues"), col("_position"))).over(running_window)
