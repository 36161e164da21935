"""Group each user's events into sessions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallymill.functions.times import floor_time
from tallymill.operators import Measures, build_aggregates

SESSION_GAP = timedelta(minutes=30)


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    measures: Measures,
    gap: timedelta = SESSION_GAP,
    earlier_sessions: DataFrame | None = None,
) -> DataFrame:
    """Return one row per session, with the keys, `session_start`, `session_end` and `measures`.

    Inactivity of `gap` or longer starts a new session. Pass a previous result as `earlier_sessions`
    to update it incrementally; new events may extend its sessions or merge two of them.

    Events in the same tumbling window of length `gap` always share a session, so they are
    pre-aggregated into one interval before the shuffle. This leaves only one row per window to
    sort, even for hot keys such as bots.
    """
    bounds = {"session_start": F.min, "session_end": F.max}
    agg_exprs = build_aggregates(bounds | dict(measures))
    intervals = (
        events.withColumns({name: col(time) for name in bounds})
        .groupBy(*keys, floor_time(time, gap).alias("_period"))
        .agg(*agg_exprs)
        .drop("_period")
    )
    if earlier_sessions is not None:
        intervals = intervals.unionByName(earlier_sessions.select(intervals.columns))

    key_window = Window.partitionBy(*keys).orderBy("session_start")
    previous_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = previous_end.isNull() | (
        col("session_start") >= previous_end + gap
    )
    return (
        intervals.withColumn("_opened_at", when(is_new_session, col("session_start")))
        .withColumn("_session", F.max("_opened_at").over(key_window))
        .groupBy(*keys, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )
