"""Throttle events to at most one per key per cooldown interval.

Whether an event is accepted depends on the previously accepted event, so each key must be scanned
in order. To keep the scan short for hot keys, each pass buckets time into periods as long as the
cooldown and reads only the first few events of each. If the scan needs an event beyond that limit,
it pauses, and the next pass resumes with periods aligned to where it paused. Regular keys finish in
one pass and hot keys usually in two; the result is exact in both cases.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
)

from tallymill.functions.times import epoch_micros, to_micros
from tallymill.operators.skew import lookup_join
from tallymill.sources.workspace import materialize

# Spark pushes a row_number filter below the shuffle for limits of up to this many rows per group.
EVENTS_PER_PERIOD = 1000
_MIN_TIMESTAMP = -(2**63)


def throttle(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    cooldown: timedelta,
    events_per_period: int = EVENTS_PER_PERIOD,
) -> DataFrame:
    """Return the events that occur at least `cooldown` after their key's last accepted event.

    `order_by` lists the timestamp column, then any tie-breakers. Keys and timestamps must not be
    null. Duplicate events are accepted at most once.
    """
    event_time = epoch_micros(order_by[0])
    payload_columns = [
        name for name in events.columns if name not in (*keys, *order_by)
    ]
    timed_events = events.select(
        *keys,
        event_time.alias("at"),
        struct(*order_by, *payload_columns).alias("event")
    )
    states = timed_events.select(*keys, col("at").alias("quiet_until")).limit(0)

    scan_results = []
    pending = timed_events.withColumn("origin", lit(0))
    while True:
        first_events = _collect_first_events_per_period(
            pending, keys, to_micros(cooldown), events_per_period
        )
        scanned = first_events.join(states, list(keys), "left").withColumn(
            "walk", _scan_throttled_events(to_micros(cooldown))
        )
        scan_results.append(materialize(scanned.select(*keys, "walk.*")))
        states = scan_results[-1].filter("paused").select(*keys, "quiet_until")
        if states.isEmpty():
            break
        resume_times = states.withColumnRenamed("quiet_until", "origin")
        pending = lookup_join(timed_events.distinct(), resume_times, keys).filter(
            col("at") >= col("origin")
        )

    accepted = reduce(DataFrame.unionByName, scan_results).select(
        *keys, inline("passed")
    )
    return accepted.select(events.columns)


def _collect_first_events_per_period(
    pending: DataFrame, keys: Sequence[str], period_micros: int, limit: int
) -> DataFrame:
    period_end = (
        col("at") - pmod(col("at") - col("origin"), lit(period_micros)) + period_micros
    )
    period_window = Window.partitionBy(*keys, "period_end").orderBy("at", "event")
    # If a period reaches the limit, events may be missing between the last one kept and its end.
    truncated_until = when(col("position") == limit, col("period_end"))
    entry = struct("at", "event", truncated_until.alias("unseen_until"))
    return (
        pending.withColumn("period_end", period_end)
        .withColumn("position", row_number().over(period_window))
        .filter(col("position") <= limit)
        .groupBy(*keys)
        .agg(sort_array(collect_list(entry)).alias("heads"))
    )


def _scan_throttled_events(cooldown_micros: int) -> Column:
    def make_state(accepted: Column, cooldown_end: Column, paused: bool) -> Column:
        return struct(
            accepted.alias("passed"),
            cooldown_end.alias("quiet_until"),
            lit(paused).alias("paused"),
        )

    def update_state(state: Column, entry: Column) -> Column:
        accepted = state["passed"]
        cooldown_end = state["quiet_until"]
        accepted_state = make_state(
            concat(accepted, array(entry["event"])),
            entry["at"] + cooldown_micros,
            False,
        )
        return (
            when(state["paused"], state)
            .when(entry["at"] >= cooldown_end, accepted_state)
            .when(
                entry["unseen_until"] > cooldown_end,
                make_state(accepted, cooldown_end, True),
            )
            .otherwise(state)
        )

    initial_state = make_state(
        F.slice("heads.event", 1, 0),
        coalesce("quiet_until", lit(_MIN_TIMESTAMP)),
        False,
    )
    return aggregate("heads", initial_state, update_state)
