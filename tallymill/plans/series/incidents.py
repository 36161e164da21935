"""Grouping of threshold breaches into incidents, so that each fault is handled once."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    flatten,
    floor,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from tallymill.functions.times import DAY, MICROSECOND, epoch_micros, to_micros
from tallymill.operators.components import connected_components
from tallymill.operators.points import POINT_KEY
from tallymill.operators.rules import apply_alert_rules
from tallymill.operators.sessions import sessionize
from tallymill.operators.skew import lookup_join
from tallymill.plans.inputs import read_points_for_metrics
from tallymill.plans.scope import ALL_DAYS, Scope
from tallymill.sources.inputs import read_table
from tallymill.sources.workspace import materialize


def group_alert_incidents(
    spark: SparkSession,
    input_dir: str,
    *,
    link_hours: int = 12,
    scope: Scope = ALL_DAYS
) -> DataFrame:
    """Group alert rule breaches into incidents by proximity in time and in the site hierarchy.

    Two breaches, regardless of metric, are linked if they occur at most `link_hours` apart at the
    same site or at a site and its parent. An incident is a connected component of these links,
    identified by its lowest `reading_id`.

    Each site's breaches are first sessionized into bursts, which are linked if their time ranges
    are within `link_hours`. This gives the same result without a self-join on individual breaches.
    """
    max_gap = timedelta(hours=link_hours)
    rules = read_table(spark, input_dir, "alert_rules")
    points = read_points_for_metrics(
        spark, input_dir, rules, scope, carry=["reading_id"]
    )
    breaching_points = apply_alert_rules(points, rules).filter("breaches")
    breaches = breaching_points.select(*POINT_KEY, "reading_id").distinct()
    measure_cols = {
        "node": col("reading_id"),
        "breaches": lit(1),
        "metrics": array("metric_id"),
    }
    bursts = materialize(
        sessionize(
            breaches.withColumns(measure_cols),
            keys=["site_id"],
            time="observed_at",
            measures={"node": F.min, "breaches": F.sum, "metrics": _array_union_agg},
            gap=max_gap + MICROSECOND,
        )
    )
    site_parents = read_table(spark, input_dir, "sites", "site_id", "parent_site_id")
    return (
        bursts.join(
            connected_components(_link_parent_bursts(bursts, site_parents, max_gap)),
            "node",
            "left",
        )
        .groupBy(coalesce("root", "node").alias("incident_id"))
        .agg(
            F.min("session_start").alias("started_at"),
            F.max("session_end").alias("ended_at"),
            F.sum("breaches").alias("breach_count"),
            count_distinct("site_id").alias("site_count"),
            size(_array_union_agg("metrics")).cast("bigint").alias("metric_count"),
        )
    )


def _link_parent_bursts(
    bursts: DataFrame, site_parents: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Link each burst to parent-site bursts within `max_gap`, using a range join binned by day."""

    def explode_days(start_time: Column, end_time: Column) -> Column:
        day_bounds = (
            floor(epoch_micros(ts) / to_micros(DAY)) for ts in (start_time, end_time)
        )
        return explode(sequence(*day_bounds)).alias("day")

    start = col("session_start")
    end = col("session_end")
    child_bursts = bursts.join(site_parents, "site_id").select(
        "parent_site_id",
        explode_days(start - max_gap, end + max_gap),
        "node",
        start,
        end,
    )
    parent_bursts = bursts.select(
        col("site_id").alias("parent_site_id"),
        explode_days(start, end),
        struct("node", start, end).alias("parent"),
    )
    parent = col("parent")
    is_within_gap = (parent["session_start"] <= end + max_gap) & (
        parent["session_end"] >= start - max_gap
    )
    return (
        lookup_join(child_bursts, parent_bursts, ["parent_site_id", "day"])
        .filter(is_within_gap)
        .select("node", col("parent.node").alias("parent_node"))
    )


def _array_union_agg(name: str) -> Column:
    """Aggregate metric ID arrays into their sorted union, which is bounded by the catalogue size."""
    return sort_array(array_distinct(flatten(collect_set(name))))
