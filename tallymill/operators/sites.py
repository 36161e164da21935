"""Enrich measurements with site data from the site registry and the change feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when

from tallymill.functions import first_matching_condition
from tallymill.operators.asof import as_of_join
from tallymill.operators.latest import get_latest_per_key
from tallymill.operators.runs import find_runs
from tallymill.operators.skew import lookup_join

SITE_ATTRIBUTES = ("territory", "tier")

# Part of the storage layout: changing it requires rebuilding all tables partitioned by site.
SITE_BUCKETS = 16


def site_bucket(num_buckets: int = SITE_BUCKETS) -> Column:
    """Return the hash bucket of `site_id`, the partition column of tables partitioned by site."""
    return pmod(F.hash("site_id"), lit(num_buckets)).alias("site_bucket")


def with_site_known(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add a `site_known` flag indicating whether the row's site exists in `sites`."""
    known_sites = sites.select("site_id", lit(True).alias("site_known"))
    return lookup_join(df, known_sites, ["site_id"], "left").fillna(
        {"site_known": False}
    )


def change_rejection_reason() -> Column:
    """Return the rejection reason for a change feed row, or null if the row is valid."""
    return first_matching_condition(
        {
            "null_site_id": col("site_id").isNull(),
            "null_changed_at": col("changed_at").isNull(),
            "unknown_op": col("op").isNull()
            | ~col("op").isin("insert", "update", "delete"),
        }
    )


def get_effective_changes(site_changes: DataFrame) -> DataFrame:
    """Return the valid changes, keeping the last one received per site and `changed_at`."""
    return get_latest_per_key(
        site_changes.filter(change_rejection_reason().isNull()),
        keys=["site_id", "changed_at"],
        order=["received_at", "change_id"],
        carry=["op", *SITE_ATTRIBUTES],
    )


def build_site_validity_periods(site_changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 site history, merging consecutive versions with equal attributes.

    Periods only cover times when the site existed, and `valid_to` is exclusive.
    """
    state = when(col("op") != "delete", struct(*SITE_ATTRIBUTES))
    states = get_effective_changes(site_changes).withColumn("state", state)
    return find_runs(states, ["site_id"], "changed_at", "state").select(
        "site_id",
        col("started_at").alias("valid_from"),
        col("ended_at").alias("valid_to"),
        "state.*",
        col("ended_at").isNull().alias("is_current"),
    )


def with_site_attributes(
    points: DataFrame,
    site_changes: DataFrame,
    attributes: Sequence[str] = SITE_ATTRIBUTES,
) -> DataFrame:
    """Add the attributes that the site had at `observed_at`; null while it did not exist."""
    versions = get_effective_changes(site_changes).select(
        "site_id",
        "changed_at",
        *(when(col("op") != "delete", col(name)).alias(name) for name in attributes),
    )
    return as_of_join(points, versions, ["site_id"], "observed_at", "changed_at")
