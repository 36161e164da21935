"""Maintain the SCD Type 2 history of each site's territory and tier from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.functions import all_not_null
from tallymill.operators.sites import (
    change_rejection_reason,
    site_bucket,
    build_site_validity_periods,
)
from tallymill.operators.skew import lookup_join
from tallymill.sources.inputs import read_table
from tallymill.sources.loads import DEFAULT_LOADS, plan_loads
from tallymill.sources.schemas import INPUT_SCHEMAS
from tallymill.sources.stored import Receipt, TableSpec
from tallymill.sources.workspace import resolve_output_dir

SITE_HISTORY = TableSpec(
    "site_history",
    "site_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, territory string, "
    "tier string, is_current boolean, site_bucket int",
    partition_by="site_bucket",
)
ACCEPTED_CHANGES = TableSpec("site_history_changes", INPUT_SCHEMAS["site_changes"])
QUARANTINE = TableSpec(
    "site_history_quarantine", f"{INPUT_SCHEMAS['site_changes']}, reason string"
)


def maintain_site_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Merge the change feed into a history of each site's territory and tier.

    Unprocessed arrival days are merged in `loads` batches. Each batch is committed separately,
    so an interrupted job resumes with the remaining days.
    """
    changes = read_table(spark, input_dir, "site_changes")
    history = SiteHistory(spark, resolve_output_dir(spark, output_dir))
    for batch in plan_loads(changes, loads, done=history.table.receipts()):
        history.merge(changes.filter(batch.covers()), batch.receipt)
    return history.table.read().drop("site_bucket")


class SiteHistory:
    """Validity periods per site, together with the changes they were built from.

    The periods alone are not enough: a no-op update creates no period, but it still ends the
    period of a late-arriving change that precedes it.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = SITE_HISTORY.at(spark, output_dir)
        self.changes = ACCEPTED_CHANGES.at(spark, output_dir)
        self.quarantine = QUARANTINE.at(spark, output_dir)

    def merge(self, changes: DataFrame, receipt: Receipt | None = None) -> None:
        """Merge a batch of changes and rebuild the periods of the affected sites. Idempotent."""
        checked_changes = changes.distinct().withColumn(
            "reason", change_rejection_reason()
        )
        valid_changes = checked_changes.filter(col("reason").isNull())
        self.quarantine.append_unseen(
            checked_changes.filter(all_not_null("reason")), "change_id"
        )
        self.changes.append_unseen(valid_changes, "change_id")

        affected_sites = valid_changes.select("site_id").distinct()
        buckets = self.table.partitions_of(affected_sites.select(site_bucket()))
        rebuilt_periods = build_site_validity_periods(
            lookup_join(self.changes.read(), affected_sites, ["site_id"], "left_semi")
        )
        unchanged_periods = lookup_join(
            self.table.read(buckets), affected_sites, ["site_id"], "left_anti"
        )
        periods = unchanged_periods.unionByName(
            rebuilt_periods.select("*", site_bucket())
        )
        self.table.replace(periods, buckets, receipt)
