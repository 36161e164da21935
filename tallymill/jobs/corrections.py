"""Incremental maintenance of the current readings table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, when

from tallymill.functions import all_not_null, first_matching_condition
from tallymill.functions.times import day_of, timestamp_literal
from tallymill.operators.latest import get_latest_per_key
from tallymill.operators.points import (
    ARRIVAL_ORDER,
    POINT_KEY,
    get_latest_readings,
    missing_key_reason,
)
from tallymill.operators.skew import can_broadcast
from tallymill.sources.inputs import read_table
from tallymill.sources.loads import DEFAULT_LOADS, plan_loads
from tallymill.sources.stored import Receipt, TableSpec
from tallymill.sources.workspace import materialize, resolve_output_dir, scratch_scope

_READING_COLUMNS = (
    "site_id bigint, metric_id bigint, observed_at timestamp_ntz, reading_id bigint, "
    "received_at timestamp_ntz, metric_value decimal(18,3)"
)
CURRENT_READINGS = TableSpec(
    "current_readings",
    f"{_READING_COLUMNS}, withdrawn boolean, observed_day date",
    partition_by="observed_day",
)
QUARANTINE = TableSpec(
    "current_readings_quarantine", f"{_READING_COLUMNS}, reason string"
)


def merge_reading_corrections(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    loads: int = DEFAULT_LOADS,
    since: date | None = None,
) -> DataFrame:
    """Merge new readings, corrections and withdrawals into the current readings table.

    Unprocessed arrival dates are merged in `loads` batches. Each batch is committed separately, so
    an interrupted job resumes with the remaining dates. If `since` is set, earlier arrival dates
    are skipped entirely, including the row count check that detects new readings.
    """
    readings = read_table(spark, input_dir, "readings")
    if since:
        readings = readings.filter(col("received_at") >= timestamp_literal(since))
    current = CurrentReadings(spark, resolve_output_dir(spark, output_dir))
    for load in plan_loads(readings, loads, done=current.table.receipts()):
        current.merge(readings.filter(load.covers()), load.receipt)
    return current.table.read().drop("observed_day")


class CurrentReadings:
    """Table of the latest reading per site, metric and observation time.

    Withdrawals are kept as tombstones, so an older reading that arrives late cannot restore the
    value. This makes merges idempotent and independent of load order.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = CURRENT_READINGS.at(spark, output_dir)
        self.quarantine = QUARANTINE.at(spark, output_dir)

    def merge(self, readings: DataFrame, receipt: Receipt | None = None) -> None:
        """Upsert one load, scanning it once and rewriting only the affected day partitions."""
        # Readings with an incomplete key are deduplicated only against their own copies.
        keyed = readings.withColumn(
            "reject_id", when(~all_not_null(*POINT_KEY), col("reading_id"))
        )
        deduplicated = get_latest_per_key(
            keyed, [*POINT_KEY, "reject_id"], ARRIVAL_ORDER, ["metric_value"]
        )
        routes = {
            "rejected": all_not_null("reject_id"),
            "late": self.table.in_stored_partition(),
            "fresh": lit(True),
        }
        routed = (
            _to_table_rows(deduplicated)
            .withColumn("part", first_matching_condition(routes))
            .drop("reject_id")
        )
        with scratch_scope():
            staged = materialize(routed, partition_by="part")
            rejected, late, new_rows = (
                staged.filter(col("part") == route).drop("part") for route in routes
            )
            rejected = rejected.withColumn("reason", missing_key_reason())
            self.quarantine.append_unseen(rejected, "reading_id")
            affected_days = self.table.partitions_of(late)
            # Rows in new partitions cannot conflict with existing rows, so they skip the merge.
            output = new_rows.hint("rebalance", "observed_day")
            if affected_days:
                output = output.unionByName(
                    _merge_latest_readings(self.table.read(affected_days), late)
                )
            self.table.replace(output, affected_days, receipt)


def _merge_latest_readings(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest row per key from both inputs, clustered so each task writes few days."""
    if not can_broadcast(updates):
        # Keys are unique on each side, so one range shuffle on time both groups and clusters rows.
        combined = existing.unionByName(updates).repartitionByRange(
            *reversed(POINT_KEY)
        )
        return _to_table_rows(get_latest_readings(combined))
    # Broadcast the keys of a small load so that unmatched rows are rewritten without a shuffle.
    update_keys = broadcast(updates.select(*POINT_KEY))
    matched, unmatched = (
        existing.join(update_keys, list(POINT_KEY), how) for how in ("semi", "anti")
    )
    latest = _to_table_rows(get_latest_readings(matched.unionByName(updates)))
    return unmatched.unionByName(latest.hint("rebalance", "observed_day"))


def _to_table_rows(readings: DataFrame) -> DataFrame:
    return readings.withColumns(
        {
            "withdrawn": col("metric_value").isNull(),
            "observed_day": day_of("observed_at"),
        }
    )
