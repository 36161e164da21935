"""Purge the rows of deleted sites from the stored copies of the raw tables."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when, zeroifnull

from tallymill.functions.times import day_of, timestamp_literal
from tallymill.operators.latest import get_latest_per_key
from tallymill.operators.sites import SITE_BUCKETS, change_rejection_reason, site_bucket
from tallymill.operators.skew import lookup_join
from tallymill.sources.inputs import read_table
from tallymill.sources.schemas import INPUT_SCHEMAS
from tallymill.sources.stored import StoredTable, TableSpec
from tallymill.sources.workspace import materialize, resolve_output_dir

# Maps each table to its ingestion timestamp column.
INGESTION_TIME_COLUMNS = {
    "readings": "received_at",
    "usage_events": "received_at",
    "metric_targets": "set_at",
}
STORED_COPIES = {
    name: TableSpec(
        f"stored_{name}", f"{INPUT_SCHEMAS[name]}, site_bucket int", "site_bucket"
    )
    for name in INGESTION_TIME_COLUMNS
}
PURGE_LOG = TableSpec(
    "purge_record",
    "table_name string, site_id bigint, deleted_at timestamp_ntz, rows_removed bigint",
)

# By default, a new copy gets one bucket per ROWS_PER_BUCKET rows, capped at MAX_BUCKETS.
ROWS_PER_BUCKET, MAX_BUCKETS = 2_000_000, 4096

# A copy's receipts store its bucket count and the number of input rows processed per day.
_BUCKETS, _UNDATED = "buckets", "undated"


def purge_deleted_sites(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Purge deleted sites from stored copies of readings, events and targets, with an audit log.

    A site is deleted if its latest change is a delete. The first run copies each table in full,
    partitioned by site into `buckets`; later runs append only new rows, excluding deleted sites.
    Only buckets that contain a deleted site are rewritten, and each table is then read back for
    verification. The log counts each removed or excluded row once, and a reactivated site has its
    rows restored. Returns the row counts in the input and in the copy, per table and site.

    As with any superseded version, the old files remain until a retention job removes them.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    changes = read_table(spark, input_dir, "site_changes").filter(
        change_rejection_reason().isNull()
    )
    latest_changes = get_latest_per_key(
        changes, ["site_id"], ["changed_at", "received_at", "change_id"], ["op"]
    )
    deletes = latest_changes.filter(col("op") == "delete")
    deleted_sites = materialize(
        deletes.select("site_id", col("changed_at").alias("deleted_at"))
    )

    counts = []
    for name, spec in STORED_COPIES.items():
        source_df = read_table(spark, input_dir, name)
        table_copy = _AppendOnlyCopy(
            spec.at(spark, output_dir),
            source_df,
            INGESTION_TIME_COLUMNS[name],
            deleted_sites,
        )
        table_copy.catch_up(buckets)
        counts.append(table_copy.purge().select(lit(name).alias("table_name"), "*"))
        _update_purge_log(counts[-1], PURGE_LOG.at(spark, output_dir))
    return reduce(DataFrame.union, counts)


def _update_purge_log(counts: DataFrame, log_table: StoredTable) -> None:
    """Append counts of the removed rows that have not been logged yet."""
    join_keys = ["table_name", "site_id"]
    logged_counts = (
        log_table.read()
        .groupBy(*join_keys)
        .agg(F.sum("rows_removed").alias("recorded"))
    )
    new_entries = (
        counts.filter(isnotnull("deleted_at"))
        .join(logged_counts, join_keys, "left")
        .withColumn("rows_removed", col("rows_before") - zeroifnull("recorded"))
        .filter("rows_removed > 0")
    )
    if not new_entries.isEmpty():
        log_table.append(new_entries)


class _AppendOnlyCopy:
    """Stored copy of an append-only input table."""

    def __init__(
        self,
        table: StoredTable,
        rows: DataFrame,
        ingestion_time_col: str,
        deleted_sites: DataFrame,
    ):
        self._table = table
        self._rows = rows
        self._deleted = deleted_sites
        self._added_at = col(ingestion_time_col)
        self._day = coalesce(day_of(ingestion_time_col).cast("string"), lit(_UNDATED))

    def catch_up(self, buckets: int | None) -> None:
        """Incrementally load days with new rows, or do a full refresh if any day has lost rows."""
        source_counts = dict(self._rows.groupBy(self._day).count().collect())
        loaded_counts = {
            day: count
            for day, count in self._table.receipts().items()
            if day != _BUCKETS
        }
        if not self._table.version() or any(
            source_counts.get(day, 0) < count for day, count in loaded_counts.items()
        ):
            default_buckets = min(
                max(sum(source_counts.values()) // ROWS_PER_BUCKET, SITE_BUCKETS),
                MAX_BUCKETS,
            )
            receipt = (
                dict.fromkeys(loaded_counts, 0)
                | source_counts
                | {_BUCKETS: buckets or default_buckets}
            )
            rows = (
                self._of_live_sites(self._rows) if self._table.version() else self._rows
            )
            self._table.replace(
                self._in_buckets(rows, receipt[_BUCKETS]), receipt=receipt
            )
        elif changed_days := [
            day
            for day, count in source_counts.items()
            if count != loaded_counts.get(day)
        ]:
            new_rows = self._of_live_sites(
                self._rows.filter(self._added_on(changed_days))
            )
            if partially_loaded_days := [
                day for day in changed_days if loaded_counts.get(day)
            ]:
                new_rows = new_rows.exceptAll(
                    self._stored().filter(self._added_on(partially_loaded_days))
                )
            self._table.append(self._in_buckets(new_rows), receipt=source_counts)

    def purge(self) -> DataFrame:
        """Purge deleted sites, restore reactivated ones and return verified row counts per site."""
        counts = self._counts()
        is_deleted = isnotnull("deleted_at")
        rows_after = col("rows_after")
        is_mismatched = rows_after != when(is_deleted, 0).otherwise(col("rows_before"))
        if counts.filter(is_mismatched).isEmpty():
            return counts

        sites_to_purge = counts.filter(is_mismatched & is_deleted).select("site_id")
        sites_to_restore = counts.filter(is_mismatched & ~is_deleted).select("site_id")
        if buckets := self._table.partitions_of(self._in_buckets(sites_to_purge)):
            retained_rows = lookup_join(
                self._stored(buckets), sites_to_purge, ["site_id"], "left_anti"
            )
            self._table.replace(self._in_buckets(retained_rows), buckets)
        if buckets := self._table.partitions_of(self._in_buckets(sites_to_restore)):
            source_rows = lookup_join(
                self._rows, sites_to_restore, ["site_id"], "left_semi"
            )
            missing_rows = source_rows.select(self._rows.columns).exceptAll(
                self._stored(buckets)
            )
            self._table.append(self._in_buckets(missing_rows))

        counts = self._counts()
        if not counts.filter(is_mismatched).isEmpty():
            raise RuntimeError(
                f"{self._table.path} does not hold just the rows of the live sites"
            )
        return counts

    def _counts(self) -> DataFrame:
        source_rows = self._rows.selectExpr(
            "site_id", "1 AS rows_before", "0 AS rows_after"
        )
        return materialize(
            source_rows.union(self._stored().selectExpr("site_id", "0", "1"))
            .groupBy("site_id")
            .agg(*(F.sum(name).alias(name) for name in ("rows_before", "rows_after")))
            .join(self._deleted, "site_id", "left")
            .select("site_id", "deleted_at", "rows_before", "rows_after")
        )

    def _stored(self, buckets: Sequence[int] | None = None) -> DataFrame:
        return self._table.read(buckets).select(self._rows.columns)

    def _of_live_sites(self, rows: DataFrame) -> DataFrame:
        return lookup_join(rows, self._deleted, ["site_id"], "left_anti").select(
            rows.columns
        )

    def _added_on(self, days: Sequence[str]) -> Column:
        """Build a filter for rows ingested on `days`, with a lower bound for predicate pushdown."""
        if _UNDATED in days:
            return self._day.isin(days)
        lower_bound = timestamp_literal(date.fromisoformat(min(days)))
        return (self._added_at >= lower_bound) & self._day.isin(days)

    def _in_buckets(self, rows: DataFrame, buckets: int | None = None) -> DataFrame:
        """Add `site_bucket` and rebalance on it so that each task writes to few buckets."""
        bucket_col = site_bucket(buckets or self._table.receipts()[_BUCKETS])
        return rows.select("*", bucket_col).hint("rebalance", "site_bucket")
