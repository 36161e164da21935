"""A star schema of usage events for reporting tools, with stable surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tallymill.functions.times import day_of
from tallymill.operators.running import with_prefix_sums
from tallymill.operators.skew import lookup_join
from tallymill.sources.inputs import read_table
from tallymill.sources.loads import DEFAULT_LOADS, plan_loads
from tallymill.sources.stored import Receipt, StoredTable, TableSpec
from tallymill.sources.workspace import materialize, resolve_output_dir, scratch_scope

SITE_DIMENSION = TableSpec(
    "site_dimension",
    "site_key bigint, site_id bigint, site_name string, is_placeholder boolean",
)
PAGE_DIMENSION = TableSpec("page_dimension", "page_key bigint, page_path string")
DEVICE_DIMENSION = TableSpec(
    "device_dimension", "device_key bigint, platform string, app_version string"
)
USAGE_FACTS = TableSpec(
    "usage_facts",
    "event_id bigint, user_id bigint, event_name string, occurred_at timestamp_ntz, "
    "latency_ms int, amount decimal(12,2), site_key bigint, page_key bigint, device_key bigint, "
    "received_day date",
    partition_by="received_day",
)


def load_usage_mart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Load usage events into a fact table with site, page and device dimensions.

    Arrival days not yet in the mart are loaded incrementally in `loads` batches. Each batch assigns
    the next surrogate keys to new sites, pages and devices, using exact, null-safe comparison.
    A site missing from the `sites` table gets a placeholder row, which keeps its key when the site
    is registered later. Returns all facts, deduplicated by event and joined to their dimensions.
    """
    events = read_table(spark, input_dir, "usage_events")
    mart = UsageMart(
        read_table(spark, input_dir, "sites"), resolve_output_dir(spark, output_dir)
    )
    mart.refresh_sites()
    for load in plan_loads(events, loads, done=mart.facts.receipts()):
        mart.load(events.filter(load.covers()), load.receipt)
    return mart.read()


class UsageMart:
    """The fact table and its dimensions. Loads are idempotent and may overlap or be out of order."""

    def __init__(self, sites: DataFrame, output_dir: str):
        spark = sites.sparkSession
        self._register = sites.select("site_id", "site_name")
        self.facts = USAGE_FACTS.at(spark, output_dir)
        self._sites = _Dimension(
            SITE_DIMENSION.at(spark, output_dir), "site_key", ["site_id"]
        )
        self._dimensions = (
            self._sites,
            _Dimension(PAGE_DIMENSION.at(spark, output_dir), "page_key", ["page_path"]),
            _Dimension(
                DEVICE_DIMENSION.at(spark, output_dir),
                "device_key",
                ["platform", "app_version"],
            ),
        )

    def load(self, events: DataFrame, receipt: Receipt | None = None) -> None:
        """Append new events, committing dimension rows first to preserve referential integrity."""
        events = events.select(
            "*", "device.*", day_of("received_at").alias("received_day")
        )
        # Duplicates of an event share its arrival time, so other partitions need not be scanned.
        loaded_ids = self.facts.read(self.facts.partitions_of(events)).select(
            "event_id"
        )
        new_events = (
            events.drop("device")
            .dropDuplicates(["event_id"])
            .join(loaded_ids, "event_id", "anti")
        )
        with scratch_scope():
            facts = new_events = materialize(new_events)
            for dimension in self._dimensions:
                members = dimension.new_members(new_events)
                if not members.isEmpty():
                    dim_rows = (
                        self._named(members) if dimension is self._sites else members
                    )
                    dimension.table.append(dim_rows)
                facts = dimension.with_keys(facts)
            facts = materialize(facts.hint("rebalance", "received_day"))
            for dimension in self._dimensions:
                dimension.check(facts)
            self.facts.append(facts, receipt)

    def refresh_sites(self) -> None:
        """Sync the site dimension's names and placeholder flags with the `sites` table."""
        existing = self._sites.table.read()
        updated = self._named(existing.select("site_key", "site_id")).select(
            existing.columns
        )
        if not updated.exceptAll(existing).isEmpty():
            self._sites.table.replace(updated)

    def read(self) -> DataFrame:
        """Return the facts joined with their dimension attributes."""
        facts = self.facts.read().drop("received_day")
        for dimension in self._dimensions:
            members = dimension.table.read()
            columns = [*facts.columns, *members.drop(dimension.key).columns]
            facts = lookup_join(facts, members, [dimension.key]).select(columns)
        return facts

    def _named(self, members: DataFrame) -> DataFrame:
        registered_sites = self._register.withColumn("is_placeholder", lit(False))
        return members.join(registered_sites, "site_id", "left").fillna(
            {"is_placeholder": True}
        )


class _Dimension:
    """A dimension table that assigns a surrogate `key` to each member (distinct natural key)."""

    def __init__(self, table: StoredTable, key: str, natural_key: Sequence[str]):
        self.table = table
        self.key = key
        self._columns = natural_key

    def new_members(self, events: DataFrame) -> DataFrame:
        """Return the unseen members in `events`, with keys continuing from the current maximum."""
        existing = self.table.read()
        max_key = existing.agg(F.max(self.key)).first()[0] or 0
        members = events.select(self._member()).distinct()
        members = members.join(existing.select(self._member()), "member", "left_anti")
        numbered = with_prefix_sums(members, [], ["member"], {self.key: lit(1)})
        return numbered.select((max_key + col(self.key)).alias(self.key), "member.*")

    def with_keys(self, events: DataFrame) -> DataFrame:
        """Replace the natural key columns of `events` with the surrogate key."""
        key_lookup = self.table.read().select(self._member(), self.key)
        events = events.select("*", self._member()).drop(*self._columns)
        return lookup_join(events, key_lookup, ["member"], "left").drop("member")

    def check(self, facts: DataFrame) -> None:
        """Raise unless every foreign key in `facts` matches exactly one dimension row."""
        key_counts = self.table.read().groupBy(self.key).count()
        fact_keys = facts.select(self.key).distinct().join(key_counts, self.key, "left")
        if violation := fact_keys.filter(~col("count").eqNullSafe(1)).first():
            key, count = violation
            raise RuntimeError(
                f"{self.table.path} has {count or 0} members for the key {key}"
            )

    def _member(self) -> Column:
        """Return the natural key as a struct, which makes joins on it null-safe."""
        return struct(*self._columns).alias("member")
