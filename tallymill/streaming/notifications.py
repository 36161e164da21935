"""Emit notifications for threshold breaches as readings arrive."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    exists,
    explode,
    lit,
    struct,
    transform,
)

from tallymill.functions import all_not_null
from tallymill.functions.times import DAY, floor_time, week_of
from tallymill.operators.points import ARRIVAL_ORDER, SERIES_KEY
from tallymill.operators.rules import apply_alert_rules
from tallymill.operators.skew import lookup_join
from tallymill.operators.throttle import throttle
from tallymill.sources.inputs import read_table
from tallymill.sources.loads import DEFAULT_LOADS
from tallymill.sources.stored import Receipt, StoredTable, TableSpec
from tallymill.sources.workspace import materialize
from tallymill.streaming.job import StreamJob

SUPPRESSION_PERIOD = DAY
_ALERT_KEY = ("rule_id", "site_id")

_BREACH_COLUMNS = (
    "rule_id bigint, reading_id bigint, site_id bigint, received_at timestamp_ntz, "
    "metric_value decimal(18,3), severity string"
)
REJECTED_BREACHES = TableSpec("breaches_set_aside", f"{_BREACH_COLUMNS}, reason string")


def stream_threshold_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_LOADS,
) -> DataFrame:
    """Replay readings as a stream and alert on breaches, at most once in 24 hours per rule and site.

    The log is split by arrival time into `batches` batches, or more if it is very large.
    """
    return ThresholdAlerts(spark, input_dir, output_dir).replay(batches)


class ThresholdAlerts(StreamJob):
    """Appends a notification for a breach unless its rule and site had one in the last 24 hours.

    Each reading is evaluated on arrival against the current rules; a correction does not retract a
    notification. The stored notifications are the only state, so suppression periods always stay
    consistent with them.

    A breach may arrive out of order, after a notification that it would have suppressed. Since that
    notification cannot be retracted, the breach is quarantined with the reason 'overtaken'.
    """

    LOG = "readings"
    COLUMNS = (*SERIES_KEY, *ARRIVAL_ORDER, "metric_value")
    OUTPUT = TableSpec(
        "notifications",
        f"{_BREACH_COLUMNS}, received_week date",
        partition_by="received_week",
    )
    ORDER_MATTERS = True

    @cached_property
    def set_aside(self) -> StoredTable:
        """The quarantine table for out-of-order breaches."""
        return REJECTED_BREACHES.at(self.spark, self.output_dir)

    def condense(self, batch: DataFrame) -> DataFrame:
        valid_df = batch.filter(all_not_null(*SERIES_KEY, "metric_value"))
        evaluated_df = apply_alert_rules(
            valid_df, read_table(self.spark, self.input_dir, "alert_rules")
        )
        return evaluated_df.filter("breaches").select(
            *_ALERT_KEY, *ARRIVAL_ORDER, "metric_value", "severity"
        )

    def merge(self, batch: DataFrame, receipt: Receipt) -> None:
        breach = struct(*ARRIVAL_ORDER)
        unsuppressed_df = materialize(
            self._with_sent_nearby(batch)
            .filter(~exists("sent", lambda sent: _suppresses(sent, breach)))
            .withColumn(
                "overtaken", exists("sent", lambda sent: _suppresses(breach, sent))
            )
            .drop("sent")
        )
        out_of_order_df = unsuppressed_df.filter("overtaken").withColumn(
            "reason", lit("overtaken")
        )
        if not out_of_order_df.isEmpty():
            self.set_aside.append_unseen(
                out_of_order_df.distinct(), "rule_id", "reading_id"
            )
        notifications_df = throttle(
            unsuppressed_df.filter("NOT overtaken"),
            _ALERT_KEY,
            ARRIVAL_ORDER,
            SUPPRESSION_PERIOD,
        )
        self.table.append_batch(
            notifications_df.withColumn("received_week", week_of("received_at")),
            receipt,
        )

    def _with_sent_nearby(self, breaches: DataFrame) -> DataFrame:
        """Add `sent`: the key's notifications in the same and adjacent periods (at most three)."""
        period = floor_time("received_at", SUPPRESSION_PERIOD)
        nearby_periods = array(
            period - SUPPRESSION_PERIOD, period, period + SUPPRESSION_PERIOD
        )
        weeks_df = breaches.select(
            explode(transform(nearby_periods, week_of)).alias("received_week")
        )
        sent_df = (
            self.table.read(self.table.partitions_of(weeks_df))
            .withColumn("period", explode(nearby_periods))
            .groupBy(*_ALERT_KEY, "period")
            .agg(collect_list(struct(*ARRIVAL_ORDER)).alias("sent"))
        )
        joined_df = lookup_join(
            breaches.withColumn("period", period),
            sent_df,
            [*_ALERT_KEY, "period"],
            "left",
        )
        return joined_df.withColumn("sent", coalesce("sent", array())).drop("period")


def _suppresses(first: Column, second: Column) -> Column:
    """Return whether `second` falls in the suppression period of a notification for `first`."""
    return (first <= second) & (
        second["received_at"] < first["received_at"] + SUPPRESSION_PERIOD
    )
