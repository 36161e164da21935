"""Classify carts as converted or abandoned."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    struct,
    when,
)

from tallymill.functions import all_not_null
from tallymill.functions.text import normalise_text
from tallymill.functions.times import (
    EPOCH,
    HOUR,
    MICROSECOND,
    timestamp_literal,
    week_of,
)
from tallymill.operators.asof import as_of_join
from tallymill.sources.loads import DEFAULT_LOADS
from tallymill.sources.stored import Receipt, StoredTable, TableSpec
from tallymill.streaming.copies import DistinctEventsJob
from tallymill.streaming.punctuality import (
    OPEN_PARTITION,
    Horizon,
    classify_timing_error,
)

CONVERSION_WINDOW = HOUR

PURCHASES = TableSpec(
    "cart_outcomes_purchases",
    "event_id bigint, user_id bigint, occurred_at timestamp_ntz, amount decimal(12,2), week date",
    partition_by="week",
)
QUARANTINED_CART_EVENTS = TableSpec(
    "cart_events_set_aside",
    "event_id bigint, user_id bigint, event_name string, occurred_at timestamp_ntz, "
    "received_at timestamp_ntz, amount decimal(12,2), reason string",
)


def stream_abandoned_carts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_LOADS,
) -> DataFrame:
    """Replay usage events as a stream and match each cart with a purchase within the next hour.

    The log is split by arrival time into `batches` batches, or more if it is very large.
    """
    return CartOutcomes(spark, input_dir, output_dir).replay(batches)


class CartOutcomes(DistinctEventsJob):
    """Matches each on-time cart to its user's next on-time purchase within an hour, if any.

    A cart stays in the open partition with a provisional outcome until the watermark passes its
    conversion window, then moves to its weekly partition. A purchase arriving after that causes the
    week to be recomputed. Events with no user or a timing error are quarantined with a reason.
    """

    COLUMNS = (
        "event_id",
        "user_id",
        "event_name",
        "occurred_at",
        "received_at",
        "amount",
    )
    OUTPUT = TableSpec(
        "cart_outcomes",
        "cart_event_id bigint, user_id bigint, cart_at timestamp_ntz, purchase_event_id bigint, "
        "purchased_at timestamp_ntz, amount decimal(12,2), is_abandoned boolean, final_week date",
        partition_by="final_week",
    )

    @cached_property
    def set_aside(self) -> StoredTable:
        """The quarantine table for rejected events."""
        return QUARANTINED_CART_EVENTS.at(self.spark, self.output_dir)

    def merge_new(self, events: DataFrame, receipt: Receipt) -> None:
        reject_reason = coalesce(
            when(~all_not_null("user_id"), "no_user"), classify_timing_error()
        )
        rejected_df = events.withColumn("reason", reject_reason).filter(
            all_not_null("reason")
        )
        self.set_aside.append_batch(rejected_df, receipt)
        carts, purchases = (
            events.filter(
                reject_reason.isNull() & (normalise_text("event_name") == event_name)
            )
            for event_name in ("cart", "purchase")
        )
        self._purchases.append_batch(
            purchases.withColumn("week", week_of("occurred_at")), receipt
        )

        watermark = Horizon.of(self.table, events)
        event_time = col("occurred_at")
        cart_weeks = explode(
            array(week_of(event_time - CONVERSION_WINDOW), week_of(event_time))
        ).alias("final_week")
        late_purchases = purchases.filter(watermark.had_passed(event_time))
        affected_partitions = [
            OPEN_PARTITION,
            *self.table.partitions_of(late_purchases.select(cart_weeks)),
        ]
        carts = self.table.read(affected_partitions)[
            "cart_event_id", "user_id", "cart_at"
        ].union(carts["event_id", "user_id", "occurred_at"])
        final_week = when(
            watermark.has_passed(col("cart_at") + CONVERSION_WINDOW), week_of("cart_at")
        )
        outcomes = _match_next_purchase(carts, self._purchases_near(carts)).withColumn(
            "final_week", final_week
        )
        self.table.replace(
            outcomes, affected_partitions, {**receipt, **watermark.receipt}
        )

    @cached_property
    def _purchases(self) -> StoredTable:
        return PURCHASES.at(self.spark, self.output_dir)

    def _purchases_near(self, carts: DataFrame) -> DataFrame:
        cart_at = col("cart_at")
        weeks = collect_set(week_of(cart_at)), collect_set(
            week_of(cart_at + CONVERSION_WINDOW)
        )
        min_cart_at, weeks = carts.agg(F.min(cart_at), array_union(*weeks)).first()
        purchases = self._purchases.read(weeks)
        return purchases.filter(
            col("occurred_at") > timestamp_literal(min_cart_at or EPOCH)
        )


def _match_next_purchase(carts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Find each cart's next purchase with an as-of join on reversed time, avoiding a range join."""

    def reverse_time(timestamp: Column) -> Column:
        return timestamp_literal(EPOCH) - (timestamp - timestamp_literal(EPOCH))

    deduped_purchases = purchases.groupBy(
        "user_id", reverse_time(col("occurred_at")).alias("back")
    ).agg(F.min(struct("event_id", "occurred_at", "amount")).alias("next"))
    carts = carts.withColumn("back", reverse_time(col("cart_at") + MICROSECOND))
    purchase = when(
        col("next.occurred_at") <= col("cart_at") + CONVERSION_WINDOW, col("next")
    )
    return as_of_join(
        carts, deduped_purchases, ["user_id"], "back", "back"
    ).withColumns(
        {
            "purchase_event_id": purchase["event_id"],
            "purchased_at": purchase["occurred_at"],
            "amount": purchase["amount"],
            "is_abandoned": purchase.isNull(),
        }
    )
