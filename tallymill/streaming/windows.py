"""One-hour sliding window metrics per event name."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallymill.functions import all_not_null
from tallymill.functions.text import normalise_text
from tallymill.functions.times import HOUR, format_duration, floor_time, week_of
from tallymill.operators import build_aggregates
from tallymill.sources.loads import DEFAULT_LOADS
from tallymill.sources.stored import Receipt, StoredTable, TableSpec
from tallymill.streaming.copies import DistinctEventsJob
from tallymill.streaming.punctuality import classify_timing_error

WINDOW_DURATION = HOUR
SLIDE_DURATION = timedelta(minutes=15)
_AGGREGATIONS = {"event_count": F.sum, "amount_sum": F.sum, "max_latency_ms": F.max}

REJECTED_EVENTS = TableSpec(
    "events_set_aside",
    "event_id bigint, event_name string, occurred_at timestamp_ntz, received_at timestamp_ntz, "
    "latency_ms int, amount decimal(12,2), reason string",
)


def stream_window_metrics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_LOADS,
) -> DataFrame:
    """Replay usage events as a stream and aggregate them into one-hour windows sliding by 15 minutes.

    The log is split by arrival time into `batches` micro-batches, or more if it is very large.
    """
    return WindowMetrics(spark, input_dir, output_dir).replay(batches)


class WindowMetrics(DistinctEventsJob):
    """Compute count, total amount and max latency of deduplicated events per window and event name.

    Each batch is upserted into the stored windows, so the latest ones are visible while still open.
    Events with a timing error are written to a rejected events table with the reason.
    """

    COLUMNS = (
        "event_id",
        "event_name",
        "occurred_at",
        "received_at",
        "latency_ms",
        "amount",
    )
    OUTPUT = TableSpec(
        "window_metrics",
        "window_start timestamp_ntz, event_name string, event_count bigint, "
        "amount_sum decimal(22,2), max_latency_ms int, window_week date",
        partition_by="window_week",
    )

    @cached_property
    def set_aside(self) -> StoredTable:
        """The table of events rejected for a timing error."""
        return REJECTED_EVENTS.at(self.spark, self.output_dir)

    def merge_new(self, events: DataFrame, commit_metadata: Receipt) -> None:
        events = events.withColumn("reason", classify_timing_error())
        self.set_aside.append_batch(
            events.filter(all_not_null("reason")), commit_metadata
        )
        self.table.upsert(
            _aggregate_by_window(events.filter(~all_not_null("reason"))),
            _merge_window_aggregates,
            commit_metadata,
        )


def _aggregate_by_window(events: DataFrame) -> DataFrame:
    """Pre-aggregate events per slide interval, so only partial aggregates fan out to each window."""
    slide_aggregates = events.groupBy(
        floor_time("occurred_at", SLIDE_DURATION).alias("step"),
        normalise_text("event_name").alias("event_name"),
    ).agg(
        count("*").alias("event_count"),
        F.sum("amount").alias("amount_sum"),
        F.max("latency_ms").alias("max_latency_ms"),
    )
    window = F.window(
        "step", format_duration(WINDOW_DURATION), format_duration(SLIDE_DURATION)
    )
    windows = slide_aggregates.select(
        window["start"].alias("window_start"), "event_name", *_AGGREGATIONS
    )
    return windows.withColumn("window_week", week_of("window_start"))


def _merge_window_aggregates(windows: DataFrame) -> DataFrame:
    return windows.groupBy("window_week", "window_start", "event_name").agg(
        *build_aggregates(_AGGREGATIONS)
    )
