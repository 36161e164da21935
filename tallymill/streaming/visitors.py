"""Streaming approximate count of distinct users per hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union_agg

from tallymill.functions import all_not_null
from tallymill.functions.times import HOUR, floor_time, week_of
from tallymill.sources.loads import DEFAULT_LOADS
from tallymill.sources.stored import Receipt, TableSpec
from tallymill.streaming.job import StreamJob
from tallymill.streaming.punctuality import classify_timing_error

SKETCH_BITS = 14


def stream_active_users(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_LOADS,
) -> DataFrame:
    """Replay usage events as a stream and estimate distinct users per hour and platform.

    The log is split by arrival time into `batches` micro-batches, or more if it is very large.
    """
    return HourlyUsers(spark, input_dir, output_dir).replay(batches)


class HourlyUsers(StreamJob):
    """Estimate distinct users with an on-time event per clock hour and platform, within about 1%.

    The table stores one HyperLogLog sketch of at most 16 KB per hour and platform, regardless of
    cardinality. Sketches are unaffected by duplicates or event order, so no deduplication state
    is needed.
    """

    LOG = "usage_events"
    COLUMNS = ("user_id", "device", "occurred_at", "received_at")
    OUTPUT = TableSpec(
        "hourly_users",
        "window_start timestamp_ntz, platform string, user_estimate bigint, users binary, "
        "window_week date",
        partition_by="window_week",
    )

    def condense(self, batch: DataFrame) -> DataFrame:
        return _add_user_estimates(
            batch.filter(all_not_null("user_id") & classify_timing_error().isNull())
            .groupBy(
                floor_time("occurred_at", HOUR).alias("window_start"), "device.platform"
            )
            .agg(hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))
        )

    def merge(self, batch: DataFrame, commit_metadata: Receipt) -> None:
        self.table.upsert(batch, _merge_sketches, commit_metadata)

    def result(self) -> DataFrame:
        return super().result().drop("users")


def _merge_sketches(sketches: DataFrame) -> DataFrame:
    grouped = sketches.groupBy("window_start", "platform")
    return _add_user_estimates(grouped.agg(hll_union_agg("users").alias("users")))


def _add_user_estimates(sketches: DataFrame) -> DataFrame:
    return sketches.withColumns(
        {
            "user_estimate": hll_sketch_estimate("users"),
            "window_week": week_of("window_start"),
        }
    )
