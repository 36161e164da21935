"""Streaming sessionization of usage events that may be duplicated or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tallymill.functions import all_not_null
from tallymill.functions.times import timestamp_literal, week_of
from tallymill.operators.sessions import SESSION_GAP, sessionize
from tallymill.sources.loads import DEFAULT_LOADS
from tallymill.sources.stored import PartitionValue, Receipt, TableSpec
from tallymill.streaming.copies import DistinctEventsJob
from tallymill.streaming.punctuality import (
    OPEN_PARTITION,
    Horizon,
    classify_timing_error,
)


def stream_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_LOADS,
) -> DataFrame:
    """Replay usage events as a stream and build user sessions with a 30-minute inactivity gap.

    The log is split by arrival time into `batches` micro-batches, or more if it is very large.
    """
    return UserSessions(spark, input_dir, output_dir).replay(batches)


class UserSessions(DistinctEventsJob):
    """Sessionize deduplicated, on-time events, tracking each session's entry page and amount.

    Each batch recomputes the open sessions and moves closed ones to their weekly partition. An
    event behind the watermark reopens the partitions of any sessions it could extend or merge.
    Spark's `session_window` is not used because it would not emit open sessions and would sort
    all of a bot's events in a single task.
    """

    COLUMNS = (
        "event_id",
        "user_id",
        "occurred_at",
        "received_at",
        "amount",
        "page_path",
    )
    OUTPUT = TableSpec(
        "user_sessions",
        "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
        "event_count bigint, entry_page string, amount_sum decimal(22,2), "
        "entry_event_id bigint, closed_week date",
        partition_by="closed_week",
    )

    def condense(self, batch: DataFrame) -> DataFrame:
        return super().condense(
            batch.filter(all_not_null("user_id") & classify_timing_error().isNull())
        )

    def merge_new(self, events: DataFrame, commit_metadata: Receipt) -> None:
        watermark = Horizon.of(self.table, events)
        affected_partitions = [
            OPEN_PARTITION,
            *self._weeks_near(events.filter(watermark.had_passed(col("occurred_at")))),
        ]
        entry = struct("session_start", "entry_event_id", "entry_page")
        events = events.select(
            "user_id",
            col("occurred_at").alias("session_start"),
            lit(1).alias("event_count"),
            col("page_path").alias("entry_page"),
            col("amount").alias("amount_sum"),
            col("event_id").alias("entry_event_id"),
        )
        sessions = sessionize(
            events.withColumn("entry", entry),
            keys=["user_id"],
            time="session_start",
            measures={"event_count": F.sum, "amount_sum": F.sum, "entry": F.min},
            earlier_sessions=self.table.read(affected_partitions).withColumn(
                "entry", entry
            ),
        )
        is_closed = watermark.has_passed(col("session_end") + SESSION_GAP)
        closed_week = when(is_closed, week_of("session_end")).alias("closed_week")
        output_df = sessions.select(
            "*", "entry.entry_event_id", "entry.entry_page", closed_week
        )
        self.table.replace(
            output_df, affected_partitions, {**commit_metadata, **watermark.receipt}
        )

    def result(self) -> DataFrame:
        return super().result().drop("entry_event_id")

    def _weeks_near(self, out_of_order_events: DataFrame) -> list[PartitionValue]:
        """Return the partitions of closed sessions that these events could extend or merge."""
        lower_bound = F.min("occurred_at") - SESSION_GAP
        upper_bound = F.max("occurred_at") + SESSION_GAP
        (earliest,) = out_of_order_events.agg(lower_bound).first()
        if earliest is None:
            return []
        user_bounds = out_of_order_events.groupBy("user_id").agg(
            lower_bound.alias("after"), upper_bound.alias("before")
        )
        closed_sessions = self.table.read().filter(
            col("closed_week") >= week_of(timestamp_literal(earliest))
        )
        overlapping_sessions = closed_sessions.join(user_bounds, "user_id").filter(
            "session_end > after AND session_start < before"
        )
        return self.table.partitions_of(overlapping_sessions)
