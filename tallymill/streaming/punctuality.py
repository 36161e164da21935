"""Lateness checks for usage events, and the watermark that determines when results are final."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymill.functions import first_matching_condition
from tallymill.functions.times import HOUR, epoch_micros, to_micros
from tallymill.sources.stored import Receipt, StoredTable

MAX_DELAY = HOUR

# Expected bound on how far out of arrival order files are. Files beyond it are still processed,
# at a higher cost.
OUT_OF_ORDER_TOLERANCE = HOUR

# Partition value for rows that the watermark has not passed yet.
OPEN_PARTITION = None


def classify_timing_error() -> Column:
    """Return 'no_time', 'early' or 'late' for an event with a timing error, or null if on time.

    The check uses only the event's own timestamps, so it is independent of batch boundaries.
    """
    occurred_at = col("occurred_at")
    received_at = col("received_at")
    return first_matching_condition(
        {
            "no_time": occurred_at.isNull(),
            "early": received_at < occurred_at,
            "late": received_at > occurred_at + MAX_DELAY,
        }
    )


@dataclass(frozen=True)
class Horizon:
    """The event-time watermark before and after a batch, in epoch microseconds.

    No more on-time events are expected before the watermark. Results older than it are stored
    separately, so a typical batch recomputes only the few that are still open.
    """

    before: int
    after: int

    @classmethod
    def of(cls, table: StoredTable, batch: DataFrame) -> "Horizon":
        """Advance the watermark last committed to `table` using a non-empty batch."""
        previous = table.receipts().get("horizon", -(2**63))
        (max_received,) = batch.agg(F.max(epoch_micros("received_at"))).first()
        return cls(
            previous,
            max(previous, max_received - to_micros(MAX_DELAY + OUT_OF_ORDER_TOLERANCE)),
        )

    @property
    def receipt(self) -> Receipt:
        """Commit metadata that records the new watermark with the batch."""
        return {"horizon": self.after}

    def had_passed(self, timestamp: Column) -> Column:
        """Return whether `timestamp` is older than the watermark before the batch."""
        return epoch_micros(timestamp) < self.before

    def has_passed(self, timestamp: Column) -> Column:
        """Return whether `timestamp` is older than the watermark after the batch."""
        return epoch_micros(timestamp) < self.after
