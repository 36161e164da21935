"""Deduplicate usage events within and across micro-batches."""

from abc import abstractmethod
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallymill.functions.times import timestamp_literal, week_of
from tallymill.sources.stored import Receipt, StoredTable, TableSpec
from tallymill.sources.workspace import materialize
from tallymill.streaming.job import StreamJob


class DistinctEventsJob(StreamJob):
    """Base class for jobs that process deduplicated usage events.

    Seen event IDs are stored with their arrival time. Duplicates share that time, so each batch is
    compared only with the IDs in its own time range, and no ID ever needs to be evicted.
    """

    LOG = "usage_events"

    @abstractmethod
    def merge_new(self, events: DataFrame, receipt: Receipt) -> None:
        """Merge previously unseen events. The final write must commit `receipt` to the table."""

    def condense(self, batch: DataFrame) -> DataFrame:
        return batch.distinct()

    def merge(self, batch: DataFrame, receipt: Receipt) -> None:
        received_at = col("received_at")
        received_week = week_of("received_at")
        weekly_bounds_df = batch.groupBy(received_week).agg(
            F.min(received_at), F.max(received_at)
        )
        filters_by_week = {
            week_start: received_at.between(
                timestamp_literal(min_ts), timestamp_literal(max_ts)
            )
            for week_start, min_ts, max_ts in weekly_bounds_df.collect()
            if self._seen.folders([week_start])
        }
        if filters_by_week:
            # On a retry, this batch's own IDs may already be stored, so exclude them.
            seen_df = self._seen.read(filters_by_week).filter(
                col("batch") < receipt["batch"]
            )
            seen_df = seen_df.filter(reduce(or_, filters_by_week.values()))
            if not seen_df.isEmpty():
                batch = materialize(batch.join(seen_df, "event_id", "left_anti"))
                if batch.isEmpty():
                    return
        metadata_cols = {"batch": lit(receipt["batch"]), "received_week": received_week}
        self._seen.append_batch(batch.withColumns(metadata_cols), receipt)
        self.merge_new(batch, receipt)

    @cached_property
    def _seen(self) -> StoredTable:
        schema = "event_id bigint, received_at timestamp_ntz, batch bigint, received_week date"
        spec = TableSpec(
            f"{self.OUTPUT.name}_seen", schema, partition_by="received_week"
        )
        return spec.at(self.spark, self.output_dir)
