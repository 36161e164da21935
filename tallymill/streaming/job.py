"""Base class for streaming jobs: startup, checkpoint recovery and exactly-once batch processing.

Jobs keep their state in stored tables rather than Spark's state store, which would confine a hot
key to one task and can only evict state by a watermark, dropping any rows that arrive behind it.
"""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.sources.files import Folder
from tallymill.sources.inputs import get_declared_schema, read_table
from tallymill.sources.stored import Receipt, TableSpec
from tallymill.sources.workspace import materialize, resolve_output_dir, scratch_scope
from tallymill.streaming.inbox import replay_log_to_inbox, read_inbox_stream

# A larger backlog is split across several micro-batches.
MAX_BATCH_BYTES = 10 << 30


class StreamJob(ABC):
    """Incrementally updates the `OUTPUT` table from the given `COLUMNS` of the input table `LOG`.

    `input_dir` contains the job's lookup tables, and the log used for replays.
    The checkpoint is stored next to the table, and the two must be kept or deleted together.
    """

    LOG: ClassVar[str]
    COLUMNS: ClassVar[tuple[str, ...]]
    OUTPUT: ClassVar[TableSpec]
    # Whether the result depends on the order in which batches arrive.
    ORDER_MATTERS: ClassVar[bool] = False

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.output_dir = resolve_output_dir(spark, output_dir)
        self.table = self.OUTPUT.at(spark, self.output_dir)

    @abstractmethod
    def condense(self, batch: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the data that `merge` needs, before it is materialized."""

    @abstractmethod
    def merge(self, batch: DataFrame, receipt: Receipt) -> None:
        """Merge a condensed, non-empty batch. The last write must commit `receipt` to the table."""

    def result(self) -> DataFrame:
        """Return the current output table without its partition column."""
        return self.table.read().drop(self.OUTPUT.partition_by)

    def start(
        self,
        inbox: str,
        every: str | None = None,
        max_batch_bytes: int | None = MAX_BATCH_BYTES,
    ) -> StreamingQuery:
        """Stream `inbox` at trigger interval `every` (e.g. '1 minute'), or else until caught up."""
        schema = get_declared_schema(self.LOG, *self.COLUMNS)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            read_inbox_stream(self.spark, inbox, schema, max_batch_bytes)
            .writeStream.option("checkpointLocation", f"{self.table.path}_checkpoint")
            .foreachBatch(self._apply)
            .trigger(**trigger)
            .start()
        )

    def run(
        self,
        inbox: str,
        every: str | None = None,
        max_batch_bytes: int | None = MAX_BATCH_BYTES,
    ) -> None:
        """Like `start`, but block until the query terminates."""
        query = self.start(inbox, every, max_batch_bytes)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def replay(self, batches: int) -> DataFrame:
        """Replay the stored log through the job, restarting from the checkpoint for each batch."""
        log_df = read_table(self.spark, self.input_dir, self.LOG, *self.COLUMNS)
        inbox = Folder(self.spark, f"{self.table.path}_inbox")
        # Loads are ordered, but the files within a load are not.
        max_batch_bytes = None if self.ORDER_MATTERS else MAX_BATCH_BYTES
        if inbox.names():
            self.run(inbox.path, max_batch_bytes=max_batch_bytes)
        for _ in replay_log_to_inbox(log_df, inbox, batches):
            self.run(inbox.path, max_batch_bytes=max_batch_bytes)
        return self.result()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.receipts().get("batch", 0) > batch_id:
            raise RuntimeError(
                f"{self.table.path} does not belong to this checkpoint: it is ahead"
            )
        receipt = {"batch": batch_id}
        if self.table.holds(receipt):
            return
        with scratch_scope():
            condensed_df = materialize(self.condense(batch), self.spark)
            if not condensed_df.isEmpty():
                self.merge(condensed_df, receipt)
