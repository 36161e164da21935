"""Maintain a live table of the latest value for each series."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallymill.functions import all_not_null
from tallymill.operators.latest import get_latest_per_key
from tallymill.operators.points import ARRIVAL_ORDER, POINT_KEY, SERIES_KEY
from tallymill.sources.loads import DEFAULT_LOADS
from tallymill.sources.stored import Receipt, TableSpec
from tallymill.sources.workspace import materialize
from tallymill.streaming.job import StreamJob

STALE_AFTER = timedelta(hours=48)

# Compact small batches into one directory once this many accumulate, to keep reads cheap.
MAX_RECENT_FOLDERS = 50
_RECENT_PARTITIONS = [True]


def stream_latest_values(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_LOADS,
) -> DataFrame:
    """Replay readings as a stream and return the latest value per series, flagging stale series.

    The log is split by arrival time into `batches` batches, or more if it is very large.
    """
    return LatestValues(spark, input_dir, output_dir).replay(batches)


class LatestValues(StreamJob):
    """Tracks the most recently observed reading per site and metric, regardless of arrival order.

    Future-dated readings are ignored, since they would mask valid updates for a long time.

    The table is merge-on-read: each batch appends its latest row per series with `is_recent` set,
    and `result` picks the latest overall. The table is fully compacted once the appended rows
    outnumber the compacted rows, so the amortized cost of a batch is proportional to its size.
    """

    LOG = "readings"
    COLUMNS = (*POINT_KEY, *ARRIVAL_ORDER, "metric_value")
    OUTPUT = TableSpec(
        "latest_values",
        "site_id bigint, metric_id bigint, reading_id bigint, observed_at timestamp_ntz, "
        "metric_value decimal(18,3), received_at timestamp_ntz, is_recent boolean",
        partition_by="is_recent",
    )

    def condense(self, batch: DataFrame) -> DataFrame:
        is_valid = all_not_null(*SERIES_KEY) & (
            col("observed_at") <= col("received_at")
        )
        return _get_latest_per_series(batch.filter(is_valid)).withColumn(
            "is_recent", lit(True)
        )

    def merge(self, batch: DataFrame, receipt: Receipt) -> None:
        row_counts = {"board_rows": 0, "appended_rows": 0, **self.table.receipts()}
        receipt = {
            **receipt,
            "appended_rows": row_counts["appended_rows"] + batch.count(),
        }
        if receipt["appended_rows"] > row_counts["board_rows"]:
            compacted_df = materialize(
                _get_latest_per_series(self.table.read().unionByName(batch))
            )
            receipt |= {"board_rows": compacted_df.count(), "appended_rows": 0}
            self.table.replace(
                compacted_df.withColumn("is_recent", lit(False)), receipt=receipt
            )
        elif len(self.table.folders(_RECENT_PARTITIONS)) >= MAX_RECENT_FOLDERS:
            recent_df = _get_latest_per_series(
                self.table.read(_RECENT_PARTITIONS).unionByName(batch)
            )
            self.table.replace(
                recent_df.withColumn("is_recent", lit(True)),
                _RECENT_PARTITIONS,
                receipt,
            )
        else:
            self.table.append(batch, receipt)

    def result(self) -> DataFrame:
        """Return the latest values. Staleness is computed on read to avoid rewriting idle series."""
        latest_df = _get_latest_per_series(self.table.read())
        result_df = latest_df.select(
            *SERIES_KEY, "reading_id", "observed_at", "metric_value"
        )
        stale_cutoff = result_df.select(F.max("observed_at") - STALE_AFTER).scalar()
        return result_df.withColumn("is_stale", col("observed_at") < stale_cutoff)


def _get_latest_per_series(readings: DataFrame) -> DataFrame:
    order_cols = ["observed_at", *ARRIVAL_ORDER]
    return get_latest_per_key(readings, SERIES_KEY, order_cols, ["metric_value"])
