"""Inboxes: landing directories that receive a log's Parquet files, mostly in arrival order."""

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, when
from pyspark.sql.types import StructType

from tallymill.functions.times import day_of
from tallymill.sources.files import Folder, ScratchFolder
from tallymill.sources.loads import LoadBatch, plan_loads
from tallymill.sources.stored import Receipt

# Target load size. A replay adds loads as needed to stay near it.
ROWS_PER_LOAD = 200_000_000

_MANIFEST_FILE = "_receipt.json"


def read_inbox_stream(
    spark: SparkSession, inbox: str, schema: StructType, max_batch_bytes: int | None
) -> DataFrame:
    """Stream the files under `inbox` recursively, oldest first, with an optional batch size cap."""
    reader = spark.readStream.schema(schema)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(inbox, recursiveFileLookup=True)


def replay_log_to_inbox(
    log_df: DataFrame, inbox: Folder, num_batches: int
) -> Iterator[str]:
    """Copy the undelivered rows of a stored log into `inbox`, yielding each new subdirectory.

    Each subdirectory has a manifest of the per-day row counts delivered so far. This lets an
    interrupted replay resume, and deliver only the new rows of a day that has since grown.
    """
    existing_loads = inbox.names()
    delivered_counts = _read_delivered_counts(inbox)
    loads = dict(
        enumerate(
            plan_loads(log_df, num_batches, delivered_counts, ROWS_PER_LOAD),
            len(existing_loads),
        )
    )
    if not loads:
        return

    received_day = day_of("received_at")
    load_id_col = coalesce(
        *(
            when(received_day <= max(load.day_rows), load_id)
            for load_id, load in loads.items()
        )
    )
    pending_days = LoadBatch(
        {day: count for load in loads.values() for day, count in load.day_rows.items()}
    )
    staging_dir = ScratchFolder(log_df.sparkSession, inbox / "_staging")
    try:
        undelivered_df = _get_undelivered_rows(
            log_df, inbox, pending_days, delivered_counts
        ).withColumn("load", load_id_col)
        undelivered_df.write.partitionBy("load").parquet(staging_dir / "log")
        for load_id, load in loads.items():
            staging_dir.create_text(
                f"log/load={load_id}/{_MANIFEST_FILE}", json.dumps(load.receipt)
            )
            staging_dir.move(
                f"log/load={load_id}", load_dir := inbox / f"load-{load_id:06d}"
            )
            yield load_dir
    finally:
        staging_dir.remove()


def _read_delivered_counts(inbox: Folder) -> Receipt:
    manifests = (
        json.loads(inbox.read_text(f"{name}/{_MANIFEST_FILE}"))
        for name in inbox.names()
    )
    return {day: count for manifest in manifests for day, count in manifest.items()}


def _get_undelivered_rows(
    log_df: DataFrame, inbox: Folder, pending_days: LoadBatch, delivered_counts: Receipt
) -> DataFrame:
    """Return undelivered rows for `pending_days`, diffing only partially delivered days."""
    pending_df = log_df.filter(pending_days.covers())
    partial_days = LoadBatch(
        {
            day: count
            for day, count in pending_days.day_rows.items()
            if day.isoformat() in delivered_counts
        }
    )
    if not partial_days.day_rows:
        return pending_df
    delivered_df = log_df.sparkSession.read.schema(log_df.schema).parquet(
        inbox.path, recursiveFileLookup=True
    )
    delta_df = pending_df.filter(partial_days.covers()).exceptAll(
        delivered_df.filter(partial_days.covers())
    )
    return pending_df.filter(~partial_days.covers()).union(delta_df)
