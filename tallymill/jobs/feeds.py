"""Ingestion jobs for reports that arrive as raw JSON or CSV payloads."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymill.operators.messages import (
    select_messages_by_format,
    parse_csv_sheets,
    parse_json_reports,
)
from tallymill.sources.inputs import read_table
from tallymill.sources.stored import TableSpec
from tallymill.sources.workspace import materialize, resolve_output_dir, scratch_scope

_POINT_COLUMNS = (
    "message_id bigint, point_no int, site_id bigint, observed_at timestamp_ntz, "
    "metric_id bigint, metric_value decimal(18,3)"
)
_CELL_COLUMNS = (
    "message_id bigint, line_no int, cell_no int, site_id bigint, metric_day date, "
    "metric_id bigint, metric_value decimal(18,3)"
)
_REJECTION_COLUMNS = "status string, raw_text string, run_no int"

JSON_POINTS = TableSpec(
    "json_points", f"{_POINT_COLUMNS}, observed_month date", "observed_month"
)
JSON_QUARANTINE = TableSpec(
    "json_quarantine", f"{_POINT_COLUMNS}, {_REJECTION_COLUMNS}", "run_no"
)
CSV_CELLS = TableSpec(
    "csv_cells", f"{_CELL_COLUMNS}, metric_month date", "metric_month"
)
CSV_QUARANTINE = TableSpec(
    "csv_quarantine", f"{_CELL_COLUMNS}, {_REJECTION_COLUMNS}", "run_no"
)


def ingest_json_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse JSON reports, store valid points and quarantine invalid ones with their payload.

    Previously ingested messages are skipped. Returns all stored rows with their `status`.
    """
    ingestor = _FeedIngestor("json", parse_json_reports, JSON_POINTS, JSON_QUARANTINE)
    return ingestor.ingest(spark, input_dir, resolve_output_dir(spark, output_dir))


def ingest_csv_uploads(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse CSV sheets into one row per cell, store valid cells and quarantine invalid ones.

    Previously ingested messages are skipped. Returns all stored rows with their `status`.
    """
    ingestor = _FeedIngestor("csv", parse_csv_sheets, CSV_CELLS, CSV_QUARANTINE)
    return ingestor.ingest(spark, input_dir, resolve_output_dir(spark, output_dir))


@dataclass(frozen=True)
class _FeedIngestor:
    payload_format: str
    parse: Callable[[DataFrame, DataFrame], DataFrame]
    accepted: TableSpec
    quarantine: TableSpec

    def ingest(self, spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
        accepted_table = self.accepted.at(spark, output_dir)
        quarantine_table = self.quarantine.at(spark, output_dir)

        def read_ingested_rows(max_run_no: int) -> DataFrame:
            invalid_df = quarantine_table.read(range(1, max_run_no + 1)).drop(
                "raw_text", "run_no"
            )
            return (
                accepted_table.read()
                .withColumn("status", lit("ok"))
                .select(invalid_df.columns)
                .union(invalid_df)
            )

        # A run is complete once its valid rows are committed. If it fails before that, the next
        # run reuses its run number and overwrites its quarantine partition.
        run_no = accepted_table.version() + 1
        ingested_ids = read_ingested_rows(run_no - 1).select("message_id").distinct()
        messages = select_messages_by_format(
            read_table(spark, input_dir, "feed_messages"), self.payload_format
        )
        new_messages = messages.join(ingested_ids, "message_id", "left_anti")
        with scratch_scope():
            parsed_df = materialize(
                self.parse(new_messages, read_table(spark, input_dir, "metric_defs"))
            )
            is_valid = col("status") == "ok"
            quarantine_table.replace(
                parsed_df.filter(~is_valid).withColumn("run_no", lit(run_no)), [run_no]
            )
            accepted_table.append(parsed_df.filter(is_valid))
        return read_ingested_rows(run_no)
