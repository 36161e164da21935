"""Release or reject the loads held by the data quality gate."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_date, when, zeroifnull

from tallymill.functions import all_not_null
from tallymill.jobs.gate import (
    HELD_READINGS,
    MAX_DRIFT,
    MAX_VOLUME_FACTOR,
    PUBLISHED_READINGS,
    gate_reading_loads,
    load_key,
)
from tallymill.operators.skew import lookup_join
from tallymill.sources.inputs import SchemaError
from tallymill.sources.stored import StoredTable, TableSpec
from tallymill.sources.workspace import materialize, resolve_output_dir, scratch_scope

DECISION_COLUMNS = (
    "metric_id bigint, received_day date, row_count bigint, outcome string"
)
LOAD_RELEASES = TableSpec(
    "load_releases",
    "metric_id bigint, received_day date, row_count bigint, verdict string, outcome string, "
    "decided_by string, published_rows bigint",
)


def release_held_loads(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    decisions_file: str | None = None,
) -> DataFrame:
    """Run the quality gate, then publish the held loads that are released by rule or manually.

    A load held only for volume is 'released' automatically once the load one week later has between
    half and twice its row count, which indicates a level shift rather than lost or duplicated data.
    Other loads are 'waiting' for manual review. Returns the outcomes of all held loads.

    `decisions_file` is a CSV file, or a directory of them, containing all manual decisions. Its
    header is `metric_id,received_day,row_count,outcome`, and an outcome of 'released' or 'rejected'
    overrides the rule. A decision stops applying when the load's row count changes or its line is
    removed. If decisions for a load conflict, the rejection takes precedence.

    Held readings remain in the held table, so a release can be reverted. Only days whose published
    row counts do not match the outcomes are rewritten, so reruns and restarts are idempotent.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    published_table, held_table, releases_table = (
        spec.at(spark, output_dir)
        for spec in (PUBLISHED_READINGS, HELD_READINGS, LOAD_RELEASES)
    )
    with scratch_scope():
        decisions = _read_decisions(spark, decisions_file) if decisions_file else None
        loads = materialize(
            _resolve_outcomes(
                gate_reading_loads(spark, input_dir, output_dir), decisions
            )
        )
        is_released = col("outcome") == "released"
        expected_rows = when(is_released, col("row_count")).otherwise(0)
        load_counts = materialize(_add_published_row_counts(loads, published_table))
        if days := _get_load_partitions(
            load_counts.filter(col("published_rows") != expected_rows), published_table
        ):
            passed_df = _filter_by_loads(published_table.read(days), loads, "left_anti")
            released_df = _filter_by_loads(
                held_table.read(days), loads.filter(is_released), "left_semi"
            )
            published_table.replace(
                passed_df.unionByName(released_df.drop("verdict")), days
            )

            is_rewritten = col("load.received_day").isin(days)
            updated_counts = _add_published_row_counts(
                loads.filter(is_rewritten), published_table
            )
            load_counts = load_counts.filter(~is_rewritten).unionByName(updated_counts)
        releases_table.replace(load_counts.select("load.*", "*"))
    return releases_table.read()


def _read_decisions(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate manual decisions, returning one `decision` per `load` and `row_count`."""
    decisions = spark.read.csv(
        path, DECISION_COLUMNS, header=True, enforceSchema=False, mode="FAILFAST"
    )
    # Materialize to force parsing of every field and to isolate the run from edits to the file.
    decisions = materialize(decisions)
    is_valid = all_not_null(*decisions.columns[1:]) & col("outcome").isin(
        "released", "rejected"
    )
    if invalid_row := decisions.filter(~is_valid).first():
        raise SchemaError(
            f"{path} has a line that is no decision: {invalid_row.asDict()}"
        )
    return decisions.groupBy(load_key(), "row_count").agg(
        F.min("outcome").alias("decision")
    )


def _resolve_outcomes(checks: DataFrame, decisions: DataFrame | None) -> DataFrame:
    """Return each held `load` with its `outcome` and the source of the decision (`decided_by`)."""
    day_window = Window.partitionBy("metric_id").orderBy(unix_date("received_day"))
    row_count = col("row_count")
    next_week_count = F.max("row_count").over(day_window.rangeBetween(7, 7))
    is_level_shift = (row_count * MAX_VOLUME_FACTOR >= next_week_count) & (
        row_count <= next_week_count * MAX_VOLUME_FACTOR
    )
    failed_volume_only = (col("verdict") == "volume") & (
        zeroifnull("drift") <= float(MAX_DRIFT)
    )
    rule_outcome = when(failed_volume_only & is_level_shift, "released").alias("ruling")
    loads = checks.select(load_key(), row_count, "verdict", rule_outcome).filter(
        "verdict != 'passed'"
    )
    if decisions is None:
        loads = loads.withColumn("decision", lit(None))
    else:
        loads = loads.join(decisions, ["load", "row_count"], "left")
    return loads.select(
        "load",
        row_count,
        "verdict",
        coalesce("decision", "ruling", lit("waiting")).alias("outcome"),
        when(all_not_null("decision"), "person")
        .when(all_not_null("ruling"), "rule")
        .alias("decided_by"),
    )


def _add_published_row_counts(
    loads: DataFrame, published_table: StoredTable
) -> DataFrame:
    readings = published_table.read(_get_load_partitions(loads, published_table))
    published_counts = readings.groupBy(load_key()).agg(
        count("*").alias("published_rows")
    )
    return loads.join(published_counts, "load", "left").fillna({"published_rows": 0})


def _get_load_partitions(loads: DataFrame, published_table: StoredTable) -> list[date]:
    return published_table.partitions_of(loads.select("load.*"))


def _filter_by_loads(readings: DataFrame, loads: DataFrame, how: str) -> DataFrame:
    return lookup_join(
        readings.select("*", load_key()), loads.select("load"), ["load"], how
    )
