"""Tests for jobs that incrementally merge new input into existing tables."""

import pytest

from tallymill.jobs import corrections, restatement, site_history
from tallymill.jobs.corrections import CurrentReadings, merge_reading_corrections
from tallymill.jobs.restatement import DailyTotals, restate_daily_metrics
from tallymill.jobs.site_history import SiteHistory, maintain_site_history
from tallymill.plans.metrics.quality import reporting_coverage
from tallymill.plans.metrics.rates import ratio_metrics
from tallymill.plans.scope import Scope
from tallymill.sources.inputs import read_table
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.stops import stopped_at
from tests.support.tables import VISITS, at, on, reading, site_change
from tests.support.work import work_done


def test_stale_reading_in_later_load_does_not_overwrite_tombstone(
    spark, tables, output_dir
):
    original = reading(1, VISITS, "01-01", 5)
    tombstone = reading(1, VISITS, "01-01", None, received="01-03")
    current = CurrentReadings(spark, output_dir)
    for load in ([tombstone], [original, original]):
        current.merge(read_table(spark, tables(readings=load), "readings"))
    stored = current.table.read().select("reading_id", "withdrawn")
    assert_same_rows(stored, [(tombstone["reading_id"], True)])


def test_corrections_resume_from_uncommitted_load(spark, tables, output_dir):
    input_dir = tables(
        readings=[
            reading(1, VISITS, "01-01", 5),
            reading(2, VISITS, "01-01", 6),
            reading(1, VISITS, "01-01", 7, received="01-20"),
            reading(None, VISITS, "01-20", 8),
        ]
    )
    current = CurrentReadings(spark, output_dir)
    with stopped_at(corrections.CURRENT_READINGS, version=2):
        merge_reading_corrections(spark, input_dir, output_dir)
    assert_same_rows(
        current.table.read().select("site_id", "metric_value"), [(1, 5), (2, 6)]
    )

    for _ in range(2):
        result = merge_reading_corrections(spark, input_dir, output_dir)
        assert current.table.version() == 2
    assert_same_rows(result.select("site_id", "metric_value"), [(1, 7), (2, 6)])
    assert_same_rows(current.quarantine.read().select("reason"), [("null_site_id",)])


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_load_of_new_partitions_is_read_back_once(
    spark, tables, output_dir, use_settings, threshold
):
    use_settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    current = CurrentReadings(spark, output_dir)
    for day in ("01-10", "01-11"):
        load = [reading(site, VISITS, day, 10) for site in [None, *range(499)]]
        with work_done(spark) as metrics:
            current.merge(read_table(spark, tables(readings=load), "readings"))
        assert metrics.rows_read < 2.1 * len(load)
    assert (current.table.read().count(), current.quarantine.read().count()) == (998, 2)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_merge_handles_new_partitions_existing_partitions_and_null_keys(
    spark, tables, output_dir, use_settings, threshold
):
    use_settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    null_key_rows = [
        reading(None, VISITS, "01-01", 1),
        reading(1, VISITS, None, None, received="01-01"),
    ]
    first_load = [
        reading(site, VISITS, day, 5) for site in (1, 2) for day in ("01-01", "01-02")
    ]
    second_load = [
        reading(1, VISITS, "01-02", None, received="01-04"),
        reading(1, VISITS, "01-03", 6),
        reading(1, VISITS, "01-03", 7, received="01-04"),
    ]
    current = CurrentReadings(spark, output_dir)
    for load in (first_load + null_key_rows, [], (second_load + null_key_rows) * 2):
        current.merge(read_table(spark, tables(readings=load), "readings"))
    assert_same_rows(
        current.table.read().select("observed_day", "site_id", "metric_value"),
        [
            (on("01-01"), 1, 5),
            (on("01-01"), 2, 5),
            (on("01-02"), 1, None),
            (on("01-02"), 2, 5),
            (on("01-03"), 1, 7),
        ],
    )
    reasons = current.quarantine.read().select("reason")
    assert_same_rows(reasons, [("null_site_id",), ("null_observed_at",)])


def test_reports_can_read_points_from_merged_table(spark, awkward_dir, output_dir):
    merge_reading_corrections(spark, awkward_dir, output_dir, loads=3)
    scope = Scope(points_table=CurrentReadings(spark, output_dir).table.path)
    for report in (ratio_metrics, reporting_coverage):
        result = report(spark, awkward_dir, scope=scope)
        assert not any(
            file.endswith("/readings.parquet") for file in result.inputFiles()
        )
        assert_matches_sql(result, report, awkward_dir)


def test_late_change_corrects_validity_periods_after_failure(spark, tables, output_dir):
    input_dir = tables(
        site_changes=[
            site_change(1, "insert", "01-01", "north", received="02-01"),
            site_change(1, "update", "01-20", "north", received="02-01"),
            site_change(2, "insert", "01-01", "west", received="02-01"),
            site_change(1, "update", "01-10", "south", received="03-01"),
            site_change(2, "delete", "01-01", received="03-01"),
            site_change(3, "upsert", "01-01", "east", received="03-01"),
        ]
    )
    history = SiteHistory(spark, output_dir)
    with stopped_at(site_history.SITE_HISTORY, version=2):
        maintain_site_history(spark, input_dir, output_dir)
    assert_same_rows(history.table.read().select("territory"), [("north",), ("west",)])

    assert_same_rows(
        maintain_site_history(spark, input_dir, output_dir),
        [
            (1, at("01-01"), at("01-10"), "north", None, False),
            (1, at("01-10"), at("01-20"), "south", None, False),
            (1, at("01-20"), None, "north", None, True),
        ],
    )
    assert_same_rows(
        history.quarantine.read().select("site_id", "reason"), [(3, "unknown_op")]
    )
    assert history.changes.read().count() == 5


def test_restatement_logs_changes_against_totals_at_cutoff(spark, tables, output_dir):
    readings = [
        *(reading(site, VISITS, "01-10", 10) for site in (1, 2, 3)),
        reading(1, VISITS, "01-10", 11, received="02-01"),
        reading(2, VISITS, "01-10", None, received="02-02"),
        reading(3, VISITS, "01-10", 10, received="02-02"),
        reading(4, VISITS, "01-10", 4, received="02-02"),
        reading(1, VISITS, "02-01", 1),
    ]
    with stopped_at(restatement.DAILY_TOTALS, version=2):
        restate_daily_metrics(spark, tables(readings=readings), output_dir)
    restate_daily_metrics(spark, tables(readings=readings), output_dir)

    readings.append(reading(1, VISITS, "01-10", 12, received="02-09"))
    assert_same_rows(
        restate_daily_metrics(spark, tables(readings=readings), output_dir),
        [
            (1, VISITS, on("01-10"), 1, 1, 10, 12, "changed"),
            (2, VISITS, on("01-10"), 1, 0, 10, None, "removed"),
            (4, VISITS, on("01-10"), 0, 1, None, 4, "added"),
        ],
    )
    totals = DailyTotals(spark, output_dir).table.read().select("site_id", "value_sum")
    assert_same_rows(totals, [(1, 12), (1, 1), (3, 10), (4, 4)])


def test_restated_table_matches_full_rebuild(spark, awkward_dir, tmp_path):
    restate_daily_metrics(spark, awkward_dir, f"{tmp_path}/restated")
    full_rebuild = DailyTotals(spark, f"{tmp_path}/at_once")
    full_rebuild.publish(read_table(spark, awkward_dir, "readings"))
    assert_same_rows(
        DailyTotals(spark, f"{tmp_path}/restated").table.read(),
        full_rebuild.table.read(),
    )


@pytest.mark.parametrize("job", [merge_reading_corrections, restate_daily_metrics])
def test_small_late_load_does_not_shuffle_entire_partitions(
    spark, tables, output_dir, job
):
    readings = [reading(site, VISITS, "01-10", 10) for site in range(5000)]
    job(spark, tables(readings=readings), output_dir)
    late_readings = [
        reading(site, VISITS, "01-10", 11, received="02-05") for site in range(3)
    ]
    updated_input_dir = tables(readings=readings + late_readings)
    with work_done(spark) as metrics:
        result = job(spark, updated_input_dir, output_dir)
    assert metrics.shuffled_rows < 50 and metrics.scans_of("readings") == 2
    assert_matches_sql(result, job, updated_input_dir)
