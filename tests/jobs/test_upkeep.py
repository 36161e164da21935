"""Tests for the backfill and purge jobs."""

from tallymill.jobs import purge
from tallymill.jobs.digest import DAILY_DIGEST, backfill_daily_digest
from tests.support.compare import assert_same_rows
from tests.support.stops import stopped_at
from tests.support.tables import (
    VISITS,
    at,
    on,
    reading,
    site_change,
    target,
    usage_event,
)


def test_backfill_resumes_and_rerun_overwrites_only_its_date_range(
    spark, tables, output_dir
):
    def run_backfill(readings, first_day, last_day):
        date_range = {"first_day": on(first_day), "last_day": on(last_day)}
        return backfill_daily_digest(
            spark, tables(readings=readings), output_dir, **date_range
        )

    reports = [(1, "01-01", 5), (2, "01-01", 1), (1, "01-08", 7), (1, "01-09", 8)]
    readings = [reading(site, VISITS, day, value) for site, day, value in reports]
    jan_8_row = (VISITS, on("01-08"), 7, 1, 6, 1)
    jan_9_row = (VISITS, on("01-09"), 8, 1, None, 0)
    with stopped_at(DAILY_DIGEST, version=2):
        run_backfill(readings, "01-08", "01-09")
    assert_same_rows(run_backfill(readings, "01-08", "01-09"), [jan_8_row, jan_9_row])
    assert DAILY_DIGEST.at(spark, output_dir).version() == 2

    run_backfill(readings, "01-09", "01-09")
    assert_same_rows(run_backfill([], "01-09", "01-09"), [jan_8_row])


def test_interrupted_purge_resumes_and_is_logged_once(spark, tables, output_dir):
    retained_row = reading(
        2, VISITS, "01-01", 1, remark="stays", tags=[{"tag_key": "a", "tag_value": "b"}]
    )
    input_dir = tables(
        site_changes=[
            *(site_change(site, "delete", "01-05") for site in (1, 2)),
            site_change(2, "insert", "01-06"),
        ],
        readings=[*[reading(1, VISITS, "02-01", 1)] * 2, retained_row],
        usage_events=[
            usage_event(1, "view", "01-01", site_id=site) for site in (1, None)
        ],
        metric_targets=[target(2, VISITS, "01-01", 1)],
    )
    stored_tables = [
        spec.at(spark, output_dir) for spec in purge.STORED_COPIES.values()
    ]
    with stopped_at(purge.STORED_COPIES["usage_events"], version=2):
        purge.purge_deleted_sites(spark, input_dir, output_dir)
    for _ in range(2):
        result_df = purge.purge_deleted_sites(spark, input_dir, output_dir)
        assert [table.version() for table in stored_tables] == [2, 2, 1]

    expected_log = [
        ("readings", 1, at("01-05"), 2),
        ("usage_events", 1, at("01-05"), 1),
    ]
    assert_same_rows(purge.PURGE_LOG.at(spark, output_dir).read(), expected_log)
    assert_same_rows(
        result_df.filter("rows_after < rows_before"),
        [(*row, 0) for row in expected_log],
    )
    assert (
        stored_tables[0].read().drop("site_bucket").first().asDict(recursive=True)
        == retained_row
    )


def test_incremental_run_appends_only_new_rows_and_excludes_purged_sites(
    spark, tables, output_dir
):
    def run_purge(readings, changes):
        input_dir = tables(readings=readings, site_changes=changes)
        return purge.purge_deleted_sites(spark, input_dir, output_dir, buckets=64)

    def get_stored_ids():
        return sorted(row.reading_id for row in stored_table.read().collect())

    def get_reading_ids(readings, *sites):
        return sorted(row["reading_id"] for row in readings if row["site_id"] in sites)

    stored_table = purge.STORED_COPIES["readings"].at(spark, output_dir)
    deletions = [site_change(1, "delete", "01-05")]
    readings = [
        reading(site, VISITS, day, 1)
        for site in (1, 2, None)
        for day in ("01-01", "01-02")
    ]
    run_purge(readings, deletions)
    folders = stored_table.folders()
    version = stored_table.version()

    # Add a duplicate row, a late-arriving row for the purged site, and a new day for both sites.
    readings += [readings[2], reading(1, VISITS, "01-01", 2)]
    readings += [reading(site, VISITS, "01-03", 3) for site in (1, 2)]
    run_purge(readings, deletions)
    assert stored_table.version() == version + 1 and set(folders) < set(
        stored_table.folders()
    )
    assert get_stored_ids() == get_reading_ids(readings, 2, None)
    purge_log = purge.PURGE_LOG.at(spark, output_dir)
    assert_same_rows(purge_log.read().groupBy("site_id").sum("rows_removed"), [(1, 4)])

    result_df = run_purge(readings, [*deletions, site_change(1, "insert", "01-06")])
    assert get_stored_ids() == get_reading_ids(readings, 1, 2, None)
    assert result_df.filter(
        "rows_after != rows_before OR deleted_at IS NOT NULL"
    ).isEmpty()
