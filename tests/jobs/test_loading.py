"""Tests for the data quality gate on reading loads and for the usage mart load."""

import re
from random import Random

import pytest

from tallymill.jobs import gate, usage_mart
from tallymill.jobs.gate import gate_reading_loads
from tallymill.jobs.release import release_held_loads
from tallymill.jobs.usage_mart import UsageMart, load_usage_mart
from tallymill.operators.skew import HOT_KEY_ROWS_SETTING, TASK_ROWS_SETTING
from tallymill.sources.inputs import read_table
from tests.support.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.support.stops import stopped_at
from tests.support.tables import VISITS, on, reading, usage_event
from tests.support.work import work_done


def load(day, values, without_site=0):
    site_ids = [None] * without_site + [1] * len(values)
    return [
        reading(site_id, VISITS, day, value, remark=day)
        for site_id, value in zip(site_ids, values)
    ]


def test_loads_are_published_or_held_atomically_across_failure_and_new_data(
    spark, tables, output_dir
):
    published = gate.PUBLISHED_READINGS.at(spark, output_dir)
    held = gate.HELD_READINGS.at(spark, output_dir)
    readings = [
        *load("01-01", range(20)) * 2,
        *load("01-08", range(5, 25), without_site=1),
        *load("01-15", range(9, 29)),
        *load("01-22", range(9)),
        *load("01-02", range(19), without_site=1),
        *load("01-03", [1]),
    ]
    input_dir = tables(readings=readings)
    with stopped_at(gate.HELD_READINGS, version=1):
        gate_reading_loads(spark, input_dir, output_dir)
    expected_counts = [("01-01", 20), ("01-03", 1), ("01-08", 20)]
    assert_same_rows(published.read().groupBy("remark").count(), expected_counts)

    for _ in range(2):
        checks = gate_reading_loads(spark, input_dir, output_dir)
        assert published.version() == 2
    assert_same_rows(
        checks.drop("metric_id"),
        [
            (on("01-01"), 20, None, None, "passed", 20),
            (on("01-02"), 19, None, None, "incomplete", 0),
            (on("01-03"), 1, None, None, "passed", 1),
            (on("01-08"), 20, 20.0, 0.25, "passed", 20),
            (on("01-15"), 20, 20.0, 0.325, "drift", 0),
            (on("01-22"), 9, 20.0, None, "volume", 0),
        ],
    )
    assert_same_rows(
        held.read().groupBy("verdict").count(),
        [("incomplete", 19), ("drift", 20), ("volume", 9)],
    )

    # A day that receives new rows is revalidated, as are the days that use it as a baseline.
    unchanged_dirs = published.folders([on("01-01"), on("01-03")])
    updated_input_dir = tables(readings=readings + load("01-08", range(15, 30)))
    assert_matches_sql(
        gate_reading_loads(spark, updated_input_dir, output_dir),
        gate_reading_loads,
        updated_input_dir,
    )
    assert_same_rows(
        published.read().groupBy("remark").count(),
        [*expected_counts[:2], ("01-15", 20)],
    )
    assert set(unchanged_dirs) < set(published.folders())


def test_deduplicates_readings_with_hot_keys_and_multi_task_days(
    spark, tables, output_dir, use_settings
):
    use_settings({HOT_KEY_ROWS_SETTING: "10", TASK_ROWS_SETTING: "16"})
    skewed = load("01-01", range(9))
    large = load("01-02", range(60))
    small = load("01-09", [1])
    readings = [*skewed, *skewed[:1] * 300, *large * 2, *small * 50]
    gate_reading_loads(spark, tables(readings=readings), output_dir)
    for table, expected_rows in (
        (gate.PUBLISHED_READINGS, skewed + large),
        (gate.HELD_READINGS, small),
    ):
        stored = table.at(spark, output_dir).read().select("reading_id", "remark")
        assert_same_rows(
            stored, [(row["reading_id"], row["remark"]) for row in expected_rows]
        )


def test_drift_accumulates_across_value_range_partitions(spark, tables, use_settings):
    use_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(1)
    mean_by_day = {"01-01": 50, "01-08": 60, "01-15": 35, "01-29": 48}
    loads = (
        load(day, [int(rng.gauss(mean_by_day[day], 15)) for _ in range(60)])
        for day in mean_by_day
    )
    input_dir = tables(readings=sum(loads, []))
    assert_matches_sql(
        gate_reading_loads(spark, input_dir), gate_reading_loads, input_dir
    )


def test_range_partition_count_scales_with_value_count(spark, tables, use_settings):
    use_settings({TASK_ROWS_SETTING: "50"})
    input_dir = tables(
        readings=[*load("01-01", range(100)), *load("01-08", range(20, 120))]
    )
    with work_done(spark) as metrics:
        assert_matches_sql(
            gate_reading_loads(spark, input_dir), gate_reading_loads, input_dir
        )
    assert metrics.most_tasks == 20


DIMENSION_NATURAL_KEYS = {
    "site_key": ["site_id"],
    "page_key": ["page_path"],
    "device_key": ["platform", "app_version"],
}


def assert_mart_matches_events(mart, input_dir):
    """Assert that the mart matches the source events and that its keys map one-to-one.

    Return the set of (key column, surrogate key, *natural key) tuples for all dimensions.
    """
    rows = mart.collect()
    assert_same_rows(
        [(*row[:6], *row[9:]) for row in rows],
        run_sql(
            """SELECT DISTINCT event_id, user_id, event_name, occurred_at, latency_ms, amount,
                e.site_id, site_name, s.site_id IS NULL, page_path, device.*
            FROM usage_events e LEFT JOIN sites s ON s.site_id = e.site_id""",
            input_dir,
        ),
    )
    key_mappings = {
        (key, row[key], *(row[column] for column in DIMENSION_NATURAL_KEYS[key]))
        for key in DIMENSION_NATURAL_KEYS
        for row in rows
    }
    assert (
        len(key_mappings)
        == len({entry[:2] for entry in key_mappings})
        == len({(entry[0], *entry[2:]) for entry in key_mappings})
    )
    assert min(entry[1] for entry in key_mappings) == 1
    return key_mappings


def test_mart_load_resumes_after_failure_and_is_idempotent(
    spark, awkward_dir, output_dir
):
    with stopped_at(usage_mart.USAGE_FACTS, version=2):
        load_usage_mart(spark, awkward_dir, output_dir)
    mart = UsageMart(read_table(spark, awkward_dir, "sites"), output_dir)
    assert mart.read().count() == mart.facts.read().count() > 0

    result = load_usage_mart(spark, awkward_dir, output_dir)
    key_mappings = assert_mart_matches_events(result, awkward_dir)
    mart.load(read_table(spark, awkward_dir, "usage_events").filter("event_id % 2 = 0"))
    assert assert_mart_matches_events(mart.read(), awkward_dir) == key_mappings


def test_surrogate_keys_are_stable_with_new_and_late_arriving_members(
    spark, tables, output_dir
):
    def load_and_verify(events, sites):
        input_dir = tables(usage_events=events, sites=sites)
        return assert_mart_matches_events(
            load_usage_mart(spark, input_dir, output_dir), input_dir
        )

    events = [usage_event(1, "view", "01-02", site_id=9, page_path="/z" * 3000)]
    initial_mappings = load_and_verify(events, [])
    events += [
        usage_event(
            1, "view", "01-02", site_id=2, page_path="/a", device={"platform": ""}
        )
    ]
    assert initial_mappings < load_and_verify(
        events, [{"site_id": 9, "site_name": "Late"}, {"site_id": 2}]
    )

    pages = usage_mart.PAGE_DIMENSION.at(spark, output_dir)
    pages.append(
        pages.read().selectExpr("page_key", "'/other' || page_key AS page_path")
    )
    with pytest.raises(RuntimeError, match="2 members"):
        load_and_verify(
            [*events, usage_event(1, "view", "01-03", site_id=2, page_path="/a")], []
        )
    assert usage_mart.USAGE_FACTS.at(spark, output_dir).read().count() == 2
