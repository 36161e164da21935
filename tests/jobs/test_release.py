"""Tests for releasing and rejecting loads held by the data quality gate."""

import pytest

from tallymill.jobs.gate import PUBLISHED_READINGS
from tallymill.jobs.release import LOAD_RELEASES, release_held_loads
from tallymill.sources.inputs import SchemaError
from tests.support.compare import assert_same_rows
from tests.support.stops import stopped_at
from tests.support.tables import ORDERS, VISITS, on, reading


def load(day, row_count, metric=VISITS):
    return [
        reading(site, metric, day, 1, remark=f"{metric} {day}")
        for site in range(row_count)
    ]


# Monday volumes have a permanent level shift, and Tuesday volumes have a single outlier.
READINGS = [
    *load("01-01", 4),
    *load("01-08", 10),
    *load("01-15", 10),
    *load("01-02", 2),
    *load("01-09", 9),
    *load("01-09", 3, ORDERS),
    *load("01-09", 1, None),
]
ALWAYS_PUBLISHED = [("1 01-01", 4), ("1 01-15", 10), ("1 01-02", 2), ("2 01-09", 3)]


@pytest.fixture
def decided(tmp_path):
    def write_decisions(*lines):
        path = tmp_path / "decisions.csv"
        path.write_text("\n".join(["metric_id,received_day,row_count,outcome", *lines]))
        return str(path)

    return write_decisions


def assert_published(spark, output_dir, *released):
    load_counts = (
        PUBLISHED_READINGS.at(spark, output_dir).read().groupBy("remark").count()
    )
    assert_same_rows(load_counts, [*ALWAYS_PUBLISHED, *released])


def test_level_shift_is_released_exactly_once_across_failures_and_reruns(
    spark, tables, output_dir
):
    input_dir = tables(readings=READINGS * 2)
    published = PUBLISHED_READINGS.at(spark, output_dir)
    with stopped_at(PUBLISHED_READINGS, version=2):
        release_held_loads(spark, input_dir, output_dir)
    assert_published(spark, output_dir)
    unchanged_dirs = published.folders([on("01-01"), on("01-09")])

    with stopped_at(LOAD_RELEASES, version=1):
        release_held_loads(spark, input_dir, output_dir)
    assert_same_rows(
        release_held_loads(spark, input_dir, output_dir),
        [
            (VISITS, on("01-08"), 10, "volume", "released", "rule", 10),
            (VISITS, on("01-09"), 9, "volume", "waiting", None, 0),
            (None, on("01-09"), 1, "incomplete", "waiting", None, 0),
        ],
    )
    assert_published(spark, output_dir, ("1 01-08", 10))
    assert published.version() == 2 and set(unchanged_dirs) < set(published.folders())


def test_manual_decisions_override_rule_until_removed_or_stale(
    spark, tables, output_dir, decided
):
    releases = ["1,2024-01-08,10,released", "1,2024-01-09,9,released"]
    path = decided(*releases, "1,2024-01-08,10,rejected", ",2024-01-09,1,released")
    result = release_held_loads(
        spark, tables(readings=READINGS), output_dir, decisions_file=path
    )
    assert_same_rows(
        result["row_count", "outcome", "decided_by", "published_rows"],
        [
            (10, "rejected", "person", 0),
            (9, "released", "person", 9),
            (1, "released", "person", 1),
        ],
    )
    assert_published(spark, output_dir, ("1 01-09", 9), ("None 01-09", 1))

    path = decided(*releases)
    release_held_loads(
        spark, tables(readings=READINGS), output_dir, decisions_file=path
    )
    assert_published(spark, output_dir, ("1 01-08", 10), ("1 01-09", 9))

    updated_input_dir = tables(readings=READINGS + load("01-09", 1))
    release_held_loads(spark, updated_input_dir, output_dir, decisions_file=path)
    assert_published(spark, output_dir, ("1 01-08", 10))


@pytest.mark.parametrize(
    "line", ["1,2024-01-09,9,maybe", "1,,9,released", "1,2024-01-09,9,"]
)
def test_invalid_decision_fails_before_writing(
    spark, tables, output_dir, decided, line
):
    input_dir = tables(readings=READINGS)
    with pytest.raises(SchemaError, match="no decision"):
        release_held_loads(spark, input_dir, output_dir, decisions_file=decided(line))
    assert PUBLISHED_READINGS.at(spark, output_dir).version() == 0
