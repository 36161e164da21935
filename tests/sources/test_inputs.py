import pyarrow
import pyarrow.parquet
import pytest

from tallymill.sources.inputs import SchemaError, read_table
from tallymill.sources.loads import plan_loads
from tests.support.tables import at, create_df, on


def test_schema_error_reports_missing_and_mistyped_columns(spark, tmp_path):
    sites = pyarrow.table({"site_id": ["1"], "site_name": ["mill"]})
    pyarrow.parquet.write_table(sites, tmp_path / "sites.parquet")

    with pytest.raises(
        SchemaError, match="site_id should be bigint but is string.*is missing"
    ):
        read_table(spark, str(tmp_path), "sites")
    assert read_table(spark, str(tmp_path), "sites", "site_name").collect() == [
        ("mill",)
    ]


@pytest.fixture
def log(spark):
    arrival_times = [
        "01-01",
        "01-01 23:59:59.999999",
        "01-02",
        "01-05",
        "01-09",
        "01-09 12:00",
    ]
    return create_df(
        spark, [(at(time),) for time in arrival_times], "received_at timestamp_ntz"
    )


def test_loads_are_balanced_and_cover_every_row_once(log):
    assert [log.filter(load.covers()).count() for load in plan_loads(log, 3)] == [
        2,
        2,
        2,
    ]


def test_row_limit_adds_loads_without_splitting_a_day(log):
    assert len(plan_loads(log, 1, rows_per_load=1)) == 4


def test_plans_only_days_with_unmerged_rows(log):
    (load,) = plan_loads(
        log, 1, done={"2024-01-01": 2, "2024-01-02": 1, "2024-01-09": 1}
    )
    assert load.day_rows == {on("01-05"): 1, on("01-09"): 2}
