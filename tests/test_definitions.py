"""Test queries against their reference SQL and on empty input tables."""

import pytest

from tallymill.catalog import QUERIES
from tests.support.compare import SQL_FILES, assert_matches_sql
from tests.support.settings import LARGE_SCALE_SETTINGS
from tests.support.stops import losing_executor_data

QUERIES_WITH_SQL = [query for name, query in QUERIES.items() if name in SQL_FILES]


def test_every_sql_file_has_a_registered_query():
    assert set(SQL_FILES) <= set(QUERIES)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
class TestAgainstSql:
    def test_matches_on_sample_data(self, spark, sample_dir, query):
        assert_matches_sql(query(spark, sample_dir), query, sample_dir)

    def test_edge_cases_with_large_scale_settings(
        self, spark, awkward_dir, use_settings, query
    ):
        use_settings(LARGE_SCALE_SETTINGS)
        assert_matches_sql(query(spark, awkward_dir), query, awkward_dir)


@pytest.mark.parametrize(
    "name", ["rank_sites", "site_tree_rollup", "build_daily_metrics"]
)
def test_executor_data_loss_does_not_change_results(
    spark, awkward_dir, use_settings, name
):
    use_settings(LARGE_SCALE_SETTINGS)
    with losing_executor_data(spark):
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), QUERIES[name], awkward_dir
        )


@pytest.mark.parametrize("name", sorted(set(QUERIES) - {"run_metric_requests"}))
def test_empty_input_returns_empty_result(spark, tables, name):
    assert QUERIES[name](spark, tables()).collect() == []
