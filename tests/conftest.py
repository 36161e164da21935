"""Shared test fixtures. TEST_DATA_DIR must point to the directory containing the sample tables."""

import os
from contextlib import ExitStack
from itertools import count

import pytest

from tallymill.session import build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.settings import changed_settings
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # Generated classes from thousands of queries would fill the default JVM code cache and
        # disable JIT compilation.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Above this limit Spark evicts skipped stages immediately, and some tests sum metrics
        # over all of their stages.
        "spark.ui.retainedStages": "100000",
        "spark.stage.maxConsecutiveAttempts": "50",
        # Use a time zone with daylight saving time; results must not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture
def tables(spark, tmp_path):
    """Return a factory that writes input tables to a new directory and returns its path.

    Tables that are not specified are written empty.
    """
    counter = count()
    return lambda **rows_by_table: write_tables(
        tmp_path / f"input-{next(counter)}", **rows_by_table
    )


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def use_settings(spark):
    """Return a function that overrides Spark session settings until the end of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))
