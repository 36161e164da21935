"""Fault injection helpers that simulate a crash at a given commit or the loss of executor data."""

from contextlib import contextmanager
from threading import Event, Thread
from unittest.mock import patch

import pytest

from tallymill.sources.files import Folder


@contextmanager
def stopped_at(table, version, committed=False):
    """Inject a failure when `table` commits `version`, and assert that the block raises it.

    The failure occurs just before the commit, or just after it if `committed` is true.
    """
    original_create_text = Folder.create_text

    def create_text_or_fail(folder, name, text):
        is_target_commit = (folder / name).endswith(
            f"/{table.name}/_commits/{version:08d}.json"
        )
        if committed or not is_target_commit:
            original_create_text(folder, name, text)
        if is_target_commit:
            raise OSError("stopped by the test")

    with (
        patch.object(Folder, "create_text", create_text_or_fail),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield


@contextmanager
def losing_executor_data(spark, first_after=0.3):
    """Repeatedly drop all shuffle output and cached blocks, backing off so that jobs can finish."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def drop_executor_data():
        delay_seconds = first_after
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark._jsc.getPersistentRDDs():
                spark_env.blockManager().removeRdd(rdd_id)
            delay_seconds *= 1.25

    thread = Thread(target=drop_executor_data)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
