"""SparkSession setup for the CLI. The library itself accepts any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Jobs run the same plans on every load, and streaming queries do so in cloned sessions. These
    # two settings let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; if `master` is omitted, the one passed to spark-submit applies."""
    builder = SparkSession.builder.appName("tallymill").config(
        map=DEFAULT_SPARK_CONF | dict(settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
