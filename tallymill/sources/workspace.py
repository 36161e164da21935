"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.files import ScratchFolder

SHARED_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# At this many output partitions, a task sorts its remaining rows instead of opening more files.
MAX_OPEN_FILES = 4

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all nodes. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymill-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, defaulting to a unique path under the shared directory."""
    return str(output_dir or f"{get_shared_dir(spark)}/output-{uuid4().hex}")


def create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Create a shared directory, deleted when the enclosing `scratch_scope` or application ends."""
    scratch_dir = ScratchFolder(spark, get_shared_dir(spark))
    if scope := _scope.get():
        scope.callback(scratch_dir.remove)
    else:
        scratch_dir.remove_at_exit()
    return scratch_dir


def materialize(
    df: DataFrame,
    spark: SparkSession | None = None,
    *,
    compression: str | None = None,
    file_rows: int | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Compute `df` once and truncate its lineage. The result is bound to `spark`, if given.

    The files are kept until the enclosing `scratch_scope` exits, or otherwise the application.
    Unlike `checkpoint()`, Parquet allows column pruning and gives Spark accurate size statistics.
    `file_rows` caps the rows per file, so even highly compressible data is read in parallel.
    `partition_by` names a column with two or three distinct values, for partition pruning.
    """
    spark = spark or df.sparkSession
    if partition_by:
        with _use_concurrent_writers(df.sparkSession):
            return _write_and_read_back(
                spark,
                df,
                create_scratch_folder(spark),
                compression,
                file_rows,
                partition_by,
            )
    return _write_and_read_back(
        spark, df, create_scratch_folder(spark), compression, file_rows
    )


def materialize_with_cleanup(
    spark: SparkSession, compute_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute_fn`, then delete its intermediate materializations."""
    scratch_dir = create_scratch_folder(spark)
    with scratch_scope():
        return _write_and_read_back(spark, compute_fn(), scratch_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the files that `materialize` wrote inside the block."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query in the block as soon as it finishes.

    They would otherwise stay on executor disks until the driver's next garbage collection.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def _use_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Let each task write a few output partitions concurrently to avoid a sort."""
    previous_value = spark.conf.get(OPEN_FILES_SETTING)
    spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, previous_value)


def _write_and_read_back(
    spark: SparkSession,
    df: DataFrame,
    scratch_dir: ScratchFolder,
    compression: str | None = None,
    file_rows: int | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    writer = df.write.option("maxRecordsPerFile", file_rows) if file_rows else df.write
    writer.parquet(
        scratch_dir / "rows", partitionBy=partition_by, compression=compression
    )
    return spark.read.schema(df.schema).parquet(scratch_dir / "rows")
