"""A persistent, incremental index of line hashes, stored as an LSM tree of sorted runs.

A run is an immutable Parquet table of `(line, documents, keeper)`: the line hash, the number of
documents containing it and their largest id. Runs are bucketed and sorted by hash. Each new batch
is anti-joined against every run with a bucketed sort-merge join, so stored hashes are not shuffled.
This filters out entries that cannot change the result; the rest are written as a level 0 run. When
a level is full, its runs are compacted into one run on the next level. Both the number of runs and
the number of times a hash is rewritten therefore grow logarithmically.

    run-<random>/part-*.parquet
    _commits/00000001.json       manifest of active runs; uncommitted runs are never read
"""

import json
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallymill.sources.files import Folder

_RUN_COLUMNS = "line binary, documents bigint, keeper bigint"


@dataclass(frozen=True)
class _Commit:
    min_documents: int
    runs_per_level: int
    buckets: int
    levels: list[list[str]] = field(default_factory=list)
    batches: list[str] = field(default_factory=list)


class LineIndex:
    """A line index stored under `path`. Supports only one writer at a time.

    A line counts as repeated once it occurs in `min_documents` documents. A level is compacted when
    it reaches `runs_per_level` runs. `buckets` defaults to the session's shuffle partition count
    and should suit the final index size. An existing index keeps its original values for all three.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_documents: int = 3,
        runs_per_level: int = 3,
        buckets: int | None = None,
    ):
        if min_documents < 2 or runs_per_level < 2:
            raise ValueError("min_documents and runs_per_level must be at least 2")
        self._spark = spark
        self._root = Folder(spark, path)
        self._commits = Folder(spark, self._root / "_commits")
        if commit_files := self._commits.names():
            self._state = _Commit(
                **json.loads(self._commits.read_text(commit_files[-1]))
            )
        else:
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            self._state = _Commit(min_documents, runs_per_level, buckets)

    @property
    def levels(self) -> list[list[str]]:
        """Paths of the active runs by level. Inactive runs are left for a retention job."""
        return [[self._root / run for run in runs] for runs in self._state.levels]

    def add(self, batch_name: str, occurrences: DataFrame) -> None:
        """Add a batch of `(line, doc_id)` rows. Does nothing if `batch_name` is already committed.

        Batches may arrive in any order, but all lines of a `doc_id` must be in the same batch.
        """
        state = self._state
        if batch_name in state.batches:
            return
        new_entries = (
            occurrences.select("line", col("doc_id").cast("long"))
            .distinct()
            .groupBy("line")
            .agg(count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        )
        for run in self._runs():
            repeated = run.filter(col("documents") >= state.min_documents).hint("merge")
            is_redundant = (new_entries.line == repeated.line) & (
                new_entries.keeper <= repeated.keeper
            )
            new_entries = new_entries.join(repeated, is_redundant, "left_anti")

        levels = [list(runs) for runs in state.levels]
        run = self._write(new_entries)
        for runs in levels:
            runs.append(run)
            if len(runs) < state.runs_per_level:
                break
            run = self._write(_merge_runs([self._read(name) for name in runs]))
            runs.clear()
        else:
            levels.append([run])
        state = replace(state, levels=levels, batches=[*state.batches, batch_name])
        self._commits.create_text(
            f"{len(state.batches):08d}.json", json.dumps(asdict(state))
        )
        self._state = state

    def repeated_lines(self) -> DataFrame:
        """Return each repeated `line` hash with `keeper`, the id of the document that keeps it."""
        entries = _merge_runs(
            self._runs() or [self._spark.createDataFrame([], _RUN_COLUMNS).limit(0)]
        )
        return entries.filter(col("documents") >= self._state.min_documents).drop(
            "documents"
        )

    def _runs(self) -> list[DataFrame]:
        return [self._read(run) for runs in self._state.levels for run in runs]

    # Spark only supports bucketing through the catalog, so each run is registered as an external
    # table just long enough to write it or plan a read. Dropping the table keeps the data files.

    def _write(self, entries: DataFrame) -> str:
        run = f"run-{uuid4().hex}"
        table = _generate_table_name()
        buckets = self._state.buckets
        writer = (
            entries.repartition(buckets, "line")
            .write.bucketBy(buckets, "line")
            .sortBy("line")
        )
        writer.saveAsTable(table, "parquet", path=f"{self._root.qualified}/{run}")
        self._spark.sql(f"DROP TABLE {table}")
        return run

    def _read(self, run: str) -> DataFrame:
        table = _generate_table_name()
        self._spark.sql(
            f"CREATE TABLE {table} ({_RUN_COLUMNS}) USING parquet CLUSTERED BY (line)"
            f" SORTED BY (line) INTO {self._state.buckets} BUCKETS LOCATION {{path}}",
            path=f"{self._root.qualified}/{run}",
        )
        entries = self._spark.table(table)
        self._spark.sql(f"DROP TABLE {table}")
        return entries


def _merge_runs(runs: list[DataFrame]) -> DataFrame:
    aggregations = F.sum("documents").alias("documents"), F.max("keeper").alias(
        "keeper"
    )
    return reduce(DataFrame.union, runs).groupBy("line").agg(*aggregations)


def _generate_table_name() -> str:
    return f"line_run_{uuid4().hex}"
