"""Versioned output tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are complete, and cannot read and
write the same directory in one job. Here each write goes to its own directory, and a small commit
file then lists the directories that make up the table:

    daily_metrics/version=00000001-5f3a9c1e/metric_month=2024-01-01/part-*.parquet
    daily_metrics/_commits/00000001.json

Uncommitted writes are never visible. Earlier versions are retained for readers that are still
using them. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from tallymill.sources.files import Folder

PartitionValue = date | int | bool | None

# Idempotency token recording the input a write consumed, such as {"batch": 7}. It is committed with
# the rows, and a write whose receipt is already committed is skipped, so retries are safe.
Receipt = Mapping[str, int]

# Compaction intervals: at every multiple of N, `append_batch` compacts the last N versions.
GATHERED_VERSIONS = (16, 256, 4096)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableSpec:
    """A table definition. `partition_by` must name a date, integer or boolean column."""

    name: str
    schema: str
    partition_by: str | None = None

    def at(self, spark: SparkSession, output_dir: str) -> "StoredTable":
        """Return the table with this spec in `output_dir`. It is empty until the first write."""
        return StoredTable(spark, f"{output_dir}/{self.name}", self)


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    folders: list[str] = field(default_factory=list)
    receipts: dict[str, int] = field(default_factory=dict)
    spec: dict | None = None


class StoredTable:
    """A versioned table of plain Parquet files. See the module docstring for the layout."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.path = path
        self.spec = spec
        self._spark = spark
        self._root = Folder(spark, path)
        self._commits = Folder(spark, self._root / "_commits")
        self._schema = StructType.fromDDL(spec.schema)
        self._last_seen = _read_latest_commit(self._commits)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredTable":
        """Open the existing table at `path`, using the spec from its latest commit."""
        spec = _read_latest_commit(Folder(spark, f"{path}/_commits")).spec
        if spec is None:
            raise FileNotFoundError(f"no table has been written at {path}")
        return cls(
            spark, path, TableSpec(spec["name"], spec["schema"], spec["partition_by"])
        )

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._current().version

    def receipts(self) -> Receipt:
        """Return the latest committed value for each receipt key."""
        return self._current().receipts

    def holds(self, receipt: Receipt | None) -> bool:
        """Return whether a write with this receipt has already been committed."""
        return bool(receipt) and receipt.items() <= self.receipts().items()

    def folders(self, partitions: Iterable[PartitionValue] | None = None) -> list[str]:
        """Return the table's current data directories, optionally limited to `partitions`."""
        return [
            self._root / folder
            for folder in self._folders_of(self._current(), partitions)
        ]

    def unused_folders(self) -> list[str]:
        """Return directories superseded by later commits, for a retention job to delete."""
        commit = self._current()
        next_version_prefix = _version_prefix(commit.version + 1)
        written_folders = {
            folder
            for name in self._root.names()
            if name.startswith("version=") and name < next_version_prefix
            for folder in self._data_folders(name)
        }
        return [
            self._root / folder
            for folder in sorted(written_folders.difference(commit.folders))
        ]

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given `partitions`, unaffected by later writes."""
        return self._read(self._folders_of(self._current(), partitions))

    def partitions_of(self, rows: DataFrame) -> list[PartitionValue]:
        """Return the distinct partition values in `rows`, collecting one row per partition."""
        return [
            row[0] for row in rows.select(self.spec.partition_by).distinct().collect()
        ]

    def in_stored_partition(self) -> Column:
        """Return a predicate matching rows whose partition already exists. No data is read."""
        partition_str = coalesce(
            F.col(self.spec.partition_by).cast("string"), lit(_NULL_PARTITION)
        )
        return partition_str.isin(
            [folder.rpartition("=")[2] for folder in self._current().folders]
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[PartitionValue] | None = None,
        receipt: Receipt | None = None,
    ) -> None:
        """Atomically drop `partitions` (default: the whole table) and insert `rows`."""
        self._commit(rows, self._folders_of(self._current(), partitions), receipt)

    def append(self, rows: DataFrame, receipt: Receipt | None = None) -> None:
        """Append `rows` to the table."""
        self.replace(rows, partitions=[], receipt=receipt)

    def append_batch(self, rows: DataFrame, receipt: Receipt | None = None) -> None:
        """Append a micro-batch, using tiered compaction to limit directory count and rewrites."""
        version = self.version() + 1
        num_versions = max(
            (interval for interval in GATHERED_VERSIONS if version % interval == 0),
            default=1,
        )
        to_compact = [
            folder
            for folder in self._current().folders
            if folder > _version_prefix(version - num_versions + 1)
        ]
        if to_compact:
            rows = self._read(to_compact).union(rows.select(self._schema.names))
            rows = rows.hint("rebalance", *filter(None, [self.spec.partition_by]))
        self._commit(rows, to_compact, receipt)

    def append_unseen(self, rows: DataFrame, *key: str) -> None:
        """Append only the rows whose `key` is not already in the table."""
        self.append(
            rows.join(self.read().select(*key).distinct(), list(key), "left_anti")
        )

    def upsert(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        receipt: Receipt | None = None,
    ) -> None:
        """Upsert `rows`, reading and rewriting only the affected partitions.

        `merge_fn` reduces existing and new rows to one per key. A key must determine its partition.
        """
        partitions = self.partitions_of(rows)
        existing_df = self.read(partitions)
        self.replace(
            merge_fn(existing_df.unionByName(rows.select(existing_df.columns))),
            partitions,
            receipt,
        )

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            null_cols = [
                lit(None).cast(col.dataType).alias(col.name) for col in self._schema
            ]
            return self._spark.range(0).select(null_cols).limit(0)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._root.path
        )
        return reader.parquet(*(self._root / folder for folder in folders)).select(
            self._schema.names
        )

    def _commit(
        self, rows: DataFrame, superseded: list[str], receipt: Receipt | None
    ) -> None:
        if self.holds(receipt):
            return
        previous = self._current()
        version = previous.version + 1
        commit = _Commit(
            version,
            folders=sorted(set(previous.folders) - set(superseded))
            + self._write(rows, version),
            receipts=previous.receipts | dict(receipt or {}),
            spec=asdict(self.spec),
        )
        self._commits.create_text(
            _commit_filename(version), json.dumps(asdict(commit), indent=1)
        )

    def _write(self, rows: DataFrame, version: int) -> list[str]:
        """Write `rows` to a new, uncommitted version directory and return its data directories."""
        version_dir = _version_prefix(version) + uuid4().hex[:8]
        rows = rows.select([F.col(col.name).cast(col.dataType) for col in self._schema])
        rows.write.parquet(self._root / version_dir, partitionBy=self.spec.partition_by)
        return self._data_folders(version_dir)

    def _current(self) -> _Commit:
        """Return the latest commit without listing the commit log, which streaming makes large."""
        while (name := _commit_filename(self._last_seen.version + 1)) in self._commits:
            self._last_seen = _read_commit(self._commits, name)
        return self._last_seen

    def _data_folders(self, version_dir: str) -> list[str]:
        if not self.spec.partition_by:
            return [version_dir]
        return [f"{version_dir}/{name}" for name in self._root.names(version_dir)]

    def _folders_of(
        self, commit: _Commit, partitions: Iterable[PartitionValue] | None
    ) -> list[str]:
        if partitions is None:
            return commit.folders
        partition_strs = {
            _NULL_PARTITION if value is None else str(value).lower()
            for value in partitions
        }
        return [
            folder
            for folder in commit.folders
            if folder.rpartition("=")[2] in partition_strs
        ]


def _read_latest_commit(commits_dir: Folder) -> _Commit:
    filenames = commits_dir.names()
    return _read_commit(commits_dir, filenames[-1]) if filenames else _Commit()


def _read_commit(commits_dir: Folder, name: str) -> _Commit:
    return _Commit(**json.loads(commits_dir.read_text(name)))


def _commit_filename(version: int) -> str:
    return f"{version:08d}.json"


def _version_prefix(version: int) -> str:
    return f"version={version:08d}-"
