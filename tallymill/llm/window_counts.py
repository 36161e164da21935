"""Exact counting of word windows (n-grams), optimized for data where most occur only once.

Shuffling one row per window costs ten times the corpus size. Instead, each task pre-aggregates its
windows, hash-partitions them into buckets, and emits one compressed row (a bundle) per bucket.

A rare window matters only for its contribution to prefix counts. Once its count is known, its last
word is replaced with padding so that it merges with other rare windows sharing its prefix. If the
result is still rare, the previous word is replaced too. Counts of frequent prefixes are preserved.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, nullif, split
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.llm.batches import (
    to_byte_buffer,
    split_byte_buffer,
    configure_arrow_tasks,
    without_stalls,
)

# A window is serialized as its group and words, each followed by a space. Padding is an empty word.
_WINDOW_COUNTS_SCHEMA = pa.schema({"window": pa.binary(), "occurrences": pa.int64()})
_BUNDLE_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "size": pa.int64(),
        "windows": pa.binary(),
        "occurrences": pa.list_(pa.int64()),
    }
)


def count_windows(
    windows: DataFrame,
    word_cols: Sequence[str],
    min_count: int,
    num_buckets: int,
    buffer_bytes: int,
) -> DataFrame:
    """Sum `occurrences` per window: a `group` and two or more `word_cols`, all without spaces.

    Padding is null. The result has the same columns, and preserves the total for each group, each
    first word, and each longer prefix that reaches `min_count`. A task buffers `buffer_bytes` of
    windows before partitioning them into `num_buckets` buckets, and later holds one bucket in
    memory at a time.
    """
    configure_arrow_tasks(windows.sparkSession)
    counter = _WindowCounter(
        len(word_cols), min_count, max(1, num_buckets), buffer_bytes
    )
    fields = ["group", *(coalesce(name, lit("")) for name in word_cols), lit("")]
    counts = windows.select(
        concat_ws(" ", *fields).cast("binary").alias("window"), "occurrences"
    )
    counts = counts.mapInArrow(
        partial(without_stalls, counter.deal_all), from_arrow_schema(_BUNDLE_SCHEMA)
    )
    for prefix_length in range(len(word_cols), 1, -1):
        counts = counter.settled(counts, prefix_length)

    fields = counts.select(
        split(col("window").cast("string"), " ").alias("field"), "occurrences"
    )
    return fields.select(
        fields.field[0].alias("group"),
        *(
            nullif(fields.field[i], lit("")).alias(name)
            for i, name in enumerate(word_cols, 1)
        ),
        "occurrences",
    )


@dataclass(frozen=True)
class _WindowCounter:
    width: int
    min_count: int
    buckets: int
    dealt_bytes: int

    def deal_all(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate a task's windows and bundle them by the hash of the full window."""
        for table in _coalesce_batches(batches, self.dealt_bytes):
            windows, occurrences = (column.combine_chunks() for column in table.columns)
            yield self._bundles(
                *_sum_by_window(windows, occurrences.to_numpy()), self.width
            )

    def settled(self, bundles: DataFrame, prefix_length: int) -> DataFrame:
        """Replace the last word of each rare `prefix_length`-word prefix with padding.

        `bundles` must be bucketed by that prefix. The result is bucketed by a prefix one word
        shorter, or returned as plain counts if only the first word would remain.
        """

        def aggregate_bucket(bucket: pa.Table) -> pa.Table:
            windows, occurrences = _sum_by_window(
                *self._padded(*self._unbundled(bucket), prefix_length)
            )
            if prefix_length == 2:
                return pa.table([windows, occurrences], schema=_WINDOW_COUNTS_SCHEMA)
            return pa.Table.from_batches(
                [self._bundles(windows, occurrences, prefix_length - 1)]
            )

        schema = from_arrow_schema(
            _WINDOW_COUNTS_SCHEMA if prefix_length == 2 else _BUNDLE_SCHEMA
        )
        num_partitions = int(
            bundles.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitioned = bundles.repartitionById(
            min(num_partitions, self.buckets), "bucket"
        )
        return partitioned.groupBy("bucket").applyInArrow(aggregate_bucket, schema)

    def _padded(
        self, windows: pa.Array, occurrences: np.ndarray, prefix_length: int
    ) -> tuple[pa.Array, np.ndarray]:
        prefix_ids = (
            self._beginnings(windows, prefix_length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_rare = np.bincount(prefix_ids, occurrences)[prefix_ids] < self.min_count
        padding = b" " * (self.width - prefix_length + 1)
        truncated = pc.binary_join_element_wise(
            self._beginnings(windows, prefix_length - 1), padding, b""
        )
        return pc.if_else(is_rare, truncated, windows), occurrences

    def _beginnings(self, windows: pa.Array, prefix_length: int) -> pa.Array:
        if prefix_length == self.width:
            return windows
        data, offsets = to_byte_buffer(windows)
        boundaries = np.stack(
            [offsets[:-1], self._word_ends(data)[:, prefix_length]], axis=1
        ).ravel()
        return split_byte_buffer(data, boundaries).take(
            np.arange(0, len(boundaries), 2)
        )

    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        return np.flatnonzero(data == ord(" ")).reshape(-1, self.width + 1) + 1

    def _bundles(
        self, windows: pa.Array, occurrences: np.ndarray, prefix_length: int
    ) -> pa.RecordBatch:
        keys = self._beginnings(windows, prefix_length).to_numpy(zero_copy_only=False)
        bucket_ids = np.fromiter(map(crc32, keys), np.int64, len(keys)) % self.buckets
        sort_keys = np.sort(bucket_ids << 32 | np.arange(len(keys)))
        order = sort_keys % 2**32
        bucket_starts = np.flatnonzero(np.diff(sort_keys >> 32, prepend=-1))
        data, offsets = to_byte_buffer(windows.take(order))
        boundaries = np.append(bucket_starts, len(keys)).astype(np.int32)
        columns = [
            sort_keys[bucket_starts] >> 32,
            np.diff(offsets[boundaries]),
            [
                pa.compress(data[start:end], "zstd", asbytes=True)
                for start, end in pairwise(offsets[boundaries])
            ],
            pa.ListArray.from_arrays(boundaries, occurrences[order]),
        ]
        return pa.record_batch(columns, _BUNDLE_SCHEMA)

    def _unbundled(self, bundles: pa.Table) -> tuple[pa.Array, np.ndarray]:
        compressed = zip(bundles["windows"].to_pylist(), bundles["size"].to_pylist())
        data = np.frombuffer(
            b"".join(pa.decompress(*bundle, "zstd") for bundle in compressed), np.uint8
        )
        windows = split_byte_buffer(data, np.append(0, self._word_ends(data)[:, -1]))
        return windows, pc.list_flatten(bundles["occurrences"]).to_numpy()


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= min_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _sum_by_window(
    windows: pa.Array, occurrences: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    encoded = windows.dictionary_encode()
    sums = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(sums, encoded.indices.to_numpy(), occurrences)
    return encoded.dictionary, sums
