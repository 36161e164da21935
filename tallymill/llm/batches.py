"""Helpers for running vectorised Python in Spark tasks over size-limited Arrow batches."""

import sys
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice, starmap
from threading import Event, Thread

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Intermediate arrays use roughly 20 times as much memory as the input text.
DEFAULT_BATCH_BYTES = 4 << 20

STALL_SECONDS, MAX_BATCHES_AHEAD = 1.0, 8


def configure_arrow_tasks(spark: SparkSession) -> None:
    """Ship this package with tasks by pickling it by value, and set a batch size limit if unset."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, DEFAULT_BATCH_BYTES)


def with_arrow_column(
    rows: DataFrame,
    name: str,
    data_type: str,
    func: Callable[..., pa.Array],
    *inputs: Column,
) -> DataFrame:
    """Set column `name` by applying `func` to `inputs` as an Arrow UDF.

    The other columns never leave the JVM.
    """
    configure_arrow_tasks(rows.sparkSession)
    map_batches = partial(starmap if len(inputs) > 1 else map, func)

    @arrow_udf(data_type)
    def batch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from without_stalls(map_batches, batches)
        # Python workers are reused across tasks and would otherwise hold peak memory while idle.
        pa.default_memory_pool().release_unused()

    # Spark would re-evaluate a deterministic UDF for each filter and column that references it.
    return rows.withColumn(name, batch_udf.asNondeterministic()(*inputs))


def without_stalls(
    transform: Callable[[Iterable], Iterable], batches: Iterable
) -> Iterator:
    """Yield from `transform(batches)`, prefetching a few input batches whenever output blocks.

    Spark sends input to a worker until the socket buffer is full. On some Linux kernels, a full
    socket also drops the ACKs for the worker's writes, and only reading from it clears the stall.
    """
    batches, prefetched = iter(batches), deque()

    def iter_batches() -> Iterator:
        for batch in batches:
            yield batch
            while prefetched:
                yield prefetched.popleft()

    def prefetch(consumed: Event) -> None:
        while len(prefetched) < MAX_BATCHES_AHEAD and not consumed.wait(STALL_SECONDS):
            prefetched.extend(islice(batches, 1))

    for result in transform(iter_batches()):
        reader = Thread(target=prefetch, args=[consumed := Event()], daemon=True)
        reader.start()
        try:
            yield result
        finally:
            consumed.set()
        reader.join()


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `values` and the offsets that delimit each value."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split `data` into a binary array of the slices between consecutive byte `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def translated(table: bytes, texts: pa.Array) -> pa.StringArray:
    """Map each byte of `texts` through the translation `table`, which must only change ASCII."""
    data, offsets = to_byte_buffer(texts)
    return split_byte_buffer(data.tobytes().translate(table), offsets).view(pa.string())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert slice lengths to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets that delimit each list in `lists.flatten()`, treating nulls as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and dictionary-encode the words.

    Returns the distinct words, the dictionary index of each word occurrence, and the offsets that
    delimit each text's words. This lets callers process each distinct word only once.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    indices = words.indices.to_numpy()
    blanks = np.flatnonzero(indices == pc.index(words.dictionary, "").as_py())
    offsets = list_offsets(word_lists)
    return (
        words.dictionary,
        np.delete(indices, blanks),
        offsets - np.searchsorted(blanks, offsets),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
