"""Write token ids as binary shards that a trainer can read sequentially.

Documents are concatenated in keyed-hash order, each followed by a separator, and split into
fixed-length sequences. A keyed permutation assigns each sequence a slot in the training order.
Slots are contiguous, so shard boundaries are known without sampling and shards are evenly sized
regardless of skew in the documents.

    shard-000000.bin   little-endian unsigned ids, no header; one sequence every `stride` bytes
    index/             Parquet: each slot's location, checksum and document ids
    manifest.json      the layout, written last; the output is incomplete without it
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from hashlib import sha256
from itertools import groupby
from math import ceil
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    expr,
    format_string,
    lit,
    md5,
    octet_length,
    size,
    substring,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.llm.batches import (
    split_byte_buffer,
    list_offsets,
    lengths_to_offsets,
    with_arrow_column,
    without_stalls,
)
from tallymill.llm.feistel import FeistelPermutation
from tallymill.sources.files import Folder
from tallymill.sources.workspace import freeing_shuffles, materialize, scratch_scope

MANIFEST_FILENAME = "manifest.json"

# Length of the hex hash prefix that assigns a document to a range. One task computes the offsets
# within a range, so only the per-range totals (at most 65,536) go to the driver and back.
RANGE_DIGITS = 4

# One row per chunk: the part of a document that falls within a single sequence.
_PARTS_SCHEMA = pa.schema(
    {
        "slot": pa.int64(),
        "first_token": pa.int64(),
        "doc_id": pa.int64(),
        "data": pa.binary(),
    }
)
_INDEX_SCHEMA = pa.schema(
    {
        "slot": pa.int64(),
        "sequence_id": pa.int64(),
        "shard": pa.int64(),
        "byte_offset": pa.int64(),
        "n_tokens": pa.int64(),
        "sha256": pa.string(),
        "doc_ids": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate any slot. `tokens` includes separators but excludes padding."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    token_bytes: int
    separator_id: int
    key: str

    @property
    def sequences(self) -> int:
        """The number of sequences, one per slot."""
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * self.token_bytes

    @property
    def dtype(self) -> np.dtype:
        """The NumPy dtype of a token id."""
        return np.dtype(f"<u{self.token_bytes}")

    def locate(self, slot: int) -> tuple[int, int]:
        """Return the slot's shard number and its byte offset within that shard."""
        shard, row = divmod(slot, self.shard_sequences)
        return shard, row * self.stride


def write_shards(
    tokenized_df: DataFrame,
    output_dir: str,
    separator_id: int,
    *,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    shard_sequences: int = 8192,
    waves: int = 2,
) -> DataFrame:
    """Write all `token_ids` as shards to `output_dir` (new or empty) and return the index.

    The index has one row per `slot`, with its `sequence_id` before permutation, `shard`,
    `byte_offset`, `n_tokens` excluding padding, the `sha256` of its bytes, and its source `doc_ids`.
    Token ids use two bytes if they all fit, otherwise four. Only the last sequence is padded, with
    separators. Every row is written, including duplicates and rows with a null id. A null or empty
    list produces only a separator, empty input produces no shards, and other columns are ignored.

    The output is deterministic for the same rows and `key`, regardless of row order or
    partitioning, so a lost shard can be regenerated on any cluster. `tokenized_df` is evaluated
    once and materialized with compression. Shards are written in `waves` batches, each of which
    frees its shuffle data before the next begins. Executors write through PyArrow, which must
    support the target file system.
    """
    if min(sequence_length, shard_sequences, waves) < 1:
        raise ValueError(
            "sequence_length, shard_sequences and waves must be at least 1"
        )
    spark = tokenized_df.sparkSession
    folder = Folder(spark, output_dir)
    if folder.names():
        raise FileExistsError(f"{output_dir} is not empty")

    with scratch_scope(), freeing_shuffles(spark):
        documents = materialize(
            _assign_document_offsets(tokenized_df, key), compression="zstd"
        )
        range_starts, has_wide_ids = _compute_range_starts(documents)
        n_tokens = int(range_starts[-1])
        token_bytes = 4 if has_wide_ids or separator_id >= 1 << 16 else 2
        layout = ShardLayout(
            n_tokens, sequence_length, shard_sequences, token_bytes, separator_id, key
        )
        slots_per_wave = shard_sequences * max(1, ceil(layout.shards / waves))
        for first_slot in range(0, max(1, layout.sequences), slots_per_wave):
            _write_shard_batch(
                documents,
                layout,
                range_starts,
                range(first_slot, first_slot + slots_per_wave),
                folder,
            )
    folder.create_text(MANIFEST_FILENAME, json.dumps(asdict(layout), indent=1))
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(folder / "index")


class ShardReader:
    """Reads a directory of shards in training order. Runs in the trainer, without Spark."""

    def __init__(self, folder: str):
        self._files, self._path = _resolve_filesystem(folder)
        with self._files.open_input_stream(
            f"{self._path}/{MANIFEST_FILENAME}"
        ) as manifest:
            self.layout = ShardLayout(**json.loads(manifest.read()))

    def sequences(self, first_slot: int = 0) -> Iterator[np.ndarray]:
        """Yield sequences starting at `first_slot`. To resume, pass the number already read."""
        layout = self.layout
        for shard, slots in groupby(
            range(first_slot, layout.sequences),
            lambda slot: slot // layout.shard_sequences,
        ):
            with self._files.open_input_file(
                f"{self._path}/{_shard_filename(shard)}"
            ) as file:
                for slot in slots:
                    data = file.read_at(layout.stride, layout.locate(slot)[1])
                    yield np.frombuffer(data, layout.dtype, layout.sequence_length)


def _assign_document_offsets(tokenized_df: DataFrame, key: str) -> DataFrame:
    """Compute each document's token `length`, packed `data`, hash `range` and in-range `offset`."""
    ids = coalesce(col("token_ids").cast("array<int>"), F.array())
    ids_df = tokenized_df.select(col("doc_id").cast("long"), ids.alias("ids"))
    packed_df = with_arrow_column(ids_df, "data", "binary", _pack_token_ids, col("ids"))
    header = format_string("%s %d %d ", lit(key), "doc_id", "length").cast("binary")
    # Rows with the same hash are identical, so no tiebreaker is needed.
    preceding_rows = (
        Window.partitionBy("range")
        .orderBy("hash")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        packed_df.withColumn("length", size("ids"))
        .withColumn("hash", md5(concat(header, "data")))
        .withColumn(
            "range", conv(substring("hash", 1, RANGE_DIGITS), 16, 10).cast("int")
        )
        .withColumn("offset", zeroifnull(F.sum(col("length") + 1).over(preceding_rows)))
        .withColumn("is_wide", octet_length("data") > 2 * col("length"))
        .select("doc_id", "length", "is_wide", "data", "range", "offset")
    )


def _pack_token_ids(id_lists: pa.ListArray) -> pa.Array:
    """Serialize each list as uint16, or as uint32 if any id in that list requires it."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = list_offsets(id_lists)
    if ids.min(initial=0) < 0:
        raise ValueError("token ids must be neither null nor negative")
    id_arrays = np.split(ids, offsets[1:])[:-1]
    packed = (
        array.astype("<u4" if array.max(initial=0) >= 1 << 16 else "<u2").tobytes()
        for array in id_arrays
    )
    return pa.array(packed, pa.binary())


def _compute_range_starts(documents: DataFrame) -> tuple[np.ndarray, bool]:
    """Return the ranges' start offsets plus the final end, and whether any id needs 4 bytes."""
    totals_df = documents.groupBy("range").agg(
        F.sum(col("length") + 1), F.max("is_wide")
    )
    range_ids, token_counts, is_wide = (
        column.to_numpy() for column in totals_df.toArrow().columns
    )
    range_sizes = np.zeros(16**RANGE_DIGITS, np.int64)
    range_sizes[range_ids] = token_counts
    return lengths_to_offsets(range_sizes), bool(is_wide.any())


def _write_shard_batch(
    documents: DataFrame,
    layout: ShardLayout,
    range_starts: np.ndarray,
    slots: range,
    folder: Folder,
) -> None:
    """Write the shards covering `slots`, a contiguous range per task, and append to the index."""
    split_documents = partial(
        without_stalls,
        partial(
            map, partial(_split_at_sequence_boundaries, layout, range_starts, slots)
        ),
    )
    write_files = partial(
        without_stalls, partial(_write_shard_files, layout, folder.uri)
    )
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots_per_partition = layout.shard_sequences * ceil(
        len(slots) / layout.shard_sequences / n_partitions
    )
    partition_id = expr(f"(slot - {slots.start}) div {slots_per_partition}").cast("int")
    index_df = (
        documents.mapInArrow(split_documents, from_arrow_schema(_PARTS_SCHEMA))
        .repartitionById(ceil(len(slots) / slots_per_partition), partition_id)
        .sortWithinPartitions("slot", "first_token")
        .mapInArrow(write_files, from_arrow_schema(_INDEX_SCHEMA))
    )
    index_df.write.parquet(folder / "index", mode="append")


def _split_at_sequence_boundaries(
    layout: ShardLayout,
    range_starts: np.ndarray,
    slots: range,
    documents: pa.RecordBatch,
) -> pa.RecordBatch:
    """Split each document and its separator at sequence boundaries; keep the chunks in `slots`."""
    separator = np.array([layout.separator_id], layout.dtype)
    packed = zip(documents["data"].to_pylist(), documents["is_wide"].to_pylist())
    id_arrays = (
        np.frombuffer(data, "<u4" if is_wide else "<u2") for data, is_wide in packed
    )
    tokens = np.concatenate(
        [array for ids in id_arrays for array in (ids, separator)], dtype=layout.dtype
    )

    lengths = documents["length"].to_numpy() + 1
    seq_len = layout.sequence_length
    starts = (
        range_starts[documents["range"].to_numpy()] + documents["offset"].to_numpy()
    )
    chunk_counts = (starts + lengths - 1) // seq_len - starts // seq_len + 1
    doc_idx = np.arange(len(documents)).repeat(chunk_counts)
    sequence_id = (
        starts[doc_idx] // seq_len
        + np.arange(len(doc_idx))
        - lengths_to_offsets(chunk_counts)[doc_idx]
    )
    first_token = np.maximum(sequence_id * seq_len, starts[doc_idx])
    chunk_offsets = np.append(
        lengths_to_offsets(lengths)[doc_idx] + first_token - starts[doc_idx],
        len(tokens),
    )

    slot = FeistelPermutation(layout.sequences, layout.key)(sequence_id)
    data = split_byte_buffer(tokens, chunk_offsets * layout.token_bytes)
    batch = pa.record_batch(
        [slot, first_token, documents["doc_id"].take(doc_idx), data], _PARTS_SCHEMA
    )
    return batch.filter((slot >= slots.start) & (slot < slots.stop))


def _write_shard_files(
    layout: ShardLayout, folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream sorted chunks to a temporary file per shard, and rename each file once complete."""
    fs, path = _resolve_filesystem(folder)
    padding = np.full(
        layout.sequence_length, layout.separator_id, layout.dtype
    ).tobytes()
    all_chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for shard, shard_chunks in groupby(
        all_chunks, lambda chunk: layout.locate(chunk["slot"])[0]
    ):
        temp_path = f"{path}/_draft-{uuid4().hex}"
        index_rows = []
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
            for slot, chunks in groupby(shard_chunks, itemgetter("slot")):
                chunks = list(chunks)
                data = b"".join(chunk["data"] for chunk in chunks)
                file.write(padded := data + padding[len(data) :])
                index_rows.append(
                    (
                        slot,
                        chunks[0]["first_token"] // layout.sequence_length,
                        *layout.locate(slot),
                        len(data) // layout.token_bytes,
                        sha256(padded).hexdigest(),
                        [chunk["doc_id"] for chunk in chunks],
                    )
                )
        fs.move(temp_path, f"{path}/{_shard_filename(shard)}")
        yield pa.record_batch(list(zip(*index_rows)), _INDEX_SCHEMA)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return (
        FileSystem.from_uri(folder) if ":/" in folder else (LocalFileSystem(), folder)
    )


def _shard_filename(shard: int) -> str:
    return f"shard-{shard:06d}.bin"
