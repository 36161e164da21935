"""Byte-level BPE encoding and decoding with a ranked vocabulary.

Each pre-tokenised piece starts as one token per byte. The adjacent pair that forms the lowest-rank
token is merged, leftmost first, until no mergeable pair remains. Each distinct piece is encoded
once per batch. Pieces are bucketed by length into padded matrices, one piece per row, and each
iteration merges one pair in every row. No shuffle is required.
"""

import base64
import heapq
import os
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.llm.batches import (
    to_byte_buffer,
    split_byte_buffer,
    list_offsets,
    lengths_to_offsets,
    with_arrow_column,
)
from tallymill.llm.columns import text_or_empty
from tallymill.llm.pieces import PreTokeniser

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Each piece goes in the narrowest matrix that fits it. Merging a row is quadratic in its width, so
# the rare piece that exceeds the widest matrix falls back to an equivalent heap-based merge.
MATRIX_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)
# Maximum cells per matrix, small enough to fit in the CPU cache.
MATRIX_CELLS = 1 << 17

# Sentinel used both as row padding and as the rank of a pair that cannot be merged.
_NO_RANK = np.iinfo(np.int32).max


def encode_texts(docs: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Encode the full `text` into `token_ids`; empty or null text produces no tokens.

    Special token strings are encoded as ordinary text. Rows are encoded independently, including
    duplicates, and empty input produces empty output.
    """
    return with_arrow_column(
        docs, "token_ids", "array<int>", vocabulary.encode, text_or_empty()
    )


def decode_tokens(df: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Decode `token_ids` into the binary column `decoded`, which may end mid-character.

    A null list decodes to empty bytes. A list with a null or out-of-vocabulary id decodes to null.
    """
    return with_arrow_column(
        df, "decoded", "binary", vocabulary.decode, col("token_ids")
    )


def encode_and_decode(docs: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Fuse `encode_texts` and `decode_tokens` to use one Python worker per task instead of two."""

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["token_ids", "decoded"]
        )

    return_type = "struct<token_ids: array<int>, decoded: binary>"
    result = with_arrow_column(
        docs, "token_ids", return_type, round_trip, text_or_empty()
    )
    return result.withColumns(
        {name: col("token_ids")[name] for name in ("token_ids", "decoded")}
    )


class Vocabulary:
    """A BPE vocabulary in which a token's rank is also its id.

    The data shipped to tasks depends only on the size of the vocabulary.
    """

    def __init__(self, tokens: Sequence[bytes]):
        ids = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([byte]) not in ids for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._tokens = pa.array(tokens, pa.binary())
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self._splitter = PreTokeniser()
        self._pairs = _PairRankTable(
            {
                (ids[token[:split]], ids[token[split:]]): rank
                for token, rank in ids.items()
                for split in range(1, len(token))
                if token[:split] in ids and token[split:] in ids
            }
        )

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a file with one base64 token and rank per line, by default from `$TOKENIZER_DIR`."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
        entries = (
            line.split() for line in path.read_bytes().splitlines() if line.strip()
        )
        tokens = {int(rank): base64.b64decode(token) for token, rank in entries}
        if tokens.keys() != set(range(len(tokens))):
            raise ValueError(f"the ranks in {path} must run from 0 without gaps")
        return cls([tokens[rank] for rank in range(len(tokens))])

    def __len__(self) -> int:
        return len(self._tokens)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pieces, text_offsets = self._splitter.split(texts)
        distinct = pieces.dictionary_encode()
        encoded = self._encode_pieces(distinct.dictionary).take(distinct.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(text_offsets), encoded.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it contains an unknown id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = list_offsets(id_lists)
        unknown = np.flatnonzero((ids < 0) | (ids >= len(self)))
        data, token_offsets = to_byte_buffer(
            self._tokens.take(ids.clip(0, len(self) - 1))
        )
        has_unknown = np.diff(np.searchsorted(unknown, offsets)) > 0
        return pc.if_else(
            has_unknown, None, split_byte_buffer(data, token_offsets[offsets])
        )

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode each piece as token ids. Pieces already in the vocabulary skip merging."""
        data, offsets = to_byte_buffer(pieces)
        byte_ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(_NO_RANK).to_numpy()
        buckets = np.where(
            vocab_ids == _NO_RANK, np.searchsorted(MATRIX_WIDTHS, lengths), -1
        )

        order = [np.flatnonzero(buckets == -1)]
        encoded = [_strip_padding(vocab_ids[order[0], None])]
        for bucket, width in enumerate(MATRIX_WIDTHS):
            bucket_rows = np.flatnonzero(buckets == bucket)
            columns = np.arange(width)
            for start in range(
                0, len(bucket_rows), chunk_size := MATRIX_CELLS // width
            ):
                rows = bucket_rows[start : start + chunk_size]
                matrix = byte_ids.take(offsets[rows, None] + columns, mode="clip")
                matrix[columns >= lengths[rows, None]] = _NO_RANK
                order.append(rows)
                encoded.append(_strip_padding(self._merge_matrix(matrix)))

        order.append(np.flatnonzero(buckets == len(MATRIX_WIDTHS)))
        merged = [
            self._merge_long(byte_ids[offsets[row] : offsets[row + 1]])
            for row in order[-1]
        ]
        encoded.append(pa.array(merged, pa.list_(pa.int32())))
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(order)))

    def _merge_matrix(self, matrix: np.ndarray) -> np.ndarray:
        """Apply all BPE merges to each row. Each iteration drops one column and finished rows."""
        # Pad one column on each side so that every merged token has two neighbours.
        ids = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_NO_RANK)
        ranks = np.full_like(ids, _NO_RANK)
        result = np.full_like(ids, _NO_RANK)
        ranks[:, 1:-2] = self._pairs.ranks(matrix[:, :-1], matrix[:, 1:])
        row_ids = np.arange(len(ids))
        while len(row_ids):
            width = ids.shape[1]
            flat_ids = ids.ravel()
            flat_ranks = ranks.ravel()
            pos = ranks.argmin(axis=1) + np.arange(0, ids.size, width)
            can_merge = flat_ranks.take(pos) != _NO_RANK
            done = np.flatnonzero(~can_merge)
            pos = pos[can_merge]
            result[row_ids[done], :width] = ids.take(done, axis=0)

            flat_ids[pos] = merged = flat_ranks.take(pos)
            flat_ranks[pos - 1] = self._pairs.ranks(flat_ids.take(pos - 1), merged)
            flat_ranks[pos] = self._pairs.ranks(merged, flat_ids.take(pos + 2))

            keep_mask = can_merge.repeat(width)
            keep_mask[pos + 1] = False
            remaining = np.flatnonzero(keep_mask).reshape(-1, width - 1)
            ids = flat_ids.take(remaining)
            ranks = flat_ranks.take(remaining)
            row_ids = row_ids[can_merge]
        return result

    def _merge_long(self, piece: np.ndarray) -> list[int]:
        """Apply BPE merges to a piece of any length, using a linked list and a heap of pairs."""
        ids = [_NO_RANK, *piece.tolist(), _NO_RANK]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        ranks = [_NO_RANK, *self._pairs.ranks(piece[:-1], piece[1:]).tolist(), _NO_RANK]
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_RANK)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed = next_pos[pos]
            ids[pos], ids[removed], ranks[removed] = rank, _NO_RANK, _NO_RANK
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            for left in (prev_pos[pos], pos):
                ranks[left] = self._pairs.rank(ids[left], ids[next_pos[left]])
                if ranks[left] != _NO_RANK:
                    heapq.heappush(heap, (ranks[left], left))
        return [token for token in ids if token != _NO_RANK]


class _PairRankTable:
    """A linear-probing hash table that maps a pair of token ids to the merged token's rank."""

    # 2**64 divided by the golden ratio, for multiplicative hashing.
    _MULTIPLIER = 0x9E3779B97F4A7C15

    def __init__(self, ranks: Mapping[tuple[int, int], int]):
        bits = len(ranks).bit_length() + 2
        self._shift = 64 - bits
        self._last = (1 << bits) - 1
        self._keys = np.zeros(1 << bits, np.uint64)
        self._ranks = np.full(1 << bits, _NO_RANK, np.int32)
        for (left, right), rank in ranks.items():
            slot = self._slot(key := left << 32 | right)
            self._keys[slot], self._ranks[slot] = key, rank

    def rank(self, left: int, right: int) -> int:
        """Look up the rank of a single pair."""
        return int(self._ranks[self._slot(left << 32 | right)])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the ranks of many pairs in one vectorised call."""
        keys = (left.astype(np.int64) << 32 | right).view(np.uint64).ravel()
        slots = (keys * np.uint64(self._MULTIPLIER) >> np.uint64(self._shift)).view(
            np.int64
        )
        ranks = self._ranks[slots]
        collisions = np.flatnonzero((ranks != _NO_RANK) & (self._keys[slots] != keys))
        while len(collisions):
            slots[collisions] = probed = (slots[collisions] + 1) & self._last
            ranks[collisions] = self._ranks[probed]
            collisions = collisions[
                (ranks[collisions] != _NO_RANK)
                & (self._keys[probed] != keys[collisions])
            ]
        return ranks.reshape(left.shape)

    def _slot(self, key: int) -> int:
        slot = key * self._MULTIPLIER % 2**64 >> self._shift
        while self._ranks[slot] != _NO_RANK and self._keys[slot] != key:
            slot = (slot + 1) & self._last
        return slot


def _strip_padding(matrix: np.ndarray) -> pa.ListArray:
    mask = matrix != _NO_RANK
    return pa.ListArray.from_arrays(
        lengths_to_offsets(mask.sum(axis=1)).astype(np.int32), matrix[mask]
    )
