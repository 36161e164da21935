"""Word shingles, bottom-k sketches, and lower bounds on the sketch overlap of similar texts.

A single hash function orders all shingles, and a text's sketch keeps its k smallest hashes. The k
smallest hashes across two texts are a random sample of their union, and each appears in both
sketches with probability equal to the texts' Jaccard similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallymill.llm.batches import lengths_to_offsets, splitmix64, split_words

# Probability that a single sketch test rejects a pair exactly at the similarity threshold.
FALSE_NEGATIVE_PROBABILITY = 1e-9

SKETCH_TYPE = "struct<n_shingles: bigint, values: array<bigint>>"


@dataclass(frozen=True)
class ShingleSimilarity:
    """Two texts are similar if the Jaccard similarity of their shingles is at least `percent`.

    A shingle is `shingle_words` consecutive words, with ASCII letters lowercased. A shorter text
    has a single shingle of all its words, and a text without words never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs at least one word, and percent must be from 1 to 100"
            )

    def holds(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Return whether each pair of texts is similar, using exact shingle sets, not hashes."""
        is_similar = []
        for pair in zip(left_texts.to_pylist(), right_texts.to_pylist()):
            left, right = map(self._shingles, pair)
            n_shared = len(left & right)
            is_similar.append(
                100 * n_shared >= self.percent * (len(left) + len(right) - n_shared) > 0
            )
        return pa.array(is_similar, pa.bool_())

    def sketch(self, k: int | None, texts: pa.Array) -> pa.StructArray:
        """Return each text's `n_shingles` and `k` smallest hash `values` (all if None), ascending."""
        return _build_sketches(
            [(len(hashes), hashes[:k]) for hashes in self._hashes(texts)]
        )

    def neighbours(self, k: int, texts: pa.Array) -> pa.StructArray:
        """Like `sketch`, but hash each value together with its successor (0 for the last value)."""
        sketches = self.sketch(k, texts)
        offsets = sketches.field("values").offsets.to_numpy()
        values = sketches.field("values").values.to_numpy()
        successors = np.append(values, 0)
        successors[offsets] = 0
        pair_hashes = splitmix64(values.view(np.uint64)).view(np.int64) + successors[1:]
        columns = [
            sketches.field("n_shingles"),
            pa.ListArray.from_arrays(offsets, pair_hashes),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(sketches.type))

    def sure_overlap(self, k: int, run: int = 1) -> int:
        """Return a lower bound on the shared runs in a full union sketch of two similar texts.

        A shared run is `run` consecutive values that occur in both texts. The actual count falls
        below the bound with probability at most `FALSE_NEGATIVE_PROBABILITY`.
        """
        similarity = self.percent / 100
        # probs[streak, count] is updated once per value; the last row includes longer streaks.
        probs = np.zeros((run, k + 1))
        probs[0, 0] = 1
        for _ in range(k):
            shared_probs = similarity * probs
            probs = np.vstack([(1 - similarity) * probs.sum(axis=0), shared_probs[:-1]])
            probs[-1, 1:] += shared_probs[-1, :-1]
        return int((probs.sum(axis=0).cumsum() <= FALSE_NEGATIVE_PROBABILITY).sum())

    def _shingles(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def _hashes(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes in ascending order."""
        vocabulary, word_ids, offsets = split_words(pc.ascii_lower(texts))
        vocabulary_bytes = vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        shingle_hashes = word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary_bytes), np.uint64
        )[word_ids]
        words_remaining = offsets[1:].repeat(np.diff(offsets)) - np.arange(
            len(word_ids)
        )
        for shift in range(1, self.shingle_words):
            extended_hashes = splitmix64(shingle_hashes) + np.roll(word_hashes, -shift)
            shingle_hashes = np.where(
                shift < words_remaining, extended_hashes, shingle_hashes
            )
        shingle_hashes = splitmix64(shingle_hashes).view(np.int64)
        for start, end in pairwise(offsets.tolist()):
            n_shingles = max(end - start - self.shingle_words + 1, end > start)
            hashes = np.sort(shingle_hashes[start : start + n_shingles])
            yield np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def _build_sketches(entries: list[tuple[int, np.ndarray]]) -> pa.StructArray:
    shingle_counts, values = zip(*entries)
    offsets = lengths_to_offsets([len(hashes) for hashes in values]).astype(np.int32)
    value_lists = pa.ListArray.from_arrays(offsets, np.concatenate(values))
    columns = [pa.array(shingle_counts, pa.int64()), value_lists]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "values"])
