"""Locate word stem features in texts and find the highest-weighted passage of each text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.batches import split_words

# A word's features are its prefixes of these lengths, counting a trailing space.
STEM_LENGTHS = (4, 5, 6, 8, 32)
# Any long text may contain a suspicious stem by chance, so a stem that recurs within this many
# words is a separate feature, named by appending the marker to the stem.
RECURRENCE_WORDS, RECURRENCE_MARK = 100, "+"
# A passage is a sliding window of this many words, roughly a few sentences.
PASSAGE_WORDS = 50

# Weights are rounded to multiples of this value so that their cumulative sums are exact.
_WEIGHT_UNIT = 2.0**-20


class FeatureOccurrences(NamedTuple):
    """Parallel arrays of each occurrence's text index, word position in that text and feature index."""

    text: np.ndarray
    place: np.ndarray
    feature: np.ndarray


def find_features(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, FeatureOccurrences]:
    """Return the feature `vocabulary` (by default, all features found) and its occurrences in `texts`."""
    stem_vocabulary = (
        None
        if vocabulary is None
        else pc.utf8_rtrim(vocabulary, RECURRENCE_MARK).unique()
    )
    stems, (text_ids, positions, stem_ids), is_recurrence = _find_stems(
        texts, stem_vocabulary
    )
    marked_stems = pc.binary_join_element_wise(stems, RECURRENCE_MARK, "")
    if vocabulary is None:
        vocabulary = pa.concat_arrays(
            [stems, marked_stems.take(np.unique(stem_ids[is_recurrence]))]
        )
    plain_ids, marked_ids = (
        pc.index_in(names, vocabulary).fill_null(-1).to_numpy()
        for names in (stems, marked_stems)
    )

    feature_ids = np.append(plain_ids[stem_ids], marked_ids[stem_ids[is_recurrence]])
    text_ids, positions = (
        np.append(arr, arr[is_recurrence])[feature_ids >= 0]
        for arr in (text_ids, positions)
    )
    return vocabulary, FeatureOccurrences(
        text_ids, positions, feature_ids[feature_ids >= 0]
    )


def deduplicate_occurrences(uses: FeatureOccurrences) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text, feature) pairs. `uses` must be ordered as by `find_features`."""
    is_first = (np.diff(uses.text, prepend=-1) != 0) | (
        np.diff(uses.feature, prepend=-1) != 0
    )
    return uses.text[is_first], uses.feature[is_first]


class Passages:
    """All passages in a batch of texts, each weighted by the sum over its distinct features.

    An occurrence counts toward passages that end at or after its position, until it leaves the
    window or the next occurrence of the same feature supersedes it. A single sweep over these start
    and end events therefore computes the weight of every passage.
    """

    def __init__(self, uses: FeatureOccurrences, num_texts: int):
        """Occurrences of the same feature in the same text must be contiguous and sorted by position."""
        self._uses, self._texts = uses, num_texts
        self._from = uses.text.astype(np.int64) << 32 | uses.place
        self._until = self._from + PASSAGE_WORDS
        superseded = np.flatnonzero(
            (np.diff(uses.feature) == 0) & (np.diff(uses.text) == 0)
        )
        self._until[superseded] = np.minimum(
            self._until[superseded], self._from[superseded + 1]
        )

        # At the same position, end events sort before start events, so no partial sum overshoots.
        events = np.append(self._until, self._from)
        sort_order = np.argsort(events, kind="stable")
        self._changes, self._sign = events[sort_order], np.where(
            sort_order < len(self._from), -1, 1
        )
        self._changed = np.tile(uses.feature, 2)[sort_order]

    def greatest_weights(self, weights: np.ndarray) -> np.ndarray:
        """Return each text's maximum passage weight. Feature weights must be non-negative."""
        return self._sweep(weights)[1]

    def heaviest(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (text, feature) pairs of each text's highest-weighted passage, the last on ties."""
        running_sums, max_weights = self._sweep(weights)
        peaks = self._changes[
            (running_sums == max_weights[self._changes >> 32]) & (self._sign > 0)
        ]
        end_by_text = np.zeros(self._texts, np.int64)
        np.maximum.at(end_by_text, peaks >> 32, peaks)
        passage_end = end_by_text[self._uses.text]
        in_passage = (self._from <= passage_end) & (passage_end < self._until)
        return self._uses.text[in_passage], self._uses.feature[in_passage]

    def _sweep(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rounded = np.round(weights / _WEIGHT_UNIT) * _WEIGHT_UNIT
        running_sums = np.cumsum(rounded[self._changed] * self._sign)
        max_weights = np.zeros(self._texts)
        np.maximum.at(max_weights, self._changes >> 32, running_sums)
        return running_sums, max_weights


def _find_stems(
    texts: pa.Array, vocabulary: pa.Array | None
) -> tuple[pa.Array, FeatureOccurrences, np.ndarray]:
    """Return the stem `vocabulary` (all stems if None), its occurrences and a recurrence mask."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " "
    )
    distinct_words, word_ids, offsets = split_words(normalised)
    padded_words = pc.binary_join_element_wise(
        distinct_words.cast(pa.string()), "", " "
    )
    stems = pa.concat_arrays(
        [pc.utf8_slice_codeunits(padded_words, 0, length) for length in STEM_LENGTHS]
    )
    vocabulary = stems.unique() if vocabulary is None else vocabulary
    stems_by_word = (
        pc.index_in(stems, vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(STEM_LENGTHS), -1)
    )
    # A short word yields the same stem at several lengths; count it only once.
    stems_by_word = np.where(
        np.diff(stems_by_word, axis=0, prepend=-1) == 0, -1, stems_by_word
    )

    matched_positions = np.flatnonzero((stems_by_word >= 0).any(axis=0)[word_ids])
    stem_ids = stems_by_word[:, word_ids[matched_positions]].astype(np.int64)
    # Sort by stem, then position, so that successive occurrences of a stem are adjacent.
    uses = np.sort((stem_ids << 32 | matched_positions)[stem_ids >= 0])
    stem_ids = (uses >> 32).astype(np.int32)
    positions = uses.astype(np.int32)
    text_ids = np.arange(len(texts), dtype=np.int32).repeat(np.diff(offsets))[positions]
    is_repeat = (np.diff(stem_ids, prepend=-1) == 0) & (
        np.diff(text_ids, prepend=-1) == 0
    )
    is_recurrence = is_repeat & (np.diff(positions, prepend=0) <= RECURRENCE_WORDS)
    return (
        vocabulary,
        FeatureOccurrences(
            text_ids, (positions - offsets[text_ids]).astype(np.int32), stem_ids
        ),
        is_recurrence,
    )
