"""Best-first top-k search over the posting lists of one shard, using range maximum queries.

Documents are identified by their position in the shard. For any interval of positions, a sparse
table gives the maximum impact in a posting list with two lookups. Summed over the query terms,
these maxima are an upper bound on every score in the interval. The interval with the highest bound
is split at the document with the largest weighted impact: that document is scored, and bounds are
computed for the intervals on either side. The search stops when no bound can beat the k-th best
score, so most postings are never visited.
"""

from typing import NamedTuple

import numpy as np

from tallymill.llm.batches import splitmix64

# Each step splits up to INTERVALS_AT_ONCE of the best intervals, or fewer if the number of
# intervals times the number of query terms would exceed RANGES_AT_ONCE.
INTERVALS_AT_ONCE, RANGES_AT_ONCE = 64, 1 << 16

_INTERVAL_DTYPE = np.dtype(
    [(name, np.int64) for name in ("start", "stop", "bound", "peak")]
)


class SearchHits(NamedTuple):
    """The top documents by descending score, and the number of documents `scored` to find them."""

    places: np.ndarray
    scores: np.ndarray
    scored: int


class PostingLists:
    """Posting lists built from parallel arrays of term ids, document positions and impacts."""

    def __init__(
        self, term_ids: np.ndarray, positions: np.ndarray, impacts: np.ndarray
    ):
        self._documents = int(positions.max(initial=-1)) + 1
        keys = term_ids.astype(np.int64) * self._documents + positions
        key_order = np.argsort(keys)
        self._keys = keys[key_order]
        positions = positions[key_order]
        impacts = impacts[key_order]

        # The sparse tables store ranks, which identify both a posting and its impact; 0 means none.
        # Break impact ties by hash, or a run of duplicates would be split off one at a time.
        rank_order = np.lexsort((splitmix64(positions.astype(np.uint64)), impacts))
        self._impact_of = np.append(0, impacts[rank_order])
        self._place_of = np.append(0, positions[rank_order])

        # Row j holds the maximum over the 2**j postings starting at each index. The tables of all
        # lists are concatenated; entries that cross into the next list are never queried.
        num_levels = int(np.bincount(term_ids).max(initial=1)).bit_length()
        self._maxima = np.zeros((num_levels, len(keys) + 1), np.int32)
        self._maxima[0, rank_order] = np.arange(1, len(keys) + 1)
        for level in range(1, num_levels):
            prev_row = self._maxima[level - 1]
            half_width = 1 << (level - 1)
            np.maximum(
                prev_row[:-half_width],
                prev_row[half_width:],
                out=self._maxima[level, :-half_width],
            )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int = 0
    ) -> SearchHits:
        """Return the top `k` documents scoring above `floor`, by the sum of weight times impact.

        `weights` and `floor` must be non-negative. Ties go to the earlier position.
        """
        positions = np.zeros(0, np.int64)
        scores = np.zeros(0, np.int64)
        num_scored = 0
        if not len(terms):
            return SearchHits(positions, scores, num_scored)
        batch_size = min(INTERVALS_AT_ONCE, 1 + RANGES_AT_ONCE // len(terms))
        frontier = self._intervals(
            terms, weights, np.array([[0, self._documents]])
        ).ravel()
        while True:
            threshold, kth_position = (
                (scores[-1], positions[-1]) if len(scores) == k else (floor, 0)
            )
            may_win_tie = frontier.start < kth_position
            frontier = frontier[frontier.bound + may_win_tie > threshold]
            if not len(frontier):
                return SearchHits(positions, scores, num_scored)
            best_first = np.argpartition(
                -frontier.bound, min(batch_size, len(frontier)) - 1
            )
            batch = frontier[best_first[:batch_size]]
            frontier = frontier[best_first[batch_size:]]

            edges = np.stack(
                [batch.start, batch.peak, batch.peak + 1, batch.stop], axis=1
            )
            # The intervals are disjoint, and lookups are much faster in sorted order.
            left, peaks, right = self._intervals(
                terms, weights, np.sort(edges, axis=0)
            ).T
            frontier = np.concatenate([frontier, left, right]).view(np.recarray)
            # The bound of a single-document interval is that document's exact score.
            positions = np.append(positions, peaks.start)
            scores = np.append(scores, peaks.bound)
            top_k = np.lexsort((positions, -scores))[
                : min(k, np.count_nonzero(scores > floor))
            ]
            positions = positions[top_k]
            scores = scores[top_k]
            num_scored = num_scored + len(peaks)

    def _intervals(
        self, terms: np.ndarray, weights: np.ndarray, edges: np.ndarray
    ) -> np.recarray:
        """Build the intervals between adjacent `edges` in each row.

        Each covers [`start`, `stop`) and has an upper `bound` on its scores and a `peak`, the
        position of its largest weighted impact.
        """
        terms = terms[:, None, None]
        weights = weights[:, None, None]
        offsets = np.searchsorted(self._keys, terms * self._documents + edges)
        ranks = self._range_maxima(offsets[..., :-1], offsets[..., 1:])
        term_bounds = weights * self._impact_of[ranks]
        peak = self._place_of[
            np.take_along_axis(ranks, term_bounds.argmax(axis=0)[None], axis=0)[0]
        ]
        columns = [edges[:, :-1], edges[:, 1:], term_bounds.sum(axis=0), peak]
        return np.rec.fromarrays(columns, dtype=_INTERVAL_DTYPE)

    def _range_maxima(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the maximum rank of the postings in [`start`, `end`), which must lie in one list."""
        level = np.frexp(np.maximum(end - start, 1))[1] - 1
        max_ranks = np.maximum(
            self._maxima[level, start], self._maxima[level, end - (1 << level)]
        )
        return np.where(end > start, max_ranks, 0)
