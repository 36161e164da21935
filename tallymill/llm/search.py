"""Exact top-k search by inner product, with MaxScore pruning.

Each dimension is treated as a term whose postings are the candidates' weights in that dimension.
Each term has an upper bound on its score contribution. The lowest-bound terms whose bounds sum to
well below a query's current k-th best score are non-essential. Only the essential terms' postings
are traversed; non-essential terms are then probed one at a time, and only for candidates that can
still reach the top k.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
searches one shard for one block, and the per-shard results are merged. A few shards are searched
first to give each query an initial score threshold for the remaining shards.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    forall,
    isnotnull,
    transform,
    when,
    xxhash64,
)

from tallymill.llm.batches import list_offsets
from tallymill.llm.tiles import search_in_tiles
from tallymill.sources.workspace import materialize

# Postings are read in windows, each with its own upper bounds. Without initial thresholds, windows
# start small to establish them cheaply, then grow 4x at a time up to the maximum size.
FIRST_WINDOW, LARGEST_WINDOW = 64, 4096
# Non-essential bounds sum to at most this fraction of the threshold. Dense vectors contain every
# term, so using the full threshold would require probing nearly every candidate.
NON_ESSENTIAL_FRACTION = 0.5
# Number of queries scored against a window in one batch.
QUERIES_AT_ONCE = 512

# Scores that overflow a long are clamped to this range.
LOWEST_SCORE = -(2**63) + 2
HIGHEST_SCORE = 2**63 - 1
_SCORE_SENTINEL = LOWEST_SCORE - 1


def quantize(vector: Column, scale: int = 256) -> Column:
    """Map each component x to floor(scale * x). Return null if any is null or non-finite."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 131_072,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer array `vector`; other columns are ignored. Ties are
    broken by ascending `vec_id`. With `skip_own_id`, candidates with the query's id are excluded.

    Shorter vectors are zero-padded. Rows with a null id, vector or component are dropped. Exact
    duplicates are removed, but different vectors with the same id are treated as separate rows.
    Scores that overflow a long are clamped. The result is empty if either input is empty.
    """
    if min(k, shard_rows, block_rows) < 1:
        raise ValueError("k, shard_rows and block_rows must be at least 1")
    queries = materialize(_prepare_vectors(queries))
    candidates = materialize(_prepare_vectors(candidates))
    return search_in_tiles(
        queries.withColumnRenamed("vec_id", "query_id"),
        candidates,
        k,
        lambda block, shard: search_tile(block, shard, k, skip_own_id),
        blocks=ceil(queries.count() / block_rows),
        shards=ceil(candidates.count() / shard_rows),
    ).withColumnRenamed("found_id", "vec_id")


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return (
        rows.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))
        .distinct()
        .withColumn("row_hash", xxhash64("vec_id", "vector"))
    )


def search_tile(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top `k` candidates in the shard that exceed its `to_beat` threshold."""
    shard = shard.sort_by("vec_id")
    postings, candidate_ids = _to_matrix(shard["vector"]).T, shard["vec_id"].to_numpy()
    # float32 is the fastest to traverse, and is exact as long as all sums stay below 2**24.
    score_bound = (
        max(1, _max_abs_component(block["vector"]))
        * _max_abs_component(shard["vector"])
        * len(postings)
    )
    postings = np.ascontiguousarray(
        postings, np.float32 if score_bound < 2**24 else np.int64
    )
    return pa.concat_tables(
        _search_postings(
            block.slice(offset, QUERIES_AT_ONCE),
            postings,
            candidate_ids,
            k,
            skip_own_id,
        )
        for offset in range(0, max(len(block), 1), QUERIES_AT_ONCE)
    )


def _search_postings(
    block: pa.Table,
    postings: np.ndarray,
    candidate_ids: np.ndarray,
    k: int,
    skip_own_id: bool,
) -> pa.Table:
    queries = _to_matrix(block["vector"])
    query_ids = block["query_id"].to_numpy()
    n_terms = min(queries.shape[1], len(postings))
    top_k = _TopKAccumulator(len(queries), k)
    thresholds = block["to_beat"].fill_null(_SCORE_SENTINEL).to_numpy()
    start = 0
    window_size = FIRST_WINDOW if _SCORE_SENTINEL in thresholds else LARGEST_WINDOW
    while start < len(candidate_ids):
        window = postings[:n_terms, start : start + window_size]
        thresholds = np.maximum(thresholds, top_k.thresholds)
        query_idx, position, score = _score_above_thresholds(
            queries[:, :n_terms], window, thresholds
        )
        vec_id = candidate_ids[start + position]
        is_eligible = (vec_id != query_ids[query_idx]) | (not skip_own_id)
        top_k.offer(query_idx[is_eligible], vec_id[is_eligible], score[is_eligible])
        start = start + window_size
        window_size = min(4 * window_size, LARGEST_WINDOW)

    query_idx, position = np.nonzero(top_k.scores != _SCORE_SENTINEL)
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "row_hash": block["row_hash"].take(query_idx),
            "found_id": top_k.ids[query_idx, position],
            "score": top_k.scores[query_idx, position],
        }
    )


def _score_above_thresholds(
    queries: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Run `max_score_search`, falling back to Python integers for queries that could overflow."""
    may_overflow = (
        abs(queries.astype(float)) @ abs(postings.astype(float)).max(axis=1) >= 2**62
    )
    matches = max_score_search(
        queries * ~may_overflow[:, None],
        postings,
        np.where(may_overflow, 0, thresholds),
    )
    if not may_overflow.any():
        return np.array(matches)
    scores = (queries[may_overflow].astype(object) @ postings).clip(
        LOWEST_SCORE, HIGHEST_SCORE
    )
    query_idx, candidate_idx = np.nonzero(scores > thresholds[may_overflow, None])
    fallback_matches = (
        np.flatnonzero(may_overflow)[query_idx],
        candidate_idx,
        scores[query_idx, candidate_idx].astype(np.int64),
    )
    return np.hstack([matches, fallback_matches])


def max_score_search(
    queries: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and score of all pairs above the query's threshold.

    `queries` has shape (n_queries, n_terms) and `postings` has shape (n_terms, n_candidates).
    """
    min_max = np.array([postings.min(axis=1), postings.max(axis=1)], np.int64)
    bounds = np.maximum(queries * min_max[0], queries * min_max[1]).clip(0)
    term_order = bounds.argsort(axis=1)
    # cum_bounds[q, n] is the maximum contribution of the n lowest-bound terms for query q.
    cum_bounds = np.pad(
        np.take_along_axis(bounds, term_order, axis=1).cumsum(axis=1), ((0, 0), (1, 0))
    )
    n_non_essential = (
        cum_bounds[:, 1:] <= NON_ESSENTIAL_FRACTION * thresholds[:, None]
    ).sum(axis=1)
    is_essential = term_order.argsort(axis=1) >= n_non_essential[:, None]

    essential_scores = np.zeros((len(queries), postings.shape[1]), postings.dtype)
    for partial_scores, weights, term_mask in zip(
        essential_scores, queries.astype(postings.dtype), is_essential
    ):
        partial_scores += weights[term_mask] @ postings[term_mask]
    cutoffs = thresholds - cum_bounds[np.arange(len(queries)), n_non_essential]
    passing_idx = np.flatnonzero(
        essential_scores > cutoffs.astype(postings.dtype)[:, None]
    )
    query_idx, candidate_idx = np.divmod(passing_idx, postings.shape[1])
    score = essential_scores[query_idx, candidate_idx].astype(np.int64)
    n_unprobed = n_non_essential[query_idx]
    while len(active := np.flatnonzero(n_unprobed)):
        n_unprobed[active] -= 1
        term_idx = term_order[query_idx[active], n_unprobed[active]]
        probed_weights = postings[term_idx, candidate_idx[active]].astype(np.int64)
        score[active] += queries[query_idx[active], term_idx] * probed_weights
        competitive = np.flatnonzero(
            score + cum_bounds[query_idx, n_unprobed] > thresholds[query_idx]
        )
        query_idx = query_idx[competitive]
        candidate_idx = candidate_idx[competitive]
        score = score[competitive]
        n_unprobed = n_unprobed[competitive]
    return query_idx, candidate_idx, score


class _TopKAccumulator:
    """Running top k per query, by descending score. Candidates must arrive in ascending id order."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.full((n_queries, k), _SCORE_SENTINEL)
        self.ids = np.zeros((n_queries, k), np.int64)

    @property
    def thresholds(self) -> np.ndarray:
        """Each query's k-th best score, which later candidates must strictly exceed."""
        return self.scores[:, -1]

    def offer(
        self, query_idx: np.ndarray, vec_id: np.ndarray, score: np.ndarray
    ) -> None:
        n_queries, k = self.scores.shape
        query_idx = np.concatenate([np.arange(n_queries).repeat(k), query_idx])
        vec_id = np.append(self.ids, vec_id)
        score = np.append(self.scores, score)
        order = np.lexsort((-score, query_idx))
        top_k_idx = order[
            np.searchsorted(query_idx[order], np.arange(n_queries))[:, None]
            + np.arange(k)
        ]
        self.ids, self.scores = vec_id[top_k_idx], score[top_k_idx]


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = np.diff(list_offsets(vectors))
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _max_abs_component(vectors: pa.ChunkedArray) -> int:
    return max(
        abs(value or 0)
        for value in pc.min_max(pc.list_flatten(vectors)).as_py().values()
    )
