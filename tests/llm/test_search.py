from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tallymill.llm import search
from tallymill.llm.search import (
    HIGHEST_SCORE,
    LOWEST_SCORE,
    max_score_search,
    quantize,
    search_top_k,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df


def make_vectors_df(spark, rows):
    return create_df(spark, rows, "vec_id bigint, vector array<bigint>")


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(ranked[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("spread", [2, 100, 2**27])
def test_pruning_keeps_all_pairs_above_threshold(spread):
    rng = np.random.default_rng(1)
    queries, postings = (
        rng.integers(-spread, spread, shape) for shape in [(40, 9), (9, 300)]
    )
    scores = queries @ postings
    thresholds = np.sort(scores)[np.arange(40), rng.choice([0, 150, 290, 299], 40)]
    query_idx, candidate_idx = np.nonzero(scores > thresholds[:, None])
    assert np.array_equal(
        max_score_search(queries, postings, thresholds),
        (query_idx, candidate_idx, scores[query_idx, candidate_idx]),
    )


class CountingPostings:
    """Postings wrapper that counts entries read by indexing. Calls to min and max are not counted."""

    def __init__(self, postings):
        self._postings, self.read = postings, 0
        self.min, self.max = postings.min, postings.max
        self.shape = postings.shape
        self.dtype = postings.dtype

    def __getitem__(self, index):
        self.read += self._postings[index].size
        return self._postings[index]


@pytest.mark.parametrize("decay, most_read", [(1, 0.8), (0.9, 0.2)])
def test_non_essential_postings_are_probed_not_scanned(decay, most_read):
    vectors = (
        np.random.default_rng(3)
        .normal(0, 32 * decay ** np.arange(64), (4196, 64))
        .astype(int)
    )
    queries = vectors[:100]
    postings = CountingPostings(vectors[100:].T)
    scores = queries @ vectors[100:].T
    thresholds = np.sort(scores)[:, -6]
    query_idx, candidate_idx = np.nonzero(scores > thresholds[:, None])
    matches = max_score_search(queries, postings, thresholds)
    assert np.array_equal(
        matches, (query_idx, candidate_idx, scores[query_idx, candidate_idx])
    )
    assert postings.read < most_read * scores.size * 64


def test_threshold_from_earlier_shard_prunes_candidates():
    query_block = pa.table(
        {"query_id": [1, 2], "row_hash": [0, 0], "to_beat": [7, None]}
    )
    query_block = query_block.append_column("vector", pa.array([[1], [1]]))
    shard = pa.table({"vec_id": [5, 6, 7], "vector": [[9], [7], [3]]})
    matches = search.search_tile(query_block, shard, 2, skip_own_id=True)
    assert (matches["query_id"].to_pylist(), matches["found_id"].to_pylist()) == (
        [1, 2, 2],
        [5, 5, 6],
    )


@pytest.mark.parametrize("spread", [1, 100])
def test_sharded_search_matches_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 16)
    rng = np.random.default_rng(2)
    rows = list(enumerate(rng.integers(-spread, spread + 1, (600, 6)).tolist(), -20))
    rows += [(n, [spread] * 6) for n in range(1000, 1300)]
    queries = rows[::9]
    top_k_df = search_top_k(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, rows),
        5,
        shard_rows=200,
        block_rows=40,
    )
    assert_same_rows(top_k_df, brute_force_top_k(queries, rows, 5))


def test_handles_edge_case_rows_and_fewer_candidates_than_k(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [-3]),
        (3, []),
        (4, [0, 5, 7]),
        (4, [2, 2]),
        (7, [2**31 + 1, 3]),
    ]
    rows = [*valid_rows, (1, [1, 2]), (None, [9]), (5, None), (6, [1, None])]
    vectors_df = make_vectors_df(spark, rows).withColumns(
        {name: lit("x") for name in ("shard", "score")}
    )
    assert_same_rows(
        search_top_k(vectors_df, vectors_df, 9),
        brute_force_top_k(valid_rows, valid_rows, 9),
    )
    self_match_df = search_top_k(
        vectors_df.filter("vec_id = 2"), vectors_df, 1, skip_own_id=False
    )
    assert_same_rows(self_match_df, [(2, 1, 2, 9)])
    assert search_top_k(vectors_df, vectors_df.limit(0), 3).collect() == []
    assert search_top_k(vectors_df.limit(0), vectors_df, 3).collect() == []


def test_scores_overflowing_int64_are_clamped(spark):
    rows = enumerate([[3e38], [1.0], [-1.0], [0.0]])
    vectors_df = create_df(spark, rows, "vec_id bigint, embedding array<float>")
    vectors_df = vectors_df.withColumn("vector", quantize(col("embedding")))
    assert_same_rows(
        search_top_k(vectors_df.filter("vec_id = 0"), vectors_df, 3),
        [(0, 1, 1, HIGHEST_SCORE), (0, 2, 3, 0), (0, 3, 2, LOWEST_SCORE)],
    )


def test_quantize_floors_and_returns_null_for_null_or_non_finite_values(spark):
    rows = enumerate([[0.5, -0.001, 0.999], None, [1.0, None], [nan], [-inf]])
    embeddings_df = create_df(spark, rows, "n int, embedding array<float>")
    assert_same_rows(
        embeddings_df.select("n", quantize(col("embedding"))),
        enumerate([[128, -1, 255], *[None] * 4]),
    )
