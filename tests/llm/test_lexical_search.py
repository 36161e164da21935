import re
from collections import Counter, defaultdict
from math import floor, log

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from tallymill.llm import lexical_search
from tallymill.llm.lexical_search import search_texts
from tallymill.llm.postings import PostingLists
from tallymill.llm.tiles import SEARCH_RESULT_SCHEMA, search_in_tiles
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, generate_prose, make_texts_df
from tests.support.compare import assert_same_rows
from tests.support.settings import LARGE_SCALE_SETTINGS


def make_queries_df(spark, rows):
    return make_texts_df(spark, rows).withColumnRenamed("doc_id", "query_id")


def count_terms(text):
    lowered = (text or "").encode().lower().decode()
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def brute_force_bm25(queries, rows, k, saturation_tenths=20, length_percent=50):
    docs = [(doc_id, count_terms(text)) for doc_id, text in rows if doc_id is not None]
    docs = [(doc_id, counts) for doc_id, counts in docs if counts]
    doc_freqs = Counter(term for _, counts in docs for term in counts)
    total_terms = sum(counts.total() for _, counts in docs)

    def score_document(terms, counts):
        length_norm = (
            100
            - length_percent
            + length_percent * counts.total() * len(docs) // total_terms
        )
        return sum(
            floor(1000 * log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1)))
            * (
                10**9
                * counts[term]
                // (1000 * counts[term] + saturation_tenths * length_norm)
            )
            for term in terms & counts.keys()
        )

    query_terms = defaultdict(set)
    for query_id, text in queries:
        query_terms[query_id].update(count_terms(text))
    for query_id, terms in query_terms.items():
        ranked = sorted(
            (-score_document(terms, counts), doc_id) for doc_id, counts in docs
        )
        for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1):
            if neg_score:
                yield query_id, rank, doc_id, -neg_score


def make_posting_lists(impacts):
    term_indices, doc_indices = np.nonzero(impacts)
    return PostingLists(term_indices, doc_indices, impacts[term_indices, doc_indices])


def assert_exact_top_k(hits, scores, k):
    top_indices = [
        index for index in np.argsort(-scores, kind="stable")[:k] if scores[index]
    ]
    assert (
        hits.places.tolist() == top_indices
        and hits.scores.tolist() == scores[top_indices].tolist()
    )


@pytest.mark.parametrize("documents", [1, 2, 63, 64, 65, 700])
@pytest.mark.parametrize("spread", [2, 3, 1000])
def test_best_first_search_matches_exhaustive_scoring(documents, spread):
    random = np.random.default_rng(documents)
    impacts = random.integers(1, spread, (12, documents))
    impacts *= random.random((12, documents)) < np.geomspace(1, 0.01, 12)[:, None]
    posting_lists = make_posting_lists(impacts)
    for k in (1, 5, 50, 1000):
        terms = random.choice(12, random.integers(1, 9), replace=False)
        weights = random.integers(0, spread, len(terms))
        assert_exact_top_k(
            posting_lists.search(terms, weights, k), weights @ impacts[terms], k
        )


def test_block_max_pruning_skips_most_documents():
    random = np.random.default_rng(1)
    term_probs = np.geomspace(0.9, 0.001, 20)
    impacts = random.integers(200, 900, (20, 50_000))
    impacts *= random.random(impacts.shape) < term_probs[:, None]
    weights = (-1000 * np.log(term_probs)).astype(int)
    hits = make_posting_lists(impacts).search(np.arange(20), weights, 10)
    assert_exact_top_k(hits, weights @ impacts, 10)
    assert hits.scored < np.count_nonzero(weights @ impacts) / 8

    thresholded_hits = make_posting_lists(impacts).search(
        np.arange(20), weights, 10, floor=hits.scores[2]
    )
    assert_exact_top_k(thresholded_hits, weights @ impacts, 2)
    assert thresholded_hits.scored < hits.scored


def test_skips_scoring_most_duplicate_documents():
    hits = make_posting_lists(np.full((3, 50_000), 7)).search(
        np.arange(3), np.ones(3, int), 5
    )
    assert hits.places.tolist() == [0, 1, 2, 3, 4] and hits.scored < 500


DOCUMENT_ROWS = [(n * 7 % 401, generate_prose(n, 5 + n % 60)) for n in range(300)]
DOCUMENT_ROWS += [(n, generate_prose("copied", 30)) for n in range(1000, 1150)]
QUERIES = [(n, generate_prose(n, 1 + n % 12).upper()) for n in range(30)] + [
    (99, generate_prose("copied", 9))
]


def test_shards_and_blocks_merge_to_the_exact_ranking(spark):
    size_limits = {"shard_postings": 900, "block_terms": 60}
    result_df = search_texts(
        make_queries_df(spark, QUERIES),
        make_texts_df(spark, DOCUMENT_ROWS),
        20,
        **size_limits,
    )
    assert_same_rows(result_df, brute_force_bm25(QUERIES, DOCUMENT_ROWS, 20))


def test_tiles_are_balanced_across_tasks_and_later_tiles_receive_score_threshold(spark):
    def report_task_and_threshold(block, shard):
        partition_id = TaskContext.get().partitionId()
        threshold = block["to_beat"][0].as_py()
        hits = (
            [[7, 7, -1, 10]] * 12
            if threshold is None
            else [[7, 7, partition_id, 100 + threshold]]
        )
        return pa.table(list(map(list, zip(*hits))), SEARCH_RESULT_SCHEMA)

    corpus_df = spark.range(200).selectExpr("id AS query_id", "id AS row_hash")
    query_df = corpus_df.filter("query_id = 7")
    result_df = search_in_tiles(
        query_df, corpus_df, 12, report_task_and_threshold, blocks=1, shards=16
    )
    assert_same_rows(
        result_df.select("found_id", "score"),
        [(partition_id, 109) for partition_id in range(4)] * 3,
    )


def test_handles_vocabulary_too_large_to_broadcast(spark, monkeypatch, use_settings):
    use_settings(LARGE_SCALE_SETTINGS)
    monkeypatch.setattr(lexical_search, "MAX_VOCABULARY_BYTES", 10)
    bm25_params = {"saturation_tenths": 12, "length_percent": 75}
    result_df = search_texts(
        make_queries_df(spark, QUERIES),
        make_texts_df(spark, DOCUMENT_ROWS),
        5,
        **bm25_params,
    )
    assert_same_rows(
        result_df, brute_force_bm25(QUERIES, DOCUMENT_ROWS, 5, **bm25_params)
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [*EDGE_CASE_ROWS, (10, "x_y\x00Z9 ünï"), (11, f"{LONG_TEXT} last")]
    queries = [
        *EDGE_CASE_ROWS,
        (20, "ONE one, y-z9"),
        (21, "ÜNÏ"),
        (22, "last"),
        (23, "absent"),
    ]
    extra_columns = {
        name: lit("x")
        for name in ("terms", "score", "row", "shard", "length", "counted")
    }
    input_dfs = (
        df.withColumns(extra_columns)
        for df in (make_queries_df(spark, queries), make_texts_df(spark, rows))
    )
    result_df = search_texts(*input_dfs, 4, shard_postings=3000)
    assert_same_rows(result_df, brute_force_bm25(queries, rows, 4))


def test_empty_queries_or_documents_return_no_rows(spark):
    assert (
        search_texts(
            make_queries_df(spark, []), make_texts_df(spark, DOCUMENT_ROWS), 3
        ).collect()
        == []
    )
    assert (
        search_texts(
            make_queries_df(spark, QUERIES), make_texts_df(spark, []), 3
        ).collect()
        == []
    )
