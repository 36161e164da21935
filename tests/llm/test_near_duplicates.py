from itertools import combinations
from math import comb
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallymill.llm import columns, overlaps
from tallymill.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tallymill.llm.sketches import FALSE_NEGATIVE_PROBABILITY, ShingleSimilarity
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    edited,
    generate_prose,
    make_texts_df,
)
from tests.support.compare import assert_same_rows
from tests.support.settings import LARGE_SCALE_SETTINGS
from tests.support.stops import losing_executor_data


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_near_duplicates(rows, width, percent=80):
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        component_id = min(
            (rows[i][0] for i in group if rows[i][0] is not None), default=None
        )
        yield doc_id, len(shingles), component_id, doc_id == component_id


def make_near_duplicate_rows():
    """Yield variants above and below the threshold, a transitive chain, and texts sharing a passage."""
    for n_words in (3, 6, 11, 40, 200, 300, 900):
        original = generate_prose(n_words, n_words)
        yield from (original, original.upper(), original.replace(" ", "\n "))
        for seed in range(12):
            yield edited(original, 1 + n_words * seed // 100, seed)
        for fraction in (0.8, 0.64, 0.5):
            yield " ".join(
                generate_prose(f"cut {n_words}", n_words).split()[
                    : round(n_words * fraction) + 1
                ]
            )
    chain_text = generate_prose("chain", 100)
    for seed in range(20):
        yield (chain_text := edited(chain_text, 2, seed))
    for seed in range(40):
        yield f"{generate_prose('passage', 60)} {generate_prose(seed, 1 + seed)}"


@pytest.mark.parametrize("width, percent", [(2, 80), (5, 80), (1, 50)])
def test_groups_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(overlaps, "TILE_SIDE", 7)
    corpus = list(make_near_duplicate_rows())
    Random(1).shuffle(corpus)
    rows = [
        *enumerate(corpus, 100),
        *EDGE_CASE_ROWS,
        (10, edited(LONG_TEXT, 500, 1)),
        (11, "ONE"),
    ]
    groups_df = group_near_duplicates(
        make_texts_df(spark, rows), ShingleSimilarity(width, percent)
    )
    assert_same_rows(groups_df, brute_force_near_duplicates(rows, width, percent))


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct candidate pairs verified in each batch."""
    pair_counts = []
    original_verify = overlaps._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(overlaps, "_verified", count_and_verify)
    return pair_counts


def test_large_group_needs_linear_number_of_comparisons(spark, compared, use_settings):
    use_settings(LARGE_SCALE_SETTINGS)
    rows = [(n, edited(generate_prose("hot", 300), 2, n % 1500)) for n in range(3000)]
    groups_df = group_near_duplicates(make_texts_df(spark, rows))
    assert_same_rows(groups_df.groupBy("component_id").count(), [(0, 3000)])
    assert sum(compared) < 4 * 1500


def test_pairs_just_below_threshold_are_not_all_verified(spark, compared):
    rows = [(n, edited(generate_prose("template", 150), 6, n)) for n in range(300)]
    groups_df = group_near_duplicates(
        make_texts_df(spark, rows), ShingleSimilarity(2, 80)
    )
    assert_same_rows(groups_df, brute_force_near_duplicates(rows, 2, 80))
    assert compared[-1] < 2 * len(rows)


def test_groups_sharing_posting_lists_each_get_a_pivot(spark, compared):
    shared_text = generate_prose("shared", 100)
    base_texts = (
        [f"{shared_text} {generate_prose('more', 40)}"] * 500
        + [shared_text] * 400
        + [generate_prose("more", 40)] * 450
    )
    rows = [(n, edited(text, 1, n)) for n, text in enumerate(base_texts)]
    groups_df = group_near_duplicates(
        make_texts_df(spark, rows), ShingleSimilarity(2, 80)
    )
    assert_same_rows(
        groups_df.groupBy("component_id").count(), [(0, 500), (500, 400), (900, 450)]
    )
    assert sum(compared) < 10 * len(rows)


def test_keeps_one_unchanged_row_per_group_without_broadcast_joins(
    spark, monkeypatch, use_settings
):
    monkeypatch.setattr(columns, "MAX_BROADCAST_ROWS", -1)
    use_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    duplicates = [
        (20, generate_prose(6) + " more"),
        (None, generate_prose(6)),
        (None, generate_prose(8)),
    ]
    extra_columns = {
        name: lit(name) for name in ("kept", "key", "node", "values", "row", "a.b")
    }
    with losing_executor_data(spark):
        deduped_rows = drop_near_duplicates(
            make_texts_df(spark, [*EDGE_CASE_ROWS, *duplicates]).withColumns(
                extra_columns
            )
        ).collect()
    assert_same_rows(
        deduped_rows, [(*row, *extra_columns) for row in set(EDGE_CASE_ROWS)]
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_texts_df(spark, [])).collect() == []


def test_sketch_is_prefix_of_larger_sketch_regardless_of_batch():
    similarity = ShingleSimilarity()
    text = generate_prose(1, 500)
    small_sketch = similarity.sketch(64, pa.array(["", "a b", text, "c"])).to_pylist()[
        2
    ]
    (large_sketch,) = similarity.sketch(256, pa.array([text])).to_pylist()
    assert small_sketch["values"] == sorted(large_sketch["values"])[:64]
    assert small_sketch["n_shingles"] == len(get_shingles(text, 5))


def test_minimum_overlap_matches_binomial_tail_bound():
    def probability_below(count):
        return sum(comb(256, n) * 0.8**n * 0.2 ** (256 - n) for n in range(count))

    min_overlap = ShingleSimilarity().sure_overlap(256)
    assert (
        probability_below(min_overlap)
        <= FALSE_NEGATIVE_PROBABILITY
        < probability_below(min_overlap + 1)
    )
    assert ShingleSimilarity(percent=100).sure_overlap(64, run=2) == 63
