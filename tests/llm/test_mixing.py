from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import lit

from tallymill.llm import mixing
from tallymill.llm.mixing import (
    round_robin_weights,
    weights_by_source,
    mix_sources,
    plan_mix,
)
from tests.llm.support import EDGE_CASE_ROWS
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df
from tests.support.work import work_done


def make_sized_documents_df(spark, rows):
    """Build a documents DataFrame from `(doc_id, source, word_count)` tuples."""
    rows = [(doc_id, source, "word " * size) for doc_id, source, size in rows]
    return create_df(spark, rows, "doc_id bigint, source string, text string")


def group_by_source(plan_df):
    rows_by_source = defaultdict(list)
    for row in plan_df.drop("text").collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_excess_from_capped_targets_is_redistributed(spark):
    # Sources sort by code point as B, a, b, é, null, so their weights are 1, 2, 3, 1, 2.
    sizes = {"B": 700, "a": 80, "b": 10, "é": 0, None: 210}
    docs_df = make_sized_documents_df(
        spark, [(n, source, size) for n, (source, size) in enumerate(sizes.items())]
    )
    assert_same_rows(
        plan_mix(docs_df, round_robin_weights([1, 2, 3])).select(
            "source", "source_size", "target"
        ),
        [
            ("B", 700, 730 / 3),
            ("a", 80, 240),
            ("b", 10, 30),
            ("é", 0, 0),
            (None, 210, 1460 / 3),
        ],
    )


def allocate_capped_budget(sizes, weights, budget):
    """Allocate the budget by weight, cap each source at 3x its size, and redistribute the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    source_weights = {
        source: weights[n % len(weights)] for n, source in enumerate(sorted_sources)
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining = budget * sum(sizes.values())
    uncapped = {source for source in sizes if source_weights[source]}
    while uncapped:
        per_weight = remaining / sum(map(source_weights.get, uncapped))
        targets |= {
            source: min(per_weight * source_weights[source], 3.0 * sizes[source])
            for source in uncapped
        }
        capped = {
            source
            for source in uncapped
            if per_weight * source_weights[source] > 3 * sizes[source]
        }
        uncapped, remaining = capped and uncapped - capped, remaining - sum(
            map(targets.get, capped)
        )
    return targets


@pytest.mark.parametrize(
    "sources, weights, budget",
    [(200_000, [1, 2, 3], 1), (300, [0.3, 0, 7], 1.5), (40, [1, 2], 4)],
)
def test_targets_match_iterative_allocation(spark, sources, weights, budget):
    rng = Random(sources)
    names = [None, "", "é", "😀", "～", *(f"host-{n}" for n in range(sources))]
    sizes = {name: rng.choice([0, 1, 1, 2, 3, 5, 40]) for name in names}
    docs_df = make_sized_documents_df(
        spark, [(n, *entry) for n, entry in enumerate(sizes.items())]
    )
    with work_done(spark) as metrics:
        plan_df = plan_mix(docs_df, round_robin_weights(weights), budget=budget)
    assert_same_rows(
        plan_df.select("source", "target"),
        allocate_capped_budget(sizes, weights, budget).items(),
    )
    assert "unboundedfollowing" not in "".join(metrics.plans)


def test_documents_are_sampled_at_expected_rate(spark):
    rows = [(3 * n + offset, f"s{n}", 10) for n in range(3000) for offset in range(3)]
    plan = group_by_source(
        plan_mix(
            make_sized_documents_df(spark, rows), round_robin_weights([1]), budget=4 / 3
        )
    )
    outcomes = Counter(
        tuple(row.copies for row in sorted(source_rows))
        for source_rows in plan.values()
    )
    assert outcomes == pytest.approx(
        {(2, 1, 1): 1000, (1, 2, 1): 1000, (1, 1, 2): 1000}, abs=90
    )


def test_small_fan_in_meets_targets_without_size_bias(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 12)
    rng = Random(1)
    rows = [
        (n, "hot" if n % 4 else f"s{n % 3}", rng.choice([1, 5, 40]))
        for n in range(12_000)
    ]
    weights = weights_by_source({"hot": 3, "s0": 2, "s1": 1.5})
    plan = group_by_source(
        plan_mix(make_sized_documents_df(spark, rows), weights, budget=0.5)
    )

    assert {row.copies for row in plan.pop("s2")} == {0}
    for source_rows in plan.values():
        rate = source_rows[0].target / source_rows[0].source_size
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            )
            <= 20
        )
        assert {row.copies for row in source_rows} == {int(rate), int(rate) + 1}
        for size in (1, 5, 40):
            copies = [row.copies for row in source_rows if row.size == size]
            assert sum(copies) / len(copies) == pytest.approx(
                rate, abs=2 / len(copies) ** 0.5
            )


def test_plan_depends_only_on_rows_and_seed(spark):
    rows = [(n, f"s{n % 2}", 1 + n % 7) for n in range(300)]

    def collect_copy_counts(docs_df, seed):
        return set(
            plan_mix(docs_df, round_robin_weights([1, 2]), seed=seed)[
                "doc_id", "copies"
            ].collect()
        )

    baseline = collect_copy_counts(make_sized_documents_df(spark, rows), seed=0)
    assert baseline == collect_copy_counts(
        make_sized_documents_df(spark, rows[::-1]).repartition(5), seed=0
    )
    assert baseline != collect_copy_counts(make_sized_documents_df(spark, rows), seed=1)


def test_edge_case_rows_are_planned_and_replicated_unchanged(spark):
    rows = [(n, text, None if n == -9 else "small") for n, text in EDGE_CASE_ROWS]
    extra_columns = {
        name: lit(name) for name in ("copies", "size", "key", "_row", "a.b")
    }
    docs_df = create_df(
        spark, rows, "doc_id bigint, text string, source string"
    ).withColumns(extra_columns)
    weights = round_robin_weights([1])

    plan = group_by_source(plan_mix(docs_df, weights))
    assert sorted((row.size, row.copies) for row in plan["small"]) == (
        [(0, 0)] * 4 + [(1, 3), (3, 3)] + [(60, 3)] * 4
    )
    assert [(row.size, row.copies, row.key) for row in plan[None]] == [
        (60_000, 1, "key")
    ]
    expected = [row for row in rows[:-1] if (row[1] or "").strip()] * 3 + rows[-1:]
    assert_same_rows(
        mix_sources(docs_df, weights), [(*row, *extra_columns) for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(
            make_sized_documents_df(spark, []), round_robin_weights([1, 2])
        ).collect()
        == []
    )
