"""Tests for hierarchical forecast reconciliation against a dense least-squares solver."""

from collections import defaultdict
from datetime import timedelta
from random import Random
from statistics import median

import numpy as np
import pytest

from tallymill.operators.reconciliation import reconcile
from tallymill.plans.series.coherence import reconcile_site_forecasts
from tallymill.sources.workspace import materialize
from tests.support.awkward import PARENTS
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import create_df, on
from tests.support.work import work_done


def iter_path_to_root(node, parents):
    while node is not None:
        yield node
        node = parents[node]


def solve_least_squares(parents, own, total):
    """Return the weighted least-squares (own, total) fit for each node in `total`.

    The variance of each base forecast is its value plus 1.
    """
    root_paths = [set(iter_path_to_root(node, parents)) for node in own]
    in_subtree = np.array(
        [[ancestor in path for ancestor in total] for path in root_paths]
    )
    design = np.vstack([np.eye(len(own)), in_subtree.T])
    forecasts = np.array([*own.values(), *total.values()])
    scale = (forecasts + 1) ** -0.5
    fit = np.linalg.lstsq(design * scale[:, None], forecasts * scale)[0]
    own_fit = dict(zip(own, fit.tolist()))
    return {
        node: (own_fit.get(node), total_fit)
        for node, total_fit in zip(total, (fit @ in_subtree).tolist())
    }


def test_reconciles_hierarchy_with_cycles_and_unknown_parents(spark, awkward_dir):
    parents = PARENTS | dict.fromkeys([5, 6, 7, 9, 10])
    points = run_sql(
        """SELECT site_id, metric_id, observed_at::DATE, metric_value FROM readings
        JOIN sites USING (site_id) JOIN metric_defs USING (metric_id)
        WHERE metric_kind = 'flow' AND observed_at < '2024-03-01'
        QUALIFY metric_value >= 0 AND 1 = row_number() OVER (
            PARTITION BY site_id, metric_id, observed_at ORDER BY received_at DESC, reading_id DESC
        )""",
        awkward_dir,
    )
    daily_sums = defaultdict(
        lambda: [defaultdict(lambda: defaultdict(int)) for _ in ("own", "total")]
    )
    for site, metric, day, value in points:
        own, total = daily_sums[
            metric, on("03-01") + timedelta((day - on("03-01")).days % 7)
        ]
        own[site][day] += value
        for ancestor in iter_path_to_root(site, parents):
            total[ancestor][day] += value

    expected = []
    for key, own_and_total in daily_sums.items():
        own, total = (
            {site: float(median(sums[site].values())) for site in sums}
            for sums in own_and_total
        )
        for site, fits in solve_least_squares(parents, own, total).items():
            expected.append((*key, site, own.get(site), total[site], *fits))
    assert any(row[3] is None for row in expected)
    assert_same_rows(reconcile_site_forecasts(spark, awkward_dir), expected)


def test_deep_chain_under_high_fanout_root_needs_few_materializations(spark):
    rng = Random(1)
    parents = (
        {0: None}
        | {n: n - 1 for n in range(1, 400)}
        | dict.fromkeys(range(400, 700), 0)
    )
    parents |= {n: rng.randrange(n) for n in range(700, 800)}
    own = {
        n: 10 ** rng.uniform(-1, 5) for n in parents if n >= 399 or rng.random() < 0.5
    }
    total = {n: rng.choice([0.0, 10 ** rng.uniform(0, 7)]) for n in parents}
    rows = [(1, n, parents[n], own.get(n), total[n]) for n in parents]
    nodes_df = create_df(
        spark, rows, "forest int, node bigint, parent bigint, own double, total double"
    )
    nodes_df = nodes_df.selectExpr(
        "*", "own + 1 AS own_variance", "total + 1 AS total_variance"
    )

    with work_done(spark) as stats:
        fitted = reconcile(materialize(nodes_df), ["forest"]).collect()
    expected = solve_least_squares(parents, own, total)
    assert len(fitted) == len(parents)
    for row in fitted:
        assert (row.own_fit, row.total_fit) == pytest.approx(
            expected[row.node], abs=1e-5
        )
    assert sum("InsertIntoHadoopFsRelation" in plan for plan in stats.plans) < 60
