"""Tests for cell suppression in externally published totals, using a linear reconstruction attack."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallymill.jobs import protected_totals
from tallymill.jobs.protected_totals import (
    HIDDEN_TOTALS,
    PROTECTED_TOTALS,
    publish_protected_totals,
)
from tallymill.operators.suppression import find_bridges, find_cycle_cover
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import VISITS, on, reading, site_change

CELL_TOTALS_SQL = """
WITH points AS (
    SELECT site_id, metric_id, date_trunc('month', observed_at)::DATE AS month, metric_value
    FROM readings JOIN metric_defs USING (metric_id)
    WHERE metric_kind = 'flow' AND site_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY metric_value >= 0 AND row_number() OVER (
        PARTITION BY site_id, metric_id, observed_at ORDER BY received_at DESC, reading_id DESC) = 1
), placed AS (
    SELECT t.*, territory, tier
    FROM (SELECT site_id, metric_id, month, sum(metric_value) AS total FROM points GROUP BY ALL) t
    LEFT JOIN site_changes c ON c.site_id = t.site_id AND changed_at < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY t.site_id, metric_id, month
        ORDER BY changed_at DESC, received_at DESC, change_id DESC) = 1
)
SELECT metric_id, month, grouping(territory, tier), territory, tier,
       count(*), count(*) < 3 OR max(total) > 0.8 * sum(total), sum(total)
FROM placed GROUP BY metric_id, month, CUBE (territory, tier)
"""


def discloses_sensitive_cell(table, published_cells):
    """Return whether any sensitive cell is a linear combination of `published_cells`."""

    def build_indicator_vector(row):
        return [
            (row.grain > 1 or cell.territory == row.territory)
            and (row.grain % 2 or cell.tier == row.tier)
            for cell in table
            if cell.grain == 0
        ]

    sensitive_matrix = np.array(
        [build_indicator_vector(row) for row in table if row.is_sensitive], float
    ).T
    if not sensitive_matrix.size or not published_cells:
        return False
    published_matrix = np.array(
        list(map(build_indicator_vector, published_cells)), float
    ).T
    return (
        np.abs(
            published_matrix @ np.linalg.lstsq(published_matrix, sensitive_matrix)[0]
            - sensitive_matrix
        )
        .max(axis=0)
        .min()
        < 1e-6
    )


@pytest.mark.parametrize("inputs", ["sample_dir", "awkward_dir"])
def test_suppression_is_sufficient_and_minimal(spark, request, output_dir, inputs):
    input_dir = request.getfixturevalue(inputs)
    output_rows = publish_protected_totals(spark, input_dir, output_dir).collect()
    suppressed_by_key = {
        row[:5]: row for row in HIDDEN_TOTALS.at(spark, output_dir).read().collect()
    }
    assert suppressed_by_key.keys() == {
        row[:5] for row in output_rows if row.published_value is None
    }
    assert_same_rows(
        [
            (
                (*row[:7], suppressed_by_key[row[:5]].total_value)
                if row[:5] in suppressed_by_key
                else row
            )
            for row in output_rows
        ],
        run_sql(CELL_TOTALS_SQL, input_dir),
    )

    tables = defaultdict(list)
    for row in output_rows:
        tables[row[:2]].append(row)
    for table in tables.values():
        published_cells = [row for row in table if row.published_value is not None]
        secondary_suppressions = [
            row for row in table if row.published_value is None and not row.is_sensitive
        ]
        assert not discloses_sensitive_cell(table, published_cells)
        assert all(
            discloses_sensitive_cell(table, [*published_cells, row])
            for row in secondary_suppressions
        )
    assert {row.reason for row in suppressed_by_key.values()} == {
        "few_sites",
        "dominant_site",
        "covers_another",
    }


def make_random_table(rng, num_rows, num_columns):
    """Return the sensitive and non-sensitive cells of a random table, each in random order.

    Row 0 and column -1 are always fully populated.
    """
    cells = [
        (row, -1 - column) for row in range(num_rows) for column in range(num_columns)
    ]
    cells = [
        cell for cell in cells if cell[0] == 0 or cell[1] == -1 or rng.random() < 0.7
    ]
    shuffled_cells = rng.sample(list(enumerate(cells)), len(cells))
    sensitive = {
        cell_id: cell
        for cell_id, cell in shuffled_cells
        if cell[0] and cell[1] < -1 and rng.random() < 0.3
    }
    return sensitive, {
        cell_id: cell for cell_id, cell in shuffled_cells if cell_id not in sensitive
    }


def test_divide_and_conquer_cycle_cover_matches_sequential_greedy():
    for seed in range(200):
        sensitive, candidates = make_random_table(
            Random(seed), 2 + seed % 7, 2 + seed % 5
        )
        suppressed = sensitive | candidates
        for cell_id in candidates:
            remaining = {
                other_id: edge
                for other_id, edge in suppressed.items()
                if other_id != cell_id
            }
            suppressed = (
                suppressed if find_bridges(remaining) & sensitive.keys() else remaining
            )
        assert (
            find_cycle_cover(sensitive, candidates, given={})
            == suppressed.keys() - sensitive.keys()
        )


def test_cycle_cover_scales_to_ten_thousand_rows():
    sensitive, candidates = make_random_table(Random(1), 10_000, 5)
    suppressed = sensitive | {
        cell_id: candidates[cell_id]
        for cell_id in find_cycle_cover(sensitive, candidates, given={})
    }
    assert not find_bridges(suppressed) and len(suppressed) < 2 * len(sensitive)


@pytest.fixture
def grid(tables):
    """Write a 3x3 territory-by-tier input with three sites per cell, but only one in cell (0, 0)."""
    cells = [
        (row, column) for row in range(3) for column in range(3) for _ in range(3)
    ][2:]
    return tables(
        site_changes=[
            site_change(site_id, "insert", "01-31", *map(str, cell))
            for site_id, cell in enumerate(cells)
        ],
        readings=[
            reading(site_id, VISITS, "01-01", 1 + sum(cell))
            for site_id, cell in enumerate(cells)
        ],
    )


def test_secondary_suppression_picks_smallest_cells_and_rerun_overwrites(
    spark, grid, tables, output_dir
):
    publish_protected_totals(
        spark, tables(readings=[reading(1, VISITS, "02-01", 1)]), output_dir
    )
    suppressed = publish_protected_totals(spark, grid, output_dir).filter(
        "published_value IS NULL"
    )
    assert_same_rows(
        suppressed.select("metric_month", "grain", "territory", "tier"),
        [(on("01-01"), 0, territory, tier) for territory in "01" for tier in "01"],
    )


def test_insufficient_suppression_fails_before_publishing(
    spark, grid, output_dir, monkeypatch
):
    def suppress_sensitive_only(cells, _):
        return cells.withColumn("is_hidden", col("is_sensitive"))

    monkeypatch.setattr(protected_totals, "with_hidden", suppress_sensitive_only)
    with pytest.raises(RuntimeError, match="could be recovered"):
        publish_protected_totals(spark, grid, output_dir)
    assert PROTECTED_TOTALS.at(spark, output_dir).version() == 0
